"""Tests that staging bounds the rows per task regardless of audience size or skew."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from offerlink import Workspace, schemas
from offerlink.operators.audience import clean_audiences
from offerlink.plans import staging
from offerlink.sources.folders import file_by_file
from tests.support import to_multiset, day, create_df, values

CUTOFF = day("2024-03-01")
OTHER_CUTOFF = day("2024-03-02")
DUE = day("2024-03-10")
ROWS_PER_TASK = 400


def make_single_campaign_audience(spark, num_accounts: int):
    return create_df(
        spark, schemas.AUDIENCE, [(DUE, str(n), "7") for n in range(num_accounts)]
    )


def make_snapshots(spark, *cutoffs):
    return create_df(
        spark, schemas.SNAPSHOT, [("r", cutoff, DUE) for cutoff in cutoffs]
    )


def get_chunk_row_counts(workspace) -> list[int]:
    return [
        len(path.read_text().split()) for path in Path(workspace.root).rglob("*.csv")
    ]


def test_rows_per_file_stay_bounded_when_due_date_has_many_cutoffs(spark, monkeypatch):
    monkeypatch.setattr("offerlink.sources.workspace.RECORDS_PER_PIECE", ROWS_PER_TASK)
    runs_df = make_snapshots(spark, *(CUTOFF.replace(day=n) for n in range(1, 10)))

    saved_df = staging.save_snapshots(
        Workspace.scratch(spark), make_single_campaign_audience(spark, 1_000), runs_df
    )

    row_counts = to_multiset(saved_df, input_file_name()).values()
    assert sum(row_counts) == 9_000 and max(row_counts) <= ROWS_PER_TASK


def test_clean_audiences_filters_invalid_rows_and_deduplicates_per_cutoff(spark):
    pairs = [("1", "7"), ("1", "07"), ("1", "+7"), (None, "7"), ("", "7")]
    excluded_rows = [
        (DUE, "2", None),
        (DUE, "2", " 7"),
        (None, "2", "7"),
        (CUTOFF, "2", "7"),
    ]
    rows = [(DUE, *pair) for pair in pairs * 2 + [(None, "7")] * 300] + excluded_rows
    audience_df = create_df(spark, schemas.AUDIENCE, rows)
    dates = [
        (CUTOFF, DUE),
        (CUTOFF, DUE),
        (OTHER_CUTOFF, DUE),
        (None, DUE),
        (DUE, None),
    ]
    cutoffs_df = create_df(spark, "cutoff_date date, due_date date", dates)

    assert to_multiset(clean_audiences(audience_df, cutoffs_df)) == Counter(
        (DUE, *pair, 7, cutoff)
        for pair in pairs
        for cutoff in (CUTOFF, OTHER_CUTOFF, None)
    )
    assert clean_audiences(audience_df.limit(0), cutoffs_df).isEmpty()
    assert clean_audiences(audience_df, cutoffs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("own_value", [None, "1m"])
def test_file_by_file_restores_session_config_on_error(spark, configure, own_value):
    config_key = "spark.sql.files.openCostInBytes"
    if own_value:
        configure(config_key, own_value)

    with pytest.raises(OSError), file_by_file(spark):
        raise OSError

    assert spark.conf.get(config_key, None) == own_value
