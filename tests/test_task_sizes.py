"""Tests that steps on high-cardinality keys scale task count with rows and minimize shuffles."""

import re
from collections import Counter
from random import Random

import pytest

from offerlink.operators import inserts
from tests.support import to_multiset, create_df, get_physical_plan, values


@pytest.fixture
def ledger(spark):
    """Three runs that each link the same 250 accounts to two campaigns in two months."""
    return spark.range(3_000).selectExpr(
        "string(id % 250) AS account_id",
        "id div 250 % 2 AS campaign_id",
        "make_date(2024, int(1 + id div 500 % 2), 10) AS due_date",
        "string(id div 1000) AS run_id",
        "timestamp_seconds(id) AS collected_at",
        "'SUCCEEDED' AS job_status",
    )


def get_account_partition_counts(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(
            r"hashpartitioning\(.*account.*?, (\d+)\)", get_physical_plan(df)
        )
    ]


def test_batch_numbering_is_contiguous_across_id_ranges(spark):
    rng = Random(1)
    rows = [(rng.getrandbits(64) - 2**63, rng.choice("aaab")) for _ in range(1_500)]
    settings_df = create_df(spark, "run_id string, batch_size long", [("a", 7)])

    batched_df = inserts.assign_run_batches(
        create_df(spark, "row_id long, run_id string", rows), settings_df
    )

    assert to_multiset(batched_df) == Counter(
        (*row, *divmod(row_index, batch_size))
        for run_id, batch_size in (("a", 7), ("b", 1_000))
        for row_index, row in enumerate(sorted(row for row in rows if row[1] == run_id))
    )
