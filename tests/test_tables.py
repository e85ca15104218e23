"""Tests for output tables and the ledger operations built on them."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64

from offerlink import RunContext, Sources, schemas
from offerlink.operators.ledger import get_latest_links
from offerlink.plans import recording
from tests.support import (
    to_multiset,
    day,
    create_df,
    get_physical_plan,
    parse_utc,
    values,
)

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.LONG)
CONTEXT = RunContext(clock=parse_utc("2024-03-01 12:00"))
DAY = day("2024-03-01")


@pytest.fixture
def table(workspace):
    return workspace.table("pairs", KEY_VALUE_SCHEMA, "key")


def entries(spark, *rows: tuple[str, str]):
    """Build a ledger DataFrame from (run_id, due_date) pairs."""
    ledger_rows = [
        (DAY, day(due_date), 7, "1", CONTEXT.clock, None, run_id, "S")
        for run_id, due_date in rows
    ]
    return create_df(spark, schemas.LEDGER, ledger_rows)


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, table):
    assert table.read().schema == KEY_VALUE_SCHEMA and table.read().isEmpty()

    table.create()
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.create()

    assert values(table.read()) == [("a", 1)]


def test_write_sequence_matches_in_memory_model_and_deletes_no_files(spark, table):
    rng, expected, files = Random(1), [], set()
    for operation in [
        "replace",
        "append",
        "replace",
        "clear",
        "compact",
        "replace",
        "append",
        "clear",
    ]:
        keys = rng.sample(["a", "A", "", None, "x/y"], 2)
        rows = [(key, rng.randrange(3)) for key in keys * 2]
        if operation == "compact":
            table.compact()
        elif operation == "append":
            table.append(create_df(spark, KEY_VALUE_SCHEMA, rows))
            expected += rows
        else:
            new_rows = rows[:1] if operation == "clear" else rows
            table.replace(
                create_df(spark, KEY_VALUE_SCHEMA, new_rows),
                keys=create_df(spark, KEY_VALUE_SCHEMA, rows),
            )
            expected = [row for row in expected if row[0] not in keys] + new_rows

        assert to_multiset(table.read()) == Counter(expected)
        assert to_multiset(table.read(col("key") == "a")) == Counter(
            r for r in expected if r[0] == "a"
        )
        previous_files = files
        files = set(Path(table.path).rglob("*"))
        assert previous_files <= files


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_col = when(col("id") == 7, raise_error("made to fail")).otherwise(col("id"))

    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(8).select(lit("a").alias("key"), failing_col.alias("value"))
        )

    assert values(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in ["q-1_0", "q-1_1", "q-1_0"]:
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(batch_id, 1)]), batch_id)

    assert sorted(values(table.read(), "key")) == [("q-1_0",), ("q-1_1",)]


def test_reading_by_run_or_day_prunes_other_loads_and_partitions(spark, workspace):
    ledger = workspace.ledger
    ledger.append(entries(spark, ("a", "2024-01-01"), ("b", "2024-01-02")))
    ledger.append(entries(spark, ("c", "2024-01-03")))

    for df in (
        ledger.read(col("run_id") == "b"),
        ledger.read_days([day("2024-01-02")]),
    ):
        assert values(df, "run_id") == [("b",)]
        assert re.search(
            r"PartitionFilters: .*due_date#\d+ = 2024-01-02", get_physical_plan(df)
        )
        assert all("load=000000001" in file for file in df.inputFiles())
    ledger.replace(entries(spark, ("b", "2024-01-03")))
    assert ledger.read_days([day("2024-01-02")]).isEmpty()
    assert values(ledger.read(col("run_id") == "b"), "due_date") == [
        (day("2024-01-03"),)
    ]


def test_published_ledger_is_current_in_sql_after_every_load(spark, workspace):
    def query_published(condition: str = "true"):
        return spark.sql(f"SELECT * FROM audit.links WHERE {condition}")

    for _ in range(2):
        workspace.ledger.publish("audit", "links")
    assert (
        query_published().dtypes == workspace.ledger.read().dtypes
        and query_published().isEmpty()
    )

    other_row = ("b", "2024-01-02")
    rerun_row = ("a", "2024-01-03")
    recording.write_ledger_rows(
        workspace, entries(spark, ("a", "2024-01-01"), other_row)
    )
    recording.write_ledger_rows(workspace, entries(spark, rerun_row, rerun_row))
    assert to_multiset(query_published()) == to_multiset(
        entries(spark, other_row, rerun_row, rerun_row)
    )
    workspace.ledger.compact()
    recording.write_ledger_rows(workspace, entries(spark, rerun_row))
    assert to_multiset(query_published()) == to_multiset(
        entries(spark, other_row, rerun_row)
    )

    plan = get_physical_plan(
        query_published("due_date = DATE '2024-01-03' AND run_id = 'a'")
    )
    assert re.search(
        r"PartitionFilters: .*= 2024-01-03.*\nPushedFilters: .*\(run_id,a\)", plan
    )


def test_rerecording_a_run_overwrites_its_rows_and_rejects(spark, workspace):
    def record_run(*rows):
        snapshot_rows = [(run_id, DAY, DAY, account, 7) for run_id, account in rows]
        snapshots_df = create_df(spark, schemas.SNAPSHOT, snapshot_rows)
        recording.record(
            workspace, CONTEXT, snapshots_df, create_df(spark, schemas.DELIVERIES, [])
        )

    record_run(("a", "1"), ("a", None))
    record_run(("b", "2"), ("b", None))
    record_run(("a", "3"), ("a", "3"))

    assert to_multiset(workspace.ledger.read(), "run_id", "account_id") == {
        ("a", "3"): 2,
        ("b", "2"): 1,
    }
    assert values(workspace.rejects.read(), "run_id") == [("b",)]


def test_bootstrapping_ledger_and_recording_runs_is_idempotent(
    spark, workspace, awkward_dir
):
    sources = Sources(spark, awkward_dir)

    def bootstrap_and_record() -> Counter:
        recording.bootstrap_ledger(workspace, sources.read("link_ledger"))
        recording.record_undelivered(
            workspace, CONTEXT, sources.read("staged_snapshots")
        )
        return to_multiset(workspace.ledger.read())

    assert bootstrap_and_record() == bootstrap_and_record()


def test_merge_increment_is_idempotent_and_order_independent(
    spark, workspace, awkward_dir
):
    ledger_df = Sources(spark, awkward_dir).read("link_ledger")
    bucket_col = pmod(xxhash64("due_date", "run_id"), lit(3))

    for bucket_id in [2, 0, 2, 5, 1, 0]:
        recording.merge_increment(workspace, ledger_df.filter(bucket_col == bucket_id))

    assert to_multiset(workspace.current_links.read()) == to_multiset(
        get_latest_links(ledger_df)
    )


def test_repair_statuses_updates_only_unresolved_statuses(spark, workspace):
    before = [
        (7, None),
        (7, "UNKNOWN"),
        (7, "unknown"),
        (7, "FALHA"),
        (8, None),
        (8, "UNKNOWN"),
    ]
    rows = [
        (DAY, DAY, campaign_id, "1", CONTEXT.clock, status, "r", "S")
        for campaign_id, status in before
    ]
    statuses_df = create_df(spark, schemas.DELIVERIES, [("r", 7, "SUCCEEDED")])

    recording.repair_statuses(
        workspace, create_df(spark, schemas.LEDGER, rows), statuses_df
    )

    after = [(7, "SUCCEEDED"), (7, "SUCCEEDED"), *before[2:]]
    assert to_multiset(workspace.ledger.read(), "campaign_id", "job_status") == Counter(
        after
    )
