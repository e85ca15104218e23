"""Tests for query plan properties that the jobs need in order to scale to very large tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    sha1,
    spark_partition_id,
)

from offerlink import Streams
from offerlink.operators import ledger, pages, staged
from offerlink.operators.attempts import delivery_statuses
from offerlink.plans import staging
from offerlink.queries import audience as audience_queries
from offerlink.queries import ledger as ledger_queries
from offerlink.queries import discover_queries
from offerlink.sources.folders import materialize
from offerlink.sources.tables import Table
from tests.support import to_multiset, get_physical_plan, parse_utc, values

SKEWED_KEY_EXPR = "CASE WHEN id % 3 = 0 THEN 0 ELSE id END"


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


def test_audience_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(Table, "replace", lambda _, rows, keys: rows)

    for name in ("select_audience", "snapshot_write"):
        plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))

        assert "EqualTo(due_date,2019-02-10)" in plan and "loaded_at" not in plan


def test_page_union_avoids_joins_and_payload_shuffles(spark, awkward_dir):
    plan = get_physical_plan(
        discover_queries()["union_result_pages"](spark, awkward_dir)
    )

    (exchange_input,) = re.findall(r"\) Exchange\n(.*)", plan)
    assert "Join" not in plan and "payload" not in exchange_input


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_rerun_comparison_spreads_hot_run_across_partitions(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    counts_df = spark.range(5_000, numPartitions=1).selectExpr(
        "'source' AS run_id", "7L AS campaign_id", "string(id) AS account_id"
    )
    reruns_df = spark.range(200).selectExpr(
        "string(id) AS rerun_id", "'source' AS run_id"
    )

    joined_df = staged.join_rerun_comparisons(
        materialize(counts_df, "counts"), materialize(reruns_df, "sides")
    )

    partition_sizes = to_multiset(joined_df, spark_partition_id()).values()
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 1_000_000 / 4


def test_bound_parameter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(audience_queries.source_query(spark, awkward_dir))

    assert "EqualTo(due_date,2019-02-10)" in plan


def test_source_and_ledger_are_compared_without_a_join(spark, awkward_dir):
    for query in (ledger_queries.ledger_coverage_audit, ledger_queries.pending_links):
        assert "Join" not in get_physical_plan(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stage_counts",
        "read_campaign_files",
        "decode_result_rows",
        "insert_error_reasons",
    ]
    + ["stamp_runs", "run_health_daily", "retry_rounds", "account_link_history"],
)
def test_reports_avoid_python_udfs_cross_joins_and_windows(spark, awkward_dir, name):
    plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))

    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)


def test_skewed_campaign_is_written_by_multiple_tasks(spark, workspace):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "DATE '2024-03-01' AS cutoff_date", "7L AS campaign_id", "'0' AS account_id"
    )
    export = staging.export(workspace, "hot")

    export.write(df)

    row_counts = [
        len(path.read_text().split()) for path in Path(export.root).glob("*/*/*.csv")
    ]
    assert sum(row_counts) == 9000 and max(row_counts) <= 9000 / 4


def test_stream_drops_most_duplicates_before_the_state_store(make_sources, workspace):
    started_at = parse_utc("2024-03-01 12:00")
    sources = make_sources(
        job_attempts=[(1, "r", 7, None, 1, None, started_at, started_at)] * 20_000
    )

    query = Streams(workspace).hourly_failures(sources.stream("job_attempts"))
    query.awaitTermination()

    assert values(workspace.failure_hours.read(), "attempts") == [(1,)]
    (dedupe_op,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 10


def test_attach_status_uses_skew_join_when_statuses_cannot_be_broadcast(
    spark, as_if_large
):
    ids_df = spark.range(30_000, numPartitions=8)
    snapshots_df = ids_df.selectExpr(
        "'r' || id % 3 AS run_id",
        f"{SKEWED_KEY_EXPR} AS campaign_id",
        "sha1(string(id)) AS account_id",
    )
    attempts_df = ids_df.selectExpr(
        "'r' || id % 3 AS run_id",
        "id AS campaign_id",
        "1 AS attempt_no",
        "'SUCCEEDED' AS status",
    )

    result_df = ledger.attach_status(snapshots_df, delivery_statuses(attempts_df))

    assert {row.job_status for row in result_df.collect()} == {"SUCCEEDED"}
    assert "skew=true" in get_physical_plan(result_df)


def test_cast_cells_uses_skew_join_for_skewed_query_id(spark, as_if_large):
    pages_df = spark.range(9000, numPartitions=8).select(
        col("id").alias("page_id"),
        expr(SKEWED_KEY_EXPR).alias("query_id"),
        lit(200).alias("http_status"),
        format_string(
            '{"schema":{"fields":[{"name":"A"}]},"rows":[{"f":[{"v":"%s"}]}]}',
            sha1(col("id").cast("string")),
        ).alias("payload"),
    )

    cells_df = pages.cast_cells(pages_df)

    assert len(cells_df.collect()) == 9000
    assert "skew=true" in get_physical_plan(cells_df)
