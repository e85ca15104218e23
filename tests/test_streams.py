"""Tests that streams fed out-of-order increments across restarts match a single full run."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from offerlink import Sources, Streams
from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.calendar import get_valid_due_dates
from offerlink.operators.ledger import count_stored_rows
from offerlink.queries import streams as all_at_once
from offerlink.queries.defaults import CONTEXT
from offerlink.sources.recorded_runner import create_campaign_runner
from tests.support import to_multiset, parse_utc, values

NUM_INCREMENTS = 3


@pytest.fixture
def static(spark, awkward_dir) -> Sources:
    return Sources(spark, awkward_dir)


@pytest.fixture
def feed(spark, workspace, awkward_dir, tmp_path):
    """Return a helper that runs a stream once per increment. It simulates a crash by deleting
    the second run's checkpoint commit after its output is written, so the third run must replay
    that micro-batch. Each file's modification time is 30 days before the previous file's.
    """

    def run_incrementally(start_query, *table_names: str) -> Streams:
        streams = Streams(workspace)
        stream_sources = Sources(spark, str(tmp_path))
        for increment in range(NUM_INCREMENTS):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                shuffled_indices = Random(name).sample(range(len(table)), len(table))
                table_dir = tmp_path / f"{name}.parquet"
                table_dir.mkdir(exist_ok=True)
                file_path = table_dir / f"{increment}.parquet"
                pq.write_table(
                    table.take(shuffled_indices[increment::NUM_INCREMENTS]), file_path
                )
                os.utime(
                    file_path, (0, file_path.stat().st_mtime - increment * 30 * 86_400)
                )
            start_query(
                streams, *[stream_sources.stream(name) for name in table_names]
            ).awaitTermination()
            if increment == 1:
                commits = list(Path(workspace.root).glob("checkpoints/*/commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()
        return streams

    return run_incrementally


def test_clean_audience(spark, feed, workspace, static):
    cutoffs_df = get_valid_due_dates(static.read("cutoff_calendar"))

    feed(lambda streams, df: streams.clean_audience(df, cutoffs_df), "audience_raw")

    expected_df = all_at_once.stream_clean_audience(spark, static.folder)
    assert to_multiset(workspace.live_snapshot.read()) == to_multiset(expected_df)


def test_campaign_volumes(spark, feed, workspace, static):
    feed(Streams.campaign_volumes, "audience_raw")

    expected_df = all_at_once.stream_campaign_sizes(spark, static.folder)
    assert to_multiset(workspace.volumes.read()) == to_multiset(expected_df)


def test_dispatch_files(spark, feed, workspace, static):
    runner = create_campaign_runner(static.read("runner_replies"))

    feed(lambda streams, df: streams.dispatch_files(df, runner), "staged_files")

    expected_df = all_at_once.stream_dispatch_files(spark, static.folder)
    assert to_multiset(
        workspace.deliveries.read(), *expected_df.columns
    ) == to_multiset(expected_df)
    assert set(
        to_multiset(workspace.tries.read(), "idempotency_key", "attempt_no").values()
    ) == {1}


def test_append_ledger(spark, feed, workspace, static):
    statuses_df = delivery_statuses(static.read("job_attempts"))

    feed(
        lambda streams, df: streams.append_ledger(df, statuses_df, CONTEXT),
        "staged_snapshots",
    )

    expected_df = all_at_once.stream_ledger_append(spark, static.folder)
    assert to_multiset(
        count_stored_rows(workspace.ledger.read(), workspace.rejects.read())
    ) == to_multiset(expected_df)


def test_interval_trigger_keeps_query_active_and_tags_commits_with_batch_id(
    workspace, static
):
    statuses_df = delivery_statuses(static.read("job_attempts"))
    streams = Streams(workspace, interval="1 second")

    query = streams.append_ledger(
        static.stream("staged_snapshots"), statuses_df, CONTEXT
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    assert len(list(Path(workspace.ledger.path).glob(f"commits/*{query.id}_0"))) == 1


def test_delivery_states(spark, feed, workspace, static):
    feed(Streams.delivery_states, "job_attempts")

    expected_df = all_at_once.stream_attempt_outcomes(spark, static.folder)
    assert to_multiset(workspace.states.read()) == to_multiset(expected_df)


def test_hourly_failures(spark, feed, workspace, static):
    feed(Streams.hourly_failures, "job_attempts")

    expected_df = all_at_once.stream_failure_windows(spark, static.folder)
    assert to_multiset(workspace.failure_hours.read()) == to_multiset(expected_df)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_tag_log_lines(spark, feed, static):
    streams = feed(Streams.tag_log_lines, "job_attempts", "job_log_lines")

    assert to_multiset(streams.tagged_lines()) == to_multiset(
        all_at_once.stream_attempt_logs(spark, static.folder)
    )


def test_only_log_lines_arriving_before_their_attempt_are_buffered(
    make_sources, workspace
):
    sunday = parse_utc("2024-03-03 23:59")
    monday = parse_utc("2024-03-04 00:01")
    sources = make_sources(
        job_attempts=[(1, "r", 7, None, 1, None, sunday)],
        job_log_lines=[(1, 1, monday, "matched"), (2, 1, monday, "ahead")],
    )

    query = Streams(workspace).tag_log_lines(
        *map(sources.stream, ["job_attempts", "job_log_lines"])
    )
    query.awaitTermination()

    assert values(workspace.tagged_lines.read(), "line_text") == [("matched",)]
    assert values(workspace.waiting_lines.read(), "line_text") == [("ahead",)]
    assert query.lastProgress.stateOperators == []
