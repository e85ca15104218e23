"""Streaming queries, each run until all currently available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.calendar import get_valid_due_dates
from offerlink.operators.ledger import count_stored_rows
from offerlink.queries.defaults import CONTEXT
from offerlink.sources.inputs import Sources
from offerlink.sources.recorded_runner import create_campaign_runner
from offerlink.sources.workspace import Workspace
from offerlink.streaming.jobs import Streams


def stream_clean_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the audience stream and return the snapshot for every cutoff."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    cutoffs_df = get_valid_due_dates(sources.read("cutoff_calendar"))
    streams.clean_audience(
        sources.stream("audience_raw"), cutoffs_df
    ).awaitTermination()
    return streams.workspace.live_snapshot.read()


def stream_campaign_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audience stream and return row counts per due date and campaign."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    streams.campaign_volumes(sources.stream("audience_raw")).awaitTermination()
    return streams.workspace.volumes.read()


def stream_dispatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver campaign files as they land in staging, and return each file's outcome."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    runner = create_campaign_runner(sources.read("runner_replies"))
    streams.dispatch_files(sources.stream("staged_files"), runner).awaitTermination()
    return streams.workspace.deliveries.read().drop("records", "log")


def stream_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows into the ledger and return stored row counts per run and campaign."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    statuses_df = delivery_statuses(sources.read("job_attempts"))
    streams.append_ledger(
        sources.stream("staged_snapshots"), statuses_df, CONTEXT
    ).awaitTermination()
    return count_stored_rows(
        streams.workspace.ledger.read(), streams.workspace.rejects.read()
    )


def stream_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the runner's attempt events and return the state of every delivery."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    streams.delivery_states(sources.stream("job_attempts")).awaitTermination()
    return streams.workspace.states.read()


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the runner's attempt events and return the hourly failure rate."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    streams.hourly_failures(sources.stream("job_attempts")).awaitTermination()
    return streams.workspace.failure_hours.read()


def stream_attempt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the attempt and log streams and return log lines enriched with run and campaign IDs."""
    sources, streams = _create_sources_and_streams(spark, data_dir)
    attempts_df = sources.stream("job_attempts")
    log_lines_df = sources.stream("job_log_lines")
    streams.tag_log_lines(attempts_df, log_lines_df).awaitTermination()
    return streams.tagged_lines()


def _create_sources_and_streams(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Streams]:
    return Sources(spark, data_dir), Streams(Workspace.scratch(spark))
