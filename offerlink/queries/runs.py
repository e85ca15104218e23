"""Queries for the outcomes, reports and health metrics of past link job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlink.functions.clock import format_duration
from offerlink.operators import runs
from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.calendar import resolve_cutoffs
from offerlink.operators.ledger import count_rows_per_run
from offerlink.queries.defaults import CONTEXT
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def classify_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exit code and status label; both are null for an interrupted run."""
    return runs.with_exit_status(_read_runs(spark, data_dir)).select(
        "run_id", "exit_code", "status"
    )


def parse_cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's cutoff argument as a date, defaulting to its local start date if empty."""
    parsed = runs.with_cutoff(_read_runs(spark, data_dir))
    return parsed.select("run_id", "cutoff_date", "is_default", "is_valid")


def filter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar rows matching each run's cutoff date."""
    sources = Sources(spark, data_dir)
    return runs.join_calendar(
        sources.read("link_runs"), sources.read("cutoff_calendar")
    )


def normalize_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the due date for each run's cutoff, as both a trimmed string and a date."""
    sources = Sources(spark, data_dir)
    cutoffs = resolve_cutoffs(sources.read("cutoff_calendar"))
    runs_with_due_date = runs.join_calendar(sources.read("link_runs"), cutoffs)
    return runs_with_due_date.select("run_id", "cutoff_date", "due_text", "due_date")


def stamp_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's default ID and collection timestamp, and count runs sharing that ID."""
    return runs.generate_run_stamps(_read_runs(spark, data_dir))


def format_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's duration as `HH:MM:SS`."""
    elapsed = format_duration(col("started_at"), col("ended_at"))
    return _read_runs(spark, data_dir).select("run_id", elapsed.alias("elapsed"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exit code, stage counts, campaign counts and ledger row count."""
    sources = Sources(spark, data_dir)
    summaries = runs.summarize_runs(
        sources.read("link_runs"),
        delivery_statuses(sources.read("job_attempts")),
        sources.read("link_ledger"),
    )
    return summaries.select(
        "run_id", "exit_code", *runs.STAGE_COUNT_COLUMNS, *runs.SUMMARY_COUNT_COLUMNS
    )


def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed, inserted and ignored row counts for each finished run's report."""
    counts = runs.with_report_counts(
        _read_finished_runs_with_insert_counts(Sources(spark, data_dir))
    )
    return counts.select(
        "run_id", "processed_rows", "inserted_rows", "ignored_rows", "audience_text"
    )


def run_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notification recipients, subject and body for each finished run."""
    sources = Sources(spark, data_dir)
    summaries = _read_finished_runs_with_insert_counts(sources).join(
        sources.read("run_settings"), "run_id", "left"
    )
    return runs.notifications(summaries, CONTEXT)


def append_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a metrics record for every finished run, and return the stored records."""
    table = Workspace.scratch(spark).metrics
    table.append(runs.metrics(_read_runs(spark, data_dir), CONTEXT))
    return table.read().drop("log_path")


def missed_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar cutoff by whether it still needs a backfill."""
    sources = Sources(spark, data_dir)
    today = CONTEXT.local_clock.date()
    return runs.missed_cutoffs(
        sources.read("cutoff_calendar"), sources.read("link_runs"), today
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by day and outcome, with a rolling seven-day failure rate."""
    return runs.compute_daily_health(_read_runs(spark, data_dir))


def replay_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rerun and replay back to its root run."""
    return runs.resolve_lineage(_read_runs(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("link_runs")


def _read_finished_runs_with_insert_counts(sources: Sources) -> DataFrame:
    insert_counts = count_rows_per_run(sources.read("link_ledger"), "inserted_rows")
    return runs.filter_finished(sources.read("link_runs")).join(
        insert_counts, "run_id", "left"
    )
