"""Entry points for the end-to-end link job and its delivery and recording stages."""

from pyspark.sql import DataFrame, SparkSession

from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.dispatch import summarize_wait_times
from offerlink.operators.staged import DELIVERY, campaign_files, get_distinct_campaigns
from offerlink.plans.delivery import deliver_removals, deliver_staged
from offerlink.plans.link import LinkJob
from offerlink.plans.recording import record
from offerlink.plans.removal import remove_withdrawn
from offerlink.queries.defaults import CONTEXT
from offerlink.sources.folders import materialize
from offerlink.sources.inputs import Sources
from offerlink.sources.recorded_runner import (
    accepting_runner,
    create_campaign_runner,
    create_removal_runner,
    create_timed_runner,
)
from offerlink.sources.workspace import Workspace


def link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for today's cutoff and return the persisted ledger."""
    sources = Sources(spark, data_dir)
    job = _create_simulated_job(sources)
    report = job.run(sources)
    if report.error:
        raise report.error
    return job.workspace.ledger.read()


def link_campaigns_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every cutoff in the calendar and return each run's summary."""
    sources = Sources(spark, data_dir)
    summaries = _create_simulated_job(sources).backfill(sources)
    return summaries.select(
        "cutoff_date",
        "due_date",
        "exit_code",
        "calendar_rows",
        "raw_rows",
        "clean_rows",
        "campaigns_total",
        "campaigns_ok",
        "campaigns_ko",
        "inserted_rows",
    )


def replay_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay delivery and recording for every saved run and return the resulting ledger rows."""
    sources = Sources(spark, data_dir)
    job = _create_simulated_job(sources)
    job.replay(sources.read("staged_snapshots"), sources.read("staged_files"))
    return job.workspace.ledger.read()


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted runs and return each campaign's action: `kept`, `sent` or `no_file`."""
    sources = Sources(spark, data_dir)
    return _create_simulated_job(sources).resume(
        sources.read("link_runs"),
        sources.read("staged_snapshots"),
        sources.read("staged_files"),
        sources.read("job_attempts"),
    )


def dispatch_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each staged campaign's file; return its status, attempt and record counts and log."""
    sources = Sources(spark, data_dir)
    outcomes = deliver_staged(
        Workspace.scratch(spark),
        create_campaign_runner(sources.read("runner_replies")),
        get_distinct_campaigns(sources.read("staged_snapshots")),
        sources.read("staged_files"),
    )
    return outcomes.drop("file_bytes")


def dispatch_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each removal file and return its outcome, attempt count and record count."""
    sources = Sources(spark, data_dir)
    runner = create_removal_runner(sources.read("job_attempts"))
    return deliver_removals(
        Workspace.scratch(spark), runner, sources.read("removal_files")
    )


def enforce_try_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each staged file with a ten-minute timeout per attempt and return its wait time."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    files = sources.read("staged_files")
    runner = create_timed_runner(sources.read("job_attempts"))
    deliver_staged(
        workspace, runner, get_distinct_campaigns(campaign_files(files)), files
    )
    return summarize_wait_times(workspace.tries.read(), DELIVERY)


def remove_withdrawn_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove accounts with withdrawn offers, relink their valid offers, and return the outcomes."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    link_runner = create_campaign_runner(sources.read("runner_replies"))
    outcomes = remove_withdrawn(
        workspace, CONTEXT, sources, accepting_runner(), link_runner
    )
    return outcomes.select("due_date", "campaign_id", "account_id", "outcome", "tries")


def record_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each staged account with its campaign's job status and return the persisted ledger."""
    sources = Sources(spark, data_dir)
    statuses = materialize(delivery_statuses(sources.read("job_attempts")), "statuses")
    return record(
        Workspace.scratch(spark), CONTEXT, sources.read("staged_snapshots"), statuses
    )


def _create_simulated_job(sources: Sources) -> LinkJob:
    runner = create_campaign_runner(sources.read("runner_replies"))
    return LinkJob(Workspace.scratch(sources.spark), runner, CONTEXT)
