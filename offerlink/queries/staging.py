"""Queries that write, read, validate and repair snapshots and campaign files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from offerlink.operators import audience, staged
from offerlink.operators.calendar import (
    lookup_due_date,
    get_valid_due_dates,
    filter_calendar,
)
from offerlink.operators.runs import count_replay_source_rows
from offerlink.operators.staged import DELIVERY
from offerlink.plans import staging
from offerlink.queries.defaults import CONTEXT
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def extract_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every cutoff's snapshot and campaign files, and return the file manifest."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    manifest = staging.stage_audience(
        workspace,
        sources.read("audience_raw"),
        _plan_runs_for_all_cutoffs(sources),
        CONTEXT.run_id,
    )
    return manifest.drop("run_id", "export", *staging.SOURCE_COUNT_COLUMNS)


def audience_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned audience for every cutoff, and return the stored rows."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    staging.save_snapshots(
        workspace, sources.read("audience_raw"), _plan_runs_for_all_cutoffs(sources)
    )
    return workspace.snapshots.read().drop("run_id")


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the snapshot for today's run without delivering it, and return the stored rows."""
    sources = Sources(spark, data_dir)
    today = CONTEXT.local_clock.date()
    due_date = lookup_due_date(sources.read("cutoff_calendar"), today)
    audience_df = audience.filter_by_due_date(sources.read("audience_raw"), due_date)
    planned_run = filter_calendar(_plan_runs_for_all_cutoffs(sources), today)
    return staging.save_snapshots(Workspace.scratch(spark), audience_df, planned_run)


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot rows available to each replay; a missing snapshot yields no rows to load."""
    sources = Sources(spark, data_dir)
    return count_replay_source_rows(
        sources.read("link_runs"), sources.read("staged_snapshots")
    )


def version_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new run's snapshot alongside past snapshots, and return the row count per run."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.snapshots.append(sources.read("staged_snapshots"))
    staging.save_snapshots(
        workspace, sources.read("audience_raw"), _plan_runs_for_all_cutoffs(sources)
    )
    return (
        workspace.snapshots.read()
        .groupBy("run_id")
        .agg(count("*").alias("snapshot_rows"))
    )


def export_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cutoff's campaign files, and return the accounts read back from them."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    snapshots = staging.save_snapshots(
        workspace, sources.read("audience_raw"), _plan_runs_for_all_cutoffs(sources)
    )
    files = staging.export(workspace, CONTEXT.run_id)
    files.write(snapshots)
    return files.read_accounts()


def distinct_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct campaigns to deliver for each staged run."""
    return staged.get_distinct_campaigns(
        Sources(spark, data_dir).read("staged_snapshots")
    )


def campaign_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned audience rows per cutoff and campaign."""
    sources = Sources(spark, data_dir)
    cutoffs = get_valid_due_dates(sources.read("cutoff_calendar"))
    cleaned = audience.clean_audiences(sources.read("audience_raw"), cutoffs)
    return audience.campaign_sizes(cleaned, ["cutoff_date"])


def campaign_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered manifest of each staged run's expected files and their sizes."""
    return audience.build_campaign_manifest(
        Sources(spark, data_dir).read("staged_snapshots"), ["run_id"]
    )


def read_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged campaign files into records, taking the campaign ID from the file name."""
    files = staged.campaign_files(Sources(spark, data_dir).read("staged_files"))
    return staged.parse_file_accounts(files, DELIVERY)


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with snapshots to find missing or unexpected files and row count mismatches."""
    sources = Sources(spark, data_dir)
    return staged.reconcile_counts(
        sources.read("staged_snapshots"), sources.read("staged_files")
    )


def repair_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staged files whose accounts differ from their snapshot, and report per file."""
    sources = Sources(spark, data_dir)
    return staging.repair_files(
        Workspace.scratch(spark),
        sources.read("staged_snapshots"),
        sources.read("staged_files"),
    )


def snapshot_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each rerun's audience snapshot against that of its source run."""
    sources = Sources(spark, data_dir)
    return staged.diff_snapshot_versions(
        sources.read("link_runs"), sources.read("staged_snapshots")
    )


def _plan_runs_for_all_cutoffs(sources: Sources) -> DataFrame:
    return get_valid_due_dates(sources.read("cutoff_calendar")).withColumn(
        "run_id", lit(CONTEXT.run_id)
    )
