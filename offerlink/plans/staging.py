"""Stage an audience for delivery by writing its snapshot, campaign files and manifest."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from offerlink import schemas
from offerlink.functions.account_csv import campaign_file_name
from offerlink.operators import staged
from offerlink.operators.audience import build_campaign_manifest, clean_audiences
from offerlink.operators.hot_keys import look_up
from offerlink.operators.staged import DELIVERY
from offerlink.sources.campaign_files import (
    CUTOFF_PARTITION_SCHEMA,
    CampaignFiles,
    build_campaign_folder_path,
)
from offerlink.sources.folders import generate_unique_name, materialize
from offerlink.sources.frames import pad_to_schema
from offerlink.sources.workspace import Workspace

log = logging.getLogger(__name__)

EXPORT_FOLDER = "campaign_files"
SOURCE_COUNT_COLUMNS = ["calendar_rows", "raw_rows"]


def save_snapshots(
    workspace: Workspace, audience: DataFrame, runs: DataFrame
) -> DataFrame:
    """Persist the cleaned audience for each `run_id`, `cutoff_date` and `due_date` in `runs`."""
    cutoffs = runs.select("run_id", "cutoff_date", "due_date")
    return workspace.snapshots.replace(clean_audiences(audience, cutoffs), runs)


def stage_audience(
    workspace: Workspace, audience: DataFrame, runs: DataFrame, label: str
) -> DataFrame:
    """Stage the cutoffs in `runs` (one row per cutoff) and return the persisted file manifest.

    Files are written from the persisted snapshot, so the two stay consistent even if the source
    changes during staging. Restaging a run id overwrites only that run's staged data. The manifest
    includes the runs' `calendar_rows` and `raw_rows`, if present, so a restart can report them.
    """
    snapshots = save_snapshots(workspace, audience, runs)
    export_name = generate_unique_name(label)
    files = export(workspace, export_name)
    files.write(snapshots)
    source_counts = pad_to_schema(runs, schemas.PLANNED_RUNS).select(
        "run_id", "cutoff_date", *SOURCE_COUNT_COLUMNS
    )
    manifest = (
        build_campaign_manifest(snapshots, ["run_id", "cutoff_date", "due_date"])
        .join(source_counts, ["run_id", "cutoff_date"])
        .join(files.count_records(), files.layout.names, "left")
        .withColumn("export", lit(export_name))
    )
    manifest = workspace.manifests.replace(manifest, runs)
    log_count_mismatches(manifest)
    return manifest


def export(
    workspace: Workspace,
    name: str,
    partition_schema: StructType = CUTOFF_PARTITION_SCHEMA,
) -> CampaignFiles:
    """Return a handle to the campaign files of the named export in the workspace."""
    return CampaignFiles(
        workspace.spark, workspace.path(f"{EXPORT_FOLDER}/{name}"), partition_schema
    )


def log_count_mismatches(manifest: DataFrame) -> None:
    """Warn if any file's record count differs from its snapshot. This does not fail the run."""
    mismatch_count = manifest.filter(
        ~col("file_records").eqNullSafe(col("snapshot_rows"))
    ).count()
    if mismatch_count:
        log.warning(
            "%d campaign files do not match their snapshot; see the manifest",
            mismatch_count,
        )


def list_existing_files(workspace: Workspace, manifest: DataFrame) -> DataFrame:
    """Return the manifest's files that were found on disk, each with its `folder` path."""
    folder = build_campaign_folder_path(
        concat_ws("/", lit(workspace.path(EXPORT_FOLDER)), "export")
    )
    existing_files = manifest.filter(col("file_records").isNotNull())
    return existing_files.select(*DELIVERY, "file_name", folder.alias("folder"))


def recount_file_records(workspace: Workspace, manifest: DataFrame) -> DataFrame:
    """Recompute `file_records` for a single previous run's manifest; missing files get null."""
    export_name, cutoff = manifest.select("export", "cutoff_date").first()
    files = export(workspace, export_name)
    record_counts = files.count_records().filter(col("cutoff_date") == cutoff)
    return manifest.drop("file_records").join(record_counts, files.layout.names, "left")


def get_staged_runs(manifest: DataFrame) -> DataFrame:
    """Return the dates and source row counts recorded when each run was staged."""
    return manifest.select(
        "run_id", "cutoff_date", "due_date", *SOURCE_COUNT_COLUMNS
    ).distinct()


def parse_staged_records(staged_files: DataFrame) -> DataFrame:
    """Parse the campaign files into one row per record, with its run, campaign and account."""
    return staged.parse_file_accounts(
        staged.campaign_files(staged_files), DELIVERY
    ).drop("record_no")


def repair_files(
    workspace: Workspace, snapshots: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """Persist a copy of the staged files, rebuilding any that differ from their snapshot.

    Returns the pre-repair comparison. The copy has the same columns as the staged files, regardless
    of file size. If a file is too large for a single Spark value, this raises and writes nothing.
    """
    comparison = staged.compare_accounts(snapshots, parse_staged_records(staged_files))
    comparison = materialize(comparison, "comparison")
    mismatched_keys = comparison.filter(col("action") == "rebuilt").select(DELIVERY)
    rebuilt_files = staged.render_files(look_up(snapshots, mismatched_keys, DELIVERY))

    file_name = campaign_file_name(col("campaign_id")).alias("file_name")
    replaced_keys = mismatched_keys.select("run_id", file_name)
    unchanged_files = staged_files.join(
        replaced_keys, replaced_keys.columns, "left_anti"
    )
    workspace.repaired_files.replace(
        unchanged_files.unionByName(
            rebuilt_files.select("run_id", file_name, "csv_text")
        )
    )
    return comparison
