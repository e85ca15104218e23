"""Queries that write, repair and report on the audit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlink.operators import inserts, ledger, ledger_reports
from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.hot_keys import look_up
from offerlink.plans import recording
from offerlink.queries.defaults import CONTEXT, FIRST_LOAD_BEFORE
from offerlink.sources.folders import generate_unique_name, materialize
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace

_PUBLISHED_COUNTS = """
SELECT :load_no AS load_no, due_date, count(*) AS ledger_rows, count(DISTINCT run_id) AS runs,
       count(DISTINCT account_id) FILTER (WHERE upper(job_status) = 'SUCCEEDED') AS linked_accounts
FROM IDENTIFIER(:name) GROUP BY due_date
"""


def attach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the campaign's job status to each staged row, or UNKNOWN if it was never attempted."""
    sources = Sources(spark, data_dir)
    return ledger.attach_status(
        sources.read("staged_snapshots"), _read_delivery_statuses(sources)
    )


def build_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged rows to the eight-column ledger schema, without validating them."""
    sources = Sources(spark, data_dir)
    return ledger.build_rows(
        sources.read("staged_snapshots"), _read_delivery_statuses(sources), CONTEXT
    )


def split_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected staged rows separately, and return both with `reject_reason`."""
    snapshots = Sources(spark, data_dir).read("staged_snapshots")
    valid_df, rejected_df = recording.validate_snapshots(
        Workspace.scratch(spark), snapshots
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def ensure_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ledger, load historical rows into it, and return the row count per run."""
    history = Sources(spark, data_dir).read("link_ledger")
    ledger_df = recording.bootstrap_ledger(Workspace.scratch(spark), history)
    return ledger.count_rows_per_run(ledger_df, "ledger_rows")


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged runs into a copy of the ledger, and report the action taken per run."""
    sources = Sources(spark, data_dir)
    workspace = Workspace.scratch(spark)
    recording.bootstrap_ledger(workspace, sources.read("link_ledger"))
    return recording.record_undelivered(
        workspace, CONTEXT, sources.read("staged_snapshots")
    )


def publish_ledger(
    spark: SparkSession,
    data_dir: str,
    database: str = "offerlink",
    table: str | None = None,
) -> DataFrame:
    """Register a new ledger in the catalog, and query its counts via SQL after each of two loads."""
    history = Sources(spark, data_dir).read("link_ledger")
    workspace = Workspace.scratch(spark)
    table_name = workspace.ledger.publish(
        database, table or generate_unique_name("ledger").replace("-", "_")
    )
    first_load_run_ids = (
        history.filter(col("collected_at") < FIRST_LOAD_BEFORE)
        .select("run_id")
        .distinct()
    )
    counts_per_load = []
    for load_no, rows in enumerate(
        [look_up(history, first_load_run_ids, ["run_id"]), history], 1
    ):
        recording.write_ledger_rows(workspace, rows)
        counts = spark.sql(_PUBLISHED_COUNTS, {"load_no": load_no, "name": table_name})
        counts_per_load.append(materialize(counts, "counts"))
    return counts_per_load[0].union(counts_per_load[1])


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each campaign's ledger rows into batches of at most 1,000, and summarize each batch."""
    rows = (
        Sources(spark, data_dir).read("link_ledger").select("campaign_id", "account_id")
    )
    return ledger.summarize_batches(ledger.assign_batches(rows))


def ledger_insert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each run's outbox rows as JSON insert requests, with the same keys as the responses."""
    return inserts.build_insert_requests(_read_batched_outbox(Sources(spark, data_dir)))


def repair_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ledger rows lost during batch inserts, drop duplicates, and report per batch."""
    sources = Sources(spark, data_dir)
    return recording.repair_batches(
        Workspace.scratch(spark),
        _read_batched_outbox(sources),
        sources.read("link_ledger"),
        sources.read("insert_replies"),
    )


def batch_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's inserted row count from the warehouse's batch responses."""
    return inserts.batch_accounting(Sources(spark, data_dir).read("insert_replies"))


def insert_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows rejected by the warehouse, by error reason and field."""
    return inserts.count_error_reasons(Sources(spark, data_dir).read("insert_replies"))


def insert_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per run to detect lost, duplicated or unsent ledger rows."""
    sources = Sources(spark, data_dir)
    return inserts.reconcile_row_counts(
        sources.read("link_runs"),
        sources.read("insert_replies"),
        sources.read("link_ledger"),
    )


def merge_current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger into a table of each offer's latest status, and return that table."""
    ledger_df = Sources(spark, data_dir).read("link_ledger")
    return recording.merge_ledger(Workspace.scratch(spark), ledger_df)


def repair_ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unknown statuses from the job attempt history, and report those still unresolved."""
    sources = Sources(spark, data_dir)
    return recording.repair_statuses(
        Workspace.scratch(spark),
        sources.read("link_ledger"),
        _read_delivery_statuses(sources),
    )


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill audience: offers with no successful link in the ledger."""
    sources = Sources(spark, data_dir)
    return ledger_reports.pending_links(
        sources.read("audience_raw"), sources.read("link_ledger")
    )


def apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every successful link with the removal that deactivated it, if any."""
    sources = Sources(spark, data_dir)
    return ledger_reports.apply_removals(
        sources.read("link_ledger"), _read_removed_accounts(sources)
    )


def ledger_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched source offers and ledger entries per due date and campaign."""
    sources = Sources(spark, data_dir)
    return ledger_reports.coverage(
        sources.read("audience_raw"), sources.read("link_ledger")
    )


def withdrawn_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active links whose offer has since been withdrawn from the source."""
    sources = Sources(spark, data_dir)
    active_links = ledger_reports.links_in_force(
        sources.read("audience_raw"),
        sources.read("link_ledger"),
        _read_removed_accounts(sources),
    )
    return ledger_reports.withdrawn_links(active_links)


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that multiple runs linked to the same campaign and due date."""
    return ledger_reports.repeated_deliveries(
        Sources(spark, data_dir).read("link_ledger")
    )


def ledger_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked accounts and ledger rows by status, with monthly and grand total rollups."""
    return ledger_reports.status_totals(Sources(spark, data_dir).read("link_ledger"))


def account_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's successful links."""
    return ledger_reports.account_history(Sources(spark, data_dir).read("link_ledger"))


def _read_delivery_statuses(sources: Sources) -> DataFrame:
    return delivery_statuses(sources.read("job_attempts"))


def _read_batched_outbox(sources: Sources) -> DataFrame:
    return inserts.assign_run_batches(
        sources.read("ledger_outbox"), sources.read("run_settings")
    )


def _read_removed_accounts(sources: Sources) -> DataFrame:
    return ledger_reports.removed_accounts(
        sources.read("removal_files"), sources.read("job_attempts")
    )
