"""Root directory and output tables shared by all jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offerlink import schemas
from offerlink.sources import folders
from offerlink.sources.campaign_files import RECORDS_PER_PIECE
from offerlink.sources.tables import JournaledTable, Table


class Workspace:
    """All output tables under one root, on a file system accessible to every executor.

    Each table is declared with its upsert key: writing the same key again replaces its rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        table = self.table

        self.starts = table("starts", schemas.RUN_STARTS, "run_id")
        self.snapshots = Table(
            spark,
            self.path("snapshots"),
            schemas.SNAPSHOT,
            rows_per_file=RECORDS_PER_PIECE,
        )
        self.manifests = table("manifests", schemas.MANIFEST, "run_id")
        self.tries = JournaledTable(spark, self.path("tries"), schemas.TRIES)
        self.deliveries = table(
            "deliveries", schemas.DELIVERIES, "run_id", "campaign_id"
        )
        self.removals = table("removals", schemas.REMOVALS, "removal_id")
        self.results = table("results", schemas.RESULTS, "run_id")
        self.ledger = table("link_ledger", schemas.LEDGER, "run_id", day="due_date")
        self.rejects = table("rejects", schemas.REJECTS, "run_id")
        self.summaries = table("summaries", schemas.SUMMARY, "run_id")
        self.metrics = table("metrics", schemas.METRICS, "run_id")
        self.notifications = table("notifications", schemas.NOTIFICATIONS, "run_id")
        self.removal_plans = table("removal_plans", schemas.REMOVAL_PLANS, "run_id")
        self.removal_outcomes = table(
            "removal_outcomes", schemas.REMOVAL_OUTCOMES, "run_id"
        )

        self.valid_rows = table("valid_rows", schemas.SNAPSHOT, "run_id")
        self.invalid_rows = table("invalid_rows", schemas.SNAPSHOT_REJECTS, "run_id")
        self.current_links = table("current_links", schemas.CURRENT_LINKS, "due_date")
        self.repaired_files = table("repaired_files", schemas.STAGED_FILES, "run_id")
        self.quarantine = table(
            "audience_quarantine", schemas.AUDIENCE_QUARANTINE, "due_date"
        )
        self.query_rows = table("query_rows", schemas.QUERY_ROWS, "query_id")
        self.query_quarantine = table(
            "query_quarantine", schemas.QUERY_QUARANTINE, "query_id"
        )
        self.reach = table("reach", schemas.REACH_SKETCHES, "campaign_id", "due_month")

        self.live_snapshot = self._by_date(
            "live_snapshot", schemas.LIVE_SNAPSHOT, "due_date"
        )
        self.volumes = table(
            "volumes", schemas.CAMPAIGN_VOLUMES, "due_date", "campaign_id"
        )
        self.states = table(
            "delivery_states", schemas.DELIVERY_STATES, "run_id", "campaign_id"
        )
        self.failure_hours = table(
            "failure_hours", schemas.HOURLY_FAILURES, "hour_start"
        )
        self.attempt_starts = self._by_date(
            "attempt_starts", schemas.ATTEMPT_STARTS, "week"
        )
        self.waiting_lines = self._by_date(
            "waiting_lines", schemas.PENDING_LOG_LINES, "week"
        )
        self.tagged_lines = self._by_date(
            "tagged_lines", schemas.ENRICHED_LOG_LINES, "week"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """A new, empty workspace under `spark.checkpoint.dir`."""
        return cls(spark, folders.scratch_path(spark, "workspace"))

    def table(
        self, name: str, schema: StructType, *key: str, day: str | None = None
    ) -> Table:
        """Return a handle to the named table in this workspace."""
        return Table(self.spark, self.path(name), schema, key, day)

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this workspace."""
        return f"{self.root}/{name}"

    def _by_date(self, name: str, schema: StructType, date_col: str) -> Table:
        return self.table(name, schema, date_col, day=date_col)
