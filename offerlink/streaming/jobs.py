"""Structured Streaming jobs for a workspace.

No job sets a watermark. Source rows can arrive weeks late and must still count exactly once, so
state is retained indefinitely, in RocksDB or in the output table itself. Each job checkpoints to
the workspace and writes to an idempotent sink, so a restart neither loses nor duplicates data.
Static inputs, such as the calendar, are snapshotted when a job starts.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.functions.clock import truncate_to_utc_week
from offerlink.operators import attempts as attempt_ops
from offerlink.operators import audience as audience_ops
from offerlink.operators import ledger as ledger_ops
from offerlink.operators import staged
from offerlink.operators.attempts import LOG_LINE_KEY
from offerlink.operators.dispatch import Runner
from offerlink.operators.hot_keys import look_up, unseen
from offerlink.plans.delivery import deliver_staged
from offerlink.sources import folders
from offerlink.sources.tables import Table
from offerlink.sources.workspace import Workspace

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Streams:
    """Starts streaming jobs that write to a workspace.

    With an `interval` such as "1 minute", a job runs on a processing-time trigger. Without one, it
    uses the `availableNow` trigger to process the data that arrived since its last run, then stops.
    """

    def __init__(self, workspace: Workspace, interval: str | None = None):
        self.workspace = workspace
        self.interval = interval

    def clean_audience(self, audience: DataFrame, cutoffs: DataFrame) -> StreamingQuery:
        """Append each cutoff's distinct account-campaign pairs to `workspace.live_snapshot`.

        The audience is too large to duplicate in the state store. Instead, each micro-batch is
        cleaned, deduplicated and anti-joined against the existing rows for its own due dates only.
        A replayed batch therefore appends nothing.
        """
        table = self.workspace.live_snapshot
        cutoffs = self._pin(cutoffs, "cutoffs")

        def append_new_pairs(batch_df: DataFrame, _: int) -> None:
            pairs = audience_ops.clean_audiences(batch_df, cutoffs)
            if not table.is_new():
                pairs = folders.materialize(pairs, "pairs")
                existing = table.read_days(
                    pairs.agg(collect_set("due_date")).first()[0]
                )
                pairs = unseen(
                    pairs, existing, ["cutoff_date", "account_id", "campaign_id_raw"]
                )
            table.append(pairs)

        return self._each_batch(audience, "live_snapshot", append_new_pairs)

    def campaign_volumes(self, audience: DataFrame) -> StreamingQuery:
        """Upsert the loaded row count per due date and campaign into `workspace.volumes`."""
        return self._upsert(
            audience_ops.campaign_volumes(audience), self.workspace.volumes
        )

    def dispatch_files(self, staged_files: DataFrame, runner: Runner) -> StreamingQuery:
        """Deliver each campaign file on arrival and write the outcome to `workspace.deliveries`."""

        def deliver_batch(batch_df: DataFrame, _: int) -> None:
            deliveries = staged.get_distinct_campaigns(staged.campaign_files(batch_df))
            deliver_staged(self.workspace, runner, deliveries, batch_df)

        return self._each_batch(staged_files, "dispatch", deliver_batch)

    def append_ledger(
        self, snapshots: DataFrame, statuses: DataFrame, context: RunContext
    ) -> StreamingQuery:
        """Append staged rows with their status to the ledger, routing invalid rows to rejects."""
        statuses = self._pin(statuses, "statuses")

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is persisted in the checkpoint, so it makes batch IDs unique per stream.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            ledger_rows = ledger_ops.build_rows(batch_df, statuses, context)
            valid, rejects = ledger_ops.split_invalid(ledger_rows)
            self.workspace.ledger.append(valid, f"{query_id}_{batch_id}")
            self.workspace.rejects.append(rejects, f"{query_id}_{batch_id}")

        self.workspace.ledger.create()
        return self._each_batch(snapshots, "ledger", append_batch)

    def delivery_states(self, attempts: DataFrame) -> StreamingQuery:
        """Upsert each delivery's state into `workspace.states`, handling out-of-order attempts."""
        return self._upsert(
            attempt_ops.delivery_states(attempts), self.workspace.states
        )

    def hourly_failures(self, attempts: DataFrame) -> StreamingQuery:
        """Upsert the runner's hourly failure rate into `workspace.failure_hours`."""
        return self._upsert(
            attempt_ops.hourly_failures(attempts), self.workspace.failure_hours
        )

    def tag_log_lines(
        self, attempts: DataFrame, log_lines: DataFrame
    ) -> StreamingQuery:
        """Append log lines enriched with their attempt's run and campaign, in any arrival order.

        The query is stateless. Each micro-batch is joined to the stored attempt starts, and only
        lines that arrive before their attempt are buffered in a pending table. A line is logged
        within minutes of its attempt's start, so a batch reads only its own and adjacent weeks.
        """
        events = attempts.select(schemas.ATTEMPT_STARTS.names[:-1]).unionByName(
            log_lines, True
        )
        events = events.withColumn(
            "week", truncate_to_utc_week(coalesce("started_at", "logged_at"))
        )
        return self._each_batch(
            events, "tagged_lines", lambda df, _: self._tag_batch(df)
        )

    def tagged_lines(self) -> DataFrame:
        """Return the enriched log lines written by `tag_log_lines` so far."""
        return self.workspace.tagged_lines.read().drop("week")

    def _tag_batch(self, events: DataFrame) -> None:
        workspace = self.workspace
        events = folders.materialize(events.distinct(), "events")
        batch_weeks = events.agg(collect_set("week")).first()[0]
        weeks = {
            week + timedelta(weeks=offset)
            for week in batch_weeks
            for offset in (-1, 0, 1)
        }

        def drop_existing(df: DataFrame, table: Table, key: list[str]) -> DataFrame:
            return unseen(df.select(table.schema.names), table.read_days(weeks), key)

        starts = events.dropna(subset="started_at")
        lines = events.dropna(subset="line_no")
        starts = drop_existing(starts, workspace.attempt_starts, ["attempt_id"])
        lines = drop_existing(lines, workspace.waiting_lines, LOG_LINE_KEY)
        all_starts = workspace.attempt_starts.read_days(weeks).unionByName(starts)
        matched_pending = attempt_ops.tag_log_lines(
            starts, workspace.waiting_lines.read_days(weeks)
        )
        enriched = attempt_ops.tag_log_lines(all_starts, lines).unionByName(
            matched_pending
        )
        # Write starts last: until they are stored, a replayed batch still emits their pending lines.
        workspace.tagged_lines.append(
            drop_existing(enriched, workspace.tagged_lines, LOG_LINE_KEY)
        )
        workspace.waiting_lines.append(
            look_up(lines, all_starts, ["attempt_id"], "left_anti")
        )
        workspace.attempt_starts.append(starts)

    def _pin(self, df: DataFrame, label: str) -> DataFrame:
        """Snapshot a static input to the workspace, since scratch space may expire mid-stream."""
        path = self.workspace.path(f"pinned/{folders.generate_unique_name(label)}")
        return folders.write_and_read(df, path)

    def _upsert(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Upsert changed rows. They hold full aggregates, not deltas, so replays are idempotent."""
        name = table.path.rpartition("/")[2]
        return self._each_batch(
            df, name, lambda batch_df, _: table.replace(batch_df), "update"
        )

    def _each_batch(
        self, df: DataFrame, name: str, batch_fn: Callable, output_mode: str = "append"
    ) -> StreamingQuery:
        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(batch_fn), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.workspace.path(f"checkpoints/{name}")
        )
        with _use_rocksdb_state_store(self.workspace.spark):
            return writer.trigger(**trigger).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    if _STATE_STORE_PROVIDER_KEY not in unset_keys:
        unset_keys = []
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
