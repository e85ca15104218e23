"""The end-to-end link job: daily runs, backfills, replays and recovery of interrupted runs."""

import logging
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    when,
    zeroifnull,
)

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.functions.status import SUCCEEDED
from offerlink.operators import staged
from offerlink.operators.attempts import delivery_statuses
from offerlink.operators.audience import (
    campaign_sizes,
    count_raw_rows,
    filter_by_due_date,
)
from offerlink.operators.calendar import filter_calendar, resolve_cutoffs
from offerlink.operators.dispatch import Runner
from offerlink.operators.hot_keys import look_up
from offerlink.operators.runs import with_cutoff
from offerlink.operators.staged import DELIVERY
from offerlink.plans import staging
from offerlink.plans.delivery import deliver, read_tries
from offerlink.plans.recording import record
from offerlink.plans.run_log import RunLog, RunReport
from offerlink.sources.folders import file_by_file, materialize
from offerlink.sources.frames import (
    create_empty_df,
    create_single_row_df,
    pad_to_schema,
)
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunState:
    """Current state of a single run, corresponding to one row of `schemas.PLANNED_RUNS`."""

    run_id: str
    cutoff_text: str | None
    source_run_id: str | None
    cutoff_date: date | None = None
    due_date: date | None = None
    calendar_rows: int | None = None
    raw_rows: int | None = None
    clean_rows: int | None = None
    errored: bool = False


class LinkJob:
    """Stages audiences, delivers their files, records every account and reports on each run.

    Every step operates on a DataFrame of runs, so a daily run and a multi-year backfill share the
    same plan, and the number of Spark jobs does not grow with the number of cutoffs.
    """

    def __init__(
        self, workspace: Workspace, runner: Runner, context: RunContext | None = None
    ):
        self.spark = workspace.spark
        self.workspace = workspace
        self.runner = runner
        self.context = context or RunContext()
        self._run_log = RunLog(workspace, self.context)

    def run(
        self, sources: Sources, cutoff: str | None = None, replay_of: str | None = None
    ) -> RunReport:
        """Process one cutoff (today's by default), or replay the run given by `replay_of`.

        A summary, a notification and a metrics record are stored regardless of outcome. A replay
        reads no sources and requires an explicit run id, so a stale audience is never sent by
        default.

        A restarted run reuses its completed staging output and row counts even if the sources have
        since changed, because some of its files may already have been sent.
        """
        state = _RunState(self.context.run_id, cutoff, replay_of)
        if replay_of is None:
            state = replace(state, cutoff_date=self._parse_cutoff(cutoff))
        self._run_log.check_run_id(state.cutoff_date, replay_of)
        try:
            run_filter = col("run_id") == state.run_id
            if replay_of is not None:
                summary = self._replay_one(state)
            elif staged_run := staging.get_staged_runs(
                self.workspace.manifests.read(run_filter)
            ).first():
                state = replace(state, **staged_run.asDict())
                summary = self._finish_staged(
                    self._run_log.start(self._as_table(state)), run_filter
                )
            else:
                state = _with_due_date(state, sources)
                summary = self._link_one(state, sources)
            return RunReport(summary.first())
        except Exception as error:
            log.exception("Run %s failed", state.run_id)
            failed_run = self._as_table(replace(state, errored=True))
            return RunReport(self._run_log.close_early(failed_run).first(), error)

    def backfill(self, sources: Sources) -> DataFrame:
        """Process every cutoff in the calendar, each as the run `<run id>@<cutoff>`.

        Returns the run summaries. Restarting with the same run id skips successful runs and
        deliveries that are already recorded.
        """
        prefix = f"{self.context.run_id}@"
        backfill_filter = col("run_id").startswith(prefix)
        cutoff_text = col("cutoff_date").cast("string")
        runs = resolve_cutoffs(sources.read("cutoff_calendar")).withColumns(
            {
                "run_id": concat(lit(prefix), cutoff_text),
                "cutoff_text": cutoff_text,
                "errored": col("due_date").isNull(),
            }
        )
        # Safe to collect to the driver: there is at most one id per calendar day.
        succeeded_ids = (
            self._run_log.succeeded(backfill_filter)
            .agg(collect_list("run_id"))
            .first()[0]
        )
        pending_filter = backfill_filter & ~col("run_id").isin(succeeded_ids)
        staged_runs = staging.get_staged_runs(
            self.workspace.manifests.read(pending_filter)
        )
        staged_runs = pad_to_schema(
            staged_runs.withColumn("cutoff_text", cutoff_text), schemas.PLANNED_RUNS
        )
        new_runs = pad_to_schema(
            runs.filter(pending_filter), schemas.PLANNED_RUNS
        ).join(staged_runs, "run_id", "left_anti")
        runs = self._run_log.start(new_runs.unionByName(staged_runs))
        with self._run_log.closing_on_failure(runs):
            audience = sources.read("audience_raw")
            new_runs = _with_raw_row_count(
                runs.join(staged_runs, "run_id", "left_anti"), audience
            )
            new_runs = materialize(new_runs, "runs")
            staging.stage_audience(
                self.workspace, audience, new_runs, self.context.run_id
            )
            self._finish_staged(new_runs.unionByName(staged_runs), pending_filter)
        return self.workspace.summaries.read(backfill_filter)

    def replay(
        self,
        snapshots: DataFrame,
        staged_files: DataFrame,
        only: DataFrame | None = None,
        suffix: str = "_replay",
    ) -> DataFrame:
        """Deliver and record saved runs again, each under its original id plus `suffix`.

        Replays all runs, or those whose `run_id` is in `only`; a run without a snapshot ends with
        `NO_DATA`. Every campaign is sent, regardless of its outcome in the source run. Reusing a
        suffix restarts that replay. Returns the replay summaries.
        """
        if only is not None:
            snapshots = look_up(snapshots, only, ["run_id"], "left_semi")
        campaign_counts = materialize(campaign_sizes(snapshots, ["run_id"]), "sizes")
        replay_id = concat("run_id", lit(suffix))
        runs = (campaign_counts if only is None else only).select(
            replay_id.alias("run_id"), col("run_id").alias("source_run_id")
        )
        runs = self._run_log.start(pad_to_schema(runs.distinct(), schemas.PLANNED_RUNS))
        with self._run_log.closing_on_failure(runs):
            return self._send_and_record(
                runs,
                snapshots.withColumn("run_id", replay_id),
                campaign_counts.withColumn("run_id", replay_id),
                staged.campaign_files(staged_files).withColumn("run_id", replay_id),
            )

    def resume(
        self,
        runs: DataFrame,
        snapshots: DataFrame,
        staged_files: DataFrame,
        attempts: DataFrame,
    ) -> DataFrame:
        """Resume interrupted runs, sending only the campaigns without a successful attempt.

        Successful attempts stored in this workspace also count, so resuming again retries only the
        failures. Runs with a snapshot are then closed. Returns the action taken and the ledger row
        count for each of their campaigns.
        """
        stopped_runs = runs.filter(col("ended_at").isNull())
        files = staged.campaign_files(staged_files).join(
            stopped_runs, "run_id", "left_semi"
        )
        stopped_snapshots = materialize(
            snapshots.join(stopped_runs, "run_id", "left_semi"), "snapshots"
        )
        return self._resume(stopped_runs, stopped_snapshots, files, attempts)

    def resume_own(self) -> DataFrame:
        """Resume this workspace's runs that were killed after staging. See `resume`.

        Must not run concurrently with any other run. A run killed before staging completed has
        sent nothing, and should be restarted with the same run id instead.
        """
        workspace = self.workspace
        stopped_runs = materialize(self._run_log.stopped(), "stopped")
        run_id_mapping = stopped_runs.select(
            coalesce("source_run_id", "run_id"), "run_id"
        )
        run_id_mapping = run_id_mapping.toDF("run_id", "resumed")

        def map_to_stopped_runs(df: DataFrame) -> DataFrame:
            joined = df.join(run_id_mapping, "run_id").drop("run_id")
            return joined.withColumnRenamed("resumed", "run_id")

        manifest = materialize(
            map_to_stopped_runs(workspace.manifests.read()), "manifest"
        )
        snapshots = map_to_stopped_runs(workspace.snapshots.read()).join(
            manifest, "run_id", "left_semi"
        )
        raw_rows = when(col("source_run_id").isNull(), col("raw_rows"))
        raw_counts = manifest.groupBy("run_id").agg(F.max("raw_rows").alias("raw_rows"))
        return self._resume(
            stopped_runs.drop("raw_rows")
            .join(raw_counts, "run_id")
            .withColumn("raw_rows", raw_rows),
            materialize(snapshots, "snapshots"),
            staging.list_existing_files(workspace, manifest),
            create_empty_df(self.spark, schemas.ATTEMPTS),
        )

    def _resume(
        self,
        stopped_runs: DataFrame,
        snapshots: DataFrame,
        files: DataFrame,
        attempts: DataFrame,
    ) -> DataFrame:
        stored_attempts = read_tries(self.workspace, stopped_runs, "run_id")
        attempts = attempts.unionByName(stored_attempts, allowMissingColumns=True)
        statuses = delivery_statuses(
            attempts.join(stopped_runs, "run_id", "left_semi"), None
        )
        date_aggs = [F.max(name).alias(name) for name in ("cutoff_date", "due_date")]
        campaigns = (
            snapshots.groupBy(DELIVERY)
            .agg(count("*").alias("clean_rows"), *date_aggs)
            .join(statuses, DELIVERY, "left")
            .withColumn("kept", col("status").eqNullSafe(SUCCEEDED))
            .drop("status")
        )
        campaigns = materialize(campaigns, "campaigns")

        is_delivered = col("kept")
        attempt_count = col("tries")
        outcomes = (
            deliver(
                self.workspace,
                self.runner,
                campaigns.filter(~is_delivered),
                files,
                afresh=True,
            )
            .unionByName(campaigns.filter(is_delivered), allowMissingColumns=True)
            .fillna({"status": SUCCEEDED, "tries": 0, "log": ""})
        )
        statuses = self._save_results(outcomes)
        ledger = record(self.workspace, self.context, snapshots, statuses)
        run_totals = campaigns.groupBy("run_id").agg(
            F.sum("clean_rows").alias("clean_rows"), *date_aggs
        )
        finished_runs = stopped_runs.drop(*run_totals.columns[1:]).join(
            run_totals, "run_id"
        )
        self._run_log.close(
            finished_runs.withColumn("errored", lit(False)), statuses, ledger
        )

        action = (
            when(is_delivered, "kept")
            .when(attempt_count == 0, "no_file")
            .otherwise("sent")
        )
        return outcomes.join(
            campaign_sizes(ledger, ["run_id"]), DELIVERY, "left"
        ).select(
            *DELIVERY,
            action.alias("action"),
            col("status").alias("job_status"),
            attempt_count,
            zeroifnull("snapshot_rows").alias("ledger_rows"),
        )

    def _parse_cutoff(self, cutoff_text: str | None) -> date | None:
        run_df = create_single_row_df(
            self.spark,
            schemas.RUNS,
            cutoff_text=cutoff_text,
            started_at=self.context.clock,
        )
        return with_cutoff(run_df, self.context.zone).first().cutoff_date

    def _as_table(self, state: _RunState) -> DataFrame:
        return create_single_row_df(self.spark, schemas.PLANNED_RUNS, **asdict(state))

    def _link_one(self, state: _RunState, sources: Sources) -> DataFrame:
        if state.due_date is None:
            return self._run_log.close_early(self._as_table(state))
        audience = filter_by_due_date(sources.read("audience_raw"), state.due_date)
        runs = self._run_log.start(
            self._as_table(replace(state, raw_rows=audience.count()))
        )
        staging.stage_audience(self.workspace, audience, runs, state.run_id)
        return self._finish_staged(runs, col("run_id") == state.run_id)

    def _finish_staged(self, runs: DataFrame, run_filter: Column) -> DataFrame:
        """Deliver, record and close `runs`, using `run_filter` to select their staged rows."""
        manifest = self.workspace.manifests.read(run_filter)
        files = staging.list_existing_files(self.workspace, manifest)
        snapshots = self.workspace.snapshots.read(run_filter)
        return self._send_and_record(
            runs, snapshots, manifest, files, bounded_files=True
        )

    def _replay_one(self, state: _RunState) -> DataFrame:
        """Replay a run of this workspace from the files that are still on disk."""
        workspace = self.workspace
        source_filter = col("run_id") == state.source_run_id
        manifest = workspace.manifests.read(source_filter).withColumn(
            "run_id", lit(state.run_id)
        )
        dates = manifest.select("cutoff_date", "due_date").distinct().take(2)
        if not dates:
            return self._run_log.close_early(
                self._as_table(replace(state, clean_rows=0))
            )
        if len(dates) > 1:
            raise ValueError(
                "A run that staged several cutoffs cannot be replayed as one"
            )

        manifest = materialize(
            staging.recount_file_records(workspace, manifest), "manifest"
        )
        staging.log_count_mismatches(manifest)
        return self._send_and_record(
            self._run_log.start(self._as_table(replace(state, **dates[0].asDict()))),
            workspace.snapshots.read(source_filter).withColumn(
                "run_id", lit(state.run_id)
            ),
            manifest,
            staging.list_existing_files(workspace, manifest),
        )

    def _send_and_record(
        self,
        runs: DataFrame,
        snapshots: DataFrame,
        campaign_counts: DataFrame,
        files: DataFrame,
        bounded_files: bool = False,
    ) -> DataFrame:
        """Deliver the files, write the ledger and close the runs.

        `campaign_counts` holds the `snapshot_rows` of each delivery.

        The ledger write sorts each task's entire input. Set `bounded_files` when the snapshots are
        stored in bounded-size files, as written by staging; each task then reads only one file.
        """
        statuses = self._save_results(
            deliver(self.workspace, self.runner, campaign_counts, files)
        )
        with file_by_file(self.workspace.spark) if bounded_files else nullcontext():
            ledger = record(self.workspace, self.context, snapshots, statuses)
        clean_counts = campaign_counts.groupBy("run_id").agg(
            F.sum("snapshot_rows").alias("clean_rows")
        )
        clean_rows = when(col("errored"), None).otherwise(zeroifnull("clean_rows"))
        runs_with_counts = runs.drop("clean_rows").join(clean_counts, "run_id", "left")
        return self._run_log.close(
            runs_with_counts.withColumn("clean_rows", clean_rows), statuses, ledger
        )

    def _save_results(self, outcomes: DataFrame) -> DataFrame:
        """Store each campaign's status and log, and return the stored statuses."""
        results = self.workspace.results.replace(outcomes)
        return results.select("run_id", col("campaign_id").cast("long"), "status")


def _with_raw_row_count(runs: DataFrame, audience: DataFrame) -> DataFrame:
    raw_rows = when(col("due_date").isNotNull(), zeroifnull("raw_rows"))
    runs_with_counts = runs.drop("raw_rows").join(
        count_raw_rows(audience), "due_date", "left"
    )
    return runs_with_counts.withColumn("raw_rows", raw_rows)


def _with_due_date(state: _RunState, sources: Sources) -> _RunState:
    """Look up the run's due date in the calendar.

    A cutoff missing from the calendar means no data; an unparseable date marks the run as failed.
    """
    if state.cutoff_date is None:
        log.error("The cutoff %r is not a real year-month-day date", state.cutoff_text)
        return replace(state, errored=True)
    calendar = filter_calendar(sources.read("cutoff_calendar"), state.cutoff_date)
    cutoff_row = resolve_cutoffs(calendar).first()
    if cutoff_row is None:
        return replace(state, calendar_rows=0)
    if cutoff_row.due_date is None:
        log.error(
            "The due date %r of cutoff %s is unreadable",
            cutoff_row.due_text,
            state.cutoff_date,
        )
        return replace(state, calendar_rows=cutoff_row.calendar_rows, errored=True)
    return replace(
        state, calendar_rows=cutoff_row.calendar_rows, due_date=cutoff_row.due_date
    )
