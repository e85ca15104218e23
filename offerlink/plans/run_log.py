"""Run tracking: validate run ids and record the start and outcome of each run."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, max_by, struct

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.functions.status import OUTCOME_LABELS, ExitCode
from offerlink.operators.runs import metrics, notifications, summarize_runs
from offerlink.sources.frames import create_empty_df
from offerlink.sources.workspace import Workspace


class RunIdInUseError(ValueError):
    """Raised when a run id is already used for a different cutoff or a replay of another run."""


@dataclass(frozen=True)
class RunReport:
    """A single run's persisted summary and the exception that terminated it, if any."""

    summary: Row
    error: Exception | None = None

    @property
    def exit_code(self) -> ExitCode:
        """0 for success, 1 for failure, 2 if there was nothing to link."""
        return ExitCode(self.summary.exit_code)


class RunLog:
    """Persists run starts, summaries, notifications and metrics for one job invocation."""

    def __init__(self, workspace: Workspace, context: RunContext):
        self.workspace = workspace
        self.context = context
        self._began = time.monotonic()

    def check_run_id(self, cutoff: date | None, source_run_id: str | None) -> None:
        """Raise unless the run id is new or restarts the same work, to avoid overwriting a run."""
        is_current_run = col("run_id") == self.context.run_id
        closed_runs = self.workspace.summaries.read(is_current_run).filter(
            col("clean_rows") > 0
        )
        prior_runs = closed_runs.unionByName(
            self.workspace.manifests.read(is_current_run), allowMissingColumns=True
        )
        is_restart = col("source_run_id").eqNullSafe(source_run_id)
        if source_run_id is None:
            is_restart &= col("cutoff_date").eqNullSafe(cutoff)
        if not prior_runs.filter(~is_restart).isEmpty():
            raise RunIdInUseError(
                f"Run id {self.context.run_id} belongs to another run"
            )

    def succeeded(self, predicate: Column) -> DataFrame:
        """Return the `run_id` of each successful run that matches `predicate`."""
        is_successful = col("status") == OUTCOME_LABELS[ExitCode.SUCCESS]
        return (
            self.workspace.metrics.read(predicate)
            .filter(is_successful)
            .select("run_id")
        )

    def start(self, runs: DataFrame) -> DataFrame:
        """Record the start of the runs before they modify any data, and return the stored rows."""
        started_runs = runs.withColumn("started_at", lit(self.context.clock))
        return self.workspace.starts.append(started_runs).drop("started_at")

    def stopped(self) -> DataFrame:
        """Return runs with no completion record for their latest start (killed or in progress)."""
        latest_start = max_by(struct(*schemas.RUN_STARTS.names), "started_at").alias(
            "start"
        )
        latest_starts = (
            self.workspace.starts.read()
            .groupBy("run_id")
            .agg(latest_start)
            .select("start.*")
        )
        completions = self.workspace.summaries.read().join(
            self.workspace.metrics.read(), "run_id", "semi"
        )
        completions = completions.select(
            col("run_id").alias("ended"), col("started_at").alias("since")
        )
        is_completed = (col("run_id") == col("ended")) & (
            col("started_at") <= col("since")
        )
        return latest_starts.join(completions, is_completed, "left_anti").drop(
            "started_at"
        )

    def close(
        self, runs: DataFrame, statuses: DataFrame, ledger: DataFrame
    ) -> DataFrame:
        """Persist and return the run summaries. Metrics are written last to mark completion."""
        workspace, context = self.workspace, self.context
        ended_at = context.clock + timedelta(seconds=time.monotonic() - self._began)
        is_replay = col("source_run_id").isNotNull()
        ended_runs = runs.withColumns(
            {
                "started_at": lit(context.clock),
                "ended_at": lit(ended_at),
                "is_replay": (
                    col("is_replay") if "is_replay" in runs.columns else is_replay
                ),
                "errored": col("errored").eqNullSafe(True),
                "run_mode": lit(context.mode),
                "run_note": lit(context.note),
                "run_user": lit(context.user),
                "target_table": lit(workspace.ledger.path),
            }
        )
        summaries = workspace.summaries.replace(
            summarize_runs(ended_runs, statuses, ledger)
        )
        log_path = lit(context.log_path)
        recipients = lit(context.success_recipients).cast("string")
        with_recipients = summaries.withColumns(
            {"success_recipients": recipients, "log_path": log_path}
        )
        workspace.notifications.replace(notifications(with_recipients, context))
        workspace.metrics.replace(
            metrics(summaries, context).withColumn("log_path", log_path)
        )
        return summaries

    def close_early(self, runs: DataFrame) -> DataFrame:
        """Close runs that ended before recording any statuses or ledger rows."""
        empty_statuses = create_empty_df(self.workspace.spark, schemas.RESULTS)
        return self.close(
            runs, empty_statuses, create_empty_df(self.workspace.spark, schemas.LEDGER)
        )

    @contextmanager
    def closing_on_failure(self, runs: DataFrame) -> Iterator[None]:
        """If the block raises, record the runs as failed and re-raise the exception."""
        try:
            yield
        except Exception:
            self.close_early(runs.withColumn("errored", lit(True)))
            raise
