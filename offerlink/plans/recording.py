"""Writing and maintaining the audit ledger and its derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.operators import inserts
from offerlink.operators import ledger as ledger_ops
from offerlink.operators.staged import DELIVERY
from offerlink.sources.folders import materialize
from offerlink.sources.frames import create_empty_df
from offerlink.sources.tables import Table
from offerlink.sources.workspace import Workspace


def bootstrap_ledger(workspace: Workspace, history: DataFrame) -> DataFrame:
    """Create the ledger if it does not exist, seed it with historical rows, and return it.

    This operation is idempotent.
    """
    workspace.ledger.create()
    workspace.ledger.append(history, batch="history")
    return workspace.ledger.read()


def record(
    workspace: Workspace, context: RunContext, snapshots: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Write snapshot rows to the ledger with their campaign's status, and return the valid rows.

    Rows missing a required field go to the rejects table with a reason. Recording a run again
    overwrites only that run's rows; if it has no valid rows, its existing rows are preserved.
    Raises if the write fails.
    """
    return write_ledger_rows(
        workspace, ledger_ops.build_rows(snapshots, statuses, context), snapshots
    )


def write_ledger_rows(
    workspace: Workspace, rows: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Write prebuilt ledger rows as `record` does. `runs` is a cheaper source of their run ids."""
    valid_rows, rejected_rows = ledger_ops.split_invalid(rows)
    workspace.ledger.create()
    workspace.rejects.replace(rejected_rows, keys=rows if runs is None else runs)
    return workspace.ledger.replace(valid_rows)


def record_undelivered(
    workspace: Workspace, context: RunContext, snapshots: DataFrame
) -> DataFrame:
    """Record runs whose statuses are not yet known, and report the effect on every stored run."""
    ledger_before = workspace.ledger.read()
    written_rows = record(
        workspace,
        context,
        snapshots,
        create_empty_df(workspace.spark, schemas.DELIVERIES),
    )
    return ledger_ops.summarize_write(
        ledger_before, written_rows, workspace.ledger.read()
    )


def validate_snapshots(
    workspace: Workspace, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the ledger's validation to staged rows, storing valid and invalid rows separately."""
    valid_rows, rejected_rows = ledger_ops.split_invalid(snapshots)
    return (
        workspace.valid_rows.replace(valid_rows, keys=snapshots),
        workspace.invalid_rows.replace(rejected_rows, keys=snapshots),
    )


def merge_increment(workspace: Workspace, increment: DataFrame) -> None:
    """Upsert ledger rows into the current links, rewriting only the affected due dates."""
    table = workspace.current_links
    existing_rows = _read_affected_due_dates(table, increment)
    table.replace(
        ledger_ops.get_latest_links(
            existing_rows.unionByName(increment.select(existing_rows.columns))
        )
    )


def _read_affected_due_dates(table: Table, increment: DataFrame) -> DataFrame:
    """Read the table's rows for the due dates in `increment`.

    The dates, at most one per calendar day, are collected into a literal list for file pruning.
    """
    if table.is_new():
        return table.read()
    return table.read(
        col("due_date").isin(increment.agg(collect_set("due_date")).first()[0])
    )


def merge_ledger(
    workspace: Workspace, ledger: DataFrame, num_increments: int = 2
) -> DataFrame:
    """Merge a ledger into the current links incrementally, in equal `collected_at` intervals.

    Each interval is committed separately, so an interruption loses at most one. Returns the stored
    table.
    """
    collected_micros = unix_micros("collected_at")
    min_micros, max_micros = ledger.agg(
        F.min(collected_micros), F.max(collected_micros)
    ).first()
    if min_micros is not None:
        interval_micros = (max_micros - min_micros) // num_increments + 1
        for start in range(min_micros, max_micros + 1, interval_micros):
            bounds = [
                timestamp_micros(lit(micros))
                for micros in (start, start + interval_micros - 1)
            ]
            merge_increment(
                workspace, ledger.filter(col("collected_at").between(*bounds))
            )
    return workspace.current_links.read()


def repair_statuses(
    workspace: Workspace, ledger: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Backfill unknown ledger statuses, and report unresolved row counts before and after."""
    status_updates = ledger_ops.open_rows(ledger, "open_rows").join(
        statuses, DELIVERY, "left"
    )
    status_updates = materialize(status_updates, "open")
    repaired_ledger = workspace.ledger.replace(
        ledger_ops.fill_statuses(ledger, status_updates)
    )
    return status_updates.join(
        ledger_ops.open_rows(repaired_ledger, "still_open"), DELIVERY, "left"
    ).select(
        *DELIVERY,
        "open_rows",
        col("status").alias("new_status"),
        zeroifnull("still_open").alias("still_open"),
    )


def repair_batches(
    workspace: Workspace,
    batched_rows: DataFrame,
    ledger: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Restore missing ledger rows, drop duplicate inserts, and return a summary per batch.

    `batched_rows` holds the runs' prepared rows, from `inserts.assign_run_batches`. Invalid rows go
    to the rejects table. The repair is idempotent.
    """
    batch_sizes = materialize(inserts.count_batch_rows(batched_rows), "sizes")
    repaired_ledger, changes, invalid_rows = inserts.repair_batches(
        batched_rows, batch_sizes, ledger
    )
    workspace.rejects.replace(invalid_rows, keys=batch_sizes)
    # Rebalance so that each task does not sort an entire input split by due date before writing.
    workspace.ledger.replace(repaired_ledger.hint("rebalance", "due_date"))
    return inserts.summarize_repair(batch_sizes, changes, responses)
