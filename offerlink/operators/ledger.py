"""Build, validate, batch and correct audit ledger rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from offerlink import schemas
from offerlink.context import RunContext
from offerlink.functions.status import UNKNOWN
from offerlink.operators.audience import OFFER_KEY
from offerlink.operators.hot_keys import look_up
from offerlink.operators.ordering import with_row_number
from offerlink.operators.staged import DELIVERY

BATCH_ROWS = 1000
REQUIRED_COLUMNS = [name for name in schemas.LEDGER.names if name != "job_status"]


def attach_status(snapshots: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `job_status` by looking up `status` by run and campaign, defaulting to UNKNOWN.

    `statuses` must have at most one row per run and campaign.
    """
    joined = look_up(snapshots, statuses.select(*DELIVERY, "status"), DELIVERY, "left")
    return joined.select(
        *snapshots.columns, coalesce("status", lit(UNKNOWN)).alias("job_status")
    )


def build_rows(
    snapshots: DataFrame, statuses: DataFrame, context: RunContext
) -> DataFrame:
    """Build one eight-column ledger row per snapshot row, without validating it."""
    constants = {"collected_at": context.collected_at, "script": lit(context.script)}
    return (
        attach_status(snapshots, statuses)
        .withColumns(constants)
        .select(schemas.LEDGER.names)
    )


def has_required_values(df: DataFrame) -> Column:
    """Return a predicate that all required ledger columns present in `df` are non-null."""
    return reduce(
        and_, [col(name).isNotNull() for name in REQUIRED_COLUMNS if name in df.columns]
    )


def split_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and rejects, whose `reject_reason` lists the null required columns.

    Parquet does not enforce NOT NULL, so the required columns present in `df` are checked here.
    """
    required_cols = [name for name in REQUIRED_COLUMNS if name in df.columns]
    is_valid = has_required_values(df)
    reason = concat_ws(",", *[when(col(name).isNull(), name) for name in required_cols])
    # Rejects are sparse; rebalance to avoid writing one small file per task.
    rejects = df.filter(~is_valid).withColumn("reject_reason", reason).hint("rebalance")
    return df.filter(is_valid), rejects


def count_rows_per_run(ledger: DataFrame, output_col: str) -> DataFrame:
    """Count rows per run, including duplicates, as `output_col`."""
    return ledger.groupBy("run_id").agg(count("*").alias(output_col))


def assign_batches(ledger: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Add a zero-based `batch_no` per campaign, with `batch_rows` rows per batch in account order.

    The other columns break ties, so batch assignment is deterministic.
    """
    tiebreakers = [
        name for name in ledger.columns if name not in ("campaign_id", "account_id")
    ]
    numbered = with_row_number(
        ledger, ["campaign_id"], ["account_id", *tiebreakers], "batch_no"
    )
    return numbered.withColumn(
        "batch_no", call_function("div", "batch_no", lit(batch_rows))
    )


def summarize_batches(batched: DataFrame) -> DataFrame:
    """Return the row count and account range of each batch."""
    return batched.groupBy("campaign_id", "batch_no").agg(
        count("*").alias("batch_rows"),
        F.min("account_id").alias("first_account"),
        F.max("account_id").alias("last_account"),
    )


def get_latest_links(ledger: DataFrame) -> DataFrame:
    """Return the latest entry for each due date, campaign and account.

    Ties are broken by the greatest run id, then status. This is a total order, so the operation is
    idempotent and its result does not depend on how the ledger is split into increments.
    """
    latest_entry = F.max(struct("collected_at", "run_id", "job_status")).alias("newest")
    latest = ledger.groupBy(OFFER_KEY).agg(latest_entry).select(*OFFER_KEY, "newest.*")
    return latest.select(schemas.CURRENT_LINKS.names)


def is_pending(job_status: Column) -> Column:
    """Return whether a ledger row's status is still null or UNKNOWN."""
    return job_status.isNull() | (job_status == UNKNOWN)


def open_rows(ledger: DataFrame, output_col: str) -> DataFrame:
    """Count rows with a pending status per run and campaign, as `output_col`."""
    pending = ledger.filter(is_pending(col("job_status")))
    return pending.groupBy(DELIVERY).agg(count("*").alias(output_col))


def fill_statuses(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the full ledger with pending rows backfilled from their delivery's `status`, if any.

    Only pending rows are joined, so most of the ledger is never shuffled.
    """
    needs_status = is_pending(col("job_status"))
    joined = look_up(
        ledger.filter(needs_status),
        statuses.select(*DELIVERY, "status"),
        DELIVERY,
        "left",
    )
    filled = joined.withColumn("job_status", coalesce("status", "job_status")).drop(
        "status"
    )
    return ledger.filter(~needs_status).unionByName(filled)


def count_stored_rows(ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count accepted and rejected rows per run, campaign and job status."""
    return (
        ledger.unionByName(rejects, allowMissingColumns=True)
        .groupBy(*DELIVERY, "job_status")
        .agg(
            count_if(col("reject_reason").isNull()).alias("ledger_rows"),
            count("reject_reason").alias("rejected_rows"),
        )
    )


def summarize_write(
    before: DataFrame, written: DataFrame, after: DataFrame
) -> DataFrame:
    """Report whether a write kept, added or replaced each run in the ledger, with row counts."""
    after_counts = after.groupBy("run_id").agg(
        count("*").alias("rows_after"),
        count_if(col("job_status") == UNKNOWN).alias("unknown_rows"),
    )
    action = (
        when(col("rows_written").isNull(), "kept")
        .when(col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        after_counts.join(count_rows_per_run(before, "rows_before"), "run_id", "left")
        .join(count_rows_per_run(written, "rows_written"), "run_id", "left")
        .select(
            "run_id",
            action.alias("action"),
            zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            "unknown_rows",
        )
    )
