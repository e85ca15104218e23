"""Classifying, timestamping, summarising and monitoring runs of the link job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    format_string,
    greatest,
    lit,
    nullif,
    sequence,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from offerlink.context import RunContext
from offerlink.functions import clock
from offerlink.functions.clock import LOCAL_ZONE
from offerlink.functions.status import ExitCode, is_success, outcome_label
from offerlink.functions.text import is_blank, to_date, trim_space
from offerlink.operators.chains import trace_to_roots
from offerlink.operators.hot_keys import look_up
from offerlink.operators.ledger import count_rows_per_run

# Run modes: triggered by the scheduler or on demand.
SCHEDULED_MODE = "AUTO"
ON_DEMAND_MODE = "SOLICITACAO"

JOB_TABLES = ("cutoff_calendar", "audience_raw", "link_ledger")
STAGE_COUNT_COLUMNS = ["calendar_rows", "raw_rows", "clean_rows"]
SUMMARY_COUNT_COLUMNS = [
    "campaigns_total",
    "campaigns_ok",
    "campaigns_ko",
    "inserted_rows",
]


def exit_code() -> Column:
    """Return a run's exit code, or null if the run was interrupted.

    A null row count means the stage was never reached, and does not result in `NO_DATA`.
    """
    return (
        when(col("ended_at").isNull(), None)
        .when(col("errored"), ExitCode.FAILURE.value)
        .when(
            lit(0).isin([col(name) for name in STAGE_COUNT_COLUMNS]),
            ExitCode.NO_DATA.value,
        )
        .otherwise(ExitCode.SUCCESS.value)
    )


def with_exit_status(runs: DataFrame) -> DataFrame:
    """Add `exit_code` and its human-readable label, `status`."""
    return runs.withColumns(
        {"exit_code": exit_code(), "status": outcome_label(exit_code())}
    )


def filter_finished(runs: DataFrame) -> DataFrame:
    """Return the runs that have an end time."""
    return runs.filter(col("ended_at").isNotNull())


def with_cutoff(runs: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Add `cutoff_date`, `is_default` and `is_valid`.

    A blank `cutoff_text` defaults to the run's local start date.
    """
    is_default = is_blank(col("cutoff_text"))
    start_date = clock.to_local_date(col("started_at"), timezone)
    cutoff = when(is_default, start_date).otherwise(to_date(col("cutoff_text")))
    return runs.withColumns(
        {
            "cutoff_date": cutoff,
            "is_default": is_default,
            "is_valid": cutoff.isNotNull(),
        }
    )


def join_calendar(
    runs: DataFrame, calendar: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Join each run id to the calendar rows for its cutoff, dropping unmatched runs."""
    cutoffs = with_cutoff(runs, timezone).select("run_id", "cutoff_date")
    return look_up(cutoffs.dropna(), calendar, ["cutoff_date"])


def count_replay_source_rows(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return `snapshot_rows` for each replay's source run, or 0 if it has no snapshot."""
    source_counts = count_rows_per_run(snapshots, "snapshot_rows").withColumnRenamed(
        "run_id", "source_run_id"
    )
    replays = runs.filter("is_replay").select("run_id", "source_run_id")
    return look_up(replays, source_counts, ["source_run_id"], "left").fillna(0)


def generate_run_stamps(runs: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return each run's default id, collection timestamp and count of runs sharing that id."""
    run_stamps = runs.select(
        "run_id",
        clock.run_stamp(col("started_at"), timezone).alias("run_stamp"),
        clock.format_utc_timestamp(col("ended_at")).alias("collected_text"),
    )
    stamp_counts = run_stamps.groupBy("run_stamp").agg(
        count("*").alias("runs_with_stamp")
    )
    return look_up(run_stamps, stamp_counts, ["run_stamp"])


def count_campaign_outcomes(statuses: DataFrame) -> DataFrame:
    """Count the total, successful and unsuccessful campaigns per run."""
    succeeded = is_success(col("status"))
    return statuses.groupBy("run_id").agg(
        count("*").alias("campaigns_total"),
        count_if(succeeded).alias("campaigns_ok"),
        count_if(~succeeded).alias("campaigns_ko"),
    )


def summarize_runs(
    runs: DataFrame, statuses: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add each run's exit code, campaign counts and ledger row count; early exits get zeros."""
    return (
        runs.withColumn("exit_code", exit_code())
        .join(count_campaign_outcomes(statuses), "run_id", "left")
        .join(count_rows_per_run(ledger, "inserted_rows"), "run_id", "left")
        .fillna(0, SUMMARY_COUNT_COLUMNS)
    )


def with_report_counts(summaries: DataFrame) -> DataFrame:
    """Add the row counts for the run report, derived from `clean_rows` and `inserted_rows`."""
    processed = zeroifnull("clean_rows")
    inserted = zeroifnull("inserted_rows")
    return summaries.withColumns(
        {
            "processed_rows": processed,
            "inserted_rows": inserted,
            "ignored_rows": greatest(processed - inserted, lit(0)),
            "audience_text": coalesce(col("clean_rows").cast("string"), lit("-")),
        }
    )


def metrics(
    runs: DataFrame, context: RunContext, tables: Sequence[str] = JOB_TABLES
) -> DataFrame:
    """Build a metrics record for every finished run, regardless of outcome."""
    started_at = col("started_at")
    run_date = clock.to_local_date(started_at, context.zone).cast("string")
    mode = coalesce(upper("run_mode"), lit(SCHEDULED_MODE))
    on_demand_note = coalesce(
        nullif(trim_space(col("run_note")), lit("")), lit(ON_DEMAND_MODE)
    )
    log_path = format_string(
        "%s/%s/%s.log", lit(context.log_folder), run_date, "run_id"
    )
    return with_exit_status(filter_finished(runs)).select(
        "run_id",
        lit(context.automation).alias("automation"),
        lit(context.script).alias("script"),
        "status",
        clock.format_duration(started_at, col("ended_at")).alias("elapsed"),
        run_date.alias("run_date"),
        clock.format_local_time(started_at, context.zone).alias("run_time"),
        "run_user",
        log_path.alias("log_path"),
        lit(",".join(tables)).alias("tables"),
        when(mode == SCHEDULED_MODE, SCHEDULED_MODE)
        .otherwise(on_demand_note)
        .alias("note"),
        mode.alias("mode"),
    )


def notifications(summaries: DataFrame, context: RunContext) -> DataFrame:
    """Build a notification for each finished run, suitable for email or chat.

    Successful runs notify their `success_recipients`, if any. All other runs, including those with
    no data, notify the operators, who may need to intervene. `log_path` is the file to attach.
    """
    body_fields = {
        "Run": col("run_id"),
        "Started": clock.format_local_time(col("started_at"), context.zone),
        "Ended": clock.format_local_time(col("ended_at"), context.zone),
        "Elapsed": clock.format_duration(col("started_at"), col("ended_at")),
        "Audience": col("audience_text"),
        "Processed": col("processed_rows"),
        "Inserted": col("inserted_rows"),
        "Ignored": col("ignored_rows"),
    }
    body_lines = [
        concat(lit(f"{label}: "), coalesce(value.cast("string"), lit("-")))
        for label, value in body_fields.items()
    ]
    succeeded = col("exit_code") == ExitCode.SUCCESS.value
    addresses = array_remove(
        transform(split("success_recipients", "[,;]"), trim_space), ""
    )
    subscribers = when(succeeded, nullif(array_join(addresses, "; "), lit("")))
    return with_report_counts(with_exit_status(filter_finished(summaries))).select(
        "run_id",
        coalesce(subscribers, lit(context.operators)).alias("recipients"),
        concat(lit(f"{context.automation}: "), "status").alias("subject"),
        concat_ws("\n", *body_lines).alias("body"),
        "log_path",
    )


def missed_cutoffs(
    calendar: DataFrame, runs: DataFrame, today: date, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Classify each calendar cutoff as done, unsuccessful, missed or upcoming."""
    succeeded = exit_code() == ExitCode.SUCCESS.value
    run_stats = (
        with_cutoff(runs, timezone)
        .groupBy("cutoff_date")
        .agg(
            count("*").alias("runs"),
            count_if(succeeded).alias("good_runs"),
            F.min(when(succeeded, col("started_at"))).alias("first_good_at"),
        )
    )
    cutoff_status = (
        when(col("good_runs") > 0, "done")
        .when(col("runs") > 0, "unsuccessful")
        .when(col("cutoff_date") < lit(today), "missed")
        .otherwise("upcoming")
    )
    cutoffs = calendar.select("cutoff_date").dropna().distinct()
    return (
        cutoffs.join(run_stats, "cutoff_date", "left")
        .fillna(0)
        .withColumn("verdict", cutoff_status)
    )


def compute_daily_health(runs: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Count runs by outcome per local date, with a rolling 7-day rate of stopped or failed runs."""
    code = exit_code()
    daily_counts = runs.groupBy(
        clock.to_local_date(col("started_at"), timezone).alias("run_date")
    ).agg(
        count("*").alias("runs"),
        count_if(code.isNull()).alias("stopped"),
        count_if(code == ExitCode.FAILURE.value).alias("failed"),
        count_if(code == ExitCode.NO_DATA.value).alias("no_data"),
        count_if(code == ExitCode.SUCCESS.value).alias("succeeded"),
    )
    # Build the rolling window by exploding each day's counts over that day and the next six.
    same_day_counts = [
        F.max(when(col("lag") == 0, col(name))).alias(name)
        for name in daily_counts.columns[1:]
    ]
    failure_rate = F.sum(col("stopped") + col("failed")) / F.sum("runs")
    return (
        daily_counts.withColumn("lag", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("run_date", "lag").alias("run_date"))
        .agg(*same_day_counts, failure_rate.alias("failure_rate_7d"))
        .filter(col("runs").isNotNull())
    )


def resolve_lineage(runs: DataFrame) -> DataFrame:
    """Resolve the root run of each rerun or replay, returning nulls for cyclic lineage."""
    parent_ids = runs.select(col("run_id").alias("parent"))
    is_root = col("parent").isNull()
    root = struct(
        col("run_id").alias("root_run_id"),
        col("source_run_id").isNotNull().alias("source_missing"),
    )
    # Most runs have no source. Exclude their null join keys, which would skew a single partition.
    source_run_id = col("source_run_id")
    reruns = runs.filter(source_run_id.isNotNull()).join(
        parent_ids, source_run_id == col("parent"), "left"
    )
    edges = reruns.unionByName(
        runs.filter(source_run_id.isNull()), allowMissingColumns=True
    ).select(
        col("run_id").alias("node"),
        "parent",
        when(is_root, 0).otherwise(1).cast("long").alias("hops"),
        when(is_root, root).alias("root"),
    )
    return runs.join(
        trace_to_roots(edges), col("run_id") == col("node"), "left"
    ).select(
        "run_id", "root.root_run_id", col("hops").alias("depth"), "root.source_missing"
    )
