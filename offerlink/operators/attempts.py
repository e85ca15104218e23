"""Delivery statuses, logs and metrics derived from the job runner's attempt history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from offerlink.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_utc_hour,
)
from offerlink.functions.status import (
    FAILED,
    SUCCEEDED,
    is_success,
    status_from_flag,
    normalize_status,
)
from offerlink.handler import MAX_ATTEMPTS, MAX_CONCURRENT, WAIT_SECONDS
from offerlink.operators.hot_keys import drop_copies, look_up
from offerlink.operators.ordering import with_running_aggregate
from offerlink.operators.staged import DELIVERY
from offerlink.sources.folders import materialize

LOG_LINE_KEY = ["attempt_id", "line_no"]
LINES_PER_BLOCK = 4096


def filter_campaign_attempts(
    attempts: DataFrame, max_attempts: int | None = None
) -> DataFrame:
    """Keep attempts with a run and campaign, up to `max_attempts`, and add a `succeeded` flag."""
    filtered = attempts.filter(
        col("run_id").isNotNull() & col("campaign_id").isNotNull()
    )
    if max_attempts is not None:
        filtered = filtered.filter(col("attempt_no") <= max_attempts)
    return filtered.withColumn("succeeded", is_success(col("status")))


def delivery_statuses(
    attempts: DataFrame, max_attempts: int | None = MAX_ATTEMPTS
) -> DataFrame:
    """Return one `status` per attempted run and campaign: success if any attempt succeeded."""
    status = status_from_flag(bool_or("succeeded")).alias("status")
    return (
        filter_campaign_attempts(attempts, max_attempts).groupBy(DELIVERY).agg(status)
    )


def resolve_attempts(
    attempts: DataFrame, caps: Sequence[int] = (MAX_ATTEMPTS,)
) -> DataFrame:
    """Return each delivery's first success, or else its last attempt, for each limit in `caps`."""
    sort_key = struct("attempt_no", "attempt_id")
    first_success = F.min(when(col("succeeded"), sort_key))
    return (
        filter_campaign_attempts(attempts, max(caps))
        .withColumn("max_attempts", explode(lit(list(caps))))
        .filter(col("attempt_no") <= col("max_attempts"))
        .groupBy(*DELIVERY, "max_attempts")
        .agg(
            status_from_flag(first_success.isNotNull()).alias("status"),
            coalesce(first_success, F.max(sort_key)).alias("deciding"),
        )
        .select(
            *DELIVERY,
            "max_attempts",
            "status",
            col("deciding.attempt_no").alias("attempts_used"),
            "deciding.attempt_id",
        )
    )


def collect_logs(
    log_lines: DataFrame, selected_attempts: DataFrame | None = None
) -> DataFrame:
    """Concatenate each attempt's distinct lines, in order, into `log`. Null text is an empty line.

    Lines are first sorted and concatenated in bounded blocks, distributed across the cluster. The
    final aggregation only has to concatenate those blocks into one value per selected attempt.
    """
    if selected_attempts is not None:
        log_lines = look_up(log_lines, selected_attempts, ["attempt_id"], "left_semi")
    line = struct("line_no", coalesce("line_text", lit("")).alias("text"))
    block = floor(col("line_no") / LINES_PER_BLOCK).alias("block")
    blocks = log_lines.groupBy("attempt_id", block).agg(
        array_join(sort_array(collect_set(line))["text"], "\n").alias("text")
    )
    sorted_blocks = sort_array(collect_list(struct("block", "text")))
    return blocks.groupBy("attempt_id").agg(
        array_join(sorted_blocks["text"], "\n").alias("log")
    )


def delivery_results(attempts: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return each delivery's `status` and the `log` of its successful attempt (empty if none)."""
    resolved = materialize(resolve_attempts(attempts), "resolved")
    successes = resolved.filter(col("status") == SUCCEEDED).select("attempt_id")
    return resolved.join(
        collect_logs(log_lines, successes), "attempt_id", "left"
    ).select(*DELIVERY, "status", coalesce("log", lit("")).alias("log"))


def compare_success_criteria(attempts: DataFrame) -> DataFrame:
    """Test each normalized status for success by substring, exact match and the job's own rule."""
    status_text = normalize_status(col("status"))
    return (
        attempts.select("attempt_id", "status")
        .distinct()
        .select(
            "attempt_id",
            status_text.alias("status_text"),
            status_text.contains(SUCCEEDED).alias("mentions_success"),
            (status_text == SUCCEEDED).alias("equals_success"),
            is_success(col("status")).alias("counts_as_ok"),
        )
    )


def campaign_reliability(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Compute each campaign's delivery success rate and the runner time spent on failed attempts."""
    succeeded = col("succeeded")
    attempt_no = col("attempt_no")
    duration_micros = greatest(
        micros_between(col("started_at"), col("ended_at")), lit(0)
    )
    deliveries = (
        filter_campaign_attempts(attempts)
        .select(
            *DELIVERY,
            "attempt_id",
            attempt_no,
            succeeded,
            duration_micros.alias("micros"),
        )
        .distinct()
        .groupBy(DELIVERY)
        .agg(
            count("*").alias("attempts"),
            bool_or(succeeded & (attempt_no == 1)).alias("at_once"),
            bool_or(succeeded & (attempt_no <= max_attempts)).alias("delivered"),
            F.sum(when(~succeeded, col("micros").cast("decimal(20)"))).alias("wasted"),
        )
    )
    failed_micros = zeroifnull(F.sum("wasted")).cast("double")
    return deliveries.groupBy("campaign_id").agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("deliveries"),
        count_if("at_once").alias("first_try_ok"),
        count_if("delivered").alias("delivered_ok"),
        (count_if("delivered") / count("*")).alias("success_rate"),
        (failed_micros / MICROS_PER_SECOND).alias("failed_seconds"),
    )


def peak_concurrency(attempts: DataFrame, limit: int = MAX_CONCURRENT) -> DataFrame:
    """Return each run's peak number of concurrent attempts and when it was first reached.

    Concurrency is a running sum of +1 per start and -1 per end. Events are netted per timestamp, so
    an attempt that starts exactly when another ends does not overlap it.
    """
    is_valid_interval = col("run_id").isNotNull() & (
        col("ended_at") > col("started_at")
    )
    events = stack(lit(2), "started_at", lit(1), "ended_at", lit(-1)).alias(
        "at", "step"
    )
    deltas = (
        attempts.filter(is_valid_interval)
        .select("attempt_id", "run_id", "started_at", "ended_at")
        .distinct()
        .select("run_id", events)
        .groupBy("run_id", "at")
        .agg(F.sum("step").alias("running"), count_if(col("step") > 0).alias("starts"))
    )
    peak_sort_key = struct(-col("running"), "at")
    return (
        with_running_aggregate(deltas, ["run_id"], ["at"], "running", F.sum)
        .groupBy("run_id")
        .agg(
            F.sum("starts").alias("attempts"),
            F.max("running").alias("peak_running"),
            min_by("at", peak_sort_key).alias("peak_at"),
            (F.max("running") > limit).alias("over_limit"),
        )
    )


def delivery_states(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Classify each delivery as succeeded, permanently failed or pending. Supports streaming."""
    retries_exhausted = (col("attempt_no") == max_attempts) & col(
        "ended_at"
    ).isNotNull()
    is_terminal = (col("error_text").isNotNull() | retries_exhausted).alias("gave_up")
    state = (
        when(bool_or("succeeded"), SUCCEEDED)
        .when(bool_or("gave_up"), FAILED)
        .otherwise("PENDING")
    )
    return (
        filter_campaign_attempts(attempts, max_attempts)
        .select(
            *DELIVERY,
            "attempt_id",
            "attempt_no",
            "started_at",
            "succeeded",
            is_terminal,
        )
        .transform(drop_copies, ["attempt_id"])
        .groupBy(DELIVERY)
        .agg(
            count("*").alias("attempts"),
            F.min(when(col("succeeded"), col("attempt_no"))).alias("first_success_no"),
            state.alias("delivery_state"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def hourly_failures(attempts: DataFrame) -> DataFrame:
    """Compute the failure rate of finished attempts by UTC start hour. Supports streaming."""
    return (
        attempts.filter(col("ended_at").isNotNull())
        .select(
            "attempt_id",
            truncate_to_utc_hour(col("started_at")).alias("hour_start"),
            (~is_success(col("status"))).alias("failed"),
            col("error_text").isNotNull().alias("has_error"),
        )
        .transform(drop_copies, ["attempt_id"])
        .groupBy("hour_start")
        .agg(
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            count_if("has_error").alias("raised"),
        )
        .withColumn("failure_rate", col("failures") / col("attempts"))
    )


def tag_log_lines(
    attempts: DataFrame, log_lines: DataFrame, wait_seconds: int = WAIT_SECONDS
) -> DataFrame:
    """Return lines logged within `wait_seconds` of their attempt's start, with its run and campaign.

    `attempts` must be unique on `attempt_id`.
    """
    attempt_metadata = attempts.select("attempt_id", *DELIVERY, "started_at")
    elapsed_micros = micros_between(col("started_at"), col("logged_at"))
    tagged = look_up(log_lines, attempt_metadata, ["attempt_id"])
    return tagged.filter(
        elapsed_micros.between(0, wait_seconds * MICROS_PER_SECOND)
    ).drop("started_at")
