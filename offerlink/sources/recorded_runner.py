"""Runners that replay recorded replies, to dry-run a job without sending anything."""

import json
import math
from collections.abc import Callable
from threading import get_ident

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    max_by,
    struct,
    to_json,
    when,
)

from offerlink.functions.clock import micros_between
from offerlink.functions.status import SUCCEEDED, is_success, status_from_flag
from offerlink.handler import (
    MAX_ATTEMPTS,
    WAIT_SECONDS,
    Delivery,
    SimulatedClock,
    RetryPolicy,
)
from offerlink.operators.attempts import filter_campaign_attempts
from offerlink.operators.dispatch import Runner
from offerlink.operators.staged import DELIVERY


def create_campaign_runner(
    replies_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> Runner:
    """Create a runner that replays campaign replies by attempt number, raising if none exists."""
    return _create_recorded_runner(
        replies_df, "campaign_id", col("log_text"), max_attempts
    )


def create_removal_runner(
    attempts_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> Runner:
    """Create a runner that replays the recorded outcome of each removal attempt.

    When submissions share an attempt number, a success takes precedence, then an error. An attempt
    raises if it originally raised or was never recorded.
    """
    any_succeeded = bool_or(is_success(col("status")))
    replies_df = (
        attempts_df.filter(col("removal_id").isNotNull())
        .groupBy("removal_id", "attempt_no")
        .agg(
            status_from_flag(any_succeeded).alias("status"),
            (any_succeeded | (count("error_text") == 0)).alias("answered"),
        )
        .filter("answered")
    )
    return _create_recorded_runner(replies_df, "removal_id", lit(""), max_attempts)


def create_timed_runner(
    attempts_df: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    timeout_seconds: float = WAIT_SECONDS,
) -> Runner:
    """Create a runner that replays the outcome and duration of each attempt's latest submission.

    Time advances on a simulated clock, and an unfinished submission has infinite duration. An
    attempt raises if it originally failed with an error, or immediately if it was never recorded.
    """
    duration_micros = micros_between(col("started_at"), col("ended_at"))
    error = when(~col("succeeded"), col("error_text"))
    reply = struct("status", error.alias("error"), duration_micros.alias("took"))
    replies_df = (
        filter_campaign_attempts(attempts_df, max_attempts)
        .groupBy(*DELIVERY, "attempt_no")
        .agg(max_by(reply, "attempt_id").alias("reply"))
    )
    clock = SimulatedClock()
    parse_replies = _create_reply_parser()

    def replay_attempt(delivery: Delivery) -> tuple[str | None, None]:
        reply = parse_replies(delivery)[str(delivery.attempt_no)]
        clock.spend(max(reply.get("took", math.inf), 0))
        if "error" in reply:
            raise RuntimeError(reply["error"])
        return reply.get("status"), None

    retry_policy = RetryPolicy(
        max_attempts, pause_seconds=0, timeout_seconds=timeout_seconds
    )
    return Runner(
        replay_attempt,
        retry_policy,
        options=_encode_replies_as_options(replies_df, DELIVERY, max_attempts),
        clock=clock,
    )


def accepting_runner() -> Runner:
    """Create a runner that always succeeds on the first attempt."""
    return Runner(lambda _: (SUCCEEDED, ""))


def _create_recorded_runner(
    replies_df: DataFrame, join_key: str, log_col: Column, max_attempts: int
) -> Runner:
    parse_replies = _create_reply_parser()

    def replay_attempt(delivery: Delivery) -> tuple[str | None, str | None]:
        replies_by_attempt = parse_replies(delivery)
        if str(delivery.attempt_no) not in replies_by_attempt:
            raise LookupError(f"no reply to try {delivery.attempt_no}")
        return tuple(replies_by_attempt[str(delivery.attempt_no)])

    options_df = _encode_replies_as_options(
        replies_df.withColumn("reply", array("status", log_col)),
        [join_key],
        max_attempts,
    )
    return Runner(
        replay_attempt, RetryPolicy(max_attempts, pause_seconds=0), options=options_df
    )


def _create_reply_parser() -> Callable[[Delivery], dict]:
    """Create a parser that caches each thread's latest result, so retries skip JSON parsing."""
    cache_by_thread: dict[int, tuple[str | None, dict]] = {}

    def parse_replies(delivery: Delivery) -> dict:
        cached = cache_by_thread.get(get_ident())
        if cached is None or cached[0] != delivery.options:
            cached = cache_by_thread[get_ident()] = delivery.options, json.loads(
                delivery.options or "{}"
            )
        return cached[1]

    return parse_replies


def _encode_replies_as_options(
    replies_df: DataFrame, join_keys: list[str], max_attempts: int
) -> DataFrame:
    """Aggregate up to `max_attempts` replies per key into a JSON object to join to deliveries."""
    entries = collect_set(struct("attempt_no", "reply"))
    return (
        replies_df.filter(col("attempt_no").between(1, max_attempts))
        .groupBy(join_keys)
        .agg(to_json(map_from_entries(entries)).alias("options"))
    )
