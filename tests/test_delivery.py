"""Tests for file delivery to a handler: retries, concurrency, and persisted attempts."""

import os
import threading
import time
from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from offerlink import Delivery, RetryPolicy, Runner, Streams, schemas
from offerlink.handler import call_with_retries
from offerlink.operators.attempts import resolve_attempts
from offerlink.operators.dispatch import call_handler
from offerlink.plans.delivery import deliver_removals, deliver_staged
from tests.support import to_multiset, create_df, parse_utc, values

DELIVERY = Delivery("key", 7, "7.csv", "001\n", None)


@pytest.fixture
def send(spark, workspace):
    """Return a function that delivers the given files, or one default file per run and campaign."""

    def deliver(runner, deliveries, files=None):
        files = files or [
            (run_id, f"{campaign_id}.csv", "001\n")
            for run_id, campaign_id in deliveries
        ]
        return deliver_staged(
            workspace,
            runner,
            create_df(spark, "run_id string, campaign_id long", deliveries),
            create_df(spark, schemas.STAGED_FILES, files),
        )

    return deliver


def max_concurrent_calls(calls: list[dict]) -> int:
    return max(sum(b["began"] <= a["began"] < b["ended"] for b in calls) for a in calls)


def test_campaign_outcomes_are_independent(send, workspace, call_log):
    def handler(delivery):
        if delivery.campaign_id == 3:
            raise TimeoutError("no answer")
        if delivery.campaign_id == 4:
            return None
        if delivery.campaign_id == 1 and delivery.attempt_no == 3:
            return "succeeded", "third time"
        return [None, "NOT SUCCEEDED", " SUCCEEDED"][delivery.attempt_no % 3], "failed"

    files = [("r", "1.csv", '"a\nb"\n\nc'), ("r", "5.csv", None)]
    files += [("r", f"{n}.csv", "") for n in (2, 3, 4)]
    outcomes = send(
        call_log.runner(handler, max_attempts=4), [("r", n) for n in range(1, 7)], files
    )

    for _ in range(2):
        assert sorted(
            values(outcomes, "campaign_id", "status", "tries", "records", "log")
        ) == [
            (1, "SUCCEEDED", 3, 3, "third time"),
            (2, "FALHA", 4, 0, ""),
            (3, "FALHA", 1, 0, ""),
            (4, "FALHA", 1, 0, ""),
            (5, "FALHA", 0, None, ""),
            (6, "FALHA", 0, None, ""),
        ]
    call_counts = Counter(
        (call["idempotency_key"], call["attempt_no"]) for call in call_log.calls
    )
    assert (
        to_multiset(workspace.tries.read(), "idempotency_key", "attempt_no")
        == call_counts
    )
    assert ("TimeoutError: no answer",) in values(workspace.tries.read(), "error_text")


@pytest.mark.parametrize("limit", [1, 5])
def test_run_reaches_but_never_exceeds_concurrency_limit(send, call_log, limit):
    runner = call_log.runner(seconds=0.2 * limit, max_concurrent=limit)

    send(runner, [("r", n * 40) for n in range(16)])

    assert max_concurrent_calls(call_log.calls) == limit


def test_concurrency_limit_is_enforced_per_run(send, call_log):
    run_ids = "abcdef"
    runner = call_log.runner(seconds=0.1, max_concurrent=2)

    send(
        runner,
        [(run_id, campaign_id) for run_id in run_ids for campaign_id in range(8)],
    )

    for run_id in run_ids:
        calls = [
            call for call in call_log.calls if f"/{run_id}/" in call["idempotency_key"]
        ]
        assert len(calls) == 8 and max_concurrent_calls(calls) <= 2


def test_worker_crash_repeats_only_in_flight_delivery(send, workspace, call_log):
    call_log_dir = call_log.folder

    def crash_on_fourth_call(_):
        if len(os.listdir(call_log_dir)) == 4:
            os._exit(1)
        return "SUCCEEDED", ""

    deliveries = [("r", n) for n in range(6)]
    with pytest.raises((Py4JJavaError, PySparkException)):
        send(call_log.runner(crash_on_fourth_call, max_concurrent=1), deliveries)
    outcomes = send(call_log.runner(), deliveries)

    assert to_multiset(outcomes, "status", "tries", "records") == {
        ("SUCCEEDED", 1, 1): 6
    }
    assert sorted(call_log.count("campaign_id").values()) == [1, 1, 1, 1, 1, 2]
    attempts = workspace.tries.read()
    assert to_multiset(resolve_attempts(attempts), "status") == {("SUCCEEDED",): 6}
    assert all(
        abs(ts.timestamp() - time.time()) < 600
        for (ts,) in values(attempts, "started_at")
    )


def test_retried_task_recovers_attempts_from_journal(spark, call_log, tmp_path):
    schema = "idempotency_key string, file_name string, csv_text string"
    pending_df = create_df(
        spark, schema, [(key, "7.csv", "001") for key in "abc"]
    ).coalesce(1)
    attempts = call_handler(
        pending_df, call_log.runner(), (tmp_path / "journal").as_uri()
    )
    first_rows = to_multiset(attempts)
    # Truncate the last journal entry to simulate the task crashing mid-write.
    (journal_file,) = tmp_path.glob("journal/*/*")
    journal_file.write_text(journal_file.read_text()[:-20])

    rerun_rows = to_multiset(attempts.select("*"))

    assert (
        rerun_rows.total() == 3
        and (first_rows & rerun_rows).total() == 2
        and len(call_log.calls) == 4
    )


def test_hung_handler_times_out_without_blocking_other_deliveries(
    send, workspace, call_log
):
    def hanging_handler(delivery):
        if delivery.campaign_id == 0 or (delivery.campaign_id, delivery.attempt_no) == (
            9,
            1,
        ):
            time.sleep(60)
        return "SUCCEEDED", ""

    policy = RetryPolicy(max_attempts=3, pause_seconds=0, timeout_seconds=1)
    runner = replace(call_log.runner(hanging_handler, max_concurrent=2), retry=policy)

    outcomes = send(runner, [("r", n) for n in range(10)])

    assert to_multiset(outcomes, "status", "tries") == {
        ("FALHA", 3): 1,
        ("SUCCEEDED", 2): 1,
        ("SUCCEEDED", 1): 8,
    }
    assert to_multiset(workspace.tries.read().filter("timed_out"), "campaign_id") == {
        (0,): 3,
        (9,): 1,
    }
    assert call_log.calls[-1]["campaign_id"] == 0


def test_attempts_reuse_worker_threads(send, workspace):
    policy = RetryPolicy(max_attempts=20, pause_seconds=0)
    runner = Runner(lambda _: ("FALHA", threading.get_native_id()), policy)

    send(runner, [("r", n) for n in range(100)])

    attempts = workspace.tries.read()
    thread_ids = to_multiset(attempts, "log")
    assert (
        thread_ids.total() == len(to_multiset(attempts, "attempt_id")) == 2_000
        and len(thread_ids) <= 5
    )


def test_streaming_deliveries_reuse_worker_threads(make_sources, workspace):
    sources = make_sources(staged_files=[("r", f"{n}.csv", "001\n") for n in range(40)])
    runner = Runner(lambda _: ("SUCCEEDED", threading.get_native_id()))

    Streams(workspace).dispatch_files(
        sources.stream("staged_files"), runner
    ).awaitTermination()

    thread_ids = to_multiset(workspace.deliveries.read(), "log")
    assert thread_ids.total() == 40 and len(thread_ids) <= 5


def test_worker_thread_is_replaced_only_on_timeout(send):
    def handler(delivery):
        if (delivery.campaign_id, delivery.attempt_no) == (5, 1):
            time.sleep(60)
        return "SUCCEEDED", threading.get_native_id()

    runner = Runner(
        handler, RetryPolicy(pause_seconds=0, timeout_seconds=1), max_concurrent=1
    )

    outcomes = send(runner, [("r", n) for n in range(30)])

    assert to_multiset(outcomes, "status", "tries") == {
        ("SUCCEEDED", 1): 29,
        ("SUCCEEDED", 2): 1,
    }
    assert len(to_multiset(outcomes, "log")) <= 2


def test_response_after_timeout_is_ignored(send, workspace):
    def handler(delivery):
        time.sleep(1.2 if delivery.attempt_no == 1 else 0.5)
        return "SUCCEEDED", delivery.attempt_no

    send(Runner(handler, RetryPolicy(pause_seconds=0, timeout_seconds=1)), [("r", 7)])

    attempts = to_multiset(workspace.tries.read(), "attempt_no", "timed_out", "log")
    assert attempts == {(1, True, None): 1, (2, False, "2"): 1}


def test_file_contents_are_read_once(spark, workspace, call_log):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    files = create_df(
        spark, schemas.STAGED_FILES, [("r", f"{n}.csv", "001\n") for n in range(4)]
    )
    deliveries = create_df(
        spark, "run_id string, campaign_id long", [("r", n) for n in range(4)]
    )

    deliver_staged(
        workspace,
        call_log.runner(),
        deliveries,
        files.mapInArrow(count_rows, files.schema),
    )

    assert rows_read.value == len(call_log.calls) == 4


def test_large_ids_and_options_reach_handler_unchanged(spark, send, call_log):
    large_id = 2**53 + 1
    options = create_df(
        spark, "campaign_id long, options string", [(large_id, "priority")]
    )

    send(call_log.runner(options=options), [("r", large_id), ("r", -1)])

    received_options = {call["campaign_id"]: call["options"] for call in call_log.calls}
    assert received_options == {large_id: "priority", -1: None}


def test_removals_have_no_campaign_id_and_skip_missing_files(
    spark, workspace, call_log
):
    now = parse_utc("2024-01-01 00:00")
    rows = [(1, now, "a.csv", "1\n1\n"), (2, now, "", "1\n"), (3, now, "c.csv", None)]
    files = create_df(spark, schemas.REMOVAL_FILES, rows)

    for _ in range(2):
        outcomes = deliver_removals(workspace, call_log.runner(), files)
        assert sorted(values(outcomes)) == [
            (1, "SUCCEEDED", 1, 2),
            (2, "SKIPPED", 0, None),
            (3, "SKIPPED", 0, None),
        ]
    (call,) = call_log.calls
    assert (call["campaign_id"], call["idempotency_key"]) == (None, "remove/1")


def test_exponential_backoff_is_capped_and_skipped_after_last_attempt(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)

    policy = RetryPolicy(max_attempts=5, pause_seconds=2, max_pause_seconds=7)
    attempts = list(
        call_with_retries(lambda _: ("FALHA", None), DELIVERY, policy, "SUCCEEDED")
    )

    assert delays == [2, 4, 7, 7]
    assert [attempt.is_last for attempt in attempts] == [False] * 4 + [True]


def test_rejects_zero_max_attempts_or_concurrency():
    with pytest.raises(ValueError):
        RetryPolicy(max_attempts=0)
    with pytest.raises(ValueError):
        Runner(print, max_concurrent=0)
