"""Interface to the external job runner: handler requests, retries and timeouts.

This module runs in Python on the executors. It is serialized with the task and imports nothing else
from the package, so the package does not need to be installed on the executors.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from json.encoder import encode_basestring_ascii
from queue import SimpleQueue
from threading import Event, Thread, get_ident
from typing import Any, NamedTuple

MAX_ATTEMPTS = 50
MAX_CONCURRENT = 5
WAIT_SECONDS = 600
_QUEUED_PER_THREAD = 4
_JSON_FLAGS = "false", "true"


class Delivery(NamedTuple):
    """A single attempt to deliver an account file to the runner.

    The file is either inline in `csv_text` or a `folder` of CSV part files. `campaign_id` is None
    for a removal. An in-flight delivery is repeated if its executor is lost, so handlers should
    forward `idempotency_key`, which is stable across all attempts of a delivery.
    """

    idempotency_key: str
    campaign_id: int | None
    file_name: str
    csv_text: str | None
    folder: str | None
    options: Any = None
    attempt_no: int = 1


# A handler returns the job's status and log, or raises to abort the delivery without retrying.
# It is called concurrently from multiple threads.
Handler = Callable[[Delivery], tuple[str | None, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit, per-attempt timeout and exponential backoff settings for a delivery."""

    max_attempts: int = MAX_ATTEMPTS
    pause_seconds: float = 1.0
    max_pause_seconds: float = 60.0
    timeout_seconds: float = WAIT_SECONDS

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.timeout_seconds <= 0:
            raise ValueError(
                "A delivery needs at least one attempt, and some time for it"
            )
        if min(self.pause_seconds, self.max_pause_seconds) < 0:
            raise ValueError("A pause cannot be negative")

    def pause_before(self, attempt_no: int) -> float:
        """Return the backoff delay in seconds before an attempt. The first attempt has none."""
        if attempt_no == 1:
            return 0
        backoff = self.pause_seconds * 2 ** min(attempt_no - 2, 64)
        return max(self.pause_seconds, min(backoff, self.max_pause_seconds))


class HandlerResponse(NamedTuple):
    """The status and log returned by a handler, or the error it raised."""

    status: str | None = None
    log: str | None = None
    error_text: str | None = None


class HandlerAttempt(NamedTuple):
    """The record of a single handler call. Timestamps are microseconds since the epoch."""

    attempt_no: int
    started_at: int
    ended_at: int
    status: str | None
    log: str | None
    error_text: str | None
    timed_out: bool
    is_last: bool

    def json_fields(self) -> str:
        """Serialize the fields as JSON, without the enclosing braces.

        Formatted manually because `json.dumps` would take longer than a fast handler call.
        """
        (
            attempt_no,
            started_at,
            ended_at,
            status,
            log,
            error_text,
            timed_out,
            is_last,
        ) = self
        return (
            f'"attempt_no":{attempt_no},"started_at":{started_at},"ended_at":{ended_at},'
            f'"status":{_to_json_string(status)},"log":{_to_json_string(log)},'
            f'"error_text":{_to_json_string(error_text)},'
            f'"timed_out":{_JSON_FLAGS[timed_out]},"is_last":{_JSON_FLAGS[is_last]}'
        )


class Clock:
    """A clock backed by system time."""

    def now(self) -> int:
        """Return the current time in microseconds since the epoch."""
        return time.time_ns() // 1000

    def wait_for(
        self, call: Callable[[], HandlerResponse], seconds: float
    ) -> HandlerResponse | None:
        """Run `call` and return its response, or None if it took longer than `seconds`."""
        deadline = time.monotonic() + seconds
        response = call()
        return response if time.monotonic() <= deadline else None


class SimulatedClock(Clock):
    """A per-thread simulated clock that advances only when a handler calls `spend`."""

    def __init__(self) -> None:
        self._times: dict[int, float] = {}

    def now(self) -> int:
        """Return the current thread's simulated time in microseconds."""
        return self._times.get(get_ident(), 0)

    def spend(self, micros: float) -> None:
        """Advance the current thread's clock by `micros`, which may be infinite."""
        self._times[get_ident()] = self.now() + micros

    def wait_for(
        self, call: Callable[[], HandlerResponse], seconds: float
    ) -> HandlerResponse | None:
        """Run `call` and return its response, or None if it exceeded `seconds` of simulated time."""
        deadline = self.now() + round(seconds * 1_000_000)
        response = call()
        if self.now() <= deadline:
            return response
        self._times[get_ident()] = deadline
        return None


def call_with_retries(
    handler: Handler,
    delivery: Delivery,
    policy: RetryPolicy,
    success_status: str,
    clock: Clock = Clock(),
) -> Iterator[HandlerAttempt]:
    """Call the handler until it returns `success_status`, raises or exhausts its attempts.

    Yields each attempt. A call that exceeds the policy's timeout counts as one failed attempt.
    `DeliveryWorkerPool` additionally stops waiting for such a call.
    """
    for attempt_no in range(delivery.attempt_no, policy.max_attempts + 1):
        if delay := policy.pause_before(attempt_no):
            time.sleep(delay)
        started_at = clock.now()
        call = partial(_invoke_handler, handler, Delivery(*delivery[:-1], attempt_no))
        result = clock.wait_for(call, policy.timeout_seconds)
        response = result or HandlerResponse()
        is_last = (
            response.error_text is not None
            or (response.status or "").upper() == success_status
            or attempt_no == policy.max_attempts
        )
        yield HandlerAttempt(
            attempt_no, started_at, clock.now(), *response, result is None, is_last
        )
        if is_last:
            return


class DeliveryWorkerPool:
    """A thread pool whose workers independently pull deliveries from a shared queue.

    Starting or waking a thread costs far more than a fast handler call, so workers call the handler
    directly and one watchdog thread enforces timeouts. A timed-out worker cannot be killed: it is
    abandoned, its late response is discarded, and a replacement worker resumes its delivery.

    The `note` callback receives the delivery's label and the attempt as each attempt completes.
    """

    def __init__(
        self,
        handler: Handler,
        policy: RetryPolicy,
        success_status: str,
        clock: Clock,
        note: Callable[[Any, HandlerAttempt], Any],
    ):
        self._handler = handler
        self._policy = policy
        self._success = success_status
        self._clock, self._note = clock, note
        self._waiting = SimpleQueue()
        self._done = SimpleQueue()
        self._closed = Event()
        # In-flight calls. The thread that pops an entry (worker or watchdog) owns its recording.
        self._calls: dict[object, tuple] = {}

    def deliver(
        self, labelled_deliveries: Iterable[tuple[Any, Delivery]], num_threads: int
    ) -> Iterator:
        """Run the deliveries and yield each attempt's `note` result, unordered. Call only once."""
        self._start(self._watch)
        for _ in range(num_threads):
            self._start(self._work)
        pending = 0
        try:
            for label, delivery in labelled_deliveries:
                self._waiting.put((label, delivery, []))
                if pending < num_threads * _QUEUED_PER_THREAD:
                    pending += 1
                else:
                    yield from self._next_done()
            for _ in range(pending):
                yield from self._next_done()
        finally:
            self._closed.set()
            for _ in range(num_threads):
                self._waiting.put(None)

    def _start(self, target: Callable, *args: Any) -> None:
        def run() -> None:
            try:
                target(*args)
            except BaseException as error:
                self._closed.set()
                self._done.put(error)

        Thread(target=run, daemon=True).start()

    def _next_done(self) -> list:
        if isinstance(results := self._done.get(), BaseException):
            raise results
        return results

    def _work(self, resumed_job: tuple | None = None) -> None:
        job = resumed_job or self._waiting.get()
        while not self._closed.is_set() and self._finish(*job):
            job = self._waiting.get()

    def _finish(self, label: Any, delivery: Delivery, results: list) -> bool:
        """Run the remaining attempts. Return False if this worker timed out and was replaced."""
        token = None

        def call_tracked(request: Delivery) -> tuple[str | None, str | None]:
            nonlocal token
            token = object()
            self._calls[token] = (
                time.monotonic(),
                self._clock.now(),
                label,
                request,
                results,
            )
            return self._handler(request)

        for attempt in call_with_retries(
            call_tracked, delivery, self._policy, self._success, self._clock
        ):
            if not self._calls.pop(token, None):
                return False
            results.append(self._note(label, attempt))
        self._done.put(results)
        return True

    def _watch(self) -> None:
        wait_seconds = timeout = self._policy.timeout_seconds
        while not self._closed.wait(wait_seconds):
            wait_seconds = timeout
            for token, (monotonic_start, *call_state) in self._calls.copy().items():
                if (elapsed := time.monotonic() - monotonic_start) < timeout:
                    wait_seconds = min(wait_seconds, timeout - elapsed)
                elif self._calls.pop(token, None):
                    self._start(self._take_over, elapsed, *call_state)

    def _take_over(
        self,
        seconds: float,
        started_at: int,
        label: Any,
        delivery: Delivery,
        results: list,
    ) -> None:
        attempt_no = delivery.attempt_no
        ended_at = started_at + round(seconds * 1_000_000)
        is_last = attempt_no == self._policy.max_attempts
        results.append(
            self._note(
                label,
                HandlerAttempt(
                    attempt_no, started_at, ended_at, *HandlerResponse(), True, is_last
                ),
            )
        )
        self._work((label, delivery._replace(attempt_no=attempt_no + 1), results))


def _invoke_handler(handler: Handler, delivery: Delivery) -> HandlerResponse:
    try:
        status, log = map(_to_safe_string, handler(delivery))
    except (Exception, SystemExit) as error:
        return HandlerResponse(
            error_text=_to_safe_string(f"{type(error).__name__}: {error}")
        )
    return HandlerResponse(status, log)


def _to_safe_string(value: Any) -> str | None:
    """Coerce a value to valid UTF-8 text so one malformed response cannot fail the whole task."""
    return None if value is None else str(value).encode(errors="replace").decode()


def _to_json_string(text: str | None) -> str:
    return "null" if text is None else encode_basestring_ascii(text)
