"""Tests for report queries on small inputs with hand-calculated expected results."""

from collections import Counter

import pytest

from offerlink.queries import discover_queries
from tests.support import to_multiset, day, parse_utc

JAN = day("2019-01-01")
FEB = day("2019-02-01")
MAR = day("2019-03-01")
NOON = parse_utc("2019-01-10 12:00")


@pytest.fixture
def expect(spark, make_sources):
    """Return a helper that asserts a query returns exactly the expected rows for given tables."""

    def assert_query_result(query_name: str, expected: list[tuple], **tables) -> None:
        assert to_multiset(
            discover_queries()[query_name](spark, make_sources(**tables).folder)
        ) == Counter(expected)

    return assert_query_result


def run(started_at: str, cutoff: str | None = None, **overrides) -> dict:
    row = {
        "run_id": started_at,
        "started_at": parse_utc(started_at),
        "ended_at": NOON,
        "errored": False,
    }
    return row | {"cutoff_text": cutoff} | overrides


def test_campaign_overlap_counts_invoices_not_accounts(expect):
    offers = [
        (JAN, "a", "9"),
        (JAN, "a", "09"),
        (JAN, "a", "10"),
        (JAN, "b", "9"),
        (FEB, "b", "10"),
    ]
    offers += [(JAN, "c", "10"), (JAN, None, "9"), (JAN, None, "10")]

    expect("campaign_overlap", [(9, 10, 1, 2, 3, 0.25)], audience_raw=offers)


def test_audience_month_changes_counts_new_retained_and_churned_accounts(expect):
    offers = [
        (JAN, "a", "7"),
        (JAN, "b", "7"),
        (FEB, "b", "07"),
        (FEB, "c", "7"),
        (MAR, "a", "8"),
    ]
    expected = [
        (7, JAN, 2, 0, 2, 0),
        (7, FEB, 2, 1, 1, 1),
        (7, MAR, 0, 0, 0, 2),
        (8, MAR, 1, 0, 1, 0),
    ]

    expect("audience_month_changes", expected, audience_raw=offers)


def test_late_audience_pairs_uses_earliest_load_time_in_local_timezone(expect):
    load_times = {
        "a": "2019-01-02 01:59",
        "b": "2019-01-02 02:00",
        "c": "2019-01-05 12:00",
    }
    offers = [
        (FEB, account, "7", parse_utc(loaded_at))
        for account, loaded_at in load_times.items()
    ]
    offers += [(FEB, "a", "07", NOON), (FEB, "d", "7", None)]

    expect(
        "late_audience_pairs",
        [(JAN, 7, 4, 2, 1, 4)],
        cutoff_calendar=[(1, JAN, "2019-2-1")],
        audience_raw=offers,
    )


def test_apply_removals_ends_link_at_first_later_successful_removal(expect):
    jan_11, jan_12, jan_13 = (parse_utc(f"2019-01-1{n} 12:00") for n in (1, 2, 3))
    links = [(7, "a", NOON), (8, "a", NOON), (8, "a", jan_13), (7, "A", NOON)]
    removals = [(1, NOON), (2, jan_11), (4, jan_12), (3, jan_12), (5, jan_13)]

    expect(
        "apply_removals",
        [
            ("a", 7, NOON, 3, jan_12),
            ("a", 8, jan_13, None, None),
            ("A", 7, NOON, None, None),
        ],
        link_ledger=[(JAN, FEB, *link, "SUCCEEDED", "r", "S") for link in links],
        removal_files=[(*removal, "list.csv", '"a"\r\n') for removal in removals],
        job_attempts=[
            {
                "attempt_id": n,
                "removal_id": n,
                "status": "FALHA" if n == 2 else "succeeded",
            }
            for n, _ in removals
        ],
    )


def test_snapshot_version_diff_reports_added_removed_and_recounted_accounts(expect):
    accounts_by_run = {
        "old": ["same", "twice", None],
        "new": ["same", "twice", "twice", ""],
    }

    expect(
        "snapshot_version_diff",
        [
            ("new", 7, "", 0, 1, "added"),
            ("new", 7, None, 1, 0, "removed"),
            ("new", 7, "twice", 1, 2, "recounted"),
        ],
        link_runs=[
            {"run_id": run_id, "source_run_id": "old"} for run_id in ("new", "unstaged")
        ],
        staged_snapshots=[
            (run_id, JAN, FEB, account, 7)
            for run_id, accounts in accounts_by_run.items()
            for account in accounts
        ],
    )


def test_retry_rounds_continue_until_no_deliveries_are_pending(expect):
    rows = [("a", 1), ("a", 1), ("b", 1), ("a", 2), ("a", 3)]

    expect(
        "retry_rounds",
        [(1, 4, 1, 0, 3, 1), (2, 3, 2, 1, 0, 4)],
        staged_snapshots=[
            (run_id, JAN, FEB, None, campaign_id) for run_id, campaign_id in rows
        ],
        runner_replies=[
            (1, 1, None),
            (1, 2, "succeeded"),
            (2, 1, "SUCCEEDED"),
            (3, 1, "FALHA"),
        ],
    )


def test_resolve_attempts_picks_first_success_within_retry_limit_or_last_attempt(
    expect,
):
    attempt_rows = [(9, 1, "NOT SUCCEEDED"), (2, 3, None), (3, 3, " SUCCEEDED")]
    attempt_rows += [(5, 4, "succeeded"), (4, 5, "SUCCEEDED")]
    attempts = [
        {
            "attempt_id": attempt_id,
            "run_id": "r",
            "campaign_id": 7,
            "attempt_no": attempt_no,
            "status": status,
        }
        for attempt_id, attempt_no, status in attempt_rows
    ]

    expect(
        "resolve_attempts",
        [("r", 7, 3, "FALHA", 3, 3), ("r", 7, 50, "SUCCEEDED", 4, 5)],
        job_attempts=attempts,
    )


def test_batch_accounting_counts_inserted_rows_only_for_accepted_batches(expect):
    error_payload = '{"insertErrors":[{"index":0,"errors":[{},{}]},{"index":4}]}'
    replies = [
        (200, "{}"),
        (200, error_payload),
        (503, error_payload),
        (200, error_payload[:-1]),
        (None, None),
    ]

    expect(
        "batch_accounting",
        [("r", 5, 3, 50, 2, 18)],
        insert_replies=[("r", n, 10, *reply) for n, reply in enumerate(replies)],
    )


def test_ledger_status_totals_counts_distinct_linked_accounts_per_rollup_level(expect):
    rows = [
        (JAN, 7, "a", "succeeded"),
        (JAN, 8, "a", "SUCCEEDED"),
        (JAN, 8, "b", "falha"),
    ]
    rows += [(FEB, 7, "a", "SUCCEEDED"), (FEB, 7, "c", None)]

    expect(
        "ledger_status_totals",
        [
            ("campaign", JAN, 7, 1, 1, 0, 0, 1),
            ("campaign", JAN, 8, 2, 1, 1, 0, 1),
            ("campaign", FEB, 7, 2, 1, 0, 1, 1),
            ("month", JAN, None, 3, 2, 1, 0, 1),
            ("month", FEB, None, 2, 1, 0, 1, 1),
            ("all", None, None, 5, 3, 1, 1, 1),
        ],
        link_ledger=[(JAN, *row[:3], NOON, row[3], "r", "S") for row in rows],
    )


def test_failure_rate_uses_rolling_seven_day_window_in_local_timezone(expect):
    runs = [
        run("2019-01-02 01:00", ended_at=None),
        run("2019-01-01 12:00", errored=True),
    ]
    runs += [
        run("2019-01-07 12:00", raw_rows=0),
        run("2019-01-07 13:00"),
        run("2019-01-08 12:00"),
    ]

    expect(
        "run_health_daily",
        [
            (JAN, 2, 1, 1, 0, 0, 1.0),
            (day("2019-01-07"), 2, 0, 0, 1, 1, 0.5),
            (day("2019-01-08"), 1, 0, 0, 0, 1, 0.0),
        ],
        link_runs=runs,
    )


def test_cutoffs_are_classified_as_done_unsuccessful_missed_or_upcoming(expect):
    cutoffs = [day(f"2019-01-{n}") for n in (10, 20, 30, 31)]
    runs = [run("2019-01-10 12:00"), run("2019-01-09 12:00", "2019-1-10", errored=True)]
    runs += [
        run("2019-01-20 12:00", "", clean_rows=0),
        run("2019-01-30 12:00", " 2019-01-30"),
    ]

    expect(
        "missed_cutoffs",
        [
            (cutoffs[0], 2, 1, NOON, "done"),
            (cutoffs[1], 1, 0, None, "unsuccessful"),
            (cutoffs[2], 0, 0, None, "missed"),
            (cutoffs[3], 0, 0, None, "upcoming"),
        ],
        cutoff_calendar=list(enumerate(cutoffs)),
        link_runs=runs,
    )
