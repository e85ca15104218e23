"""Tests for removing accounts with withdrawn offers, using a small, hand-verifiable dataset."""

import pytest

from offerlink import RunContext
from offerlink.plans.removal import remove_withdrawn
from offerlink.queries.ledger import withdrawn_links
from tests.support import to_multiset, day, parse_utc, values

DUE = day("2024-03-10")
DROPPED = day("2023-01-10")
LINKED = parse_utc("2024-03-01 12:00")
LATER = parse_utc("2024-03-02 12:00")
CONTEXT = RunContext(clock=parse_utc("2024-03-05 12:00"))


@pytest.fixture
def sources(make_sources):
    links = [
        (DUE, 1, account) for account in ("both", "both", "only", "ended", "valid", "")
    ]
    links += [(DUE, 2, "both"), (DROPPED, 2, "both"), (DUE, 3, "both")]
    return make_sources(
        audience_raw=[(DUE, "both", "02"), (DUE, "both", "3"), (DUE, "valid", "1")],
        link_ledger=[(DUE, *link, LINKED, "succeeded", "old", "S") for link in links]
        + [(DUE, DUE, 1, "failed", LINKED, "FALHA", "old", "S")],
        removal_files=[(1, LATER, "a.csv", "ended"), (2, LINKED, "b.csv", "only")]
        + [(3, LATER, "c.csv", "both")],
        job_attempts=[
            {"attempt_id": n, "removal_id": n, "status": status}
            for n, status in enumerate(["SUCCEEDED", "SUCCEEDED", "FALHA"], 1)
        ],
    )


def test_withdrawn_links_excludes_ended_links_and_flags_accounts_with_valid_links(
    spark, sources
):
    candidates_df = withdrawn_links(spark, sources.folder)

    assert sorted(
        values(candidates_df, "account_id", "campaign_id", "holds_valid_link")
    ) == [
        ("", 1, False),
        ("both", 1, True),
        ("only", 1, False),
    ]


def test_removal_is_idempotent_and_restores_valid_links(workspace, sources, call_log):
    runner = call_log.runner(
        lambda delivery: ("FALHA" if delivery.campaign_id == 3 else "SUCCEEDED", "")
    )

    for _ in range(2):
        outcomes_df = remove_withdrawn(workspace, CONTEXT, sources, runner, runner)

    assert sorted(
        values(outcomes_df, "account_id", "campaign_id", "outcome", "tries")
    ) == [
        ("both", 1, "removed", 0),
        ("both", 2, "relinked", 1),
        ("both", 2, "relinked", 1),
        ("both", 3, "relink_failed", 3),
        ("only", 1, "removed", 0),
    ]
    removal_call, *relink_calls = call_log.calls
    assert (removal_call["campaign_id"], sorted(removal_call["content"].split())) == (
        None,
        ["both", "only"],
    )
    assert [call["content"] for call in relink_calls] == ["both\n"] * 4
    ledger_counts = to_multiset(workspace.ledger.read(), "campaign_id", "job_status")
    assert ledger_counts == {(2, "SUCCEEDED"): 2, (3, "FALHA"): 1}
    next_day_context = RunContext(clock=parse_utc("2024-03-06 12:00"))
    assert remove_withdrawn(
        workspace, next_day_context, sources, runner, runner
    ).isEmpty()
    assert len(call_log.calls) == workspace.tries.read().count() == 5


def test_failed_removal_skips_relinking(workspace, sources, call_log):
    failing_runner = call_log.runner(lambda _: ("FALHA", ""))

    outcomes_df = remove_withdrawn(
        workspace, CONTEXT, sources, failing_runner, call_log.runner()
    )

    assert to_multiset(outcomes_df, "outcome") == {("removal_failed",): 5}
    assert (
        call_log.count("campaign_id") == {None: 3} and workspace.ledger.read().isEmpty()
    )
