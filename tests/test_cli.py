"""Tests for the CLI and its exit codes."""

import sys
from types import SimpleNamespace

import pytest

from offerlink.cli import main
from tests.support import day, parse_utc, values

DUE = day("2024-03-10")
NOON = parse_utc("2024-03-01 12:00")


@pytest.fixture
def run(make_sources, workspace, tmp_path):
    sources = make_sources(
        cutoff_calendar=[(1, day("2024-03-01"), "2024-03-10")],
        audience_raw=[(day("2024-03-10"), "001", "7")],
        runner_replies=[(7, 1, "FALHA"), (7, 2, "SUCCEEDED")],
        removal_files=[(1, NOON, "list.csv", "002\n")],
        link_ledger=[
            (DUE, DUE, n, "001", NOON, "SUCCEEDED", "old", "S") for n in (7, 8)
        ],
    )
    path_args = ["--sources", sources.folder, "--workspace", workspace.root]
    return lambda *args: main(
        [*args, *path_args, "--log-folder", str(tmp_path / "logs")]
    )


def test_on_request_run_writes_log_and_metrics(run, workspace, tmp_path):
    request_args = ["--user", "someone", "--on-request", " late "]

    assert run("link", "2024-03-01", "--rehearse", *request_args) == 0

    assert values(workspace.ledger.read(), "account_id", "job_status") == [
        ("001", "SUCCEEDED")
    ]
    (log_file,) = tmp_path.glob("logs/*/*.log")
    assert "ended with SUCESSO" in log_file.read_text()
    assert values(workspace.metrics.read(), "mode", "note", "run_user", "log_path") == [
        ("SOLICITACAO", "late", "someone", str(log_file))
    ]


def test_backfill_succeeds_when_campaign_exhausts_retries(run, workspace):
    assert run("backfill", "--rehearse", "--max-attempts", "1") == 0

    assert values(workspace.ledger.read(), "job_status") == [("FALHA",)]


@pytest.mark.parametrize(
    ("words", "code"),
    [
        (["link", "yesterday", "--rehearse"], 1),
        (["link", "--handler", "no_such_module:send"], 1),
        (["link", "--rehearse"], 2),
        (["link", "--replay", "never", "--rehearse"], 2),
        (["resume", "--rehearse"], 2),
        (["resume", "--history", "--rehearse"], 2),
        (["withdraw", "--handler", "builtins:print"], 1),
    ],
)
def test_exit_codes(run, words, code):
    assert run(*words) == code


def test_removals_are_sent_to_custom_handlers(
    spark, run, workspace, call_log, monkeypatch
):
    monkeypatch.setitem(
        sys.modules, "mine", SimpleNamespace(send=call_log.runner().handler)
    )

    assert run("remove", "--handler", "mine:send") == 0
    assert (
        run("withdraw", "--handler", "mine:send", "--removal-handler", "mine:send") == 0
    )
    assert main(["publish", "audit", "relinked", "--workspace", workspace.root]) == 0

    sent = [(call["campaign_id"], call["content"]) for call in call_log.calls]
    assert sent == [(None, "002\n"), (None, "001\n"), (7, "001\n")]
    assert values(spark.table("audit.relinked"), "campaign_id", "job_status") == [
        (7, "SUCCEEDED")
    ]


def test_builtin_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")

    assert (
        main(["query", "first_due_date", "--sources", awkward_dir, "--output", output])
        == 0
    )

    due_dates = dict(values(spark.read.parquet(output), "cutoff_date", "due_date"))
    assert (due_dates[day("2019-01-31")], due_dates[day("2018-11-30")]) == (
        day("2019-02-10"),
        None,
    )


def test_usage_error_exits_with_failure_code_instead_of_no_data_code(run):
    with pytest.raises(SystemExit, match="1"):
        run("link")
