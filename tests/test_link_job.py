"""End-to-end tests for LinkJob on a dataset small enough to verify by hand."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, lit

from offerlink import ExitCode, LinkJob, RunContext, Sources, schemas
from offerlink.operators.runs import STAGE_COUNT_COLUMNS
from offerlink.plans.run_log import RunIdInUseError
from offerlink.sources.campaign_files import CampaignFiles
from offerlink.sources.frames import MissingColumnsError
from tests.support import to_multiset, day, create_df, parse_utc, values

CUTOFF, DUE = day("2024-03-01"), day("2024-03-10")
CONTEXT = RunContext(
    clock=parse_utc("2024-03-02 01:30:00.900000"),
    user="someone",
    success_recipients="billing, sales;",
)
CALENDAR_ROWS = [
    (1, CUTOFF, " 2024-03-10 "),
    (2, CUTOFF, "2024-03-05"),
    (3, day("2024-02-24"), "2024-03-05"),
    (4, day("2024-03-03"), "soon"),
    (5, day("2024-03-04"), "2024-03-14"),
]
AUDIENCE_ROWS = [
    (DUE, "001", "7"),
    (DUE, "001", "7"),
    (DUE, "001", "07"),
    (DUE, "001", "8"),
    (DUE, "002", "n/a"),
    (DUE, "003", None),
    (DUE, None, "8"),
    (day("2024-03-05"), "004", "7"),
    (day("2024-03-14"), "005", "n/a"),
]
COUNT_FIELDS = [*STAGE_COUNT_COLUMNS, "campaigns_ok", "campaigns_ko", "inserted_rows"]


@pytest.fixture
def sources(make_sources) -> Sources:
    return make_sources(cutoff_calendar=CALENDAR_ROWS, audience_raw=AUDIENCE_ROWS)


@pytest.fixture
def job(workspace, call_log):
    """Return a job factory that takes a run ID. The handler raises for every campaign except 7."""

    def handler(delivery):
        if delivery.campaign_id != 7:
            raise ConnectionError("refused")
        return "SUCCEEDED", "linked"

    runner = call_log.runner(handler)
    return lambda run_id="": LinkJob(workspace, runner, replace(CONTEXT, run_id=run_id))


def counts(report) -> list:
    return [report.summary[name] for name in COUNT_FIELDS]


def fail(*_):
    raise OSError("disk full")


def test_daily_run_stages_delivers_and_records_audience(
    job, sources, workspace, call_log
):
    report = job().run(sources)

    assert (report.exit_code, counts(report)) == (ExitCode.SUCCESS, [2, 7, 4, 1, 1, 3])
    sent_lines = {
        call["campaign_id"]: sorted(call["content"].splitlines())
        for call in call_log.calls
    }
    assert sent_lines == {7: ["001", "001"], 8: ['""', "001"]}
    assert call_log.count("file_name") == {"7.csv": 1, "8.csv": 1}
    run_ts = parse_utc("2024-03-02 01:30:00")
    run_id = "20240301_223000"
    assert to_multiset(workspace.ledger.read()) == {
        (CUTOFF, DUE, 7, "001", run_ts, "SUCCEEDED", run_id, "AUDIENCE_ENGINE"): 2,
        (CUTOFF, DUE, 8, "001", run_ts, "FALHA", run_id, "AUDIENCE_ENGINE"): 1,
    }
    assert values(workspace.rejects.read(), "campaign_id", "reject_reason") == [
        (8, "account_id")
    ]
    assert set(to_multiset(workspace.results.read())) == {
        (run_id, "7", "SUCCEEDED", "linked"),
        (run_id, "8", "FALHA", ""),
    }
    metrics = workspace.metrics.read()
    assert values(metrics, "status", "run_time", "run_user", "mode", "log_path") == [
        ("SUCESSO", "22:30:00", "someone", "AUTO", f"logs/2024-03-01/{run_id}.log")
    ]
    [(recipients, body)] = values(workspace.notifications.read(), "recipients", "body")
    assert recipients == "billing; sales" and body.endswith("Inserted: 3\nIgnored: 1")


@pytest.mark.parametrize(
    ("cutoff", "status", "expected"),
    [
        ("2024-02-30", "FALHA", [None, None, None, 0, 0, 0]),
        ("2024-03-03", "FALHA", [1, None, None, 0, 0, 0]),
        ("2024-03-02", "SEM DADOS PARA PROCESSAR", [0, None, None, 0, 0, 0]),
        ("2024-3-4", "SEM DADOS PARA PROCESSAR", [1, 1, 0, 0, 0, 0]),
    ],
)
def test_early_exit_records_metrics_and_delivers_nothing(
    job, sources, workspace, call_log, cutoff, status, expected
):
    report = job().run(sources, cutoff)

    assert report.exit_code == (
        ExitCode.FAILURE if status == "FALHA" else ExitCode.NO_DATA
    )
    assert (counts(report), report.error) == (expected, None)
    assert values(workspace.metrics.read(), "status") == [(status,)]
    assert values(workspace.notifications.read(), "recipients") == [("operators",)]
    assert workspace.snapshots.read().isEmpty() and not call_log.calls


def test_missing_campaign_column_fails_instead_of_reporting_no_data(
    spark, job, sources, tmp_path
):
    sources.read("audience_raw").drop("campaign_id_raw").write.parquet(
        str(tmp_path / "audience_raw.parquet")
    )
    invalid_sources = Sources(
        spark, str(tmp_path), {"cutoff_calendar": sources.read("cutoff_calendar")}
    )

    report = job().run(invalid_sources)

    assert report.exit_code == ExitCode.FAILURE
    assert isinstance(report.error, MissingColumnsError)


def test_file_row_count_mismatch_only_logs_warning(job, sources, monkeypatch, caplog):
    original_write = CampaignFiles.write
    monkeypatch.setattr(
        CampaignFiles, "write", lambda self, df: original_write(self, df.distinct())
    )

    with caplog.at_level(logging.WARNING, "offerlink"):
        report = job().run(sources)

    assert report.exit_code == ExitCode.SUCCESS
    assert "1 campaign files do not match" in caplog.text


def test_restart_completes_run_after_ledger_write_failure(
    job, sources, make_sources, workspace, call_log, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(workspace.ledger, "replace", fail)
        report = job().run(sources)
    assert (report.exit_code, report.summary.due_date) == (ExitCode.FAILURE, DUE)

    for calendar in (CALENDAR_ROWS, [(1, CUTOFF, "2024-03-20")]):
        report = job().run(
            make_sources(cutoff_calendar=calendar, audience_raw=[(DUE, "999", "7")])
        )
        assert (report.exit_code, report.summary.due_date) == (ExitCode.SUCCESS, DUE)
        assert counts(report) == [2, 7, 4, 1, 1, 3]

    assert call_log.count("campaign_id") == {7: 1, 8: 1}
    assert to_multiset(workspace.ledger.read(), "account_id") == {("001",): 3}
    assert values(workspace.metrics.read(), "status") == [("SUCESSO",)]


def test_replay_delivers_remaining_files_without_reading_sources(
    spark, job, sources, workspace, call_log
):
    job("first").run(sources)
    for part_file in Path(workspace.root).glob("campaign_files/*/*/campaign_id=8/*"):
        part_file.unlink()

    report = job("again").run(Sources(spark, "/nowhere"), replay_of="first")

    assert (report.exit_code, counts(report)) == (
        ExitCode.SUCCESS,
        [None, None, 4, 1, 1, 3],
    )
    assert (report.summary.is_replay, report.summary.due_date) == (True, DUE)
    keys = set(call_log.count("idempotency_key"))
    assert keys == {"link/first/7", "link/first/8", "link/again/7"}
    assert to_multiset(
        workspace.ledger.read(), "run_id", "cutoff_date", "due_date"
    ) == {
        ("first", CUTOFF, DUE): 3,
        ("again", CUTOFF, DUE): 3,
    }
    assert to_multiset(workspace.snapshots.read(), "run_id") == {("first",): 4}
    for conflicting_kwargs in [{"cutoff": "2024-02-24"}, {"replay_of": "first"}]:
        with pytest.raises(RunIdInUseError):
            job("first").run(sources, **conflicting_kwargs)


def test_replay_of_unknown_run_exits_with_no_data(job, sources):
    assert job().run(sources, replay_of="never").exit_code == ExitCode.NO_DATA


def test_interrupted_backfill_restarts_from_staged_data(
    job, sources, make_sources, workspace, call_log, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(workspace.ledger, "replace", fail)
        job("all").backfill(sources)
    assert to_multiset(workspace.metrics.read(), "status") == {("FALHA",): 4}

    changed_sources = make_sources(
        cutoff_calendar=CALENDAR_ROWS[2:], audience_raw=AUDIENCE_ROWS[-1:]
    )
    for _ in range(2):
        summaries = job("all").backfill(changed_sources)

        assert sorted(
            values(
                summaries, "run_id", "exit_code", *STAGE_COUNT_COLUMNS, "inserted_rows"
            )
        ) == [
            ("all@2024-02-24", 0, 1, 1, 1, 1),
            ("all@2024-03-01", 0, 2, 7, 4, 3),
            ("all@2024-03-03", 1, 1, None, None, 0),
            ("all@2024-03-04", 2, 1, 1, 0, 0),
        ]
        assert len(call_log.calls) == 3
        output_tables = [
            workspace.ledger,
            workspace.rejects,
            workspace.results,
            workspace.metrics,
        ]
        assert [table.read().count() for table in output_tables] == [4, 1, 3, 4]


def test_saved_runs_are_replayed_under_new_run_ids(spark, job, workspace, call_log):
    snapshots = [("a", CUTOFF, DUE, "001", 7), ("a", None, DUE, "002", 7)]
    snapshots += [("b", CUTOFF, DUE, "3", 7)]
    files = [("a", "7.csv", "edited\n"), ("b", "07.csv", "3\n")]

    summaries = job().replay(
        create_df(spark, schemas.SNAPSHOT, snapshots),
        create_df(spark, schemas.STAGED_FILES, files),
    )

    assert sorted(values(summaries, "run_id", "source_run_id", *COUNT_FIELDS)) == [
        ("a_replay", "a", None, None, 2, 1, 0, 1),
        ("b_replay", "b", None, None, 1, 0, 1, 1),
    ]
    assert call_log.count("content") == {"edited\n": 1}
    rejects = workspace.rejects.read()
    assert values(rejects, "run_id", "reject_reason") == [("a_replay", "cutoff_date")]
    assert workspace.metrics.read().count() == 2


def test_replay_of_selected_run_without_snapshot_exits_with_no_data(
    spark, job, workspace, call_log
):
    summaries = job().replay(
        create_df(spark, schemas.SNAPSHOT, [("other", CUTOFF, DUE, "001", 7)]),
        create_df(
            spark,
            schemas.STAGED_FILES,
            [("other", "7.csv", "001"), ("lost", "7.csv", "001")],
        ),
        only=create_df(spark, schemas.RUNS, [("lost",)]),
    )

    assert values(summaries, "run_id", "exit_code") == [
        ("lost_replay", ExitCode.NO_DATA)
    ]
    assert workspace.ledger.read().isEmpty() and not call_log.calls


def test_resume_skips_successful_deliveries(spark, job, workspace, call_log):
    start = CONTEXT.clock
    runs = create_df(
        spark, schemas.RUNS, [("stopped", start, None), ("ended", start, start)]
    )
    snapshots = [
        (run_id, CUTOFF, DUE, "001", n)
        for run_id in ("stopped", "ended")
        for n in range(6, 10)
    ]
    files = [
        *(("stopped", f"{n}.csv", "001\n") for n in (6, 7, 8)),
        ("ended", "7.csv", ""),
    ]
    attempts = create_df(spark, schemas.ATTEMPTS, [(1, "stopped", 6, None, 77)])
    tables = (
        runs,
        create_df(spark, schemas.SNAPSHOT, snapshots),
        create_df(spark, schemas.STAGED_FILES, files),
        attempts.withColumn("status", lit("succeeded")),
    )

    first_resume = sorted(values(job().resume(*tables).drop("run_id")))
    healthy_job = LinkJob(workspace, call_log.runner(), CONTEXT)
    second_resume = sorted(values(healthy_job.resume(*tables).drop("run_id")))

    kept_row = (6, "kept", "SUCCEEDED", 0, 1)
    no_file_row = (9, "no_file", "FALHA", 0, 1)
    assert first_resume == [
        kept_row,
        (7, "sent", "SUCCEEDED", 1, 1),
        (8, "sent", "FALHA", 1, 1),
        no_file_row,
    ]
    assert second_resume == [
        kept_row,
        (7, *kept_row[1:]),
        (8, "sent", "SUCCEEDED", 1, 1),
        no_file_row,
    ]
    assert call_log.count("campaign_id") == Counter([7, 8, 8])
    assert to_multiset(workspace.ledger.read(), "job_status") == {
        ("SUCCEEDED",): 3,
        ("FALHA",): 1,
    }
    summary = values(
        workspace.summaries.read(), "run_id", "exit_code", *COUNT_FIELDS[2:]
    )
    assert summary == [("stopped", 0, 4, 3, 1, 4)]
    assert values(workspace.metrics.read(), "run_id", "status") == [
        ("stopped", "SUCESSO")
    ]


def test_killed_run_is_detected_and_resumed_without_sources(
    job, sources, workspace, call_log, monkeypatch
):
    def raise_system_exit(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(workspace.ledger, "replace", raise_system_exit)
        job("killed").run(sources)
    healthy_job = LinkJob(
        workspace, call_log.runner(), RunContext(clock=parse_utc("2024-03-03 00:00"))
    )

    resumed = healthy_job.resume_own()

    assert sorted(values(resumed, "campaign_id", "action")) == [
        (7, "kept"),
        (8, "sent"),
    ]
    summary = values(
        workspace.summaries.read(), "run_id", "due_date", "is_replay", *COUNT_FIELDS
    )
    assert summary == [("killed", DUE, False, 2, 7, 4, 2, 0, 3)]
    assert healthy_job.resume_own().isEmpty() and len(call_log.calls) == 3


def test_each_ledger_write_task_reads_one_snapshot_file(
    job, make_sources, workspace, configure
):
    configure("spark.sql.files.minPartitionNum", 1)
    edge_cases = [
        (DUE, None, "7"),
        (DUE, "", "7"),
        (DUE, "1", "07"),
        (DUE, "1", None),
        (None, "1", "7"),
    ]
    audience = [(DUE, str(n), "7") for n in range(400)] + edge_cases * 2

    job().backfill(
        make_sources(cutoff_calendar=CALENDAR_ROWS[:1], audience_raw=audience)
    )

    snapshot_rows_per_file = to_multiset(
        workspace.snapshots.read(), input_file_name()
    ).values()
    ledger_rows_per_file = to_multiset(
        workspace.ledger.read(), input_file_name()
    ).values()
    assert (sum(ledger_rows_per_file), workspace.rejects.read().count()) == (402, 1)
    assert max(ledger_rows_per_file) <= max(snapshot_rows_per_file)
