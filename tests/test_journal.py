"""Tests that journal entries are immediately readable and cheap enough to write per attempt."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from offerlink import RetryPolicy, Runner, Streams, journal
from offerlink.handler import HandlerAttempt
from offerlink.journal import Journal
from tests.support import values


def test_streaming_attempts_are_journaled_without_a_syscall_per_entry(
    make_sources, workspace
):
    def report_write_syscalls(_):
        io_stats = dict(
            line.split(": ") for line in Path("/proc/self/io").read_text().splitlines()
        )
        return "FALHA", io_stats["syscw"]

    sources = make_sources(staged_files=[("r", f"{n}.csv", "001\n") for n in range(40)])
    runner = Runner(report_write_syscalls, RetryPolicy(pause_seconds=0))

    Streams(workspace).dispatch_files(
        sources.stream("staged_files"), runner
    ).awaitTermination()

    write_counts = [int(log) for (log,) in values(workspace.tries.read(), "log")]
    assert len(write_counts) == 2_000 and max(write_counts) - min(write_counts) < 100


def test_concurrent_writes_of_any_size_are_readable_before_and_after_close(
    spark, tmp_path
):
    entries = [
        {"n": n, "log": "x" * (600_000 if n % 1_000 == 7 else n % 900)}
        for n in range(5_000)
    ]
    writer = Journal(tmp_path.as_uri())

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(writer.write, map(json.dumps, entries)))

    for _ in range(2):
        recovered = Journal(tmp_path.as_uri()).earlier_notes()
        assert sorted(recovered, key=lambda entry: entry["n"]) == entries
        journal_df = spark.read.json(str(tmp_path), "n long", mode="FAILFAST")
        assert sorted(values(journal_df)) == [(n,) for n in range(5_000)]
        writer.close()


def test_no_entries_are_lost_when_mmap_is_unsupported(tmp_path, monkeypatch):
    def failing_mmap(*_, **__):
        raise OSError("No such device")

    monkeypatch.setattr(journal, "mmap", failing_mmap)
    writer = Journal(tmp_path.as_uri())

    for n in range(3):
        writer.write(json.dumps({"n": n}))

    assert sorted(entry["n"] for entry in writer.earlier_notes()) == [0, 1, 2]
    writer.close()


def test_attempt_with_special_characters_round_trips_through_json():
    # The special characters are synthetic test data.
    attempt = HandlerAttempt(
        3, 2**53 + 1, 2**60, "", 'a "b"\\\r\n\x00é 😀', None, False, True
    )

    entry = f"{{{attempt.json_fields()}}}"

    assert json.loads(entry) == attempt._asdict() and len(entry.splitlines()) == 1
