"""Tests for campaign file formatting, write/read round trips and repair."""

import csv
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, concat, lit, transform

from offerlink import Sources, schemas
from offerlink.functions.account_csv import (
    count_records,
    decode_account,
    encode_account,
    split_records,
)
from offerlink.operators import staged
from offerlink.plans import staging
from offerlink.plans.delivery import deliver_staged
from offerlink.sources.recorded_runner import accepting_runner
from tests.awkward_tables import ACCOUNTS
from tests.support import to_multiset, day, create_df, values

DAY = day("2024-03-01")


def parse_expected_accounts(text: str) -> list[str | None]:
    records, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "\n" and not in_quotes:
            records.append("")
        else:
            records[-1] += character
    accounts = []
    for record in records if records[-1] else records[:-1]:
        record = record.removesuffix("\r")
        if len(record) > 1 and record[0] == record[-1] == '"':
            record = record[1:-1].replace('""', '"')
        accounts.append(record or None)
    return accounts


def get_comparison_actions(snapshots_df, files_df) -> set[str]:
    comparison_df = staged.compare_accounts(
        snapshots_df, staging.parse_staged_records(files_df)
    )
    return {action for (action,) in values(comparison_df, "action")}


def test_record_splitting_matches_reference_parser(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a"\r\n', repeat=length)
    ]
    texts += ['"a"' * 200_000 + "\nb", "x" * 500_000, '"' + "\n" * 100_000]
    text_col = col("text")

    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        text_col,
        transform(split_records(text_col), decode_account),
        count_records(text_col),
    )

    for text, accounts, count in values(parsed_df):
        assert (accounts, count) == (parse_expected_accounts(text), len(accounts))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text('a,"\r\n '), min_size=20))
def test_account_encoding_round_trips(spark, accounts):
    records = transform(
        "accounts", lambda account: concat(encode_account(account), lit("\n"))
    )
    decoded = transform(split_records(array_join(records, "")), decode_account)

    accounts_df = create_df(spark, "accounts array<string>", [(accounts,)])

    assert values(accounts_df, decoded) == [
        ([account or None for account in accounts],)
    ]


def test_exported_files_are_standard_csv_and_round_trip(spark, workspace):
    accounts = [*ACCOUNTS, "\0", "\t"]
    rows = [("r", DAY, DAY, account, n) for n, account in enumerate(accounts)]
    rows += [("r", DAY, DAY, account, -(2**63)) for account in accounts * 8]
    expected = Counter(
        (campaign_id, account or None) for *_, account, campaign_id in rows
    )
    export = staging.export(workspace, "export")

    export.write(create_df(spark, schemas.SNAPSHOT, rows), records_per_piece=10)

    assert to_multiset(export.read_accounts(), "campaign_id", "account_id") == expected
    on_disk = Counter()
    for path in Path(export.root).glob("cutoff_date=2024-03-01/*/*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records = list(csv.reader(csv_file))
        assert len(records) <= 10
        campaign_id = int(path.parent.name.removeprefix("campaign_id="))
        on_disk.update((campaign_id, account or None) for (account,) in records)
    assert on_disk == expected
    (unquoted_path,) = Path(export.root).glob(f"*/campaign_id={accounts.index('#1')}/*")
    assert unquoted_path.read_text() == "#1\n"


def test_restaging_overwrites_only_the_same_run(spark, workspace):
    def stage_run(run_id, *pairs):
        audience_df = create_df(
            spark, schemas.AUDIENCE, [(DAY, *pair) for pair in pairs]
        )
        runs_df = create_df(spark, schemas.SNAPSHOT, [(run_id, DAY, DAY)])
        staging.stage_audience(workspace, audience_df, runs_df, run_id)

    stage_run("a", ("1", "7"), ("2", "8"))
    stage_run("b", ("3", "7"))
    stage_run("a", ("4", "9"))

    assert to_multiset(workspace.snapshots.read(), "run_id", "account_id") == {
        ("a", "4"): 1,
        ("b", "3"): 1,
    }
    run_folders = values(
        staging.list_existing_files(workspace, workspace.manifests.read()),
        "run_id",
        "folder",
    )
    contents = {
        run_id: [path.read_text() for path in Path(folder).iterdir()]
        for run_id, folder in run_folders
    }
    assert contents == {"a": ["4\n"], "b": ["3\n"]}


def test_repair_rebuilds_invalid_files_and_preserves_valid_files(
    spark, workspace, awkward_dir
):
    sources = Sources(spark, awkward_dir)
    snapshots_df = sources.read("staged_snapshots")
    files_df = sources.read("staged_files")

    comparison_df = staging.repair_files(workspace, snapshots_df, files_df)

    report = values(comparison_df, "run_id", "campaign_id", "action")
    repaired_df = workspace.repaired_files.read()
    assert get_comparison_actions(snapshots_df, repaired_df) == {"kept"}
    rebuilt_keys = {
        (run_id, f"{campaign_id}.csv")
        for run_id, campaign_id, action in report
        if action == "rebuilt"
    }
    before = values(files_df)
    after = values(repaired_df)
    assert 0 < len(rebuilt_keys) < len(report)
    assert Counter(row[:2] for row in after) == Counter(
        rebuilt_keys | {row[:2] for row in before}
    )
    assert {row for row in before if row[:2] not in rebuilt_keys} <= set(after)


def test_large_rebuilt_file_is_deliverable_and_subject_to_size_limit(
    spark, workspace, monkeypatch
):
    snapshots_df = spark.range(17_000).selectExpr(
        "'a/b' AS run_id",
        "lpad(id % 16000, 2000, '0') AS account_id",
        "7L AS campaign_id",
    )
    empty_files_df = create_df(spark, schemas.STAGED_FILES, [])

    staging.repair_files(workspace, snapshots_df, empty_files_df)

    repaired_df = workspace.repaired_files.read()
    assert repaired_df.schema == schemas.STAGED_FILES and get_comparison_actions(
        snapshots_df, repaired_df
    ) == {"kept"}
    assert values(staged.reconcile_counts(snapshots_df, repaired_df), "verdict") == [
        ("match",)
    ]
    deliveries_df = deliver_staged(
        workspace,
        accepting_runner(),
        staged.get_distinct_campaigns(snapshots_df),
        repaired_df,
    )
    assert values(deliveries_df, "status", "records", "file_bytes") == [
        ("SUCCEEDED", 17_000, 34_017_000)
    ]
    monkeypatch.setattr(staged, "MAX_FILE_BYTES", 34_000_000)
    with pytest.raises(ValueError, match="would not fit"):
        staging.repair_files(workspace, snapshots_df, empty_files_df)
