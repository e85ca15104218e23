"""Tests for repairing the ledger from prepared batches: table scan counts and edge cases."""

import pytest

from offerlink import schemas
from offerlink.operators import inserts
from offerlink.plans.recording import repair_batches
from tests.support import to_multiset, day, create_df, parse_utc

DAY = day("2024-03-01")
AT = parse_utc("2024-03-01 12:00")


def entry(account_id, status="SUCCEEDED", due_date=DAY, run_id="r") -> tuple:
    return DAY, due_date, 7, account_id, AT, status, run_id, "script"


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_repair_scans_each_table_a_bounded_number_of_times(spark, workspace):
    outbox_rows = [(n, *entry(str(n))) for n in range(10)]
    ledger_rows = [entry(str(n // 2)) for n in range(10)]
    outbox, outbox_reads = with_read_counter(
        create_df(spark, schemas.OUTBOX, outbox_rows)
    )
    ledger, ledger_reads = with_read_counter(
        create_df(spark, schemas.LEDGER, ledger_rows)
    )
    settings = create_df(spark, schemas.RUN_SETTINGS, [])
    batched, batched_reads = with_read_counter(
        inserts.assign_run_batches(outbox, settings)
    )

    report = repair_batches(
        workspace, batched, ledger, create_df(spark, schemas.INSERT_REPLIES, [])
    )

    assert to_multiset(report) == {("r", 0, 10, 0, 5, 5, "unsent", 0): 1}
    assert outbox_reads.value <= 2 * len(outbox_rows)
    assert batched_reads.value <= 3 * len(outbox_rows)
    assert ledger_reads.value <= 4 * len(ledger_rows)
