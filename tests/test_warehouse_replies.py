"""Tests for building warehouse requests and processing the stored replies."""

import json
from collections import Counter

from offerlink import Sources, Workspace, schemas
from offerlink.operators import inserts, pages
from offerlink.plans.loading import load_query_results
from offerlink.plans.recording import repair_batches
from offerlink.queries import ledger as ledger_queries
from offerlink.queries import pages as page_queries
from tests.awkward_tables import SPOOFED_SENTINEL_PAYLOAD
from tests.support import to_multiset, create_df, values


def test_insert_requests_batch_rows_per_run_in_send_order(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    batch_sizes = dict(values(sources.read("run_settings"), "run_id", "batch_size"))
    outbox_rows = values(sources.read("ledger_outbox"))

    requests = values(ledger_queries.ledger_insert_requests(spark, awkward_dir))

    actual = {}
    for run_id, batch_no, rows_sent, body in requests:
        actual[run_id, batch_no] = [
            tuple(row["json"].values()) for row in json.loads(body)["rows"]
        ]
        assert len(actual[run_id, batch_no]) == rows_sent
    expected, row_counts = {}, Counter()
    for _, cutoff, due, *ids, collected_at, status, run_id, script in sorted(
        outbox_rows
    ):
        batch_size = (
            batch_sizes[run_id] if batch_sizes.get(run_id) in range(1, 1001) else 1000
        )
        row = (
            cutoff and str(cutoff),
            due and str(due),
            *ids,
            f"{collected_at:%Y-%m-%dT%H:%M:%SZ}",
        )
        batch = expected.setdefault((run_id, row_counts[run_id] // batch_size), [])
        batch.append((*row, status, run_id, script))
        row_counts[run_id] += 1
    assert actual == expected


def test_repair_batches_is_idempotent(spark, workspace, awkward_dir):
    sources = Sources(spark, awkward_dir)
    second_workspace = Workspace.scratch(spark)
    batched_df = inserts.assign_run_batches(
        sources.read("ledger_outbox"), sources.read("run_settings")
    )
    ledger_df = sources.read("link_ledger")
    replies_df = sources.read("insert_replies")
    count_cols = ["restored_rows", "dropped_rows", "invalid_rows"]

    report_df = repair_batches(workspace, batched_df, ledger_df, replies_df)
    second_report_df = repair_batches(
        second_workspace, batched_df, workspace.ledger.read(), replies_df
    )

    before = to_multiset(ledger_df)
    after = to_multiset(workspace.ledger.read())
    expected_counts = (
        (after - before).total(),
        (before - after).total(),
        workspace.rejects.read().count(),
    )
    assert values(report_df.groupBy().sum(*count_cols)) == [expected_counts] and all(
        expected_counts
    )
    assert after - before <= to_multiset(batched_df, *schemas.LEDGER.names)
    assert to_multiset(second_workspace.ledger.read()) == after and set(
        values(second_report_df, *count_cols[:2])
    ) == {(0, 0)}


def test_fields_are_cast_using_per_query_schema(spark):
    def make_page(
        page_id: int, query_id: int, fields: list[tuple], *cells, status: int = 200
    ) -> tuple:
        schema = {
            "fields": [
                {"name": name, "type": field_type} for name, field_type in fields
            ]
        }
        payload = {"schema": schema, "rows": [{"f": [{"v": cell} for cell in cells]}]}
        return page_id, query_id, None, None, status, json.dumps(payload)

    page_rows = [
        make_page(
            1,
            1,
            [("ID", "INT64"), ("ON", "BOOL"), ("SINCE", "DATE")],
            "07",
            "TRUE",
            "2019",
        ),
        make_page(2, 1, [], "x"),
        make_page(
            3,
            2,
            [("ID", "STRING"), ("ID", "FLOAT"), (None, "INTEGER")],
            "07",
            "07",
            "1",
            "spare",
        ),
        make_page(4, 3, [("ID", "INT64")], "1"),
        make_page(5, 3, [], status=503),
    ]

    result_df = pages.cast_rows(
        create_df(spark, schemas.RESULT_PAGES, page_rows + page_rows[:1])
    )

    assert [tuple(row) for row in result_df.orderBy("page_id").collect()] == [
        (1, 1, 1, {"ID": 7}, {}, {"ON": True}, {"SINCE": "2019"}),
        (2, 1, 1, {"ID": None}, {}, {"ON": None}, {"SINCE": None}),
        (3, 1, 2, {"#3": 1}, {"ID#2": 7.0}, {}, {"ID": "07"}),
    ]


def test_cast_by_schema_preserves_all_rows_and_fields_of_complete_queries(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    complete_queries_df = page_queries.result_page_audit(spark, data_dir).filter(
        "bad_pages = 0"
    )
    cells_df = page_queries.decode_result_rows(spark, data_dir).join(
        complete_queries_df, "query_id", "left_semi"
    )

    rows = page_queries.cast_by_schema(spark, data_dir).collect()

    actual = {
        (*row[:2], name): value
        for row in rows
        for field_map in row[3:]
        for name, value in field_map.items()
    }
    assert actual == {
        (page_id, row_no, name): next(
            (value for value in typed_values if value is not None), None
        )
        for _, page_id, row_no, _, name, *typed_values in values(cells_df)
    }


def test_trailing_text_after_spoofed_sentinel_fails_the_batch(spark):
    replies_df = create_df(
        spark, schemas.INSERT_REPLIES, [("r", 0, 5, 200, SPOOFED_SENTINEL_PAYLOAD)]
    )

    assert values(
        inserts.batch_accounting(replies_df), "failed_batches", "inserted_rows"
    ) == [(1, 0)]


def test_invalid_queries_are_quarantined_until_reloaded_with_valid_pages(
    spark, workspace
):
    def make_page(
        page_id: int, query_id: int, *field_names: str, status: int = 200
    ) -> tuple:
        cells = [{"v": "07"}, {"v": "001"}]
        payload = {
            "schema": {"fields": [{"name": name} for name in field_names]},
            "rows": [{"f": cells}],
        }
        return page_id, query_id, None, None, status, json.dumps(payload)

    def load_pages(*page_rows: tuple) -> None:
        load_query_results(workspace, create_df(spark, schemas.RESULT_PAGES, page_rows))

    required_fields = ("CAMPAIGN_ID", "ACCOUNT_ID")
    invalid_pages = [
        make_page(3, 2, status=503),
        make_page(4, 3),
        make_page(5, 4, "ACCOUNT_ID"),
    ]
    load_pages(
        make_page(1, 1, *required_fields),
        make_page(2, 2, *required_fields),
        *invalid_pages,
    )

    assert values(workspace.query_rows.read()) == [(1, 1, 1, "001", 7)]
    assert dict(values(workspace.query_quarantine.read())) == {
        2: "unreadable_page",
        3: "no_schema",
        4: "missing_fields:CAMPAIGN_ID",
    }

    load_pages(make_page(2, 2, *required_fields), make_page(3, 2))

    assert sorted(values(workspace.query_rows.read(), "page_id")) == [(1,), (2,), (3,)]
    assert sorted(values(workspace.query_quarantine.read(), "query_id")) == [(3,), (4,)]
