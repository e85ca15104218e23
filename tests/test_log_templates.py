"""Tests for extracting message templates from runner logs."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from offerlink import Sources, schemas
from offerlink.operators.log_templates import extract_message_templates
from offerlink.queries.deliveries import log_message_templates
from tests.support import to_multiset, create_df, values


def test_lines_differing_only_in_values_share_a_template(spark):
    # The log lines are synthetic test data.
    messages = {
        1: [
            "WARN account 01 skipped: blocked",
            'WARN account 5"3\n7 skipped: blocked',
            None,
            " ",
        ],
        2: [" WARN  account ac17 skipped: blocked", "WARN account 02 skipped: closed"],
        3: [
            "DEBUG state a=1",
            "DEBUG state " + "k=v " * 50_000,
            "error: see /var/log ✓",
        ],
        99: ["done"],
    }
    lines = [
        (attempt_id, n, None, text)
        for attempt_id in messages
        for n, text in enumerate(messages[attempt_id])
    ]
    attempts = [(1, "r", 7), (1, "r", 7), (2, "s", 7), (3, "s", 8)]

    templates = extract_message_templates(
        create_df(spark, schemas.LOG_LINES, lines * 2),
        create_df(spark, schemas.ATTEMPTS, attempts),
    )

    assert to_multiset(templates.drop("example")) == Counter(
        [
            (7, "WARN", "WARN account <*> skipped: blocked", 3, 2, 0.75),
            (7, "WARN", "WARN account <*> skipped: closed", 1, 1, 0.25),
            (7, "INFO", "", 2, 1, 1.0),
            (8, "DEBUG", "DEBUG state <*>", 2, 1, 1.0),
            (8, "ERROR", "error: see <*> ✓", 1, 1, 1.0),
            (None, "INFO", "done", 1, 1, 1.0),
        ]
    )


def test_masks_high_cardinality_tokens_and_keeps_low_cardinality_tokens(spark):
    # The log lines are synthetic test data.
    names = [first + second for first in "abcdef" for second in "uvwxyz"]
    messages = [
        f"user {name} of {name[::-1]} is {reason}"
        for name in names
        for reason in ("new", "late")
    ]
    messages += ["user root of all is new"] * 20
    lines = [(1, n, None, text) for n, text in enumerate(messages)]

    templates = extract_message_templates(
        create_df(spark, schemas.LOG_LINES, lines),
        create_df(spark, schemas.ATTEMPTS, [(1, "r", 7)]),
    )

    assert sorted(values(templates, "template", "lines", "attempts")) == [
        ("user <*> of <*> is late", 36, 1),
        ("user <*> of <*> is new", 36, 1),
        ("user root of all is new", 20, 1),
    ]


def test_small_template_set_covers_all_distinct_lines(spark, data_dir):
    templates = log_message_templates(spark, data_dir)

    line_count, template_count = templates.agg(
        F.sum("lines"), count_distinct("template")
    ).first()
    assert (line_count or 0) == Sources(spark, data_dir).read(
        "job_log_lines"
    ).distinct().count()
    assert template_count <= 25
