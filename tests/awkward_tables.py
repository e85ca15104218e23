"""Input tables sampled from small pools of edge cases, to force key collisions and ties.

All data, including the malformed CSV and JSON, is synthetic.
"""

import json
from random import Random

from tests.support import day, parse_utc

ACCOUNTS = [
    None,
    "",
    " ",
    "001",
    "1",
    "a",
    "A",
    "null",
    "a,b",
    'q"q',
    '"',
    '""',
    "x\ny",
    "x\r\ny",
]
ACCOUNTS += [
    "x\r",
    "back\\",
    "#1",
    "é",
    "\ufeff1",
    "\uffff",
    "\U0001f600",
    " 1 ",
    "9" * 2000,
]
CAMPAIGN_TEXTS = [
    "7",
    "7",
    "07",
    "+7",
    "8",
    "9",
    "10",
    "11",
    "-1",
    "-0",
    "9007199254740993",
]
CAMPAIGN_TEXTS += [
    "-9223372036854775808",
    "0" * 30 + "8",
    "9223372036854775808",
    None,
    "",
    "+",
]
CAMPAIGN_TEXTS += [" 7", "7\n", "7.0", "1e1", "７", "n/a"]
CAMPAIGNS = [7, 8, 9, 10, 11, 0, -1, 9007199254740993]
STATUSES = [
    "SUCCEEDED",
    "succeeded",
    "FALHA",
    "falha",
    " SUCCEEDED",
    "NOT SUCCEEDED",
    "",
    None,
]
STATUSES += ["\xa0succeeded\t", "UNKNOWN", "unknown"]
RUN_IDS = ["r1", "R1", "r1_replay", "", "a/b=c%20", "ação", "x" * 300]
DUE_DATES = [
    day(text) for text in ("2018-11-10", "2018-12-10", "2019-01-31", "2019-02-10")
]
DUE_DATES += [day("2019-02-11"), day("2019-05-10")]
# Around both DST transitions in São Paulo, and the session time zone's DST gap in October.
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2018-10-07 05:15:00",
        "2018-11-04 02:59:59.999999",
        "2018-11-04 03:00:00",
        "2018-11-04 03:00:00.700000",
        "2018-11-04 03:10:00",
        "2018-11-10 12:00:00",
        "2019-02-01 01:59:59",
        "2019-02-01 02:00:00",
        "2019-02-17 01:30:00",
        "2019-02-17 02:30:00",
    )
]
DATE_TEXTS = [
    None,
    "",
    " ",
    "2019-1-31",
    "2019-01-31",
    " 2019-01-31",
    "2019-02-30",
    "2019",
]
DATE_TEXTS += [
    "2018-11-30",
    "2018-11-30\n",
    "0000-01-01",
    "2019-01-31 00:00",
    "２０１９-01-31",
]
CELLS = [
    None,
    "",
    "7",
    "+07",
    " 7",
    "7.",
    ".5",
    "-1e3",
    "1e",
    "NaN",
    "1d",
    "TRUE",
    "false",
    "t",
]
CELLS += ["9223372036854775808", 'say "ã"\n']
FIELDS = [
    {"name": "ACCOUNT_ID"},
    {"name": "ACCOUNT_ID", "type": "INT64"},
    {"name": "CAMPAIGN_ID", "type": "INTEGER"},
    {"name": "CAMPAIGN_ID", "type": "FLOAT"},
    {"name": "campaign_id", "type": "int64"},
    {"name": "ACTIVE", "type": "BOOL"},
    {"name": "BALANCE", "type": "NUMERIC"},
    {"name": "RATE", "type": "DATE"},
    {"type": "BOOLEAN"},
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    "7",
    "{} x",
    "{}}",
    "{},{}",
    "{'a':1}",
    '{"rows":[{',
]
SPOOFED_SENTINEL_PAYLOAD = '{"totalRows":"0"},{"_end_of_text":""}] junk'


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, enforcing only key and not-null constraints."""
    rng = Random(seed)
    choice = rng.choice

    def choice_or_none(pool):
        return None if rng.random() < 0.1 else choice(pool)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    def make_random_csv():
        parts = ['"', '""', "\n", "\n", "\r\n", "a", "001", "1", ",", "é"]
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(parts, k=choice(range(12))))
        )

    run_ids = RUN_IDS + [f"run{n}" for n in range(40)]
    row_counts = [None, 0, 1, 5, 5, 5000]
    file_names = [f"{campaign}.csv" for campaign in CAMPAIGNS] + [
        "12.csv",
        "07.csv",
        "+7.csv",
    ]
    file_names += [
        "-0.csv",
        "7.CSV",
        "7.csv\n",
        "7xcsv",
        ".csv",
        "9223372036854775808.csv",
    ]
    return {
        "cutoff_calendar": _make_calendar_rows(),
        "audience_raw": [
            (
                choice_or_none(DUE_DATES),
                choice(ACCOUNTS),
                choice(CAMPAIGN_TEXTS),
                choice_or_none(TIMESTAMPS),
            )
            for _ in range(1500)
        ],
        "runner_replies": _make_reply_rows(),
        "result_pages": with_duplicates(
            [_make_random_page(rng, page_id) for page_id in range(400)]
        ),
        "link_runs": [
            {
                "run_id": run_id,
                "started_at": choice(TIMESTAMPS),
                "ended_at": (
                    None if run_id in ("r1", "") else choice_or_none(TIMESTAMPS)
                ),
                "cutoff_text": choice(DATE_TEXTS),
                "is_replay": choice([True, False]),
                "source_run_id": choice_or_none(
                    RUN_IDS if run_id in RUN_IDS else [*run_ids, "gone"]
                ),
                "errored": rng.random() < 0.2,
                "calendar_rows": choice(row_counts),
                "raw_rows": choice(row_counts),
                "clean_rows": choice(row_counts),
                "run_mode": choice([None, "", "auto", "solicitacao"]),
                "run_note": choice([None, "", "\u2003\t", " by phone\x85", "\x1f"]),
                "run_user": choice_or_none(["someone"]),
            }
            for run_id in run_ids
        ],
        "staged_snapshots": [
            (
                choice(RUN_IDS),
                choice_or_none(DUE_DATES),
                choice_or_none(DUE_DATES),
                choice(ACCOUNTS),
                choice(CAMPAIGNS),
            )
            for _ in range(300)
        ]
        + [("run0", None, None, "a", 7), ("run1", DUE_DATES[0], DUE_DATES[0], "", 7)],
        "staged_files": [
            (run_id, name, make_random_csv())
            for run_id in RUN_IDS
            for name in file_names
            if rng.random() < 0.85
        ]
        + [("run1", "7.csv", '""\r\n')],
        "removal_files": [
            (
                n,
                choice(TIMESTAMPS),
                choice_or_none(["", "list.csv", "list.csv", " "]),
                make_random_csv(),
            )
            for n in range(30)
        ]
        + [
            (30 + n, ts, "list.csv", 'a\n001\n"a,b"') for n, ts in enumerate(TIMESTAMPS)
        ],
        "job_attempts": with_duplicates(
            [
                {
                    "attempt_id": attempt_id,
                    "run_id": choice_or_none([*RUN_IDS, "gone"]),
                    "campaign_id": choice_or_none(CAMPAIGNS[1:]),
                    "removal_id": choice_or_none(range(42)),
                    "attempt_no": choice([0, 1, 1, 1, 2, 3, 4, 50, 51]),
                    "file_bytes": choice([None, -1, 0, 10, 10**12]),
                    "started_at": choice(TIMESTAMPS),
                    "ended_at": choice_or_none(TIMESTAMPS),
                    "status": choice(STATUSES),
                    "error_text": choice([None] * 8 + ["", "boom"]),
                }
                for attempt_id in range(400)
            ]
        ),
        "job_log_lines": with_duplicates(
            [
                (attempt_id, line_no, choice(TIMESTAMPS), choice(ACCOUNTS))
                for attempt_id in range(420)
                for line_no in rng.sample(
                    [-1, 1, 2, 10, 4095, 4096, 90_000], choice(range(5))
                )
            ]
        ),
        "link_ledger": with_duplicates(
            [
                {
                    "cutoff_date": DUE_DATES[0],
                    "due_date": choice(DUE_DATES),
                    "campaign_id": choice(CAMPAIGNS + [7] * 8),
                    "account_id": choice(ACCOUNTS[1:]),
                    "collected_at": choice(TIMESTAMPS),
                    "job_status": choice(STATUSES),
                    "run_id": choice([*RUN_IDS[1:], "run0", "gone"]),
                    "script": "OLD",
                }
                for _ in range(2000)
            ]
        ),
        "insert_replies": [
            (
                run_id,
                batch_no,
                choice([0, 3, 200]),
                choice_or_none([200] * 6 + [503]),
                _make_random_insert_body(rng),
            )
            for run_id in run_ids[:20]
            for batch_no in range(4)
        ],
        "ledger_outbox": [
            {
                "row_id": row_id,
                "cutoff_date": choice_or_none(DUE_DATES),
                "due_date": choice_or_none(DUE_DATES),
                "campaign_id": choice(CAMPAIGNS),
                "account_id": choice(ACCOUNTS),
                "collected_at": choice(TIMESTAMPS),
                "job_status": choice(STATUSES),
                "run_id": choice([*RUN_IDS, "gone"]),
                "script": "NEW",
            }
            for row_id in rng.sample(range(-100, 5000), 1500)
        ],
        "run_settings": [
            (
                run_id,
                size,
                choice([None, "", " ;,", "a", "\xa0a b,,c;\ta "]),
                choice_or_none(["", "x.log"]),
            )
            for run_id, size in zip(run_ids[1:], [1, 50, 0, 1001, None, 7, -1] * 6)
        ],
    }


def _make_calendar_rows() -> list[tuple]:
    rows = [
        (9, "2019-01-31", "2019-01-31"),
        (2, "2019-01-31", "\xa02019-2-10\u2003\n"),
        (3, "2019-02-01", "2019-02-10"),
        (4, "2018-11-30", None),
        (5, "2018-11-30", "2018-12-10"),
        (6, "2018-11-03", "2018-11-10"),
        (7, "2019-03-01", "2019-03-11"),
        (8, "2019-03-02", "2019-02-30"),
        (-1, "2019-03-03", "\x1f2019-02-10"),
    ]
    return [(seq, day(cutoff), text) for seq, cutoff, text in rows] + [
        (1, None, "2019-02-11")
    ]


def _make_reply_rows() -> list[tuple]:
    rows = [
        (7, 1, None, "lost"),
        (7, 2, "Succeeded", "two\nlines"),
        (7, 3, "SUCCEEDED", "later"),
    ]
    rows += [(8, n, "SUCCEEDED" if n == 50 else "FALHA", None) for n in range(1, 52)]
    rows += [
        (9, n, "SUCCEEDED" if n == 51 else "NOT SUCCEEDED", "no") for n in range(1, 52)
    ]
    rows += [
        (10, 0, "SUCCEEDED", ""),
        (10, 1, " SUCCEEDED", ""),
        (10, 3, "SUCCEEDED", ""),
    ]
    return [
        *rows,
        (9007199254740993, 1, "SUCCEEDED", ""),
        (9007199254740992, 1, "FALHA", ""),
    ]


def _make_random_page(rng: Random, page_id: int) -> tuple:
    tokens = ["", "a", "A", "b", "c"]
    rows = [
        {"f": [{"v": cell} for cell in rng.choices(CELLS, k=rng.randrange(9))]}
        for _ in range(rng.randrange(3))
    ]
    body = {
        "schema": {"fields": rng.sample(FIELDS, rng.choice([0, 3, 7, 9]))},
        "totalRows": rng.choice(["0", "9", "012", 12, "-1", "+9", "many", None]),
        "pageToken": rng.choice(tokens),
        "rows": rows + rng.choice([[], [], [{}], [{"f": [{}, None]}], [None], [7]]),
    }
    payload = json.dumps(
        {key: value for key, value in body.items() if rng.random() < 0.8}
    )
    if rng.random() < 0.06:
        payload = rng.choice(INVALID_JSON_OBJECTS)
    status = 500 if rng.random() < 0.02 else 200
    query_id = rng.randrange(50)
    request_token = rng.choice([None, *tokens])
    return page_id, query_id, request_token, TIMESTAMPS[0], status, payload


def _make_random_insert_body(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(INVALID_JSON_OBJECTS)
    errors = [{}, {"reason": "invalid"}, {"reason": "Invalid", "location": None}]
    errors += [
        {"reason": "invalid", "location": ""},
        {"reason": None, "location": "account_id"},
    ]
    entries = [
        rng.choice(
            [{}, {"index": 0, "errors": rng.choices(errors, k=rng.randrange(4))}]
        )
        for _ in range(rng.randrange(4))
    ]
    return json.dumps(
        rng.choice([{}, {"insertErrors": None}, *[{"insertErrors": entries}] * 4])
    )
