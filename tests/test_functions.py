"""Tests for column expressions against hand-computed expected values."""

import sys

import pytest
from pyspark.sql.functions import col

from offerlink.functions import clock, text
from offerlink.functions.account_csv import campaign_of_file
from offerlink.functions.json_text import parse_json_object
from offerlink.functions.status import is_success
from tests.support import day, create_df, parse_utc, values

PARSING_CASES = {
    text.to_long: (
        {"7": 7, "+007": 7, "-0": 0, "9223372036854775807": 2**63 - 1},
        ["9223372036854775808", " 7", "7\n", "7.0", "1e2", "７", "+", "7L"],
    ),
    text.to_count: ({"012": 12}, ["-1", "+1"]),
    text.to_double: (
        {"1.": 1.0, "-.5": -0.5, "+1.5E-2": 0.015},
        [".", "1e", "NaN", "Infinity", "1d", "0x1p3", "1 ", "1,5"],
    ),
    text.to_boolean: ({"TRUE": True, "faLse": False}, ["t", "yes", "1", " true"]),
    text.to_date: (
        {"2018-7-5": day("2018-07-05"), "2020-02-29": day("2020-02-29")},
        [
            "2019-02-29",
            "2019",
            "19-01-01",
            "2019-01-01T00",
            "2019-01-01\n",
            "0000-01-01",
        ],
    ),
    campaign_of_file: (
        {"4107.csv": 4107, "-1.csv": -1, "0.csv": 0},
        [
            "04107.csv",
            "+1.csv",
            "-0.csv",
            "4107.CSV",
            "4107 (1).csv",
            "1.csv\n",
            "9" * 20 + ".csv",
        ],
    ),
}


def apply_column_function(spark, function, inputs) -> dict:
    df = create_df(spark, "value string", [(value,) for value in inputs])
    return dict(values(df, "value", function(col("value"))))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_null_unless_entire_string_is_valid(
    spark, configure, function, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases, invalid_inputs = PARSING_CASES[function]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])

    assert apply_column_function(spark, function, expected) == expected


def test_trim_strips_all_unicode_whitespace_and_nothing_else(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    padding = "".join(whitespace - set(separators))
    expected = {f"{padding}a b{padding}": "a b", padding: "", separators: separators}

    assert apply_column_function(spark, text.trim_space, expected) == expected


def test_is_success_ignores_case_but_not_whitespace(spark):
    expected = {
        "succeeded": True,
        "SUCCEEDED ": False,
        "NOT SUCCEEDED": False,
        None: False,
    }

    assert apply_column_function(spark, is_success, expected) == expected


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    # The invalid inputs are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = ["", "null", "[{}]", "{} x", "{}]", "{},{}", '{"a":NaN}']
    invalid += ["{'a':1}", '{"a":[', '{"a":1,}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)

    assert (
        apply_column_function(
            spark, lambda value: parse_json_object(value, "a").isNotNull(), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin", "Asia/Kathmandu"]
)
def test_timestamps_handle_dst_regardless_of_session_timezone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        "2018-11-04 02:59:59.999999": ("20181103_235959", "2018-11-04T02:59:59Z"),
        "2018-11-04 03:00:00": ("20181104_010000", "2018-11-04T03:00:00Z"),
        "2019-02-17 01:30:00": ("20190216_233000", "2019-02-17T01:30:00Z"),
        "2019-02-17 02:30:00": ("20190216_233000", "2019-02-17T02:30:00Z"),
        "2019-03-31 05:30:00": ("20190331_023000", "2019-03-31T05:30:00Z"),
    }
    ts_col = col("at")

    df = create_df(spark, "at timestamp", [(parse_utc(ts),) for ts in expected])

    assert values(
        df, clock.run_stamp(ts_col), clock.format_utc_timestamp(ts_col)
    ) == list(expected.values())
    assert values(df, clock.truncate_to_utc_hour(ts_col)) == [
        (parse_utc(f"{ts[:13]}:00"),) for ts in expected
    ]


def test_duration_is_truncated_to_seconds_and_does_not_wrap_at_24_hours(spark):
    start = parse_utc("2019-01-01 00:00:00.500000")
    expected = {
        "2019-01-01 00:00:01.400000": "00:00:00",
        "2019-01-05 04:01:02.500000": "100:01:02",
        "2019-01-01 00:00:00.499999": None,
    }

    df = create_df(
        spark, "a timestamp, b timestamp", [(start, parse_utc(end)) for end in expected]
    )

    elapsed = clock.format_duration(col("a"), col("b"))
    assert values(df, elapsed) == [(formatted,) for formatted in expected.values()]
