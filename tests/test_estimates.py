"""Tests that validate sketches against exact counts and models against holdout data."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, expr, floor, lit, when

from offerlink import Sources, schemas
from offerlink.models import forecast, runner
from offerlink.operators import sketches
from offerlink.queries import estimates
from offerlink.queries.defaults import FORECAST_START, SCORING_START
from tests.support import day, create_df, values


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request, data_root) -> str:
    """Use the larger generated dataset, since error bounds are not meaningful on small tables."""
    if request.param == "generated":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def read(data_dir, table_name: str, *columns: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    ).to_pylist()


def load_campaign_attempts(data_dir) -> list[dict]:
    deduplicated = {
        row["attempt_id"]: row for row in read(data_dir, "job_attempts")
    }.values()
    for row in deduplicated:
        row["failed"] = (row["status"] or "").upper() != "SUCCEEDED"
        row["seconds"] = (
            row["ended_at"] and (row["ended_at"] - row["started_at"]).total_seconds()
        )
    return [
        row
        for row in deduplicated
        if row["campaign_id"] is not None and row["ended_at"]
    ]


def assert_frequency_estimates_within_tolerance(
    estimated_counts: dict, exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {account for account, n in exact_counts.items() if n >= total / 1000} <= set(
        estimated_counts
    )
    for account, estimate in estimated_counts.items():
        assert (
            exact_counts[account]
            >= total / 2000
            >= abs(estimate - exact_counts[account])
        )


def test_reach_estimate_is_within_five_percent(spark, data_dir):
    exact_accounts = defaultdict(set, {(None, None): set()})
    for row in read(
        data_dir, "audience_raw", "due_date", "account_id", "campaign_id_raw"
    ):
        due_date, account, raw_id = row.values()
        if None in (due_date, account, raw_id) or not re.fullmatch(
            "[+-]?[0-9]+", raw_id
        ):
            continue
        if -(2**63) <= int(raw_id) < 2**63:
            for campaign in (int(raw_id), None):
                exact_accounts[campaign, due_date.replace(day=1)].add(account)
                exact_accounts[campaign, None].add(account)

    rows = values(estimates.approx_campaign_reach(spark, data_dir))

    assert Counter(row[:2] for row in rows) == Counter(exact_accounts.keys())
    for campaign, month, estimate in rows:
        assert estimate == pytest.approx(
            len(exact_accounts[campaign, month]), rel=0.05, abs=2
        )


def test_merges_persisted_sketches_from_separate_loads(spark, workspace):
    def write_sketches(due_date: str, accounts: range) -> None:
        rows = [(day(due_date), str(account), "7") for account in accounts]
        workspace.reach.replace(
            sketches.build_reach_sketches(create_df(spark, schemas.AUDIENCE, rows))
        )

    write_sketches("2019-01-10", range(30_000))
    write_sketches("2019-02-10", range(20_000, 40_000))

    reach = {
        row[:2]: row[2]
        for row in values(sketches.estimate_reach(workspace.reach.read()))
    }
    assert reach[7, None] == pytest.approx(40_000, rel=0.05)


def test_finds_all_frequent_accounts(spark, data_dir):
    accounts = [
        row["account_id"] for row in read(data_dir, "audience_raw", "account_id")
    ]

    estimated = dict(values(estimates.approx_frequent_accounts(spark, data_dir)))

    assert_frequency_estimates_within_tolerance(
        estimated, Counter(account for account in accounts if account is not None)
    )


@pytest.mark.parametrize("stride", [1, 7919])
def test_finds_frequent_accounts_at_threshold_regardless_of_row_order(spark, stride):
    n = col("id") * stride % 400_000
    account = (
        when(n < 120_000, concat(lit("at"), floor(n / 400)))
        .when(n < 179_700, concat(lit("below"), floor((n - 120_000) / 199)))
        .otherwise(n.cast("string"))
    )
    audience = spark.range(400_000, numPartitions=5).select(account.alias("account_id"))

    estimated = dict(values(sketches.find_frequent_accounts(audience)))

    assert len(estimated) == 300
    assert_frequency_estimates_within_tolerance(
        estimated, Counter(account for (account,) in values(audience))
    )


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_durations = defaultdict(list)
    for row in load_campaign_attempts(data_dir):
        if not row["failed"] and row["seconds"] >= 0:
            exact_durations[row["campaign_id"]].append(row["seconds"])

    rows = values(estimates.approx_attempt_durations(spark, data_dir))

    assert {row[0]: row[1] for row in rows} == {
        key: len(durations) for key, durations in exact_durations.items()
    }
    for campaign, n, *quantiles in rows:
        durations = sorted(exact_durations[campaign])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.01) * n)
            max_rank = math.ceil((q + 0.01) * n + 1)
            assert (
                durations[max(min_rank, 1) - 1]
                <= estimate
                <= durations[min(max_rank, n) - 1]
            )


def test_failure_model_outperforms_base_rate(spark, data_dir):
    first_attempts = [
        row for row in load_campaign_attempts(data_dir) if row["attempt_no"] == 1
    ]
    holdout = {
        row["attempt_id"]: row["failed"]
        for row in first_attempts
        if row["started_at"] >= SCORING_START
    }

    rows = values(estimates.attempt_failure_model(spark, data_dir))

    assert sorted((row[0], row[2]) for row in rows) == sorted(holdout.items())
    assert all(0 <= probability <= 1 for *_, probability in rows)
    if len(rows) >= 1000:
        base_rate = fmean(
            row["failed"] for row in first_attempts if row["started_at"] < SCORING_START
        )
        brier_score = fmean(
            (probability - failed) ** 2 for *_, failed, probability in rows
        )
        assert brier_score <= 0.97 * fmean(
            (base_rate - failed) ** 2 for failed in holdout.values()
        )


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    successes = [
        row
        for row in load_campaign_attempts(data_dir)
        if not row["failed"] and row["seconds"] > 0
    ]
    holdout = {
        row["attempt_id"]: row["seconds"]
        for row in successes
        if row["started_at"] >= SCORING_START
    }

    rows = values(estimates.job_duration_model(spark, data_dir))

    assert sorted((row[0], row[2]) for row in rows) == sorted(holdout.items())
    assert all(0 < predicted < math.inf for *_, predicted in rows)
    if len(rows) >= 200:
        baseline = median(
            row["seconds"] for row in successes if row["started_at"] < SCORING_START
        )
        mae = fmean(abs(predicted - actual) for *_, actual, predicted in rows)
        assert mae <= 0.8 * fmean(abs(baseline - actual) for actual in holdout.values())


@pytest.mark.parametrize(
    ("model", "change"),
    [
        (runner.first_try_failures, ("status", "'FALHA'")),
        (runner.job_durations, ("ended_at", "ended_at + (ended_at - started_at)")),
    ],
)
def test_models_have_no_target_leakage(spark, data_root, model, change):
    attempts = Sources(spark, str(data_root / "sf0.01")).read("job_attempts")
    column, override_expr = change
    is_scored = col("started_at") >= lit(SCORING_START)
    perturbed_col = when(is_scored, expr(override_expr)).otherwise(col(column))

    before, after = [
        {row[0]: row[3] for row in values(model(history, SCORING_START))}
        for history in (attempts, attempts.withColumn(column, perturbed_col))
    ]

    assert before and after == pytest.approx(before)


@pytest.mark.parametrize("training_rows", [0, 1, 4])
def test_models_handle_little_or_no_training_data(spark, training_rows):
    def make_attempt(n: int, offset_days: int) -> tuple:
        start = SCORING_START + timedelta(days=offset_days)
        status = "FALHA" if n % 2 else "SUCCEEDED"
        return (
            n,
            "r",
            7,
            None,
            1,
            None,
            start,
            start + timedelta(seconds=10 + 15 * n),
            status,
        )

    attempts = create_df(
        spark,
        schemas.ATTEMPTS,
        [make_attempt(n, -1) for n in range(training_rows)] + [make_attempt(10, 1)],
    )

    (failure_row,) = values(runner.first_try_failures(attempts, SCORING_START))
    (duration_row,) = values(runner.job_durations(attempts, SCORING_START))

    expected = {0: (0.5, 600), 1: (1 / 3, 10), 4: (0.5, 20)}[training_rows]
    assert (failure_row[3], duration_row[3]) == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forecast_halves_error_of_mean_baseline(spark, data_root, scale):
    accounts_by_date = defaultdict(set)
    for row in read(data_root / scale, "audience_raw", "due_date", "account_id"):
        accounts_by_date[row["due_date"]].add(row["account_id"])
    sizes = {
        due_date: len(ids - {None})
        for due_date, ids in accounts_by_date.items()
        if due_date
    }
    baseline = fmean(
        size for due_date, size in sizes.items() if due_date < FORECAST_START
    )

    rows = values(estimates.audience_size_forecast(spark, str(data_root / scale)))

    holdout = [
        (due_date, size)
        for due_date, size in sizes.items()
        if due_date >= FORECAST_START
    ]
    assert sorted(row[:2] for row in rows) == sorted(holdout)
    total_abs_error = sum(abs(predicted - actual) for _, actual, predicted in rows)
    assert total_abs_error <= 0.5 * sum(abs(baseline - actual) for _, actual, _ in rows)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([], 0),
        ([0], 0),
        ([12], 12),
        ([10, 20, 30, 40], 50),
        ([90, 60, 30, 1], 0),
        ([9, 9, 9, 900], 9),
    ],
)
def test_forecast_follows_trend_and_ignores_single_outlier(spark, history, expected):
    rows = [(day("2019-05-10"), None), (day("2019-05-11"), "1"), (None, "1")]
    for month, size in enumerate(history, start=1):
        due_date = day(f"2019-0{month}-10")
        rows += [(due_date, None)] + [
            (due_date, str(account)) for account in range(size)
        ] * 2

    predictions = forecast.forecast_sizes(
        create_df(spark, schemas.AUDIENCE, rows), FORECAST_START
    )

    assert sorted(values(predictions)) == [
        (day("2019-05-10"), 0, pytest.approx(expected)),
        (day("2019-05-11"), 1, 0),
    ]
