"""Approximate aggregations and model predictions. Results are estimates with error bounds."""

from pyspark.sql import DataFrame, SparkSession

from offerlink.models import forecast, runner
from offerlink.operators import sketches
from offerlink.queries.defaults import FORECAST_START, SCORING_START
from offerlink.sources.inputs import Sources
from offerlink.sources.workspace import Workspace


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per campaign and month, and use them to estimate distinct account counts."""
    monthly_sketches = sketches.build_reach_sketches(
        Sources(spark, data_dir).read("audience_raw")
    )
    return sketches.estimate_reach(
        Workspace.scratch(spark).reach.replace(monthly_sketches)
    )


def approx_frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent account ids that make up at least 0.1% of the audience."""
    return sketches.find_frequent_accounts(
        Sources(spark, data_dir).read("audience_raw")
    )


def approx_attempt_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles of successful jobs for each campaign."""
    return sketches.estimate_duration_quantiles(
        Sources(spark, data_dir).read("job_attempts")
    )


def attempt_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-attempt failure risk from December 2018 onward, training on earlier data."""
    return runner.first_try_failures(
        Sources(spark, data_dir).read("job_attempts"), SCORING_START
    )


def job_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict job durations from December 2018 onward, training on earlier jobs."""
    return runner.job_durations(
        Sources(spark, data_dir).read("job_attempts"), SCORING_START
    )


def audience_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast account counts per due date from May 2019 onward, training on earlier months."""
    return forecast.forecast_sizes(
        Sources(spark, data_dir).read("audience_raw"), FORECAST_START
    )
