"""Job runner models that predict first-attempt failure probability and job duration.

Both use only features available at submission time. A generalised linear model fits the effects of
file size and local hour. Per-campaign effects are then estimated from its residuals and joined in
as a lookup table, so the model size does not grow with the number of campaigns.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    avg,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from offerlink.functions.clock import seconds_between, to_local_timestamp
from offerlink.functions.status import is_success
from offerlink.handler import WAIT_SECONDS
from offerlink.operators.hot_keys import look_up
from offerlink.sources.folders import materialize

# Strength of the prior that shrinks campaign effects towards zero, keeping rare ones near average.
_PRIOR_WEIGHT = 2.0


def first_try_failures(attempts: DataFrame, score_from: datetime) -> DataFrame:
    """Train on first attempts before `score_from`; predict `failure_probability` for the rest."""
    is_finished_first_attempt = (col("attempt_no") == 1) & col("ended_at").isNotNull()
    failed = (~is_success(col("status"))).alias("failed")
    train_df, test_df = _split_train_test(
        attempts.filter(is_finished_first_attempt), failed, score_from
    )
    train_df = train_df.withColumn("label", col("failed").cast("double"))
    stats = _compute_training_stats(train_df)

    if stats.lowest == stats.highest:
        # Empty or single-class training data cannot be fitted; use Laplace's rule of succession.
        probability = lit(((stats.lowest or 0) * stats.rows + 1) / (stats.rows + 2))
    else:
        test_df = _fit_and_score(train_df, test_df, stats, "binomial")
        probability = 1 / (1 + exp(-col("score")))
    return test_df.select(
        "attempt_id", "campaign_id", "failed", probability.alias("failure_probability")
    )


def job_durations(attempts: DataFrame, score_from: datetime) -> DataFrame:
    """Train on successful attempts before `score_from`; add `predicted_seconds` to later ones.

    The model fits log duration, since size and load have multiplicative effects and a few jobs hang
    until the timeout. Predictions are clipped to the range of durations seen in training.
    """
    is_timed_success = is_success(col("status")) & (col("ended_at") > col("started_at"))
    duration = seconds_between(col("started_at"), col("ended_at")).alias(
        "actual_seconds"
    )
    train_df, test_df = _split_train_test(
        attempts.filter(is_timed_success), duration, score_from
    )
    train_df = train_df.withColumn("label", log("actual_seconds"))
    stats = _compute_training_stats(train_df)

    if stats.lowest == stats.highest:
        predicted = lit(math.exp(stats.lowest) if stats.rows else float(WAIT_SECONDS))
    else:
        test_df = _fit_and_score(train_df, test_df, stats, "gaussian")
        predicted = exp(least(greatest("score", lit(stats.lowest)), lit(stats.highest)))
    return test_df.select(
        "attempt_id",
        "campaign_id",
        "actual_seconds",
        predicted.alias("predicted_seconds"),
    )


def _split_train_test(
    attempts: DataFrame, target: Column, split_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split distinct campaign attempts into train (started before `split_at`) and test sets."""
    log_size = when(col("file_bytes") >= 0, log1p("file_bytes")).alias("log_size")
    hour = F.hour(to_local_timestamp(col("started_at"))).alias("hour")
    examples = (
        attempts.filter(col("campaign_id").isNotNull())
        .select("attempt_id", "campaign_id", "started_at", log_size, hour, target)
        .distinct()
    )
    examples = materialize(examples, "examples")
    is_train = col("started_at") < lit(split_at)
    return examples.filter(is_train), examples.filter(~is_train)


def _compute_training_stats(train_df: DataFrame) -> Row:
    return train_df.agg(
        count("*").alias("rows"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        avg("log_size").alias("size_mean"),
    ).first()


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, stats: Row, family: str
) -> DataFrame:
    """Fit the model and add a link-scale `score` to `test_df`. Unseen campaigns get zero effect."""
    centered_size = zeroifnull(col("log_size") - stats.size_mean)
    hour_one_hot = array_insert(array_repeat(lit(0.0), 23), col("hour") + 1, lit(1.0))
    features = array_to_vector(
        concat(array(centered_size, centered_size * centered_size), hour_one_hot)
    )

    # Pre-aggregate to one weighted row per campaign, hour and size bucket, so the cost of each
    # training iteration does not grow with the length of the history.
    binned_df = train_df.groupBy("campaign_id", "hour", floor(col("log_size") * 2)).agg(
        avg("log_size").alias("log_size"),
        avg("label").alias("label"),
        count("*").alias("weight"),
    )
    binned_df = binned_df.select(
        "campaign_id", "label", "weight", features.alias("features")
    )
    binned_df = materialize(binned_df, "cells")
    model = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=1 / stats.rows,
        tol=0.05,
        linkPredictionCol="shared_score",
    ).fit(binned_df)

    # Estimate each campaign's intercept with a single Newton step.
    fitted = col("prediction")
    weight = col("weight")
    hessian = weight * fitted * (1 - fitted) if family == "binomial" else weight
    effect = F.sum(weight * (col("label") - fitted)) / (F.sum(hessian) + _PRIOR_WEIGHT)
    campaign_effects = (
        model.transform(binned_df).groupBy("campaign_id").agg(effect.alias("effect"))
    )
    test_df = model.transform(test_df.withColumn("features", features))
    score = col("shared_score") + zeroifnull("effect")
    return look_up(test_df, campaign_effects, ["campaign_id"], "left").withColumn(
        "score", score
    )
