"""Forecast audience size per due date to detect incomplete or inflated loads before delivery."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    collect_list,
    count_distinct,
    dayofmonth,
    get,
    greatest,
    lit,
    median,
    month,
    percentile,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    year,
    zeroifnull,
)

from offerlink.sources.folders import materialize


def forecast_sizes(audience: DataFrame, forecast_from: date) -> DataFrame:
    """Return actual and predicted account counts for each due date on or after `forecast_from`.

    Customers keep their billing day, so size is modelled as a day-of-month baseline multiplied by a
    shared monthly level with a linear trend. Every component is estimated with a median, so the
    forecast is robust to a single bad historical load. A day of the month with no history is
    predicted to be zero.
    """
    sizes = (
        audience.filter(col("due_date").isNotNull())
        .groupBy("due_date")
        .agg(count_distinct("account_id").alias("actual_accounts"))
        .withColumn("day", dayofmonth("due_date"))
        .withColumn(
            "month", (year("due_date") - forecast_from.year) * 12 + month("due_date")
        )
    )
    sizes = materialize(sizes, "sizes")
    is_past = col("due_date") < lit(forecast_from)
    history = sizes.filter(is_past)

    baselines = history.groupBy("day").agg(median("actual_accounts").alias("usual"))
    # Weight the monthly median by baseline size, since high-volume days are less noisy.
    level = percentile(try_divide("actual_accounts", "usual"), 0.5, ceil("usual"))
    monthly_levels = (
        history.join(baselines, "day").groupBy("month").agg(level.alias("level"))
    )
    trend = col("line.intercept") + col("line.slope") * col("month")
    predicted = greatest(col("usual") * trend, lit(0.0))
    return (
        sizes.filter(~is_past)
        .join(baselines, "day", "left")
        .withColumn("line", _fit_median_trend(monthly_levels).scalar())
        .select("due_date", "actual_accounts", predicted.alias("predicted_accounts"))
    )


def _fit_median_trend(monthly_levels: DataFrame) -> DataFrame:
    """Return one row with a linear trend, fitted on the median slope between consecutive months."""
    points, slope = col("points"), col("slope")

    def slope_from_previous(point: Column, index: Column) -> Column:
        previous = get(points, index - 1)
        return (point.level - previous.level) / (point.month - previous.month)

    intercepts = transform(points, lambda point: point.level - slope * point.month)
    return (
        monthly_levels.dropna()
        .agg(sort_array(collect_list(struct("month", "level"))).alias("points"))
        .withColumn(
            "slope", zeroifnull(_array_median(transform(points, slope_from_previous)))
        )
        .select(struct(slope, _array_median(intercepts).alias("intercept")))
    )


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(array_compact(values))
    return get(sorted_values, (size(sorted_values) / 2).cast("int"))
