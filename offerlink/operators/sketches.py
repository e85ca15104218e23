"""Approximate aggregations that use mergeable sketches to avoid shuffling every account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from offerlink.functions.clock import truncate_to_month, seconds_between
from offerlink.functions.status import is_success
from offerlink.operators.audience import filter_valid_offers

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# Per-partition sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_reach_sketches(audience: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the targeted accounts per campaign and month."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), _HLL_PRECISION)
    due_month = truncate_to_month(col("due_date")).alias("due_month")
    return (
        filter_valid_offers(audience)
        .groupBy("campaign_id", due_month)
        .agg(sketch.alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per campaign and month; null keys mark subtotals and the total."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_accounts")
    grouping_sets = [["campaign_id", "due_month"], ["campaign_id"], ["due_month"]]
    grouped_estimates = sketches.groupingSets(
        grouping_sets, "campaign_id", "due_month"
    ).agg(estimate)
    return grouped_estimates.unionByName(
        sketches.agg(estimate), allowMissingColumns=True
    )


def find_frequent_accounts(
    audience: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find accounts with at least `1 / inverse_support` of the rows, usually placeholder ids.

    A frequent-items sketch with `16 * inverse_support` counters has an error below 25% of that
    threshold, regardless of row order. Filtering at 75% of the threshold therefore gives no false
    negatives and excludes every account below 50% of it.
    """
    max_items_tracked = lit(16 * inverse_support)
    partial_sketches = (
        audience.filter(col("account_id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function(
                "approx_top_k_accumulate", "account_id", max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant: on empty input, a global aggregate has no sketch to merge and fails.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(2 * inverse_support))
    return (
        merged_sketch.select("rows", inline(top_k).alias("account_id", "approx_rows"))
        .filter(col("approx_rows") >= 0.75 * col("rows") / inverse_support)
        .drop("rows")
    )


def estimate_duration_quantiles(attempts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of successful attempts per campaign."""
    duration_seconds = seconds_between(col("started_at"), col("ended_at")).alias(
        "seconds"
    )
    is_valid = col("campaign_id").isNotNull() & (col("ended_at") >= col("started_at"))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        attempts.filter(is_valid & is_success(col("status")))
        .select("attempt_id", "campaign_id", duration_seconds)
        .distinct()
        .groupBy("campaign_id")
        .agg(
            count("*").alias("attempts"),
            *[
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
