"""Reports that profile the source audience before delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    when,
    zeroifnull,
)

from offerlink.functions.clock import LOCAL_ZONE, to_local_date, truncate_to_month
from offerlink.operators.audience import OFFER_KEY, filter_valid_offers
from offerlink.sources.folders import materialize


def due_date_coverage(audience: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Reconcile the due dates of the cutoffs with the due dates in the audience."""
    cutoff_counts = cutoffs.groupBy("due_date").agg(count("*").alias("cutoffs"))
    audience_counts = (
        audience.filter(col("due_date").isNotNull())
        .groupBy("due_date")
        .agg(
            count("*").alias("raw_rows"), count_distinct("account_id").alias("accounts")
        )
    )
    coverage_status = (
        when(col("cutoffs") == 0, "unreached")
        .when(col("raw_rows") == 0, "no_audience")
        .when(col("cutoffs") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        cutoff_counts.join(audience_counts, "due_date", "full")
        .fillna(0)
        .withColumn("verdict", coverage_status)
    )


def late_offers(
    audience: DataFrame, cutoffs: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the offers first loaded after the cutoff date, per cutoff and campaign."""
    arrivals = (
        filter_valid_offers(audience)
        .groupBy(OFFER_KEY)
        .agg(to_local_date(F.min("loaded_at"), zone).alias("arrived"))
        .groupBy("due_date", "campaign_id", "arrived")
        .agg(count("*").alias("offers"))
    )
    offers = col("offers")
    days_late = greatest(datediff("arrived", "cutoff_date"), lit(0))
    return (
        arrivals.join(cutoffs, "due_date")
        .groupBy("cutoff_date", "campaign_id")
        .agg(
            F.sum(offers).alias("offers"),
            F.sum(when(days_late > 0, offers).otherwise(0)).alias("late_offers"),
            F.sum(when(col("arrived").isNull(), offers).otherwise(0)).alias(
                "undated_offers"
            ),
            F.max(days_late).alias("max_days_late"),
        )
    )


def multi_campaign_accounts(audience: DataFrame) -> DataFrame:
    """Return invoices targeted by two or more campaigns, with campaign ids in ascending order."""
    return (
        _campaigns_per_invoice(audience)
        .filter(size("ids") > 1)
        .select(
            "due_date",
            "account_id",
            size("ids").cast("long").alias("campaigns"),
            array_join(col("ids").cast("array<string>"), ",").alias("campaign_ids"),
        )
    )


def campaign_overlap(audience: DataFrame) -> DataFrame:
    """Compute the shared invoice count and Jaccard index for each pair of campaigns.

    To avoid a self-join, invoices are first aggregated to a count per distinct set of campaigns,
    and only those sets are exploded into campaign pairs.
    """
    campaign_sets = (
        _campaigns_per_invoice(audience)
        .groupBy("ids")
        .agg(count("*").alias("invoices"))
    )
    ids_from_position = F.slice("ids", col("position") + 1, size("ids"))
    pair_counts = (
        campaign_sets.select("*", posexplode("ids").alias("position", "campaign_a"))
        .select(
            "campaign_a", explode(ids_from_position).alias("campaign_b"), "invoices"
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("invoices").alias("shared"))
    )
    pair_counts = materialize(pair_counts, "overlap")
    overlap = pair_counts.filter(col("campaign_a") < col("campaign_b"))
    totals = pair_counts.filter(col("campaign_a") == col("campaign_b"))
    for side in "ab":
        side_totals = totals.select(
            f"campaign_{side}", col("shared").alias(f"invoices_{side}")
        )
        overlap = overlap.join(side_totals, f"campaign_{side}")
    union_size = col("invoices_a") + col("invoices_b") - col("shared")
    return overlap.select(
        "campaign_a",
        "campaign_b",
        "shared",
        "invoices_a",
        "invoices_b",
        (col("shared") / union_size).alias("jaccard"),
    )


def monthly_membership_changes(audience: DataFrame) -> DataFrame:
    """Count the new, retained and churned accounts of each campaign, month over month.

    Each membership is counted in its own month and again as the next month's prior-month total.
    """
    memberships = (
        filter_valid_offers(audience)
        .groupBy("campaign_id", "account_id")
        .agg(collect_set(truncate_to_month(col("due_date"))).alias("months"))
        .select("campaign_id", "months", explode("months").alias("month"))
        .groupBy("campaign_id", "month")
        .agg(
            count("*").alias("members"),
            count_if(array_contains("months", add_months("month", -1))).alias("stayed"),
        )
    )
    memberships = materialize(memberships, "memberships")
    current_and_next_month = stack(
        lit(2),
        *(col("month"), col("members"), col("stayed"), lit(None)),
        *(add_months("month", 1), lit(None), lit(None), col("members")),
    ).alias("due_month", "members", "stayed", "before")
    latest_month = memberships.select(F.max("month")).scalar()
    return (
        memberships.select("campaign_id", current_and_next_month)
        .filter(col("due_month") <= latest_month)
        .groupBy("campaign_id", "due_month")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("members", "stayed", "before")
            ]
        )
        .select(
            "campaign_id",
            "due_month",
            "members",
            "stayed",
            (col("members") - col("stayed")).alias("entered"),
            (col("before") - col("stayed")).alias("departed"),
        )
    )


def _campaigns_per_invoice(audience: DataFrame) -> DataFrame:
    """Collect each invoice's sorted campaign `ids`. Duplicates are removed before the shuffle, so
    even a placeholder account has at most one entry per active campaign."""
    return (
        filter_valid_offers(audience)
        .groupBy("due_date", "account_id")
        .agg(sort_array(collect_set("campaign_id")).alias("ids"))
    )
