"""Filter and clean the audience: the (account, campaign) pairs due on a date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from offerlink.functions.account_csv import campaign_file_name
from offerlink.functions.text import to_long
from offerlink.operators.hot_keys import distinct_ranges, spread

PAIR_KEY = ["due_date", "account_id", "campaign_id_raw"]
OFFER_KEY = ["due_date", "campaign_id", "account_id"]


def filter_by_due_date(audience: DataFrame, due_date: date | None) -> DataFrame:
    """Return the rows due on `due_date` (empty if None). The filter is pushed down to the scan."""
    return audience.filter(col("due_date") == lit(due_date))


def deduplicate_pairs(audience: DataFrame) -> DataFrame:
    """Deduplicate pairs per due date. Campaign ids compare as strings, so `7` and `07` differ."""
    return spread(audience.select(PAIR_KEY), PAIR_KEY, audience.count()).distinct()


def with_campaign_id(audience: DataFrame) -> DataFrame:
    """Add `campaign_id`, which is null if `campaign_id_raw` is not a valid 64-bit integer."""
    return audience.withColumn("campaign_id", to_long(col("campaign_id_raw")))


def clean_campaign_ids(audience: DataFrame) -> DataFrame:
    """Add `campaign_id` and drop rows where it is null. Rows with a null account are kept."""
    return with_campaign_id(audience).filter(col("campaign_id").isNotNull())


def join_cutoffs(audience: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join the audience to cutoffs on `due_date`. Rows repeat for cutoffs that share a date."""
    return audience.join(cutoffs, "due_date")


def clean_audiences(audience: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each cutoff's distinct pairs with a valid campaign id, plus the cutoff's columns.

    Rows that match no cutoff are dropped before the single shuffle, and the cutoff columns are
    joined after it. Range partitioning by date, campaign and account bounds the size of each task,
    so large campaigns or dates cause no skew and small ones stay co-located.
    """
    matched = audience.join(cutoffs, "due_date", "left_semi")
    pairs = distinct_ranges(matched.select("due_date", "campaign_id_raw", "account_id"))
    # Spark pushes the campaign id filter below the shuffle. A plain cast avoids validating twice.
    campaign_id = col("campaign_id_raw").try_cast("long").alias("campaign_id")
    return join_cutoffs(
        clean_campaign_ids(pairs).select(*PAIR_KEY, campaign_id), cutoffs.distinct()
    )


def filter_valid_offers(audience: DataFrame) -> DataFrame:
    """Return source rows with a due date, a valid campaign id and an account, keeping duplicates.

    An offer is a distinct combination of the three; here `7` and `07` are the same campaign.
    """
    has_required_fields = col("due_date").isNotNull() & col("account_id").isNotNull()
    return clean_campaign_ids(audience.filter(has_required_fields))


def count_raw_rows(audience: DataFrame) -> DataFrame:
    """Count source rows per due date as `raw_rows`."""
    return audience.groupBy("due_date").agg(count("*").alias("raw_rows"))


def campaign_volumes(audience: DataFrame) -> DataFrame:
    """Count source rows per due date and campaign (null for invalid ids). Supports streaming."""
    return (
        with_campaign_id(audience)
        .groupBy("due_date", "campaign_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("account_id").isNull()).alias("null_accounts"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def campaign_sizes(snapshot: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count `snapshot_rows` per group and campaign, including rows with a null account."""
    return snapshot.groupBy(*group_cols, "campaign_id").agg(
        count("*").alias("snapshot_rows")
    )


def build_campaign_manifest(snapshot: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each campaign's size, file name and 1-based `ordinal` by ascending id in its group."""
    ordinal = row_number().over(Window.partitionBy(group_cols).orderBy("campaign_id"))
    return campaign_sizes(snapshot, group_cols).withColumns(
        {
            "ordinal": ordinal.cast("long"),
            "file_name": campaign_file_name(col("campaign_id")),
        }
    )


def stage_counts(audience: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage, for every resolved cutoff.

    Counts are rolled up from pair to campaign to date, so no step needs a distinct count.
    """
    has_valid_campaign = col("campaign_id").isNotNull()
    matched = audience.join(cutoffs, "due_date", "left_semi")
    raw_pair_counts = with_campaign_id(
        matched.groupBy(PAIR_KEY).agg(count("*").alias("raw_rows"))
    )
    pair_counts = raw_pair_counts.groupBy(OFFER_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"), count("*").alias("distinct_rows")
    )
    campaign_counts = pair_counts.groupBy("due_date", "campaign_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(when(col("account_id").isNull(), col("distinct_rows"))).alias(
            "null_accounts"
        ),
        count("*").alias("unique_pairs"),
    )
    date_counts = campaign_counts.groupBy("due_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(when(has_valid_campaign, col("distinct_rows"))).alias("clean_rows"),
        F.sum(when(has_valid_campaign, col("null_accounts"))).alias("null_accounts"),
        count("campaign_id").alias("campaigns"),
        F.sum(when(has_valid_campaign, col("unique_pairs"))).alias("unique_pairs"),
    )
    count_cols = date_counts.columns[1:]
    return (
        cutoffs.join(date_counts, "due_date", "left")
        .select("cutoff_date", "due_date", "calendar_rows", *count_cols)
        .fillna(0, count_cols)
    )


def find_invalid_rows(audience: DataFrame) -> DataFrame:
    """Return the distinct source rows that cleaning or the ledger would reject, with the reason."""
    raw_campaign_id = col("campaign_id_raw")
    reason = (
        when(col("due_date").isNull(), "no_due_date")
        .when(raw_campaign_id.isNull(), "no_campaign")
        .when(to_long(raw_campaign_id).isNull(), "bad_campaign")
        .when(col("account_id").isNull(), "no_account")
    )
    return (
        audience.filter(reason.isNotNull())
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("copies"))
        .select(*PAIR_KEY, reason.alias("reason"), "copies")
    )
