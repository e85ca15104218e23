"""Reading, reconciling and rebuilding the staged output of previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    nullif,
    octet_length,
    pmod,
    posexplode,
    repeat,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerlink.functions.account_csv import (
    campaign_of_file,
    count_records,
    decode_account,
    encode_account,
    split_records,
)
from offerlink.operators.audience import campaign_sizes
from offerlink.operators.hot_keys import look_up
from offerlink.sources.folders import materialize

DELIVERY = ["run_id", "campaign_id"]
BLOCK_BYTES = 4 << 20
MAX_FILE_BYTES = 2_000_000_000
_BUCKETS_PER_RUN = 256


def get_distinct_campaigns(snapshots: DataFrame) -> DataFrame:
    """Return the distinct run and campaign pairs in the snapshots, one per expected delivery."""
    return snapshots.select(DELIVERY).distinct()


def campaign_files(staged_files: DataFrame) -> DataFrame:
    """Return the files named exactly `<campaign_id>.csv`, with the parsed `campaign_id` added."""
    parsed_files = staged_files.withColumn(
        "campaign_id", campaign_of_file(col("file_name"))
    )
    return parsed_files.filter(col("campaign_id").isNotNull())


def parse_file_accounts(files: DataFrame, key: list[str]) -> DataFrame:
    """Explode `csv_text` into records with the file's key, 1-based `record_no` and `account_id`."""
    records = posexplode(split_records(col("csv_text"))).alias("position", "record")
    return files.select(*key, records).select(
        *key,
        (col("position").cast("long") + 1).alias("record_no"),
        decode_account(col("record")).alias("account_id"),
    )


def reconcile_counts(snapshots: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Compare each campaign file's record count with its snapshot's row count.

    Counts CSV records rather than lines, so a newline in an account id causes no false mismatch.
    """
    expected_counts = campaign_sizes(snapshots, ["run_id"])
    actual_counts = campaign_files(staged_files).select(
        *DELIVERY, "file_name", count_records(col("csv_text")).alias("found_records")
    )
    match_status = (
        when(col("snapshot_rows").isNull(), "stray")
        .when(col("file_name").isNull(), "missing")
        .when(col("found_records").isNull(), "unreadable")
        .when(col("found_records") < col("snapshot_rows"), "short")
        .when(col("found_records") > col("snapshot_rows"), "long")
        .otherwise("match")
    )
    return expected_counts.join(actual_counts, DELIVERY, "full").select(
        *DELIVERY,
        zeroifnull("snapshot_rows").alias("expected_rows"),
        "found_records",
        match_status.alias("verdict"),
    )


def compare_accounts(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each campaign's file records with its snapshot, counting duplicates, in any order.

    Null and empty account ids are treated as equal because the file format cannot distinguish them.
    """
    expected = snapshots.select(
        *DELIVERY,
        nullif("account_id", lit("")).alias("account_id"),
        lit(1).alias("weight"),
    )
    actual = records.select(*DELIVERY, "account_id", lit(-1).alias("weight"))
    count_diff = col("balance")
    has_mismatch = (col("missing_records") + col("extra_records")) > 0
    return (
        expected.unionByName(actual)
        .groupBy(*DELIVERY, "account_id")
        .agg(
            F.sum("weight").alias("balance"), bool_or(col("weight") > 0).alias("wanted")
        )
        .groupBy(DELIVERY)
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("missing_records"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_records"),
            bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
        .drop("wanted")
        .withColumn("action", when(has_mismatch, "rebuilt").otherwise("kept"))
    )


def render_files(snapshots: DataFrame) -> DataFrame:
    """Render each campaign's file as one `csv_text`. Raises if it would not fit in a Spark value.

    Records are encoded, sorted and concatenated in bounded-size blocks distributed across the
    cluster. The final aggregation only concatenates each file's completed blocks.
    """
    record = concat(encode_account(col("account_id")), lit("\n")).alias("record")
    record_counts = materialize(snapshots.groupBy(*DELIVERY, record).count(), "records")
    file_bytes = F.sum(octet_length("record") * col("count")).alias("file_bytes")
    file_sizes = record_counts.groupBy(DELIVERY).agg(file_bytes)
    if oversized_file := file_sizes.filter(col("file_bytes") > MAX_FILE_BYTES).first():
        raise ValueError(
            f"A campaign file would not fit in one value: {oversized_file.asDict()}"
        )

    block_id = pmod(xxhash64("record"), ceil(col("file_bytes") / BLOCK_BYTES)).alias(
        "block"
    )
    repeated_record = repeat("record", col("count").cast("int"))
    sorted_blocks = sort_array(collect_list(struct("block", "text")))
    return (
        look_up(record_counts, file_sizes, DELIVERY)
        .groupBy(*DELIVERY, block_id)
        .agg(array_join(sort_array(collect_list(repeated_record)), "").alias("text"))
        .groupBy(DELIVERY)
        .agg(array_join(sorted_blocks["text"], "").alias("csv_text"))
    )


def diff_snapshot_versions(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return accounts whose row count differs between a rerun's snapshot and its source run's."""
    staged_run_ids = snapshots.select("run_id").distinct()
    reruns = (
        runs.select("run_id", "source_run_id")
        .join(staged_run_ids, "run_id", "left_semi")
        .join(
            staged_run_ids.withColumnRenamed("run_id", "source_run_id"),
            "source_run_id",
            "left_semi",
        )
    )
    comparisons = reruns.select(
        col("run_id").alias("rerun_id"),
        posexplode(array("source_run_id", "run_id")).alias("is_after", "run_id"),
    )
    comparisons = materialize(comparisons, "reruns")
    # Aggregate before the join, which duplicates a source run's accounts for each of its reruns.
    account_counts = (
        look_up(snapshots, comparisons.select("run_id"), ["run_id"], "left_semi")
        .groupBy(*DELIVERY, "account_id")
        .agg(count("*").alias("rows"))
    )
    change_kind = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        join_rerun_comparisons(account_counts, comparisons)
        .groupBy(col("rerun_id").alias("run_id"), "campaign_id", "account_id")
        .agg(
            F.sum(col("rows") * (1 - col("is_after"))).alias("rows_before"),
            F.sum(col("rows") * col("is_after")).alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
        .withColumn("change_kind", change_kind)
    )


def join_rerun_comparisons(
    account_counts: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Join a run's account counts to every comparison involving that run.

    Adaptive query execution (AQE) sizes tasks by their input and would miss this fan-out. The join
    key is therefore salted, with an explicit partition count that AQE cannot coalesce.
    """
    num_partitions = int(
        account_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = pmod(F.hash("campaign_id", "account_id"), lit(_BUCKETS_PER_RUN))
    all_salts = explode(sequence(lit(0), lit(_BUCKETS_PER_RUN - 1)))
    account_counts, comparisons = (
        df.repartition(num_partitions, "run_id", "bucket")
        for df in (
            account_counts.withColumn("bucket", salt),
            comparisons.withColumn("bucket", all_salts),
        )
    )
    return account_counts.join(comparisons, ["run_id", "bucket"])
