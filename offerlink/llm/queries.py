"""Predefined corpus reports, each applying one operator to a full table in a data directory."""

from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    when,
    zeroifnull,
)

from offerlink.llm import (
    decontamination,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    quality,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from offerlink.llm.frames import store
from offerlink.sources.folders import scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}
# Gambling, pornography, pharma spam and advertising keywords, matched as whole words in a URL.
_SPAM_PATTERN = (
    r"(?i)\b(casino|poker|bets?|lottery|adult|porn|xxx|pills|viagra|spam|ads)\b"
)
# Matches scripts, styles and comments including their content, then any other tag.
# Unclosed markup matches to the end of the input.
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^>]*>?)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def compute_mix_targets(
    source_sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Allocate a budget of 150% of the corpus size across sources, at most two epochs each.

    The weights 3, 1, 2 are assigned to the sources round-robin.
    """
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    limits = {source: MAX_EPOCHS * size for source, size in source_sizes.items()}
    return mixing.allocate_budget(
        MIX_SIZE_RATIO * sum(source_sizes.values()), weights, limits
    )


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of `num_folds` that is held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    checksum = zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, shards=SHARDS, keep=["doc_id", checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a similarity of at least 0.8 on two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(docs, near_dedup.MinHash(shingle_words=2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(3))
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(3), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to its template's bad-page rate.

    A page is labelled bad if its URL has a spam keyword or its visible text fails a quality rule.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        col("html").isNotNull().alias("fetched"),
        regexp_replace("html", _MARKUP_PATTERN, "\n").alias("text"),
    )
    rejected = quality.first_failed_rule(quality.plan_cascade(pages)).isNotNull()
    is_bad = when(col("url").rlike(_SPAM_PATTERN), True).when(col("fetched"), rejected)
    return url_filter.classify_urls(pages, URL_RULES, is_bad)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM and unigram models trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(~is_held_out(5))
    unigram_model = lm_scoring.train_unigrams(train_docs)
    models = {"words": unigram_model, "ppm": lm_scoring.train_ppm(train_docs)}
    return lm_scoring.score_documents(docs, models).select(
        "doc_id",
        is_held_out(5),
        col("words.units").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigram_model.training_units()).cast("long").alias("train_tokens"),
        col("words.log_prob").alias("base_score"),
        col("ppm.log_prob").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document to meet `compute_mix_targets`, including repeats."""
    mixer = mixing.CorpusMixer(read_table(spark, data_dir, "documents"))
    sizes = mixer.source_sizes()
    targets = compute_mix_targets(sizes)
    source_columns = {
        "pattern": pa.array([[source] for source in sizes], pa.list_(pa.string())),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array([targets[source] for source in sizes], pa.float64()),
    }
    sampled_words = (col("size") * F.size("taken_for")).alias("taken")
    return (
        mixer.plan(targets, MAX_EPOCHS)
        .join(broadcast(spark.createDataFrame(pa.table(source_columns))), "pattern")
        .select("doc_id", "size", "source_size", "target", sampled_words)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rule cascade."""
    docs = read_table(spark, data_dir, "documents")
    passed = quality.first_failed_rule(quality.plan_cascade(docs)).isNull()
    word_count = col("figures.n_words")
    is_repetitive = (
        100 * col("figures.n_repeat_words") > quality.MAX_REPEATED_PERCENT * word_count
    )
    base_failed = (word_count < quality.MIN_WORDS) | is_repetitive
    results = docs.select(
        "doc_id", quality.compute_text_metrics().alias("figures"), passed.alias("kept")
    )
    return results.select(
        "doc_id", "figures.*", base_failed.alias("base_failed"), "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with benchmark items, from matches of ten or more words."""
    overlaps = decontamination.find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.withColumn(
        "items", array_sort(array_distinct("matches.item_id"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )
