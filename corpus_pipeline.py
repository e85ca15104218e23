"""Training data pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
except the last return rows of `docs` with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlink.llm import decontamination, mixing, near_dedup, quality, sharding
from offerlink.llm.frames import store
from offerlink.llm.queries import MAX_EPOCHS, SHARDS, compute_mix_targets, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Clusters are linked by 80% similarity of five-word shingles and include exact duplicate rows.
    A null id is kept only if its cluster has no other id.
    """
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Documents with no words are kept. If the benchmark is empty, nothing is dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting up to two rows per document.

    Null is treated as a separate source.
    """
    mixer = mixing.CorpusMixer(docs)
    return mixer.mix(compute_mix_targets(mixer.source_sizes()), MAX_EPOCHS)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards, co-locating identical texts, and add `size`, `shard` and `slot`.

    Each duplicate row gets its own slot, and null text has size 1. Existing columns with these
    names are overwritten.
    """
    return sharding.shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet.

    If a stage drops every document, the remaining stages return empty DataFrames.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
