"""Synthetic text generators and shared reference implementations for the corpus tests."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "É é\u00a0ß\u2028İ 😀",
    "a\x00b \x0b\x0c\x1c",
    "w" * 200,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document size shard slot count matches pattern draw node kept label a.b".split()


def words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Generate `count` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bacedifogu")
    return [
        f"w{rng.randrange(vocabulary):04d}".translate(digits_to_letters)
        for _ in range(count)
    ]


def prose(seed: int, count: int = 60, vocabulary: int = 100_000) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(words(seed, count, vocabulary))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` words replaced at random."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    for pos, word in zip(positions, words(seed, num_edits)):
        tokens[pos] = word
    return " ".join(tokens)


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    encoded = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", encoded.lower() if lower else encoded)


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from the rows using the named input table's schema."""
    return create_df(spark, TABLE_SCHEMAS[name], list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def write_corpus(directory: Path, **rows_by_table: Iterable) -> str:
    """Write every input table to the directory as Parquet; omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = create_arrow_table(
            StructType.fromDDL(schema), rows_by_table.get(name, [])
        )
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def stored_rows(directory: Path, name: str) -> list[tuple]:
    """Read the named input table from Parquet as a list of tuples."""
    columns = [field.split()[0] for field in TABLE_SCHEMAS[name].split(",")]
    rows = pq.read_table(directory / f"{name}.parquet", columns=columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def reference_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(list(labels), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
