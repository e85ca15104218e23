"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
benchmark suffix is binary-searched in every shard, and the occurrences are extended to maximal
exact matches. The benchmark is sent to the executors, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from offerlink.llm.frames import map_texts, store
from offerlink.llm.texts import (
    ALPHANUMERIC,
    KeyIndex,
    Texts,
    Words,
    build_list_array,
    is_run_start,
)
from offerlink.operators.ordering import with_running_aggregate

DEFAULT_WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
_SHARD_BYTES = 4 << 20
_OCCURRENCE_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of at least `window` words that match a benchmark item, one row per input row.

    `benchmark` must have `item_id` and `text` columns. Items shorter than `window` match only in
    full, and items with no words never match. The benchmark is processed in blocks of about
    `block_bytes`, with one pass over the corpus per block.

    `matches` lists every maximal match, sorted by zero-based `start` word, with its `length`,
    `item_id` (cast to string, nulls preserved) and `item_start`. `n_hit` is the number of words
    covered by any match, and `longest_match` is 0 if there are none. Benchmark items are
    deduplicated. Each document row is evaluated independently on its full text, a null text has no
    words, and either DataFrame may be empty.
    """
    matches_df = _find_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return matches_df.withColumn("matches", sort_array("matches")).select(
        "row.doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `find_overlaps` finds no match, preserving all columns."""
    matches_df = _find_benchmark_matches(docs, benchmark, window, block_bytes)
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of the non-zero symbols, sorted by the suffix starting at each.

    Zero terminates a suffix, and the last symbol must be zero. Each round of prefix doubling sorts
    only the suffixes that are still tied.
    """
    suffix_array = np.flatnonzero(symbols)
    terminators = np.flatnonzero(symbols == 0)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    radix = max(len(symbols), int(ranks.max())) + 1
    tied = np.arange(len(suffix_array))
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = ranks[starts] * radix + ranks[starts + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        prefix_length *= 2
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[starts] >= prefix_length)]
    return suffix_array


class _TokenSequence:
    """Concatenated token IDs of several texts, with the separator `gap` before and after each."""

    def __init__(self, words: Words, symbols: np.ndarray, gap: int):
        self.symbols = np.insert(symbols, words.bounds, gap)
        self.counts = words.counts
        self.firsts = words.bounds[:-1] + np.arange(1, len(words.bounds))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.firsts, positions, "right") - 1
        return text_indices, positions - self.firsts[text_indices]


class _BenchmarkBlock:
    """A tokenized block of benchmark items, with the start and width of each sliding window."""

    def __init__(self, items: pa.Table, window: int):
        words = Texts(items["text"].to_pylist()).lower().words(ALPHANUMERIC)
        unique_hashes, token_ids = np.unique(words.hashes(), return_inverse=True)
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = KeyIndex(unique_hashes)
        self.tape = _TokenSequence(words, token_ids.astype(np.int32) + 1, gap=-1)
        widths = np.clip(words.counts, 1, window)
        item_indices, self.suffixes = _spread(
            self.tape.firsts, words.counts - widths + 1
        )
        self.widths = widths[item_indices].astype(np.int32)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input `row` with its `n_words` and its `matches` across all benchmark blocks."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    matches_df = docs.select(
        struct("*").alias("row"), array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            matches_df = store(matches_df, "overlaps")
        search_fn = partial(_search_shard, _BenchmarkBlock(items, window))
        block_result = map_texts(
            search_fn, f"n_words long, matches {_MATCHES_SCHEMA}", _SHARD_BYTES
        )
        matches_df = matches_df.select("row", "matches", "row.text").withColumn(
            "new", block_result
        )
        matches_df = matches_df.select(
            "row", "new.n_words", concat("matches", "new.matches").alias("matches")
        )
    return matches_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks of at most `block_bytes` plus one item."""
    item_id = col("item_id").cast("string")
    text = col("text").cast("binary")
    size = (
        octet_length("text") + zeroifnull(octet_length("item_id")) + lit(1).cast("long")
    )
    items = benchmark.select(item_id, text).dropna(subset="text").distinct()
    items = items.withColumn("size", size)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    cumulative_df = with_running_aggregate(
        items, [], ["item_id", xxhash64("text")], "size", F.sum
    )
    cumulative_df = store(cumulative_df, "benchmark")
    for start in range(0, total_bytes, block_bytes):
        block = cumulative_df.filter(
            col("size").between(start + 1, start + block_bytes)
        ).toArrow()
        if len(block):
            yield block


def _search_shard(items: _BenchmarkBlock, texts: Texts) -> tuple[np.ndarray, pa.Array]:
    words = texts.lower().words(ALPHANUMERIC)
    # Out-of-vocabulary words cannot be part of a match, so they terminate a suffix like a separator.
    shard = _TokenSequence(words, items.vocabulary.find(words.hashes()) + 1, gap=0)
    suffix_array = build_suffix_array(shard.symbols)
    shard_positions, item_positions, lengths = _find_maximal_matches(
        items, shard.symbols, suffix_array
    )
    doc_indices, starts = shard.locate(shard_positions)
    item_indices, item_starts = items.tape.locate(item_positions)
    matches = pa.StructArray.from_arrays(
        [starts, lengths, items.ids.take(item_indices), item_starts],
        ["start", "length", "item_id", "item_start"],
    )
    return shard.counts, build_list_array(doc_indices, matches, len(texts))


def _find_occurrence_ranges(
    items: _BenchmarkBlock, symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffix array range prefixed by each window, narrowing it one word at a time."""
    first_symbols = symbols[suffix_array]
    targets = items.tape.symbols[items.suffixes]
    low = np.searchsorted(first_symbols, targets)
    high = np.searchsorted(first_symbols, targets, "right")
    active = np.arange(len(targets))
    for depth in range(1, int(items.widths.max(initial=0))):
        active = active[(low[active] < high[active]) & (items.widths[active] > depth)]
        targets = items.tape.symbols[items.suffixes[active] + depth]
        low[active] = _bisect_left(
            symbols[depth:], suffix_array, low[active], high[active], targets
        )
        high[active] = _bisect_left(
            symbols[depth:], suffix_array, low[active], high[active], targets + 1
        )
    return low, high


def _bisect_left(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary-search each range for the first index whose symbol is not less than its target."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low


def _find_maximal_matches(
    items: _BenchmarkBlock, symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the shard position, item position and length of each match, sorted by shard position.

    A match begins at an occurrence whose preceding words differ, and ends at the next occurrence
    with the same offset between shard and item whose following words differ.
    """
    low, high = _find_occurrence_ranges(items, symbols, suffix_array)
    matched_windows = np.flatnonzero(low < high)
    batch_ids = np.cumsum((high - low)[matched_windows]) // _OCCURRENCE_BATCH_SIZE
    begins, ends = [], []
    for batch in np.split(matched_windows, np.flatnonzero(np.diff(batch_ids)) + 1):
        window_idx, suffix_idx = _spread(low[batch], high[batch] - low[batch])
        shard_pos = suffix_array[suffix_idx]
        item_pos = items.suffixes[batch][window_idx]
        width = items.widths[batch][window_idx]
        is_match_start = symbols[shard_pos - 1] != items.tape.symbols[item_pos - 1]
        is_match_end = (
            symbols[shard_pos + width] != items.tape.symbols[item_pos + width]
        )
        begins.append(np.stack([shard_pos, shard_pos - item_pos])[:, is_match_start])
        ends.append(
            np.stack([shard_pos + width, shard_pos - item_pos])[:, is_match_end]
        )
    begins, ends = np.hstack(begins), np.hstack(ends)
    (starts, offsets), stops = begins[:, np.lexsort(begins)], ends[0, np.lexsort(ends)]
    return np.stack([starts, starts - offsets, stops - starts])[:, np.argsort(starts)]


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match intervals, which must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        covered_words = acc.words + end - greatest(acc.end, match.start)
        return struct(end.alias("end"), covered_words.alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("end"), zero.alias("words")), merge_interval
    ).words
