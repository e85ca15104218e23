"""Document scoring with prediction by partial matching (PPM) and a word unigram baseline.

The byte-context trie is a table with one row per node, counted over the whole training corpus and
never pruned. Escapes use method C with exclusion: a shorter context excludes the symbols already
ruled out by a longer one. All probabilities are log10; multiply by -log2(10) for lengths in bits.

A text's log probability is a sum over its tokens (bytes in context, or words). Each task holds a
bounded lookup table of the most frequent tokens; all other tokens are scored exactly with a join.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    log10,
    log2,
    max_by,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from offerlink.llm.frames import count_keys, map_texts, store
from offerlink.llm.texts import CHUNK_BYTES, KeyIndex, Texts, build_list_array
from offerlink.operators.hot_keys import look_up

ORDER = 4
TABLE_SIZE = 1 << 20
# This byte never occurs in UTF-8. It marks end of text and pads the context before the first byte.
END = b"\xff"
_END_OF_TEXT_KEY = 0

TokenBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A model that splits texts into tokens with 64-bit keys and assigns each a probability.

    `units` is the tokenizer: it yields batches of keys with each key's text index. `seen` holds the
    `key`, `count` and `log_prob` of every token in the training corpus. `price` is the scorer: it
    takes any distinct keys and adds their `log_prob` and a `known` flag.
    """

    units: Callable[[Texts], TokenBatches]
    seen: DataFrame
    price: Callable[[DataFrame], DataFrame]

    def training_units(self) -> int:
        """Return the number of tokens in the training corpus."""
        return self.seen.agg(F.sum("count")).first()[0] or 0


def train_ppm(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a PPM model that predicts each byte, and end of text, from up to `order` prior bytes.

    ASCII letters are lowercased, null text is treated as empty, and duplicate rows are all counted.
    With no training data, the model is uniform over all 256 symbols.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be from 0 to 6, so that a trie node fits in 64 bits"
        )
    tokenize = partial(_tokenize_bytes, order)
    leaves = store(
        count_keys(docs, lambda texts: (keys for keys, _ in tokenize(texts))), "leaves"
    )
    trie = store(_build_trie(leaves, order), "trie")
    vocab = trie.filter(col("key") >= _length_marker(order + 1)).select(
        "key", "count", "log_prob"
    )
    return LanguageModel(tokenize, vocab, partial(_score_bytes, trie, order))


def train_unigrams(docs: DataFrame) -> LanguageModel:
    """Train a unigram model with add-0.5 smoothing over words, end of text and an unknown token.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    counts = count_keys(
        docs, lambda texts: (keys for keys, _ in _tokenize_words(texts))
    )
    counts = store(counts, "words")
    total_count, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    smoothed_total = (total_count or 0) + 0.5 * (vocab_size + 1)
    log_prob = log10((zeroifnull("count") + 0.5) / smoothed_total).alias("log_prob")

    def score_words(keys: DataFrame) -> DataFrame:
        is_known = col("count").isNotNull().alias("known")
        return keys.join(counts, "key", "left").select("key", log_prob, is_known)

    return LanguageModel(
        _tokenize_words, counts.select("key", "count", log_prob), score_words
    )


def score_documents(
    docs: DataFrame, models: Mapping[str, LanguageModel], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return `doc_id` and one struct per model (`log_prob`, `units`, `known`) for each input row.

    Each row is scored independently on its full text. Null or empty text has only the end-of-text
    token, and empty input returns no rows. `table_size` limits the tokens per model that each task
    holds in memory and does not affect the results.
    """
    tables = [
        (model.units, *_build_frequent_token_table(model.seen, table_size))
        for model in models.values()
    ]
    score_schema = "struct<log_prob: double, units: long, rare: array<long>>"
    partial_scores = map_texts(
        lambda texts: [_score_frequent_tokens(*table, texts) for table in tables],
        ", ".join(f"`{name}` {score_schema}" for name in models),
    )
    scored = docs.select(
        "doc_id",
        partial_scores.alias("sums"),
        monotonically_increasing_id().alias("row"),
    )
    result = scored = store(scored, "scores")
    score_cols = []
    for i, (name, model) in enumerate(models.items()):
        partial_score = col("sums")[name]
        rare_score = col(f"rest{i}")
        rare_tokens = scored.select("row", explode(partial_score.rare).alias("key"))
        scored_tokens = look_up(
            rare_tokens, model.price(rare_tokens.select("key").distinct()), ["key"]
        )
        rare_agg = struct(
            F.sum("log_prob").alias("sum"), count_if("known").alias("known")
        )
        result = result.join(
            scored_tokens.groupBy("row").agg(rare_agg.alias(f"rest{i}")), "row", "left"
        )
        total_score = struct(
            (partial_score.log_prob + zeroifnull(rare_score["sum"])).alias("log_prob"),
            partial_score.units.alias("units"),
            (
                partial_score.units
                - size(partial_score.rare)
                + zeroifnull(rare_score.known)
            ).alias("known"),
        )
        score_cols.append(total_score.alias(name))
    return result.select("doc_id", *score_cols)


def _length_marker(length: int) -> int:
    """Return the marker bit set just above a node's packed bytes to encode their length."""
    return 1 << 8 * length


def _suffix_key(key: Column, length: int) -> Column:
    return key % _length_marker(length) + _length_marker(length)


def _build_trie(leaves: DataFrame, order: int) -> DataFrame:
    """Compute each node's `count`, `parent` context, `shorter` suffix, `log_prob` and `escape`.

    `escape` is the parent's escape probability. A node has at most 256 children, which bounds the
    size of each window partition.
    """
    key = col("key")
    suffixes = [
        struct(
            _suffix_key(key, length + 1).alias("key"),
            _suffix_key(key, length).alias("shorter"),
        )
        for length in range(order + 1)
    ]
    parent_window = Window.partitionBy("parent")
    num_symbols = count("*").over(parent_window)
    weight = F.sum("count").over(parent_window) + num_symbols
    return (
        leaves.select(inline(array(*suffixes)), "count")
        .groupBy("key", "shorter")
        .agg(F.sum("count").alias("count"))
        .withColumn("parent", shiftright(key, 8))
        .withColumns({"log_prob": log10(col("count") / weight), "weight": weight})
        .withColumn("escape", num_symbols / col("weight"))
    )


def _compute_escape_weights(trie: DataFrame) -> DataFrame:
    """Compute each context's log10 backoff weight.

    The weight is the escape probability divided by the probability mass left in the shorter context
    after exclusion. The empty context backs off to a uniform distribution over all 256 symbols.
    """
    suffix_nodes = trie.select("key", "count", "weight").toDF(
        "shorter", "excluded", "shorter_weight"
    )
    remaining_mass = 1 - coalesce(
        F.sum("excluded") / F.max("shorter_weight"), count("*") / 256
    )
    return (
        trie.join(suffix_nodes, "shorter", "left")
        .groupBy(col("parent").alias("context"))
        .agg(log10(F.max("escape") / remaining_mass).alias("escape_cost"))
    )


def _score_bytes(trie: DataFrame, order: int, keys: DataFrame) -> DataFrame:
    """Score each byte by backing off to the longest context in which it was observed."""
    suffixes = [_suffix_key(col("key"), length + 1) for length in range(order + 1)]
    nodes = trie.select(col("key").alias("node"), "log_prob")
    is_observed = col("log_prob").isNotNull()
    uniform_log_prob = lit(-math.log10(256))
    match_log_prob = coalesce(
        max_by("log_prob", when(is_observed, col("node"))), uniform_log_prob
    )
    total_escape_cost = F.sum(when(~is_observed, col("escape_cost")))
    return (
        keys.select("key", explode(array(*suffixes)).alias("node"))
        .withColumn("context", shiftright("node", 8))
        .transform(look_up, nodes, ["node"], "left")
        .transform(look_up, _compute_escape_weights(trie), ["context"], "left")
        .groupBy("key")
        .agg(
            (match_log_prob + zeroifnull(total_escape_cost)).alias("log_prob"),
            bool_and(is_observed).alias("known"),
        )
    )


def _build_frequent_token_table(
    vocab: DataFrame, table_size: int
) -> tuple[KeyIndex, np.ndarray]:
    """Return an index and log probabilities for at most `table_size` of the most frequent tokens.

    A trailing 0 is appended as the log probability for tokens missing from the index.
    """
    count_bin = floor(8 * log2("count"))
    histogram = sorted(vocab.groupBy(count_bin).count().collect(), reverse=True)
    within_limit = np.cumsum([num_tokens for _, num_tokens in histogram]) <= table_size
    top_bins = [row[0] for row in histogram[: within_limit.sum()]]
    table = (
        vocab.filter(count_bin >= min(top_bins, default=math.inf))
        .select("key", "log_prob")
        .toArrow()
    )
    return KeyIndex(table["key"].to_numpy()), np.append(
        table["log_prob"].to_numpy(), 0.0
    )


def _score_frequent_tokens(
    tokenize: Callable[[Texts], TokenBatches],
    index: KeyIndex,
    log_probs: np.ndarray,
    texts: Texts,
) -> pa.Array:
    log_prob_sums = np.zeros(len(texts))
    token_counts = np.zeros(len(texts), np.int64)
    rare_keys, rare_text_indices = [], []
    for keys, text_indices in tokenize(texts):
        positions = index.find(keys)
        log_prob_sums += np.bincount(text_indices, log_probs[positions], len(texts))
        token_counts += np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
        missing = np.flatnonzero(positions < 0)
        rare_keys.append(keys[missing].view(np.int64))
        rare_text_indices.append(text_indices[missing])
    rare_tokens = build_list_array(
        np.concatenate(rare_text_indices), np.concatenate(rare_keys), len(texts)
    )
    return pa.StructArray.from_arrays(
        [log_prob_sums, token_counts, rare_tokens], ["log_prob", "units", "rare"]
    )


def _tokenize_bytes(order: int, texts: Texts) -> TokenBatches:
    """Yield a key for each byte and end marker with its context, in batches to bound memory use."""
    buffer = b"".join(
        [bytes(7), *(END * order + text.lower() + END for text in texts.items)]
    )
    byte_windows = np.ndarray((len(buffer) - 7,), ">u8", buffer, strides=(1,))
    bounds = texts.bounds - 1
    for start in range(0, bounds[-1], CHUNK_BYTES // 2):
        counts = np.diff(np.clip(bounds, start, start + CHUNK_BYTES // 2))
        text_indices = np.repeat(np.arange(len(texts)), counts)
        positions = (
            np.arange(start + order, start + order + len(text_indices))
            + order * text_indices
        )
        keys = byte_windows[positions].astype(np.uint64) & np.uint64(
            _length_marker(order + 1) - 1
        )
        yield keys | np.uint64(_length_marker(order + 1)), text_indices


def _tokenize_words(texts: Texts) -> TokenBatches:
    words = texts.lower().words()
    keys = np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT_KEY)
    yield keys, np.repeat(np.arange(len(texts)), words.counts + 1)
