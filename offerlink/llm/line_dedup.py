"""Remove exact and near-duplicate lines using only built-in DataFrame functions.

Each line is normalized to its lowercase words. An edit breaks at most two word bigrams, so by the
pigeonhole principle similar lines share one of their rarest bigrams, and equi-joins on those miss
no match (prefix filtering). Candidate pairs are verified by word-level edit similarity, and each
connected component keeps its first occurrence.

Buckets are processed in multiple passes, and a bit sketch of each line prunes unrelated pairs
inside the join, so neither all bucket members nor their pairs are ever shuffled at once. Members of
a hot bucket are first compared with only a few pivots, so a duplicate cluster of any size takes
linear time. Lines that consist mostly of one shared passage but do not match take quadratic time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    arrays_overlap,
    arrays_zip,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from offerlink.llm.components import (
    connected_components,
    merge_components,
    unsettled,
    with_component,
)
from offerlink.llm.frames import document_key, look_up_id, setting, store
from offerlink.sources.folders import temporary

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# A run of space-separated words. Explicit character sets match much faster than Unicode classes.
_PHRASE = (
    f"[^{_WORD_CHARACTERS}]*+((?:[{ascii_lowercase}{digits} ]+|[{_WORD_CHARACTERS}])*+)"
)
_WORD_CODES = 0xF0000
_LINE_END = _WORD_CODES
_CODE_BITS = 20
_FREQUENCY_SLOTS = 1 << 17
_PAIR_SLOTS = 1 << 17
# Word and bigram counts sample 1 in `_PAIR_STRIDE` lines, or fewer if that yields too many words.
_PAIR_STRIDE = 32
_PAIR_SAMPLE_WORDS = 1 << 24
_PAIR_SIGHTINGS = 3
_LEAST_EXCESS = 8
_SKETCH_PARTS = 4
_FINE_SKETCH_PARTS = 16
_LINE_PARTS = 4
_LEADING_BUCKETS = 8
_MEMBERS_PER_PIECE = 1_000
_WORDS_PER_STRETCH = 24
_WORDS_PER_EXTRA_BUCKET = 64
_WORDS_PER_PASS = 8_000_000
_MAX_PASSES = 6
# A bucket is hot if it has at least this many members in a sample of 1 in `_CROWD_STRIDE` lines.
_CROWD_MEMBERS = 8
_CROWD_STRIDE = 16
_CROWDS_PER_PASS = 1_000_000


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Threshold for matching two distinct lines as near duplicates.

    Their edit similarity, 1 - word edits / words in the longer line, must be at least `similarity`.
    """

    similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0.5 <= self.similarity <= 1:
            raise ValueError(
                "The similarity must be 0.5 to 1, or lines need share no word pair"
            )

    def edits(self, words: Column) -> Column:
        """Return the maximum edit distance allowed, given the word count of the longer line."""
        return floor(words * lit(1 - Decimal(str(self.similarity)))).cast("int")


def dedup_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines` and `removed_lines` for each input row.

    Lines are split on line feeds and numbered from 0. Each duplicate cluster keeps the occurrence
    with the smallest `doc_id` (nulls last) and line number, in its original form. Lines without a
    letter or digit are always kept, and lines of any length are compared in full. Rows with the
    same `doc_id` and `text` are treated as one document and get the same result. A null text stays
    null and has no lines; an empty input returns no rows.
    """
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return (
        docs.select(document_key(), "text")
        .join(repeated_lines(docs, config).hint("shuffle_hash"), "document", "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "document.doc_id",
            coalesce(deduped_text, "text").alias("text"),
            zeroifnull(array_size("lines")).alias("n_lines"),
            coalesce("removed_lines", array()).alias("removed_lines"),
        )
    )


def repeated_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Return the sorted `removed_lines` of each `document` that has lines to remove."""
    with (
        # The stored columns are hashes, so dictionary encoding is slow and saves little space.
        setting(docs.sparkSession, "parquet.enable.dictionary", False),
        temporary(encode_lines(_deduplicate_documents(docs)), "lines") as lines,
    ):
        components = _cluster_lines(lines.select("node", "codes"), config)

        clustered = _select_duplicate_lines(
            lines.select("document", "line_no", "node"), components
        )
        clustered = clustered.withColumn("place", struct("document.*", "line_no"))
        first_occurrences = clustered.groupBy("component").agg(
            F.min("place").alias("first")
        )
        duplicates = look_up_id(clustered, first_occurrences, "component").filter(
            "place != first"
        )
        return store(
            _collect_per_document(duplicates, col("line_no"), "removed_lines"),
            "repeats",
        )


def encode_lines(docs: DataFrame) -> DataFrame:
    """Encode each line of each distinct `document` as `line_no`, `node` and `codes`.

    Lines without words are dropped. `node` is a 64-bit hash of the word sequence. `codes` holds
    one hash per word, from a range of about a million values.
    """
    phrases = regexp_extract_all(lower("line"), lit(_PHRASE), 1)
    single_spaced = when(
        col("spaced").contains("  "), regexp_replace("spaced", "  +", " ")
    )
    codes = transform(split("words", " "), lambda word: pmod(F.hash(word), _WORD_CODES))
    return (
        docs.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .transform(_with_columns_barrier, spaced=rtrim(array_join(phrases, " ")))
        .filter(col("spaced") != "")
        .withColumn("words", single_spaced.otherwise(col("spaced")))
        .select(
            "document", "line_no", xxhash64("words").alias("node"), codes.alias("codes")
        )
    )


def assign_line_buckets(
    lines: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Assign each `node` a `bucket` for each of its rarest bigrams. Matching lines share a bucket."""
    return _members(_compute_signatures(lines, config)).select("node", "bucket")


def _compute_signatures(lines: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Compute the sizes, sketch, `buckets` and `quorum` of each `node`.

    Matching lines share at least as many buckets as the smaller of their `quorum` values.

    Line boundaries count as words. A similar line lacks at most 2 * (1 - similarity) * words of a
    line's bigrams: a longer one is allowed more edits, but an insertion breaks only one bigram. A
    prefix with one more bigram than that therefore contains the rarest shared bigram. This holds
    for any global ordering, so the frequency estimate affects performance but never correctness.

    Each additional bigram in the prefix guarantees one more shared bigram. Long lines use a few
    extra, because their sketches are too saturated to be selective.

    A bucket is a 32-bit hash of a bigram. Hash collisions only add candidates.
    """
    words = col("words")
    max_missing = config.edits(2 * words)
    extra_buckets = (words / _WORDS_PER_EXTRA_BUCKET).cast("int")
    return (
        _with_sizes(_with_bigrams(lines), config)
        .filter(config.edits(words + 1) > 0)
        .transform(
            _with_columns_barrier,
            rarest=F.slice(sort_array("pairs"), 1, max_missing + 1 + extra_buckets),
        )
        .transform(_with_sketch)
        .withColumn(
            "buckets",
            array_distinct(transform("rarest", lambda bigram: F.hash(bigram))),
        )
        .withColumn("quorum", greatest(size("buckets") - max_missing, lit(1)))
        .drop("pairs", "rarest")
    )


def _with_sketch(lines: DataFrame) -> DataFrame:
    """Replace `codes` with the bitmap columns `bits0`, `bits1`, etc., setting one bit per word.

    Each column covers one range of codes. The range bounds are sorted into the codes as sentinels,
    so each word is visited once rather than once per column.
    """
    bounds = [lit(_WORD_CODES * n // _SKETCH_PARTS) for n in range(1, _SKETCH_PARTS)]
    # Non-nullable values sort faster.
    sorted_codes = sort_array(concat(array_compact("codes"), array(*bounds)))
    sentinel_positions = (
        array_position("codes", bound).cast("int") for bound in bounds
    )

    def set_bit(bits: Column, code: Column) -> Column:
        # `shiftleft` uses only the low six bits of the shift distance.
        return bits.bitwiseOR(call_function("shiftleft", expr("1L"), code))

    code_slices = {
        f"bits{n}": F.slice("codes", start + 1, end - start - 1)
        for n, (start, end) in enumerate(
            pairwise([lit(0), *sentinel_positions, size("codes") + 1])
        )
    }
    lines = _with_columns_barrier(
        lines.withColumn("codes", sorted_codes), **code_slices
    ).drop("codes")
    return lines.withColumns(
        {name: aggregate(name, expr("0L"), set_bit) for name in code_slices}
    )


def _with_columns_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind an optimizer barrier, so they are evaluated once per row with codegen.

    With `withColumns`, Spark would duplicate the expression in a downstream filter, or inline it
    into a higher-order function, whose arguments are interpreted rather than compiled.
    """
    new_columns = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(new_columns)))


def _with_sizes(lines: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    return lines.withColumns(
        {"words": size("codes"), "edits": config.edits(size("codes"))}
    )


def _members(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("bucket", explode("buckets")).drop("buckets")


def _with_bigrams(lines: DataFrame) -> DataFrame:
    """Return each line's `node`, `codes` and bigrams (`pairs`), encoded to sort rarest first."""

    def encode_bigram(first: Column, second: Column) -> Column:
        estimate = _word_frequency_level("first_levels", first) + _word_frequency_level(
            "second_levels", second
        )
        frequency_bits = shiftleft(
            estimate + get("raises", _bigram_slot(first, second)), _CODE_BITS
        )
        # Non-nullable values sort faster.
        return coalesce(shiftleft(frequency_bits + first, _CODE_BITS) + second, lit(0))

    word_levels, bigram_boosts = _build_frequency_tables(lines)
    # Lambdas cannot contain subqueries, so each lookup references a column. Spark inlines a column
    # that the next projection uses only once, rather than copying the lookup table into every row.
    lookup_tables = {
        "first_levels": word_levels,
        "second_levels": word_levels,
        "raises": bigram_boosts,
    }
    bigrams = zip_with(*_bigram_words(), encode_bigram)
    return lines.withColumns(lookup_tables).select(
        "node", "codes", bigrams.alias("pairs")
    )


def _build_frequency_tables(lines: DataFrame) -> tuple[Column, Column]:
    """Build two lookup tables that estimate bigram log frequency: word levels and bigram boosts.

    Sampled word frequencies give a baseline estimate, which is boosted for bigrams that are far
    more common in the sample than predicted. Otherwise a frequently quoted passage of rare words
    would put every line containing it into the same buckets.
    """
    with temporary(
        lines.select("codes").sample(False, 1 / _PAIR_STRIDE, 1), "sample"
    ) as sample:
        sampled_words = sample.agg(F.sum(size("codes") + 1)).first()[0] or 1
        target_words = min(sampled_words, _PAIR_SAMPLE_WORDS)
        first, second = col("first"), col("second")
        bigrams = sample.sample(False, target_words / sampled_words, 2).select(
            inline(arrays_zip(*_bigram_words())).alias("first", "second")
        )
        word_counts = bigrams.groupBy(_word_slot(first).alias("slot")).count()
        word_levels = _build_lookup_array(
            word_counts.select("slot", floor(2 * log2("count"))), _FREQUENCY_SLOTS
        )

        estimate = _word_frequency_level(word_levels, first) + _word_frequency_level(
            word_levels, second
        )
        bigram_boosts = (
            bigrams.groupBy(first, second)
            .count()
            .withColumn(
                "excess", floor(2 * log2(col("count") * float(target_words))) - estimate
            )
            .filter(
                (col("count") >= _PAIR_SIGHTINGS) & (col("excess") >= _LEAST_EXCESS)
            )
            .groupBy(_bigram_slot(first, second))
            .agg(F.max("excess"))
        )
        return word_levels, _build_lookup_array(bigram_boosts, _PAIR_SLOTS)


def _build_lookup_array(levels: DataFrame, num_slots: int) -> Column:
    """Build a fixed-size byte array holding the level of each slot, defaulting to 0.

    The result is a scalar subquery, because a literal is printed in full at each use in the plan
    string, which Spark regenerates for every stage.
    """
    defaults = levels.sparkSession.range(num_slots, numPartitions=1).select(
        "id", lit(0)
    )
    array_df = (
        levels.union(defaults)
        .toDF("slot", "level")
        .groupBy("slot")
        .agg(least(F.max("level"), lit(127)).cast("byte").alias("level"))
        .agg(sort_array(collect_list(struct("slot", "level")))["level"].alias("levels"))
    )
    return store(array_df, "levels").scalar()


def _word_frequency_level(levels: Column | str, code: Column) -> Column:
    return get(levels, _word_slot(code)).cast("long")


def _word_slot(code: Column) -> Column:
    return code.bitwiseAND(_FREQUENCY_SLOTS - 1)


def _bigram_slot(first: Column, second: Column) -> Column:
    return (first - second).bitwiseAND(_PAIR_SLOTS - 1)


def _bigram_words() -> tuple[Column, Column]:
    """Return parallel arrays of the first and second words of a line's bigrams."""
    boundary = array(lit(_LINE_END))
    return concat(boundary, "codes"), concat("codes", boundary)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return each distinct `document` and its `text`, shuffling texts only if an ID is duplicated."""
    keyed_docs = docs.select(document_key(), "text")
    duplicate_id_count = docs.groupBy("doc_id").count().filter(col("count") > 1).count()
    return keyed_docs.dropDuplicates(["document"]) if duplicate_id_count else keyed_docs


def _select_duplicate_lines(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return lines with an exact or near duplicate, with their `component`. Others are never removed."""
    matched_nodes = components.select(explode(array("node", "component")))
    node_counts = lines.select("node").union(matched_nodes).groupBy("node").count()
    duplicate_nodes = with_component(
        node_counts.filter(col("count") > 1).select("node"), components
    )
    return store(
        look_up_id(lines, duplicate_nodes.hint("shuffle_hash"), "node"), "grouped"
    )


def _collect_per_document(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect `value` into a sorted array per `document`. Flat columns group faster than a struct."""
    grouped = lines.groupBy("document.text_hash", "document.doc_id")
    aggregated = grouped.agg(sort_array(collect_list(value)).alias(name))
    return aggregated.select(document_key(col("text_hash")), name)


def _encode_words_as_chars(codes: Column) -> Column:
    """Encode each word as one character, so that `levenshtein` counts word-level edits."""
    code_points = transform(codes, lambda code: F.hex(code + 0x10000))
    return decode(unhex(concat(lit("000"), concat_ws("000", code_points))), "UTF-32")


def _cluster_lines(lines: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Compute the connected components of the verified candidate pairs.

    A few candidates per line are verified first, then those that still span different components.
    """
    with temporary(_compute_signatures(lines, config), "signatures") as signatures:
        pairs, members = _generate_candidates(signatures)
    candidate_nodes = _distinct_pair_nodes(pairs).union(
        members.select("node").distinct()
    )
    lines = lines.join(
        candidate_nodes.hint("shuffle_hash"), "node", "left_semi"
    ).distinct()
    lines = store(_with_sizes(lines, config), "paired")
    hot_lines = store(
        lines.join(members.select("node").distinct(), "node", "left_semi"), "crowds"
    )
    sketches = store(_with_sketch(hot_lines), "sketches")

    initial_pairs = (
        members.select("node", explode(array("low", "high")).alias("pivot"))
        .union(_compute_segment_pivots(hot_lines))
        .filter(col("node") != col("pivot"))
        .select(
            least("node", "pivot").alias("low"), greatest("node", "pivot").alias("high")
        )
        .distinct()
        .transform(_filter_pairs, sketches, _passes_coarse_filter())
        .unionByName(pairs.groupBy("high").agg(F.min("low").alias("low")))
    )
    initial_pairs = store(initial_pairs.distinct(), "candidates")
    components = connected_components(_verified(initial_pairs, lines))

    non_pivots = members.filter("node NOT IN (low, high)").drop("low", "high")
    unresolved_members = store(
        unsettled(with_component(non_pivots, components)), "unsettled"
    )
    node_components = with_component(lines.select("node"), components)
    remaining_pairs = _filter_pairs(
        pairs, node_components, expr("one.component != other.component")
    )
    unresolved_lines = hot_lines.join(
        unresolved_members.select("node").distinct(), "node", "left_semi"
    )
    cross_pairs = _find_cross_component_pairs(
        unresolved_members, store(_compute_wide_sketches(unresolved_lines), "sketches")
    )
    remaining_pairs = store(
        remaining_pairs.union(cross_pairs).subtract(initial_pairs), "candidates"
    )
    if remaining_pairs.isEmpty():
        return components
    edges = _verified(remaining_pairs, lines)
    for _ in range(2):
        edges = with_component(edges.toDF("node", "end"), components).select(
            "end", "component"
        )
    return merge_components(components, edges)


def _compute_segment_pivots(lines: DataFrame) -> DataFrame:
    """Pick a `pivot` for each quarter of each `node`, among equal-length lines sharing that segment.

    Several near-duplicate clusters may share all their buckets. This gives each its own pivots.
    """
    segment_length = ceil(col("words") / _LINE_PARTS).cast("int")
    segment_hashes = (
        xxhash64(
            "words",
            lit(index),
            F.slice("codes", index * segment_length + 1, segment_length),
        )
        for index in range(_LINE_PARTS)
    )
    segments = lines.select("node", explode(array(*segment_hashes)).alias("part"))
    pivots = segments.groupBy("part").agg(F.min("node").alias("pivot"))
    return look_up_id(segments, pivots, "part").select("node", "pivot")


def _generate_candidates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from small buckets and the members of hot buckets.

    Matching lines either share a hot bucket or share at least `quorum` small buckets. The bucket
    size estimate therefore affects how a match is found, but never whether it is found.
    """
    sample_counts = (
        _members(signatures.sample(1 / _CROWD_STRIDE, seed=0)).groupBy("bucket").count()
    )
    hot_buckets = store(
        sample_counts.filter(col("count") >= _CROWD_MEMBERS).select("bucket"), "crowded"
    )
    hot_bucket_passes = hot_buckets.count() // _CROWDS_PER_PASS + 1
    total_words = signatures.agg(zeroifnull(F.sum("words"))).first()[0]
    passes = max(
        min(total_words // _WORDS_PER_PASS + 1, _MAX_PASSES), hot_bucket_passes
    )

    pairs = (
        _search_in_passes(_find_small_bucket_pairs, signatures, hot_buckets, passes)
        .groupBy("low", "high", "quorum")
        .agg(F.sum("count").alias("shared"))
        .filter("shared >= quorum")
    )
    members = _search_in_passes(
        _select_hot_bucket_members, signatures, hot_buckets, hot_bucket_passes
    )
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    members = store(
        look_up_id(members, pivots.filter("low != high"), "bucket"), "buckets"
    )
    return store(pairs.select("low", "high"), "pairs"), members


def _search_in_passes(
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    signatures: DataFrame,
    crowded: DataFrame,
    passes: int,
) -> DataFrame:
    """Search one hash partition of the buckets per pass, cleaning up shuffle files between passes."""
    pass_filters = (
        pmod(xxhash64("bucket"), passes) == index for index in range(passes)
    )
    results = (
        store(
            search_fn(
                _members(signatures).filter(in_pass), broadcast(crowded.filter(in_pass))
            ),
            "found",
        )
        for in_pass in pass_filters
    )
    return reduce(DataFrame.union, results)


def _find_small_bucket_pairs(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Return candidate pairs with the `count` of small (non-hot) buckets they share."""
    members = members.join(crowded, "bucket", "left_anti")
    return (
        members.alias("one")
        .join(members.hint("merge").alias("other"), "bucket")
        .filter(expr("one.node < other.node") & _passes_coarse_filter())
        .groupBy(
            col("one.node").alias("low"),
            col("other.node").alias("high"),
            least("one.quorum", "other.quorum").alias("quorum"),
        )
        .count()
    )


def _select_hot_bucket_members(members: DataFrame, crowded: DataFrame) -> DataFrame:
    return (
        members.join(crowded, "bucket", "left_semi").select("node", "bucket").distinct()
    )


def _compute_wide_sketches(lines: DataFrame) -> DataFrame:
    """Return each line's `node`, sizes and a wide sketch that sets one bit per word occurrence.

    The sketch rejects most pairs that share a passage but fall just below the similarity threshold.
    """
    bit_index = F.hash("code", "occurrence").bitwiseAND(64 * _FINE_SKETCH_PARTS - 1)
    sketch_aggs = (
        expr(f"bit_or(if(mark DIV 64 = {n}, shiftleft(1L, mark % 64), 0L)) AS bits{n}")
        for n in range(_FINE_SKETCH_PARTS)
    )
    return (
        lines.withColumn("code", explode("codes"))
        .groupBy("node", "words", "edits", "code")
        .count()
        .withColumn("occurrence", explode(sequence(lit(1), "count")))
        .withColumn("mark", bit_index)
        .groupBy("node", "words", "edits")
        .agg(*sketch_aggs)
    )


def _find_cross_component_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Find pairs of lines from different components that share a bucket, salting large buckets.

    Similar lines share many buckets, so a pair is skipped if an earlier bucket also produces it.
    """
    salt_counts = members.groupBy("bucket").agg(
        ceil(count("*") / _MEMBERS_PER_PIECE).alias("pieces")
    )
    leading_buckets = members.groupBy("node").agg(
        F.slice(sort_array(collect_list("bucket")), 1, _LEADING_BUCKETS).alias(
            "earlier"
        )
    )
    members = (
        look_up_id(members, salt_counts, "bucket")
        .join(sketches.join(leading_buckets, "node"), "node")
        .withColumn(
            "earlier", F.filter("earlier", lambda bucket: bucket < col("bucket"))
        )
    )
    is_new_pair = ~arrays_overlap("one.earlier", "other.earlier")
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    replicated = members.filter(col("standing.outsider")).withColumn("piece", all_salts)
    salted = members.withColumn("piece", pmod("node", "pieces"))
    node_cols = "one.node", "other.node"
    return (
        replicated.alias("one")
        .join(salted.alias("other"), ["bucket", "piece"])
        .filter(
            _passes_wide_sketch_filter(sketches)
            & expr("other.standing < one.standing")
            & is_new_pair
        )
        .select(least(*node_cols).alias("low"), greatest(*node_cols).alias("high"))
        .distinct()
    )


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the pairs within the allowed edit distance, encoding only lines that occur in a pair."""
    candidate_lines = lines.join(
        _distinct_pair_nodes(pairs).hint("shuffle_hash"), "node", "left_semi"
    )
    candidate_lines = candidate_lines.withColumn(
        "symbols", _encode_words_as_chars(col("codes"))
    ).drop("codes")
    return _filter_pairs(
        pairs, store(candidate_lines, "suspects"), _is_within_edit_distance()
    )


def _filter_pairs(pairs: DataFrame, lines: DataFrame, condition: Column) -> DataFrame:
    """Filter (`low`, `high`) pairs by a condition on their lines, aliased as `one` and `other`."""
    return (
        pairs.join(lines.alias("one"), col("low") == col("one.node"))
        .join(lines.alias("other"), col("high") == col("other.node"))
        .filter(condition)
        .select("low", "high")
    )


def _distinct_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("low", "high")).alias("node")).distinct()


def _passes_coarse_filter() -> Column:
    """Prefilter pairs with no false negatives: each extra word or extra sketch bit needs an edit."""

    def count_extra_bits(left: str, right: str) -> Column:
        terms = (
            f"bit_count({left}.bits{n} & ~{right}.bits{n})"
            for n in range(_SKETCH_PARTS)
        )
        return expr(" + ".join(terms))

    length_diff = F.abs(col("one.words") - col("other.words"))
    lower_bound = greatest(
        length_diff, count_extra_bits("one", "other"), count_extra_bits("other", "one")
    )
    return lower_bound <= _max_allowed_edits()


def _passes_wide_sketch_filter(sketches: DataFrame) -> Column:
    """Prefilter pairs by wide sketch, with no false negatives.

    A substitution leaves two words unmatched, and an insertion or deletion leaves one.
    """
    sketch_cols = (name for name in sketches.columns if name.startswith("bits"))
    hamming_distance = expr(
        " + ".join(f"bit_count(one.{name} ^ other.{name})" for name in sketch_cols)
    )
    length_diff = F.abs(col("one.words") - col("other.words"))
    return (
        greatest(hamming_distance, length_diff) + length_diff
        <= 2 * _max_allowed_edits()
    )


def _max_allowed_edits() -> Column:
    return greatest("one.edits", "other.edits")


def _edit_distance_lower_bound() -> Column:
    """Return a lower bound on edit distance: each unmatched word of the longer line needs an edit."""
    shared_word_counts = (
        expr(f"{left}.words - length(translate({left}.symbols, {right}.symbols, ''))")
        for left, right in (("one", "other"), ("other", "one"))
    )
    return greatest("one.words", "other.words") - least(*shared_word_counts)


def _is_within_edit_distance() -> Column:
    """Check whether lines `one` and `other` are within the allowed word-level edit distance.

    Edit distance takes quadratic time, so two linear-time bounds are checked first: words missing
    from the other line give a lower bound, and the sum of per-chunk distances gives an upper bound.
    The full computation exits early with -1 once it exceeds the threshold.
    """
    left = col("one.symbols")
    right = col("other.symbols")
    max_length = greatest("one.words", "other.words")
    chunk_size = lit(_WORDS_PER_STRETCH)
    max_edits = _max_allowed_edits()

    def count_chunk_edits(_: Column, index: Column) -> Column:
        left_chunk, right_chunk = (
            line.substr(index * chunk_size + 1, chunk_size) for line in (left, right)
        )
        return when(left_chunk == right_chunk, 0).otherwise(
            levenshtein(left_chunk, right_chunk)
        )

    # Avoid `sequence`: it can throw, which stops Spark from pushing this predicate into the join.
    chunks = array_repeat(lit(0), ceil(max_length / chunk_size).cast("int"))
    upper_bound = aggregate(
        transform(chunks, count_chunk_edits), lit(0), lambda acc, x: acc + x
    )
    return (
        when(_edit_distance_lower_bound() > max_edits, False)
        .when(upper_bound <= max_edits, True)
        .otherwise(call_function("levenshtein", left, right, max_edits) >= 0)
    )
