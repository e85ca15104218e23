"""Toxicity scoring with weak supervision.

Cheap labeling functions vote on every document: word lists, regex patterns, and lexicons mined
from any available labels. A label model estimates each function's reliability and combines the
votes into a probability per document. These soft labels train a logistic regression on text terms.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
term is a word or a word stem.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from offerlink.llm.frames import count_keys, look_up_id, map_texts, store
from offerlink.llm.label_model import LabelModel, fit_label_model, sigmoid
from offerlink.llm.near_dedup import find_near_duplicates
from offerlink.llm.texts import (
    ALPHANUMERIC,
    KeyIndex,
    Texts,
    build_list_array,
    is_run_start,
)

# Common abusive English terms by category. Terms in other languages are mined from labels or
# supplied by the caller.
LEXICONS = {
    "insults": "idiot idiots moron morons stupid imbecile dumb fool clown jerk loser".split(),
    "contempt": "scum trash vermin filth worthless pathetic disgusting subhuman parasites".split(),
    "profanity": "fuck fucking shit bullshit bitch asshole bastard cunt dickhead".split(),
}
# Regular expressions for common abusive English phrases, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou('re| are)?( such)?( an?)? (idiot|moron|stupid|loser|fool|worthless)\b",
    "threat": r"\b(i will|i'll|gonna|going to) (kill|hurt|destroy|beat) you\b",
    "death_wish": r"\b(kill yourself|go die|drop dead|hope you die|go to hell)\b",
    "dismissal": r"\b(shut up|get lost|nobody (likes|wants) you)\b",
    "masked_profanity": r"\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
}

_STEM_BYTES = 6
_NUM_MINED_LEXICONS = 4
_MIN_TOXIC_DOCUMENTS = 3
_MIN_PRECISION = 0.5
_MIN_NOMINATIONS = 3
_L2_PENALTIES = (0.01, 3.0)
_NEWTON_STEPS = 25
_NUM_SUMMARY_FEATURES = 6


class LabelingFunctions:
    """Labeling functions that fire when a text contains a lexicon term or matches a pattern.

    Two more use the total hits across all lexicons: one fires on two or more hits, the other when
    hits exceed 1% of the words.
    """

    def __init__(self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]):
        self.names = [*lexicons, "several_hits", "frequent_hits", *patterns]
        if len(self.names) > 20:
            raise ValueError(
                "At most 20 voters are allowed, which bounds their combinations"
            )
        self._patterns = list(patterns.values())
        self.terms = np.unique(
            np.concatenate([np.empty(0, np.int64), *lexicons.values()])
        )
        self._members = [np.isin(self.terms, terms) for terms in lexicons.values()]

    def vote(self, texts: Texts, hits: "_Hits") -> np.ndarray:
        """Return each text's votes as a bitmask with one bit per labeling function."""
        text_indices = hits.owners[hits.listed]
        terms = hits.terms[hits.listed]
        votes = [
            np.bincount(text_indices[mask[terms]], minlength=len(texts)) > 0
            for mask in self._members
        ]
        votes += [hits.words >= 2, 100 * hits.words > hits.all_words]
        column = pa.array(texts.items, pa.large_binary())
        votes += [
            np.array(pc.match_substring_regex(column, pattern))
            for pattern in self._patterns
        ]
        return np.array(votes).T @ (1 << np.arange(len(votes)))


class _Hits:
    """The distinct vocabulary `terms` in each text, and its count of `words` found in a lexicon.

    The first `num_lexicon_terms` entries of the vocabulary are the lexicon terms.
    """

    def __init__(self, texts: Texts, vocabulary: KeyIndex, num_lexicon_terms: int):
        words = texts.words(ALPHANUMERIC)
        text_indices = words.owners()
        in_lexicon = np.zeros(len(text_indices), np.bool_)
        pairs = []
        for positions, keys in _extract_terms(texts):
            term_ids = vocabulary.find(keys)
            positions = positions[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            in_lexicon[positions[term_ids < num_lexicon_terms]] = True
            pairs.append(text_indices[positions] << 32 | term_ids)
        self.owners, self.terms = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        self.listed = self.terms < num_lexicon_terms
        self.words = np.bincount(text_indices[in_lexicon], minlength=len(texts))
        self.all_words = words.counts


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on term presence and hit counts, and the label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: KeyIndex
    weights: np.ndarray

    def probabilities(self, texts: Texts) -> list[np.ndarray]:
        """Predict the probability that each text is toxic."""
        hits = _Hits(texts.lower(), self.vocabulary, len(self.voters.terms))
        log_odds = (
            _build_summary_features(hits.words, hits.all_words)
            * self.weights[:_NUM_SUMMARY_FEATURES]
        ).sum(axis=1)
        log_odds += np.bincount(
            hits.owners, self.weights[_NUM_SUMMARY_FEATURES + hits.terms], len(texts)
        )
        return [sigmoid(log_odds)]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labels: int = 200_000,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Train a model from the votes on all documents and `labels` (`doc_id`, `toxic` as 0 or 1).

    A hash-based sample of about `max_labels` labels supervises the label model and is mined for
    terms; every qualifying term is kept. The classifier is fitted on a hash-based sample of about
    `max_examples` documents with their posterior labels. Null labels, labels with null or unknown
    ids, and ids with conflicting labels are ignored. With no labels, only the given lexicons and
    patterns are used. With no documents, every score is 0.5.
    """
    gold_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    gold_labels = gold_labels.agg(avg(col("toxic").cast("int")).alias("label")).filter(
        "label IN (0, 1)"
    )
    gold_labels = store(
        _sample_by_hash(gold_labels, xxhash64("doc_id"), max_labels), "labels"
    )
    docs = docs.select("doc_id", "text").join(broadcast(gold_labels), "doc_id", "left")

    candidates, mined = _mine_terms(docs.dropna(subset="label"))
    hashed_lexicons = {name: _hash_words(words) for name, words in lexicons.items()}
    hashed_lexicons |= {
        f"mined_{n + 1}": mined[n::_NUM_MINED_LEXICONS]
        for n in range(_NUM_MINED_LEXICONS)
    }
    labeling_fns = LabelingFunctions(hashed_lexicons, patterns)
    terms = np.concatenate(
        [labeling_fns.terms, np.setdiff1d(candidates, labeling_fns.terms)]
    )
    vocabulary = KeyIndex(terms)

    features_col = map_texts(
        partial(_extract_features, labeling_fns, vocabulary),
        "votes long, hits long, words long, terms array<long>",
    )
    features = docs.select(
        "label", xxhash64("doc_id", "text").alias("draw"), features_col.alias("read")
    )
    features = store(features.select("label", "draw", "read.*"), "votes")
    vote_counts = features.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    label_model = fit_label_model(
        _unpack_votes(vote_counts["votes"], labeling_fns),
        np.array(vote_counts["count"]),
        np.array(vote_counts["label"]),
    )

    examples = (
        _sample_by_hash(features, col("draw"), max_examples).toArrow().sort_by("draw")
    )
    posterior = label_model.posterior(_unpack_votes(examples["votes"], labeling_fns))
    example_labels = np.array(examples["label"])
    weights = _fit_classifier(
        examples,
        np.where(np.isnan(example_labels), posterior, example_labels),
        len(terms),
    )
    return ToxicityModel(labeling_fns, label_model, vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each input row, based only on its full text.

    Null text is scored as empty text. Empty input returns no rows.
    """
    score = map_texts(model.probabilities, "score double")["score"]
    return docs.select("doc_id", score.alias("score"))


def _sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Take a deterministic sample of about `size` rows, capped at twice that number."""
    return df.filter(pmod(hash_col, lit(max(df.count(), 1))) < size).limit(2 * size)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep one `text` and its `text_id` per `label` in each cluster of exact or near duplicates.

    Texts are materialised once and selected by row id, so dropping duplicates does not shuffle them.
    """
    row_id = monotonically_increasing_id().alias("row")
    texts = store(
        docs.select(xxhash64("text").alias("doc_id"), "label", "text", row_id),
        "labelled",
    )
    clusters = (
        find_near_duplicates(texts, bounded=True)
        .select("doc_id", "component_id")
        .distinct()
    )
    representatives = (
        texts.groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .join(clusters, "doc_id")
        .groupBy("component_id", "label")
        .agg(min_by("row", "doc_id").alias("row"))
    )
    deduplicated = texts.join(
        broadcast(store(representatives.select("row"), "chosen")), "row", "left_semi"
    )
    return deduplicated.select(col("doc_id").alias("text_id"), "label", "text")


def _mine_terms(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms predictive of toxicity, best first, and the subset selected for lexicons.

    Texts are deduplicated first; otherwise a heavily duplicated document would make all its rare
    words look toxic. A term is selected if it is among the top terms of more than one toxic text.
    """
    texts = _deduplicate_texts(docs)
    toxic, clean = (texts.filter(col("label") == label) for label in (1, 0))
    toxic_counts = count_keys(toxic, _extract_distinct_terms).filter(
        col("count") >= _MIN_TOXIC_DOCUMENTS
    )
    clean_counts = count_keys(clean, _extract_distinct_terms).withColumnRenamed(
        "count", "clean"
    )
    precision = col("count") / (col("count") + zeroifnull("clean") + 1)
    toxic_terms = toxic_counts.join(clean_counts, "key", "left").filter(
        precision > _MIN_PRECISION
    )
    term_score = (col("count") * F.pow(precision, 4)).alias("merit")
    toxic_terms = store(toxic_terms.select("key", term_score), "terms")

    rank = row_number().over(
        Window.partitionBy("text_id").orderBy(desc("merit"), "key")
    )
    top_term_counts = (
        toxic.select(
            "text_id", map_texts(_build_term_lists, "keys array<long>").alias("terms")
        )
        .select("text_id", explode(array_distinct("terms.keys")).alias("key"))
        .transform(look_up_id, toxic_terms, "key")
        .withColumn("place", rank)
        .filter(col("place") <= _MIN_NOMINATIONS)
        .groupBy("key")
        .count()
    )
    ranked = (
        toxic_terms.join(top_term_counts, "key", "left").fillna(0, "count").toArrow()
    )
    ranked = ranked.sort_by([("merit", "descending"), ("key", "ascending")])
    candidates = np.array(ranked["key"], np.int64)
    return candidates, candidates[np.array(ranked["count"]) > 1]


def _extract_terms(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word positions, hash keys) for all words, then all stems. Expects lowercased texts."""
    words = texts.words(ALPHANUMERIC)
    yield np.arange(len(words.starts)), words.hashes()
    stem_positions = np.flatnonzero(words.lengths > _STEM_BYTES)
    yield stem_positions, ~words.hashes(_STEM_BYTES)[stem_positions]


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return (
        Texts([" ".join(words).encode().lower()])
        .words(ALPHANUMERIC)
        .hashes()
        .view(np.int64)
    )


def _extract_distinct_terms(texts: Texts) -> Iterator[np.ndarray]:
    """Yield arrays of term keys, deduplicated within each text."""
    texts = texts.lower()
    for positions, keys in _extract_terms(texts):
        keys_by_text = np.split(
            keys, np.searchsorted(positions, texts.words(ALPHANUMERIC).bounds[1:-1])
        )
        yield np.concatenate(
            [
                text_keys[is_run_start(text_keys)]
                for text_keys in map(np.sort, keys_by_text)
            ]
        )


def _build_term_lists(texts: Texts) -> list[pa.Array]:
    texts = texts.lower()
    positions, keys = map(np.concatenate, zip(*_extract_terms(texts), strict=True))
    order = np.argsort(positions, kind="stable")
    text_indices = texts.words(ALPHANUMERIC).owners()[positions[order]]
    return [build_list_array(text_indices, keys[order].view(np.int64), len(texts))]


def _extract_features(
    labeling_fns: LabelingFunctions, vocabulary: KeyIndex, texts: Texts
) -> list:
    texts = texts.lower()
    hits = _Hits(texts, vocabulary, len(labeling_fns.terms))
    terms = build_list_array(hits.owners, hits.terms, len(texts))
    return [labeling_fns.vote(texts, hits), hits.words, hits.all_words, terms]


def _unpack_votes(
    votes: pa.ChunkedArray, labeling_fns: LabelingFunctions
) -> np.ndarray:
    return np.array(votes)[:, None] >> np.arange(len(labeling_fns.names)) & 1 == 1


def _build_summary_features(
    hit_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build the intercept and the aggregate lexicon-hit features for each text."""
    hit_percent = 100 * hit_counts / np.maximum(word_counts, 1)
    columns = [
        np.ones(len(hit_counts)),
        hit_counts > 0,
        hit_counts > 1,
        np.log1p(hit_counts),
    ]
    return np.column_stack(
        [*columns, np.minimum(hit_percent, 1), np.log1p(hit_percent)]
    )


def _fit_classifier(
    examples: pa.Table, targets: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft targets and return its weights.

    Each iteration takes a Newton step for the summary weights, then a damped one for the term weights.
    """
    features = _build_summary_features(
        np.array(examples["hits"]), np.array(examples["words"])
    )
    term_lists = examples["terms"].combine_chunks()
    row_indices = np.array(pc.list_parent_indices(term_lists))
    term_ids = np.array(term_lists.flatten())
    terms_per_row = np.bincount(row_indices, minlength=len(targets))
    summary_weights, term_weights = np.zeros(_NUM_SUMMARY_FEATURES), np.zeros(num_terms)
    summary_penalty, term_penalty = _L2_PENALTIES

    def compute_loss_derivatives() -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(
            features @ summary_weights
            + np.bincount(row_indices, term_weights[term_ids], len(targets))
        )
        return scores - targets, scores * (1 - scores)

    for _ in range(_NEWTON_STEPS):
        residuals, curvature = compute_loss_derivatives()
        hessian = features.T * curvature @ features + summary_penalty * np.eye(
            _NUM_SUMMARY_FEATURES
        )
        summary_weights -= np.linalg.solve(
            hessian, residuals @ features + summary_penalty * summary_weights
        )
        residuals, curvature = compute_loss_derivatives()
        gradient = (
            np.bincount(term_ids, residuals[row_indices], num_terms)
            + term_penalty * term_weights
        )
        hessian_bound = (
            np.bincount(term_ids, (curvature * terms_per_row)[row_indices], num_terms)
            + term_penalty
        )
        term_weights -= np.clip(gradient / hessian_bound, -0.5, 0.5)
    return np.concatenate([summary_weights, term_weights])
