"""Quality filters, run as a cascade that short-circuits at the first rule to reject a document.

Each rule's cost and rejection rate are profiled on a sample, and the rules are ordered by
rejections per second. The order affects only the runtime and which rule is reported, never which
documents are kept. Words are split on ASCII whitespace, and null text is treated as empty.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from offerlink.llm.frames import map_texts
from offerlink.llm.texts import (
    NON_WHITESPACE,
    KeyIndex,
    Texts,
    build_byte_mask,
    combine,
    is_run_start,
    count_unique,
    hash_ngrams,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_SYMBOLS = build_byte_mask(b"#*$%&|<>")
_UPPERCASE = build_byte_mask(range(ord("A"), ord("Z") + 1))
_LOWERCASE = build_byte_mask(range(ord("a"), ord("z") + 1))
# Skip UTF-8 continuation bytes (0x80 to 0xBF) so that each code point is counted once.
_WORD_CHARACTERS = build_byte_mask(
    b for b in range(256) if NON_WHITESPACE[b] and not 0x80 <= b <= 0xBF
)
_SAMPLE_TASKS = 4


def count_words(texts: Texts) -> np.ndarray:
    """Count the words in each text."""
    return texts.words().counts


def count_word_characters(texts: Texts) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    return texts.count(_WORD_CHARACTERS)


def count_symbols(texts: Texts) -> np.ndarray:
    """Count the markup and decoration characters (`#*$%&|<>`) in each text."""
    return texts.count(_SYMBOLS)


def count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.items
    ]
    counts = np.array([len(lines) for lines in lines_by_text])
    return counts, counts - np.array([len(set(lines)) for lines in lines_by_text])


def count_repeated_words(texts: Texts) -> np.ndarray:
    """Count the words covered by any word 5-gram that occurs more than once in the same text."""
    text_indices = texts.words().owners()
    starts, hashes = hash_ngrams(texts.words().hashes(), text_indices, REPEAT_WINDOW)
    keys = combine([hashes, text_indices[starts].view(np.uint64)])
    unique_keys, counts = count_unique(keys)
    starts = starts[KeyIndex(unique_keys[counts > 1]).find(keys) >= 0]
    covered = np.zeros(len(text_indices), np.bool_)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.bincount(text_indices[covered], minlength=len(texts))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a boolean mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _has_repeated_passages(texts: Texts) -> np.ndarray:
    return 100 * count_repeated_words(texts) > MAX_REPEATED_PERCENT * count_words(texts)


def _has_repeated_lines(texts: Texts) -> np.ndarray:
    num_lines, num_duplicates = count_lines(texts)
    return 2 * num_duplicates > num_lines


def _has_consecutive_repeats(texts: Texts) -> np.ndarray:
    text_indices = texts.words().owners()
    is_repeat = ~is_run_start(texts.words().hashes()) & ~is_run_start(text_indices)
    return 3 * np.bincount(text_indices[is_repeat], minlength=len(texts)) > count_words(
        texts
    )


def _is_mostly_uppercase(texts: Texts) -> np.ndarray:
    num_upper = texts.count(_UPPERCASE)
    return (num_upper > 2 * texts.count(_LOWERCASE)) & (
        2 * num_upper > count_word_characters(texts)
    )


def _has_abnormal_word_length(texts: Texts) -> np.ndarray:
    num_chars = count_word_characters(texts)
    num_words = count_words(texts)
    return (num_chars < 2 * num_words) | (num_chars > 20 * num_words)


DEFAULT_RULES = (
    QualityRule("too_short", lambda texts: count_words(texts) < MIN_WORDS),
    QualityRule("repeated_passages", _has_repeated_passages),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("stuttering", _has_consecutive_repeats),
    QualityRule("symbols", lambda texts: 4 * count_symbols(texts) > count_words(texts)),
    QualityRule("shouting", _is_mostly_uppercase),
    QualityRule("word_length", _has_abnormal_word_length),
)


class CascadeStep(NamedTuple):
    """A rule, its cost in seconds per document, and its rejection rate on the rows reaching it."""

    rule: QualityRule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_size: int = 2_000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order the rules by profiling them on a random sample of about `sample_size` documents.

    Each step greedily picks the rule with the most rejections per second among the documents that
    passed the earlier rules, so a rule made redundant by a cheaper one moves to the end. Ties go to
    the cheaper rule. Empty input preserves the given order.
    """
    rejections, cpu_seconds = _profile_rules(docs, rules, sample_size, seed)
    costs = np.maximum(cpu_seconds / max(len(rejections), 1), 1e-12)
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejection_rates = rejections.sum(axis=0) / max(len(rejections), 1)
        best = max(remaining, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        cascade.append(
            CascadeStep(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        rejections = rejections[~rejections[:, best]]
    return cascade


def first_failed_rule(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule to reject `text`, or null. Later rules skip that text."""
    rules = [step.rule for step in cascade]

    def apply_rules(texts: Texts) -> list[np.ndarray]:
        failed_rules = np.full(len(texts), None, object)
        passing = np.arange(len(texts))
        for rule in rules:
            rejected = rule.rejects(texts)
            failed_rules[passing[rejected]] = rule.name
            if rejected.all():
                break
            texts = texts.take(~rejected)
            passing = passing[~rejected]
        return [failed_rules]

    return map_texts(apply_rules, "rule string")["rule"]


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows whose full text passes every rule, with all columns and without a shuffle.

    Rows are evaluated independently, so duplicate rows and null ids are kept if their text passes.
    The default rules reject null and empty text as too short. Empty input returns no rows.
    """
    return docs.filter(first_failed_rule(plan_cascade(docs, rules)).isNull())


def compute_text_metrics() -> Column:
    """Return a struct of metrics used by the default rules. All are 0 for null or empty `text`."""

    def compute_metrics(texts: Texts) -> list[np.ndarray]:
        counts = [
            count_words(texts),
            count_word_characters(texts),
            count_symbols(texts),
        ]
        return [*counts, count_lines(texts)[1], count_repeated_words(texts)]

    return map_texts(
        compute_metrics,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
    )


def _profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document-by-rule rejection matrix for a sample, and each rule's CPU seconds."""

    def profile_batch(texts: Texts) -> list[list]:
        # Tokenization is shared by the rules, so run it first to exclude it from their timings.
        texts.words()
        rejections = np.zeros((len(texts), len(rules)), np.bool_)
        cpu_seconds = []
        for i, rule in enumerate(rules):
            start_time = time.thread_time()
            rejections[:, i] = rule.rejects(texts)
            cpu_seconds.append((time.thread_time() - start_time) / len(texts))
        return [rejections.tolist(), [cpu_seconds] * len(texts)]

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed).repartition(_SAMPLE_TASKS)
    profile_col = map_texts(
        profile_batch, "verdicts array<boolean>, seconds array<double>"
    ).alias("trial")
    results = sample.select(profile_col).select("trial.*").collect()
    shape = (len(results), len(rules))
    rejections = np.array([row.verdicts for row in results], np.bool_).reshape(shape)
    return rejections, np.array([row.seconds for row in results]).reshape(shape).sum(
        axis=0
    )
