"""Tests for the quality filter cascade."""

import time
from collections import Counter

import numpy as np

from offerlink.llm import quality, queries
from offerlink.llm.quality import QualityRule, CascadeStep
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    split_words,
    stored_rows,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, get_physical_plan, values


def figures(text: str | None) -> tuple:
    tokens = split_words(text, lower=False)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(tokens),
        sum(len(word.decode()) for word in tokens),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    phrase = prose(0, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \n#<é>",
        "a a a a a a",
        prose(1, 300_000, vocabulary=20),
    ]
    texts += [f"{phrase} {prose(2, count)} {phrase}" for count in (39, 40)] + [
        phrase,
        phrase.upper(),
    ]
    rows = [*enumerate(texts), (None, phrase), (0, phrase), (0, phrase)]

    report = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))

    assert to_multiset(report.drop("kept")) == Counter(
        (doc_id, *figures(text)) for doc_id, text in rows
    )
    assert values(report.filter("base_failed AND kept")) == []


def test_drops_low_quality_and_keeps_clean_text_on_generated_data(spark, data_root):
    folder = data_root / "sf0.01"
    report = queries.quality_verdicts(spark, str(folder))
    labelled_df = report.filter("NOT base_failed").join(
        queries.read_table(spark, str(folder), "labels"), "doc_id"
    )

    confusion_matrix = to_multiset(labelled_df, "quality", "kept")

    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= confusion_matrix[0, False] / 10
    )
    expected = Counter(
        (row[0], *figures(row[1])) for row in stored_rows(folder, "documents")
    )
    assert to_multiset(report.drop("kept")) == expected


def test_each_rule_rejects_only_its_target_text(spark):
    text_by_rule = {
        None: prose(1),
        "too_short": prose(2, 9),
        "repeated_passages": f"{prose(3, 20)} {prose(3, 20)}",
        "repeated_lines": "\n".join([prose(4), *["menu"] * 4]),
        "stuttering": " ".join(f"{word} {word}" for word in words(5, 20)),
        "symbols": " | ".join(words(6, 20)),
        "shouting": prose(7).upper(),
        "word_length": " ".join(word * 5 for word in words(8, 20)),
    }
    docs = table(spark, "documents", enumerate(text_by_rule.values()))

    for rules in (quality.DEFAULT_RULES, quality.DEFAULT_RULES[::-1]):
        failed_rule = quality.first_failed_rule(
            [CascadeStep(rule, 0, 0) for rule in rules]
        )
        assert dict(values(docs, failed_rule, "text")) == text_by_rule


def test_rules_are_ordered_by_rejections_per_second_on_remaining_rows(spark):
    def make_rule(
        name: str, word_counts: range, seconds_per_text: float
    ) -> QualityRule:
        def rejects(texts):
            deadline = time.thread_time() + seconds_per_text * len(texts)
            while time.thread_time() < deadline:
                pass
            return np.isin(texts.words().counts, word_counts)

        return QualityRule(name, rejects)

    docs = table(spark, "documents", [(n, prose(n, n)) for n in range(100)])
    rules = [
        make_rule("echo", range(40), 4e-4),
        make_rule("slow", range(90), 2e-3),
        make_rule("fast", range(50), 2e-4),
    ]

    cascade = quality.plan_cascade(docs, rules)

    ordered = [(step.rule.name, step.selectivity) for step in cascade]
    assert ordered == [("fast", 0.5), ("slow", 0.8), ("echo", 0)]


def test_cascade_short_circuits_on_rejection(spark):
    def raise_on_short_texts(texts):
        if texts.words().counts.min() < 10:
            raise ValueError("saw a rejected text")
        return np.zeros(len(texts), bool)

    cascade = [
        CascadeStep(quality.DEFAULT_RULES[0], 0, 0),
        CascadeStep(QualityRule("later", raise_on_short_texts), 0, 0),
    ]
    docs = table(spark, "documents", [(1, "short"), (2, prose(2))]).coalesce(1)

    assert values(docs, quality.first_failed_rule(cascade)) == [("too_short",), (None,)]


def test_filter_preserves_columns_and_avoids_shuffle(spark):
    valid_rows = [(None, prose(1), None), (1, prose(2), "web"), (1, prose(2), "web")]
    docs = with_conflicting_columns(
        table(spark, "documents", [*valid_rows, *enumerate(EDGE_CASE_TEXTS)])
    )

    filtered_df = quality.drop_low_quality(docs)

    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert to_multiset(filtered_df, "doc_id", "text", "source") == Counter(valid_rows)
