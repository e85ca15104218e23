"""Tests for PPM and unigram scoring against pure-Python reference models."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from offerlink.llm import lm_scoring, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    split_words,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values


def count_ngrams(text: str | None, order: int) -> Counter:
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


class ReferencePPM:
    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram, count in count_ngrams(text, order).items():
                for start in range(order + 1):
                    self.followers[ngram[start:-1]][ngram[-1]] += count

    def probability(self, ngram: bytes) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(ngram[start:-1]):
                total = len(counts) + sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                )
                if ngram[-1] in counts:
                    return escape_prob * counts[ngram[-1]] / total
                escape_prob, excluded = (
                    escape_prob * len(counts) / total,
                    excluded | counts.keys(),
                )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        counts = count_ngrams(text, self.order)
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in counts.items()
        )


def test_report_matches_reference_models(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 4, *(prose(n, 30, 200).title() for n in range(60))]
    rows = [
        *enumerate([*texts, prose(1, 120_000, 50)]),
        (None, "no id"),
        (40, texts[40]),
    ]
    held_out = {n for n, _ in rows if n is not None and zlib.crc32(b"%d" % n) % 5 == 1}
    rows = [(n, f"{text} ~ñ" if n in held_out and n > 50 else text) for n, text in rows]
    train_texts = [text for n, text in rows if n not in held_out]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    ppm = ReferencePPM(train_texts, lm_scoring.ORDER)

    report = values(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    )

    assert Counter(row[0] for row in report) == Counter(n for n, _ in rows)
    for doc_id, *actual in report:
        text = dict(rows)[doc_id]
        token_counts = [counts[token] for token in [*split_words(text), None]]
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert actual[:4] == [
            doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        ]
        assert actual[4:] == pytest.approx(
            [unigram_log_prob, ppm.score(text)], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "table_size", "trained"), [(0, 3, 9), (6, 40, 9), (2, 0, 0)]
)
def test_ngrams_missing_from_lookup_table_are_scored_exactly(
    spark, order, table_size, trained
):
    texts = [*(prose(n, 20, 30) for n in range(12)), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(table(spark, "documents", enumerate(texts)))
    model = lm_scoring.train_ppm(docs.filter(docs.doc_id < trained), order)

    scores = lm_scoring.score_documents(docs, {"ppm": model}, table_size)

    expected = dict(enumerate(map(ReferencePPM(texts[:trained], order).score, texts)))
    assert dict(values(scores, "doc_id", "ppm.log_prob")) == pytest.approx(
        expected, rel=1e-9
    )
