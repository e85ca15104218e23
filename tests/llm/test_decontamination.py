"""Tests for benchmark decontamination using suffix arrays."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from offerlink.llm import decontamination, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    stored_rows,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset, get_physical_plan


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_report(documents, benchmark) -> Counter:
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for start in range(
            max(len(item_tokens := split(text)) - 9, 1 if item_tokens else 0)
        ):
            items_by_ngram[tuple(item_tokens[start : start + 10])].add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in items_by_ngram}
    report = Counter()
    for doc_id, text, *_ in documents:
        tokens = split(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[ngram]
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        report[
            doc_id,
            len(tokens),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return report


def reference_matches(text: str, benchmark, window: int) -> list[tuple]:
    tokens, matches = split(text), []
    for item_id, item_tokens in (
        (str(item_id), split(text)) for item_id, text in benchmark
    ):
        for start in range(len(tokens)):
            for item_start in range(len(item_tokens)):
                is_equal = [
                    a == b for a, b in zip(tokens[start:], item_tokens[item_start:])
                ]
                length = [*is_equal, False].index(False)
                extends_left = (
                    start
                    and item_start
                    and tokens[start - 1] == item_tokens[item_start - 1]
                )
                if length >= min(window, len(item_tokens)) and not extends_left:
                    matches.append((start, length, item_id, item_start))
    return sorted(matches)


@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 90]), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]

    suffix_array = decontamination.build_suffix_array(np.array(symbols)).tolist()

    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        symbols
    ).tolist() and suffixes == sorted(suffixes)


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    item = words(1, 30)
    benchmark = [
        (2, " ".join(item)),
        (10, " ".join(item[5:20])),
        (3, "Short, item!"),
        (4, "?!"),
    ]
    benchmark += [
        (2, " ".join(item)),
        (5, None),
        (6, "la " * 40),
        (7, "É é\u00a0ß\u2028İ"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item[:9]),
        " ".join(item[9:]),
        "; ".join(item).upper(),
    ]
    texts += [
        "a short item",
        "short",
        "item",
        "la " * 50_000,
        f"{prose(2, 700_000)} SHORT-item",
    ]
    rows = [
        *enumerate(texts),
        (None, "short item"),
        (0, "short item"),
        (0, "short item"),
    ]

    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=benchmark)

    report = queries.benchmark_overlap(spark, corpus_dir).drop("longest_match")
    assert to_multiset(report) == reference_report(rows, benchmark)


def test_report_matches_reference_on_generated_data(spark, data_root):
    corpus_dir = data_root / "sf0.01"

    report = queries.benchmark_overlap(spark, str(corpus_dir)).drop("longest_match")

    expected = reference_report(
        stored_rows(corpus_dir, "documents"), stored_rows(corpus_dir, "benchmark")
    )
    assert to_multiset(report) == expected and any(row[-1] for row in expected)


def test_finds_all_maximal_matches_with_single_or_multiple_blocks(spark):
    benchmark = [(n, prose(n, 2 + 4 * n, vocabulary=3)) for n in range(6)]
    rows = [(n, prose(100 + n, 5 * n, vocabulary=4)) for n in range(12)]
    docs = table(spark, "documents", rows)
    items = table(spark, "benchmark", benchmark)

    for block_bytes in (10_000, 200):
        overlaps = decontamination.find_overlaps(
            docs, items, window=3, block_bytes=block_bytes
        )

        actual = {
            row.doc_id: [tuple(match) for match in row.matches]
            for row in overlaps.collect()
        }
        assert actual == {
            doc_id: reference_matches(text, benchmark, 3) for doc_id, text in rows
        }


def test_drop_contaminated_preserves_columns_and_avoids_shuffle(spark):
    clean_rows = [(1, prose(1), None), (1, prose(1), None), (None, None, "web")]
    docs = with_conflicting_columns(
        table(spark, "documents", [*clean_rows, (2, prose(2), "web")])
    )

    result = decontamination.drop_contaminated(
        docs, table(spark, "benchmark", [(None, prose(2, 10))])
    )

    assert result.columns == docs.columns and "Exchange" not in get_physical_plan(
        result
    )
    assert to_multiset(result, "doc_id", "text", "source") == Counter(clean_rows)
    assert (
        decontamination.drop_contaminated(docs, table(spark, "benchmark", [])).count()
        == 4
    )
