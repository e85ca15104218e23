"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter

import pytest

from offerlink.llm import near_dedup, queries
from offerlink.llm.near_dedup import MinHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    prose,
    reference_connected_components,
    split_words,
    stored_rows,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_multiset


def reference_dedup_report(rows, shingle_size: int = 2) -> Counter:
    shingles = {}
    for doc_id, text, *_ in rows:
        tokens = split_words(text)
        starts = range(max(len(tokens) - shingle_size + 1, 1 if tokens else 0))
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}

    def is_near_duplicate(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return 0 < overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    cluster_ids = reference_connected_components(shingles, is_near_duplicate)
    return Counter(
        (n, len(shingles[n]), cluster_ids[n], n == cluster_ids[n]) for n, *_ in rows
    )


def test_clusters_match_brute_force_on_edge_cases(spark, tmp_path):
    long_text = prose(3, 200_000)
    chain_words = words(4, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x y",
        "X\tY",
        "y x",
        "é",
        "É",
        long_text,
        edited(long_text, 1, 50),
    ]
    at_and_below_threshold = [prose(1, 101), prose(1, 81), prose(2, 101), prose(2, 80)]
    texts += at_and_below_threshold + [
        " ".join(chain_words[n : n + 100]) for n in range(300, 0, -10)
    ]
    rows = [*enumerate(texts), (4, "x")]

    report = queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))

    assert to_multiset(report) == reference_dedup_report(rows)


def test_clusters_match_brute_force_on_generated_data(spark, data_root):
    folder = data_root / "sf0.01"

    report = queries.near_duplicates(spark, str(folder))

    assert to_multiset(report) == reference_dedup_report(
        stored_rows(folder, "documents")
    )


def test_no_edges_are_lost_when_borderline_cluster_spans_many_blocks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    variants = [edited(prose(0, 100), n, 1 + n % 7) for n in range(1, 150)]
    texts = [*variants, *(edited(text, 500 + n, 3) for n, text in enumerate(variants))]
    rows = list(enumerate(texts))

    result_df = near_dedup.find_near_duplicates(
        table(spark, "documents", rows), MinHash(2)
    )

    assert to_multiset(result_df) == reference_dedup_report(rows)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (prose(seed, 200) for seed in range(3))
    expected = [
        (1, text_a, "a"),
        (1, text_b, None),
        (None, text_c, "a"),
        (5, None, "a"),
        (6, None, "a"),
    ]
    duplicates = [
        (1, text_a, "b"),
        (2, edited(text_a, 1, 1), "a"),
        (None, text_b, "a"),
        (None, text_c, "a"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", duplicates + expected))

    deduped_df = near_dedup.drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text", "source") == Counter(expected)


def test_minhash_has_steep_recall_curve_and_rejects_zero_threshold():
    assert MinHash().recall(0.8) > 0.9999 and MinHash().recall(0.2) < 0.001
    with pytest.raises(ValueError):
        MinHash(threshold=0)
