"""End-to-end test for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from offerlink.llm import queries
from offerlink.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(n, 100), "a" if n < 20 else None) for n in range(39)]
    clean.append((None, prose(39, 100), None))
    low_quality = [
        (100 + n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 500_000])
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1], None),
        (201, edited(clean[2][1], 1, 1), "a"),
    ]
    contaminated = (300, f"{prose(300, 200_000)} {prose(301, 12)}", "a")
    folder = write_corpus(tmp_path, benchmark=[(1, prose(301, 30)), (None, None)])
    docs = with_conflicting_columns(
        table(spark, "documents", [*low_quality, *duplicates, contaminated, *clean])
    )
    columns, ids_per_stage = docs.columns, []

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, folder), name)
        ids_per_stage.append(Counter(doc_id for (doc_id,) in values(docs, "doc_id")))

    expected = [
        [*clean, *duplicates, contaminated],
        [*clean, contaminated],
        clean,
        clean + clean[:20],
        clean + clean[:20],
    ]
    assert ids_per_stage == [Counter(row[0] for row in rows) for rows in expected]
    assert len(set(values(docs, "shard", "slot"))) == 60
    assert set(values(docs, "shard")) == {(shard,) for shard in range(8)}
