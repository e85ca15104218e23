"""Tests for source mixing with min-cost flow."""

from collections import Counter
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, lit, split

from offerlink.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    split_words,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, values

PATTERNS = [pattern for count in (1, 2, 3) for pattern in combinations("abc", count)]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(PATTERNS), max_size=3, unique=True),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 10))),
)
def test_route_finds_min_cost_max_flow(patterns, targets):
    def is_feasible(allocation: tuple) -> bool:
        return all(
            sum(
                words
                for words, pattern in zip(allocation, patterns)
                if set(pattern) <= set(sources)
            )
            <= sum(targets[source] for source in sources)
            for sources in PATTERNS
        )

    def objective(allocation) -> tuple:
        return sum(allocation), -sum(words * (words + 1) for words in allocation)

    flows = mixing.route(dict.fromkeys(patterns, 4), targets, max_passes=2)

    optimum = max(
        map(objective, filter(is_feasible, product(range(9), repeat=len(patterns))))
    )
    assert objective([sum(shares.values()) for shares in flows.values()]) == optimum
    assert sum(map(Counter, flows.values()), Counter()) <= Counter(targets)
    assert all(words > 0 for shares in flows.values() for words in shares.values())


def test_budget_above_limit_is_redistributed():
    weights = {"a": 3, "b": 1, "c": 2, "d": 0}
    limits = {"a": 10, "b": 500, "c": 50, "d": 9}

    assert mixing.allocate_budget(120, weights, limits) == {
        "a": 10,
        "b": 60,
        "c": 50,
        "d": 0,
    }


def test_each_source_is_within_one_document_of_target(spark, tmp_path):
    counts = {"Z": 10, "a": 300, "é": 100, None: 190}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, prose(n, 5 + 10 * (n % 2)), source) for n, source in enumerate(sources)]
    rows += [
        (1_000 + n, text, "a")
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if not split_words(text)
    ]

    report = values(queries.source_mix(spark, write_corpus(tmp_path, documents=rows)))

    rows_by_id = {row[0]: row for row in rows}
    sampled_words = Counter()
    targets = {"Z": 200, "a": 3_000, "é": 2_000, None: 3_800}
    for doc_id, size, source_size, target, words in report:
        _, text, source = rows_by_id.pop(doc_id)
        sampled_words[source] += words
        assert (size, source_size) == (len(split_words(text)), 10 * counts[source])
        assert target == targets[source] and words in (0, size, 2 * size)
    assert not rows_by_id and all(
        abs(sampled_words[source] - targets[source]) < 15 for source in targets
    )


def test_multi_source_documents_are_assigned_to_minimize_repeats(spark):
    sources = ["code"] * 20 + ["web,code", "code,web,web"] * 20 + ["web"] * 140 + [None]
    docs = table(
        spark,
        "documents",
        [(n, prose(n, 10), source) for n, source in enumerate(sources)],
    )
    targets = {"code": 600, "web": 750}

    def get_assignments(df, seed: int) -> dict[int, list]:
        mixer = mixing.CorpusMixer(df, sources=split("source", ","), seed=seed)
        return dict(values(mixer.plan(targets), "doc_id", "taken_for"))

    assignments = get_assignments(docs, seed=1)

    assert [assignments[n] for n in range(60)] == [["code"]] * 60 and assignments[
        200
    ] == []
    assert Counter(tuple(assignments[n]) for n in range(60, 200)) == {
        ("web",): 75,
        (): 65,
    }
    assert (
        get_assignments(docs.repartition(3), seed=1)
        == assignments
        != get_assignments(docs, seed=2)
    )


def test_pattern_is_split_across_two_sources_with_minimal_overlap(spark):
    docs = table(spark, "documents", [(n, prose(n, 10)) for n in range(100)])

    plan = mixing.CorpusMixer(docs, sources=lit(["a", "b"])).plan({"a": 700, "b": 600})

    assert to_multiset(plan, array_join("taken_for", "")) == {
        ("a",): 40,
        ("b",): 30,
        ("ab",): 30,
    }


def test_mix_upsamples_rows_and_preserves_columns(spark):
    upsampled_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, prose(1, 300_000), None),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*upsampled_rows, (2, "c", "unwanted")])
    )

    mixed_df = mixing.CorpusMixer(docs).mix({None: 10**7})

    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id", "text", "source") == Counter(
        upsampled_rows * 2
    )
