"""Tests for the vectorised text functions and shared DataFrame helpers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from offerlink.llm import frames
from offerlink.llm.components import connected_components
from offerlink.llm.texts import KeyIndex, Texts, iter_text_chunks
from tests.llm.corpus import prose, reference_connected_components, table
from tests.support import create_df, values

pieces = st.sampled_from(
    [b"a", b"b", b"\x00", b" ", b"\n", b"\xc3\xa9", b"abcdefg", b"z" * 63]
)
texts = st.lists(st.lists(pieces, max_size=12).map(b"".join), max_size=6)
keys = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(items):
    expected = [word for item in items for word in item.split()]

    tokens = Texts(items).words()

    assert tokens.counts.tolist() == [len(item.split()) for item in items]
    pairs = set(zip(expected, tokens.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokens.hashes().tolist()))


@given(st.lists(keys, unique=True), st.lists(keys))
def test_key_index_finds_only_indexed_keys(indexed_keys, extra_keys):
    lookup_keys = indexed_keys + extra_keys

    positions = KeyIndex(np.array(indexed_keys, np.int64)).find(
        np.array(lookup_keys, np.int64)
    )

    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in lookup_keys
    ]


def test_chunking_preserves_text_boundaries_and_order():
    column = pa.array([b"abc", None, b"d" * 20, b"", b"ef"])

    assert [chunk.items for chunk in iter_text_chunks(column, 5)] == [
        [b"abc", b""],
        [b"d" * 20],
        [b"", b"ef"],
    ]


def test_counts_are_exact_when_tasks_flush_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(frames, "_COUNTS_PER_TASK", 50)
    rows = [(n, prose(n, 200, vocabulary=300)) for n in range(20)]
    docs = table(spark, "documents", rows).repartition(2)

    counts = frames.count_keys(
        docs, lambda chunk: np.array_split(chunk.words().hashes(), 100)
    )

    expected = Counter(word for _, text in rows for word in text.split())
    assert sorted(count for _, count in values(counts)) == sorted(expected.values())


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(-60, 0), rng.randrange(-60, 0)) for _ in range(40)]

    actual = dict(
        values(connected_components(create_df(spark, "one long, other long", edges)))
    )

    undirected_edges = {frozenset(edge) for edge in edges}
    component_ids = reference_connected_components(
        {n for edge in edges for n in edge},
        lambda *endpoints: {*endpoints} in undirected_edges,
    )
    assert actual == {
        node: label for node, label in component_ids.items() if node != label
    }
