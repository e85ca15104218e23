"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from offerlink.llm import line_dedup
from offerlink.llm.components import unsettled
from offerlink.llm.frames import document_key
from offerlink.llm.line_dedup import FuzzyLineConfig
from offerlink.sources import folders
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    prose,
    reference_connected_components,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, get_physical_plan, values


def normalised(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def reference_removals(rows) -> dict[int, list[int]]:
    lines_by_key = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(map(normalised, (text or "").split("\n")))
        if line
    }

    def is_similar(*pair) -> bool:
        left, right = (lines_by_key[key] for key in pair)
        return 5 * edit_distance(left, right) <= max(len(left), len(right))

    removed = sorted(
        key
        for key, root in reference_connected_components(
            lines_by_key, is_similar
        ).items()
        if key != root
    )
    return {
        doc_id: [line_no for line_doc_id, line_no in removed if line_doc_id == doc_id]
        for doc_id, _ in rows
    }


def test_removals_match_reference_for_large_group_near_threshold(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(line_dedup, "_MEMBERS_PER_PIECE", 10)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_STRETCH", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    base = words(0, 30)
    rotations = [" ".join(base[n:] + base[:n]) for n in (0, 2, 4, 12, 14, 21)]
    lines = [edited(rotations[n % 6], n, n % 4) for n in range(180)] + [
        prose(n) for n in range(1, 21)
    ]
    rows = list(
        enumerate(
            [
                *("\n".join(lines[n::50]) for n in range(50)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    expected = reference_removals(rows)
    assert dict(values(result, "doc_id", "removed_lines")) == expected
    assert sum(map(len, expected.values())) > len(lines) - len(set(lines)) + 30


def test_removes_only_duplicate_lines(spark):
    long_line = prose(1, 30_000)
    rows = [
        (None, "sign in\nonly here"),
        (2, "SIGN  IN!\r\n\n---\nnew line\n---\nNew, line."),
        (1, "Sign in"),
        (1, "Sign in"),
        (3, "in sign\nsign in"),
        (4, long_line),
        (5, f"kept\n{edited(long_line, 2, 3)}"),
        (6, None),
        (7, ""),
    ]

    result = line_dedup.dedup_lines(
        with_conflicting_columns(table(spark, "documents", rows))
    )

    assert Counter((*row[:3], *row[3]) for row in values(result)) == {
        (None, "only here", 2, 0): 1,
        (2, "\n---\nnew line\n---", 6, 0, 5): 1,
        (1, "Sign in", 1): 2,
        (3, "in sign", 2, 1): 1,
        (4, long_line, 1): 1,
        (5, "kept", 2, 1): 1,
        (6, None, 0): 1,
        (7, "", 1): 1,
    }


def test_removes_lines_at_edit_distance_threshold_but_not_above(spark):
    rng, rows = random.Random(0), []
    for num_words, edit_type, extra_edits in product(
        [*range(4, 32), 60, 203], range(3), range(2)
    ):
        line = words(len(rows), num_words)
        replacements = [[word] for word in line]
        for pos in rng.sample(range(num_words), num_words // 5 + extra_edits):
            replacements[pos] = (
                [f"new{pos}"] if edit_type == 0 or (edit_type == 1 and pos % 2) else []
            )
        pair = rng.sample([line, [word for part in replacements for word in part]], 2)
        rows.append((len(rows), "\n".join(map(" ".join, pair))))

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    expected = {row[0]: reference_removals([row])[row[0]] for row in rows}
    assert dict(values(result, "doc_id", "removed_lines")) == expected
    assert sum(map(len, expected.values())) == len(rows) // 2


@pytest.mark.parametrize("tenths", [5, 8])
def test_similar_lines_share_a_bucket_without_python_udfs(spark, tenths):
    lines = [line for length in range(1, 8) for line in product("ab", repeat=length)]
    lines += [words(n, 3 + n % 9, 4) for n in range(150)]
    rows = [(1, "\n".join(map(" ".join, lines)))]
    encoded = line_dedup.encode_lines(
        table(spark, "documents", rows).select(document_key(), "text")
    )

    members = line_dedup.assign_line_buckets(
        encoded.selectExpr("line_no AS node", "codes"), FuzzyLineConfig(tenths / 10)
    )

    buckets = defaultdict(set)
    for line_no, bucket in values(members):
        buckets[line_no].add(bucket)
    for (i, left), (j, right) in combinations(enumerate(lines), 2):
        if not buckets[i] & buckets[j] and tuple(left) != tuple(right):
            assert 10 * edit_distance(left, right) > (10 - tenths) * max(
                len(left), len(right)
            )
    assert not regex.search("Python|Pandas|MapInArrow", get_physical_plan(members))


def test_multi_pass_search_finds_edges_in_hot_and_regular_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_WORDS_PER_PASS", 1_500)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_EXTRA_BUCKET", 8)
    monkeypatch.setattr(line_dedup, "_CROWD_STRIDE", 2)
    monkeypatch.setattr(line_dedup, "_MEMBERS_PER_PIECE", 10)
    base = words(0, 30)
    rotations = [" ".join(base[n:] + base[:n]) for n in (0, 2, 4, 12)]
    lines = [edited(rotations[n % 4], n, n % 5) for n in range(60)]
    lines += [edited(prose(1 + n // 3, 30), n, n % 7) for n in range(60)]
    rows = list(enumerate("\n".join(lines[n::25]) for n in range(25)))

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    assert dict(values(result, "doc_id", "removed_lines")) == reference_removals(rows)


def test_scratch_usage_is_small_for_dissimilar_lines(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        folders,
        "scratch_path",
        lambda _, label: str(tmp_path / folders.generate_unique_name(label)),
    )
    rows = [(n, prose(n, 60 if n % 10 else 600)) for n in range(2_000)]

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    assert sorted(values(result, "doc_id", "text")) == rows
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(len(text) for _, text in rows) / 10


def test_repeated_passage_of_rare_words_does_not_skew_buckets(spark):
    rng = random.Random(0)
    passage = [f"rare{n}" for n in range(20)]
    lines = [
        [f"own{rng.randrange(40)}" for _ in range(80)] + passage for _ in range(1_000)
    ]
    docs = table(spark, "documents", list(enumerate(map(" ".join, lines))))
    encoded = line_dedup.encode_lines(docs.select(document_key(), "text"))

    bucket_sizes = Counter(
        values(
            line_dedup.assign_line_buckets(encoded.select("node", "codes")), "bucket"
        )
    )

    assert max(bucket_sizes.values()) < len(lines) / 5


def test_candidate_pair_is_emitted_once_across_shared_buckets(spark, monkeypatch):
    rows = [
        (node, bucket, node)
        for node in range(12)
        for bucket in range(20)
        if bucket != node
    ]
    members = unsettled(
        create_df(spark, "node long, bucket long, component long", rows)
    )
    schema = "node long, words int, edits int, bits0 long, bits1 long, bits2 long, bits3 long"
    sketches = create_df(
        spark, schema, [(node, 50, 10, 1, 1, 1, 1) for node in range(12)]
    )
    monkeypatch.setattr(type(members), "distinct", lambda df: df)

    pairs = line_dedup._find_cross_component_pairs(members, sketches)

    assert sorted(values(pairs)) == list(combinations(range(12), 2))


def test_lines_dominated_by_shared_passage_match_reference(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PAIR_STRIDE", 2)
    monkeypatch.setattr(line_dedup, "_CROWD_STRIDE", 2)
    passage = [f"rare{n}" for n in range(20)]
    rows = [(n, " ".join(words(n, 3 + n % 6, 30) + passage)) for n in range(120)]

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    expected = reference_removals(rows)
    assert dict(values(result, "doc_id", "removed_lines")) == expected
    assert 50 < sum(map(len, expected.values())) < 110


def test_frequency_tables_are_not_inlined_in_plans_or_collected(spark, monkeypatch):
    rows = [(n, edited(prose(n // 2, 30), n, 2)) for n in range(200)]
    docs = table(spark, "documents", rows)
    plan_sizes = []
    collected_sizes = []
    original_write = folders.write_and_read
    original_collect = type(docs).collect

    def spy_write(df, path):
        plan_sizes.append(len(get_physical_plan(df)))
        return original_write(df, path)

    def spy_collect(df):
        plan_sizes.append(len(get_physical_plan(df)))
        collected_rows = original_collect(df)
        collected_sizes.append(len(repr(collected_rows)))
        return collected_rows

    monkeypatch.setattr(folders, "write_and_read", spy_write)
    monkeypatch.setattr(type(docs), "collect", spy_collect)

    result = line_dedup.dedup_lines(docs)

    assert dict(values(result, "doc_id", "removed_lines")) == {
        n: [0] * (n % 2) for n, _ in rows
    }
    assert max(plan_sizes) < 100_000
    assert sum(collected_sizes) < 1_000


def test_frequency_tables_are_not_copied_into_each_row(spark):
    lines = create_df(
        spark, "node long, codes array<int>", [(n, [*range(n, 20)]) for n in range(9)]
    )

    plan = get_physical_plan(
        line_dedup._compute_signatures(
            folders.materialize(lines, "lines"), FuzzyLineConfig()
        )
    )

    assert "Subquery" in plan
    assert not regex.search(r" AS \w*(levels|raises)#", plan)


def test_dissimilar_lines_with_shared_passage_avoid_quadratic_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_CROWD_STRIDE", 2)
    passage = [f"rare{n}" for n in range(60)]
    rows = [
        (n, " ".join([*words(n // 2, 6) * 4, f"own{n}", *passage])) for n in range(200)
    ]
    original_verify = line_dedup._verified
    candidate_counts = []

    def spy_verify(pairs, lines):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, lines)

    monkeypatch.setattr(line_dedup, "_verified", spy_verify)

    result = line_dedup.dedup_lines(table(spark, "documents", rows))

    assert dict(values(result, "doc_id", "removed_lines")) == {
        n: [0] * (n % 2) for n, _ in rows
    }
    assert sum(candidate_counts) < 10 * len(rows)


@pytest.mark.parametrize("tenths", [5, 8])
def test_wide_sketches_have_no_false_negatives(spark, tenths):
    lines = [line for length in range(1, 8) for line in product((0, 1), repeat=length)]
    lines += [tuple(range(start, end)) for start in range(8) for end in range(12, 24)]
    encoded = create_df(spark, "node long, codes array<int>", list(enumerate(lines)))
    members = unsettled(encoded.selectExpr("node", "0L AS bucket", "node AS component"))
    sketches = line_dedup._compute_wide_sketches(
        line_dedup._with_sizes(encoded, FuzzyLineConfig(tenths / 10))
    )

    pairs = set(values(line_dedup._find_cross_component_pairs(members, sketches)))

    for (i, left), (j, right) in combinations(enumerate(lines), 2):
        if (i, j) not in pairs:
            assert 10 * edit_distance(left, right) > (10 - tenths) * max(
                len(left), len(right)
            )


def test_long_lines_with_few_distinct_words_skip_edit_distance(spark, monkeypatch):
    rows = [(0, [1, 2, 3] * 200), (1, [1, 2, 4] * 200), (2, [1, 2, 3] * 150)]
    lines = line_dedup._with_sizes(
        create_df(spark, "node long, codes array<int>", rows), FuzzyLineConfig()
    )
    pairs = create_df(spark, "low long, high long", list(combinations(range(3), 2)))
    monkeypatch.setattr(F, "levenshtein", lambda left, _: raise_error(left).cast("int"))

    assert values(line_dedup._verified(pairs, lines)) == []


@pytest.mark.parametrize("tenths", [5, 8])
def test_sketch_filter_and_verification_return_exactly_the_similar_pairs(spark, tenths):
    bound = line_dedup._WORD_CODES // line_dedup._SKETCH_PARTS
    rng = random.Random(0)
    codes = [0, bound - 1, bound, 3 * bound, line_dedup._WORD_CODES - 1]
    lines = [
        rng.choices(rng.sample(codes, 3), [8, 2, 1], k=1 + n % 30) for n in range(120)
    ]
    encoded = create_df(spark, "node long, codes array<int>", list(enumerate(lines)))
    encoded = line_dedup._with_sizes(encoded, FuzzyLineConfig(tenths / 10))
    pairs = create_df(
        spark, "low long, high long", list(combinations(range(len(lines)), 2))
    )

    candidates = line_dedup._filter_pairs(
        pairs, line_dedup._with_sketch(encoded), line_dedup._passes_coarse_filter()
    )

    assert sorted(values(line_dedup._verified(candidates, encoded))) == [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if 10 * edit_distance(left, right) <= (10 - tenths) * max(len(left), len(right))
    ]


def test_first_occurrence_lookup_only_includes_exact_or_near_duplicates(
    spark, monkeypatch
):
    rows = list(
        enumerate([*map(prose, range(100)), prose(1), edited(prose(2), 500, 3)])
    )
    original_look_up = line_dedup.look_up_id
    line_counts = []

    def spy_look_up(lines, lookup_df, key, *how):
        if key == "component":
            line_counts.append(lines.count())
        return original_look_up(lines, lookup_df, key, *how)

    monkeypatch.setattr(line_dedup, "look_up_id", spy_look_up)
    docs = table(spark, "documents", rows)
    original_conf = spark.conf.getAll

    result = line_dedup.dedup_lines(docs)

    assert dict(values(result, "doc_id", "removed_lines")) == {
        n: [0] * (n > 99) for n, _ in rows
    }
    assert line_counts == [4]
    assert spark.conf.getAll == original_conf


def test_lines_are_tokenized_on_runs_of_non_word_characters(spark):
    # Synthetic input: every four-character sequence of edge-case characters, plus very long runs.
    lines = ["".join(chars) for chars in product("a7 ,Σİ\u0301\u00a0😀𐐀", repeat=4)]
    lines += ["é" * 50_000, "aé " * 20_000, "x" + "!" * 200_000, " " * 50_000 + "x"]
    docs = table(spark, "documents", [(1, "\n".join(lines))]).select(
        document_key(), "text"
    )

    encoded = values(line_dedup.encode_lines(docs), "line_no", "node", "codes")

    expected = {
        line_no: line for line_no, line in enumerate(map(normalised, lines)) if line
    }
    assert {n: len(codes) for n, _, codes in encoded} == {
        n: len(w) for n, w in expected.items()
    }
    node_line_pairs = {(node, expected[line_no]) for line_no, node, _ in encoded}
    assert (
        len(node_line_pairs)
        == len(dict(node_line_pairs))
        == len(set(expected.values()))
    )
