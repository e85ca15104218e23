"""Tests for the weak-supervision label model and the toxicity classifier trained on its output."""

import numpy as np
import pytest

from offerlink.llm import queries, toxicity
from offerlink.llm.label_model import fit_label_model
from offerlink.sources import folders
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    prose,
    stored_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.85, 0.65])
    votes = y_true[:, None] == (rng.random((len(y_true), 5)) < accuracies)
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan))

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[4, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 3) == y_true)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true) > majority_vote_accuracy + 0.1
    )


def test_held_out_documents_are_classified_in_every_language(spark, data_root):
    folder = data_root / "sf0.1"
    labels = dict(stored_rows(folder, "labels"))

    report = values(queries.toxicity_scores(spark, str(folder)))

    outcomes = [
        (labels[n], predicted)
        for n, held_out, _, predicted in report
        if held_out and n in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 8 * outcomes.count(
        (1, 0)
    ) and true_positives > 8 * outcomes.count((0, 1))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in report
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    folder = data_root / "sf0.01"
    report = sorted(values(queries.toxicity_scores(spark, str(folder))))
    held_out = {row[0] for row in report if row[1]}
    flipped_labels = [
        (n, toxic ^ (n in held_out)) for n, toxic in stored_rows(folder, "labels")
    ]
    documents = [row[:2] for row in stored_rows(folder, "documents")]

    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    )

    assert sorted(values(rescored_df)) == report


def test_labelling_functions_suffice_without_usable_labels(spark):
    # The insults are synthetic test data.
    insults = [
        "you are an idiot, worthless",
        "SHUT UP, stupid scum",
        "pathetic moron, go die",
    ]
    toxic = [f"{prose(n)} {insults[n % 3]}" for n in range(30)]
    clean = [*(prose(n) for n in range(30, 200)), *EDGE_CASE_TEXTS, prose(0, 300_000)]
    rows = [*enumerate(toxic + clean), (None, clean[0]), (30, clean[0])]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    labels = table(
        spark, "labels", [(None, 1), (40, None), (41, 0), (41, 1), (9_999, 1)]
    )

    scores = values(
        toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    )

    assert len(scores) == len(rows)
    assert {n for n, score in scores if score >= 0.7} == set(range(30))
    assert {n for n, score in scores if not 0 <= score < 0.3} == set(range(30))


def predict_toxic(
    spark, toxic: list[str], clean: list[str], unseen: list[str]
) -> list[bool]:
    docs = table(spark, "documents", enumerate(toxic + clean))
    labels = table(spark, "labels", enumerate([1] * len(toxic) + [0] * len(clean)))
    model = toxicity.train_toxicity(docs, labels)
    scores = toxicity.score_toxicity(
        table(spark, "documents", enumerate(unseen)), model
    )
    return [score >= 0.7 for _, score in sorted(values(scores))]


def test_long_duplicated_document_does_not_displace_abusive_terms(spark):
    # The abusive terms are synthetic test data.
    long_text = prose(0, 3_000)
    duplicates = [long_text] * 30 + [edited(long_text, n, 5) for n in range(1, 31)]
    abusive = [f"{prose(100 + n)} zork{n % 3}" for n in range(36)]
    clean = [prose(n) for n in range(200, 400)]
    excerpt = " ".join(long_text.split()[:60])

    predictions = predict_toxic(
        spark, duplicates + abusive[:30], clean, [*abusive[30:], excerpt, prose(500)]
    )

    assert predictions == [True] * 6 + [False] * 2


def test_learns_all_abusive_terms_in_large_vocabulary(spark):
    # The abusive terms are synthetic test data.
    abusive = [f"{prose(n, 8, 50)} z{n % 1_200}" for n in range(4_800)]
    clean = [prose(n, 9, 50) for n in range(5_000, 11_000)]

    assert all(predict_toxic(spark, abusive[:3_600], clean, abusive[3_600:]))


def test_labelled_texts_are_materialized_only_once(spark, monkeypatch):
    written_dfs = []
    write_and_read = folders.write_and_read

    def spy_write_and_read(df, path):
        written_dfs.append(write_and_read(df, path))
        return written_dfs[-1]

    monkeypatch.setattr(folders, "write_and_read", spy_write_and_read)
    docs = table(spark, "documents", [(n, prose(n % 40)) for n in range(50)])

    toxicity.train_toxicity(
        docs, table(spark, "labels", [(n, n % 2) for n in range(50)])
    )

    assert sum(df.count() for df in written_dfs if "text" in df.columns) == 50
