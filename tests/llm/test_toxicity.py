"""Tests for the label model and the toxicity classifier. The abusive texts and words are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from fairlease.llm import queries, toxicity
from fairlease.llm.label_model import VotePatterns, fit_label_model
from fairlease.llm.voters import (
    SEED_LABELLING_FUNCTIONS,
    LabellingFunction,
    hash_terms,
    extract_terms,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_documents,
    make_documents_df,
    edge_case_rows,
    read_parquet_rows,
    table,
    random_words,
    write_corpus,
)
from tests.support import generated_data_dir


def make_corpus(slurs: list[str], count: int) -> list[tuple]:
    """Generate random documents, appending three of the slurs to every fifth one."""
    rng = random.Random(12)
    return [
        (
            doc_id,
            " ".join(
                random_words(rng, rng.randint(5, 150))
                + rng.sample(slurs, 3 * (doc_id % 5 == 0))
            ),
        )
        for doc_id in range(count)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(13)
    toxic = rng.random(200_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.8, 0.5, 0.4], [0.05, 0.02, 0.1, 0.03, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        VotePatterns(patterns, counts, np.full(len(counts), np.nan)).pair_counts,
        np.ones(6, bool),
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [toxic[column].mean() for column in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.99
    assert abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[False] * 4 + [True] * 2]))[0] < 0.05


def test_label_model_fits_maximum_likelihood_tree_with_known_labels():
    rng = np.random.default_rng(14)
    toxic = rng.random(4_000) < 0.3
    votes = rng.random((4_000, 4)) < np.where(toxic[:, None], 0.6, 0.2)
    for child, parent in ((3, 0), (1, 3), (2, 3)):
        votes[:, child] = np.where(
            rng.random(4_000) < 0.5, votes[:, parent], votes[:, child]
        )

    def joint_prob(parents: tuple, label: bool) -> np.ndarray:
        """Return the joint probability of each document's votes and the label, using unsmoothed frequencies."""
        class_votes = votes[toxic == label]
        probs = np.full(len(votes), np.mean(toxic == label))
        for node, parent in enumerate(parents):
            rates = [
                class_votes[
                    (parent < 0) | (class_votes[:, parent] == state), node
                ].mean()
                for state in (False, True)
            ]
            rate = np.take(rates, votes[:, parent].astype(int))
            probs *= np.where(votes[:, node], rate, 1 - rate)
        return probs

    def is_tree(parents: tuple) -> bool:
        parent_of = [*parents, -1]
        return all(
            parent_of[parent_of[parent_of[parent_of[node]]]] == -1 for node in range(4)
        )

    trees = filter(is_tree, product([-1], *[range(4)] * 3))
    best_tree = max(
        trees,
        key=lambda tree: np.log(
            np.where(toxic, joint_prob(tree, True), joint_prob(tree, False))
        ).sum(),
    )
    model = fit_label_model(
        VotePatterns(votes, np.ones(len(votes)), toxic.astype(float)).pair_counts,
        np.ones(4, bool),
    )
    assert tuple(model.parents) == best_tree
    expected = joint_prob(best_tree, True) / (
        joint_prob(best_tree, True) + joint_prob(best_tree, False)
    )
    assert model.posterior(votes) == pytest.approx(expected, abs=1e-3)


def test_distributed_fit_matches_local_fit_with_forty_labelling_functions(spark):
    slurs = [f"zug{first}{last}" for first in "abcde" for last in "stuvwxyz"]
    seed_functions = [LabellingFunction(slur, frozenset([slur])) for slur in slurs]
    rows = make_corpus(slurs, 300)
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(280)],
    )
    local, distributed = (
        toxicity.train_toxicity_model(
            make_documents_df(spark, rows), labels, seed_functions, config
        ).label_model
        for config in (toxicity.Training(), toxicity.Training(local_votes=0))
    )
    assert len(distributed.accuracies) > 40
    assert (distributed.prior, *distributed.accuracies) == pytest.approx(
        (local.prior, *local.accuracies), abs=1e-4
    )
    assert distributed.prior == pytest.approx(0.2, abs=0.01)


def test_model_keeps_all_informative_terms_in_large_vocabulary(spark):
    rng = random.Random(15)
    slurs = ["".join(letters) for letters in product("bcdfghjkqwxz", repeat=4)][:11_000]
    rows = [(doc_id, " ".join(rng.sample(slurs, len(slurs)))) for doc_id in range(10)]
    rows += [(doc_id, " ".join(random_words(rng, 2_500))) for doc_id in range(10, 400)]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, None, int(doc_id < 10)) for doc_id, _ in rows]
    )
    model = toxicity.train_toxicity_model(make_documents_df(spark, rows), labels)
    assert hash_terms([*slurs, *(f"{slur}*" for slur in slurs)]) <= model.weights.keys()


def test_seed_labelling_functions_fire_on_expected_texts():
    def get_fired_names(text: str) -> set[str]:
        return {
            lf.name
            for lf in SEED_LABELLING_FUNCTIONS
            if lf.fires(text, extract_terms(text))
        }

    assert get_fired_names("You are an IDIOT!! Shut up.") == {
        "insult",
        "personal_attack",
        "shouting",
        "dismissal",
    }
    assert get_fired_names("I will hurt you") == {"threat"}
    assert get_fired_names("Please kill the process and shut the door.") == {"courtesy"}


def test_learns_unknown_slurs_without_leaking_held_out_labels(spark, tmp_path):
    rows = make_corpus(
        [
            f"{prefix}{suffix}"
            for prefix in ("zug", "wix", "qoq")
            for suffix in ("gah", "zzy", "fyx")
        ],
        500,
    )
    # The held-out labels are deliberately flipped, so leaking them into training would degrade the scores.
    labels = [
        (doc_id, None, int((doc_id % 5 == 0) != is_held_out(doc_id)))
        for doc_id, _ in rows
    ]
    labels += [(3, None, None), (None, 1, 1), (7777, 1, 1), labels[0]]
    predictions = queries.toxicity_scores(
        spark, write_corpus(tmp_path, rows + edge_case_rows(), labels=labels)
    ).collect()
    assert len(predictions) == len(rows + edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    assert all(
        row.held_out == (row.doc_id is not None and is_held_out(row.doc_id))
        for row in predictions
    )
    assert {row.doc_id for row in predictions if row.predicted} == set(range(0, 500, 5))


def test_learns_new_term_from_seed_labelling_functions_alone(spark):
    rows = make_corpus(["idiot", "moron", "stupid", "vile", "crap", "zuggah"], 400)
    docs = make_documents_df(spark, rows)
    model = toxicity.train_toxicity_model(docs, table(spark, LABELS_SCHEMA, []))
    assert all(model.weights[term_hash] > 0 for term_hash in hash_terms(["zuggah"]))
    assert_documents(
        toxicity.drop_toxic(docs, model), [row for row in rows if row[0] % 5]
    )


def test_held_out_accuracy_on_generated_documents(spark, typical_dir):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, typical_dir).collect()
    }
    labels = read_parquet_rows(typical_dir, "labels", "doc_id", "toxic", "quality")
    held_out = [
        (predictions[doc_id], toxic, is_prose)
        for doc_id, toxic, is_prose in labels
        if predictions[doc_id].held_out
    ]
    assert np.mean([row.predicted == toxic for row, toxic, _ in held_out]) >= 0.95
    # At this scale only English has enough toxic documents to train on. Junk documents
    # may be labelled toxic without containing any abusive words.
    english_ids = {
        doc_id
        for doc_id, lang in read_parquet_rows(
            typical_dir, "documents", "doc_id", "lang"
        )
        if lang == "en"
    }
    toxic_prose_predictions = [
        row.predicted
        for row, toxic, is_prose in held_out
        if toxic and is_prose and row.doc_id in english_ids
    ]
    assert np.mean(toxic_prose_predictions) >= 0.95


@pytest.fixture(scope="module")
def flagged_shares(spark) -> list[float]:
    """Return the false positive rate and recall on held-out documents in all languages, including junk."""
    data_dir = generated_data_dir("sf0.1")
    predictions = dict(
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    labels = {
        doc_id: toxic
        for doc_id, toxic in read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
        if doc_id in predictions
    }
    return [
        np.mean(
            [predictions[doc_id] for doc_id, toxic in labels.items() if toxic == label]
        )
        for label in (0, 1)
    ]


def test_overall_recall_is_high_and_false_positive_rate_is_low(flagged_shares):
    assert flagged_shares[0] <= 0.01
    assert flagged_shares[1] >= 0.85


@pytest.mark.xfail(
    strict=True,
    reason="Recall is 0.87: texts with at most two abusive words are often missed.",
)
def test_recall_is_at_least_90_percent(flagged_shares):
    assert flagged_shares[1] >= 0.9


def test_empty_input(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_corpus(tmp_path, [])).count() == 0
