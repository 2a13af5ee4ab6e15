"""Tests for toxicity scoring. All insults and group names are made-up placeholders."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from trendloom.llm import factorization, queries
from trendloom.llm.toxicity import (
    load_model,
    save_model,
    score_toxicity,
    train_toxicity,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])


def predict_scores(docs_df, model):
    scores = score_toxicity(docs_df, model).select("doc_id", "score").toArrow()
    return scores.sort_by("doc_id")["score"].to_numpy()


def test_learns_pairwise_interactions_that_linear_model_cannot(spark, tmp_path):
    rng = random.Random(12)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    toxic = np.array([insult == group for insult, group in pairs])
    texts = [
        f"{['grub', 'snark'][insult]} {corpus.random_text(rng, 25)} {['elves', 'dwarves'][group]}"
        for insult, group in pairs
    ]
    docs_df = corpus.create_df(spark, enumerate(texts))
    labels_df = corpus.create_df(
        spark, enumerate(toxic[:1000].astype(int).tolist()), LABEL_SCHEMA
    )

    def held_out_accuracy(model):
        return ((predict_scores(docs_df, model) >= 0.5) == toxic)[1000:].mean()

    trained_model = train_toxicity(docs_df, labels_df)
    assert held_out_accuracy(trained_model) > 0.97
    assert held_out_accuracy(train_toxicity(docs_df, labels_df, rank=0)) < 0.6

    save_model(spark, trained_model, f"{tmp_path}/model.json")
    loaded_model = load_model(spark, f"{tmp_path}/model.json")
    assert list(predict_scores(docs_df, loaded_model)) == list(
        predict_scores(docs_df, trained_model)
    )


def test_learns_latent_factors_for_hundreds_of_interacting_terms():
    rng = np.random.default_rng(14)

    def generate_examples(count):
        """Generate rows with one of two insults and one of two groups, from one of 150 term sets."""
        base_index, (insult, group) = 4 * rng.integers(0, 150, count), rng.integers(
            0, 2, (2, count)
        )
        terms = np.concatenate([base_index + insult, base_index + 2 + group])
        order = np.argsort(terms, kind="stable")
        features = factorization.SparseRows(
            count, order % count, terms[order], np.ones(2 * count)
        )
        return features, (insult == group).astype(float)

    model = factorization.fit(
        *generate_examples(20_000), rank=8, penalty=1.5, sweeps=40, seed=0
    )
    held_out, toxic = generate_examples(5000)
    assert ((model.probabilities(held_out) >= 0.5) == toxic).mean() > 0.97
    assert model.factors.any(axis=1).sum() > 500


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir(0.1), "labels")
    held_out_df = queries.toxicity_scores(spark, sample_dir(0.1)).filter("held_out")
    labeled_df = held_out_df.join(labels_df, "doc_id")
    predicted, toxic = np.array(
        corpus.collect_sorted_rows(labeled_df, "predicted", "toxic")
    ).T
    assert toxic[predicted == 1].mean() > 0.95
    # Six of the 120 toxic documents are junk text with no insult left. All others must be detected.
    assert (toxic.sum(), predicted[toxic == 1].sum()) == (120, 114)


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(13)
    docs = [
        (n, corpus.random_text(rng, 30) + " grub" * (n % 8 == 0)) for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (999, 1), (600, 0), (607, 0)]
    long_text = corpus.random_text(rng, 30_000)
    docs += [
        (500, long_text),
        (501, long_text + " GRUB!"),
        *corpus.make_edge_case_documents(600),
    ]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), "score", "label", "toxic"
    )
    scored_df = score_toxicity(
        input_df,
        train_toxicity(input_df, corpus.create_df(spark, labels, LABEL_SCHEMA)),
    )
    expected = [(doc_id, int("grub" in (text or "").lower())) for doc_id, text in docs]
    assert corpus.collect_sorted_rows(
        scored_df, "doc_id", "predicted"
    ) == corpus.sort_rows(expected)
    corpus.assert_passthrough_columns_unchanged(scored_df)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes, original_fit = [], factorization.fit

    def fit_spy(features, labels, **options):
        sample_sizes.append(features.count)
        return original_fit(features, labels, **options)

    monkeypatch.setattr(factorization, "fit", fit_spy)
    docs_df = corpus.create_df(
        spark, [(n, "ten bytes.") for n in range(50)] + [(50, "x" * 999)]
    )
    labels_df = corpus.create_df(spark, [(n, n % 2) for n in range(51)], LABEL_SCHEMA)
    train_toxicity(docs_df, labels_df, max_examples=7)
    train_toxicity(docs_df, labels_df, max_example_bytes=205)
    assert sample_sizes == [7, 20]


def test_empty_tables(spark):
    model = train_toxicity(
        corpus.create_df(spark, []), corpus.create_df(spark, [], LABEL_SCHEMA)
    )
    assert len(predict_scores(corpus.create_df(spark, []), model)) == 0
    docs_df = corpus.create_df(spark, [(1, None), (2, "text")])
    assert list(predict_scores(docs_df, model)) == pytest.approx([0.1, 0.1])
