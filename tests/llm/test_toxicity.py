"""Tests for the toxicity classifier: gradients, held-out accuracy and per-language thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries, toxicity
from riskloom.llm.convnet import (
    ConvNet,
    TrainingConfig,
    compute_gradients,
    train_network,
    extract_word_features,
)
from riskloom.llm.toxicity import ToxicityModel, calibrate_thresholds, fit_toxicity
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import make_documents_df, make_edge_case_texts, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["grobnak", "zilthorp", "vurmish"]


def make_labelled_texts(seed, n_texts, toxic=INSULTS, harmless=("",)):
    rng = random.Random(seed)
    labels = np.array([n % 4 == 0 for n in range(n_texts)], int)
    phrases = (rng.choice(toxic if label else harmless) for label in labels)
    return [
        f"{random_text(rng, 20, 300)} {phrase} {random_text(rng, 9, 300)}"
        for phrase in phrases
    ], labels


def test_gradients_match_finite_differences():
    texts, labels = make_labelled_texts(0, 12)
    initial_net = train_network(
        pa.array(texts), labels, TrainingConfig(slot_bits=12, epochs=0, least_steps=0)
    )
    rng = np.random.default_rng(0)
    slot_keys, *weights = vars(initial_net).values()
    net = ConvNet(slot_keys, *(rng.normal(0, 0.15, param.shape) for param in weights))
    dense_grads, (row_indices, row_grads) = compute_gradients(
        net, extract_word_features(pa.array(texts)), labels
    )
    embedding_grad = np.zeros_like(net.embeddings)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss():
        scores = net.scores(pa.array(texts))
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for param, grad in zip(
        list(vars(net).values())[1:], [embedding_grad, *dense_grads]
    ):
        perturbation = rng.normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(grad * perturbation), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    phrases = {"toxic": ["pale moth"], "harmless": ["moth pale"]}
    texts, labels = make_labelled_texts(1, 2000, **phrases)
    net = train_network(pa.array(texts), labels, TrainingConfig(epochs=20))
    texts, labels = make_labelled_texts(2, 400, **phrases)
    assert np.mean((net.scores(pa.array(texts)) >= 0.5) == labels) > 0.95


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(
    spark, as_on_a_cluster
):
    texts, labels = make_labelled_texts(3, 400)
    rows = [
        (1000 + n, text, "en") for n, text in enumerate(texts)
    ] + make_edge_case_texts()
    rows.append(
        (
            5000,
            f"{random_text(random.Random(0), 150_000, 300)} {INSULTS[0].title()}!",
            "xx",
        )
    )
    label_rows = [
        *zip(range(1000, 1300), labels.tolist()),
        (1000, 0),
        (None, 1),
        (50, 0),
        (53, None),
    ]
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), "score", "label"
    )
    model = fit_toxicity(docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    actual = model.apply(docs_df).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert {row.doc_id for row in actual if row.rejected} == {
        *range(1000, 1400, 4),
        5000,
    }
    assert len({row.score for row in actual if not row.text}) == 1
    support.assert_conflicting_columns_preserved(actual)


def test_rejects_nothing_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, INSULTS[0])])
    model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.rejected for row in model.apply(docs_df).collect()] == [False]
    assert model.apply(docs_df.limit(0)).collect() == []


def test_training_sample_respects_per_class_limits(spark):
    rows = [(n, f"{n % 90:03}" + "x" * (97 if n % 2 else 7), n % 2) for n in range(300)]
    labelled_df = spark.createDataFrame(rows, "id long, text string, label int")
    sample_pdf = toxicity._sample_training_texts(
        labelled_df, class_texts=20, class_bytes=1000
    ).to_pandas()
    assert sample_pdf.text.is_unique and sample_pdf.label.value_counts().to_dict() == {
        0: 20,
        1: 10,
    }


def test_calibrates_and_applies_per_language_thresholds(spark):
    rows = 30 * [
        ("shy", 0, 0.05),
        ("shy", 1, 0.31),
        ("loud", 0, 0.69),
        ("loud", 1, 1.0),
    ]
    rows += 30 * [("plain", 0, 0.0), ("plain", 1, 0.9), (None, 1, 0.1)] + [
        ("rare", 1, 0.1)
    ]
    scored_df = spark.createDataFrame(rows, "lang string, label int, score double")
    thresholds = calibrate_thresholds(scored_df)
    assert thresholds == {"shy": 0.3, "loud": 0.7, "plain": 0.5}

    untrained_net = train_network(pa.array([], pa.string()), np.array([]))
    untrained_net.intercept[:] = 0
    docs_df = make_documents_df(
        spark, [(1, "a", lang) for lang in ("shy", "loud", "rare", None)]
    )
    actual = ToxicityModel(untrained_net, thresholds).apply(docs_df).collect()
    assert {row.lang for row in actual if not row.rejected} == {"loud"}


def test_query_on_held_out_sample_rows(spark, large_dir):
    scores_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_table(spark, large_dir, "labels").toPandas()
    )
    assert (
        2
        * (held_out_pdf.predicted & held_out_pdf.toxic).sum()
        / (held_out_pdf.predicted + held_out_pdf.toxic).sum()
        > 0.9
    )
