import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_low_quality_text,
    generate_text,
)
from tillwork.llm.byte_cnn import WEIGHT_SHAPES, ByteCnn
from tillwork.llm.optimizer import zero_weights
from tillwork.llm.quality import fit_quality_model, filter_by_quality, score_quality


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    positives = [generate_text(n, 20 + n) for n in range(150)]
    negatives = [
        f"{generate_text(n, 2 * n)} {generate_low_quality_text(n)}" for n in range(50)
    ]
    labels = [(doc_id, int(doc_id < 150)) for doc_id in range(200)]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    return fit_quality_model(
        make_documents_df(spark, positives + negatives),
        make_labels_df(spark, labels + edge_case_labels),
        steps=120,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(zero_weights(WEIGHT_SHAPES))) / 5
    texts = [
        generate_text(1, 70).encode(),
        generate_low_quality_text(2).encode(),
        b"short",
    ]
    labels = np.array([1, 0, 1])

    def loss(weights):
        probs = ByteCnn(weights).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradient = ByteCnn(weights).gradient(texts, labels)
    for step in 1e-7 * rng.normal(size=(20, len(weights))):
        central_diff = (loss(weights + step) - loss(weights - step)) / 2
        assert gradient @ step == pytest.approx(central_diff, rel=1e-3)


def test_classifies_held_out_texts(spark, model):
    texts = [
        *(generate_text(-n, 10 * n) for n in range(1, 21)),
        *(generate_low_quality_text(-n) for n in range(1, 21)),
    ]
    rows_by_id = collect_by_id(score_quality(make_documents_df(spark, texts), model))
    assert [rows_by_id[doc_id].score > 0.5 for doc_id in range(40)] == [True] * 20 + [
        False
    ] * 20


def test_long_text_is_scored_without_truncation(model):
    long_text = generate_text(5, 200_000).encode()
    clean_score, noisy_score = model.probabilities(
        [long_text, long_text + generate_low_quality_text(1).encode()]
    )
    assert noisy_score < clean_score
    assert model.probabilities([b"other", long_text])[1] == pytest.approx(clean_score)


def test_scores_edge_case_and_duplicate_rows(spark, model):
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    rows = score_quality(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "x", "x"], ids), model
    ).collect()
    scores = dict(rows)
    assert len(rows) == len(ids) and all(0 <= row.score <= 1 for row in rows)
    assert (scores[0], scores[3]) == pytest.approx((scores[1], scores[None]))
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = make_documents_df(
        spark, [generate_text(-1, 80), generate_low_quality_text(-1)]
    )
    assert (
        filter_by_quality(docs, model, 0.3).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_score_defaults_to_half_without_usable_labels(spark):
    docs = make_documents_df(spark, ["some text"])
    for labels, max_bytes in (([(0, None), (5, 1)], 100), ([(0, 1)], 3)):
        model = fit_quality_model(
            docs, make_labels_df(spark, labels), max_bytes=max_bytes
        )
        assert score_quality(docs, model).first().score == 0.5
