"""Test jobs on sample documents, using exact results where possible, else held-out metrics."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, read_texts, write_corpus
from tests.shops import bag
from tillwork.llm import jobs

PER_DOCUMENT_JOBS = [
    jobs.attention_scores,
    jobs.compression_languages,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.quality_scores,
    jobs.repeated_bytes,
    jobs.syncmer_fingerprints,
]


def fold_index(doc_id, num_folds):
    return zlib.crc32(b"%d" % doc_id) % num_folds


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicate_groups, jobs.near_duplicate_groups]
)
def test_duplicate_groups_match_reference_sql(spark, sample_shop, job):
    sql = (Path(jobs.__file__).parent / "sql" / f"{job.__name__}.sql").read_text()
    result = job(spark, sample_shop)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_shop}/documents.parquet'")
        expected = conn.sql(sql)
        assert (result.columns, bag(result)) == (
            expected.columns,
            bag(expected.fetchall()),
        )
    assert not result.where("not kept").isEmpty()


def test_repeated_bytes_match_brute_force(spark, sample_shop):
    texts = read_texts(sample_shop)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force.remove_repeated_substrings(
            texts
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert bag(jobs.repeated_bytes(spark, sample_shop)) == bag(expected)


def test_baseline_matches_brute_force_and_held_out_fold_does_not_leak(
    spark, small_shop, tmp_path
):
    texts = read_texts(small_shop)
    held_out_ids = [doc_id for doc_id in texts if fold_index(doc_id, 5) == 1]
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    scores = collect_by_id(jobs.attention_scores(spark, small_shop))
    n_train_tokens = sum(len(brute_force.split_words(text)) + 1 for text in train_texts)
    for doc_id, (n_tokens, n_known, base_score) in brute_force.unigram_scores(
        train_texts, texts
    ).items():
        assert scores[doc_id][1:6] == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(base_score),
        )

    # Deliberately scramble the held-out texts; scores on the training set must not change.
    scrambled = {
        doc_id: random.Random(0).sample(texts[doc_id], len(texts[doc_id]))
        for doc_id in held_out_ids
    }
    corrupted_texts = [
        "".join(scrambled.get(doc_id, text)) for doc_id, text in texts.items()
    ]
    rerun_scores = collect_by_id(
        jobs.attention_scores(
            spark, write_corpus(tmp_path, corrupted_texts, list(texts))
        )
    )
    for doc_id, row in scores.items():
        if not row.held_out:
            assert rerun_scores[doc_id].score == pytest.approx(row.score)
        elif row.n_tokens > 20:
            assert rerun_scores[doc_id].score < 1.2 * row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_shop):
    scores = jobs.attention_scores(spark, sample_shop).where("held_out").toPandas()
    assert scores.base_score.sum() < scores.score.sum() < 0


def test_language_id_is_accurate_on_held_out_documents(spark, sample_shop):
    predictions = jobs.compression_languages(spark, sample_shop).toPandas()
    joined_df = predictions.merge(
        pd.read_parquet(f"{sample_shop}/documents.parquet"), validate="1:1"
    )
    assert list(joined_df.held_out) == [
        fold_index(doc_id, 4) == 2 for doc_id in joined_df.doc_id
    ]
    is_correct = (joined_df.lang_pred == joined_df.lang)[joined_df.held_out]
    assert is_correct.mean() > 0.97 and is_correct[~joined_df.rejected].mean() > 0.98
    assert joined_df.rejected.mean() < 0.03 and joined_df.score.between(0, 1).all()


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_shop):
    predictions = jobs.quality_scores(spark, sample_shop).toPandas()
    assert list(predictions.held_out) == [
        fold_index(doc_id, 5) == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= 0.3)).all()
    joined_df = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_shop}/labels.parquet")
    )
    assert (joined_df.predicted == joined_df.quality).groupby(
        joined_df.quality
    ).mean().min() > 0.9


def test_packing_and_sharding_preserve_token_count(spark, sample_shop, tokenizer):
    texts = read_texts(sample_shop).values()
    total_tokens = sum(len(tokenizer.encode(text.encode())) + 1 for text in texts)
    plan = jobs.packing_plan(spark, sample_shop).toPandas()
    assert (
        plan.n_tokens.sum()
        == total_tokens
        > 0.99 * plan.groupby("sequence_id").capacity.max().sum()
    )
    assert plan.capacity.nunique() > 1
    assert (
        jobs.training_order(spark, sample_shop).toPandas().n_tokens.sum()
        == total_tokens
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_edge_case_texts_and_null_columns_return_finite_values_per_document(
    spark, tmp_path, job
):
    result = job(spark, write_corpus(tmp_path, EDGE_CASE_TEXTS)).toPandas()
    assert sorted(result.doc_id) == list(range(len(EDGE_CASE_TEXTS)))
    assert result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize("job", [jobs.attention_scores, jobs.quality_scores])
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).count() == 0
