import random
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_low_quality_text,
    generate_text,
)
from tillwork.llm import jobs, words
from tillwork.llm.attention import Architecture, AttentionNetwork
from tillwork.llm.language_model import fit_language_model, score_texts, spell_texts
from tillwork.llm.optimizer import zero_weights
from tillwork.llm.subword_classes import CLASS_CONTEXTS, cluster_subwords
from tillwork.llm.tokenizer import ByteBpe
from tillwork.llm.words import count_words, unigram_scores

TINY = Architecture(inputs=9, width=4, classes=5, window=6, stride=4)

PAIRS = {"cat": "milk", "dog": "bone", "bird": "seed", "horse": "grass"}


def sentences(seed, matched=True):
    """Generate sentences whose last word is predictable only from the word four positions back."""
    rng = random.Random(str(seed))
    animals = rng.choices(list(PAIRS), k=30)
    foods = [PAIRS[animal] for animal in animals]
    if not matched:
        rng.shuffle(foods)
    return " ".join(
        f"the {animal} wants to have {food}" for animal, food in zip(animals, foods)
    )


def make_random_network():
    rng = np.random.default_rng(0)
    return (
        AttentionNetwork(TINY, rng.normal(size=len(zero_weights(TINY.shapes))) / 2),
        rng,
    )


@pytest.fixture(scope="module")
def model(spark, tokenizer):
    docs = make_documents_df(
        spark,
        [*map(sentences, range(600)), *(generate_text(n, 100) for n in range(100))],
    )
    return fit_language_model(docs, count_words(docs), tokenizer)


def test_gradient_matches_finite_differences():
    network, rng = make_random_network()
    inputs = rng.integers(9, size=(3, 6))
    classes = rng.integers(5, size=(3, 6))
    loss_mask = rng.random((3, 6)) < 0.8

    def compute_loss(weights):
        log_probs = AttentionNetwork(TINY, weights).log_probabilities(inputs, classes)
        return -(log_probs * loss_mask).mean()

    weights = network.weights
    steps = 1e-5 * np.eye(len(network.weights))
    numerical_grad = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-5
        for step in steps
    ]
    assert network.gradient(inputs, classes, loss_mask) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_attention_is_causal_and_probabilities_sum_to_one():
    network, _ = make_random_network()
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 0, 5, 6]])
    log_probs = np.array(
        [network.log_probabilities(inputs, np.full((2, 6), c)) for c in range(5)]
    )
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)
    assert (
        np.isclose(log_probs[:, 0], log_probs[:, 1]).all(axis=0).tolist()
        == [True] * 3 + [False] * 3
    )


@pytest.mark.parametrize("context", range(TINY.window))
def test_suffix_scores_match_full_window_scores(context):
    network, rng = make_random_network()
    inputs = rng.integers(9, size=(600, 6))
    classes = rng.integers(5, size=(600, 6))
    full_scores = np.vstack(
        [network.log_probabilities(inputs[[n]], classes[[n]]) for n in range(600)]
    )
    suffix_scores = network.log_probabilities(inputs, classes[:, context:])
    assert suffix_scores == pytest.approx(full_scores[:, context:], rel=1e-12)


def test_within_class_probabilities_sum_to_one_after_any_subword(model, tokenizer):
    vocab_ids = np.arange(tokenizer.end_id + 1)
    for prev_id in [
        tokenizer.end_id,
        *tokenizer.encode(f" {generate_text(1, 8)} zebra".encode()),
    ]:
        token_ids = np.column_stack(
            (np.full(len(vocab_ids), prev_id), vocab_ids)
        ).ravel()
        log_factors = model.continuations.log_factors(model.input_of[token_ids])[::2]
        class_totals = np.bincount(
            model.class_of, np.exp(model.log_share + log_factors)
        )
        assert class_totals[np.unique(model.class_of)] == pytest.approx(1, abs=1e-4)


def test_classes_separate_word_initial_and_continuation_subwords(model, tokenizer):
    classes = model.class_of[: tokenizer.end_id]
    assert not set(classes[tokenizer.opens_word]) & set(classes[~tokenizer.opens_word])


def test_subword_clustering_uses_all_text_in_large_corpus(spark, tokenizer):
    texts = [
        " ".join([sentences(0)] * 11_000),
        *(generate_text(n, 100) for n in range(100)),
        None,
    ]
    docs = make_documents_df(spark, texts)
    model = fit_language_model(docs, count_words(docs), tokenizer)

    tokenize_word = cache(lambda word: tokenizer.spell(pa.array([word]))[0].tolist())
    ids = [tokenizer.end_id]
    for text in texts:
        ids += [
            *chain.from_iterable(map(tokenize_word, brute_force.split_words(text))),
            tokenizer.end_id,
        ]
    inputs = model.input_of[ids]
    architecture = model.network.architecture
    bigram_counts = np.zeros((architecture.inputs, CLASS_CONTEXTS), np.int64)
    np.add.at(
        bigram_counts, (inputs[1:], np.minimum(inputs[:-1], CLASS_CONTEXTS - 1)), 1
    )
    is_word_start = np.bincount(model.input_of, [*tokenizer.opens_word, True]) > 0
    expected = cluster_subwords(bigram_counts, is_word_start, architecture.classes)
    assert (model.class_of == expected[model.input_of]).all()


def test_trains_on_single_very_long_document(spark, tokenizer):
    docs = make_documents_df(spark, [" ".join(map(sentences, range(11_000)))])
    model = fit_language_model(docs, count_words(docs), tokenizer)
    scores = collect_by_id(
        score_texts(
            make_documents_df(spark, [sentences(-1), sentences(-1, matched=False)]),
            model,
        )
    )
    assert scores[0].score > scores[1].score + 10
    classes = model.class_of[: tokenizer.end_id]
    assert not set(classes[tokenizer.opens_word]) & set(classes[~tokenizer.opens_word])


def test_per_word_tokenization_matches_full_text_encoding(tokenizer):
    text = f" it's 12,5% (or more)... {generate_text(1, 200, 'cc')} {generate_text(1, 50, 'dd')}".encode()
    assert (
        tokenizer.spell(pa.array(text.split()))[0].tolist()
        == tokenizer.encode(text).tolist()
    )


def test_words_with_non_breaking_spaces_are_tokenized_separately(spark, tokenizer):
    nbsp_words = ["a\xa0", "\xa0", "\xa0\xa0\xa0", "\xa0\u2003", "\xa0\xa0x"]
    ids, offsets = tokenizer.spell(pa.array(nbsp_words))
    decoded = [tokenizer.decode(part.tolist()) for part in np.split(ids, offsets[1:-1])]
    assert decoded == [f" {word}" for word in nbsp_words]
    docs = make_documents_df(spark, [" ".join(nbsp_words)])
    (row,) = score_texts(
        docs, fit_language_model(docs, count_words(docs), tokenizer)
    ).collect()
    assert row.n_subwords == len(ids) + 1 and -np.inf < row.score < 0


def test_sliding_windows_score_each_subword_once(spark, model, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["the"] * n) for n in range(10, 45)),
        generate_text(1, 300),
    ]
    scores = collect_by_id(score_texts(make_documents_df(spark, texts), model))
    window = model.network.architecture.window
    stride = model.network.architecture.stride
    for doc_id, text in enumerate(texts):
        tokenized_words = (
            tokenizer.spell(pa.array([word]))[0]
            for word in brute_force.split_words(text)
        )
        ids = np.concatenate([[tokenizer.end_id], *tokenized_words, [tokenizer.end_id]])
        log_prob = 0
        for pos in range(len(ids) - 1):
            start = 0 if pos < window else ((pos - window) // stride + 1) * stride
            window_ids = np.pad(ids[start : pos + 2], (0, window - (pos - start) - 1))[
                None
            ]
            inputs = model.input_of[window_ids[:, :-1]]
            classes = model.class_of[window_ids[:, 1:]]
            log_prob += float(
                model.network.log_probabilities(inputs, classes)[0, pos - start]
            )
            log_prob += float(model.log_share[ids[pos + 1]])
            log_prob += float(
                model.continuations.log_factors(model.input_of[ids[pos : pos + 2]])[0]
            )
        assert scores[doc_id][1:] == (
            len(ids) - 1,
            pytest.approx(log_prob / np.log(10), rel=1e-5),
        )


def test_pretokenized_input_produces_same_model_and_scores(spark, tokenizer):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n, 100) for n in range(20))]
    )
    word_counts = count_words(docs)
    subwords = spell_texts(docs, tokenizer)
    text_model = fit_language_model(docs, word_counts, tokenizer)
    pretokenized_model = fit_language_model(
        docs, word_counts, tokenizer, subwords=subwords
    )
    assert (pretokenized_model.network.weights == text_model.network.weights).all()
    assert collect_by_id(
        score_texts(subwords, pretokenized_model, spelled=True)
    ) == collect_by_id(score_texts(docs, text_model))


def test_counting_and_scoring_share_one_tokenization_pass(
    spark, tokenizer, monkeypatch, tmp_path
):
    tokenization_count = spark.sparkContext.accumulator(0)

    class CountingTokenizer(ByteBpe):
        def spell(self, words):
            tokenization_count.add(words.to_pylist().count(b"zebra"))
            return ByteBpe.spell(self, words)

    monkeypatch.setattr(
        ByteBpe, "load", lambda path: CountingTokenizer(tokenizer.ranks)
    )
    make_documents_df(spark, ["the zebra"] * 10).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert len(jobs.attention_scores(spark, str(tmp_path)).collect()) == 10
    # Tokenized once as a distinct word, once in each of three averaging rounds, and once for
    # both counting and scoring.
    assert tokenization_count.value == 5


def test_held_out_text_scores_higher_than_mismatched_and_low_quality_text(spark, model):
    texts = [
        sentences(-1),
        sentences(-1, matched=False),
        generate_text(-1, 200),
        generate_low_quality_text(1),
    ]
    scores = collect_by_id(score_texts(make_documents_df(spark, texts), model))
    matched, mismatched, clean, low_quality = (
        scores[n].score / scores[n].n_subwords for n in range(4)
    )
    assert scores[0].score > scores[1].score + 10
    assert matched > mismatched and clean > low_quality + 0.5


def test_scores_very_long_texts_and_duplicate_rows(spark, model):
    scores_df = score_texts(
        make_documents_df(
            spark, ["the cat " * 600_000, "a", "a", "a"], [0, 1, 1, None]
        ),
        model,
    )
    assert sorted(row.n_subwords for row in scores_df.collect()) == [2, 2, 2, 1_200_001]


def test_empty_training_set_produces_uniform_subword_distribution(spark, tokenizer):
    empty_df = make_documents_df(spark, [])
    word_counts = count_words(empty_df)
    model = fit_language_model(empty_df, word_counts, tokenizer)
    (row,) = score_texts(make_documents_df(spark, ["the cat"]), model).collect()
    assert row.score == pytest.approx(-3 * np.log10(tokenizer.end_id + 1), rel=1e-5)
    assert unigram_scores(make_documents_df(spark, ["the cat"]), word_counts).first()[
        1:
    ] == (3, 0, 0)
    assert (
        score_texts(empty_df, model).count()
        == unigram_scores(empty_df, word_counts).count()
        == 0
    )


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_baseline_matches_brute_force_for_any_broadcast_size(
    strained, monkeypatch, common_words
):
    monkeypatch.setattr(words, "COMMON_WORDS", common_words)
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 80) for n in range(20))]
    texts = [
        *EDGE_CASE_TEXTS,
        " " + generate_text(1, 50).upper(),
        generate_text(-1, 200),
        generate_text(-1, 20, "bb"),
    ]
    scores = collect_by_id(
        unigram_scores(
            make_documents_df(strained, texts),
            count_words(make_documents_df(strained, train_texts)),
        )
    )
    for doc_id, expected in brute_force.unigram_scores(
        train_texts, dict(enumerate(texts))
    ).items():
        assert scores[doc_id][1:] == pytest.approx(expected, rel=1e-12)
