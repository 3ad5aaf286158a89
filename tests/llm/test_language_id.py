import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, collect_by_id, make_documents_df, generate_text
from tillwork.llm.language_id import identify_languages, learn_dictionaries

EXAMPLES = [
    (generate_text(n, 120, language), language)
    for language in SYLLABLES
    for n in range(30)
]


def train_dictionaries(spark, examples, **options):
    texts = [text for text, _ in examples]
    languages = [language for _, language in examples]
    return learn_dictionaries(
        make_documents_df(spark, texts, lang=pa.array(languages, pa.string())),
        **options,
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(spark, EXAMPLES)


def test_identifies_language_of_held_out_texts_of_any_length(spark, dictionaries):
    cases = [
        (language, num_words)
        for language in SYLLABLES
        for num_words in (8, 50, 100_000)
    ]
    docs = make_documents_df(
        spark,
        [
            generate_text(-num_words, num_words, language)
            for language, num_words in cases
        ],
    )
    predictions = collect_by_id(identify_languages(docs, dictionaries))
    assert [predictions[doc_id].language for doc_id in range(len(cases))] == [
        case[0] for case in cases
    ]
    assert all(0.5 < row.confidence <= 1 for row in predictions.values())


def test_prediction_is_not_biased_toward_start_of_text(spark, dictionaries):
    docs = make_documents_df(
        spark, [f"{generate_text(-1, 2000, 'bb')} {generate_text(-2, 20_000, 'cc')}"]
    )
    assert identify_languages(docs, dictionaries).first().closest == "cc"


def test_prediction_ignores_case_and_symbols(spark, dictionaries):
    text = generate_text(-3, 30, "bb")
    docs = make_documents_df(spark, [text, text.upper().replace(" ", "!! 42\n")])
    clean_row, noisy_row = sorted(identify_languages(docs, dictionaries).collect())
    assert noisy_row[1:] == clean_row[1:] and clean_row.language == "bb"


def test_rejects_low_margin_predictions_and_breaks_ties_alphabetically(
    spark, dictionaries
):
    row = identify_languages(make_documents_df(spark, ["Ωμέγα"]), dictionaries).first()
    assert row[1:] == ("und", "aa", 0, 0.25)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = make_documents_df(
        spark, [None, "", " \n", "12 + 3!", "😀"], [1, 1, 2, 3, None]
    )
    rows = identify_languages(docs, dictionaries).collect()
    assert [row[1:] for row in rows] == [("und", "und", 0, 0)] * 5


def test_dictionaries_are_bounded_and_ignore_duplicates_order_and_unlabelled_rows(
    spark,
):
    expected = train_dictionaries(spark, EXAMPLES, passages=5, passage_chars=40)
    noisy_examples = [
        *EXAMPLES[::-1],
        *EXAMPLES[:3] * 100,
        ("text", None),
        (None, "ee"),
        ("123", "ee"),
    ]
    assert (
        train_dictionaries(spark, noisy_examples, passages=5, passage_chars=40)
        == expected
    )
    assert {len(content.decode()) for content in expected.values()} == {5 * 41 - 1}


def test_handles_zero_or_one_language_and_empty_input(spark, dictionaries):
    docs = make_documents_df(spark, ["word"])
    assert identify_languages(docs, train_dictionaries(spark, [])).first()[1:] == (
        "und",
        "und",
        0,
        0,
    )
    assert identify_languages(docs, train_dictionaries(spark, [("a", "aa")])).first()[
        1:
    ] == ("aa", "aa", 1, 1)
    assert identify_languages(make_documents_df(spark, []), dictionaries).count() == 0
