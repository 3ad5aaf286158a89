import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tillwork.llm.exact_dedup import exact_duplicates


def collect_duplicate_groups(docs, **options):
    return {
        doc_id: tuple(row[1:5])
        for doc_id, row in collect_by_id(exact_duplicates(docs, **options)).items()
    }


@pytest.mark.parametrize("block_bytes", [4, 1024])
def test_groups_edge_case_texts_ignoring_whitespace(strained, block_bytes):
    # Texts with repeated, reordered or truncated blocks must not be treated as duplicates.
    similar_texts = [
        "aaaabbbb",
        "bbbbaaaa",
        "aaaa",
        "aaaaaaaa",
        "aaaabbbbaaaa",
        "aaaabbb",
        "aaaab",
    ]
    format_variants = ["a aaa\tbbbb", "aaaa\r\nbbbb", "AAAABBBB", "aaaa bbbb"]
    texts = [*EDGE_CASE_TEXTS, *similar_texts, *format_variants, *EDGE_CASE_TEXTS]
    actual = collect_duplicate_groups(
        make_documents_df(strained, texts), block_bytes=block_bytes
    )
    assert actual == brute_force.find_exact_duplicates(dict(enumerate(texts)))


def test_groups_correctly_with_skewed_texts_and_blocks(strained):
    shared_prefix = "z" * 64
    texts = [generate_text(0, 30) + " " * (n % 7) for n in range(600)]
    texts += [shared_prefix + generate_text(n // 2, 8) for n in range(600)]
    actual = collect_duplicate_groups(
        make_documents_df(strained, texts), block_bytes=64
    )
    assert actual == brute_force.find_exact_duplicates(dict(enumerate(texts)))
    assert actual[0][:2] == (6, 600)


def test_long_texts_differing_by_one_byte_are_not_duplicates(spark):
    long_text = generate_text(1, 300_000)
    texts = [long_text, long_text + " ", long_text[:-1] + "#", "#" + long_text[1:]]
    assert [
        row[0]
        for _, row in sorted(
            collect_duplicate_groups(make_documents_df(spark, texts)).items()
        )
    ] == [1, 1, 2, 3]


def test_duplicate_ids_are_counted_once(spark):
    actual = collect_duplicate_groups(
        make_documents_df(spark, ["a", "a", "a", "a"], [7, 7, 3, None])
    )
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == {
        3: (3, 2, True),
        7: (3, 2, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(make_documents_df(spark, [])) == {}
