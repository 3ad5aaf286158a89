import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)
from tillwork.llm.substring_dedup import remove_repeated_spans, deduplicate_substrings
from tillwork.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def assert_valid_suffix_and_lcp_arrays(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    suffixes = [b"", *(text[pos:] for pos in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def cuts(docs, **options):
    rows = collect_by_id(remove_repeated_spans(docs, **options))
    return {
        doc_id: ([tuple(span) for span in row.spans], row.kept)
        for doc_id, row in rows.items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)
)
def test_suffix_array_handles_arbitrary_bytes(text):
    assert_valid_suffix_and_lcp_arrays(text)


def test_suffix_array_handles_deep_recursion():
    prev_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 1500:
        prev_word, fibonacci_word = fibonacci_word, fibonacci_word + prev_word
    for text in (
        fibonacci_word,
        b"a" * 1000,
        b"abc" * 300,
        (generate_text(1, 150) * 2 + generate_text(2, 900)).encode(),
    ):
        assert_valid_suffix_and_lcp_arrays(text)


def test_edge_cases_and_boundaries_match_brute_force(spark):
    unique_chars = "".join(map(chr, range(0x100, 0x500)))
    long_text = generate_text(3, 30_000)
    line = generate_text(4, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unique_chars,
        "#" + unique_chars[7:300],
        "q" * 100,
        "r" * 101,
    ]
    texts += [line, line[:99], line[100:200], line[300:360], line[360:420]]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 300),
        long_text[16_000:17_000] * 3,
    ]
    actual = cuts(make_documents_df(spark, texts))
    assert actual == brute_force.remove_repeated_substrings(dict(enumerate(texts)))
    assert actual[texts.index("r" * 101)] == ([(1, 101)], b"r")
    assert (
        actual[texts.index(line[:99])][0] == actual[texts.index(line[360:420])][0] == []
    )


@pytest.mark.parametrize("window", [100, 7])
def test_finds_all_duplicates_when_buckets_exceed_shard_size(strained, window):
    passage = generate_text(5, 60)
    texts = [
        f"{generate_text(n, 5)} {replace_random_words(passage, n // 2, n % 3)} {n}"
        for n in range(900)
    ]
    ids = np.random.default_rng(1).permutation(len(texts)).tolist()
    actual = cuts(
        make_documents_df(strained, texts, ids), window=window, shard_bytes=30 * window
    )
    assert actual == brute_force.remove_repeated_substrings(
        dict(zip(ids, texts)), window
    )


def test_deduplication_preserves_columns_and_valid_utf8(spark):
    shared = generate_text(6, 40)
    # The accented characters share their first byte, so the removed span splits the second one.
    docs = make_documents_df(
        spark, [f"{shared}é one", f"two {shared}è end", shared, None, ""]
    )
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.columns == docs.columns
    texts = {doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()}
    assert texts == {0: f"{shared}é one", 1: "two  end", 3: None, 4: ""}


def test_duplicate_rows_are_processed_once(spark):
    text = generate_text(7, 40)
    actual = cuts(make_documents_df(spark, [text] * 4, [7, 3, 3, None]))
    assert actual == {3: ([], text.encode()), 7: ([(0, len(text))], b"")}


def test_empty_input_returns_no_rows(spark):
    assert cuts(make_documents_df(spark, [])) == {}
