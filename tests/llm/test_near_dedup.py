import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)
from tillwork.llm import near_dedup
from tillwork.llm.near_dedup import near_duplicates
from tillwork.llm.shingles import Sketcher


def collect_duplicate_groups(docs, **options):
    return {
        doc_id: tuple(row[1:])
        for doc_id, row in collect_by_id(near_duplicates(docs, **options)).items()
    }


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_edge_case_short_and_borderline_texts_match_brute_force(spark):
    long_text = generate_text(9, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO",
        "one two three",
        "É",
        "é",
        long_text,
    ]
    texts += [replace_random_words(long_text, 1, 500), "a " * 50, "a " * 9]
    # Sharing 300 of 400 shingles exactly meets the Jaccard threshold; 299 falls below it.
    texts += [
        make_numbered_words(0, 404),
        make_numbered_words(0, 304),
        make_numbered_words(0, 404, "v"),
        make_numbered_words(0, 303, "v"),
    ]
    actual = collect_duplicate_groups(make_documents_df(spark, texts))
    assert actual == brute_force.find_near_duplicates(dict(enumerate(texts)))
    assert [actual[len(texts) - n][2] for n in (4, 3, 2, 1)] == [
        True,
        False,
        True,
        True,
    ]


def test_groups_near_duplicates_transitively(spark):
    texts = [make_numbered_words(10 * n, 10 * n + 104) for n in range(40)]
    ids = np.random.default_rng(0).permutation(40) - 20
    assert {
        row[1]
        for row in collect_duplicate_groups(
            make_documents_df(spark, texts, ids)
        ).values()
    } == {-20}


def test_finds_all_matches_when_buckets_exceed_block_size(strained):
    base_text = generate_text(1, 200)
    shared_passage = generate_text(2, 150)
    texts = [replace_random_words(base_text, n, 1 + n % 8) for n in range(120)] + [
        base_text
    ] * 60
    texts += [
        f"{shared_passage} {make_numbered_words(0, 30, f'tail{n // 2}-')} {n}"
        for n in range(60)
    ]
    actual = collect_duplicate_groups(
        make_documents_df(strained, texts), block_documents=4
    )
    assert actual == brute_force.find_near_duplicates(dict(enumerate(texts)))


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    input_row_counts = []
    original_tile_links = near_dedup._tile_links
    monkeypatch.setattr(
        near_dedup,
        "_tile_links",
        lambda *args: input_row_counts.append(args[0].count())
        or original_tile_links(*args),
    )
    texts = [
        f"{make_numbered_words(0, 100)} {make_numbered_words(0, 40, f'own{n}-')}"
        for n in range(2000)
    ]
    actual = collect_duplicate_groups(
        make_documents_df(spark, [*texts, f"{texts[7]} more"]), block_documents=8
    )
    assert {doc_id: row[1] for doc_id, row in actual.items() if not row[2]} == {2000: 7}
    assert sum(input_row_counts) < 10 * len(texts)


def test_duplicate_ids_are_counted_once(spark):
    docs = make_documents_df(spark, [generate_text(1, 20)] * 4, [7, 7, 3, None])
    assert collect_duplicate_groups(docs) == {3: (16, 3, True), 7: (16, 3, False)}


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(make_documents_df(spark, [])) == {}


@pytest.mark.parametrize("similarity, spread", [(0.75, 0.035), (0.95, 0.017)])
def test_odd_sketches_estimate_high_similarities_without_bias(similarity, spread):
    sketcher = Sketcher()
    rng = np.random.default_rng(0)
    full_sets = list(rng.integers(2**63, size=(2000, 400)).astype(np.uint64))
    subsets = [full_set[: int(400 * similarity)] for full_set in full_sets]
    full_signatures, subset_signatures = (
        sketcher.min_hashes(sets) for sets in (full_sets, subsets)
    )
    differing_bits = np.bitwise_count(
        sketcher.odd_sketches(full_signatures)
        ^ sketcher.odd_sketches(subset_signatures)
    )
    estimates = sketcher.estimate(differing_bits.sum(axis=1))
    assert abs(estimates.mean() - similarity) < 0.004 and estimates.std() < spread
    assert estimates.min() > sketcher.least_estimate
    assert (
        (sketcher.band_keys(full_signatures) == sketcher.band_keys(subset_signatures))
        .any(axis=1)
        .all()
    )
