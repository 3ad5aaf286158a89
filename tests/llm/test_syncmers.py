import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tillwork.llm.syncmers import (
    SMER_BYTES,
    KMER_BYTES,
    find_aligned_spans,
    extract_anchors,
    document_fingerprints,
    fingerprint_similarity,
)


def collect_fingerprints(spark, texts, ids=None):
    rows = collect_by_id(document_fingerprints(make_documents_df(spark, texts, ids)))
    return {doc_id: row.fingerprint for doc_id, row in rows.items()}


def collect_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def reference_similarity(left, right):
    def parse_fingerprint(fingerprint):
        entries = [entry.split(":") for entry in fingerprint.split(",")]
        hashes = [anchor_hash for anchor_hash, _ in entries]
        return entries, set(hashes), set(zip(hashes, hashes[3:] + hashes[-1:] * 3))

    (left_entries, left_hashes, left_pairs), (
        right_entries,
        right_hashes,
        right_pairs,
    ) = parse_fingerprint(left), parse_fingerprint(right)
    pair_matches = {
        anchor_hash for pair in left_pairs & right_pairs for anchor_hash in pair
    }
    position_matches = {
        a
        for a, pos_a in left_entries
        for b, pos_b in right_entries
        if a == b and abs(int(pos_a) - int(pos_b)) <= 64
    }
    return len(pair_matches | position_matches) / len(left_hashes | right_hashes)


def test_anchors_are_closed_syncmers_and_all_appear_in_fingerprint(spark):
    text = generate_text(1, 1500, "bb")
    data = text.encode()
    smers_per_kmer = KMER_BYTES - SMER_BYTES + 1
    smers = [
        (data[pos : pos + SMER_BYTES],) for pos in range(len(data) - SMER_BYTES + 1)
    ]
    hashes = [
        row[0] for row in spark.createDataFrame(smers).select(F.hash("_1")).collect()
    ]
    expected = [
        pos
        for pos in range(len(data) - KMER_BYTES + 1)
        if min(hashes[pos : pos + smers_per_kmer])
        in (hashes[pos], hashes[pos + smers_per_kmer - 1])
    ]
    anchors = extract_anchors(make_documents_df(spark, [text])).collect()
    assert sorted(row.position for row in anchors) == expected
    assert np.diff(expected).max() <= KMER_BYTES - SMER_BYTES

    anchors.sort(key=lambda row: row.position)
    entries = [f"{row.anchor % 2**64 >> 32:X}:{row.position}" for row in anchors]
    assert collect_fingerprints(spark, [text]) == {0: ",".join(entries)}


def test_fingerprints_match_only_for_identical_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 200_000)]
    fingerprints = collect_fingerprints(spark, texts * 2)
    originals = [fingerprints[doc_id] for doc_id in range(len(texts))]
    assert originals == [
        fingerprints[doc_id + len(texts)] for doc_id in range(len(texts))
    ]
    assert originals[0] == originals[1] and len(set(originals)) == len(texts) - 1
    assert set(collect_similarities(spark, list(zip(originals, originals)))) == {1.0}


def test_similarity_reflects_overlap_regardless_of_offset(spark):
    text = generate_text(3, 900)
    other = generate_text(4, 900, "cc")
    fingerprints = collect_fingerprints(
        spark, [text, other[:500] + text, text[:3000] + other[:3000], other]
    )
    shifted_score, partial_score, unrelated_score = collect_similarities(
        spark, [(fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2, 3)]
    )
    assert shifted_score > 0.75 > 0.55 > partial_score > 0.15 > unrelated_score == 0


@pytest.mark.parametrize("length", [900, 170_000])
def test_near_duplicates_score_high_at_any_length(spark, length):
    # Build a synthetic near-duplicate by randomly dropping words.
    text = generate_text(5, length)
    rng = random.Random(0)
    near_duplicate = " ".join(word for word in text.split() if rng.random() >= 0.02)
    fingerprints = collect_fingerprints(
        spark, [text, near_duplicate, generate_text(6, length)]
    )
    near_duplicate_score, unrelated_score = collect_similarities(
        spark, [(fingerprints[0], fingerprints[1]), (fingerprints[0], fingerprints[2])]
    )
    assert near_duplicate_score > 0.85 and unrelated_score < 0.002


def test_detects_short_shared_passage_anywhere_in_long_texts(spark):
    passage = generate_text(7, 50)
    left = generate_text(8, 20_000)
    right = generate_text(9, 20_000)
    with_passage = [
        left[:1000] + passage + left[1000:],
        right[:90_000] + passage + right[90_000:],
    ]
    fingerprints = collect_fingerprints(spark, [*with_passage, left, right, passage])
    hashes = {
        doc_id: {entry.split(":")[0] for entry in fingerprints[doc_id].split(",")}
        for doc_id in fingerprints
    }
    overlap_score, unrelated_score = collect_similarities(
        spark, [(fingerprints[0], fingerprints[1]), (fingerprints[2], fingerprints[3])]
    )
    assert hashes[4] <= hashes[0] & hashes[1]
    assert (
        overlap_score
        >= len(hashes[4]) / len(hashes[0] | hashes[1])
        > 3 * unrelated_score
    )


def test_similarity_matches_brute_force(spark):
    text = generate_text(10, 120)
    reordered = " ".join(sorted(text.split()))
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text * 2,
        text[300:] + text[:300],
        text[:25],
        reordered,
    ]
    fingerprints = list(
        collect_fingerprints(
            spark, [*texts, *("-" * n + text[:25] + "!" for n in (64, 65))]
        ).values()
    )
    pairs = [(left, right) for left in fingerprints for right in fingerprints]
    assert collect_similarities(spark, pairs) == [
        reference_similarity(*pair) for pair in pairs
    ]


def test_similarity_ignores_isolated_match_at_distant_offset(spark):
    pairs = [("A:0,B:10,", "A:900,C:10,D:5"), ("A:0,B:10,", "A:900,B:915,D:5")]
    assert collect_similarities(spark, pairs) == [0, 2 / 3]


def test_aligned_spans_locate_shared_passage(spark):
    passage = " ".join(f"w{n}" for n in range(150))
    docs = make_documents_df(
        spark, ["<" * 100 + passage, ">" * 350 + passage + ">" * 40]
    )
    pairs = spark.createDataFrame(
        [(0, 1), (0, 1), (0, 99)], "left_id long, right_id long"
    )
    (span,) = find_aligned_spans(docs, pairs).collect()
    assert (
        span.shift == 250
        and 100 <= span.start < 110
        and 90 < span.end - len(passage) <= 100
    )


def test_fingerprints_handle_duplicate_rows_and_empty_input(spark):
    assert list(collect_fingerprints(spark, ["a", "a", "b"], [4, 4, None])) == [4]
    assert collect_fingerprints(spark, []) == {}


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        document_fingerprints(make_documents_df(spark, ["a"]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Pandas", "Arrow")
    )
