from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tillwork.llm.jobs import packing_plan
from tillwork.llm.packing import (
    best_fit,
    pack_token_counts,
    pack_documents,
    build_packed_sequences,
    training_costs,
    write_sequences,
)
from tillwork.sources.commits import TableSet

COSTS = training_costs((32, 64, 128), overhead=8, model_width=32)


def reference_best_fit(lengths, costs):
    bins, placements = [], []
    for i, length in enumerate(lengths):
        free_space = [(size - sum(items), n) for n, (size, items) in enumerate(bins)]
        candidates = [entry for entry in free_space if entry[0] >= length]
        if not candidates:
            sizes = sorted(size for size in costs if size >= length)
            bins.append(
                (min(sizes, key=lambda s: costs[s] / min(s, sum(lengths[i:]))), [])
            )
        bin_index = min(candidates)[1] if candidates else len(bins) - 1
        placements.append((bin_index, sum(bins[bin_index][1])))
        bins[bin_index][1].append(length)
    return placements, [
        min(size for size in costs if size >= sum(items)) for _, items in bins
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 128), max_size=60))
def test_best_fit_matches_linear_scan_reference(lengths):
    lengths.sort(reverse=True)
    bins, positions, capacities = best_fit(lengths, COSTS)
    assert (list(zip(bins, positions)), capacities) == reference_best_fit(
        lengths, COSTS
    )


def test_best_fit_picks_cheapest_capacity_then_shrinks_bins():
    # Capacity 10 is cheapest per token. The first bin ends up with only 6 tokens and shrinks to 6.
    assert best_fit([6, 5, 5], {6: 9, 10: 10, 20: 30}) == (
        [0, 1, 1],
        [0, 0, 5],
        [6, 10],
    )


def test_packs_each_token_once_and_splits_only_oversized_documents(strained, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n % 45) for n in range(300)),
        generate_text(1, 20_000),
    ]
    docs = make_documents_df(
        strained, [*texts, texts[30], "no id"], [*range(len(texts)), 30, None]
    )
    plan = pack_documents(docs, tokenizer, costs=COSTS, pool_pieces=200)
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(docs, plan, tokenizer).collect()
    }
    tokens = defaultdict(list)
    used_positions = defaultdict(list)
    for chunk in sorted(plan.collect()):
        ids = sequences[chunk.sequence_id].ids
        assert (
            len(ids)
            == chunk.capacity
            == min(size for size in COSTS if size >= chunk.filled)
        )
        assert (
            chunk.token_start == len(tokens[chunk.doc_id])
            and chunk.token_start % 128 == 0
        )
        positions = range(chunk.position, chunk.position + chunk.n_tokens)
        tokens[chunk.doc_id] += ids[positions.start : positions.stop]
        used_positions[chunk.sequence_id, chunk.filled] += positions
    assert [tokenizer.decode(ids[:-1]) for ids in tokens.values()] == [
        t or "" for t in texts
    ]
    assert all(
        sorted(positions) == list(range(filled))
        for (_, filled), positions in used_positions.items()
    )
    assert sum(filled for _, filled in used_positions) > 0.98 * sum(
        len(s.ids) for s in sequences.values()
    )


def test_written_sequences_match_packing_plan(spark, tokenizer, tmp_path):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(100))]
    )
    tables = TableSet(spark, tmp_path)
    options = {"costs": COSTS, "pool_pieces": 30}
    plan = pack_documents(docs, tokenizer, **options)
    written_plan = write_sequences(docs, tables, tokenizer, **options)
    assert written_plan.dtypes == plan.dtypes and sorted(
        written_plan.collect()
    ) == sorted(plan.collect())
    expected = build_packed_sequences(docs, plan, tokenizer)
    actual = tables.read("sequences").select(expected.columns)
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_packing_job_writes_token_ids(spark, tokenizer, tmp_path):
    text = generate_text(1, 50)
    output = str(tmp_path / "packed")
    (chunk,) = packing_plan(
        spark, write_corpus(tmp_path, [text]), output=output
    ).collect()
    (row,) = TableSet(spark, output).read("sequences").collect()
    assert (
        len(row.ids) == chunk.capacity
        and tokenizer.decode(row.ids[: chunk.filled - 1]) == text
    )


def test_packing_ignores_partitioning_and_rows_without_tokens(spark):
    counts = spark.range(500).selectExpr("id as doc_id", "id % 7 * 20 as n_tokens")
    with_nulls = counts.selectExpr(
        "doc_id", "nullif(n_tokens, 0) as n_tokens"
    ).repartition(9)
    expected = pack_token_counts(counts, costs=COSTS, pool_pieces=64).collect()
    actual = pack_token_counts(with_nulls, costs=COSTS, pool_pieces=64).collect()
    assert (
        sorted(expected) == sorted(actual)
        and len(expected) == counts.where("n_tokens > 0").count()
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).count() == 0
