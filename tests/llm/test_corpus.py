import zlib

from tests.llm.corpora import make_documents_df
from tillwork.llm.corpus import deduplicate_documents, in_fold
from tillwork.llm.id_ranges import compute_range_bounds, range_index
from tillwork.llm.steps import STEP_SETTINGS, one_step
from tillwork.sources.files import Location
from tillwork.sources.scratch import materialize


def test_deduplicate_keeps_max_text_per_id_and_drops_null_ids(spark):
    docs = make_documents_df(
        spark, ["a", "c", "b", None, "same", "same", "lost"], [1, 1, 1, 1, 2, 2, None]
    )
    deduped_df = deduplicate_documents(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (1, "c"),
        (2, "same"),
    ]


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [*range(-5, 40), None]
    rows = (
        make_documents_df(spark, [""] * len(ids), ids)
        .select("doc_id", in_fold(5, 1))
        .collect()
    )
    assert dict(rows) == {
        i: i is not None and zlib.crc32(b"%d" % i) % 5 == 1 for i in ids
    }


def test_range_index_is_monotonic_for_ids_beyond_double_precision(spark):
    ids = [-(2**63), *range(2**62, 2**62 + 200), 2**63 - 1]
    docs = make_documents_df(spark, [""] * len(ids), ids)
    bounds = compute_range_bounds(docs)
    actual = dict(docs.select("doc_id", range_index(bounds)).collect())
    assert len(bounds) > 8
    assert actual == {doc_id: sum(bound < doc_id for bound in bounds) for doc_id in ids}


def test_one_step_keeps_result_deletes_scratch_files_and_restores_conf(spark):
    scratch_files = []

    @one_step
    def double_ids(df):
        materialized_df = materialize(df)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df.selectExpr("2 * id as id")

    original_conf = [spark.conf.get(name) for name in STEP_SETTINGS]
    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )
    assert [spark.conf.get(name) for name in STEP_SETTINGS] == original_conf
