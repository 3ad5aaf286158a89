"""From raw documents to packed training sequences, in five stages.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage takes a SparkSession, the
previous stage's output, and the data directory. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, and empty input produces empty
output. From the second stage onward, rows with a null ID are dropped and the remaining rows are
deduplicated by ID.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.corpus import deduplicate_documents, read_documents
from tillwork.llm.exact_dedup import exact_duplicates
from tillwork.llm.jobs import QUALITY_THRESHOLD, train_quality_model
from tillwork.llm.near_dedup import near_duplicates
from tillwork.llm.packing import write_sequences
from tillwork.llm.quality import filter_by_quality
from tillwork.llm.substring_dedup import deduplicate_substrings
from tillwork.llm.tokenizer import ByteBpe
from tillwork.operators.lookup import anti_join
from tillwork.session import build_session
from tillwork.sources.commits import Replace, TableSet, open_output


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return _drop_rejected_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return _drop_rejected_documents(docs, near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings seen earlier in the corpus, and drop documents left empty."""
    deduped_df = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, tables: TableSet | None = None
) -> DataFrame:
    """Write the training sequences and return the position of each document chunk."""
    tables = tables or open_output(spark, None, "packed-sequences")
    return write_sequences(docs, tables, ByteBpe.load())


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each result is committed to ``output`` under its stage name and read back from there. An
    interrupted run resumes after the last completed stage when given the same directories.
    The training sequences are also written to ``output``, as the ``sequences`` table.
    """
    tables = open_output(spark, output, "corpus-pipeline")
    if tables.notes.get("documents_from", sf_dir) != sf_dir:
        raise ValueError(f"{output} holds a run over {tables.notes['documents_from']}.")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in tables:
            options = {"tables": tables} if stage is pack_sequences else {}
            result = stage(spark, docs, sf_dir, **options)
            tables.commit({name: Replace(result)}, {"documents_from": sf_dir})
        docs = tables.read(name)
    return docs


def _drop_rejected_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return anti_join(
        deduplicate_documents(docs), dedup_results.where("not kept"), "doc_id"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    options = parser.parse_args()
    run(
        build_session("tillwork corpus"), options.data_dir, output=options.output
    ).show()
