"""Jobs that apply each operator to the full ``documents`` table in a data directory.

Jobs that train a model hold out one fold of the documents and flag it as ``held_out`` in the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.byte_cnn import ByteCnn
from tillwork.llm.corpus import distinct_texts, in_fold, read_documents, read_labels
from tillwork.llm.exact_dedup import exact_duplicates
from tillwork.llm.language_id import identify_languages, learn_dictionaries
from tillwork.llm.language_model import fit_language_model, score_texts, spell_texts
from tillwork.llm.near_dedup import near_duplicates
from tillwork.llm.packing import write_sequences
from tillwork.llm.quality import fit_quality_model, score_quality
from tillwork.llm.segmentation import best_segmentations, load_piece_model
from tillwork.llm.substring_dedup import remove_repeated_spans
from tillwork.llm.syncmers import document_fingerprints
from tillwork.llm.tokenizer import ByteBpe
from tillwork.llm.training_order import write_training_order
from tillwork.llm.words import count_words, unigram_scores
from tillwork.sources.commits import open_output
from tillwork.sources.scratch import new_folder_path

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def training_order(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    vocabulary: str | None = None,
    key: int = 0,
) -> DataFrame:
    """Write all token ids as shuffled, fixed-stride shards and return the slot index."""
    output_dir = output or new_folder_path(spark, "training-order")
    docs = read_documents(spark, data_dir)
    return write_training_order(docs, output_dir, ByteBpe.load(vocabulary), key=key)


def piece_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    n_best: int = 4,
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations, validated by decoding."""
    docs = read_documents(spark, data_dir)
    return best_segmentations(docs, load_piece_model(vocabulary), n_best=n_best)


def attention_scores(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Score every document with a self-attention model and a unigram baseline."""
    texts = distinct_texts(read_documents(spark, data_dir))
    held_out = in_fold(5, 1)
    train_texts = texts.where(~held_out)
    counts = count_words(train_texts)
    tokenizer = ByteBpe.load(vocabulary)
    subwords = spell_texts(texts, tokenizer)
    model = fit_language_model(
        train_texts, counts, tokenizer, subwords=subwords.where(~held_out)
    )
    return (
        unigram_scores(texts, counts)
        .join(score_texts(subwords, model, spelled=True), "doc_id")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "n_subwords",
        )
    )


def compression_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(docs, learn_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") != F.col("closest")).alias("rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 75% of their five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir))


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write packed training sequences of 512 to 8,192 tokens and return each chunk's position."""
    tables = open_output(spark, output, "packed-sequences")
    return write_sequences(
        read_documents(spark, data_dir), tables, ByteBpe.load(vocabulary)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace."""
    return exact_duplicates(read_documents(spark, data_dir)).drop("identity")


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closed-syncmer fingerprint."""
    return document_fingerprints(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, as defined by the labels."""
    scores = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", predicted)


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_labels(spark, data_dir).where(~in_fold(5, 0))
    return fit_quality_model(read_documents(spark, data_dir), labels)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier and summarize removals per document."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
