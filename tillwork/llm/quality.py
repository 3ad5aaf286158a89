"""Train a byte-level quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.byte_cnn import ByteCnn
from tillwork.llm.corpus import distinct_texts, doc_id, text_bytes
from tillwork.llm.steps import working_space
from tillwork.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from tillwork.sources.scratch import materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ByteCnn:
    """Train on full texts to predict the 0/1 column ``label`` of ``labels``, joined on ``doc_id``.

    Training runs in a single task on a bounded sample: the first ``max_documents`` labelled
    documents in hash order, skipping any that would exceed the ``max_bytes`` budget. Null or
    non-binary labels and labels for unknown documents are ignored. Conflicting labels resolve
    to 0. If the sample is empty, the model predicts 0.5 for every text.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    with working_space(docs.sparkSession):
        texts = distinct_texts(docs)
        sampled_labels = (
            labels.where(F.col(label).isin(0, 1))
            .groupBy(doc_id())
            .agg(F.min(label).alias("label"))
            .join(texts, "doc_id", "left_semi")
            .orderBy(sample_key, "doc_id")
            .limit(max_documents)
        )
        train_df = (
            texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")
            .repartition(1)
            .sortWithinPartitions(sample_key, "doc_id")
            .select(text_bytes(), "label")
        )
        weight_rows = map_batches(
            train_df, _fit_partition, "weights binary", max_bytes, steps, seed
        ).collect()
    if not weight_rows:
        return ByteCnn.fit([], [], steps, seed)
    return ByteCnn(np.frombuffer(weight_rows[0].weights, np.float32))


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row's full text.

    Null text is scored as empty text. There is no length limit. Empty input returns no rows.
    """
    input_df = docs.select(doc_id(), text_bytes())
    return map_batches(input_df, _score_batches, "doc_id bigint, score double", model)


def filter_by_quality(docs: DataFrame, model: ByteCnn, threshold: float) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with all their columns. Requires no shuffle."""
    input_df = docs.select(F.struct("*").alias("row"), text_bytes())
    schema = input_df.select("row").schema.toNullable().toDDL()
    return map_batches(input_df, _filter_batches, schema, model, threshold).select(
        "row.*"
    )


def _fit_partition(
    batches: Batches, max_bytes: int, steps: int, seed: int
) -> Iterator[Columns]:
    texts, labels = [], []
    for batch in batches:
        for data, label in zip(batch["data"].to_pylist(), batch["label"].to_pylist()):
            if len(data) <= max_bytes:
                max_bytes -= len(data)
                texts.append(data)
                labels.append(label)
    yield [[ByteCnn.fit(texts, labels, steps, seed).weights.tobytes()]]


def _score_batches(batches: Batches, model: ByteCnn) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, 2 << 20):
        yield batch["doc_id"], model.probabilities(batch["data"].to_pylist())


def _filter_batches(
    batches: Batches, model: ByteCnn, threshold: float
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, 2 << 20):
        yield [
            batch["row"].filter(
                model.probabilities(batch["data"].to_pylist()) >= threshold
            )
        ]
