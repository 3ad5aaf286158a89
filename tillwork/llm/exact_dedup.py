"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into blocks, and sorting assigns each distinct block an integer id. Adjacent ids are
then paired and the pairs are assigned ids in the same way, until one id is left per document. This
is the doubling algorithm of Karp, Miller and Rosenberg (1972). Ids come from comparing the actual
values, so two texts get the same id only if they are equal; hashes are used only for partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.corpus import distinct_texts
from tillwork.llm.steps import one_step, get_shuffle_partitions
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Values are sorted in this many slices (hash buckets) per task, so few share one with a hot key.
SLICES_PER_TASK = 32

# A content id encodes a value id and the level that assigned it. No text needs this many levels.
LEVELS = 64


@one_step
def exact_duplicates(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per distinct document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without whitespace) and the group's integer ``identity``. The
    longest original text is kept, with ties broken by lowest id. Null, empty and blank texts form
    one group. Texts may have any length, and empty input returns an empty result.
    """
    texts = distinct_texts(docs).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary").alias("data"),
    )
    metadata = materialize(
        texts.select(
            "doc_id",
            "n_chars",
            F.sha2("data", 256).alias("text_sha256"),
            _block_count(block_bytes).alias("width"),
        )
    )
    max_blocks = metadata.agg(F.max("width")).first()[0] or 1
    members = materialize(
        metadata.join(_compute_content_ids(texts, block_bytes, max_blocks), "doc_id")
    )
    groups = members.groupBy("identity").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return join_dimensions(members, {"identity": groups}, spread_by="doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
        "identity",
    )


def _block_count(block_bytes: int) -> Column:
    """Count a text's blocks. An empty text counts as one empty block."""
    return F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast("int")


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, max_blocks: int
) -> DataFrame:
    """Assign ids to blocks, then to pairs of ids, emitting each document once it has one id."""
    position = F.col("position")
    values = (
        texts.select("doc_id", "data", _block_count(block_bytes).alias("width"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "value", F.substring("data", position * block_bytes + 1, block_bytes)
        )
        .drop("data")
    )
    level_results = []
    for level in range((max_blocks - 1).bit_length() + 1):
        value_ids = _assign_value_ids(values)
        content_id = (F.col("name") * LEVELS + level).alias("identity")
        level_results.append(value_ids.where("width = 1").select("doc_id", content_id))
        values = _pair_adjacent_ids(value_ids.where("width > 1"))
    return union_all(level_results)


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids within each document. A trailing unpaired id is paired with null."""
    sides = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    return value_ids.groupBy(
        "doc_id",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(*sides).alias("value"))


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace ``value`` with an id, ``name``, that rows share if and only if their values match.

    An id encodes the slice number and the value's rank within that slice. Rows in skewed slices
    are salted across extra slices, and their ids are then reconciled using one row per value and
    salted slice, so no task processes all rows of a hot key.
    """
    num_partitions = get_shuffle_partitions(values)
    num_slices = SLICES_PER_TASK * num_partitions
    num_salts = 2 * num_partitions
    bucket = F.pmod(F.xxhash64("value"), F.lit(num_slices))
    skewed = _find_skewed_slices(values.select(bucket.alias("slice")), num_partitions)
    salt_bucket = num_slices + F.pmod(
        F.xxhash64("doc_id", "position"), F.lit(num_salts)
    )
    bucketed = values.withColumn(
        "slice", F.when(bucket.isin(skewed), salt_bucket).otherwise(bucket)
    )

    window = Window.partitionBy("slice").orderBy("value")
    value_id = F.dense_rank().over(window).cast("bigint") * (
        num_slices + num_salts
    ) + F.col("slice")
    if not skewed:
        return materialize(
            bucketed.select("doc_id", "width", "position", value_id.alias("name"))
        )
    is_first_copy = F.rank().over(window) == F.row_number().over(window)
    representative = F.when(
        (F.col("slice") >= num_slices) & is_first_copy, F.col("value")
    )
    value_ids = materialize(
        bucketed.withColumns({"name": value_id, "value": representative})
    )
    canonical_ids = (
        value_ids.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min("name").alias("agreed"), F.collect_list("name").alias("names"))
        .select("agreed", F.explode("names").alias("name"))
    )
    key_cols = ("doc_id", "width", "position")
    unsalted = value_ids.where(F.col("slice") < num_slices).select(*key_cols, "name")
    reconciled = value_ids.where(F.col("slice") >= num_slices).join(
        canonical_ids, "name"
    )
    return unsalted.unionByName(
        reconciled.select(*key_cols, F.col("agreed").alias("name"))
    )


def _find_skewed_slices(df: DataFrame, num_partitions: int) -> list[int]:
    """Return the slices whose row count exceeds half the average partition size."""
    row_counts = dict(df.groupBy("slice").count().collect())
    threshold = max(sum(row_counts.values()) / (2 * num_partitions), SLICES_PER_TASK)
    return sorted(
        slice_id for slice_id, count in row_counts.items() if count > threshold
    )
