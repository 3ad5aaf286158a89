"""Find a column's most frequent values (heavy hitters) without shuffling the long tail."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], percent: float
) -> DataFrame:
    """Return ``(kind, value, rows)`` for non-null values found in at least ``percent`` of all rows.

    ``columns`` maps each ``kind`` label to a column; all must have the same type. A fixed-size
    Misra-Gries sketch yields candidates with no false negatives, and only those are counted.
    """
    freq_items = df.freqItems(list(columns.values()), support=percent / 200).first()
    candidate_structs = []
    for (kind, col_name), candidates in zip(columns.items(), freq_items, strict=True):
        candidate = F.when(F.col(col_name).isin(candidates), F.col(col_name))
        candidate_structs.append(
            F.struct(F.lit(kind).alias("kind"), candidate.alias("value"))
        )
    return (
        df.select(F.inline(F.array(*candidate_structs)))
        .dropna()
        .groupBy("kind", "value")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") * 100 >= percent * df.count())
    )
