"""Customer segmentation by k-means on log-transformed recency, order count and lifetime value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.models.linear import steady
from tillwork.operators.frames import create_literal_df
from tillwork.sources.scratch import materialize

MEASURES = ("recency_days", "total_orders", "ltv")

# The partition count depends only on the point count, so seeded initialization is deterministic.
POINTS_PER_TASK = 100_000

# Far more than k-means needs to reach Spark's tolerance; the default of 20 would stop it early.
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Segmentation:
    """A k-means model: each log feature's mean and standard deviation, and the scaled centres."""

    scaling: Mapping[str, tuple[float, float]]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, num_segments: int) -> "Segmentation":
        """Run k-means on all distinct points, each weighted by its number of buyers."""
        stats = rfm_df.agg(
            *(
                F.array(
                    F.avg(_log_transform(m)), F.stddev_pop(_log_transform(m))
                ).alias(m)
                for m in MEASURES
            )
        ).first()
        scaling = {
            name: tuple(steady(x or 0.0) for x in stats[name]) for name in MEASURES
        }

        point = F.array(*_scale_features(scaling)).alias("point")
        point_counts = materialize(
            rfm_df.groupBy(point).agg(F.count("*").alias("buyers"))
        )
        num_points = point_counts.count()
        if num_points <= num_segments:
            # Each point is then its own centre, which is the exact solution.
            centres = sorted(row.point for row in point_counts.take(num_segments))
            return cls(scaling, centres or [[0.0] * len(MEASURES)])

        points = (
            point_counts.repartition(num_points // POINTS_PER_TASK + 1, "point")
            .sortWithinPartitions("point")
            .withColumn("features", array_to_vector("point"))
        )
        # An extreme outlier can consume a whole k-means|| init step, so run one step per centre.
        kmeans = KMeans(
            k=num_segments, initSteps=num_segments, maxIter=MAX_ITERATIONS, seed=1
        )
        model = kmeans.setWeightCol("buyers").fit(points)
        return cls(
            scaling, sorted([*map(steady, centre)] for centre in model.clusterCenters())
        )

    @classmethod
    def from_tables(
        cls, scaling_df: DataFrame, centres_df: DataFrame
    ) -> "Segmentation":
        return cls(
            {row.measure: (row.mean, row.spread) for row in scaling_df.collect()},
            [
                [row[name] for name in MEASURES]
                for row in centres_df.orderBy("segment").collect()
            ],
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        scaling_rows = [
            {"measure": name, "mean": mean, "spread": stddev}
            for name, (mean, stddev) in self.scaling.items()
        ]
        centre_rows = [
            {"segment": segment_id, **dict(zip(MEASURES, centre, strict=True))}
            for segment_id, centre in enumerate(self.centres)
        ]
        return {
            "segment_scaling": create_literal_df(
                spark,
                scaling_rows,
                {"measure": "string", "mean": "double", "spread": "double"},
            ),
            "segment_centres": create_literal_df(
                spark,
                centre_rows,
                {"segment": "int", **dict.fromkeys(MEASURES, "double")},
            ),
        }

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest centre; segment 0 is the most recently active."""
        point = F.col("_point")
        distances = F.array(
            *(
                sum(F.pow(point[i] - x, 2) for i, x in enumerate(centre))
                for centre in self.centres
            )
        )
        nearest_segment = F.array_position("_distances", F.array_min("_distances")) - 1
        return (
            rfm_df.withColumn("_point", F.array(*_scale_features(self.scaling)))
            .withColumn("_distances", distances)
            .select(*rfm_df.columns, nearest_segment.cast("int").alias("segment"))
        )


def _log_transform(col_name: str) -> Column:
    return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))


def _scale_features(scaling: Mapping[str, tuple[float, float]]) -> list[Column]:
    scaled = []
    for name in MEASURES:
        mean, stddev = scaling[name]
        scaled.append((_log_transform(name) - mean) / stddev if stddev else F.lit(0.0))
    return scaled
