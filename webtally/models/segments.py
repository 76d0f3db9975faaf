"""Segment visitors by engagement using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from webtally.operators.groups import with_global_aggregates
from webtally.operators.sessions.engagement import MEASURES
from webtally.runtime import materialize
from webtally.schemas import VISITOR

# A standard deviation this small relative to the mean is treated as floating-point noise in a constant column.
_EPSILON = 1e-12


def standardise(profiles: DataFrame) -> DataFrame:
    """Convert each visitor's three averages to z-scores across visitors, using 0 for constant or missing measures."""

    def compute_z_score(measure: str) -> Column:
        mean = col(f"{measure}_centre")
        stddev = col(f"{measure}_spread")
        z_score = when(
            stddev > F.abs(mean) * _EPSILON, (col(f"avg_{measure}") - mean) / stddev
        )
        return z_score.otherwise(0.0).alias(f"z_{measure}")

    stats = profiles.agg(
        *[avg(f"avg_{measure}").alias(f"{measure}_centre") for measure in MEASURES],
        *[
            stddev_pop(f"avg_{measure}").alias(f"{measure}_spread")
            for measure in MEASURES
        ],
    )
    return with_global_aggregates(profiles, stats).select(
        VISITOR, *map(compute_z_score, MEASURES)
    )


def segment_visitors(
    profiles: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Return each visitor's z-scores and the `segment` with the nearest centroid."""
    z_scores = materialize(standardise(materialize(profiles)))
    if z_scores.isEmpty():
        return z_scores.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=z_scores.columns[1:], outputCol="features"
    ).transform(z_scores)
    # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        maxIter=40,
        tol=1e-2,
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
