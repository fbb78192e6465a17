"""Author segmentation by message and reaction activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.messages import filter_authored
from chatmart.reports.engagement import author_totals, reactor_totals
from chatmart.scratch import checkpoint

COUNT_COLUMNS = ("messages", "channels", "reactions_given", "reactions_received")


def cluster_members(
    messages: DataFrame, reactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each author's activity counts and `segment`, from k-means on the log-transformed counts."""
    authors = checkpoint(
        author_totals(filter_authored(messages), reactions)
        .withColumnRenamed("channels_posted", "channels")
        .join(reactor_totals(reactions), "member_id", "left")
        .select("member_id", *COUNT_COLUMNS)
        .fillna(0)
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_segments = min(num_segments, authors.select(*COUNT_COLUMNS).distinct().count())
    if num_segments < 2:
        return authors.withColumn("segment", F.lit(0))
    features_df = authors.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        maxIter=50,
        tol=0.01,
        seed=seed,
    )
    return k_means.fit(features_df).transform(features_df).drop("point")
