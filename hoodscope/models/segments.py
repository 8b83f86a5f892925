"""Segment neighborhoods by clustering on amenity mix and ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY
from hoodscope.plans.neighborhoods.profile import MIN_BUSINESSES, amenity_profile
from hoodscope.sources.tables import read_table

_SHARE_COLUMNS = {
    "bar_share": "bars",
    "restaurant_share": "restaurants",
    "salon_share": "salons",
}
_MAX_STARS = 5


def cluster_neighborhoods(
    profile: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster rated neighborhoods into ``num_segments`` groups using k-means on three amenity shares and the rating.

    All four features are in [0, 1] and are not scaled further. K-means can converge to a poor local optimum, so the
    lowest-cost model from ``num_runs`` seeded runs is used.
    """
    rated = profile.filter(
        (F.col("businesses") >= MIN_BUSINESSES) & F.col("avg_stars").isNotNull()
    )
    shares = [
        (F.col(count) / F.col("businesses")).alias(share)
        for share, count in _SHARE_COLUMNS.items()
    ]
    features = materialize(
        rated.select(
            *NEIGHBORHOOD_KEY,
            *shares,
            (F.col("avg_stars") / _MAX_STARS).alias("rating")
        )
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*_SHARE_COLUMNS, "rating"))
    )
    k_means = KMeans(k=num_segments, maxIter=100, predictionCol="segment")
    models = [k_means.setSeed(seed).fit(vectors) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def neighborhood_segments_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Cluster neighborhoods into segments (four by default) so they can be browsed by type."""
    return cluster_neighborhoods(
        amenity_profile(read_table(spark, data_dir, "business")), **options
    )
