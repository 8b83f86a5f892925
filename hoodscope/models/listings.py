"""Models that impute missing listing data: the expected rating, and the business category based on the name."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import (
    AMENITIES,
    match_amenities,
    distinct_categories,
)
from hoodscope.functions.text import normalize_text, tokenize_name
from hoodscope.models.features import (
    build_feature_dataset,
    is_held_out,
    log2_bucket,
    categorical_feature,
    traits,
)
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, listings, neighborhood_key
from hoodscope.sources.tables import read_table

CATEGORY_LABELS = [*AMENITIES, "other"]

_FEWEST_STARS, _MOST_STARS = 1.0, 5.0
_ITERATIONS = 30


def predict_stars(business: DataFrame, shrinkage: float = 20.0) -> DataFrame:
    """Predict each listing's ``expected_stars`` using ridge regression on categories, name, location and review count.

    ``shrinkage`` is roughly the number of listings at which a feature's observed effect is shrunk by half. Held-out
    listings (``is_test``) are excluded from training so they can be used for evaluation.
    """
    is_test = is_held_out().alias("is_test")
    df = listings(
        business,
        is_test,
        "stars",
        "categories",
        "name",
        "review_count",
        *neighborhood_key()
    )
    dataset = build_feature_dataset(
        df,
        "business_id",
        F.when(~F.col("is_test"), F.col("stars")),
        listed=[
            traits("category", distinct_categories()),
            categorical_feature("reviews", log2_bucket("review_count")),
        ],
        open_ended=[
            categorical_feature("name", normalize_text("name")),
            categorical_feature("city", "state", "city"),
            categorical_feature("place", *NEIGHBORHOOD_KEY),
        ],
        shrinkage=shrinkage,
    )
    if dataset.count:
        reg_param = shrinkage / dataset.count
        ridge = LinearRegression(
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
            maxIter=_ITERATIONS,
        )
        scored = ridge.fit(dataset.training).transform(dataset.rows)
    else:
        scored = dataset.rows.withColumn(
            "prediction", F.lit((_FEWEST_STARS + _MOST_STARS) / 2)
        )
    expected_stars = F.greatest(
        F.lit(_FEWEST_STARS), F.least(F.lit(_MOST_STARS), F.col("prediction"))
    )
    return scored.select(
        "business_id", "is_test", "stars", expected_stars.alias("expected_stars")
    )


def predict_missing_categories(
    business: DataFrame, shrinkage: float = 1.0
) -> DataFrame:
    """Classify each listing as one of ``CATEGORY_LABELS`` using logistic regression on its name tokens.

    ``predicted`` is the model's label, and ``amenity`` is the true label from the listing's categories (null if it
    has none). Held-out listings (``is_test``) are excluded from training.
    """
    amenity = F.when(
        F.size(distinct_categories()) > 0,
        F.coalesce(F.get(match_amenities(), 0), F.lit("other")),
    )
    words = tokenize_name("name").alias("words")
    df = listings(
        business, is_held_out().alias("is_test"), amenity.alias("amenity"), words
    )
    dataset = build_feature_dataset(
        df,
        "business_id",
        F.when(
            ~F.col("is_test"),
            F.array_position(F.lit(CATEGORY_LABELS), F.col("amenity")) - 1,
        ),
        listed=[categorical_feature("words", log2_bucket(F.size("words")))],
        open_ended=[
            traits("word", F.array_distinct("words")),
            categorical_feature("last", F.try_element_at("words", F.lit(-1))),
        ],
        shrinkage=shrinkage,
        classes=len(CATEGORY_LABELS),
    )
    if dataset.count:
        classifier = LogisticRegression(
            regParam=shrinkage / dataset.count,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        scored = classifier.fit(dataset.training).transform(dataset.rows)
    else:
        scored = dataset.rows.withColumn(
            "prediction", F.lit(CATEGORY_LABELS.index("other"))
        )
    predicted_label = F.get(F.lit(CATEGORY_LABELS), F.col("prediction").cast("int"))
    return scored.select(
        "business_id", "is_test", "amenity", predicted_label.alias("predicted")
    )


def predict_stars_query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict each listing's star rating, to impute missing ratings and find businesses that exceed expectations."""
    return predict_stars(read_table(spark, data_dir, "business"), **options)


def predict_missing_categories_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict each listing's category from its name, so that uncategorized listings can still be counted."""
    return predict_missing_categories(
        read_table(spark, data_dir, "business"), **options
    )
