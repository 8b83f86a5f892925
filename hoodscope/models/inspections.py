"""Predict the risk of an inspection grade below A."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.text import normalize_grade
from hoodscope.functions.times import to_day
from hoodscope.models.features import build_feature_dataset, categorical_feature, traits
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    get_keyed_listings,
    get_keyed_permits,
)
from hoodscope.schemas import GRADES
from hoodscope.sources.tables import read_tables

_STAR_THRESHOLDS = [2.0, 2.5, 3.0, 3.5, 4.0, 4.5]


def predict_low_grade(
    business: DataFrame, snapshots: DataFrame, test_from: date, shrinkage: float = 4.0
) -> DataFrame:
    """Predict the ``probability`` that each graded permit's latest grade is below A, using logistic regression.

    Features are the previous grade, permit type, name, facility, ZIP code and the average rating of matching
    listings. The model trains only on inspections before ``test_from``; the rest form an out-of-time test set.
    """
    ratings = (
        get_keyed_listings(business, "stars")
        .dropna()
        .groupBy(*MATCH_KEY)
        .agg(F.avg("stars").alias("stars"))
    )
    graded_permits = get_keyed_permits(
        snapshots,
        *("previous_grade", "pe", "facility_id"),
        normalize_grade("current_grade").alias("grade"),
        (to_day("date_current") >= test_from).alias("is_test"),
    ).filter(F.col("grade").isin(*GRADES) & F.col("is_test").isNotNull())
    dataset = build_feature_dataset(
        join_null_safe(graded_permits, ratings, MATCH_KEY, "left").withColumn(
            "low_grade", F.col("grade") != GRADES[0]
        ),
        "permit_number",
        F.when(~F.col("is_test"), F.col("low_grade")),
        listed=[
            categorical_feature("previous_grade", normalize_grade("previous_grade")),
            categorical_feature(
                "previously_low", normalize_grade("previous_grade").isin(*GRADES[1:])
            ),
            categorical_feature("kind", "pe"),
            categorical_feature("rated", F.col("stars").isNotNull()),
            # Thermometer encoding: one feature per threshold reached, so adjacent ratings share coefficients.
            traits(
                "stars_at_least",
                F.filter(
                    F.lit(_STAR_THRESHOLDS),
                    lambda threshold: threshold <= F.col("stars"),
                ),
            ),
        ],
        open_ended=[
            categorical_feature("name", "match_name"),
            categorical_feature("facility", "facility_id"),
            categorical_feature("zip", "match_code"),
        ],
        shrinkage=shrinkage,
    )
    if dataset.count:
        reg_param = shrinkage / dataset.count
        classifier = LogisticRegression(
            regParam=reg_param, standardization=False, family="binomial", maxIter=30
        )
        scored = classifier.fit(dataset.training).transform(dataset.rows)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = dataset.rows.withColumn("probability", F.lit(0.5))
    return scored.select("permit_number", "is_test", "low_grade", "probability")


def predict_low_grade_query(
    spark: SparkSession, data_dir: str, test_from: date = date(2019, 6, 1)
) -> DataFrame:
    """Score each permit's risk of a grade below A, to assess how well ratings and past inspections predict hygiene."""
    return predict_low_grade(
        *read_tables(spark, data_dir, "business", "restaurant_snapshot"), test_from
    )
