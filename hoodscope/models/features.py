"""Shared utilities for the supervised models: a deterministic train/test split and fixed-width feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe

# Size of the hash space for fixed-vocabulary features, such as categories and grades.
NUM_HASHED_FEATURES = 1 << 14
NUM_FOLDS = 5


@dataclass(frozen=True)
class FeatureDataset:
    """All ``rows`` with a ``features`` vector, the labeled ``training`` subset, and the ``count`` of training rows."""

    rows: DataFrame
    training: DataFrame
    count: int


def is_held_out() -> Column:
    """Flag 20% of listings as the test set, hashing only the id so that the split is reproducible."""
    return F.crc32(F.encode("business_id", "UTF-8")) % 5 == 0


def categorical_feature(name: str, *parts: ColumnOrName) -> Column:
    """Return an array with one feature token, such as "grade=B". A missing value is its own category."""
    return F.array(F.concat(F.lit(f"{name}="), F.concat_ws("|", *parts)))


def traits(name: str, values: Column) -> Column:
    """Return an array with one "name=value" feature token per element of ``values``."""
    return F.coalesce(
        F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value)), F.array()
    )


def log2_bucket(count: ColumnOrName) -> Column:
    """Bucket a count by the floor of its base-2 logarithm."""
    return F.floor(F.log2(count))


def build_feature_dataset(
    df: DataFrame,
    id_column: str,
    label: Column,
    listed: Sequence[Column],
    open_ended: Sequence[Column],
    shrinkage: float,
    classes: int | None = None,
) -> FeatureDataset:
    """Encode arrays of feature tokens as vectors. ``label`` must be null for every row excluded from training.

    ``listed`` features have a fixed vocabulary and use feature hashing. ``open_ended`` features, such as names and
    places, have unbounded cardinality and are target encoded: each value becomes the difference between its mean
    training label (or its share of each of the ``classes``) and the global mean, smoothed toward zero with a
    pseudocount of ``shrinkage``. Training rows use out-of-fold encodings to prevent target leakage.
    """
    input_columns = {
        "label": label.cast("double"),
        "traits": F.concat(*listed),
        "keys": F.array(*open_ended),
    }
    df = materialize(
        df.withColumns(
            input_columns | {"fold": F.pmod(F.xxhash64(id_column), F.lit(NUM_FOLDS))}
        )
    )
    label = F.col("label")
    targets = (
        [(label == class_index).cast("double") for class_index in range(classes)]
        if classes
        else [label]
    )
    train_count, *means = df.agg(F.count(label), *map(F.avg, targets)).first()
    if not train_count:
        return FeatureDataset(df, df.limit(0), 0)

    residuals = [target - mean for target, mean in zip(targets, means)]
    df = materialize(
        df.join(
            _compute_target_encodings(
                df, id_column, len(open_ended), residuals, shrinkage
            ),
            id_column,
        )
    )
    hashed = HashingTF(
        inputCol="traits",
        outputCol="slots",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(df)

    def assemble_features(encoding_column: str) -> DataFrame:
        assembler = VectorAssembler(inputCols=["slots", "vector"], outputCol="features")
        vectors = assembler.transform(
            hashed.withColumn("vector", array_to_vector(encoding_column))
        )
        return vectors.withMetadata("features", {})

    return FeatureDataset(
        assemble_features("effects"),
        assemble_features("other_folds").filter(label.isNotNull()),
        train_count,
    )


def _compute_target_encodings(
    df: DataFrame,
    id_column: str,
    num_features: int,
    residuals: Sequence[Column],
    shrinkage: float,
) -> DataFrame:
    """Sum each row's encodings per feature and residual, over all folds (``effects``) and over ``other_folds`` only."""
    by_feature = df.select(
        id_column, "fold", "label", F.posexplode("keys").alias("kind", "own")
    )
    tokens = by_feature.withColumn("key", F.explode_outer("own")).drop("own")
    target_stats = F.array(*map(F.sum, residuals), F.count("label"))
    for stats_column, group_keys in (("in_all", ["key"]), ("in_fold", ["key", "fold"])):
        grouped = (
            by_feature.withColumn("key", F.explode("own"))
            .filter("label IS NOT NULL")
            .groupBy(*group_keys)
        )
        tokens = join_null_safe(
            tokens, grouped.agg(target_stats.alias(stats_column)), group_keys, "left"
        )

    def aggregate_encodings(out_of_fold: bool) -> Column:
        *totals, count = (
            F.col("in_all")[index]
            - (F.zeroifnull(F.col("in_fold")[index]) if out_of_fold else 0)
            for index in range(len(residuals) + 1)
        )
        smoothed = [
            F.when(F.col("kind") == n, total / (count + shrinkage))
            for n in range(num_features)
            for total in totals
        ]
        return F.array(*[F.zeroifnull(F.sum(encoding)) for encoding in smoothed])

    return tokens.groupBy(id_column).agg(
        aggregate_encodings(False).alias("effects"),
        aggregate_encodings(True).alias("other_folds"),
    )
