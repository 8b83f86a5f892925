"""Unsupervised probabilistic record linkage of permits to listings by name, address and distance.

Implements the Fellegi-Sunter (1969) model. A pair's *pattern* is its agreement level on each comparison. The
u-probabilities (level frequencies among non-matches) are estimated from random pairs in the same postal code; the
m-probabilities (level frequencies among matches) are estimated by expectation-maximization. Spark counts the
patterns, of which there are at most 180, and the model is fitted on those counts alone.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.addresses import building
from hoodscope.functions.geo import POINT_COLUMNS, distance_to_chord, to_cartesian
from hoodscope.functions.text import empty_to_null, tokenize_name
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe, tiled_join
from hoodscope.operators.ordered import top_k
from hoodscope.plans.matching.keys import get_keyed_listings, get_keyed_permits
from hoodscope.plans.matching.venues import with_address_parts
from hoodscope.sources.tables import read_tables

# Agreement levels for each comparison, strongest first. Missing values give a null level and contribute no weight.
AGREEMENT_LEVELS = {
    "name_agreement": ("same", "extended", "typo", "shared_word", "different"),
    "address_agreement": (
        "same_suite",
        "same_building",
        "other_suite",
        "same_street",
        "different",
    ),
    "distance_agreement": ("within_40_m", "within_120_m", "within_500_m", "farther"),
}

_DISTANCE_THRESHOLDS_M = (40, 120, 500)
_MAX_POSTAL_AREA_WIDTH_M = 200_000
_CELL_SIZE_M = 250
_EM_ITERATIONS = 100
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class LinkageModel:
    """A fitted model in which the log odds of a match are ``prior`` plus the ``weights`` of the agreement levels."""

    prior: float
    weights: Mapping[str, Mapping[str, float]]

    def odds(self) -> Column:
        log_odds = F.lit(self.prior)
        for comparison, weights in self.weights.items():
            weight_by_level = F.map_from_arrays(
                F.lit(list(weights)), F.lit(list(weights.values()))
            )
            log_odds += F.coalesce(
                F.try_element_at(weight_by_level, F.col(comparison)), F.lit(0.0)
            )
        return F.exp(log_odds)


def learned_permit_linkage(
    business: DataFrame,
    snapshots: DataFrame,
    threshold: float = 0.5,
    samples_per_record: int = 8,
) -> DataFrame:
    """Return the best-matching listing, agreement levels and ``probability`` for each current permit with a candidate.

    A permit matches at most one listing, so probabilities are normalized across its candidates; a listing may have
    several permits, such as a bar and a kitchen. ``linked`` is true where the probability exceeds ``threshold``.
    Listings with identical agreement levels split the probability equally. To estimate the u-probabilities, each
    record is compared with about ``samples_per_record`` or more random records from its postal code.
    """
    listings = _prepare_records(
        get_keyed_listings(business, "address", *to_cartesian()),
        "business_id",
        "listing",
    )
    permits = _prepare_records(
        get_keyed_permits(snapshots, "address", *to_cartesian()),
        "permit_number",
        "permit",
    )
    candidates = materialize(_generate_candidates(listings, permits))
    candidate_patterns = (
        candidates.groupBy(*AGREEMENT_LEVELS)
        .agg(F.sum("records").alias("count"))
        .collect()
    )
    random_patterns = _sample_random_pair_patterns(
        listings, permits, samples_per_record
    ).collect()
    model = _expectation_maximization(
        candidate_patterns,
        random_patterns,
        candidates.select("permit_key").distinct().count(),
    )

    scored = candidates.withColumn("odds", model.odds())
    total_odds = scored.groupBy("permit_key").agg(
        F.sum(F.col("odds") * F.col("listings")).alias("all_odds")
    )
    best_matches = top_k(
        scored, ["permit_key"], [F.desc("odds"), "business_id"], 1
    ).join(total_odds, "permit_key")
    permit_matches = join_null_safe(
        permits.select("permit_number", "permit_key"), best_matches, ["permit_key"]
    )
    probability = F.col("odds") / (1 + F.col("all_odds"))
    is_linked = (probability > threshold).alias("linked")
    return permit_matches.select(
        "permit_number",
        "business_id",
        *AGREEMENT_LEVELS,
        probability.alias("probability"),
        is_linked,
    )


def _prepare_records(df: DataFrame, id_column: str, side: str) -> DataFrame:
    """Select the id, postal code, a struct named ``side`` of comparison fields, and its hash as a deduplication key."""
    tokenized = with_address_parts(df).withColumn("words", tokenize_name("match_name"))
    name = empty_to_null(F.array_join("words", " "))
    postal_code = empty_to_null("match_code").alias("code")
    record = F.struct(
        name.alias("name"),
        "words",
        building().alias("building"),
        "street",
        "suite",
        postal_code,
        *POINT_COLUMNS,
    )
    records = tokenized.select(id_column, postal_code, record.alias(side))
    return materialize(records.withColumn(f"{side}_key", F.md5(F.to_json(side))))


def _generate_candidates(listings: DataFrame, permits: DataFrame) -> DataFrame:
    """Count distinct ``records`` and total ``listings`` per distinct permit and pattern, keeping the lowest listing id.

    Each distinct listing that shares a blocking key with the permit is compared once, under the smallest shared key.
    Skewed blocks are tiled across tasks, and pairs are aggregated map-side so they are never shuffled.
    """
    unique_listings = listings.groupBy("listing").agg(
        F.min("business_id").alias("business_id"), F.count("*").alias("listings")
    )
    unique_permits = permits.select("permit_key", "permit").distinct()

    def explode_blocks(records: DataFrame, side: str) -> DataFrame:
        blocks_column = f"{side}_blocks"
        return materialize(records.withColumn(blocks_column, _blocks(side))).withColumn(
            "block", F.explode(blocks_column)
        )

    pairs = tiled_join(
        explode_blocks(unique_listings, "listing"),
        explode_blocks(unique_permits, "permit"),
        ["block"],
    )
    unique_pairs = pairs.filter(
        F.col("block")
        == F.array_min(F.array_intersect("listing_blocks", "permit_blocks"))
    )
    return unique_pairs.groupBy("permit_key", *_compute_agreement_levels()).agg(
        F.count("*").alias("records"),
        F.sum("listings").alias("listings"),
        F.min("business_id").alias("business_id"),
    )


def _blocks(side: str) -> Column:
    """Return a record's blocking keys. Each key combines at least two fields."""
    record = F.col(side)
    name = record["name"]
    words = record["words"]
    postal_code = record["code"]

    def blocking_key(rule: str, *parts: Column) -> Column:
        has_all_parts = F.concat(*[part.cast("string") for part in parts]).isNotNull()
        return F.when(has_all_parts, F.xxhash64(F.lit(rule), *parts))

    blocking_keys = F.array_union(
        F.transform(
            words,
            lambda word: blocking_key("word in building", word, record["building"]),
        ),
        F.array(
            blocking_key("name in postal code", name, postal_code),
            blocking_key("name in street", name, record["street"], postal_code),
            blocking_key("name in building", name, record["building"]),
            blocking_key(
                "first word in cell",
                F.get(words, 0),
                *[F.floor(record[axis] / _CELL_SIZE_M) for axis in POINT_COLUMNS],
            ),
            blocking_key(
                "suite in building", record["suite"], record["building"], postal_code
            ),
        ),
    )
    return F.array_compact(blocking_keys)


def _compute_agreement_levels() -> list[Column]:
    """Return one agreement level column per comparison of the ``listing`` and ``permit`` structs."""
    listing = F.col("listing")
    permit = F.col("permit")

    def is_equal(field: str) -> Column:
        return listing[field] == permit[field]

    # Permit names often end in an outlet or branch number, so truncate them to the listing name's word count.
    name_prefix = F.array_join(
        F.slice(permit["words"], 1, F.size(listing["words"])), " "
    )
    edit_distance = F.least(
        F.levenshtein(listing["name"], name_prefix),
        F.levenshtein(listing["name"], permit["name"]),
    )
    is_typo = (edit_distance <= 2) & (edit_distance * 5 <= F.length(listing["name"]))
    # An implausibly large distance within one postal code indicates bad coordinates, so treat it as missing.
    raw_chord = F.sqrt(
        sum(F.pow(listing[axis] - permit[axis], 2) for axis in POINT_COLUMNS)
    )
    chord = F.when(
        is_equal("code") & (raw_chord > _MAX_POSTAL_AREA_WIDTH_M), None
    ).otherwise(raw_chord)
    conditions = {
        "name_agreement": [
            is_equal("name"),
            name_prefix == listing["name"],
            is_typo,
            F.arrays_overlap(listing["words"], permit["words"]),
            ~is_equal("name"),
        ],
        "address_agreement": [
            is_equal("building") & is_equal("suite"),
            is_equal("building") & is_equal("suite").isNull(),
            is_equal("building"),
            is_equal("street"),
            ~is_equal("building"),
        ],
        "distance_agreement": [
            *[chord <= distance_to_chord(metres) for metres in _DISTANCE_THRESHOLDS_M],
            chord.isNotNull(),
        ],
    }
    return [
        F.coalesce(*map(F.when, conditions[comparison], levels)).alias(comparison)
        for comparison, levels in AGREEMENT_LEVELS.items()
    ]


def _sample_random_pair_patterns(
    listings: DataFrame, permits: DataFrame, samples_per_record: int
) -> DataFrame:
    """Count patterns among random pairs within a postal code, and estimate the total ``pairs`` they represent.

    Pairs are sampled by hashing all records into buckets, with more buckets for larger postal codes.
    """
    side_counts = [records.groupBy("code").count() for records in (listings, permits)]
    bucket_counts = (
        side_counts[0]
        .union(side_counts[1])
        .groupBy("code")
        .agg(F.ceil(F.min("count") / samples_per_record).alias("buckets"))
    )

    def assign_buckets(records: DataFrame, id_column: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(id_column, F.lit(id_column)), F.col("buckets"))
        return join_null_safe(records, bucket_counts, ["code"]).withColumn(
            "bucket", bucket
        )

    pairs = assign_buckets(listings, "business_id").join(
        assign_buckets(permits, "permit_number"), ["code", "buckets", "bucket"]
    )
    return pairs.groupBy(*_compute_agreement_levels()).agg(
        F.count("*").alias("count"), F.sum(F.col("buckets") * 1.0).alias("pairs")
    )


def _expectation_maximization(
    candidate_patterns: list, random_patterns: list, num_permits: int
) -> LinkageModel:
    """Fit the model to the candidate pattern counts with EM, holding the u-probabilities fixed."""

    def one_hot_encode(patterns: list, comparison: str) -> np.ndarray:
        levels = AGREEMENT_LEVELS[comparison]
        has_level = [[row[comparison] == level for level in levels] for row in patterns]
        return np.array(has_level, float).reshape(-1, len(levels))

    def estimate_probs(
        weights: np.ndarray, indicators: np.ndarray, pseudocounts: np.ndarray
    ) -> np.ndarray:
        smoothed = weights @ indicators + pseudocounts
        return smoothed / smoothed.sum()

    candidate_patterns, possible_pairs = sorted(candidate_patterns, key=str), sum(
        row["pairs"] for row in random_patterns
    )
    counts, random_counts = (
        np.array([row["count"] for row in rows], float)
        for rows in (candidate_patterns, random_patterns)
    )
    indicators = {
        comparison: one_hot_encode(candidate_patterns, comparison)
        for comparison in AGREEMENT_LEVELS
    }
    # The prior for matches makes each level a fifth as likely as the one above it; non-matches use the reverse.
    pseudocounts = {
        comparison: 0.2 ** np.arange(len(levels))
        for comparison, levels in AGREEMENT_LEVELS.items()
    }
    u_probs = {
        c: estimate_probs(
            random_counts, one_hot_encode(random_patterns, c), pseudocounts[c][::-1]
        )
        for c in AGREEMENT_LEVELS
    }
    # Scale the prior with the data size; otherwise a rare level would collapse in early iterations and never recover.
    prior_strength = 1 + _PRIOR_WEIGHT * num_permits
    match_counts = np.zeros(len(candidate_patterns))
    for iteration in range(_EM_ITERATIONS):
        weights = {
            c: np.log(
                estimate_probs(
                    match_counts, indicators[c], pseudocounts[c] * prior_strength
                )
                / u_probs[c]
            )
            for c in AGREEMENT_LEVELS
        }
        expected_matches = (
            min(match_counts.sum(), num_permits) if iteration else num_permits / 2
        )
        prior = math.log(
            (expected_matches + 1)
            / (max(possible_pairs, counts.sum()) - expected_matches + 1)
        )
        match_counts = counts / (
            1
            + np.exp(-prior - sum(indicators[c] @ weights[c] for c in AGREEMENT_LEVELS))
        )
    return LinkageModel(
        prior,
        {
            c: dict(zip(AGREEMENT_LEVELS[c], weights[c].tolist()))
            for c in AGREEMENT_LEVELS
        },
    )


def learned_permit_linkage_query(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find each permit's most likely listing by name, address and distance, to recover links exact matching misses."""
    return learned_permit_linkage(
        *read_tables(spark, data_dir, "business", "restaurant_snapshot"), **options
    )
