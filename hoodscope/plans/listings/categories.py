"""Category co-occurrence statistics and the category hierarchy inferred from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import distinct_categories
from hoodscope.operators.forest import compute_tree_metrics
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_table


def category_pairs(business: DataFrame, min_businesses: int = 5) -> DataFrame:
    """Return category pairs that co-occur in at least ``min_businesses`` listings, with Jaccard similarity and lift.

    Listings are aggregated by category set and infrequent categories are pruned before pairs are generated. Pairs
    are generated within each category set, which avoids a self-join of listings on category.
    """
    category_sets = _count_category_sets(business)
    frequent = _explode_category_sets(category_sets).filter(
        F.col("businesses") >= min_businesses
    )
    category_lists = frequent.groupBy("mix", "listings").agg(
        F.sort_array(F.collect_list(F.struct("category", "businesses"))).alias(
            "members"
        )
    )
    exploded = category_lists.select(
        "listings", "members", F.posexplode("members").alias("place", "b")
    )
    pair_count = F.col("businesses")
    count_a = F.col("businesses_a")
    count_b = F.col("businesses_b")
    total_categorized = category_sets.agg(F.sum("listings").cast("double")).scalar()
    return (
        exploded.select(
            "listings", "b", F.explode(F.slice("members", 1, F.col("place"))).alias("a")
        )
        .groupBy(
            *[
                F.col(side)[name].alias(f"{name}_{side}")
                for name in ("category", "businesses")
                for side in "ab"
            ]
        )
        .agg(F.sum("listings").alias("businesses"))
        .filter(pair_count >= min_businesses)
        .select(
            *("category_a", "category_b", pair_count, count_a, count_b),
            (pair_count / (count_a + count_b - pair_count)).alias("overlap"),
            (pair_count * total_categorized / (count_a.cast("double") * count_b)).alias(
                "lift"
            ),
        )
    )


def category_tree(business: DataFrame, min_percent: int = 80) -> DataFrame:
    """Infer a hierarchy from the flat category lists, with each category's root, depth and descendant count.

    Categories are ordered from broad to narrow by listing count, then by name. A category's parent is the
    narrowest broader category that appears in at least ``min_percent`` percent of its listings.
    """
    members = materialize(_explode_category_sets(_count_category_sets(business)))
    sort_key = F.struct((-F.col("businesses")).alias("rarity"), "category")
    category_lists = members.groupBy("mix", "listings").agg(
        F.sort_array(F.collect_list(sort_key)).alias("members")
    )
    children = category_lists.select(
        "listings", "members", F.posexplode("members").alias("place", "child")
    )

    # If a category appears in only one category set, its parent is the preceding element. This avoids a pair explosion
    # for a listing with thousands of unique categories. The null candidate means "no parent" and has 100% support.
    position = F.col("place")
    business_count = -F.col("child.rarity")
    single_set_parent = F.when(
        F.col("listings") == business_count, F.array(F.get("members", position - 1))
    )
    candidates = F.array_union(
        single_set_parent.otherwise(F.slice("members", 1, position)),
        F.array(F.lit(None)),
    )
    edges = materialize(
        children.withColumn("other", F.explode(candidates))
        .select(
            "child.category", business_count.alias("businesses"), "listings", "other"
        )
        .groupBy("category", "businesses", "other")
        .agg(F.sum("listings").alias("shared"))
        .filter(F.col("shared") * 100 >= F.col("businesses") * min_percent)
        .groupBy("category", "businesses")
        .agg(F.max("other")["category"].alias("parent"))
    )
    tree_metrics = compute_tree_metrics(
        edges.select(F.col("category").alias("node"), "parent")
    )
    return edges.join(tree_metrics.withColumnRenamed("node", "category"), "category")


def _count_category_sets(business: DataFrame) -> DataFrame:
    """Count ``listings`` per distinct non-empty category set, using the smallest business id as the set id ``mix``."""
    listings_df = listings(business, "categories").withColumn(
        "categories", F.sort_array(distinct_categories())
    )
    category_sets = listings_df.groupBy("categories").agg(
        F.count("*").alias("listings"), F.min("business_id").alias("mix")
    )
    return category_sets.filter(F.size("categories") > 0)


def _explode_category_sets(category_sets: DataFrame) -> DataFrame:
    """Explode to one row per category set and category, adding the category's overall count as ``businesses``."""
    members = category_sets.select(
        "mix", "listings", F.explode("categories").alias("category")
    )
    return join_null_safe(
        members,
        members.groupBy("category").agg(F.sum("listings").alias("businesses")),
        ["category"],
    )


def category_pairs_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find frequently co-occurring categories to guide category grouping."""
    return category_pairs(read_table(spark, folder, "business"), **options)


def category_tree_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Build the category hierarchy used to nest categories in the treemap."""
    return category_tree(read_table(spark, folder, "business"), **options)
