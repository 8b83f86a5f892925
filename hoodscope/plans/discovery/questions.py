"""Ad hoc Spark SQL queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from hoodscope.sources.tables import read_tables

# Listing, check-in and permit coverage for each city in the state covered by the inspection data.
CITY_COVERAGE_SQL = """
WITH visited AS (SELECT DISTINCT business_id FROM checkin WHERE date IS NOT NULL),
listed AS (SELECT DISTINCT business_id, lower(city) AS city FROM business WHERE lower(state) = 'nv'),
licensed AS (
    SELECT DISTINCT permit_number, facility_id, lower(city_name) AS city FROM restaurant
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM restaurant)
),
counts AS (
    SELECT city, count(*) AS listings, count(visited.business_id) AS visited, 0L AS permits, 0L AS facilities
    FROM listed LEFT JOIN visited ON listed.business_id = visited.business_id
    GROUP BY city
    UNION ALL
    SELECT city, 0L, 0L, count(*), count(DISTINCT facility_id) FROM licensed GROUP BY city
)
SELECT city, sum(listings) AS listings, sum(visited) AS listings_with_checkins,
       sum(permits) AS permits, sum(facilities) AS facilities
FROM counts
GROUP BY city
"""


def answer(
    query: str, business: DataFrame, checkin: DataFrame, restaurant: DataFrame
) -> DataFrame:
    """Register the inputs as the temp views ``business``, ``checkin`` and ``restaurant``, then run ``query``.

    View names are case-insensitive, and the views remain in the session for later queries.
    """
    for name, df in {
        "business": business,
        "checkin": checkin,
        "restaurant": restaurant,
    }.items():
        df.createOrReplaceTempView(name)
    return business.sparkSession.sql(query)


def sql_over_views_query(
    spark: SparkSession, folder: str, query: str = CITY_COVERAGE_SQL
) -> DataFrame:
    """Run ``query`` over the lake tables. The ``restaurant`` view contains every snapshot of the permit register."""
    business, checkin, snapshots = read_tables(
        spark, folder, "business", "checkin", "restaurant_snapshot"
    )
    return answer(query, business, checkin, snapshots)
