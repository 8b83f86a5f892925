"""Tests that partition sizes in the gap computation stay bounded as the number of check-ins grows."""

from unittest.mock import patch

from pyspark.sql import functions as F

from hoodscope.plans import inputs
from hoodscope.plans.checkins.gaps import checkin_gaps


def test_partition_count_scales_with_checkin_volume(spark):
    num_businesses = 800 * spark.sparkContext.defaultParallelism
    checkin_df = spark.range(num_businesses).selectExpr(
        "string(id) AS business_id", "repeat('2019-05-01 12:00:00,', 10) date"
    )
    with patch.object(inputs, "CHECKINS_PER_TASK", 1000):
        sizes_df = (
            checkin_gaps(checkin_df)
            .select(F.spark_partition_id().alias("task"), "seq")
            .groupBy("task")
            .count()
        )
    max_partition_rows, total_rows = sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 10 * num_businesses
    assert max_partition_rows < 2000
