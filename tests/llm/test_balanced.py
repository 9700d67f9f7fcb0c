"""Tests for joins and prefix sums on skewed data, where one hot key holds most rows."""

from pyspark.sql import functions as F

from skyledger.llm.balanced import salted_left_join, with_exclusive_prefix_sum


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, static_plans):
    as_if_huge()
    skewed_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", "if(id < 3, nullif(id, 0), 7) AS key"
    )
    lookup_df = spark.range(2, 9).selectExpr("id AS key", "10 * id AS value")
    result = salted_left_join(skewed_df, lookup_df, "key", spread_by="id")
    assert dict(result.groupBy("value").count().collect()) == {None: 2, 20: 1, 70: 1997}
    assert max(count_rows_per_partition(result)) < 1000


def test_prefix_sum_spreads_single_group_across_partitions(spark, static_plans):
    skewed_df = spark.range(2000).withColumn("group", F.lit(None).cast("int"))
    result = with_exclusive_prefix_sum(
        skewed_df, "before", F.col("id"), "group", F.expr("id div 50"), ["id"]
    )
    assert [row.before for row in sorted(result.collect())] == [
        sum(range(n)) for n in range(2000)
    ]
    assert max(count_rows_per_partition(result.filter("before >= 0"))) < 1000
