"""Joins with hot keys against Spark's own join."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldops.llm.hot_keys import left_join_spread


def test_equals_plain_join(spark):
    """One key with most rows, one without a partner, rare keys, null keys and repeated rows."""
    rows = [(i, "hot") for i in range(3000)] + [(i, "alone") for i in range(500)] + [(i, f"k{i}") for i in range(1500)]
    rows = spark.createDataFrame(rows + [(1, None), (None, "hot"), (2, "hot")], "id long, key string")
    table = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3)] + [(f"k{i}", i) for i in range(0, 3000, 2)], "key string, value int")
    got, wanted = left_join_spread(rows, table, ["key"], "id"), rows.join(table, "key", "left")
    assert got.columns == wanted.columns
    assert got.exceptAll(wanted).count() == wanted.exceptAll(got).count() == 0
    assert left_join_spread(rows.limit(0), table, ["key"], "id").count() == 0


def test_hot_key_is_spread(spark):
    rows = spark.range(4000).withColumn("key", F.lit("same"))
    table = spark.createDataFrame([("same", 1)], "key string, value int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        sizes = left_join_spread(rows, table, ["key"], "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 2000
