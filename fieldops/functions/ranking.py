"""Row numbers over many rows without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(df: DataFrame, key: list[str], bucket: Column, order: list[Column],
                        name: str = "rank", descending: bool = False) -> DataFrame:
    """``row_number()`` per ``key`` in ``order``, one task per ``bucket`` of rows.

    ``bucket`` is a coarse form of the first ordering column, such as its hour
    or day, and never null.  Rows are numbered within their bucket and shifted
    by the number of rows in the key's earlier buckets.  Everything depends on
    values alone, so partitioning and retried tasks cannot change a number.
    The counts have one row per key and bucket, which is what their window sorts.
    """
    held = df.withColumn("_bucket", bucket)
    way = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*key).orderBy(way).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (held.groupBy(*key, "_bucket").agg(F.count("*").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy(*order))
    return (held.withColumn("_within", within).join(offsets, [*key, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_within")).drop("_bucket", "_offset", "_within"))


def last_before(df: DataFrame, key: list[str], bucket: Column, order: list[str], value: Column,
                name: str) -> DataFrame:
    """Add the last non-null ``value`` among the rows that come earlier in ``order``.

    Rows are looked back over within their ``bucket`` (see above); the first
    ones of a bucket take the value that the key's earlier buckets end with.
    """
    held = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    past = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (held.groupBy(*key, "_bucket")
            .agg(F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_end"))
            .select(*key, "_bucket", F.last("_end", ignorenulls=True).over(past).alias("_carried")))
    return (held.withColumn("_within", F.last(value, ignorenulls=True).over(earlier))
            .join(ends, [*key, "_bucket"])
            .withColumn(name, F.coalesce("_within", "_carried")).drop("_bucket", "_within", "_carried"))
