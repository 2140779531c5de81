"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is hot, so there are at most 1,000.
HOT_SHARE = 0.001
SPREAD = 64


def left_join_spread(rows: DataFrame, table: DataFrame, keys: list[str], id_col: str, spread: int = SPREAD) -> DataFrame:
    """``rows`` left joined to ``table`` on ``keys``, hot keys in many tasks.

    Rows of a hot key are dealt by their ``id_col`` into ``spread`` parts, and the
    key's rows in ``table`` are copied to each part.  ``rows`` is read twice, so
    it should be stored.  Null keys match nothing.
    """
    limit = rows.count() * HOT_SHARE
    hot = F.broadcast(rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
                      .select(*keys, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(id_col), F.lit(spread)).cast("int")).otherwise(0)
    parts = F.sequence(F.lit(0), F.when(F.col("_hot"), spread - 1).otherwise(0))
    dealt = rows.join(hot, keys, "left").withColumn("_part", part).drop("_hot")
    copied = table.join(hot, keys, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(copied, [*keys, "_part"], "left").drop("_part")
