"""Rule-violation counts over conformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def violation_counts(conformed: dict[str, DataFrame]) -> DataFrame:
    """Rows violating each rule, per (tenant, source, rule).

    Each input has a ``violations`` array of distinct rule names per row; the
    arrays are exploded and counted with partial aggregation.
    """
    parts = [df.select("tenant_id", F.lit(source).alias("source"),
                       F.explode(F.array_distinct("violations")).alias("rule"))
             for source, df in conformed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("tenant_id", "source", "rule").agg(F.count("*").alias("violating_rows"))
