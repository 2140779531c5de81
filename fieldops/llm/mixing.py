"""Mixing sources of documents to target weights, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.session import new_work_dir

MAX_REPEATS = 3
SEED = 17

# The weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): how many words the mix takes of each source.

    The total is shared by weight.  No source gives more than ``max_repeats``
    times its size; what it cannot give is shared among the others by weight.
    All capped sources have a smaller ratio of cap to weight than all others,
    so sorted by that ratio the split is a running sum.  The table has one row
    per source, which is what the single-partition windows here work on.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = ranked.withColumn("level", level).withColumn("open", F.col("cap") / F.col("weight") >= F.col("level"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how often the mix takes each document.

    A source's repetition rate is its target over its size.  Each document is
    taken floor(rate) times, and once more if its hash with ``seed`` falls
    below the fraction, so reruns agree and no source sits in one task.  The
    targets are written first: Spark then knows their size and sends them to
    the texts, instead of shuffling texts by source, unless they are many.
    Returns one row per input row: ``row`` (a struct of its columns), ``size``
    in words, ``source_size``, ``target`` and ``copies``.  A null text has no
    words; null is a source of its own, the last in order; a source without
    words has target 0 and its documents are not taken.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text, source = F.col(f"row.`{text_col}`"), F.col(f"row.`{source_col}`")
    draw = F.pmod(F.xxhash64(F.lit(seed), f"row.`{id_col}`", F.xxhash64(text)), F.lit(2**40)) / F.lit(2.0**40)
    sized = whole.select("row", source.alias("source"), F.coalesce(
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
    stored = f"{new_work_dir(docs.sparkSession, 'source-mix')}/targets"
    source_targets(sized, weights, max_repeats).withColumnRenamed("source", "of").write.parquet(stored)
    targets = docs.sparkSession.read.parquet(stored)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))).otherwise(0.0)
    return (sized.join(targets, sized["source"].eqNullSafe(targets["of"]))
            .select("row", "size", "source_size", "target",
                    (F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")).alias("copies")))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
