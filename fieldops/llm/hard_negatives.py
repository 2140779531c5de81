"""Hard negatives for contrastive training, ranked by exact integer scores.

Components are whole numbers after scaling.  A block of anchors meets a block
of rows in one task, which multiplies the two matrices modulo several small
primes.  Residues are so small that float32 products of them are exact, and
the Chinese remainder theorem gives the signed score back.  Each task keeps only
the best rows of every anchor, so what is ranked afterwards stays small.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.vectors import matrix
from fieldops.session import new_work_dir

# Rows and anchors of a block; equal sides send the fewest copies around.
BLOCK_ROWS = 8192
# Anchors scored at a time within a block, which bounds the scratch arrays.
SLICE_ANCHORS = 64

# float32 holds every whole number up to here, and so does each sum of products.
EXACT_FLOAT = 2**24
# Dimensions multiplied at a time; more would leave room for tiny primes only.
CHUNK = 1024
# Scaled components stay below this, so that scores fit 64 bits.
LARGEST = 2**23

_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def primes_below(limit: int) -> list[int]:
    """Odd primes below ``limit``, largest first."""
    sieve = np.ones(max(limit, 3), bool)
    sieve[:3] = False
    sieve[4::2] = False
    for i in range(3, math.isqrt(limit) + 1, 2):
        if sieve[i]:
            sieve[i * i::i] = False
    return np.flatnonzero(sieve)[::-1].tolist()


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``a`` with every row of ``b`` as 64-bit
    integers.  Both hold whole numbers below ``LARGEST`` as float32."""
    largest = math.isqrt(EXACT_FLOAT // max(min(a.shape[1], CHUNK), 1))
    reach = np.sqrt(np.square(a, dtype=np.float64).sum(1).max(initial=0) * np.square(b, dtype=np.float64).sum(1).max(initial=0))
    score, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_below(2 * largest):
        residues = np.zeros(score.shape, np.int64)
        for at in range(0, a.shape[1], CHUNK):
            left, right = (np.remainder(x[:, at:at + CHUNK] + p // 2, p) - p // 2 for x in (a, b))
            residues += (left @ right.T).astype(np.int64)
        score += (residues - score) * pow(modulus, -1, p) % p * modulus
        modulus *= p
        if modulus > 2.001 * reach + 2:
            return np.where(score > modulus // 2, score - modulus, score)
    raise ValueError(f"scores of {a.shape[1]} dimensions do not fit the primes")


def best(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places of highest score; of equal scores the earlier places."""
    own = scores[places]
    if len(places) > k:
        keep = own >= np.partition(own, -k)[-k]
        places, own = places[keep], own[keep]
    return places[np.argsort(-own, kind="stable")[:k]]


def _in_blocks(choose: Callable[[np.ndarray, np.ndarray, dict, int], list[tuple]]) -> Callable[[pa.Table], pa.Table]:
    """Score a block's anchors against its rows; ``choose`` picks from one anchor's scores."""
    def scored(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        is_anchor = table["is_anchor"].to_numpy()
        anchors, rows = table.filter(pa.array(is_anchor)), table.filter(pa.array(~is_anchor))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        a, b = matrix(anchors["x"]), matrix(rows["x"])
        details = anchors.select(["vec_id", "label", "positives"]).to_pylist()
        found = []
        if len(ids):
            for lo in range(0, len(a), SLICE_ANCHORS):
                for anchor, scores in zip(details[lo:lo + SLICE_ANCHORS], exact_scores(a[lo:lo + SLICE_ANCHORS], b), strict=True):
                    for positive, score, places in choose(scores, ids, anchor, labels):
                        found += [(anchor["vec_id"], positive, score, int(ids[i]), int(scores[i])) for i in places]
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)
    return scored


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, choose: Callable) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""
    row_blocks, anchor_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_rows, n_anchors))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    columns = ["vec_id", "label", "x", "positives", "is_anchor", "row_block", "anchor_block"]
    nothing = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    left = (rows.withColumn("positives", nothing).withColumn("is_anchor", F.lit(False))
            .withColumn("row_block", block(row_blocks)).withColumn("anchor_block", each(anchor_blocks)))
    right = (anchors.withColumn("is_anchor", F.lit(True))
             .withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", each(row_blocks)))
    return (left.select(*columns).unionByName(right.select(*columns))
            .groupBy("row_block", "anchor_block").applyInArrow(_in_blocks(choose), _FOUND))


def _ranked(found: DataFrame, key: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "vector",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the exact
    inner product.  Higher scores come first, equal ones by smaller id.  The
    positives of an anchor are its first rows of the same label.  For each of
    them this returns the first rows of other labels that score at most as
    high and at least ``least_percent`` percent as high: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vec_id``.  Rows without an id or label take
    no part, nor do those whose vector is null or holds null or non-finite
    components or scaled ones of ``LARGEST`` or more.  Missing components of
    shorter vectors count as zero.  Of rows with one id, that with the smallest
    label and vector counts.  Other columns are not looked at.
    """
    spark = table.sparkSession
    work = new_work_dir(spark, "hard-negatives")
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda c: c * scale)
    whole = (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), x.alias("x"))
             .where("vec_id is not null and label is not null and x is not null")
             .where(~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST)))
             .select("vec_id", F.struct("label", F.transform("x", lambda c: F.floor(c).cast("float")).alias("x")).alias("row"))
             .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    whole.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    size = rows.agg(F.count("*").alias("n"), F.count_if(anchors).alias("n_anchors"), F.max(F.size("x")).alias("width")).first()
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0.0).cast("float"), F.lit(size.width or 0) - F.size("x"))))

    def nearest_of_label(scores: np.ndarray, ids: np.ndarray, anchor: dict, labels: np.ndarray) -> list[tuple]:
        return [(None, None, best(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives))]

    def just_below(scores: np.ndarray, ids: np.ndarray, anchor: dict, labels: np.ndarray) -> list[tuple]:
        other = labels != anchor["label"]
        return [(p["vec_id"], p["score"],
                 best(scores, np.flatnonzero(other & (scores <= p["score"]) & (scores >= -(-least_percent * p["score"] // 100))), negatives))
                for p in anchor["positives"]]

    asking = rows.where(anchors)
    nothing = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    found = _meet(rows, asking.withColumn("positives", nothing), size.n, size.n_anchors, nearest_of_label)
    own = _ranked(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    own.write.parquet(f"{work}/positives")
    own = spark.read.parquet(f"{work}/positives").withColumnRenamed("anchor_id", "vec_id")
    found = _meet(rows, asking.join(own, "vec_id"), size.n, size.n_anchors, just_below)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
