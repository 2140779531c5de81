"""Near-duplicate vectors by hashing to the E8 lattice, confirmed by cosine.

Unit vectors are projected to eight dimensions, several times over, and each
projection is decoded to its nearest points of the E8 lattice.  Vectors that
share a lattice point in any table are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.linking import LINKS, components, gather, links_batch, tiled, whole_groups
from fieldops.llm.vectors import distinct_vectors, matrix, unit
from fieldops.llm.words import mix
from fieldops.session import new_work_dir

TABLES = 20
# Length of a unit vector's projection in lattice units, about.
SCALE = 7.0
# Lattice points next to a vector's projection that it is also kept under.
PROBES = 3
BLOCK = 2048

# Candidates are compared on 8-bit components, which may be off by this much.
ROUNDING = 0.03


def _even(x: np.ndarray, ranks: int) -> np.ndarray:
    """The nearest points of D8 (integers with an even sum): the rounded point
    with the one component corrected that costs least, then the next ones."""
    near = np.rint(x)
    off = x - near
    odd = near.sum(-1) % 2 != 0
    worst = np.argsort(-np.abs(off), -1)
    out = np.repeat(near[:, None, :], ranks, 1)
    rows = np.arange(len(x))
    for r in range(ranks):
        at = worst[:, r]
        step = np.where(off[rows, at] >= 0, 1.0, -1.0)
        out[rows, r, at] += np.where(odd, step, 0)
        if r:  # an even point's neighbours differ in two components
            top = worst[:, 0]
            out[rows, r, at] += np.where(odd, 0, step)
            out[rows, r, top] += np.where(odd, 0, np.where(off[rows, top] >= 0, 1.0, -1.0))
    return out


def lattice_points(x: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """The nearest E8 points of each row, times two to be whole: E8 is D8 and
    D8 shifted by one half."""
    points = np.concatenate([2 * _even(x, probes), 2 * _even(x - 0.5, probes) + 1], 1)
    distance = ((points / 2 - x[:, None, :]) ** 2).sum(-1)
    return np.take_along_axis(points, np.argsort(distance, 1)[:, :probes, None], 1).astype(np.int64)


def cells(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """A key for each table and near lattice point of each unit vector."""
    rng, out = np.random.default_rng(8), []
    for table in range(tables):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], 8)))[0] if vectors.shape[1] >= 8 else rng.normal(
            size=(vectors.shape[1], 8)) / np.sqrt(8)
        shrink = np.sqrt(vectors.shape[1] / 8) if vectors.shape[1] >= 8 else 1.0
        points = lattice_points(vectors @ axes * shrink * SCALE / np.sqrt(8) + rng.uniform(0, 1, 8))
        key = np.full(points.shape[:2], table + 1, np.uint64)
        for j in range(8):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + points[:, :, j].astype(np.uint64))
        out.append(key)
    return np.concatenate(out, 1).view(np.int64)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in np.unique(batch.column(1).value_lengths().to_numpy()):
            part = batch.filter(pa.array(batch.column(1).value_lengths().to_numpy() == width))
            vectors = unit(matrix(part.column(1)))
            keys = cells(vectors)
            small = np.rint(vectors * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([v.tobytes() for v in small], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.reshape(-1)))],
                ["first_id", "small", "cells"])


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_groups(batches, "tile"):
        ids, small = table["first_id"].to_numpy(), table["small"].to_pylist()
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            if hi - lo < 2 or len({len(s) for s in small[lo:hi]}) > 1:
                continue
            own = unit(np.frombuffer(b"".join(small[lo:hi]), np.int8).reshape(hi - lo, -1).astype(np.float32))
            if hi - lo <= 256 and not (np.triu(own @ own.T, 1) >= least).any():
                continue
            root = gather(hi - lo, lambda i, rest: own[rest] @ own[i] >= least)
            away = root != np.arange(hi - lo)
            yield links_batch(ids[lo:hi][away], ids[lo:hi][root[away]])


def _counted(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Exact links within each tile: how many other vectors each row is linked
    with, and one link to hold it to its group."""
    for table, offsets in whole_groups(batches, "tile"):
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        block, inner = table["block"].to_numpy(), table["inner"].to_numpy(zero_copy_only=False)
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            own = unit(matrix(table["vector"].slice(lo, hi - lo)))
            at, weight = block[lo:hi], copies[lo:hi].astype(float)
            count = np.zeros(hi - lo)
            for i in range(0, hi - lo, 512):
                near = own[i:i + 512] @ own.T >= cosine
                near[np.arange(len(near)), np.arange(i, i + len(near))] = False
                counts = (at[i:i + 512, None] != at) | inner[lo:hi][i:i + 512, None]
                count[i:i + 512] = (near & counts) @ weight
            root = gather(hi - lo, lambda i, rest: own[rest] @ own[i] >= cosine)
            yield pa.RecordBatch.from_arrays([pa.array(ids[lo:hi]), pa.array(ids[lo:hi][root]), pa.array(count.astype(np.int64))],
                                             ["a", "b", "n"])


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly, copies included.
    Null, zero and non-finite vectors link with nothing, and vectors of another
    length are never alike.  A row without an id has no component.  Rows that
    repeat an id count once.  Other columns are not looked at.

    Lattice cells name candidates; then every candidate group is compared in
    full, in double precision, in tiles of bounded size.
    """
    spark = table.sparkSession
    work = new_work_dir(spark, "vector-duplicates")
    vectors, members = distinct_vectors(table, id_col, vector_col)
    vectors.write.parquet(f"{work}/vectors")
    vectors = spark.read.parquet(f"{work}/vectors")
    vectors.select("first_id", "vector").mapInArrow(
        _cells, "first_id long, small binary, cells array<long>").write.parquet(f"{work}/cells")
    placed = spark.read.parquet(f"{work}/cells")
    keyed = placed.select("first_id", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = keyed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    meeting = keyed.join(shared, "cell").join(placed.select("first_id", "small"), "first_id")
    candidates = tiled(meeting, "cell", "first_id", F.ceil(F.col("n") / BLOCK)).select("tile", "first_id", "small")
    alike = components(candidates.mapInArrow(lambda it: _alike(it, cosine - ROUNDING), LINKS))
    sizes = alike.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    groups = alike.join(sizes, "component").withColumnRenamed("id", "first_id").join(vectors, "first_id")
    tiled(groups, "component", "first_id", F.col("blocks")).select("tile", "block", "inner", "first_id", "copies", "vector").mapInArrow(
        lambda it: _counted(it, cosine), LINKS + ", n long").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    linked = components(links.select("a", "b")).withColumnRenamed("id", "first_id")
    answers = (vectors.select("first_id", "copies").join(counts, "first_id", "left").join(linked, "first_id", "left")
               .select("first_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"))
    ids = table.select(F.col(id_col).cast("long").alias("vec_id"))
    return (ids.join(members.join(answers, "first_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "first_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings grouped by cosines of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
