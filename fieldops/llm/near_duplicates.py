"""Near-duplicate texts by HyperMinHash sketches, confirmed on full shingle sets.

Each text's set of word shingles is hashed into 128 buckets.  A bucket keeps
its smallest hash only as a count of leading zeros and ten bits of mantissa,
two bytes in all.  Bands of five registers name candidates; an estimate of the
Jaccard similarity, corrected for registers that agree by chance, thins them;
what remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.hot_keys import left_join_spread
from fieldops.llm.linking import LINKS, components, gather, id_filter, links_batch, may_hold, tiled, whole_groups
from fieldops.llm.words import Words, find_words, mix, text_slices
from fieldops.session import new_work_dir

BUCKETS = 128
MANTISSA_BITS = 10
BAND = 5

# Registers of two unrelated sets agree when leading zeros and mantissa agree.
CHANCE = 2.0 ** -MANTISSA_BITS / 3

# A pair goes on to the full sets if its estimate is at most this far below the
# similarity asked for: five standard errors of 128 registers.
MARGIN = 0.17

BUCKET_ROWS = 2048
TILE_SHINGLES = 2_000_000

_SKETCH = "doc_id long, n_shingles long, d1 long, d2 long, registers binary, bands array<long>"


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the texts' offsets.

    A text of fewer than ``k`` words has one shingle, its whole sequence; one
    without words has none.
    """
    n_words = np.diff(words.offsets)
    n_raw = np.where(n_words >= k, n_words - k + 1, np.minimum(n_words, 1))
    ends = np.cumsum(n_raw)
    heads = ends - n_raw
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for width in np.unique(np.minimum(n_words, k)):
        texts = np.flatnonzero(np.minimum(n_words, k) == width)
        if width == 0:
            continue
        count = n_raw[texts]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = np.repeat(words.offsets[texts], count) + step
        joined = np.full(len(first), np.uint64(width), np.uint64)
        for j in range(int(width)):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words.hashes[first + j])
        out[np.repeat(heads[texts], count) + step] = joined
    for lo, hi in zip(heads[n_raw > 1], ends[n_raw > 1], strict=True):
        out[lo:hi].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[heads[n_raw > 0]] = True
    kept = np.r_[0, np.cumsum(new)]
    return out[new], np.r_[0, kept[ends]] if len(ends) else np.zeros(1, np.int64)


def registers(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BUCKETS`` registers per set; an empty bucket borrows the
    register of another one, chosen alike for all sets."""
    n = np.diff(offsets)
    out = np.zeros((len(n), BUCKETS), np.uint16)
    full = np.zeros((len(n), BUCKETS), bool)
    row = np.repeat(np.arange(len(n)), n)
    bucket = (sets >> np.uint64(57)).astype(np.int64)
    least = np.ones(len(sets), bool)
    least[1:] = (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1])
    row, bucket = row[least], bucket[least]
    fraction, exponent = np.frexp((sets[least] << np.uint64(7)).astype(np.float64))
    zeros = np.minimum(64 - exponent, 58)
    mantissa = np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0).astype(np.int64)
    out[row, bucket] = (zeros << MANTISSA_BITS) | np.minimum(mantissa, 2**MANTISSA_BITS - 1)
    full[row, bucket] = True
    rows, empty = np.nonzero(~full & (n > 0)[:, None])
    attempt = 1
    while len(rows):
        at = (mix((empty * 65536 + attempt).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
        found = full[rows, at]
        out[rows[found], empty[found]] = out[rows[found], at[found]]
        rows, empty = rows[~found], empty[~found]
        attempt += 1
    return out


def _sketches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    n_bands = BUCKETS // BAND
    for batch in batches:
        for lo, hi, data, text_offsets in text_slices(batch.column(1)):
            sets, offsets = shingles(find_words(data, text_offsets), k)
            n = np.diff(offsets)
            regs = registers(sets, offsets)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(sets ^ np.uint64(salt)))] for salt in (11, 13)]
            digests = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            keys = np.repeat(np.arange(n_bands, dtype=np.uint64)[None, :], hi - lo, 0)
            for j in range(BAND):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + regs[:, j:n_bands * BAND:BAND])
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (hi - lo + 1) * n_bands, n_bands), pa.int32()),
                pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(n, pa.int64()), *map(pa.array, digests),
                 pa.array([r.tobytes() for r in regs], pa.binary()), bands],
                ["doc_id", "n_shingles", "d1", "d2", "registers", "bands"])


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between sets of a tile whose corrected estimate reaches ``least``."""
    for table, offsets in whole_groups(batches, "tile"):
        ids = table["doc_id"].to_numpy()
        regs = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)

        def estimate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return ((x == y).mean(axis=-1) - CHANCE) / (1 - CHANCE)

        pairs = offsets[:-1][np.diff(offsets) == 2]
        good = pairs[estimate(regs[pairs], regs[pairs + 1]) >= least]
        a, b = [ids[good]], [ids[good + 1]]
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            if hi - lo > 2:
                own, own_ids = regs[lo:hi], ids[lo:hi]
                root = gather(hi - lo, lambda i, rest: estimate(own[rest], own[i]) >= least)
                away = root != np.arange(hi - lo)
                a.append(own_ids[away])
                b.append(own_ids[root[away]])
        yield links_batch(np.concatenate(a), np.concatenate(b))


def _full_sets(batches: Iterator[pa.RecordBatch], k: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(wanted, batch.column(0).to_numpy())))
        for lo, hi, data, text_offsets in text_slices(batch.column(1)):
            sets, offsets = shingles(find_words(data, text_offsets), k)
            blobs = [sets[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(blobs, pa.binary())],
                                             ["doc_id", "shingles"])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """First member of each set's group, linking two sets if their intersection
    is at least ``percent`` hundredths of their union."""
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(int(flat.max()) + 1, bool)
    state = {"rest": None}

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if state["rest"] is None or len(state["rest"]) != len(rest):
            n = size[rest]
            heads = np.cumsum(n) - n
            at = np.arange(n.sum()) - np.repeat(heads - (ends[rest] - n), n)
            state.update(rest=rest, flat=flat[at], heads=heads)
        own = flat[ends[i] - size[i]:ends[i]]
        mark[own] = True
        common = np.add.reduceat(mark[state["flat"]], state["heads"], dtype=np.int64)
        mark[own] = False
        return 100 * common >= percent * (size[rest] + size[i] - common)

    return gather(len(sets), linked)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_groups(batches, "tile"):
        ids, blobs = table["doc_id"].to_numpy(), table["shingles"]
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            own = ids[lo:hi]
            root = link_sets([np.frombuffer(b.as_buffer(), np.uint64) for b in blobs[lo:hi]], percent)
            away = root != np.arange(hi - lo)
            if away.any():
                yield links_batch(own[away], own[root[away]])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose word shingles overlap by ``percent`` hundredths or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` marks the row of that id.  A null or wordless text
    has no shingles and no links.  Rows that repeat an id get the same answer
    if their texts agree; rows without an id are left out of all groups and
    have no component.  Other columns are not looked at.

    Texts with equal sets are one class from the start, so a group of copies
    costs one row however large it is.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    work = new_work_dir(spark, "near-duplicates")
    sketches = _written(spark, texts.mapInArrow(lambda it: _sketches(it, words), _SKETCH), f"{work}/sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")

    classes = usable.groupBy("d1", "d2", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = (usable.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", "registers", "bands", "n_shingles").dropDuplicates(["doc_id"]))
    keyed = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    meeting = (keyed.join(shared, "band").join(firsts.select("doc_id", "registers"), "doc_id"))
    candidates = tiled(meeting, "band", "doc_id", F.ceil(F.col("n") / BUCKET_ROWS)).select("tile", "doc_id", "registers")
    alike = components(candidates.mapInArrow(lambda it: _alike(it, percent / 100 - MARGIN), LINKS))

    alike = _written(spark, alike.join(firsts.select(F.col("doc_id").alias("id"), "n_shingles"), "id"), f"{work}/alike")
    load = alike.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("blocks"))
    members = alike.join(load, "component").select(F.col("id").alias("doc_id"), "component", "blocks")
    wanted = spark.sparkContext.broadcast(id_filter(alike))
    sets = texts.where("doc_id is not null").mapInArrow(
        lambda it: _full_sets(it, words, wanted.value), "doc_id long, shingles binary").join(members, "doc_id")
    confirmed = tiled(sets, "component", "doc_id", F.col("blocks")).select("tile", "doc_id", "shingles")
    linked = components(confirmed.mapInArrow(lambda it: _confirmed(it, percent), LINKS))

    by_class = classes.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "d1", "d2", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    documents = sketches.select("doc_id", "d1", "d2", "n_shingles")
    return (left_join_spread(documents, by_class, ["d1", "d2", "n_shingles"], "doc_id")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by three-word shingles with at least 85% in common."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
