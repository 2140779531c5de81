"""Packing documents into training sequences of a fixed number of tokens.

Pieces are dealt by hash into groups of bounded size.  Each group is packed by
best fit and improved by local search: moves and swaps between underfull
sequences that raise the sum of squared fills, until sequences fall empty.
Sequences still loose meet those of other groups in further rounds, until one
saves no sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.tokens import encoded_slices, encoder, load_tokenizer
from fieldops.session import new_work_dir

SEQUENCE_TOKENS = 4096
END_ID = 1

GROUP_PIECES = 100_000

# A sequence with more than this share of its room left goes to a further round.
LOOSE = 1 / 128

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, into the fullest bin with room for it."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bit = [1 << r for r in range(capacity + 1)]
    rooms = n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= bit[room]
        else:
            b, room, n_bins = n_bins, capacity, n_bins + 1
        bins[i] = b
        with_room[room - length].append(b)
        rooms |= bit[room - length]
    return bins


def swappable(lengths: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """For each size up to the capacity, whether one of the items is shorter and
    its bin has room for the difference."""
    first, past = (np.bincount(x, minlength=capacity + 2) for x in (lengths + 1, lengths + room + 1))
    return np.cumsum(first - past) > 0


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moves, one-for-one and two-for-one swaps.

    The emptiest bin gives: an item moves to a bin with room, or one or two of
    its items trade places with a shorter one elsewhere.  Items of one length are
    alike, so two of each stand for all pairs.  Every step makes a
    fuller bin fuller, so squared fill rises and the search ends.  It is over
    when the total length needs all bins left, or when the fuller bins have
    less room together than the next one to give holds.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    surplus = int((fill > 0).sum() - -(-int(lengths.sum()) // capacity))
    for giver in np.argsort(fill, kind="stable").tolist():
        if surplus <= 0 or (capacity - fill[fill >= fill[giver]]).sum() < fill[giver]:
            break
        if not fill[giver]:
            continue
        while fill[giver]:
            own = np.flatnonzero(bins == giver)
            own = own[np.argsort(-lengths[own], kind="stable")]
            own = own[np.r_[True, True, lengths[own][2:] != lengths[own][:-2]][:len(own)]]
            room = capacity - fill
            room[giver] = 0
            room[fill < fill[giver]] = 0
            others = np.flatnonzero(room[bins] > 0)
            swaps = swappable(lengths[others], room[bins[others]], capacity)
            first, second = np.triu_indices(len(own), 1)
            alone = np.flatnonzero((lengths[own] <= room.max()) | swaps[lengths[own]])
            paired = np.flatnonzero(swaps[lengths[own[first]] + lengths[own[second]]])
            if len(alone):
                offer = own[alone[:1]]
            elif len(paired):
                offer = own[[first[paired[0]], second[paired[0]]]]
            else:
                break
            size = int(lengths[offer].sum())
            if len(offer) == 1 and (fits := np.flatnonzero(room >= size)).size:
                to, back = fits[np.argmin(room[fits])], None
            else:
                gain = size - lengths[others]
                back = others[np.argmax(np.where((gain > 0) & (gain <= room[bins[others]]), gain, 0))]
                to = bins[back]
            bins[offer] = to
            fill[to] += size
            fill[giver] -= size
            if back is not None:
                bins[back] = giver
                fill[to] -= lengths[back]
                fill[giver] += lengths[back]
        surplus -= int(fill[giver] == 0)
    return bins


def _pieces(batches: Iterator[pa.RecordBatch], model, kind: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(model.value, kind)
    for batch in batches:
        for lo, hi, ids, ends in encoded_slices(batch.column(1), encode):
            # Put the end id after each text's ids, then cut at every text and every full sequence.
            ids = np.insert(ids.astype("<u4"), ends[1:], END_ID)
            ends = ends + np.arange(len(ends))
            counts = -(-np.diff(ends) // capacity)
            row = np.repeat(np.arange(hi - lo), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = ends[row] + piece * capacity
            last = np.minimum(first + capacity, ends[row + 1])
            data = memoryview(ids).cast("B")
            crc = [zlib.crc32(data[4 * i:4 * j]) for i, j in zip(first.tolist(), last.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(piece * capacity), pa.array(last - first), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])


def _in_group(capacity: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _packed(table, capacity, turn)


def _packed(table: pa.Table, capacity: int, turn: int) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    lengths = table["length"].to_numpy()
    bins = local_search(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    run = np.cumsum(lengths[order]) - lengths[order]
    starts = np.r_[True, bins[order][1:] != bins[order][:-1]]
    offset = np.empty(len(lengths), np.int64)
    offset[order] = run - np.repeat(run[starts], np.diff(np.r_[np.flatnonzero(starts), len(order)]))
    room = capacity - np.bincount(bins, lengths)
    group = int(table["pack_group"][0].as_py())
    return table.select(["doc_id", "piece", "start", "length", "ids_crc32"]).append_column(
        "sequence_id", pa.array((turn << 52) + (group << 18) + bins)).append_column(
        "offset", pa.array(offset)).append_column("loose", pa.array(room[bins] > LOOSE * capacity))


def pack_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place whole documents into as few sequences as possible.

    A document's tokens are its text's ids and an end id; only a document
    longer than a sequence is cut.  Returns one row per piece: ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``.  A null or empty text is
    the end id alone.  Repeated rows and rows without an id are packed like
    any other; an empty table gives no rows.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    model, kind, _ = load_tokenizer(spark, tokenizer_path)
    work = new_work_dir(spark, "packing")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.mapInArrow(lambda it: _pieces(it, model, kind, capacity), _PIECES).write.parquet(f"{work}/pieces")
    left, packed, before = spark.read.parquet(f"{work}/pieces"), [], None
    for turn in count():
        groups = max(1, -(-left.count() // GROUP_PIECES))
        dealt = left.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups)))
        (dealt.groupBy("pack_group")
         .applyInArrow(_in_group(capacity, turn), f"{_PIECES}, sequence_id long, offset long, loose boolean")
         .write.parquet(f"{work}/round-{turn}"))
        result = spark.read.parquet(f"{work}/round-{turn}")
        used = result.groupBy("loose").agg(F.count_distinct("sequence_id").alias("n")).collect()
        if before is not None and sum(r.n for r in used) >= before:
            break
        packed.append(result)
        before = sum(r.n for r in used if r.loose)
        if groups == 1 or not before:
            break
        left = result.where("loose").select("doc_id", "piece", "start", "length", "ids_crc32")
    # What a later round packed anew counts there.
    out = packed[-1]
    for earlier in packed[:-1]:
        out = out.unionByName(earlier.where("not loose"))
    return out.drop("loose")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
