"""Groups of linked rows at scale: bounded tiles, spanning links, components.

Rows that may be linked share a key.  Comparing a key's rows needs them
together, but a key can hold a third of all rows, and a group of copies must
not be written out as all its pairs.  So a large group is split into blocks,
each two blocks meet in a task of bounded size, and a task returns only the
links that hold its rows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.session import work_root

LINKS = "a long, b long"

# Places of the table by which scans pass over rows that no later join wants: a
# prime, close to 2^26, so the table has 8 MB however many ids there are.
FILTER_PLACES = 67_108_859


def tiled(df: DataFrame, key: str, row_id: str, blocks: Column) -> DataFrame:
    """Give each row a ``tile`` for every task in which its group's rows meet.

    ``blocks`` is the number of blocks of the row's group.  One block is one
    tile; otherwise there is a tile for each two blocks, so that any two rows
    of the group share a tile.  ``block`` is the row's own block in it, and
    ``inner`` says in which one of a block's tiles its own pairs count.  Rows
    come out sorted by tile.
    """
    n = F.greatest(blocks.cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64(F.col(row_id), F.lit(7)), n).cast("int")
    others = F.when(n == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), n - 1), lambda j: j != own))
    return (df.withColumn("_other", F.explode(others))
            .withColumn("tile", F.xxhash64(key, F.least(own, "_other"), F.greatest(own, "_other")))
            .withColumn("block", own).withColumn("inner", F.col("_other") == (own + 1) % n)
            .drop("_other")
            .repartition("tile").sortWithinPartitions("tile", row_id))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join batches sorted by ``key`` so that no group is cut; yields a table
    and the offsets of its groups."""
    def groups(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table[key].to_numpy()
        return table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if batch.column(batch.schema.get_field_index(key))[-1] == held[key][0]:
            continue
        keys = held[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        yield groups(held.slice(0, cut))
        held = held.slice(cut)
    if held is not None:
        yield groups(held)


def gather(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each row's group, where ``linked(i, rest)`` says which of
    ``rest`` are linked with row ``i``.  A row leaves ``rest`` once it is
    reached, so a dense group costs about as much as its size, not its square."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        open_rows = [start]
        while open_rows and len(rest):
            hit = linked(open_rows.pop(), rest)
            if hit.any():
                root[rest[hit]] = start
                open_rows.extend(rest[hit].tolist())
                rest = rest[~hit]
    return root


def links_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (a, b).

    Alternating stars: every row hands its larger neighbours, then its smaller
    ones, to the smallest neighbour, until nothing changes.  The number of
    steps grows with the logarithm of the longest chain.  Each step is kept in
    the shared checkpoint folder, so a lost executor costs one step.
    """
    work_root(links.sparkSession)

    def signature(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = signature(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct(F.col("u"), F.col("m").alias("v")))).alias("p"))
                 .select("p.u", "p.v").where("u <> v").distinct().checkpoint())
        after = signature(pairs)
        if after == before:
            break
        before = after
    return (pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("id"), F.col("v").alias("component")))
            .distinct())


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each place that some ``id`` falls on, gathered as bitmaps.

    Its size is fixed.  With many more ids than places it lets ever more rows
    through, which costs time but no results, as an exact join follows.
    """
    place = F.pmod(F.col("id"), F.lit(FILTER_PLACES)) + 1
    maps = (ids.groupBy(F.bitmap_bucket_number(place).alias("number"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((FILTER_PLACES // 32768 + 1, 4096), np.uint8)
    for row in maps:
        table[row.number - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def may_hold(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False for ids that are surely not in the filter."""
    place = ids % FILTER_PLACES
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
