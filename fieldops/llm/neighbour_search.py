"""Nearest neighbours by a neighbour graph (NN-descent) and greedy search.

Vectors are dealt into shards of bounded size.  In each shard every vector
starts with random neighbours; a join of neighbours with their neighbours then
proposes better ones, again and again, until hardly any list changes.  Queries
walk every shard's graph from a few starting points towards nearer vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.vectors import distinct_vectors, matrix
from fieldops.session import new_work_dir

SHARD_VECTORS = 12_000
NEIGHBOURS = 30
# Neighbours that list a vector without being listed by it, which it also looks at.
BACKWARD = 15
# Rounds end once fewer than this share of all neighbours change.
SETTLED = 0.02

QUERY_BLOCK = 2048
# Vectors a search keeps in view; more find more neighbours and take longer.
BEAM = 320
STARTS = 32
# Vectors a search moves on from in each step.
STRIDE = 4

_LINKS = "shard int, node short, near array<short>, around array<short>, changed long"


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes them all equally long, so that
    the nearest in angle has the largest inner product with a query."""
    x = vectors / longest
    return np.hstack([x, np.sqrt(np.maximum(1 - (x**2).sum(1), 0))[:, None]]).astype(np.float32)


def scores_of(x: np.ndarray, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of ``rows[i]`` with each ``x[candidates[i]]``; -inf for no candidate (-1)."""
    out = np.einsum("id,icd->ic", rows, x[candidates])
    out[candidates < 0] = -np.inf
    return out


def best_of(x: np.ndarray, candidates: np.ndarray, first: int, k: int) -> np.ndarray:
    """The ``k`` best distinct candidates of each node from ``first`` on; -1 for none."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    nodes = np.arange(first, first + len(candidates))
    candidates[candidates == nodes[:, None]] = -1
    score = scores_of(x, x[nodes], candidates)
    top = np.argpartition(-score, min(k, score.shape[1] - 1), 1)[:, :k]
    near = np.take_along_axis(candidates, top, 1)
    return np.where(np.isneginf(np.take_along_axis(score, top, 1)), -1, near)


def linked_rows(shard: int, near: np.ndarray, changed: int, seed: int) -> pa.Table:
    """Each node's neighbours, and those around it: also some that list it."""
    n, k = near.shape
    node, other = np.repeat(np.arange(n), k), near.reshape(-1)
    order = np.random.default_rng(seed).permutation(np.flatnonzero(other >= 0))
    order = order[np.argsort(other[order], kind="stable")]
    node, other = node[order], other[order]
    rank = np.arange(len(other)) - np.searchsorted(other, other)
    back = np.full((n, BACKWARD), -1)
    back[other[rank < BACKWARD], rank[rank < BACKWARD]] = node[rank < BACKWARD]
    lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * x.shape[1], pa.int32()), pa.array(x.reshape(-1).astype(np.int16)))
    return pa.table([pa.array(np.full(n, shard), pa.int32()), pa.array(np.arange(n), pa.int16()), lists(near),
                     lists(np.hstack([near, back])), pa.array(np.r_[changed, np.zeros(n - 1)].astype(np.int64))],
                    ["shard", "node", "near", "around", "changed"])


def _first_links(longest: float) -> Callable[[pa.Table], pa.Table]:
    def start(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        x, shard = lifted(matrix(nodes["vector"]), longest), nodes["shard"][0].as_py()
        drawn = np.random.default_rng(shard).integers(0, len(x), (len(x), 3 * NEIGHBOURS))
        near = np.concatenate([best_of(x, drawn[i:i + 256], i, NEIGHBOURS) for i in range(0, len(x), 256)])
        return linked_rows(shard, near, near.size, 0)

    return start


def _better_links(longest: float, turn: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def improve(nodes: pa.Table, proposed: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        x, shard = lifted(matrix(nodes["vector"]), longest), nodes["shard"][0].as_py()
        of, lists = proposed["node"].to_numpy(), matrix(proposed["near"])
        own = proposed["own"].to_numpy()
        order = np.argsort(of, kind="stable")
        offsets = np.searchsorted(of[order], np.arange(len(x) + 1))
        near, changed, k = [], 0, lists.shape[1]
        for i in range(0, len(x), 64):
            j = min(i + 64, len(x))
            rows, width = order[offsets[i]:offsets[j]], np.diff(offsets[i:j + 1])
            found = np.full((j - i, int(width.max()), k), -1)
            found[np.repeat(np.arange(j - i), width), np.arange(len(rows)) - np.repeat(offsets[i:j] - offsets[i], width)] = lists[rows]
            best = best_of(x, found.reshape(j - i, -1), i, NEIGHBOURS)
            old = lists[rows[own[rows]]]
            changed += int((~(best[:, :, None] == old[:, None, :]).any(2) & (best >= 0)).sum())
            near.append(best)
        return linked_rows(shard, np.concatenate(near), changed, turn)

    return improve


def build_graph(nodes: DataFrame, longest: float, work: str) -> DataFrame:
    """(shard, node, near, around): the neighbour graph of each shard's ``nodes``."""
    spark = nodes.sparkSession
    nodes.groupBy("shard").applyInArrow(_first_links(longest), _LINKS).write.parquet(f"{work}/links-0")
    turn, limit = 0, nodes.count() * NEIGHBOURS * SETTLED
    while True:
        links = spark.read.parquet(f"{work}/links-{turn}")
        if turn and links.agg(F.sum("changed")).first()[0] <= limit or limit == 0:
            return links
        turn += 1
        own = links.select("shard", "node", "near", F.lit(True).alias("own"))
        via = links.select("shard", "node", F.explode("around").alias("via")).where("via >= 0")
        proposed = (via.join(links.select("shard", F.col("node").alias("via"), "near"), ["shard", "via"])
                    .select("shard", "node", "near", F.lit(False).alias("own")).unionByName(own))
        (nodes.groupBy("shard").cogroup(proposed.groupBy("shard"))
         .applyInArrow(_better_links(longest, turn), _LINKS).write.parquet(f"{work}/links-{turn}"))


def greedy_search(x: np.ndarray, around: np.ndarray, queries: np.ndarray, own: np.ndarray, beam: int) -> np.ndarray:
    """Nodes near each query, best first; -1 for none.  ``own`` is the query's own node, or -1.

    Each step moves on from the best nodes in view that have not been moved on
    from, until every node in view has.
    """
    n, q = len(x), len(queries)
    rows = np.arange(q)[:, None]
    starts = np.random.default_rng(1).integers(0, n, (q, STARTS))
    starts = np.sort(np.hstack([starts, own[:, None]]), 1)
    starts[:, 1:][starts[:, 1:] == starts[:, :-1]] = -1
    seen = np.zeros((q, n + 1), bool)
    seen[rows, starts] = True
    view = np.full((q, beam), -1)
    view[:, :min(beam, starts.shape[1])] = starts[:, :beam]
    score = scores_of(x, queries, view)
    done = view < 0
    while True:
        waiting = np.where(done, -np.inf, score)
        live = np.flatnonzero(~np.isneginf(waiting).all(1))
        if not len(live):
            return np.take_along_axis(view, np.argsort(-score, 1, kind="stable"), 1)
        at = rows[:len(live)]
        pick = np.argpartition(-waiting[live], STRIDE - 1, 1)[:, :STRIDE]
        valid = ~np.isneginf(waiting[live[:, None], pick])
        done[live[:, None], pick] = True
        new = around[np.where(valid, view[live[:, None], pick], -1)].reshape(len(live), -1)
        new = np.sort(new, 1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[live[:, None], new]] = -1
        seen[live[:, None], new] = True
        keep = np.sort(new, 1)[:, -max(int((new >= 0).sum(1).max()), 1):]
        views = np.hstack([view[live], keep])
        scores = np.hstack([score[live], scores_of(x, queries[live], keep)])
        dones = np.hstack([done[live], keep < 0])
        top = np.argpartition(-scores, beam - 1, 1)[:, :beam]
        view[live], score[live], done[live] = views[at, top], scores[at, top], dones[at, top]


def _search(longest: float, k: int, beam: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = pa.schema([("query", pa.int64()), ("first_id", pa.int64()), ("score", pa.float64())])

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not nodes.num_rows or not queries.num_rows:
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        exact, asked = matrix(nodes["vector"]), matrix(queries["asked"])
        around = np.vstack([matrix(nodes["around"]).astype(np.int64), np.full((1, NEIGHBOURS + BACKWARD), -1)])
        ids, query = nodes["first_id"].to_numpy(), queries["query"].to_numpy()
        order = np.argsort(ids)
        place = order[np.minimum(np.searchsorted(ids, query, sorter=order), len(ids) - 1)]
        own = np.where(ids[place] == query, place, -1)
        length = np.linalg.norm(asked, axis=1, keepdims=True)
        near = greedy_search(lifted(exact, longest), around, np.hstack([asked / length, np.zeros((len(asked), 1))]).astype(np.float32), own, beam)[:, :k]
        score = np.einsum("id,icd->ic", asked, exact[near])
        found = near >= 0
        return pa.table([np.repeat(query, found.sum(1)), ids[near[found]], score[found]], schema=schema)

    return search


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", beam: int = BEAM) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each query.

    ``queries`` has the ids of the rows of ``table`` to ask for; a query's own
    row is not among its neighbours, copies of it are.  Returns ``query_id,
    rank, vec_id, score``, ties to the smaller id.  Null, zero and non-finite
    vectors and rows without an id take no part; all others must be equally
    long.  Equal vectors are one node of the graph, and a row that repeats an
    id counts once.
    """
    spark = table.sparkSession
    work = new_work_dir(spark, "neighbour-search")
    vectors, members = distinct_vectors(table, id_col, vector_col)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int"))
    (dealt.withColumn("node", (F.row_number().over(Window.partitionBy("shard").orderBy("first_id")) - 1).cast("short"))
     .select("shard", "node", "first_id", "vector").write.parquet(f"{work}/nodes"))
    nodes = spark.read.parquet(f"{work}/nodes")
    longest = nodes.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    graph = build_graph(nodes, longest, work)

    wanted = members.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id")
    classes = wanted.select("first_id").distinct()
    blocks = max(1, -(-classes.count() // QUERY_BLOCK))
    asked = (classes.join(nodes.select("first_id", "vector"), "first_id")
             .select(F.col("first_id").alias("query"), F.col("vector").alias("asked"), F.pmod(F.xxhash64("first_id", F.lit(1)), F.lit(blocks)).alias("block"),
                     F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    walked = (nodes.join(graph.select("shard", "node", "around"), ["shard", "node"])
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))
    found = (walked.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(_search(longest, k + 1, beam), "query long, first_id long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")

    # No query needs more than the k + 1 smallest ids of equal vectors.
    smallest = members.withColumn("place", F.row_number().over(Window.partitionBy("first_id").orderBy("vec_id"))).where(
        F.col("place") <= k + 1).drop("place")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(smallest, "first_id").drop("first_id")
            .join(wanted.select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("query")), "query")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0"))
