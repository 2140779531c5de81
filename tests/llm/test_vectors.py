"""Vector de-duplication and search against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from fieldops.llm.lattice_duplicates import near_duplicate_vectors
from fieldops.llm.neighbour_search import nearest_neighbours

ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, []),
       (905, [float("inf")] + [1.0] * 15)]


def sample(seed=4):
    """Random unit vectors, a group within small angles, scaled and exact copies."""
    rng = np.random.default_rng(seed)
    plain = rng.normal(size=(150, 16))
    centre = rng.normal(size=16)
    near = centre + 0.25 * rng.normal(size=(60, 16))
    return np.concatenate([plain, near, plain[:20], plain[20:30] * 1e-3, np.repeat(plain[40:41], 30, 0)])


def brute_force(x, cosine):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        low = np.minimum(group, np.where(near, group[None, :], len(x)).min(1))
        if (low == group).all():
            return near.sum(1), group
        group = low


def test_links_match_brute_force(spark):
    x = sample()
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + ODD
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS component", "2 AS n")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    links, group = brute_force(x, 0.9)
    assert got == {i: (links[i], group[i], group[i] == i) for i in range(len(x))} | {i: (0, i, True) for i, _ in ODD}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("fieldops.llm.lattice_duplicates.BLOCK", 16)
    x = sample(5)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    links, group = brute_force(x, 0.9)
    assert got == {i: (links[i], group[i]) for i in range(len(x))}


def test_neighbours_match_brute_force(spark):
    x = np.concatenate([sample(6), sample(7) * np.linspace(0.5, 2, 270)[:, None]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [o for o in ODD if o[1] != []],
                               "vec_id long, embedding array<double>").selectExpr("*", "1 AS shard", "2 AS query")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 9 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, len(x), 9))
    right = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        assert len(found) == 10 and all(abs(score[v] - s) < 1e-9 for v, s in found)
        right += len({v for v, _ in found} & set(np.lexsort((np.arange(len(x)), -score))[:10].tolist()))
    assert right >= 0.97 * 10 * len(got)


def test_fewer_rows_than_neighbours(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)] + [(9, None)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(df, df.where("vec_id in (0, 9)")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
