"""Hard negatives and whitening against brute force on small, odd tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fieldops.llm.hard_negatives import exact_scores, mine_hard_negatives
from fieldops.llm.whitening import whiten


def test_scores_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for width, largest in ((1, 3), (64, 200), (64, 2**22), (1500, 2**20)):
        a, b = rng.integers(-largest, largest, (5, width)), rng.integers(-largest, largest, (7, width))
        assert (exact_scores(a.astype(np.float32), b.astype(np.float32)) == a @ b.T).all()
    assert (exact_scores(np.full((1, 64), 2**23 - 1, np.float32), np.full((1, 64), -2**23, np.float32))
            == -64 * 2**23 * (2**23 - 1)).all()


def hard_negatives_by_brute_force(x, labels):
    x = np.floor(256 * x).astype(np.int64)
    rows = []
    for a in range(0, len(x), 10):
        score = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            close = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            rows += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(close[:5], 1)]
    return sorted(tuple(map(int, r)) for r in rows)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fieldops.llm.hard_negatives.BLOCK_ROWS", 37)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4, 8))[rng.integers(0, 4, 200)] + 0.3 * rng.normal(size=(200, 8))
    x[50:80] = x[50]
    labels = rng.integers(0, 3, 200)
    usable = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(300, None, 1), (310, [float("nan")] * 8, 1), (320, [None] * 8, 1), (330, x[0].tolist(), None), (None, x[0].tolist(), 1),
           (340, [1e30] * 8, 1)]
    df = spark.createDataFrame(usable + usable[:20] + odd, "vec_id long, vector array<double>, label int").selectExpr(
        "*", "1 AS score", "2 AS x", "3 AS row_block")
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == hard_negatives_by_brute_force(x, labels)
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_whitening_matches_local_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr("fieldops.llm.whitening.BLOCK_ROWS", 16)
    monkeypatch.setattr("fieldops.llm.whitening.BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(150, 6)) * [40, 30, 20, 10, 5, 0]).astype(int) + 10**6
    x = np.concatenate([x, np.repeat(x[:1], 60, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(float))]
    odd = [(900, None), (901, []), (902, [float("inf")] * 6), (903, [None] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").selectExpr("*", "1 AS index", "2 AS n", "3 AS component")
    got = whiten(df, components=5).toPandas().sort_values(["vec_id", "component"])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    strength, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    strength, vectors = strength[::-1][:5], vectors[:, ::-1][:, :5]
    want = ((n * x - total) / n) @ vectors / np.sqrt(strength)
    found = got["whitened"].to_numpy().reshape(len(x), 5)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert (got["deviation"].to_numpy().reshape(-1, 5) == ((n * x - total) ** 2).sum(1)[:, None]).all()
    assert np.allclose(got["explained"].to_numpy()[:5], strength / np.cov(fit.T, bias=True).trace())
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    df = spark.createDataFrame([(1, [5.0, 5.0]), (2, [5.0, 5.0]), (3, None)], "vec_id long, vector array<double>")
    assert whiten(df).count() == 0
    assert whiten(df.limit(0)).count() == 0
