"""The language model against plain counts, the laws of probability and held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fieldops.llm import language_model as lm


def tokens(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None]


def test_counts_and_held_out_scores(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10**9, None), (None, "no id"), (10**9 + 1, " ")], "doc_id long, text string"))
    rows = lm.score_texts(docs, F.col("doc_id") % 5 == 2).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(t for i, text in texts.items() if i is None or i % 5 != 2 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own), rel_tol=1e-9)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 40, (50, 28)) * (rng.random((50, 28)) < 0.3)
    counts[:, 0] += 1
    word, context = np.nonzero(counts)
    part = lm.Part(np.arange(50, dtype=np.uint64), np.arange(28, dtype=np.uint64), word, context, counts[word, context], 0)
    customers, dishes = counts.sum(0), (counts > 0).sum(0)
    history = [lm.Totals(customers, dishes, lm.Root(dishes.sum(), 50, 50, (0.6, 0.4)))]
    (tables, root, root_tables, _), = part.sweeps(history)
    after = lm.Totals(customers, np.bincount(context, tables, 28), lm.Root(tables.sum(), root_tables.sum(), 50, (0.6, 0.4)))
    asked = np.arange(51, dtype=np.uint64)
    for c in (0, 5, 27):
        scores, _ = lm.answers(part, asked, np.arange(51), np.full(51, c), [(tables, root, root_tables, after)])
        assert math.isclose((10**scores).sum(), 1)


def test_learns_which_word_follows(spark):
    rows = [(i, "red apple green pear " * 20) for i in range(40)] + [(100, "red apple"), (101, "red pear")]
    got = {r.doc_id: r.score for r in lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101]


def test_words_that_end_alike_have_their_own_followers(spark):
    rows = [(i, ("red bud old lad " if i % 2 else "красный дом старый сад ") * 20) for i in range(40)]
    asked = ["red bud old lad", "red lad old bud", "красный дом старый сад", "красный сад старый дом"]
    got = {r.doc_id: r.score for r in lm.score_texts(
        spark.createDataFrame(rows + list(enumerate(asked, 100)), "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 2 and got[102] > got[103] + 2


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = lm.score_texts(df, F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == 0
    assert lm.score_texts(df.limit(0), F.lit(False)).count() == 0
