"""Near-duplicates against exact Jaccard similarities of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fieldops.llm.near_duplicates import near_duplicates


def exact_groups(rows, k, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if len(words) >= k else (
            {tuple(words)} if words else set())
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                lo, hi = sorted((find(a), find(b)))
                group[hi] = lo
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_of_sample_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(near_duplicates(docs, words=3, percent=85)) == exact_groups(rows, 3, 85)


def test_chains_copies_and_odd_texts(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    rows = []
    for i in range(60):  # a chain: each text differs from the one before in a few words
        base = list(base)
        base[rng.randrange(300)] = f"new{i}"
        rows.append((1000 - i, " ".join(base)))
    rows += [(i, "Same text\tover and OVER again") for i in range(40)]
    rows += [(2001, None), (2002, ""), (2003, " \n"), (2004, "one"), (2005, "ONE"), (2006, "one two"),
             (2007, "x" * 200_000), (2008, "é É"), (2009, "É É")]
    rows += [(3000 + i, " ".join(f"s{j}" for j in range(i, i + 9))) for i in range(4)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("clash"))
    got = near_duplicates(df, words=3, percent=85)
    assert found(got) == exact_groups(rows, 3, 85)
    assert got.where("kept <> (doc_id = component_id)").count() == 0


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = near_duplicates(df).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, False), (1, 1, True), (1, 1, True)]
