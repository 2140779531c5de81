"""Line de-duplication against SQL over the same rows; source mixing by its rules."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from fieldops.llm import mixing, repeated_lines


def by_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(repeated_lines.KEPT_LINES_SQL).fetchall())


def test_lines_match_sql(spark, sf_small):
    got = sorted(map(tuple, repeated_lines.documents_without_repeats(spark, sf_small).collect()))
    assert got == by_sql(f"{sf_small}/documents.parquet")
    assert any(row[2] for row in got)


def test_lines_of_odd_texts(spark):
    rows = [(3, " The same LINE here\nthe same line here\nshort\n", "a"), (5, "x\n\tthe SAME line here \nshort", "b"),
            (7, None, None), (8, "", "c"), (9, "École des lignes\nécole des lignes", "d"),
            (11, "École des lignes", "e"), (None, "the same line here\nown words stay", "f"), (5, "x\n\tthe SAME line here \nshort", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, places string")
    for batches in (1, 4):
        out = repeated_lines.drop_repeated_lines(df, batches=batches)
        got = sorted((r.row.doc_id or 99, r.kept_text, r.n_lines, r.n_dropped) for r in out.collect())
        assert got == [(3, " The same LINE here\nthe same line here\nshort\n", 4, 0), (5, "x\nshort", 3, 1), (5, "x\nshort", 3, 1),
                       (7, "", 1, 0), (8, "", 1, 0), (9, "École des lignes\nécole des lignes", 2, 0), (11, "", 1, 1),
                       (99, "own words stay", 2, 1)]
    assert repeated_lines.drop_repeated_lines(df.limit(0)).count() == 0


def test_targets_reshare_what_small_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 60), ("a", 40), ("b", 10), ("c", 890), (None, 0)], "source string, size long")
    got = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sizes).collect()}
    # Of 1000 words b can give 30 and null nothing; a and c share 970 as 1 to 3, but a and c stop at 300 and 2670.
    assert got == {"a": (100, 242.5), "b": (10, 30.0), "c": (890, 727.5), None: (0, 0.0)}


def test_mix_follows_targets(spark, sf_small):
    out = mixing.mixed_documents(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "source"), "doc_id")
    assert out.where("taken > 3 * size or taken % greatest(size, 1) <> 0").count() == 0
    totals = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                       F.sum("size").alias("size"), F.first("source_size").alias("said")).collect()
    assert sum(r.size for r in totals) == round(sum(r.target for r in totals)) and all(r.size == r.said for r in totals)
    assert abs(sum(r.taken for r in totals) / sum(r.target for r in totals) - 1) < 0.1
    assert mixing.mixed_documents(spark, sf_small).exceptAll(mixing.mixed_documents(spark, sf_small)).count() == 0


def test_mix_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, 1), (None, "a b", None, 2), (2, "", "x", 3)],
                               "doc_id long, text string, source string, size long")
    rows = mixing.mix_sources(df).collect()
    assert sorted(r["size"] for r in rows) == [0, 0, 2] and sum(r["size"] * r.copies for r in rows) == 2
    assert mixing.mix_sources(df.limit(0)).count() == 0
