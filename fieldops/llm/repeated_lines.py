"""Removing lines that other documents already hold, in DataFrame operations.

The index of known lines is a set of runs: tables of 128-bit line hashes,
bucketed and sorted by hash.  Documents come in batches in order of id.  Each
batch merge-anti-joins the runs, which are read without a shuffle, and adds its
new hashes as a run of its own.  Two runs of one level are compacted into one
of the next, so there are few runs however many batches came before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.session import new_work_dir

MIN_CHARS = 10
BATCHES = 4

WHITE_SPACE = " \t\n\x0b\x0c\r"

# What batch_lines keeps of a line, next to its document's id and text hash.
_HASHES = ("h1", "h2")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else; ``lower`` does that where all is ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


@dataclass
class LineRuns:
    """The runs of known line hashes, with the level of each."""

    spark: SparkSession
    path: str
    buckets: int
    runs: list[tuple[int, str]] = field(default_factory=list)

    def known(self) -> list[DataFrame]:
        return [self.spark.table(name) for _, name in self.runs]

    def _write(self, hashes: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (hashes.select(*_HASHES).repartition(self.buckets, *_HASHES)
         .write.bucketBy(self.buckets, *_HASHES).sortBy(*_HASHES)
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        self.runs.append((level, name))

    def add(self, hashes: DataFrame) -> None:
        """Add a batch's new hashes, then compact while two runs share a level."""
        self._write(hashes, 0)
        while len(self.runs) > 1 and self.runs[-1][0] == self.runs[-2][0]:
            (level, newer), (_, older) = self.runs.pop(), self.runs.pop()
            self._write(self.spark.table(older).unionByName(self.spark.table(newer)), level + 1)
            for name in (older, newer):
                self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Forget the tables' names; their files stay in the work folder."""
        for _, name in self.runs:
            self.spark.sql(f"DROP TABLE {name}")


def batch_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, place, h1, h2) of each line long enough to count."""
    keys = F.transform(split_lines(F.col("text")), lambda x: lower_ascii(F.btrim(x, F.lit(WHITE_SPACE))))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(keys).alias("place", "key"))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "text_hash", "place", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit("second"), "key").alias("h2")))


def repeated_places(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """(doc_id, text_hash, places): the lines each document must lose.

    A line stays in the smallest ``doc_id`` that holds it.  ``docs`` has
    ``doc_id`` and ``text``; rows without an id come last and keep no line that
    another document holds.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "line-dedup")
    runs = LineRuns(spark, f"{work}/runs", int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0]
    bounds = sorted({-(2**63), *(c + 1 for c in cuts or [] if c < 2**63 - 1)})
    dropped = []
    for i, low in enumerate(bounds):
        part = docs.where(F.col("doc_id") >= low)
        if i + 1 < len(bounds):
            part = part.where(F.col("doc_id") < bounds[i + 1])
        lines = batch_lines(part, min_chars)
        keys = lines.groupBy(*_HASHES).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        new = keys
        for run in runs.known():
            new = new.join(run.hint("merge"), list(_HASHES), "left_anti")
        new.write.parquet(f"{work}/new-{i}")
        new = spark.read.parquet(f"{work}/new-{i}")
        runs.add(new)
        # A hash that is not new was owned before this batch and goes wherever it stands.
        owners = lines.join(new.withColumnRenamed("owner", "first"), list(_HASHES), "left")
        (owners.where("first is null or doc_id > first").groupBy("doc_id", "text_hash")
         .agg(F.collect_set("place").alias("places")).write.parquet(f"{work}/dropped-{i}"))
        dropped.append(f"{work}/dropped-{i}")
    runs.close()
    return spark.read.parquet(*dropped)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Take out lines that a document with a smaller id holds too.

    Lines agree if they are equal without white space at their ends and with
    A-Z as a-z.  Lines shorter than ``min_chars`` always stay, as do all of a
    document's own repeats of a line it keeps.  Returns one row per input row:
    ``row`` (a struct of all its columns as they were), ``kept_text``,
    ``n_lines`` and ``n_dropped``.  A null or empty text is one empty line.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    plain = whole.select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), F.col(f"row.`{text_col}`").alias("text"))
    places = repeated_places(plain, min_chars, batches)
    keyed = whole.select("row", F.coalesce(F.col(f"row.`{id_col}`").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                         F.xxhash64(f"row.`{text_col}`").alias("text_hash"))
    lines = split_lines(F.col(f"row.`{text_col}`"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda i: F.get(lines, i))
    return keyed.join(places.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select(
        "row", F.when(F.col("places").isNull(), F.coalesce(f"row.`{text_col}`", F.lit("")))
        .otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its lines go and a digest of what stays."""
    out = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), owned AS (
    SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS stays FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM owned GROUP BY doc_id
"""
