"""Tables written by the jobs: versioned snapshots and append-only increments.

Parquet alone has no atomic overwrite or merge.  A job therefore never
rewrites files in place: each write goes to a new numbered folder under the
table's path, and only folders that Spark's commit protocol finished (those
holding ``_SUCCESS``) are read.  A job that dies mid-write leaves an unfinished
folder that readers ignore and the next run numbers past, so a rerun or a
restart after losing executors is safe.

* A *snapshot* table is the newest finished ``v=<n>`` folder.
* An *increment* table is the union of all finished ``part=<n>`` folders; rows
  are appended only when their key is not already present, so replays and
  reruns write nothing twice.
* A *block* table is split into ``block=<b>`` folders; a version holds only
  the blocks a run rewrote, and each block is read from the newest finished
  version that holds it, so an upsert rewrites only the blocks it touches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fieldops.session import work_root

# Version of the folder layout of job tables and stream state under the work
# root; raise it when a table or state layout changes, so new code never
# resumes from folders written in an older layout.
LAYOUT_VERSION = 7

_SNAPSHOT = "v="
_INCREMENT = "part="


def default_table_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable home of a job's tables for one input folder, under the work root."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/fieldops-tables/layout{LAYOUT_VERSION}/{job}/{digest}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a glob pattern counts as existing."""
    fs, p = _fs_and_path(spark, path)
    return fs.globStatus(p) is not None


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str, bool]]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS"))
            out.append((int(name[len(prefix):]), status.getPath().toString(), done))
    return sorted(out)


def _next_number(entries: list[tuple[int, str, bool]]) -> int:
    return (entries[-1][0] + 1) if entries else 1


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Newest finished snapshot, or an empty frame of ``schema``."""
    done = [e for e in _numbered(spark, path, _SNAPSHOT) if e[2]]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[-1][1])


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot; returns its folder."""
    spark = df.sparkSession
    target = f"{path.rstrip('/')}/{_SNAPSHOT}{_next_number(_numbered(spark, path, _SNAPSHOT)):06d}"
    df.write.mode("error").parquet(target)
    return target


def read_increments(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of all finished increments, or an empty frame of ``schema``."""
    done = [e[1] for e in _numbered(spark, path, _INCREMENT) if e[2]]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def increments_without(spark: SparkSession, path: str, derived: str, schema: str) -> list[tuple[int, DataFrame]]:
    """(number, rows) of each finished increment that the table ``derived``,
    which has one increment for each of this table, does not have yet."""
    have = {e[0] for e in _numbered(spark, derived, _INCREMENT) if e[2]}
    return [(e[0], spark.read.schema(schema).parquet(e[1])) for e in _numbered(spark, path, _INCREMENT)
            if e[2] and e[0] not in have]


def append_new(df: DataFrame, path: str, key: list[str], schema: str,
               number: int | None = None, check_existing: bool = True) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table.

    ``number`` pins the increment folder (a streaming batch id), so a batch
    replayed after a failure rewrites its own folder instead of adding a new
    one.  With ``check_existing`` false the caller guarantees the keys are new
    (a stream that emits each key once), and the table is not read at all.
    Returns the rows that were written.
    """
    spark = df.sparkSession
    entries = _numbered(spark, path, _INCREMENT)
    fresh = df
    if check_existing:
        others = [e[1] for e in entries if e[2] and e[0] != number]
        if others:
            fresh = df.join(spark.read.schema(schema).parquet(*others).select(*key), key, "left_anti")
    n = number if number is not None else _next_number(entries)
    target = f"{path.rstrip('/')}/{_INCREMENT}{n:09d}"
    fresh.write.mode("overwrite" if number is not None else "error").parquet(target)
    return spark.read.schema(schema).parquet(target)


_BLOCK = "block="


def read_blocks(spark: SparkSession, path: str, schema: str, blocks: list[str] | None = None) -> DataFrame:
    """A block table: for each ``block=<b>`` the copy in the newest finished
    version holding it (optionally only the given blocks)."""
    newest: dict[str, str] = {}
    fs, _ = _fs_and_path(spark, path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for _, version_dir, done in _numbered(spark, path, _SNAPSHOT):
        if not done:
            continue
        for status in fs.listStatus(jvm_path(version_dir)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_BLOCK):
                newest[name[len(_BLOCK):]] = status.getPath().toString()
    wanted = [p for b, p in sorted(newest.items()) if blocks is None or b in blocks]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*wanted)


def write_blocks(df: DataFrame, path: str, block_col: str, blocks: list[str] | None = None) -> str:
    """Write the rows of the blocks present in ``df`` as the next version;
    blocks not present keep their earlier copy, but for those named in
    ``blocks``, which are then empty.  ``block_col`` is stored as the folder
    name only."""
    spark = df.sparkSession
    target = f"{path.rstrip('/')}/{_SNAPSHOT}{_next_number(_numbered(spark, path, _SNAPSHOT)):06d}"
    fs, folder = _fs_and_path(spark, target)
    for block in blocks or []:
        fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{_BLOCK}{block}"))
    df.withColumnRenamed(block_col, "block").write.mode("append").partitionBy("block").parquet(target)
    return target
