"""The ERP change log and its committed part.

Each row is one write seen by the ERP's hooks: ``(tenant_id, txn_id, seq,
model, record_id, op, changed_fields, before, after, actor_uid, write_ts)``.
Marker rows (op ``commit`` with ``after['n_changes']``, or ``rollback``) close a
transaction.  Events may only come from committed work, so every change-capture
job reads ``committed_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER_OPS = ("commit", "rollback")

# Consecutive rows of a transaction that stay in one task.
SLICE_ROWS = 10_000

COMMITTED_CHANGE_COLUMNS = ("tenant_id", "txn_id", "seq", "model", "record_id", "op",
                            "changed_fields", "actor_uid", "write_ts")


def committed_transactions(changes: DataFrame) -> DataFrame:
    """(tenant_id, txn_id) of transactions with a commit marker and no rollback."""
    return (changes.where(F.col("op").isin(*MARKER_OPS))
            .groupBy("tenant_id", "txn_id")
            .agg(F.bool_or(F.col("op") == "commit").alias("_commit"),
                 F.bool_or(F.col("op") == "rollback").alias("_rollback"))
            .where(F.col("_commit") & ~F.col("_rollback"))
            .select("tenant_id", "txn_id"))


def committed_changes(changes: DataFrame) -> DataFrame:
    """Change rows of committed transactions, one per (tenant_id, txn_id, seq).

    Rows are dealt out by transaction and by slice of ``SLICE_ROWS`` consecutive
    numbers.  One shuffle by that key serves the check of the markers and the
    removal of repeated rows, and a bulk transaction spreads over many tasks.
    Marker rows are not returned.
    """
    is_marker, piece = F.col("op").isin(*MARKER_OPS), F.floor(F.col("seq") / SLICE_ROWS)
    slices = (changes.groupBy("tenant_id", "txn_id")
              .agg(F.coalesce(F.bool_or(F.col("op") == "commit") & ~F.bool_or(F.col("op") == "rollback"), F.lit(False)).alias("_committed"),
                   F.collect_set(F.when(~is_marker, piece)).alias("_slices"))
              .where("_committed").select("tenant_id", "txn_id", F.explode("_slices").alias("_slice")))
    return (changes.where(~is_marker).withColumn("_slice", piece)
            .join(slices, ["tenant_id", "txn_id", "_slice"], "left_semi")
            .dropDuplicates(["tenant_id", "txn_id", "_slice", "seq"]).drop("_slice"))
