"""Release change rows per transaction once it has committed.

A transaction's rows and its markers may arrive in different micro-batches, out
of order and however late.  Rows are kept in the state of their transaction
until its commit marker has arrived together with all ``n_changes`` distinct
rows; the whole transaction is then released at once, so a downstream batch
sees complete transactions, and a mark is all that stays in the state.

Some commit markers don't say how many rows there are.  Such a transaction is
released with the rows it has, and again, as its next version, whenever more of
them arrive.  A rollback that comes after the release is a last version without
rows.  Readers take the last version of each transaction (``latest_releases``).

A micro-batch reads and writes the state of its own transactions alone, so its
cost doesn't grow with the history.  On a cluster, use the RocksDB state store,
which keeps the marks on disk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldops.functions.text import text_to_id

_CHANGE_SCHEMA = ("model string, record_id bigint, op string, changed_fields array<string>, "
                  "before map<string,string>, after map<string,string>, actor_uid bigint, write_us bigint")
_RELEASED_SCHEMA = "tenant_id string, txn_id bigint, version bigint, seq bigint, change string"
# A commit marker that doesn't say how many rows to wait for.
_UNCOUNTED = -1
_OPEN, _COMPLETE, _ROLLED_BACK = "open", "complete", "rolled back"

RENEWED_SCHEMA = "tenant_id string, txn_id bigint, version bigint"


def _release(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held, expected, version, phase = state.get if state.exists else ("{}", None, 0, _OPEN)
    rows, before = json.loads(held), phase
    known = len(rows)
    for batch in batches:
        for seq, op, n_changes, change in zip(batch["seq"], batch["op"], batch["n_changes"], batch["change"]):
            if op == "rollback":
                phase = _ROLLED_BACK
            elif op == "commit":
                expected = max(int(n_changes), _UNCOUNTED if expected is None else expected)
            elif phase == _OPEN:
                rows.setdefault(str(seq), change)
    released = {}
    if phase == _ROLLED_BACK:
        rows = {}
        if before != _ROLLED_BACK and version:
            version, released = version + 1, {None: None}
    elif phase == _OPEN and expected is not None and len(rows) >= expected:
        if rows and (len(rows) > known or not version):
            version, released = version + 1, rows
        if expected != _UNCOUNTED:
            phase, rows = _COMPLETE, {}
    state.update((json.dumps(rows), expected, version, phase))
    if released:
        yield pd.DataFrame({"tenant_id": key[0], "txn_id": key[1], "version": version,
                            "seq": pd.array([None if s is None else int(s) for s in released], "Int64"),
                            "change": list(released.values())})


def release_committed(changes: DataFrame) -> DataFrame:
    """Stream of the change rows of committed transactions, each version of a
    transaction whole; ``as_changes`` reads them."""
    change = F.to_json(F.struct("model", "record_id", "op", "changed_fields", "before", "after", "actor_uid",
                                F.unix_micros("write_ts").alias("write_us")))
    n_changes = F.coalesce(text_to_id(F.col("after")[F.lit("n_changes")]), F.lit(_UNCOUNTED))
    return (changes.select("tenant_id", "txn_id", "seq", "op", n_changes.alias("n_changes"), change.alias("change"))
            .groupBy("tenant_id", "txn_id").applyInPandasWithState(
                _release, _RELEASED_SCHEMA, "held string, expected bigint, version bigint, phase string", "append",
                GroupStateTimeout.NoTimeout))


def as_changes(released: DataFrame) -> DataFrame:
    """Released rows back in the change-log shape."""
    return (released.where("change is not null").withColumn("_c", F.from_json("change", _CHANGE_SCHEMA))
            .select("tenant_id", "txn_id", "seq", "_c.*")
            .withColumn("write_ts", F.timestamp_micros("write_us")).drop("write_us"))


def renewals(released: DataFrame) -> DataFrame:
    """(tenant_id, txn_id, version) of transactions released before; few are."""
    return released.where("version > 1").select("tenant_id", "txn_id", "version").distinct()


def with_version(rows: DataFrame, released: DataFrame) -> DataFrame:
    """What was made of released changes, with the version of its transaction."""
    return (rows.join(renewals(released), ["tenant_id", "txn_id"], "left")
            .withColumn("version", F.coalesce("version", F.lit(1).cast("bigint"))))


def latest_releases(rows: DataFrame, renewed: DataFrame) -> DataFrame:
    """The rows that came of each transaction's last version."""
    last = renewed.groupBy("tenant_id", "txn_id").agg(F.max("version").alias("_last"))
    return (rows.join(last, ["tenant_id", "txn_id"], "left").where("version >= coalesce(_last, 1)")
            .drop("version", "_last"))
