"""Reading vectors for comparison: usable ones only, equal ones once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_vectors(table: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, DataFrame]:
    """(vectors, members): each distinct usable vector once, and who has it.

    ``vectors`` has ``first_id`` (the smallest id with that vector), ``vector``
    and ``copies``; ``members`` has ``vec_id`` and ``first_id``.  Vectors that
    are null, empty or zero or that hold null or non-finite components are left
    out, and so are rows without an id.
    """
    usable = (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
              .where("vec_id is not null and vector is not null and size(vector) > 0")
              .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
              .where(F.exists("vector", lambda x: x != 0))
              .withColumn("d1", F.xxhash64("vector")).withColumn("d2", F.xxhash64(F.lit(2), "vector")))
    firsts = usable.groupBy("d1", "d2").agg(F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies"))
    vectors = (usable.join(firsts.select("first_id", "copies"), F.col("vec_id") == F.col("first_id"))
               .select("first_id", "vector", "copies").dropDuplicates(["first_id"]))
    members = usable.select("vec_id", "d1", "d2").join(firsts, ["d1", "d2"]).select("vec_id", "first_id").distinct()
    return vectors, members


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
