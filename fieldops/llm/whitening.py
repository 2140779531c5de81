"""Whitening of vectors with distributed block matrices.

Centred rows are numbered and cut into blocks of rows.  The transposed matrix
times itself gives the scatter, whose eigenvectors are found on the driver, as
its size depends on the dimensions alone.  Multiplying the blocks by the
whitening matrix projects the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.vectors import matrix
from fieldops.session import new_work_dir

BLOCK_ROWS = 4096
# Row blocks whose products one task adds up.
BLOCKS_PER_TASK = 8

COMPONENTS = 16

# Entries stay below this, so that sums and products with the row count are exact.
LARGEST = 2**31

# A component with a smaller share of the variance has none but rounding.
LEAST_SHARE = 1e-12

_PARTITION_BITS = 33


def numbered(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and number its rows from 0 as ``index``.

    Every written row knows its task and its place there.  The tasks' row
    counts, one number per task, turn both into a running number.
    """
    df.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", _PARTITION_BITS))
    before = F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy("_task").count().select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return rows.join(F.broadcast(tasks), "_task").withColumn("index", F.col("_before") + place).drop("_at", "_task", "_before")


def column_sums(rows: DataFrame) -> list[int]:
    """Exact sums of the dimensions of ``x``, added up task by task."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(b.column(0)).sum(0) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["dimension", "total"])

    sums = rows.select("x").mapInArrow(partial, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    return [r.total for r in sums.orderBy("dimension").collect()]


def block_matrix(rows: DataFrame, centred: Column, n: int, width: int) -> BlockMatrix:
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself.  The sum over the rows is split over
    tasks, which the Python method of the same name has no argument for."""
    splits = max(1, -(-blocks.numRowBlocks // BLOCKS_PER_TASK))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return callMLlibFunc("getMatrixBlocks", product).first()[1].toArray()


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Project vectors of whole numbers on their main components, each of variance one.

    Mean and covariance are those of the distinct vectors, so copies don't
    weigh more.  Returns a row for each vector and component, the strongest
    first: ``vec_id, component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n squared, exact; null
    beyond 64 bits), ``whitened, explained`` (the component's share of the
    variance) and ``identity_error`` (largest difference between the covariance
    of the whitened vectors and the identity).

    Vectors that are null, empty or hold components that are null, non-finite or
    of ``LARGEST`` or more are left out.  Fractions are rounded down.  Missing components of shorter vectors
    count as zero.  A component without variance can't be whitened and gives no
    rows.  Rows without an id or with a repeated one are projected like any
    other.  Other columns are not looked at.
    """
    spark = table.sparkSession
    work = new_work_dir(spark, "whitening")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    usable = (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("x"))
              .where("size(x) > 0").where(~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST)))
              .withColumn("x", F.transform("x", lambda c: F.floor(c))))
    width = usable.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    rows = numbered(usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))),
                    f"{work}/rows")
    fit = numbered(rows.select("x").distinct(), f"{work}/distinct")
    n, n_rows = fit.count(), rows.count()
    sums = F.lit(np.array(column_sums(fit), np.int64))
    apart = F.zip_with("x", sums, lambda c, total: c * n - total)
    centred = F.transform(apart, lambda c: c / F.lit(float(n)))
    fit_blocks = block_matrix(fit, centred, n, width)
    covariance = scatter(fit_blocks) / n
    trace = float(np.trace(covariance))
    strength, vectors = np.linalg.eigh(covariance)
    strength, vectors = strength[::-1][:components], vectors[:, ::-1][:, :components]
    real = strength > LEAST_SHARE * trace
    if not real.any():
        return spark.createDataFrame([], schema)
    strength, vectors = strength[real], vectors[:, real]
    projection = DenseMatrix(width, len(strength), (vectors / np.sqrt(strength)).ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), projection)], 1), width, len(strength))
    error = float(np.abs(scatter(fit_blocks.multiply(whitening)) / n - np.eye(len(strength))).max())
    projected = block_matrix(rows, centred, n_rows, width).multiply(whitening).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("index", "vector")
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                         lambda total, c: (total + c.cast("decimal(19,0)") * c.cast("decimal(19,0)")).cast("decimal(38,0)"))
    return (rows.select("index", "vec_id", square.try_cast("long").alias("deviation")).join(projected, "index")
            .select("vec_id", "deviation", F.posexplode(vector_to_array("vector")).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(strength / trace), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
