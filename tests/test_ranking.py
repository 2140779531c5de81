"""Bucketed row numbers equal those of one window, however rows are dealt."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldops.functions.ranking import bucketed_row_number
from fieldops.operators.attendance import pair_punches


@pytest.fixture()
def spread(spark):
    """Shuffles keep all their partitions, so rows really meet in several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _rows(spark):
    # Key 1 holds about 90% of the rows; ties on t are broken by id.
    return (spark.range(0, 20000, numPartitions=16)
            .withColumn("k", F.when(F.col("id") % 10 == 0, F.col("id") % 7 + 2).otherwise(F.lit(1)))
            .withColumn("t", (F.col("id") * 7919) % 1000)
            .withColumn("extra", F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))))


@pytest.mark.parametrize("key", [[], ["k"]])
@pytest.mark.parametrize("descending", [False, True])
def test_matches_one_window(spread, key, descending):
    df = _rows(spread)
    order = [F.col("t").desc() if descending else F.col("t"), F.col("id")]
    got = bucketed_row_number(df, key, F.floor(F.col("t") / 50), order, "r", descending)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    assert got.count() == 20000
    assert got.select(want.columns).exceptAll(want).count() == 0


def test_pairing_keeps_every_punch(spread):
    start = dt.datetime(2026, 1, 5)
    rows = [(100 * e + i, "t1", e, start + dt.timedelta(hours=i), 1.0, 2.0) for e in range(300) for i in range(7)]
    punches = spread.createDataFrame(rows, "punch_id long, tenant_id string, employee_id long, ts timestamp, "
                                           "latitude double, longitude double").repartition(16)
    shifts = pair_punches(punches)
    assert shifts.count() == 1200 and shifts.where("check_out is null").count() == 300
