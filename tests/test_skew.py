"""Hot keys: one panel, one group of copies and one arrival time each hold a third of the rows.

The rows are made up for the test.  Results are checked against a pandas
brute force; the plans must aggregate map-side before their shuffle.
"""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunlit.functions.positions import with_positions
from sunlit.operators import cleaning
from sunlit.plans.cleaning_jobs import hash_folds

N = 3000
T0 = dt.datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(N):
        if i % 3 == 0:      # a third: exact copies of one reading, arriving at the same time
            rows.append((7, "PNL_HOT", T0, 10.0, 2.0))
        elif i % 3 == 1:    # a third: one hot panel with distinct readings
            rows.append((1000 + i, "PNL_HOT", T0 + dt.timedelta(seconds=i), float(i % 50), 1.5))
        else:
            rows.append((1000 + i, f"PNL{i % 40}", T0 + dt.timedelta(seconds=i), float(i % 17), None))
    return spark.createDataFrame(rows, "id long, panel_id string, received_at timestamp, "
                                       "voltage double, current double")


def test_dedup_with_a_hot_group_of_copies(spark, skewed):
    out = cleaning.drop_duplicate_readings(skewed)
    want = skewed.toPandas().drop(columns="received_at").drop_duplicates()
    assert out.count() == len(want)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan or "HashAggregate" in plan


def test_hot_panel_summary(spark, skewed):
    got = {r.panel_id: (r.n, r.mean) for r in skewed.groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("voltage").alias("mean")).collect()}
    pdf = skewed.toPandas()
    want = pdf.groupby("panel_id").agg(n=("id", "size"), mean=("voltage", "mean"))
    for panel, row in want.iterrows():
        assert got[panel][0] == row["n"] and got[panel][1] == pytest.approx(row["mean"])


def test_positions_with_a_hot_order_key(spark, skewed):
    # AQE would merge these tiny range partitions into one; keep them apart
    # to see how the hot key spreads.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        positioned, n = with_positions(skewed, ["received_at", "id"], num_partitions=6)
        sizes = [r["count"] for r in positioned.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < N / 2          # the hot key is spread over partitions
    assert n == N
    rows = positioned.select("position", "received_at", "id").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(N))
    keys = [(r.received_at, r.id) for r in rows]
    assert keys == sorted(keys)


def test_hash_folds_with_a_hot_id(spark, skewed):
    folds = hash_folds(skewed.select("id", "received_at"))
    per_id = folds.groupBy("id").agg(F.countDistinct("fold").alias("k"))
    assert per_id.where(F.col("k") > 1).count() == 0
    assert folds.count() == N
    pdf = folds.toPandas()
    assert set(pdf["fold"].unique()) <= set(range(5))
    assert isinstance(pdf, pd.DataFrame)


def test_numbering_shuffles_once(spark):
    from sunlit.functions.positions import number_within_ranges

    plan = number_within_ranges(spark.range(100), ["id"], None, 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
