"""Boosted trees learn from every row, take small steps and hold rows in few bytes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillwise.operators import boosting


def fitted(rows, **settings):
    model = boosting.GBTRegressor(["a", "b"], "y", **settings).fit(rows)
    return rows.select("a", "b", "y", model.predict("a", "b").alias("prediction")).toPandas()


def test_first_tree_takes_a_small_step_too(spark):
    rows = spark.range(100).select((F.col("id") % 2).cast("double").alias("a"), F.lit(1.0).alias("b"),
                                   (F.col("id") % 2 * 100).cast("double").alias("y"))
    got = fitted(rows, trees=1, depth=2).groupby("a")["prediction"].agg(["min", "max"])
    assert np.allclose(got, [[45, 45], [55, 55]])


def test_trees_find_a_joint_effect(spark):
    a, b = F.col("id") % 50, F.floor(F.col("id") / 50) % 40
    rows = spark.range(0, 8000, 1, 5).select(
        a.cast("double").alias("a"), b.cast("double").alias("b"),
        F.when((a >= 20) & (b < 10), 30.0).otherwise(F.when(a >= 45, 10.0).otherwise(0.0)).alias("y"))
    # more trees than are taken off the remainders one by one
    got = fitted(rows, trees=boosting.CHAIN + 35, depth=3, max_bins=64)
    assert (got["prediction"] - got["y"]).abs().max() < 1


def test_leaves_hold_enough_rows(spark):
    rows = spark.range(100).select(F.col("id").cast("double").alias("a"), F.lit(None).cast("double").alias("b"),
                                   F.when(F.col("id") == 99, 1000.0).otherwise(0.0).alias("y"))
    got = fitted(rows, trees=1, depth=1, learning_rate=1.0, min_rows_per_leaf=10, max_bins=100)
    assert got["prediction"].max() == pytest.approx(100)
    with pytest.raises(ValueError):
        boosting.GBTRegressor(["a"], "y").fit(rows.limit(0))


def test_a_row_takes_a_byte_per_feature_between_passes():
    rows = pd.DataFrame({f"f{i}": np.arange(1000.0) for i in range(8)} | {"y": 1.0})
    block, = boosting._blocks([np.array([10.5, 500.5])] * 8, 0.5)(iter([rows[:300], rows[300:]]))
    assert len(block["bins"][0]) == 8000 and len(block["rest"][0]) == 8000
    assert np.bincount(np.frombuffer(block["bins"][0], "uint8")).tolist() == [88, 3920, 3992]


def test_a_pass_adds_up_one_side_of_each_split():
    ranges = np.stack([np.arange(100) % 10, np.arange(100) // 10, np.zeros(100)]).astype("uint8")
    rest = np.arange(100.0)
    for right, rows in (True, ranges[1] > 7), (False, ranges[1] <= 7):
        n, total = next(boosting._range_sums(np.array([1]), np.array([7]), 1, 16, np.array([right]))(
            iter([(ranges, rest)])))
        for feature, line in enumerate(ranges):
            assert n[feature, 0].tolist() == np.bincount(line[rows], minlength=16).tolist()
            assert total[feature, 0].tolist() == np.bincount(line[rows], rest[rows], 16).tolist()


def test_tasks_of_a_pass_do_not_grow_with_the_rows():
    assert [boosting._tasks(n, 12) for n in (0, 1000, 30_000_000, 120_000_000)] == [12, 12, 12, 48]
