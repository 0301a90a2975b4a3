"""Model fits and silhouettes hold little at once, however the rows arrive."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillwise.operators import forecasting
from tillwise.operators.features import FEATURES, TARGET


def recorded_partitions(monkeypatch, estimator):
    """The number of partitions of every table that ``estimator`` is fitted on from now on."""
    seen, fit = [], estimator.fit
    monkeypatch.setattr(estimator, "fit", lambda self, rows: (
        seen.append(rows.rdd.getNumPartitions()), fit(self, rows))[1])
    return seen


def test_many_sales_are_learned_from_in_many_tasks(spark, monkeypatch):
    seen = recorded_partitions(monkeypatch, forecasting.GBTRegressor)
    rows = spark.range(0, 600_000, 1, 1).select(*[
        (F.col("id") % (i + 2)).alias(c) for i, c in enumerate(FEATURES + [TARGET])])
    forecasting.fit_forecaster(rows, trees=1, depth=1)
    assert seen == [3]
