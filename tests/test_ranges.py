"""Forecast ranges: share held, width against one range for all, and defined edges."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tillwise.operators.ranges import SHARE, DemandRanges
from tillwise.plans.forecasting import forecast_range
from tillwise.session import store_for

ROWS = "product_id long, ts timestamp_ntz, rolling_mean_3 double, day_of_week int, quantity long"


def demand(seed, n):
    rng = np.random.default_rng(seed)
    usual = rng.choice([3, 10, 40], n)
    sold = rng.poisson(usual)
    return [(i, datetime(2026, 1, 1) + timedelta(hours=i), float(usual[i]), i % 7, int(sold[i]))
            for i in range(n)]


def narrowest(values, share):
    values = np.sort(values)
    n = int(np.ceil(share * len(values)))
    return (values[n - 1:] - values[:len(values) - n + 1]).min()


def test_ranges_hold_the_share_and_follow_the_features(spark):
    known, new = demand(1, 9000), demand(2, 5000)
    ranges = DemandRanges(spark.createDataFrame(known, ROWS))
    got = ranges.of(spark.createDataFrame(new, ROWS)).collect()
    assert len(got) == 5000 and all(0 <= r["low"] <= r["high"] for r in got)
    assert np.mean([r["low"] <= r["quantity"] <= r["high"] for r in got]) == pytest.approx(SHARE, abs=0.03)
    assert np.mean([r["high"] - r["low"] for r in got]) < narrowest([r[4] for r in known], SHARE) / 2
    assert len({(r["rolling_mean_3"], r["day_of_week"], r["low"], r["high"]) for r in got}) == 21


def test_rows_of_small_or_unseen_groups_take_the_range_of_all(spark):
    ranges = DemandRanges(spark.createDataFrame(demand(1, 300), ROWS))
    rows = spark.createDataFrame(demand(2, 30), ROWS)
    assert ranges.of(rows).select("low", "high").distinct().count() == 1
    nothing = DemandRanges(rows.limit(0)).of(rows).collect()
    assert len(nothing) == 30 and all(r["low"] is None for r in nothing)


def test_job_writes_next_sales_and_its_report(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = forecast_range(spark, folder)
    out = store_for(spark, folder, "forecast_range")
    report = spark.read.parquet(f"{out}/report").first()
    assert report["n_rows"] == rows.count() > 4000 and 0.82 <= report["share_inside"] <= 0.88
    assert report["mean_width"] < 13
    assert spark.read.parquet(f"{out}/next_sale").where("low <= high").count() > 150
