"""Inputs that look valid at first sight, and day counts outside UTC."""

from datetime import datetime

from pyspark.sql import functions as F

from tillwise.functions.expressions import parse_customer_ref, parse_invoice_ts
from tillwise.operators.pos import parse_checkouts


def test_only_whole_json_objects_are_valid_checkouts(spark):
    # made-up request bodies, most of them damaged on purpose
    good = '{"items": [{"product_id": 1, "quantity": 2, "price": 1.5}]}'
    bodies = [good, f" {good}\n", good + " trailing", good + "}", good + "]", f"{good},{good}",
              good + good, good.replace('"', "'"), f"[{good}]", None]
    rows = spark.createDataFrame([(i, datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
                                 "checkout_id long, created_at timestamp_ntz, payload string")
    valid = {r["checkout_id"] for r in parse_checkouts(rows).where("valid").collect()}
    assert valid == {0, 1}


def test_tabs_around_values_are_white_space(spark):
    row = spark.range(1).select(parse_invoice_ts(F.lit("\t2024-03-01 10:00:00 \n")),
                                parse_customer_ref(F.lit("\t13085.0 "))).first()
    assert tuple(row) == (datetime(2024, 3, 1, 10), 13085)
