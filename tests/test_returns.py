"""Returned units set against earlier purchases."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tillwise.operators.returns import match_returns

LINES = ("source_order long, customer_id long, stock_code string, invoice_ts timestamp_ntz, "
         "quantity long, price decimal(18,4)")
START = datetime(2025, 1, 1)


def unit_by_unit(rows):
    """The expected rows, with every unit on a stack of its own."""
    taken, price_of, stacks = Counter(), {}, {}
    for order, customer, code, _, quantity, price in sorted(rows, key=lambda r: (r[3], r[0])):
        stack = stacks.setdefault((customer, code), [])
        stack.extend([order] * quantity)
        price_of[order] = price
        for _ in range(-quantity):
            taken[order, stack.pop() if stack else None, customer, code] += 1
    return [(*key, units, units * price_of[key[0]]) for key, units in taken.items()]


@pytest.mark.parametrize("partitions", [1, 3, 17])
@pytest.mark.parametrize("customers", [1, 60])
def test_units_come_from_the_latest_purchases(spark, partitions, customers):
    rng = random.Random(partitions)
    rows = [(i, rng.randint(1, customers), rng.choice("AB"), START + timedelta(
        minutes=rng.randint(0, 300)), rng.choice([1, 1, 2, 3, 9, -1, -2, -4, -7]),
        Decimal(rng.randint(1, 999)) / 100) for i in range(600)]
    got = match_returns(spark.createDataFrame(rows, LINES), partitions).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        ((*r[:5], r[5].quantize(Decimal("0.0001"))) for r in unit_by_unit(rows)), key=repr)


def test_worked_case(spark):
    price = Decimal("2.5000")
    rows = [(1, 7, "A", START, 3, price), (2, 7, "A", START, 2, price), (3, 7, "A", START, -4, price),
            (4, 7, "A", START, 5, price), (5, 7, "A", START, -9, Decimal("1.1000")),
            (6, 7, "a", START, -1, price), (7, None, "A", START, -1, price),
            (8, 7, "A", None, -1, price), (9, 7, "A", START, -1, Decimal(0)), (10, 7, "A", START, 9, price)]
    got = sorted(map(tuple, match_returns(spark.createDataFrame(rows, LINES)).collect()), key=repr)
    assert got == sorted([
        (3, 2, 7, "A", 2, Decimal("5.0000")), (3, 1, 7, "A", 2, Decimal("5.0000")),
        (5, 4, 7, "A", 5, Decimal("5.5000")), (5, 1, 7, "A", 1, Decimal("1.1000")),
        (5, None, 7, "A", 3, Decimal("3.3000")), (6, None, 7, "a", 1, price)], key=repr)


def test_no_lines_give_no_rows(spark):
    assert match_returns(spark.createDataFrame([], LINES)).collect() == []
