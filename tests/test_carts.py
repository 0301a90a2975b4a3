"""Carts built from presses and scans, against a plain replay."""

import random
from datetime import datetime, timedelta

from tillwise.operators import carts, pos

EVENTS = "event_id long, cart_id long, ts timestamp_ntz, action string, product_id long"
HITS = "scan_id long, cart_id long, ts timestamp_ntz, product_id long"
PRICES = {1: 2.5, 2: None, 3: 0.1, 4: 7.0}
START = datetime(2026, 3, 1)


def replay(events, hits):
    rows = [(ts, 0, i, cart, action, p) for i, cart, ts, action, p in events]
    rows += [(ts, 1, i, cart, "add", p) for i, cart, ts, p in hits]
    held, latest = {}, {}
    for ts, _, _, cart, action, product in sorted(rows, key=lambda r: r[:3]):
        lines, latest[cart] = held.setdefault(cart, {}), ts
        if action == "clear":
            lines.clear()
        elif product in PRICES:
            if action == "add":
                lines[product] = lines.get(product, 0) + 1
            elif product in lines and action in ("inc", "dec"):
                lines[product] += 1 if action == "inc" else -1
                if not lines[product]:
                    del lines[product]
    return {(cart, n, latest[cart], p, q, PRICES[p] or 0.0) for cart, lines in held.items()
            for n, (p, q) in enumerate(lines.items(), 1)}


def random_till(seed, n=900):
    rng = random.Random(seed)

    def when():
        return START + timedelta(seconds=rng.randint(0, 300))

    def cart():
        return 1 if rng.random() < 0.4 else rng.randint(2, 40)
    events = [(i, cart(), when(), rng.choices(["add", "inc", "dec", "clear", "Add"], [6, 3, 7, 0.3, 1])[0],
               rng.choice([1, 2, 3, 4, 9, None])) for i in range(n)]
    return events, [(i, cart(), when(), rng.randint(1, 4)) for i in range(n // 4)]


def test_carts_equal_a_replay_and_are_recorded_whole(spark):
    events, hits = random_till(3)
    products = spark.createDataFrame(list(PRICES.items()), "product_id long, base_price double")
    lines = carts.checkout_lines_of_carts(
        spark.createDataFrame(events, EVENTS), spark.createDataFrame(hits, HITS), products).cache()
    got = [tuple(r) for r in lines.collect()]
    assert len(got) == len(set(got)) and set(got) == replay(events, hits)
    accepted = pos.accepted_lines(carts.checkout_requests(lines), products)
    assert {(r["checkout_id"], r["line_no"], r["product_id"], r["quantity"]) for r in accepted.collect()} == {
        (r["cart_id"], r["line_no"], r["product_id"], r["quantity"]) for r in lines.collect()}


def test_a_line_that_came_back_is_numbered_by_its_return(spark):
    steps = [("add", 1), ("add", 3), ("dec", 1), ("add", 4), ("add", 1), ("inc", 3)]
    presses = spark.createDataFrame([(7, p, a, i) for i, (a, p) in enumerate(steps)],
                                    "cart_id long, product_id long, action string, at long")
    for fan_in in (1, 2, 100):
        got = carts.fold_lines(presses, fan_in).orderBy("made").collect()
        assert [(r["product_id"], r["quantity"], r["made"]) for r in got] == [(3, 2, 1), (4, 1, 3), (1, 1, 4)]
