"""Checkouts, stock, carts, scans and the streaming store on hand-built rows."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tillwise.operators import pos
from tillwise.schemas import CART_EVENTS, CHECKOUTS, PRODUCTS, PURCHASES, SCANS, STOCK_UPDATES
from tillwise.sources.tables import list_subfolders
from tillwise.streaming.store_stream import StoreStream, checkout_envelope, setting_envelope

D = dt.datetime


def catalogue(spark):
    return spark.createDataFrame([(1, "MUG", "Kitchen", 2.5, 10), (2, None, None, None, None),
                                  (3, "CUP", "Home", 1.25, 0)], PRODUCTS)


# Checkout request bodies are made up for the test, including the broken ones.
PAYLOADS = [
    (1, D(2026, 1, 1, 10), '{"items": [{"product_id": 1, "quantity": 3, "price": 2.43}]}'),
    (2, D(2026, 1, 1, 11), '{"items": [{"product_id": 1, "quantity": 1, "price": 2}, {"product_id": 9, "quantity": 1, "price": 1}]}'),
    (3, D(2026, 1, 1, 12), '{"items": [{"product_id": 3, "quantity": 2, "price": 1.25'),
    (4, D(2026, 1, 1, 13), '{"items": null}'),
    (5, D(2026, 1, 1, 14), '{"items": [{"product_id": "x", "quantity": 1, "price": 1}]}'),
    (6, D(2026, 1, 1, 15), '{"items": [{"product_id": 3, "quantity": 1, "cost": 1}]}'),
    (7, D(2026, 1, 1, 16), '{"items": []}'),
    (8, D(2026, 1, 1, 17), '{"items": [{"product_id": 3, "quantity": 0, "price": 0}, {"product_id": 3, "quantity": -1, "price": "1.5"}]}'),
    (9, D(2026, 1, 1, 18), '{"items": [{"product_id": 3, "quantity": 2, "price": 0}, {"product_id": 3, "quantity": -1, "price": 1.5}]}'),
    (1, D(2026, 1, 1, 10), '{"items": [{"product_id": 1, "quantity": 3, "price": 2.43}]}'),
]


def test_checkout_validation_and_sales(spark):
    checkouts = spark.createDataFrame(PAYLOADS, CHECKOUTS)
    history = spark.createDataFrame([(41, 1, 1, D(2025, 1, 1), 1, 1.0)], PURCHASES)
    sales = pos.record_sales(checkouts, catalogue(spark), history).orderBy("transaction_id").collect()
    got = [(r["transaction_id"], r["checkout_id"], r["line_no"], r["product_id"], r["quantity"],
            float(r["amount"])) for r in sales]
    assert got == [(42, 1, 1, 1, 3, 7.29), (43, 9, 1, 3, 2, 0.0), (44, 9, 2, 3, -1, -1.5)]
    assert {r["customer_id"] for r in sales} == {pos.WALK_IN_CUSTOMER}
    rejects = {r["checkout_id"]: r["reason"] for r in pos.checkout_rejects(checkouts, catalogue(spark)).collect()}
    assert rejects == {2: "unknown_product", 3: "malformed", 4: "malformed", 5: "malformed",
                       6: "malformed", 8: "malformed"}


def test_stock_changes(spark):
    prods = spark.createDataFrame([(1, "A", None, 1.0, 10), (2, "B", None, 1.0, None)], PRODUCTS)
    sales = spark.createDataFrame(
        [(1, 1, D(2026, 1, 1, 9), 3), (1, 2, D(2026, 1, 1, 12), 6), (2, 1, D(2026, 1, 1, 9), -2)],
        "product_id long, line_no int, ts timestamp_ntz, quantity long")
    updates = spark.createDataFrame([(1, D(2026, 1, 1, 10), 1, 4), (2, D(2026, 1, 1, 8), 1, 99),
                                     (3, D(2026, 1, 1, 10), 1, 7), (4, D(2026, 1, 1, 11), 5, 50)],
                                    STOCK_UPDATES)
    deducted = {r["product_id"]: r["stock"] for r in pos.deduct_stock(prods, sales).collect()}
    assert deducted == {1: 1, 2: 2}
    updated, rejected = pos.set_stock(prods, updates)
    assert {r["product_id"]: r["stock"] for r in updated.collect()} == {1: 7, 2: None}
    assert [r["update_id"] for r in rejected.collect()] == [4]
    ledger = {r["product_id"]: (r["stock"], r["alert"]) for r in pos.stock_ledger(prods, updates, sales).collect()}
    assert ledger == {1: (1, True), 2: (2, True)}
    only_first = updates.filter("update_id = 1")
    ledger = {r["product_id"]: r["stock"] for r in pos.stock_ledger(prods, only_first, sales).collect()}
    assert ledger[1] == -2


def replay(events):
    carts = {}
    for eid, cart, action, pid in sorted(events):
        lines = carts.setdefault(cart, {})
        if action == "clear":
            lines.clear()
        elif pid is None or action not in ("add", "inc", "dec"):
            continue
        elif action == "add":
            lines[pid] = lines.get(pid, 0) + 1
        elif pid in lines:
            lines[pid] += 1 if action == "inc" else -1
            if lines[pid] == 0:
                del lines[pid]
    return sorted((c, p, q) for c, ls in carts.items() for p, q in ls.items())


def cart_frame(spark, events):
    return spark.createDataFrame([(e, c, D(2026, 1, 1), a, p) for e, c, a, p in events], CART_EVENTS)


def test_cart_examples(spark):
    events = [(1, 1, "add", 5), (2, 1, "dec", 5), (3, 1, "inc", 5),
              (4, 2, "dec", 5), (5, 2, "add", 5), (6, 2, "inc", 5),
              (7, 3, "add", 5), (8, 3, "clear", None), (9, 3, "add", 6),
              (10, 3, "remove", 6), (11, 3, "Add", 6), (12, 3, "add", None)]
    got = sorted(tuple(r) for r in pos.cart_state(cart_frame(spark, events)).collect())
    assert got == [(2, 5, 2), (3, 6, 1)] == replay(events)


def test_cart_fold_matches_replay_at_every_level(spark):
    rng = random.Random(7)
    events = []
    for eid in range(1, 3001):
        cart = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        action = rng.choice(["add", "inc", "dec", "dec", "add", "clear" if rng.random() < 0.02 else "inc"])
        events.append((eid * 3, cart, action, None if action == "clear" else rng.randint(1, 4)))
    df = cart_frame(spark, events)
    for fan_in in (2, 16, 1024):
        got = sorted(tuple(r) for r in pos.cart_state(df, fan_in=fan_in).collect())
        assert got == replay(events)


def test_cart_totals_receipts_and_scans(spark):
    lines = spark.createDataFrame([(1, 1, 2), (1, 3, 1), (1, 9, 4), (2, 2, 3)],
                                  "cart_id long, product_id long, quantity long")
    totals = {r["cart_id"]: (r["total"], r["units"]) for r in pos.cart_totals(lines, catalogue(spark)).collect()}
    assert totals == {1: (6.25, 3), 2: (0.0, 3)}
    receipt = {(r["cart_id"], r["product_id"]): (r["label"], r["line_amount"], r["cart_total"])
               for r in pos.receipt_lines(lines, catalogue(spark)).collect()}
    assert receipt[(1, 1)] == ("MUG (x2)", 5.0, 6.25) and receipt[(2, 2)] == ("null (x3)", 0.0, 0.0)
    codes = ["0001", " 3-XL", "SKU-1", "#2", "", None, "+2", "-1", "1234567890123456789012345", "٣", "  01x"]
    scans = spark.createDataFrame([(i, 1, D(2026, 1, 1), c) for i, c in enumerate(codes)], SCANS)
    got = {r["scan_id"]: r["product_id"] for r in pos.resolve_scans(scans, catalogue(spark)).collect()}
    assert got == {0: 1, 1: 3, 6: 2, 10: 1}


def split_into_files(spark, df, folder, name, parts):
    (df.withColumn("_f", F.pmod(F.col(df.columns[0]), F.lit(parts)))
     .repartition(parts, "_f").drop("_f").write.parquet(f"{folder}/{name}"))


def test_stream_store_equals_batch_across_batches_and_restart(spark, scratch):
    rng = random.Random(1)
    rows = []
    for cid in range(1, 201):
        items = ", ".join(f'{{"product_id": {rng.choice([1, 2, 3, 3, 9])}, "quantity": {rng.randint(-1, 4)}, '
                          f'"price": {rng.choice([0, 1.5, 2.25])}}}' for _ in range(rng.randint(0, 3)))
        created = D(2026, 1, 1) + dt.timedelta(minutes=7 * cid - rng.randint(0, 600))
        rows.append((cid, created, '{"items": [' + items + "]}"))
    rows += [r for r in rows if r[0] % 13 == 0]  # redelivered copies
    checkouts = spark.createDataFrame(rows, CHECKOUTS)
    updates = spark.createDataFrame(
        [(i, D(2026, 1, 1) + dt.timedelta(minutes=53 * i), rng.choice([1, 2, 3, 8]), rng.randint(-2, 30))
         for i in range(1, 40)], STOCK_UPDATES)
    split_into_files(spark, checkouts, scratch, "checkouts", 6)
    split_into_files(spark, updates, scratch, "stock_updates", 4)
    prods = catalogue(spark)

    def run(limit_batches):
        keeper = StoreStream(spark, prods, scratch + "/out", track_stock=True)
        events = checkout_envelope(spark.readStream.schema(CHECKOUTS).option("maxFilesPerTrigger", 1)
                                   .parquet(scratch + "/checkouts")).unionByName(
            setting_envelope(spark.readStream.schema(STOCK_UPDATES).option("maxFilesPerTrigger", 1)
                             .parquet(scratch + "/stock_updates")))
        q = keeper.start(events, available_now=not limit_batches)
        if limit_batches:
            while q.lastProgress is None or q.lastProgress["batchId"] < 1:
                q.awaitTermination(0.5)
            q.stop()
        else:
            q.awaitTermination()
        return keeper

    run(True)   # stop after a couple of micro-batches
    keeper = run(False)   # restart and drain
    want = pos.accepted_lines(checkouts, prods)
    cols = ["checkout_id", "line_no", "customer_id", "product_id", "ts", "quantity", "amount"]
    assert sorted(keeper.sales().select(cols).collect()) == sorted(want.select(cols).collect())
    want_rev = {r["day"]: (float(r["r"]), r["n"]) for r in want.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("amount").alias("r"), F.count("*").alias("n")).collect()}
    got_rev = {r["day"]: (r["revenue"], r["lines"]) for r in keeper.revenue().collect()}
    assert got_rev == want_rev
    assert sorted(keeper.stock().collect()) == sorted(pos.stock_ledger(prods, updates, want).collect())
    assert len(list_subfolders(spark, scratch + "/out/settings")) >= 2


def test_process_checkouts_is_idempotent(spark, scratch):
    from tillwise.plans.pos import run_process_checkouts
    checkouts = spark.createDataFrame(PAYLOADS, CHECKOUTS)
    history = spark.createDataFrame([(41, 1, 1, D(2025, 1, 1), 1, 1.0)], PURCHASES)
    prods = catalogue(spark)
    first = sorted(run_process_checkouts(spark, checkouts, prods, history, scratch).collect())
    stock_1 = sorted(spark.read.parquet(scratch + "/products").collect())
    again = sorted(run_process_checkouts(spark, checkouts, prods, history, scratch).collect())
    assert first == again and [r["transaction_id"] for r in first] == [42, 43, 44]
    assert sorted(spark.read.parquet(scratch + "/products").collect()) == stock_1
    table = spark.read.parquet(scratch + "/transactions")
    assert table.count() == 4 and table.filter("checkout_id IS NULL").count() == 1
    stock = {r["product_id"]: r["stock"] for r in stock_1}
    assert stock == {1: 7, 2: None, 3: -1}
    rejects = spark.read.parquet(scratch + "/rejects")
    assert rejects.filter("reason = 'unknown_product'").count() == 1


def test_a_later_run_reads_only_its_own_days(spark, scratch):
    from tillwise.plans.pos import run_process_checkouts
    body = '{"items": [{"product_id": 1, "quantity": 2, "price": 1.5}]}'
    days = [D(2026, 1, 5), D(2026, 1, 6), D(2026, 1, 7)]
    history = spark.createDataFrame([(41, 1, 1, days[1], 1, 1.0), (7, 1, 1, None, 1, 1.0)], PURCHASES)
    batches = [[(1, days[0], body), (2, days[1], body)], [(3, days[1], body), (2, days[1], body)],
               [(4, days[2], body)]]

    def run(rows):
        return {(r["transaction_id"], r["checkout_id"]) for r in run_process_checkouts(
            spark, spark.createDataFrame(rows, CHECKOUTS), catalogue(spark), history, scratch).collect()}

    assert run(batches[0]) == {(42, 1), (43, 2)}
    # an unreadable file on a day that the next batches do not name
    (first,) = [f for f in os.listdir(f"{scratch}/transactions/checkout_day=2026-01-05") if f.endswith(".parquet")]
    with open(f"{scratch}/transactions/checkout_day=2026-01-05/{first}", "r+b") as file:
        file.truncate(0)
    os.remove(f"{scratch}/transactions/checkout_day=2026-01-05/.{first}.crc")
    assert run(batches[1]) == {(43, 2), (44, 3)}
    assert run(batches[2]) == {(45, 4)}
    stock = {r["product_id"]: r["stock"] for r in spark.read.parquet(scratch + "/products").collect()}
    assert stock[1] == 10 - 4 * 2


def test_late_settings_land_by_event_time(spark, scratch):
    # each file arrives as its own micro-batch: settings and sales out of time order
    settings = [[(1, D(2026, 1, 1, 9), 1, 10)], [(2, D(2026, 1, 1, 9, 30), 1, 20)],
                [(3, D(2026, 1, 1, 11), 1, 5)]]
    carts = [[(1, D(2026, 1, 1, 10), '{"items": [{"product_id": 1, "quantity": 3, "price": 1}]}')],
             [(2, D(2026, 1, 1, 12), '{"items": [{"product_id": 1, "quantity": 2, "price": 1}]}')]]
    for i, rows in enumerate(settings):
        spark.createDataFrame(rows, STOCK_UPDATES).coalesce(1).write.parquet(f"{scratch}/u/{i}")
    for i, rows in enumerate(carts):
        spark.createDataFrame(rows, CHECKOUTS).coalesce(1).write.parquet(f"{scratch}/c/{i}")
    keeper = StoreStream(spark, catalogue(spark), scratch + "/out", track_stock=True)
    events = checkout_envelope(spark.readStream.schema(CHECKOUTS).option("maxFilesPerTrigger", 1)
                               .option("recursiveFileLookup", "true").parquet(scratch + "/c")).unionByName(
        setting_envelope(spark.readStream.schema(STOCK_UPDATES).option("maxFilesPerTrigger", 1)
                         .option("recursiveFileLookup", "true").parquet(scratch + "/u")))
    keeper.start(events).awaitTermination()
    stock = {r["product_id"]: (r["stock"], r["alert"]) for r in keeper.stock().collect()}
    assert stock[1] == (3, True) and stock[3] == (0, True)
    assert len(list_subfolders(spark, scratch + "/out/settings")) >= 2


def test_stream_counts_late_requests_once_and_survives_retries(spark, scratch):
    body = '{"items": [{"product_id": 1, "quantity": 2, "price": 1.5}]}'
    days = [D(2026, 3, 1), D(2026, 3, 20), D(2026, 1, 5), D(2026, 3, 21), D(2026, 2, 1)]
    carts = [(i, day, body) for i, day in enumerate(days)]
    files = [[c] for c in carts] + [[carts[0], carts[2]]]     # the last file holds late copies
    # a setting far ahead of all others must not shut out later ones
    settings = [[(1, D(2030, 1, 1), 3, 7)], [(2, D(2026, 2, 15), 1, 50)], [(3, D(2026, 1, 1), 1, 9)]]
    prods = catalogue(spark)
    keeper = StoreStream(spark, prods, scratch + "/out", track_stock=True)
    for i, rows in enumerate(files):
        events = checkout_envelope(spark.createDataFrame(rows, CHECKOUTS))
        if i < len(settings):
            events = events.unionByName(setting_envelope(
                spark.createDataFrame(settings[i], STOCK_UPDATES)))
        keeper.process(events, i)
        if i in (1, 4):
            StoreStream(spark, prods, scratch + "/out", track_stock=True).process(events, i)
        if i == 3:
            keeper.compact_stock()
    want = pos.accepted_lines(spark.createDataFrame(carts, CHECKOUTS), prods)
    assert want.count() == 5
    assert sorted(keeper.sales().select(want.columns).collect()) == sorted(want.collect())
    assert {r["day"]: (r["revenue"], r["lines"]) for r in keeper.revenue().collect()} == {
        d.date(): (3.0, 1) for d in days}
    # 50 set on 15 February, less the three carts after it
    assert {r["product_id"]: r["stock"] for r in keeper.stock().collect()} == {1: 44, 2: 0, 3: 7}
    keeper.compact_stock()
    assert {r["product_id"]: r["stock"] for r in keeper.stock().collect()} == {1: 44, 2: 0, 3: 7}
