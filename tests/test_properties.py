"""Property checks: results do not depend on partitioning or row order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillwise.operators import pos, sales
from tillwise.operators.ids import dense_ids
from tillwise.schemas import CART_EVENTS, CUSTOMERS, PRODUCTS, PURCHASES, STOCK_UPDATES

D = dt.datetime
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(keys=st.sets(st.integers(-10**12, 10**12), min_size=1, max_size=60),
       parts=st.integers(1, 6), start=st.integers(-5, 5))
def test_dense_ids_are_gapless_for_any_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = [r["rid"] for r in dense_ids(df, ["k"], "rid", start=start, partitions=parts).orderBy("k").collect()]
    assert got == list(range(start, start + len(keys)))


def replay(events):
    lines = {}
    for _, cart, action, pid in sorted(events):
        cl = lines.setdefault(cart, {})
        if action == "clear":
            cl.clear()
        elif action == "add":
            cl[pid] = cl.get(pid, 0) + 1
        elif pid in cl:
            cl[pid] += 1 if action == "inc" else -1
            if cl[pid] == 0:
                del cl[pid]
    return sorted((c, p, q) for c, ls in lines.items() for p, q in ls.items())


@SLOW
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["add", "inc", "dec", "clear"]),
                          st.integers(1, 3)), min_size=1, max_size=80),
       st.integers(2, 8))
def test_cart_fold_equals_replay(spark, steps, fan_in):
    events = [(i * 5 + 1, c, a, None if a == "clear" else p) for i, (c, a, p) in enumerate(steps)]
    df = spark.createDataFrame([(e, c, D(2026, 1, 1), a, p) for e, c, a, p in events], CART_EVENTS)
    got = sorted(tuple(r) for r in pos.cart_state(df.repartition(3), fan_in=fan_in).collect())
    assert got == replay(events)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.one_of(st.none(), st.integers(1, 6))),
                min_size=1, max_size=40))
def test_kept_plus_orphans_is_everything(spark, pairs):
    s = spark.createDataFrame([(i, c, p, D(2024, 1, 1), 1, 1.0) for i, (c, p) in enumerate(pairs)], PURCHASES)
    prods = spark.createDataFrame([(i, "x", None, 1.0, 1) for i in (1, 2, 3, 3)], PRODUCTS)
    custs = spark.createDataFrame([(i, "c", None, "New") for i in (2, 4, 4)], CUSTOMERS)
    kept = sales.drop_orphans(s, prods, custs)
    orphans = sales.orphan_sales(s, prods, custs)
    ids = sorted(r["transaction_id"] for r in kept.unionByName(orphans).collect())
    assert ids == list(range(len(pairs)))


@SLOW
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 3), st.integers(-3, 30)), min_size=0, max_size=20),
       st.lists(st.tuples(st.integers(0, 20), st.integers(1, 3), st.integers(-2, 5)), min_size=0, max_size=20),
       st.randoms())
def test_stock_ledger_ignores_row_order(spark, sets, sold, rnd):
    prods = spark.createDataFrame([(1, "a", None, 1.0, 10), (2, "b", None, 1.0, None), (3, "c", None, 1.0, -1)],
                                  PRODUCTS)
    updates = [(i, D(2026, 1, 1, h), p, q) for i, (h, p, q) in enumerate(sets)]
    lines = [(D(2026, 1, 1, h), p, q) for h, p, q in sold]
    want = None
    for _ in range(2):
        rnd.shuffle(updates)
        rnd.shuffle(lines)
        u = spark.createDataFrame(updates, STOCK_UPDATES) if updates else spark.createDataFrame([], STOCK_UPDATES)
        s = spark.createDataFrame(lines, "ts timestamp_ntz, product_id long, quantity long")
        got = sorted(tuple(r) for r in pos.stock_ledger(prods, u.repartition(2), s.repartition(3)).collect())
        # direct rule: latest setting by (ts, id), then units sold strictly after it
        expect = []
        for pid, stock in ((1, 10), (2, None), (3, -1)):
            mine = [x for x in updates if x[2] == pid]
            last = max(mine, key=lambda x: (x[1], x[0])) if mine else None
            base = last[3] if last else (stock or 0)
            after = sum(q for t, p, q in lines if p == pid and (last is None or t > last[1]))
            expect.append((pid, base - after, base - after < 5))
        assert got == sorted(expect)
        want = got if want is None else want
        assert got == want
