"""Point of sale: checkout requests, sales, stock changes and till carts.

Checkout requests are validated and deduplicated, accepted carts become sale
rows, and stock follows from absolute settings and sales. Till carts are
replayed from their events with an exact ordered fold that never gathers a
whole cart into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.expressions import leading_integer
from tillwise.operators import stock_history
from tillwise.operators.carts import FAN_IN, fold_lines
from tillwise.operators.ids import dense_ids
from tillwise.schemas import MONEY

WALK_IN_CUSTOMER = 1
LOW_STOCK_BELOW = 5

_ITEMS_EXACT = "struct<items: array<struct<product_id: bigint, quantity: bigint, price: decimal(38,10)>>>"
_STRICT = {"allowSingleQuotes": "false"}
_ITEMS_NUMBER = "struct<items: array<struct<price: double>>>"


# --- checkout requests ----------------------------------------------------------

def parse_checkouts(checkouts: DataFrame) -> DataFrame:
    """One row per checkout id with ``valid`` and the parsed ``items``.

    Copies of a request (same id) collapse first. A payload is valid when it
    is a JSON object whose ``items`` is an array of objects, each with an
    integer ``product_id`` and ``quantity`` and a finite numeric ``price``
    (a quoted number is not numeric). Prices are read exactly from the JSON
    text. The parser ignores what follows an object, so the payload must also
    parse as the only element of an array and as a field of an object.
    """
    once = checkouts.dropDuplicates(["checkout_id"])
    exact = F.from_json("payload", _ITEMS_EXACT, _STRICT)["items"]
    number = F.from_json("payload", _ITEMS_NUMBER, _STRICT)["items"]
    element = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")),
                          "array<struct<items: string>>", _STRICT)
    inner = F.from_json(F.concat(F.lit('{"v":'), "payload", F.lit("}")),
                        "struct<v: struct<items: string>>", _STRICT)["v"]["items"]
    whole = (F.size(element) == 1) & element[0]["items"].isNotNull() & inner.isNotNull()
    parsed = once.withColumns({"_items": exact, "_num": number, "_whole": whole})
    item_ok = F.forall(
        F.arrays_zip(F.col("_items").alias("i"), F.col("_num").alias("n")),
        lambda z: (z["i"].isNotNull() & z["i"]["product_id"].isNotNull()
                   & z["i"]["quantity"].isNotNull() & z["i"]["price"].isNotNull()
                   & z["n"]["price"].isNotNull() & ~F.isnan(z["n"]["price"])
                   & (F.abs(z["n"]["price"]) != F.lit(float("inf")))
                   & F.try_multiply(z["i"]["price"], z["i"]["quantity"]).try_cast(MONEY).isNotNull()))
    valid = (F.col("_items").isNotNull() & F.coalesce(item_ok, F.lit(False))
             & F.coalesce("_whole", F.lit(False)))
    return parsed.select("checkout_id", "created_at", "payload", valid.alias("valid"),
                         F.col("_items").alias("items"))


def checkout_lines(parsed: DataFrame, walk_in_id: int = WALK_IN_CUSTOMER) -> DataFrame:
    """One row per item of each valid request; ``line_no`` is its 1-based position."""
    valid = parsed.filter("valid")
    lines = valid.select("checkout_id", "created_at",
                         F.posexplode("items").alias("_pos", "_item"))
    return lines.select(
        "checkout_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.lit(walk_in_id).cast("long").alias("customer_id"),
        F.col("_item.product_id").alias("product_id"),
        F.col("created_at").alias("ts"),
        F.col("_item.quantity").alias("quantity"),
        (F.col("_item.price") * F.col("_item.quantity")).cast(MONEY).alias("amount"))


def split_accepted(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of accepted carts, ids of carts naming an unknown product).

    A cart is accepted only whole: one unknown product rejects all its lines.
    The lines of a request come from one deduplicated row, already grouped by
    checkout id, so a window over the checkout id decides without parsing
    the requests again; each window group is one cart's items.
    """
    known = products.select("product_id").distinct().withColumn("_known", F.lit(1))
    flagged = lines.join(known, "product_id", "left").withColumn(
        "_all_known", F.min(F.coalesce(F.col("_known"), F.lit(0))).over(
            Window.partitionBy("checkout_id")))
    accepted = flagged.filter(F.col("_all_known") == 1).drop("_known", "_all_known")
    unknown = flagged.filter(F.col("_all_known") == 0).select("checkout_id").distinct()
    return accepted.select(*lines.columns), unknown


def accepted_lines(checkouts: DataFrame, products: DataFrame,
                   walk_in_id: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Sale lines of every accepted cart (no transaction ids yet)."""
    lines = checkout_lines(parse_checkouts(checkouts), walk_in_id)
    return split_accepted(lines, products)[0].select(
        "checkout_id", "line_no", "customer_id", "product_id", "ts", "quantity", "amount")


def number_sales(lines: DataFrame, first_id: int) -> DataFrame:
    """Transaction ids ``first_id``, ... in (ts, checkout_id, line_no) order."""
    out = dense_ids(lines, ["ts", "checkout_id", "line_no"], "transaction_id", start=first_id)
    return out.select("transaction_id", "checkout_id", "line_no", "customer_id", "product_id",
                      "ts", "quantity", "amount")


def next_transaction_id(purchases: DataFrame) -> int:
    """One more than the largest stored transaction id (1 for an empty table)."""
    top = purchases.agg(F.max("transaction_id")).first()[0]
    return 1 if top is None else int(top) + 1


def record_sales(checkouts: DataFrame, products: DataFrame, purchases: DataFrame,
                 walk_in_id: int = WALK_IN_CUSTOMER) -> DataFrame:
    """One sale row per item of each accepted cart, sold to the walk-in customer."""
    lines = accepted_lines(checkouts, products, walk_in_id)
    return number_sales(lines, next_transaction_id(purchases))


def checkout_rejects(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Requests that were malformed or named an unknown product, once each."""
    return rejects_of(parse_checkouts(checkouts), products)


def rejects_of(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected requests among already parsed checkouts, with their reason."""
    malformed = parsed.filter(~F.col("valid")).select(
        "checkout_id", "created_at", F.lit("malformed").alias("reason"), "payload")
    _, unknown = split_accepted(checkout_lines(parsed), products)
    unknown_rows = parsed.join(unknown, "checkout_id", "left_semi").select(
        "checkout_id", "created_at", F.lit("unknown_product").alias("reason"), "payload")
    return malformed.unionByName(unknown_rows)


# --- stock ---------------------------------------------------------------------

def deduct_stock(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock minus units sold; no floor at zero; unsold products unchanged."""
    sold = sales.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    joined = products.join(sold, "product_id", "left")
    stock = F.when(F.col("_sold").isNotNull(),
                   F.coalesce(F.col("stock"), F.lit(0)) - F.col("_sold")).otherwise(F.col("stock"))
    return joined.select("product_id", "name", "category", "base_price",
                         stock.cast("long").alias("stock"))


def latest_settings(updates: DataFrame) -> DataFrame:
    """The latest stock setting per product: greatest ts, then update id."""
    order = F.struct("ts", "update_id")
    return updates.groupBy("product_id").agg(
        F.max_by(F.struct(F.col("ts").alias("set_ts"), F.col("quantity").alias("set_qty")),
                 order).alias("_s")).select("product_id", "_s.set_ts", "_s.set_qty")


def set_stock(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products with their latest setting applied, rejected updates).

    Settings for unknown products change nothing and are returned as the
    second table; they are never inserted as products.
    """
    known = updates.join(products.select("product_id"), "product_id", "left_semi")
    rejected = updates.join(products.select("product_id"), "product_id", "left_anti").select(
        *updates.columns)
    latest = latest_settings(known)
    joined = products.join(latest, "product_id", "left")
    stock = F.when(F.col("set_ts").isNotNull(), F.col("set_qty")).otherwise(F.col("stock"))
    return (joined.select("product_id", "name", "category", "base_price",
                          stock.cast("long").alias("stock")), rejected)


def stock_ledger(products: DataFrame, updates: DataFrame, sales: DataFrame,
                 threshold: int = LOW_STOCK_BELOW) -> DataFrame:
    """Current stock per product under settings and sales, with the alert flag.

    base: the latest setting, or the stored stock (null as 0) without one;
    stock = base minus units sold strictly after that setting's time (all
    sales without one). Sales are summed per (product, time) before the join,
    so only distinct sale times meet the per-product settings.
    """
    known = updates.join(products.select("product_id"), "product_id", "left_semi")
    latest = latest_settings(known)
    sold_at = sales.groupBy("product_id", "ts").agg(F.sum("quantity").alias("_q"))
    after = (sold_at.join(latest, "product_id", "left")
             .filter(F.col("set_ts").isNull() | (F.col("ts") > F.col("set_ts")))
             .groupBy("product_id").agg(F.sum("_q").alias("_sold")))
    rows = products.select("product_id", "stock").join(latest, "product_id", "left").join(
        after, "product_id", "left")
    base = F.when(F.col("set_ts").isNotNull(), F.col("set_qty")).otherwise(
        F.coalesce(F.col("stock"), F.lit(0)))
    stock = (base - F.coalesce(F.col("_sold"), F.lit(0))).cast("long")
    return rows.select("product_id", stock.alias("stock"), (stock < threshold).alias("alert"))


# --- till carts -------------------------------------------------------------------

def cart_state(cart_events: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The lines each cart finally holds after replaying its events in the order of their ids.

    Only events after the cart's last ``clear`` count; ``inc`` and ``dec``
    act only on an existing line, which disappears at 0. Other actions and
    events without a product are ignored.
    """
    presses = cart_events.select("cart_id", "product_id", "action", F.col("event_id").alias("at"))
    return fold_lines(presses, fan_in).drop("made")


def cart_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: catalogue value and units of its lines of known products."""
    priced = lines.join(products.select("product_id", "base_price"), "product_id")
    return priced.groupBy("cart_id").agg(
        F.sum(F.coalesce(F.col("base_price"), F.lit(0.0)) * F.col("quantity")).alias("total"),
        F.sum("quantity").cast("long").alias("units"))


def receipt_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Receipt rows: ``{name} (x{quantity})``, line amount and the rounded cart total.

    The cart total is an aggregate joined back to the lines rather than a
    window over the cart, so a very large cart is summed map-side.
    """
    priced = lines.join(products.select("product_id", "name", "base_price"), "product_id")
    priced = priced.withColumn(
        "line_amount", F.coalesce(F.col("base_price"), F.lit(0.0)) * F.col("quantity"))
    totals = priced.groupBy("cart_id").agg(
        F.bround(F.sum("line_amount"), 2).alias("cart_total"))
    return priced.join(totals, "cart_id").select(
        "cart_id", "product_id",
        F.format_string("%s (x%d)", F.col("name"), F.col("quantity")).alias("label"),
        "line_amount", "cart_total")


def resolve_scans(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Scans whose leading integer is a product id; each is one unit added."""
    keyed = scans.withColumn("product_id", leading_integer("code"))
    return keyed.join(products.select("product_id"), "product_id").select(
        "scan_id", "cart_id", "ts", "product_id")


# Reference SQL (DuckDB) over tables registered under their own names.
CHECKOUTS_SQL = r"""
once AS (SELECT DISTINCT ON (checkout_id) checkout_id, created_at, payload FROM checkouts),
docs AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY'
                 THEN json_extract(payload, '$.items') END AS items_json
  FROM once),
elems AS (
  SELECT checkout_id, created_at, i + 1 AS line_no, json_extract(items_json, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(items_json) AS BIGINT))) AS i
        FROM docs WHERE items_json IS NOT NULL)),
typed AS (
  SELECT *, coalesce(json_type(e) = 'OBJECT'
              AND json_type(e, '$.product_id') IN ('UBIGINT', 'BIGINT')
              AND json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT')
              AND json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS ok
  FROM elems),
validity AS (
  SELECT d.checkout_id, d.created_at, d.payload,
         d.items_json IS NOT NULL AND coalesce(bool_and(t.ok), true) AS valid
  FROM docs d LEFT JOIN typed t ON d.checkout_id = t.checkout_id
  GROUP BY d.checkout_id, d.created_at, d.payload, d.items_json),
lines AS (
  SELECT t.checkout_id, CAST(t.line_no AS INTEGER) AS line_no, CAST(1 AS BIGINT) AS customer_id,
         CAST(json_extract(t.e, '$.product_id') AS BIGINT) AS product_id, t.created_at AS ts,
         CAST(json_extract(t.e, '$.quantity') AS BIGINT) AS quantity,
         CAST(CAST(json_extract_string(t.e, '$.price') AS DECIMAL(38,10))
              * CAST(json_extract(t.e, '$.quantity') AS BIGINT) AS DECIMAL(18,4)) AS amount
  FROM typed t JOIN validity v ON t.checkout_id = v.checkout_id WHERE v.valid),
unknown AS (
  SELECT DISTINCT checkout_id FROM lines
  WHERE product_id NOT IN (SELECT product_id FROM products)),
accepted AS (SELECT * FROM lines WHERE checkout_id NOT IN (SELECT checkout_id FROM unknown))
"""

RECORD_SALES_SQL = "WITH" + CHECKOUTS_SQL + """
SELECT (SELECT max(transaction_id) FROM purchases)
         + row_number() OVER (ORDER BY ts, checkout_id, line_no) AS transaction_id,
       checkout_id, line_no, customer_id, product_id, ts, quantity, amount
FROM accepted"""

CHECKOUT_REJECTS_SQL = "WITH" + CHECKOUTS_SQL + """
SELECT checkout_id, created_at, 'malformed' AS reason, payload FROM validity WHERE NOT valid
UNION ALL
SELECT v.checkout_id, v.created_at, 'unknown_product', v.payload
FROM validity v WHERE v.checkout_id IN (SELECT checkout_id FROM unknown)"""

DEDUCT_STOCK_SQL = "WITH" + CHECKOUTS_SQL + """,
sold AS (SELECT product_id, sum(quantity) AS q FROM accepted GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.base_price,
       CAST(CASE WHEN s.q IS NOT NULL THEN coalesce(p.stock, 0) - s.q ELSE p.stock END AS BIGINT)
         AS stock
FROM products p LEFT JOIN sold s ON p.product_id = s.product_id"""

LATEST_SETTINGS_SQL = """
known_updates AS (SELECT * FROM stock_updates WHERE product_id IN (SELECT product_id FROM products)),
latest AS (
  SELECT product_id, ts AS set_ts, quantity AS set_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, update_id DESC) AS rn
    FROM known_updates) WHERE rn = 1)"""

SET_STOCK_SQL = "WITH" + LATEST_SETTINGS_SQL + """
SELECT p.product_id, p.name, p.category, p.base_price,
       CAST(CASE WHEN l.product_id IS NOT NULL THEN l.set_qty ELSE p.stock END AS BIGINT) AS stock
FROM products p LEFT JOIN latest l ON p.product_id = l.product_id"""

STOCK_LEDGER_SQL = "WITH" + CHECKOUTS_SQL + "," + LATEST_SETTINGS_SQL + """,
after AS (
  SELECT a.product_id, sum(a.quantity) AS q
  FROM accepted a LEFT JOIN latest l ON a.product_id = l.product_id
  WHERE l.set_ts IS NULL OR a.ts > l.set_ts GROUP BY a.product_id),
st AS (
  SELECT p.product_id,
         CAST(CASE WHEN l.product_id IS NOT NULL THEN l.set_qty ELSE coalesce(p.stock, 0) END
              - coalesce(x.q, 0) AS BIGINT) AS stock
  FROM products p LEFT JOIN latest l ON p.product_id = l.product_id
  LEFT JOIN after x ON p.product_id = x.product_id)
SELECT product_id, stock, stock < 5 AS alert FROM st"""

# Direct replay of each cart line's events, one state step per event.
CART_STATE_SQL = """
WITH ev AS (SELECT * FROM cart_events WHERE action IN ('add', 'inc', 'dec', 'clear')),
clears AS (SELECT cart_id, max(event_id) AS last_clear FROM ev WHERE action = 'clear' GROUP BY cart_id),
live AS (
  SELECT e.* FROM ev e LEFT JOIN clears c ON e.cart_id = c.cart_id
  WHERE e.action <> 'clear' AND e.product_id IS NOT NULL
    AND (c.last_clear IS NULL OR e.event_id > c.last_clear)),
steps AS (
  SELECT cart_id, product_id,
         list_prepend(0, list(CASE action WHEN 'add' THEN 1 WHEN 'inc' THEN 2 ELSE 3 END
                              ORDER BY event_id)) AS codes
  FROM live GROUP BY cart_id, product_id),
replayed AS (
  SELECT cart_id, product_id,
         list_reduce(codes, lambda q, a: CASE WHEN a = 1 THEN q + 1
                                              WHEN q > 0 AND a = 2 THEN q + 1
                                              WHEN q > 0 AND a = 3 THEN q - 1
                                              ELSE q END) AS quantity
  FROM steps)
SELECT cart_id, product_id, CAST(quantity AS BIGINT) AS quantity FROM replayed WHERE quantity > 0"""

CART_TOTALS_SQL = "WITH cs AS (" + CART_STATE_SQL.replace("WITH ev AS", "WITH ev AS", 1) + """)
SELECT cs.cart_id, sum(coalesce(p.base_price, 0) * cs.quantity) AS total,
       CAST(sum(cs.quantity) AS BIGINT) AS units
FROM cs JOIN products p ON cs.product_id = p.product_id GROUP BY cs.cart_id"""

RECEIPT_LINES_SQL = "WITH cs AS (" + CART_STATE_SQL + """),
priced AS (
  SELECT cs.cart_id, cs.product_id,
         coalesce(p.name, 'null') || ' (x' || cs.quantity || ')' AS label,
         coalesce(p.base_price, 0) * cs.quantity AS line_amount
  FROM cs JOIN products p ON cs.product_id = p.product_id)
SELECT cart_id, product_id, label, line_amount,
       round_even(sum(line_amount) OVER (PARTITION BY cart_id), 2) AS cart_total
FROM priced"""

RESOLVE_SCANS_SQL = r"""
SELECT s.scan_id, s.cart_id, s.ts, p.product_id
FROM (SELECT *, TRY_CAST(regexp_extract(code, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS BIGINT) AS pid
      FROM scans) s
JOIN products p ON s.pid = p.product_id"""

STREAM_SALES_SQL = "WITH" + CHECKOUTS_SQL + """
SELECT checkout_id, line_no, customer_id, product_id, ts, quantity, amount FROM accepted"""

STREAM_REVENUE_SQL = "WITH" + CHECKOUTS_SQL + """
SELECT CAST(ts AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM accepted GROUP BY 1"""

REJECTED_STOCK_UPDATES_SQL = """
SELECT * FROM stock_updates WHERE product_id NOT IN (SELECT product_id FROM products)"""

AUDIT_STOCK_COUNTS_SQL = "WITH" + CHECKOUTS_SQL + stock_history.AUDIT_STOCK_COUNTS_SQL
STOCKOUTS_SQL = "WITH" + CHECKOUTS_SQL + stock_history.STOCKOUTS_SQL
