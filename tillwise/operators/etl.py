"""Raw invoice lines to product, customer and transaction tables.

The invoice export carries natural keys only (stock codes, customer
numbers). These operators clean the lines, build one product per stock code
and one customer per customer number, and give both surrogate ids that are
gapless and reproducible, then turn the lines into transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.expressions import keyed_hash32
from tillwise.operators.baskets import BASKETS_SQL
from tillwise.operators.ids import dense_ids
from tillwise.schemas import MONEY

# Placeholder categories given to invoice-built products, in this order.
PLACEHOLDER_CATEGORIES = ["Home", "Gift", "Office", "Decor", "Kitchen"]


def clean_invoices(typed: DataFrame) -> DataFrame:
    """Lines with a customer, quantity > 0, price > 0 and a readable time.

    Cancellations (negative quantities) and adjustments (negative prices)
    drop out; repeated lines stay, each as its own row.
    """
    return typed.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)
                        & (F.col("price") > 0) & F.col("invoice_ts").isNotNull())


def unreadable_dates(typed: DataFrame) -> DataFrame:
    """Lines set aside because their invoice time is missing or unreadable."""
    return typed.filter(F.col("invoice_ts").isNull())


def backfill_attributes(products: DataFrame, seed: int = 42, key: str = "stock_code") -> DataFrame:
    """Placeholder category and stock (0 to 99) per product.

    Invoices carry neither, so each comes from a keyed hash of the natural
    key with ``seed``, salted differently for category and stock. The same
    key and seed always give the same values, whatever the partitioning.
    """
    cats = F.array(*[F.lit(c) for c in PLACEHOLDER_CATEGORIES])
    h_cat = keyed_hash32(F.lit(seed), F.lit("category"), F.col(key))
    h_stock = keyed_hash32(F.lit(seed), F.lit("stock"), F.col(key))
    return products.withColumns({
        "category": F.element_at(cats, (F.pmod(h_cat, F.lit(len(PLACEHOLDER_CATEGORIES))) + 1).cast("int")),
        "stock": F.pmod(h_stock, F.lit(100)).cast("long"),
    })


def product_texts(clean: DataFrame) -> DataFrame:
    """Lines and summed prices per stock code and description.

    All that is known of products follows from these counts, and those of later
    lines can be added to them. The map-side partial aggregate shrinks a hot code
    before anything is shuffled.
    """
    return (clean.filter(F.col("stock_code").isNotNull()).groupBy("stock_code", "description")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").cast("decimal(38,4)").alias("price_sum")))


def add_texts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The counts of :func:`product_texts` over the lines of both tables."""
    return old.unionByName(new).groupBy("stock_code", "description").agg(
        F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"))


def product_values(per_text: DataFrame) -> DataFrame:
    """Name and base price per stock code.

    name: the commonest non-null description of the code (ties to the
    smallest text, ``Unknown`` when all are null); base_price: plain mean
    price of the code's lines.
    """
    per_code = per_text.groupBy("stock_code").agg(
        F.min(F.when(F.col("description").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d")))
              ).alias("best"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("n").alias("lines"))
    return per_code.select(
        "stock_code",
        F.coalesce(F.col("best.d"), F.lit("Unknown")).alias("name"),
        (F.col("price_sum").cast("double") / F.col("lines")).alias("base_price"))


def product_dimension(clean: DataFrame, seed: int = 42) -> DataFrame:
    """One product per exact stock code, numbered in code order."""
    dim = dense_ids(product_values(product_texts(clean)), ["stock_code"], "product_id")
    dim = backfill_attributes(dim, seed)
    return dim.select("product_id", "stock_code", "name", "base_price", "category", "stock")


def customer_dimension(clean: DataFrame, first_id: int = 1) -> DataFrame:
    """One customer per customer number, numbered from ``first_id`` by first appearance.

    The id ranks the smallest ``source_order`` among the customer's clean
    lines; name and email are derived from the new id.
    """
    first = clean.groupBy("customer_id").agg(F.min("source_order").alias("first_order"))
    first = first.withColumnRenamed("customer_id", "source_customer_id")
    dim = dense_ids(first, ["first_order"], "customer_id", start=first_id)
    return customer_details(dim)


def customer_details(numbered: DataFrame) -> DataFrame:
    """Name and email of numbered customers, derived from their ids."""
    return numbered.select(
        "customer_id", "source_customer_id",
        F.format_string("Customer %d", F.col("customer_id")).alias("name"),
        F.format_string("user%d@example.com", F.col("customer_id")).alias("email"))


def build_transactions(clean: DataFrame, products: DataFrame, customers: DataFrame,
                       first_id: int = 1) -> DataFrame:
    """Clean lines with surrogate ids and exact line amounts.

    Lines whose stock code or customer has no dimension row are dropped;
    transaction ids rank ``source_order`` among the kept lines, from ``first_id``. Both joins
    are against dimensions; adaptive execution broadcasts them when their
    materialised size is small and splits a hot stock code's partition
    otherwise.
    """
    keyed = (clean.filter(F.col("stock_code").isNotNull())
             .join(products.select("stock_code", "product_id"), "stock_code")
             .join(customers.select(F.col("source_customer_id").alias("customer_id"),
                                    F.col("customer_id").alias("new_customer_id")),
                   "customer_id"))
    tx = keyed.select(
        "source_order",
        F.col("new_customer_id").alias("customer_id"),
        "product_id",
        F.col("invoice_ts").alias("ts"),
        "quantity",
        (F.col("quantity").cast(MONEY) * F.col("price")).cast(MONEY).alias("amount"))
    tx = dense_ids(tx, ["source_order"], "transaction_id", start=first_id)
    return tx.select("transaction_id", "customer_id", "product_id", "ts", "quantity",
                     "amount", "source_order")


def recent_transactions(tx: DataFrame, n: int = 50000) -> DataFrame:
    """The ``n`` newest transactions (ties: larger id is newer), ids unchanged.

    The limit is the feature: it plans as a bounded top-n, never a full sort.
    """
    return tx.orderBy(F.col("ts").desc_nulls_last(), F.col("transaction_id").desc()).limit(n)


def load_audit(raw: DataFrame, typed: DataFrame, clean: DataFrame, products: DataFrame,
               customers: DataFrame, tx: DataFrame, purchases: DataFrame,
               store_products: DataFrame, store_customers: DataFrame) -> DataFrame:
    """Row counts per ETL and load stage, orphan sales included.

    ``loaded`` counts purchases whose product and customer both exist;
    every other purchase (null ids too) is an orphan, counted once. Each
    count is a global aggregate with a map-side partial count.
    """
    known_p = store_products.select(F.col("product_id").alias("_p")).distinct()
    known_c = store_customers.select(F.col("customer_id").alias("_c")).distinct()
    flagged = (purchases.select("product_id", "customer_id")
               .join(known_p, F.col("product_id") == F.col("_p"), "left")
               .join(known_c, F.col("customer_id") == F.col("_c"), "left"))
    kept = F.col("_p").isNotNull() & F.col("_c").isNotNull()

    def stage(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows")

    parts = [
        stage("raw", raw, F.count(F.lit(1))),
        stage("unreadable_dates", typed, F.count_if(F.col("invoice_ts").isNull())),
        stage("cleaned", clean, F.count(F.lit(1))),
        stage("products", products, F.count(F.lit(1))),
        stage("customers", customers, F.count(F.lit(1))),
        stage("transactions", tx, F.count(F.lit(1))),
        stage("loaded", flagged, F.count_if(kept)),
        stage("orphans", flagged, F.count_if(~kept)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) over tables registered under their own names.
TYPED_INVOICES_SQL = r"""
typed AS (
  SELECT source_order, invoice_no, stock_code, description, quantity,
         CASE WHEN regexp_full_match(trim(invoice_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(invoice_date), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(trim(invoice_date), '%m/%d/%Y %H:%M') END AS invoice_ts,
         CAST(price AS DECIMAL(18,4)) AS price,
         CASE WHEN regexp_full_match(trim(customer_ref), '[0-9]+(\.0+)?')
                THEN TRY_CAST(regexp_extract(trim(customer_ref), '^([0-9]+)', 1) AS BIGINT) END
           AS customer_id,
         country
  FROM invoice_lines),
clean AS (
  SELECT * FROM typed
  WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND invoice_ts IS NOT NULL),
codes AS (
  SELECT stock_code, CAST(sum(price) AS DOUBLE) / count(price) AS base_price
  FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code),
texts AS (
  SELECT stock_code, description, count(*) AS n
  FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL
  GROUP BY stock_code, description),
best AS (
  SELECT stock_code, description FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn
    FROM texts) WHERE rn = 1),
pdim AS (
  SELECT row_number() OVER (ORDER BY c.stock_code) AS product_id, c.stock_code,
         coalesce(b.description, 'Unknown') AS name, c.base_price,
         ['Home', 'Gift', 'Office', 'Decor', 'Kitchen'][
           ('0x' || substr(md5(concat_ws('|', '42', 'category', c.stock_code)), 1, 8))::BIGINT % 5 + 1]
           AS category,
         ('0x' || substr(md5(concat_ws('|', '42', 'stock', c.stock_code)), 1, 8))::BIGINT % 100
           AS stock
  FROM codes c LEFT JOIN best b USING (stock_code)),
cdim AS (
  SELECT row_number() OVER (ORDER BY first_order) AS customer_id,
         customer_id AS source_customer_id
  FROM (SELECT customer_id, min(source_order) AS first_order FROM clean GROUP BY customer_id)),
txs AS (
  SELECT row_number() OVER (ORDER BY l.source_order) AS transaction_id,
         c.customer_id, p.product_id, l.invoice_ts AS ts, l.quantity,
         CAST(l.quantity * l.price AS DECIMAL(18,4)) AS amount, l.source_order
  FROM clean l JOIN pdim p ON l.stock_code = p.stock_code
  JOIN cdim c ON l.customer_id = c.source_customer_id)
"""

READ_INVOICES_SQL = "WITH" + TYPED_INVOICES_SQL + "SELECT * FROM typed"
CLEAN_INVOICES_SQL = "WITH" + TYPED_INVOICES_SQL + "SELECT * FROM clean"
PRODUCT_DIMENSION_SQL = ("WITH" + TYPED_INVOICES_SQL
                         + "SELECT product_id, stock_code, name, base_price, category, stock FROM pdim")
BACKFILL_ATTRIBUTES_SQL = ("WITH" + TYPED_INVOICES_SQL
                           + "SELECT product_id, stock_code, category, stock FROM pdim")
CUSTOMER_DIMENSION_SQL = ("WITH" + TYPED_INVOICES_SQL
                          + "SELECT customer_id, source_customer_id, "
                            "'Customer ' || customer_id AS name, "
                            "'user' || customer_id || '@example.com' AS email FROM cdim")
BUILD_TRANSACTIONS_SQL = "WITH" + TYPED_INVOICES_SQL + "SELECT * FROM txs"
INVOICE_ETL_SQL = ("WITH" + TYPED_INVOICES_SQL
                   + "SELECT transaction_id, customer_id, product_id, ts, quantity, amount FROM txs")
RECENT_TRANSACTIONS_SQL = ("WITH" + TYPED_INVOICES_SQL
                           + "SELECT * FROM txs ORDER BY ts DESC, transaction_id DESC LIMIT 50000")
LOAD_AUDIT_SQL = ("WITH" + TYPED_INVOICES_SQL + r""",
flagged AS (
  SELECT (p.product_id IS NOT NULL AND c.customer_id IS NOT NULL) AS kept
  FROM purchases s
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON s.product_id = p.product_id
  LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON s.customer_id = c.customer_id)
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines
UNION ALL SELECT 'unreadable_dates', CAST(count(*) FILTER (WHERE invoice_ts IS NULL) AS BIGINT) FROM typed
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM pdim
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM cdim
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM txs
UNION ALL SELECT 'loaded', CAST(count(*) FILTER (WHERE kept) AS BIGINT) FROM flagged
UNION ALL SELECT 'orphans', CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) FROM flagged
""")
BOUGHT_TOGETHER_SQL = "WITH" + TYPED_INVOICES_SQL + BASKETS_SQL
