"""Schemas of the store tables and of the common sales schema.

Ids are 64-bit integers, times are naive wall-clock timestamps
(``timestamp_ntz``) and money that is summed is ``decimal(18,4)`` so sums do
not depend on partitioning or summation order.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

INVOICE_LINES = T.StructType([
    T.StructField("source_order", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("country", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("stock", T.LongType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_price", T.DoubleType()),
])

CHECKOUTS = T.StructType([
    T.StructField("checkout_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

STOCK_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

CART_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("product_id", T.LongType()),
])

SCANS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
])

PRICE_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price_override", T.DoubleType()),
])

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "checkouts": CHECKOUTS,
    "stock_updates": STOCK_UPDATES,
    "cart_events": CART_EVENTS,
    "scans": SCANS,
    "price_scenarios": PRICE_SCENARIOS,
}

# Header CSV files of the three store tables, under the column names other tools use.
PRODUCTS_FILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("stock", T.LongType()),
])

CUSTOMERS_FILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
])

SALES_FILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
])

# The common sales schema every loader conforms to.
TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", MONEY),
])
