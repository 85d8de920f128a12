"""Decoding and binning jobs over products and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import bins, decode
from starloom.plans.common import order_lines
from starloom.sources.tables import read_table

# Style codes and their labels.
STYLE_LABELS = {"U": "Universal", "W": "Womens", "M": "Mens"}

# Order status codes and their labels.
ORDER_STATUS_LABELS = {
    "1": "Open",
    "2": "Approved",
    "3": "Backordered",
    "4": "Rejected",
    "5": "Shipped",
    "6": "Cancelled",
}

# Quantity classes: upper-inclusive thresholds and the labels between them.
QUANTITY_EDGES = [5, 10]
QUANTITY_LABELS = ["Small", "Medium", "Large"]

# The same classes as half-open [low, high) ranges; None is unbounded.
QUANTITY_RANGES = [("Small", None, 5), ("Medium", 5, 10), ("Large", 10, None)]

# Sales amounts are binned by their integer thousands.
AMOUNT_SCALE = 1000


def decode_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Finished-goods flag of each product as Yes / No / unknown, raw value kept."""
    products = read_table(spark, folder, "products").select("product_key", "finished_goods")
    return decode.decode_flag(products, "finished_goods", "No", "Yes", "unknown").select(
        "product_key", "finished_goods", "_finished_goods"
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Style label of each product from the literal style list; anything
    else is 'other'."""
    products = read_table(spark, folder, "products").select("product_key", "style")
    return decode.decode_codes(products, "style", STYLE_LABELS, "other", "style_label")


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a listed status code and its label; other codes drop out."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "status_code")
    return decode.decode_strict(lines, "status_code", ORDER_STATUS_LABELS, "status_label")


def decode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Product-line label of each product through the stored code lookup."""
    products = read_table(spark, folder, "products").select("product_key", "product_line")
    lookup = read_table(spark, folder, "code_lookups").where(F.col("code_set") == "product_line")
    return decode.decode_lookup(
        products, "product_line", lookup, "code", "description", "product_line_label"
    ).select("product_key", "product_line_label", "_product_line")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Product colour with a copy in which NULL reads 'N/A'."""
    products = read_table(spark, folder, "products").select("product_key", "color")
    return decode.fill_missing(products, ["color"], "N/A", "_filled")


def bin_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity classes in use (upper-inclusive thresholds) with line counts."""
    return bins.bin_labels(order_lines(spark, folder), "order_quantity", QUANTITY_EDGES, QUANTITY_LABELS)


def bin_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines labelled through the table of observed quantities."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "order_quantity")
    return bins.bin_lookup(lines, "order_quantity", QUANTITY_EDGES, QUANTITY_LABELS).select(
        "order_number", "line_number", "order_quantity", "bin_label"
    )


def bin_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines labelled by the integer thousands of their sales amount."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "sales_amount")
    return bins.bin_scaled(lines, "sales_amount", AMOUNT_SCALE, QUANTITY_EDGES, QUANTITY_LABELS)


def bin_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Label of every integer quantity from 0 to the largest ordered."""
    return bins.bin_dense(order_lines(spark, folder), "order_quantity", QUANTITY_EDGES, QUANTITY_LABELS)


def bin_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to the half-open quantity ranges."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "order_quantity")
    return bins.bin_range_join(lines, "order_quantity", QUANTITY_RANGES)


def bin_range_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to the half-open ranges by integer thousands of sales."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "sales_amount")
    return bins.bin_range_scaled(lines, "sales_amount", AMOUNT_SCALE, QUANTITY_RANGES).select(
        "order_number", "line_number", "amount_key", "bin_label"
    )


DECODE_FLAG_SQL = """
SELECT product_key,
  CASE finished_goods WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'unknown' END AS finished_goods,
  finished_goods AS _finished_goods
FROM products
"""

DECODE_CODES_SQL = """
SELECT product_key, style,
  CASE style WHEN 'U' THEN 'Universal' WHEN 'W' THEN 'Womens' WHEN 'M' THEN 'Mens' ELSE 'other' END
    AS style_label
FROM products
"""

DECODE_STRICT_SQL = """
SELECT o.order_number, o.line_number, o.status_code, s.label AS status_label
FROM reseller_orders o
JOIN (VALUES ('1', 'Open'), ('2', 'Approved'), ('3', 'Backordered'), ('4', 'Rejected'),
             ('5', 'Shipped'), ('6', 'Cancelled')) AS s(code, label)
  ON o.status_code = s.code
"""

DECODE_LOOKUP_SQL = """
SELECT p.product_key, coalesce(l.description, 'unknown') AS product_line_label, l.code AS _product_line
FROM products p
LEFT JOIN (SELECT code, description FROM code_lookups WHERE code_set = 'product_line') l
  ON p.product_line = l.code
"""

FILL_MISSING_SQL = """
SELECT product_key, color, coalesce(color, 'N/A') AS color_filled FROM products
"""

BIN_LABELS_SQL = """
SELECT CASE WHEN order_quantity <= 5 THEN 'Small' WHEN order_quantity <= 10 THEN 'Medium'
            ELSE 'Large' END AS bin_label,
       CAST(count(*) AS BIGINT) AS line_count
FROM reseller_orders GROUP BY 1
"""

BIN_LOOKUP_SQL = """
SELECT order_number, line_number, order_quantity,
  CASE WHEN order_quantity <= 5 THEN 'Small' WHEN order_quantity <= 10 THEN 'Medium' ELSE 'Large' END
    AS bin_label
FROM reseller_orders WHERE order_quantity IS NOT NULL
"""

BIN_SCALED_SQL = """
WITH k AS (
  SELECT order_number, line_number, sales_amount,
    CAST(round(sales_amount / 1000) AS BIGINT) AS amount_key
  FROM reseller_orders
)
SELECT *, CASE WHEN amount_key <= 5 THEN 'Small' WHEN amount_key <= 10 THEN 'Medium' ELSE 'Large' END
  AS bin_label
FROM k
"""

BIN_DENSE_SQL = """
SELECT CAST(v AS INTEGER) AS quantity_value,
  CASE WHEN v <= 5 THEN 'Small' WHEN v <= 10 THEN 'Medium' ELSE 'Large' END AS bin_label
FROM range(0, (SELECT max(order_quantity) FROM reseller_orders) + 1) AS t(v)
"""

BIN_RANGE_JOIN_SQL = """
SELECT o.order_number, o.line_number, o.order_quantity, r.label AS bin_label
FROM reseller_orders o
JOIN (VALUES ('Small', NULL, 5), ('Medium', 5, 10), ('Large', 10, NULL)) AS r(label, lo, hi)
  ON (r.lo IS NULL OR o.order_quantity >= r.lo) AND (r.hi IS NULL OR o.order_quantity < r.hi)
"""

BIN_RANGE_SCALED_SQL = """
WITH k AS (
  SELECT order_number, line_number, CAST(round(sales_amount / 1000) AS BIGINT) AS amount_key
  FROM reseller_orders
)
SELECT k.order_number, k.line_number, k.amount_key, r.label AS bin_label
FROM k
JOIN (VALUES ('Small', NULL, 5), ('Medium', 5, 10), ('Large', 10, NULL)) AS r(label, lo, hi)
  ON (r.lo IS NULL OR k.amount_key >= r.lo) AND (r.hi IS NULL OR k.amount_key < r.hi)
"""
