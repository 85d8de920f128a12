"""Measure jobs over the order lines: summaries per product subcategory,
roll-ups that compare right and wrong formulas, row measures, grand totals,
report texts and aggregate facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import measures
from starloom.plans.calendar import order_calendar
from starloom.plans.common import current_products, order_lines
from starloom.sources.storage import run_folder, write_table


def with_subcategory(spark: SparkSession, folder: str, per_code: DataFrame) -> DataFrame:
    """Rows keyed by product code with the subcategory of the code's current
    version; NULL when the code has no current version or no subcategory."""
    products = current_products(spark, folder, "product_code", "subcategory_key")
    return per_code.join(products, "product_code", "left")


def subcategory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Measure summary per subcategory, summed per product code first so the
    product lookup sees one row per code."""
    per_code = measures.measure_partials(order_lines(spark, folder), ["product_code"])
    return measures.summary_from_partials(with_subcategory(spark, folder, per_code), ["subcategory_key"])


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, cost, quantity, discount, margin, margin ratio, mean price,
    line count and mean sales per product subcategory."""
    return subcategory_summary(spark, folder)


def rollup_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of subcategory totals next to the total of per-subcategory
    differences of sales and cost."""
    return measures.rollup_additive(subcategory_summary(spark, folder))


def rollup_product(spark: SparkSession, folder: str) -> DataFrame:
    """True sales next to two rebuilds from averaged prices, per subcategory
    and on grand totals."""
    per_code = measures.product_partials(order_lines(spark, folder), ["product_code"])
    return measures.rollup_product_from_partials(with_subcategory(spark, folder, per_code), ["subcategory_key"])


def rollup_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of subcategory margin ratios next to the ratio of total margin
    to total sales."""
    return measures.rollup_ratio(subcategory_summary(spark, folder))


def rollup_average(spark: SparkSession, folder: str) -> DataFrame:
    """Line-weighted mean sales next to the mean of subcategory means."""
    return measures.rollup_average(subcategory_summary(spark, folder))


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Report texts per subcategory: grouped sales, padded line count and
    margin percentage."""
    return measures.format_measures(subcategory_summary(spark, folder), ["subcategory_key"])


def reconcile_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales total next to the total of quantity x price - discount,
    with the number of lines that disagree."""
    return measures.reconcile_measure(order_lines(spark, folder))


def row_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Amount, margin and margin ratio of every order line."""
    lines = order_lines(spark, folder)
    return measures.row_measures(lines).select(
        "order_number", "line_number", "amount", "margin", "margin_ratio"
    )


def attach_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the table-wide sales total and its share of it."""
    lines = order_lines(spark, folder).select("order_number", "line_number", "sales_amount")
    return measures.attach_grand_total(lines, "sales_amount")


def daily_fact(lines: DataFrame) -> DataFrame:
    """Line count, quantity and sales per order day."""
    return measures.aggregate_fact(lines, "order_date", ["order_quantity", "sales_amount"]).select(
        "order_date_key",
        "line_count",
        F.col("order_quantity").cast("bigint").alias("order_quantity"),
        "sales_amount",
    )


def aggregate_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily aggregate fact."""
    out = run_folder(spark, "daily_fact")
    return write_table(daily_fact(order_lines(spark, folder)), out)


def monthly_periodic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and sales per month of the calendar, empty months included."""
    return measures.periodic_snapshot(
        order_lines(spark, folder), order_calendar(spark, folder), "order_date", "sales_amount"
    )


_LINES_WITH_SUBCATEGORY = """
WITH cur AS (
  SELECT product_code, max_by(subcategory_key, product_key) AS subcategory_key
  FROM products WHERE end_date IS NULL GROUP BY product_code
),
l AS (SELECT o.*, cur.subcategory_key FROM reseller_orders o LEFT JOIN cur USING (product_code))
"""

_SUMMARY = (
    _LINES_WITH_SUBCATEGORY
    + """,
s AS (
  SELECT subcategory_key,
    CAST(sum(sales_amount) AS DECIMAL(29, 4)) AS sales,
    CAST(sum(total_product_cost) AS DECIMAL(29, 4)) AS cost,
    CAST(sum(order_quantity) AS BIGINT) AS quantity,
    CAST(sum(discount_amount) AS DECIMAL(29, 4)) AS discount,
    CAST(sum(sales_amount) - sum(total_product_cost) AS DECIMAL(30, 4)) AS margin,
    CASE WHEN sum(sales_amount) = 0 THEN NULL
         ELSE CAST(sum(sales_amount) - sum(total_product_cost) AS DOUBLE) / CAST(sum(sales_amount) AS DOUBLE)
    END AS margin_ratio,
    avg(CAST(unit_price AS DOUBLE)) AS mean_price,
    CAST(count(*) AS BIGINT) AS line_count,
    avg(CAST(sales_amount AS DOUBLE)) AS mean_sales
  FROM l GROUP BY subcategory_key
)
"""
)

MEASURE_SUMMARY_SQL = _SUMMARY + "SELECT * FROM s"

ROLLUP_ADDITIVE_SQL = (
    _SUMMARY
    + """SELECT CAST(sum(sales) - sum(cost) AS DECIMAL(38, 4)) AS diff_of_sums,
  CAST(sum(sales - cost) AS DECIMAL(38, 4)) AS sum_of_diffs FROM s"""
)

ROLLUP_RATIO_SQL = (
    _SUMMARY
    + """SELECT CAST(sum(sales) AS DECIMAL(38, 4)) AS total_sales,
  CAST(sum(margin) AS DECIMAL(38, 4)) AS total_margin,
  avg(margin_ratio) AS mean_of_ratios,
  CASE WHEN sum(sales) = 0 THEN NULL ELSE CAST(sum(margin) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END
    AS ratio_of_sums
FROM s"""
)

ROLLUP_AVERAGE_SQL = (
    _SUMMARY
    + """SELECT CAST(sum(sales) AS DECIMAL(38, 4)) AS total_sales,
  CAST(sum(line_count) AS BIGINT) AS total_lines,
  CAST(count(*) AS BIGINT) AS group_count,
  CAST(sum(sales) AS DOUBLE) / CAST(sum(line_count) AS DOUBLE) AS weighted_mean,
  avg(mean_sales) AS mean_of_means
FROM s"""
)

ROLLUP_PRODUCT_SQL = (
    _LINES_WITH_SUBCATEGORY
    + """,
k AS (SELECT * FROM l WHERE discount_amount IS NOT NULL),
g AS (
  SELECT avg(CAST(unit_price AS DOUBLE)) AS p, sum(CAST(order_quantity AS DOUBLE)) AS q,
    sum(CAST(discount_amount AS DOUBLE)) AS d
  FROM k GROUP BY subcategory_key
)
SELECT
  (SELECT CAST(sum(unit_price * order_quantity - discount_amount) AS DOUBLE) FROM k) AS true_sales,
  (SELECT sum(p * q - d) FROM g) AS group_rebuild,
  (SELECT avg(CAST(unit_price AS DOUBLE)) * sum(CAST(order_quantity AS DOUBLE))
          - sum(CAST(discount_amount AS DOUBLE)) FROM k) AS total_rebuild
"""
)

FORMAT_MEASURES_SQL = (
    _SUMMARY
    + """SELECT subcategory_key,
  format('{:,}', CAST(round(sales) AS HUGEINT)) AS sales_text,
  lpad(CAST(line_count AS VARCHAR), CAST(greatest(3, length(CAST(line_count AS VARCHAR))) AS INTEGER), '0') AS lines_text,
  CASE WHEN margin_ratio IS NULL THEN NULL
       ELSE printf('%.2f%%', round(margin_ratio * 100, 2)) END AS margin_pct_text
FROM s"""
)

RECONCILE_MEASURE_SQL = """
SELECT CAST(sum(sales_amount) AS DECIMAL(38, 4)) AS stored_total,
  CAST(sum(order_quantity * unit_price - coalesce(discount_amount, 0)) AS DECIMAL(38, 4)) AS formula_total,
  CAST(sum(sales_amount) - sum(order_quantity * unit_price - coalesce(discount_amount, 0)) AS DECIMAL(38, 4))
    AS difference,
  CAST(count(*) FILTER (WHERE sales_amount <> order_quantity * unit_price - coalesce(discount_amount, 0))
    AS BIGINT) AS mismatch_lines
FROM reseller_orders
"""

ROW_MEASURES_SQL = """
SELECT order_number, line_number,
  CAST(unit_price * order_quantity AS DECIMAL(30, 4)) AS amount,
  CAST(unit_price * order_quantity - total_product_cost AS DECIMAL(31, 4)) AS margin,
  CASE WHEN unit_price * order_quantity = 0 THEN NULL
       ELSE CAST(unit_price * order_quantity - total_product_cost AS DOUBLE)
            / CAST(unit_price * order_quantity AS DOUBLE) END AS margin_ratio
FROM reseller_orders
"""

ATTACH_GRAND_TOTAL_SQL = """
SELECT order_number, line_number, sales_amount,
  CAST(sum(sales_amount) OVER () AS DECIMAL(29, 4)) AS grand_total,
  CASE WHEN sum(sales_amount) OVER () = 0 THEN NULL
       ELSE CAST(sales_amount AS DOUBLE) / CAST(sum(sales_amount) OVER () AS DOUBLE) END AS share
FROM reseller_orders
"""

AGGREGATE_DAILY_FACT_SQL = """
SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
  CAST(count(*) AS BIGINT) AS line_count, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
  CAST(sum(sales_amount) AS DECIMAL(29, 4)) AS sales_amount
FROM reseller_orders GROUP BY 1
"""

MONTHLY_PERIODIC_SNAPSHOT_SQL = """
WITH b AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM reseller_orders),
months AS (
  SELECT CAST(t.m AS DATE) AS month_start
  FROM b, generate_series(make_date(y0, 1, 1), make_date(y1 + 1, 12, 1), INTERVAL 1 MONTH) AS t(m)
),
agg AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n, sum(sales_amount) AS s
  FROM reseller_orders GROUP BY 1
)
SELECT months.month_start, CAST(coalesce(agg.n, 0) AS BIGINT) AS line_count,
  CAST(agg.s AS DECIMAL(29, 4)) AS sales_amount
FROM months LEFT JOIN agg USING (month_start)
"""
