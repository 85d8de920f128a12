"""Profiling jobs: cardinalities, value frequencies and date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import profiling
from starloom.plans.common import order_lines
from starloom.sources.tables import read_table


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct and NULL counts per column of the flat financials export."""
    return profiling.profile_cardinality(read_table(spark, folder, "financials"))


def profile_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct counts per column of the order lines."""
    return profiling.profile_cardinality_approx(order_lines(spark, folder))


def profile_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product code, ranked most frequent first."""
    return profiling.profile_frequency(order_lines(spark, folder), "product_code")


def profile_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Extent and distinct days of each date column of the order lines."""
    return profiling.profile_date_range(
        order_lines(spark, folder), ["order_date", "due_date", "ship_date"]
    )


# Columns of the flat financials export, in table order.
FINANCIALS_COLUMNS = [
    "segment", "country", "product", "discount_band", "units_sold", "manufacturing_price",
    "sale_price", "gross_sales", "discounts", "net_sales", "cogs", "profit", "sale_date",
    "month_number", "month_name", "sale_year",
]

PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM financials"
    for c in FINANCIALS_COLUMNS
)

PROFILE_FREQUENCY_SQL = """
WITH c AS (SELECT product_code, CAST(count(*) AS BIGINT) AS row_count FROM reseller_orders GROUP BY 1)
SELECT product_code, row_count, CAST(rank() OVER (ORDER BY row_count DESC) AS INTEGER) AS frequency_rank
FROM c
"""

PROFILE_DATE_RANGE_SQL = """
SELECT 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  min(CAST(order_date AS DATE)) AS first_date, max(CAST(order_date AS DATE)) AS last_date,
  CAST(count(DISTINCT CAST(order_date AS DATE)) AS BIGINT) AS distinct_dates FROM reseller_orders
UNION ALL
SELECT 'due_date', CAST(count(*) AS BIGINT), min(CAST(due_date AS DATE)), max(CAST(due_date AS DATE)),
  CAST(count(DISTINCT CAST(due_date AS DATE)) AS BIGINT) FROM reseller_orders
UNION ALL
SELECT 'ship_date', CAST(count(*) AS BIGINT), min(CAST(ship_date AS DATE)), max(CAST(ship_date AS DATE)),
  CAST(count(DISTINCT CAST(ship_date AS DATE)) AS BIGINT) FROM reseller_orders
"""
