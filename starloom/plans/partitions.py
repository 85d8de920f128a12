"""Yearly range partitions of the order lines: the partition report, and
moving one partition out to staging and back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import partitions as P
from starloom.plans.common import order_lines
from starloom.sources.storage import run_folder

# Yearly boundaries on the order date; RIGHT puts each boundary in the
# partition above it.
ORDER_DATE_BOUNDS = [_dt.datetime(2022, 1, 1), _dt.datetime(2023, 1, 1), _dt.datetime(2024, 1, 1)]
SIDE = P.RIGHT
MOVED_PARTITION = 3


def partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bounds, side and predicate of each yearly order-date partition."""
    return P.partition_report(order_lines(spark, folder), "order_date", ORDER_DATE_BOUNDS, SIDE)


def partition_report_left(spark: SparkSession, folder: str) -> DataFrame:
    """The same report with side LEFT: each boundary closes the partition
    below it, so a line placed exactly at midnight on 1 January belongs to
    the earlier year."""
    return P.partition_report(order_lines(spark, folder), "order_date", ORDER_DATE_BOUNDS, P.LEFT)


def _totals(df: DataFrame) -> DataFrame:
    """Rows and sales of every partition; an empty one has 0 rows and no sales."""
    found = df.groupBy(F.col(P.PARTITION_COL).cast("int").alias(P.PARTITION_COL)).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount")
    )
    every = df.sparkSession.range(1, len(ORDER_DATE_BOUNDS) + 2).select(F.col("id").cast("int").alias(P.PARTITION_COL))
    return every.join(found, P.PARTITION_COL, "left").fillna(0, ["row_count"])


def partition_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines by yearly partition, move partition 3 to a
    staging table, validate it, switch it back, and report per-partition
    totals read from the table afterwards (checked against the totals
    before the move)."""
    root = run_folder(spark, "order_partitions")
    table, stage = f"{root}/table", f"{root}/stage"
    P.partition_write(order_lines(spark, folder), "order_date", ORDER_DATE_BOUNDS, SIDE, table)
    before = {r[0]: (r[1], r[2]) for r in _totals(spark.read.parquet(table)).collect()}

    # The restore refuses a non-empty partition and NULL or out-of-range
    # staged rows, and verifies row counts before it empties the stage.
    P.partition_extract(spark, table, MOVED_PARTITION, stage)
    P.partition_restore(spark, stage, table, "order_date", ORDER_DATE_BOUNDS, SIDE, MOVED_PARTITION)

    after = _totals(spark.read.parquet(table))
    if {r[0]: (r[1], r[2]) for r in after.collect()} != before:
        raise RuntimeError("partition totals changed across the move")
    return after


PARTITION_REPORT_SQL = """
WITH p AS (
  SELECT CAST(1 + (order_date >= TIMESTAMP '2022-01-01')::INT + (order_date >= TIMESTAMP '2023-01-01')::INT
              + (order_date >= TIMESTAMP '2024-01-01')::INT AS INTEGER) AS partition_number
  FROM reseller_orders
),
c AS (SELECT coalesce(partition_number, 1) AS partition_number, count(*) AS n FROM p GROUP BY 1),
f(partition_number, lower_bound, upper_bound, predicate) AS (VALUES
  (1, NULL::TIMESTAMP, TIMESTAMP '2022-01-01', 'order_date < ''2022-01-01T00:00:00'''),
  (2, TIMESTAMP '2022-01-01', TIMESTAMP '2023-01-01',
   'order_date >= ''2022-01-01T00:00:00'' AND order_date < ''2023-01-01T00:00:00'''),
  (3, TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01',
   'order_date >= ''2023-01-01T00:00:00'' AND order_date < ''2024-01-01T00:00:00'''),
  (4, TIMESTAMP '2024-01-01', NULL::TIMESTAMP, 'order_date >= ''2024-01-01T00:00:00''')
)
SELECT CAST(f.partition_number AS INTEGER) AS partition_number, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
  f.lower_bound, f.upper_bound, 'RIGHT' AS side, f.predicate
FROM f LEFT JOIN c USING (partition_number)
"""

PARTITION_MAINTENANCE_SQL = """
SELECT CAST(1 + (order_date >= TIMESTAMP '2022-01-01')::INT + (order_date >= TIMESTAMP '2023-01-01')::INT
            + (order_date >= TIMESTAMP '2024-01-01')::INT AS INTEGER) AS partition_number,
  CAST(count(*) AS BIGINT) AS row_count, CAST(sum(sales_amount) AS DECIMAL(29, 4)) AS sales_amount
FROM reseller_orders GROUP BY 1
"""

PARTITION_REPORT_LEFT_SQL = """
WITH p AS (
  SELECT CAST(1 + (order_date > TIMESTAMP '2022-01-01')::INT + (order_date > TIMESTAMP '2023-01-01')::INT
              + (order_date > TIMESTAMP '2024-01-01')::INT AS INTEGER) AS partition_number
  FROM reseller_orders
),
c AS (SELECT coalesce(partition_number, 1) AS partition_number, count(*) AS n FROM p GROUP BY 1),
f(partition_number, lower_bound, upper_bound, predicate) AS (VALUES
  (1, NULL::TIMESTAMP, TIMESTAMP '2022-01-01', 'order_date <= ''2022-01-01T00:00:00'''),
  (2, TIMESTAMP '2022-01-01', TIMESTAMP '2023-01-01',
   'order_date > ''2022-01-01T00:00:00'' AND order_date <= ''2023-01-01T00:00:00'''),
  (3, TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01',
   'order_date > ''2023-01-01T00:00:00'' AND order_date <= ''2024-01-01T00:00:00'''),
  (4, TIMESTAMP '2024-01-01', NULL::TIMESTAMP, 'order_date > ''2024-01-01T00:00:00''')
)
SELECT CAST(f.partition_number AS INTEGER) AS partition_number, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
  f.lower_bound, f.upper_bound, 'LEFT' AS side, f.predicate
FROM f LEFT JOIN c USING (partition_number)
"""
