"""Shared inputs of the reseller jobs: the order lines and the current
product version per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines, in arrival order, re-sent copies included."""
    return read_table(spark, folder, "reseller_orders")


def current_products(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The current version (NULL end_date) of each product code.

    Should a code ever have two open versions, the one with the highest
    product_key wins, so a lookup through this table never repeats a line.
    """
    wanted = [c for c in cols if c != "product_code"]
    open_versions = read_table(spark, folder, "products").where(F.col("end_date").isNull())
    latest = open_versions.groupBy("product_code").agg(
        F.max_by(F.struct(*[F.col(c) for c in wanted]), F.col("product_key")).alias("_v")
    )
    return latest.select("product_code", *[F.col(f"_v.{c}").alias(c) for c in wanted])
