"""Binning numbers into labelled classes.

Two conventions exist side by side, and they differ at the edges:

* thresholds are upper-inclusive (``value <= edge``) and a NULL value falls
  into the last bin;
* ranges are half-open ``[low, high)``, a NULL bound is unbounded, and a NULL
  value matches no range and drops out.

Range tables are given as Python lists, so their size is fixed by the
caller and they are broadcast into a nested-loop join whose cost is linear
in the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.storage import run_folder, write_table

from starloom.operators.calendars import number_series


def threshold_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by upper-inclusive thresholds; NULL and values above the last
    edge get the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = value <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))


def scaled_key(value: Column, scale: float, rounding: str = "half_up") -> Column:
    """Integer key of value / scale, rounded half away from zero or truncated."""
    q = value / F.lit(scale)
    if rounding == "half_up":
        return F.round(q, 0).cast("bigint")
    if rounding == "truncate":
        return q.cast("bigint")
    raise ValueError(f"unknown rounding {rounding!r}")


def bin_labels(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], label_col: str = "bin_label"
) -> DataFrame:
    """Labels in use under the thresholds, with their row counts."""
    return (
        df.select(threshold_label(F.col(col), edges, labels).alias(label_col))
        .groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def bin_value_table(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], label_col: str = "bin_label"
) -> DataFrame:
    """Value-to-label table of the distinct non-NULL observed values."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.withColumn(label_col, threshold_label(F.col(col), edges, labels))


def bin_lookup(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], label_col: str = "bin_label"
) -> DataFrame:
    """Label each row through the value table built from the observed values.

    The table has one row per distinct value.  It is stored first, so the
    planner knows its size and sends it to the rows where it fits, instead of
    shuffling them by value; NULL values find no entry and drop out.
    """
    table = write_table(bin_value_table(df, col, edges, labels, label_col), run_folder(df.sparkSession, "bin_values"))
    return df.join(table, col, "inner")


def bin_scaled(
    df: DataFrame,
    col: str,
    scale: float,
    edges: Sequence[float],
    labels: Sequence[str],
    key_col: str = "amount_key",
    label_col: str = "bin_label",
    rounding: str = "half_up",
) -> DataFrame:
    """Key a continuous amount by its integer multiples of ``scale`` and label
    the key, so every row gets exactly one label."""
    key = scaled_key(F.col(col), scale, rounding)
    return df.withColumn(key_col, key).withColumn(
        label_col, threshold_label(F.col(key_col), edges, labels)
    )


def bin_dense(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    value_col: str = "quantity_value",
    label_col: str = "bin_label",
) -> DataFrame:
    """Value-to-label table for every integer from 0 to the largest value."""
    spark = df.sparkSession
    top = df.agg(F.max(col)).collect()[0][0]
    high = -1 if top is None else int(top)
    values = number_series(spark, 0, high, value_col).select(F.col(value_col).cast("int").alias(value_col))
    return values.withColumn(label_col, threshold_label(F.col(value_col), edges, labels))


def range_table(spark, ranges: Sequence[tuple[str, float | None, float | None]], label_col="bin_label"):
    """Literal table of (label, low, high) half-open ranges."""
    rows = [
        (label, None if low is None else float(low), None if high is None else float(high))
        for label, low, high in ranges
    ]
    return spark.createDataFrame(rows, f"{label_col} string, _low double, _high double")


def bin_range_join(
    df: DataFrame,
    col: str,
    ranges: Sequence[tuple[str, float | None, float | None]],
    label_col: str = "bin_label",
) -> DataFrame:
    """Join each row to every range [low, high) holding its value.

    Gaps drop rows and overlaps repeat them; a NULL value matches nothing.
    """
    table = range_table(df.sparkSession, ranges, label_col)
    v = F.col(col)
    cond = (F.col("_low").isNull() | (v >= F.col("_low"))) & (
        F.col("_high").isNull() | (v < F.col("_high"))
    ) & v.isNotNull()
    return df.join(F.broadcast(table), cond, "inner").drop("_low", "_high")


def bin_range_scaled(
    df: DataFrame,
    col: str,
    scale: float,
    ranges: Sequence[tuple[str, float | None, float | None]],
    key_col: str = "amount_key",
    label_col: str = "bin_label",
    rounding: str = "half_up",
) -> DataFrame:
    """:func:`bin_range_join` on the integer key of value / scale."""
    keyed = df.withColumn(key_col, scaled_key(F.col(col), scale, rounding))
    return bin_range_join(keyed, key_col, ranges, label_col)
