"""Profiling a table to find dimension candidates.

Exact distinct counts of many columns would make Spark copy every row once
per column (an ``Expand``) and then shuffle all copies.  Here the columns
are stacked into (column, value) pairs and aggregated twice: the first
aggregation combines repeated values on the map side, so low-cardinality
columns shrink to a handful of rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stack(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                for c in cols
            ]
        )
    ).alias("p")
    return df.select(pairs).select("p.column_name", "p.value")


def profile_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: row count, exact distinct non-NULL count and NULL count.

    Values are compared through their text form, which is exact for text,
    integers, decimals and dates.
    """
    cols = list(cols or df.columns)
    counted = _stack(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_count"),
    )


def profile_cardinality_approx(
    df: DataFrame, cols: Sequence[str] | None = None, lg_config_k: int = 14, groups: int = 64
) -> DataFrame:
    """Per column: exact row count and a HyperLogLog distinct estimate.

    One pass with mergeable sketches: each task builds one sketch per column
    and only the sketches are shuffled, so the cost does not grow with the
    cardinality.  Tasks' sketches are merged in ``groups`` first and then once
    more, so no task reads those of every scan task.  With ``lg_config_k`` = 14 the relative standard error is
    about 0.8 %.  Values are sketched through their text form, which keeps
    distinct values distinct; an all-NULL column estimates exactly 0.
    """
    cols = list(cols or df.columns)
    merged = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.hll_sketch_agg(F.col(c).cast("string"), lg_config_k).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    one = merged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"_s{i}")), F.lit(0)).alias(f"_d{i}") for i in range(len(cols))],
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("approx_distinct"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    return one.select(F.col("_rows").alias("row_count"), pairs).select(
        "p.column_name", "row_count", "p.approx_distinct"
    )


def profile_frequency(df: DataFrame, col: str) -> DataFrame:
    """Rows per value, with ``frequency_rank`` = 1 + the number of values
    with strictly more rows (ties share a rank).

    The rank is computed from the histogram of counts (how many values have
    each count) instead of a window over all values in one task.  Distinct
    counts that sum to n rows number at most about sqrt(2n), so the
    histogram's running sum stays small however many values there are, and it
    can be sent to every task.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    histogram = counts.groupBy("row_count").agg(F.count(F.lit(1)).alias("_values"))
    ranks = histogram.select(
        "row_count",
        (
            F.coalesce(
                F.sum("_values").over(
                    Window.orderBy(F.col("row_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + 1
        )
        .cast("int")
        .alias("frequency_rank"),
    )
    return counts.join(F.broadcast(ranks), "row_count").select(col, "row_count", "frequency_rank")


def profile_date_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per date column: row count, first and last date, distinct dates."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.to_date(c).alias("d")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.d")
    per_day = stacked.groupBy("column_name", "d").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count("d").cast("bigint").alias("distinct_dates"),
    )
