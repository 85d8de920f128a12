"""Decoding flags and codes into readable labels.

Literal code lists become ``CASE`` expressions or tiny literal tables; a
literal table has a size fixed by the caller's list, so broadcasting it is
safe.  Stored lookups are ordinary joins, left to the planner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _case(col: Column, mapping: Mapping[object, str], default: str | None) -> Column:
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def decode_flag(
    df: DataFrame, col: str, off: str = "No", on: str = "Yes", default: str = "unknown"
) -> DataFrame:
    """Label 0 as ``off`` and 1 as ``on``; anything else, NULL included, is
    ``default``.  The raw value is kept as ``_<col>``."""
    raw = f"_{col}"
    return df.withColumnRenamed(col, raw).withColumn(col, _case(F.col(raw), {0: off, 1: on}, default))


def decode_codes(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str],
    default: str = "other",
    label_col: str | None = None,
) -> DataFrame:
    """Label codes from a literal list; unlisted and NULL codes get ``default``.

    Codes compare exactly: padding and case make a code unlisted.
    """
    return df.withColumn(label_col or f"{col}_label", _case(F.col(col), mapping, default))


def decode_strict(
    df: DataFrame, col: str, lookup: Mapping[str, str], label_col: str | None = None
) -> DataFrame:
    """Label codes through an inline lookup and drop rows whose code is not
    listed (NULL included)."""
    label_col = label_col or f"{col}_label"
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(k, v) for k, v in lookup.items()], f"_code string, {label_col} string"
    )
    return df.join(F.broadcast(table), F.col(col) == F.col("_code"), "inner").drop("_code")


def decode_lookup(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    code_col: str = "code",
    description_col: str = "description",
    label_col: str | None = None,
    default: str = "unknown",
) -> DataFrame:
    """Label codes through a stored lookup, keeping every row.

    ``label_col`` holds the description, or ``default`` on a miss; the code
    column ``_<col>`` is the lookup's own code, so it is NULL on a miss.
    The lookup's codes must be unique, so no row is repeated.
    """
    label_col = label_col or f"{col}_label"
    lk = lookup.select(F.col(code_col).alias(f"_{col}"), F.col(description_col).alias("_description"))
    return (
        df.join(lk, F.col(col) == F.col(f"_{col}"), "left")
        .withColumn(label_col, F.coalesce(F.col("_description"), F.lit(default)))
        .drop("_description")
    )


def fill_missing(
    df: DataFrame, cols: Sequence[str], label: str = "N/A", suffix: str = "_filled"
) -> DataFrame:
    """Add a copy of each column with NULL replaced by ``label``; empty text stays."""
    return df.withColumns({f"{c}{suffix}": F.coalesce(F.col(c), F.lit(label)) for c in cols})
