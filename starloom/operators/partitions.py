"""Range partitions of a stored table, and moving one partition out to a
staging table and back.

``n`` ascending boundaries define partitions 1..n+1.  With side RIGHT a
boundary starts the partition above it (partition k holds
``[bound k-1, bound k)``); with side LEFT it ends the partition below it
(``(bound k-1, bound k]``).  NULL goes to partition 1.

Tables are Parquet folders partitioned by the partition number, so a filter
on the number prunes whole folders.  Moving a partition works on its
folder only: the rows are copied to the stage and verified there before the
partition is emptied, and restored rows must pass the range check before
they are written back.  Other partitions are never touched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import literal


RIGHT, LEFT = "RIGHT", "LEFT"
PARTITION_COL = "partition_number"
OPEN_FILES = 20  # that a task writes to at once at most


def partition_number(value: Column, bounds: Sequence, side: str = RIGHT) -> Column:
    """Partition number 1..len(bounds)+1 of a value; NULL is partition 1."""
    if side not in (RIGHT, LEFT):
        raise ValueError(f"side must be {RIGHT} or {LEFT}")
    n = F.lit(1)
    for b in bounds:
        above = value >= literal(b) if side == RIGHT else value > literal(b)
        n = n + F.when(above, 1).otherwise(0)
    return n.cast("int")


def partition_range(bounds: Sequence, number: int):
    """(lower, upper) bounds of a partition; None where unbounded."""
    lower = bounds[number - 2] if number >= 2 else None
    upper = bounds[number - 1] if number <= len(bounds) else None
    return lower, upper


def in_partition(value: Column, bounds: Sequence, side: str, number: int) -> Column:
    """True when a non-NULL value belongs to the partition."""
    lower, upper = partition_range(bounds, number)
    cond = value.isNotNull()
    if lower is not None:
        cond = cond & (value >= literal(lower) if side == RIGHT else value > literal(lower))
    if upper is not None:
        cond = cond & (value < literal(upper) if side == RIGHT else value <= literal(upper))
    return cond


def partition_assign(df: DataFrame, col: str, bounds: Sequence, side: str = RIGHT) -> DataFrame:
    """Add the partition number column."""
    return df.withColumn(PARTITION_COL, partition_number(F.col(col), bounds, side))


def partition_write(df: DataFrame, col: str, bounds: Sequence, side: str, path: str) -> None:
    """Write ``df`` into its range partitions.

    Each task writes the partitions its rows fall into; rows are not
    shuffled by partition number, so a partition holding most of the data
    does not end up in one task.  A task keeps a file open per partition, as
    it would otherwise sort all its rows first, which takes memory with its
    share of the input.
    """
    spark, writers = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    # rows are sorted once this many files are open, so one more than there are partitions
    spark.conf.set(writers, min(len(bounds) + 2, OPEN_FILES))
    try:
        partition_assign(df, col, bounds, side).write.mode("errorifexists").partitionBy(PARTITION_COL).parquet(path)
    finally:
        spark.conf.set(writers, before)


def _literal_text(v) -> str:
    if isinstance(v, _dt.datetime):
        return v.strftime("%Y-%m-%dT%H:%M:%S")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return str(v)


def partition_predicate(col: str, bounds: Sequence, side: str, number: int) -> str:
    """The partition's range as SQL text over the real column name."""
    lower, upper = partition_range(bounds, number)
    lo_op, hi_op = (">=", "<") if side == RIGHT else (">", "<=")
    parts = []
    if lower is not None:
        parts.append(f"{col} {lo_op} '{_literal_text(lower)}'")
    if upper is not None:
        parts.append(f"{col} {hi_op} '{_literal_text(upper)}'")
    return " AND ".join(parts)


def partition_report(df: DataFrame, col: str, bounds: Sequence, side: str = RIGHT) -> DataFrame:
    """Per partition, empty ones included: number, row count, bounds, side
    and predicate text.

    Rows are counted per partition number (a partial aggregate per task)
    and left-joined to a frame with one row per partition.
    """
    spark = df.sparkSession
    counts = partition_assign(df.select(col), col, bounds, side).groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    value_type = df.schema[col].dataType.simpleString()
    frame = spark.createDataFrame(
        [
            (k, *partition_range(bounds, k), side, partition_predicate(col, bounds, side, k))
            for k in range(1, len(bounds) + 2)
        ],
        f"{PARTITION_COL} int, lower_bound {value_type}, upper_bound {value_type}, side string, predicate string",
    )
    return frame.join(counts, PARTITION_COL, "left").select(
        PARTITION_COL,
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "lower_bound",
        "upper_bound",
        "side",
        "predicate",
    )


def partition_path(path: str, number: int) -> str:
    """Folder of one partition of a partitioned table."""
    return f"{path.rstrip('/')}/{PARTITION_COL}={number}"


def read_partition(spark: SparkSession, path: str, number: int) -> DataFrame:
    """Rows of one partition; the filter prunes every other folder."""
    return spark.read.parquet(path).where(F.col(PARTITION_COL) == number).drop(PARTITION_COL)


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def partition_extract(spark: SparkSession, path: str, number: int, stage_path: str) -> DataFrame:
    """Move one partition into an empty staging table of the same schema,
    leaving the partition empty.

    The stage must not exist yet.  Its row count is verified against the
    partition before the partition folder is emptied.
    """
    rows = read_partition(spark, path, number)
    expected = rows.count()
    rows.write.mode("errorifexists").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    if staged.count() != expected:
        raise RuntimeError("staged row count differs from the partition; partition left in place")
    _empty_like(spark, staged).write.mode("overwrite").parquet(partition_path(path, number))
    return staged


def partition_check(stage: DataFrame, col: str, bounds: Sequence, side: str, number: int) -> int:
    """Number of staged rows that are NULL or outside the partition's range."""
    return stage.where(~in_partition(F.col(col), bounds, side, number)).count()


def partition_restore(
    spark: SparkSession, stage_path: str, path: str, col: str, bounds: Sequence, side: str, number: int
) -> None:
    """Move checked staged rows back into their (empty) partition and leave
    the stage empty.  Refuses when the partition is not empty or when a
    staged row is NULL or out of range."""
    stage = spark.read.parquet(stage_path)
    counts = stage.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~in_partition(F.col(col), bounds, side, number), 1)).alias("bad"),
    ).collect()[0]
    if counts["bad"]:
        raise ValueError(f"{counts['bad']} staged rows are NULL or outside partition {number}")
    if read_partition(spark, path, number).limit(1).count():
        raise ValueError(f"partition {number} is not empty")
    expected = counts["rows"]
    target = partition_path(path, number)
    stage.write.mode("overwrite").parquet(target)
    if spark.read.parquet(target).count() != expected:
        raise RuntimeError("restored row count differs from the stage; stage left in place")
    _empty_like(spark, stage).write.mode("overwrite").parquet(stage_path)
