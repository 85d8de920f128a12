"""Named tables that persist between runs.

A stored table is a view in the session's catalog over one of two tables that
take turns.  Replacing it writes the table that is not in use and then points
the view at it, so readers see the old rows until all new ones are written,
and the state before stays readable until the next replacement takes its
place.  Rows are appended to, and partitions reloaded in, the table in use.

With a persistent catalog, such as a Hive metastore, later sessions find the
same tables; otherwise they last as long as the Spark application.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.storage import run_folder

SPACE = "starloom"
_BEHIND = "stored_in"


def _full_name(spark: SparkSession, name: str) -> str:
    """The table's name in the library's database, which is made when it is missing."""
    if not spark.catalog.databaseExists(SPACE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {SPACE} LOCATION '{run_folder(spark, 'tables')}'")
    return f"{SPACE}.{name}"


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What was noted with the stored table; empty when there is none."""
    full = _full_name(spark, name)
    if not spark.catalog.tableExists(full):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}


def stored(spark: SparkSession, name: str) -> DataFrame | None:
    """The stored table's rows, or None when there is no such table.

    Files are listed anew, as another session, such as that of a stream, may have replaced them."""
    full = _full_name(spark, name)
    if not spark.catalog.tableExists(full):
        return None
    spark.catalog.refreshTable(_behind(spark, name))
    return spark.table(full)


def _behind(spark: SparkSession, name: str) -> str:
    return f"{SPACE}.{properties(spark, name)[_BEHIND]}"


def replace_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), notes: Mapping[str, str] | None = None
) -> DataFrame:
    """Store ``df`` as the whole table ``name``; ``df`` may be derived from its present rows.

    A write that fails leaves the present rows in place.  ``notes`` are kept as
    properties of the table, published together with the rows.
    """
    spark = df.sparkSession
    full = _full_name(spark, name)
    behind = f"{name}_b" if properties(spark, name).get(_BEHIND) == f"{name}_a" else f"{name}_a"
    df.write.mode("overwrite").partitionBy(*partition_by).saveAsTable(f"{SPACE}.{behind}")
    noted = ", ".join(f"'{k}' = '{v}'" for k, v in {_BEHIND: behind, **(notes or {})}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {full} TBLPROPERTIES ({noted}) AS SELECT * FROM {SPACE}.{behind}")
    return spark.table(full)


def append_rows(df: DataFrame, name: str, notes: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``df`` to the stored table, or store it when there is none; present rows and files stay as they are."""
    spark = df.sparkSession
    present = stored(spark, name)
    if present is None:
        return replace_table(df, name, notes=notes)
    df.select(*present.columns).write.insertInto(_behind(spark, name))
    for key, value in (notes or {}).items():
        spark.sql(f"ALTER VIEW {_full_name(spark, name)} SET TBLPROPERTIES ('{key}' = '{value}')")
    return spark.table(_full_name(spark, name))


def reload_partitions(df: DataFrame, name: str) -> DataFrame:
    """Replace the partitions that ``df`` has rows for by these rows; all other partitions' files stay."""
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*stored(spark, name).columns).write.mode("overwrite").insertInto(_behind(spark, name))
    finally:
        spark.conf.set(mode, before)
    return spark.table(_full_name(spark, name))
