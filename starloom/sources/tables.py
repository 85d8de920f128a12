"""Reading the raw tables of a source folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan, so a caller that selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of a table inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


# Declared schema of the flat financials export: text attributes, money
# measures as decimal(18,2), a month date and small integer calendar parts.
FINANCIALS_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("discount_band", T.StringType()),
        T.StructField("units_sold", T.DecimalType(18, 2)),
        T.StructField("manufacturing_price", T.DecimalType(18, 2)),
        T.StructField("sale_price", T.DecimalType(18, 2)),
        T.StructField("gross_sales", T.DecimalType(18, 2)),
        T.StructField("discounts", T.DecimalType(18, 2)),
        T.StructField("net_sales", T.DecimalType(18, 2)),
        T.StructField("cogs", T.DecimalType(18, 2)),
        T.StructField("profit", T.DecimalType(18, 2)),
        T.StructField("sale_date", T.DateType()),
        T.StructField("month_number", T.ShortType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("sale_year", T.ShortType()),
    ]
)


def load_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto a declared schema.

    Columns are matched by name and cast to their declared type: text dates
    become dates and decimals are rounded to their declared scale.  Missing
    columns are an error rather than a silent NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
