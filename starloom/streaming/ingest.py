"""Continuous loads of order lines with Structured Streaming.

Order lines land as Parquet files in a landing folder, in arrival order.
Two continuous jobs read them:

* :func:`ingest_fact` keeps a fact table of distinct lines: re-sent copies
  are dropped by streaming deduplication on the line key, whose state lives
  in the checkpoint, so a copy arriving in a later batch, or a batch
  replayed after a failure, is still dropped.  Keys are resolved by
  stream-static joins to the dimensions.  The file sink commits each batch
  through its own log, so a restart from the checkpoint neither loses nor
  repeats a line.
* :func:`maintain_daily_aggregate` keeps the daily aggregate fact of
  distinct lines.  Late lines update their own earlier day: the running
  totals per day are streaming state, and each batch replaces the stored table.

Neither job uses a watermark, because a line may arrive any time after its
order date and must never be dropped for lateness.  The deduplication state
therefore grows with the number of distinct lines; it is spread over the
shuffle partitions of the state store, and at scale a RocksDB state store
provider keeps it on local disk instead of the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import date_key
from starloom.sources.catalog import replace_table

BATCH_BYTES = 1 << 30
FILES_PER_PARTITION = 4  # that a batch adds to each partition of a fact at most


def read_stream(
    spark: SparkSession, landing: str, schema: T.StructType, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first.

    A batch takes files up to ``bytes_per_batch``, and one at least, so the
    number of batches follows the volume and not the number of files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_fact(
    lines: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    fact_path: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start the fact ingestion: drop re-sent lines by ``keys``, resolve keys
    with ``resolve`` (a stream-static transformation) and append to the
    Parquet fact at ``fact_path``, partitioned by ``partition_by``.  Rows are
    gathered by partition first, or every task would write a file to each."""
    fact = resolve(lines.dropDuplicates(list(keys)))
    if partition_by:
        fact = fact.repartition(*partition_by, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION)))
    writer = (
        fact.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _run(writer, available_now)


def daily_totals(lines: DataFrame, date_col: str, quantity: str, amount: str) -> DataFrame:
    """Line count, quantity and amount per day (works on batch or stream)."""
    return lines.groupBy(date_key(date_col).alias("order_date_key")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(quantity).cast("bigint").alias(quantity),
        F.sum(amount).alias(amount),
    )


def maintain_daily_aggregate(
    lines: DataFrame,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    date_col: str = "order_date",
    quantity: str = "order_quantity",
    amount: str = "sales_amount",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily aggregate: distinct lines summed per day, every batch
    replacing the whole (day-bounded) stored table ``table``."""
    needed = lines.select(*dict.fromkeys([*keys, date_col, quantity, amount]))
    totals = daily_totals(needed.dropDuplicates(list(keys)), date_col, quantity, amount)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)
