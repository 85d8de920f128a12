"""Continuous ingestion: re-sent lines across batches, and a restart from
saved progress.  All rows are made up for the tests."""

import datetime as dt

from starloom.sources.catalog import stored
from starloom.streaming import ingest

SCHEMA = "order_number string, line_number int, order_date timestamp_ntz, order_quantity int, sales_amount int"


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def test_fact_ingest_drops_resent_lines_across_restarts(spark, tmp_path):
    d = dt.datetime(2024, 1, 5, 10, 0)
    landing = tmp_path / "landing"
    land(spark, str(landing / "w1"), [("SO1", 1, d, 2, 10), ("SO1", 2, d, 1, 5)])
    schema = spark.createDataFrame([], SCHEMA).schema
    args = dict(keys=["order_number", "line_number"], resolve=lambda df: df,
                fact_path=str(tmp_path / "fact"), checkpoint=str(tmp_path / "cp"))
    ingest.ingest_fact(ingest.read_stream(spark, f"{landing}/*", schema), **args).awaitTermination()
    land(spark, str(landing / "w2"), [("SO1", 1, d, 2, 10), ("SO2", 1, d, 3, 7)])
    ingest.ingest_fact(ingest.read_stream(spark, f"{landing}/*", schema), **args).awaitTermination()
    got = sorted((r.order_number, r.line_number) for r in spark.read.parquet(str(tmp_path / "fact")).collect())
    assert got == [("SO1", 1), ("SO1", 2), ("SO2", 1)]


def test_daily_aggregate_counts_each_line_once_and_updates_late_days(spark, tmp_path):
    d1, d2 = dt.datetime(2024, 1, 5, 9, 0), dt.datetime(2024, 1, 6, 9, 0)
    landing = tmp_path / "landing"
    land(spark, str(landing / "w1"), [("SO1", 1, d1, 2, 10), ("SO2", 1, d2, 1, 5)])
    schema = spark.createDataFrame([], SCHEMA).schema
    def run():
        ingest.maintain_daily_aggregate(
            ingest.read_stream(spark, f"{landing}/*", schema), ["order_number", "line_number"], "test_daily",
            str(tmp_path / "cp"),
        ).awaitTermination()

    run()
    # a late line for the first day, and a re-sent copy of a line already counted
    land(spark, str(landing / "w2"), [("SO3", 1, d1, 4, 20), ("SO1", 1, d1, 2, 10)])
    run()
    got = {r.order_date_key: (r.line_count, r.order_quantity, r.sales_amount) for r in stored(spark, "test_daily").collect()}
    assert got == {20240105: (2, 6, 30), 20240106: (1, 1, 5)}


def test_batches_follow_the_volume_and_not_the_number_of_files(spark, tmp_path):
    d = dt.datetime(2024, 1, 5, 9, 0)
    for i in range(6):
        land(spark, str(tmp_path / f"landing/w{i}"), [(f"SO{i}", 1, d.replace(month=1 + i), 2, 10)])
    schema = spark.createDataFrame([], SCHEMA).schema

    def run(name, **size):
        lines = ingest.read_stream(spark, f"{tmp_path}/landing/*", schema, **size)
        query = ingest.ingest_fact(lines, ["order_number"], lambda df: df, f"{tmp_path}/{name}", f"{tmp_path}/{name}-cp")
        query.awaitTermination()
        return query.lastProgress["batchId"] + 1, spark.read.parquet(f"{tmp_path}/{name}").count()

    assert run("whole") == (1, 6)
    assert run("single", bytes_per_batch=1) == (6, 6)


def test_a_batch_adds_few_files_to_each_partition(spark, tmp_path):
    d = dt.datetime(2024, 1, 5, 9, 0)
    land(spark, str(tmp_path / "landing/w"), [(f"SO{i}", 1, d, 2, 10) for i in range(500)])
    lines = ingest.read_stream(spark, f"{tmp_path}/landing/*", spark.createDataFrame([], SCHEMA).schema)
    ingest.ingest_fact(lines, ["order_number"], lambda df: df, f"{tmp_path}/fact", f"{tmp_path}/cp",
                       partition_by=["line_number"]).awaitTermination()
    assert len(list((tmp_path / "fact").glob("line_number=1/*.parquet"))) <= ingest.FILES_PER_PARTITION
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 500


def test_a_table_replaced_by_a_stream_is_read_anew(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    for run in range(4):
        d = dt.datetime(2024, 1, 5 + run, 9, 0)
        land(spark, str(tmp_path / f"{run}/w"), [("SO1", 1, d, 2, 10)])
        lines = ingest.read_stream(spark, f"{tmp_path}/{run}/*", schema)
        ingest.maintain_daily_aggregate(lines, ["order_number"], "test_anew", f"{tmp_path}/cp{run}").awaitTermination()
        assert [r.order_date_key for r in stored(spark, "test_anew").collect()] == [20240105 + run]
