"""Stored tables: replacing, appending, reloading partitions and failed writes."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import load
from starloom.sources import catalog


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_replacing_keeps_one_table_that_can_be_derived_from_itself(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    assert rows(load.load_full(df, "test_full")) == rows(load.load_full(df, "test_full")) == rows(df)
    for n in (2, 3, 4):
        present = catalog.stored(spark, "test_full")
        catalog.replace_table(present.withColumn("k", F.col("k") + 1), "test_full", notes={"run": str(n)})
    assert rows(catalog.stored(spark, "test_full")) == [(4, "a"), (5, "b"), (5, "b")]
    assert catalog.properties(spark, "test_full")["run"] == "4"
    assert catalog.stored(spark, "test_missing") is None and catalog.properties(spark, "test_missing") == {}


def test_delta_load_appends_only_new_keys_once(spark):
    load.load_full(spark.createDataFrame([(1, "a")], "k int, v string"), "test_delta")
    batch = spark.createDataFrame([(1, "x"), (2, "b"), (2, "b")], "k int, v string")
    after = rows(load.load_delta(batch, "test_delta", ["k"]))
    assert after == rows(load.load_delta(batch, "test_delta", ["k"])) == [(1, "a"), (2, "b"), (2, "b")]


@pytest.mark.parametrize("write", [catalog.append_rows, catalog.replace_table])
def test_failed_write_leaves_the_table_unchanged(spark, write):
    catalog.replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), "test_failed")
    broken = spark.range(3).select(F.when(F.col("id") > 1, F.raise_error(F.lit("made up"))).otherwise(1).cast("int").alias("k"), F.lit("z").alias("v"))
    with pytest.raises(Exception, match="made up"):
        write(broken, "test_failed")
    assert rows(catalog.stored(spark, "test_failed")) == [(1, "a")]


def test_partitions_are_pruned_and_reloaded_alone(spark):
    empty = spark.createDataFrame([], "k int, m int")
    assert load.load_full(empty, "test_months", partition_by=["m"]).count() == 0
    load.load_full(spark.createDataFrame([(1, 202401), (2, 202402)], "k int, m int"), "test_months", partition_by=["m"])
    batch = spark.createDataFrame([(1, 202401), (3, 202403)], "k int, m int")
    assert rows(load.load_delta(batch, "test_months", ["k"], prune="m")) == [(1, 202401), (2, 202402), (3, 202403)]
    files = lambda m: {r[0] for r in catalog.stored(spark, "test_months").where(F.col("m") == m).select(F.input_file_name()).collect()}
    before = {m: files(m) for m in (202401, 202402, 202403)}
    after = catalog.reload_partitions(spark.createDataFrame([(202401, 7)], "m int, k int"), "test_months")
    assert rows(after) == [(2, 202402), (3, 202403), (7, 202401)]
    assert [files(m) == before[m] for m in before] == [False, True, True]
    assert "PartitionFilters: [isnotnull(m" in after.where("m = 202402")._jdf.queryExecution().toString()
