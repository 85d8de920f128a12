"""Repeatable refreshes: what a repeated run, an older run and a late batch leave untouched."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import load
from starloom.plans import refresh
from starloom.sources import catalog


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeating_the_latest_run_changes_neither_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    refresh.start_reseller_star(spark)
    unknown = rows(catalog.stored(spark, refresh.STAR_RESELLERS))
    refresh.refresh_reseller_star(spark, folder, 1)
    first = rows(catalog.stored(spark, refresh.STAR_FACT))
    refresh.refresh_reseller_star(spark, folder, 2)
    both = [rows(catalog.stored(spark, t)) for t in (refresh.STAR_FACT, refresh.STAR_RESELLERS)]
    refresh.refresh_reseller_star(spark, folder, 2)
    refresh.check_reseller_star(spark)
    assert [rows(catalog.stored(spark, t)) for t in (refresh.STAR_FACT, refresh.STAR_RESELLERS)] == both
    assert set(first) < set(both[0]) and set(unknown) < set(both[1])
    with pytest.raises(ValueError, match="earlier"):
        refresh.refresh_reseller_star(spark, folder, 1)


def test_late_lines_rebuild_only_their_partitions(spark):
    schema = "k int, m int, month int"
    load.load_full(spark.createDataFrame([(1, 1, 1), (2, 2, 2)], schema), "test_late", ["month"])

    def files() -> dict:
        found = {}
        for month, name in catalog.stored(spark, "test_late").select("month", F.input_file_name()).distinct().collect():
            found.setdefault(month, set()).add(name)
        return found

    before = files()
    batch = spark.createDataFrame([(1, 1, 1), (3, 2, 2), (3, 2, 2), (4, 3, 3)], schema)
    inside = F.col("m") == F.col("month")
    assert rows(load.reload_late(batch, "test_late", ["k"], "month", inside)) == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 3, 3)]
    after = files()
    assert after[1] == before[1] and after[2] != before[2]
    load.reload_late(batch, "test_late", ["k"], "month", inside)
    assert files() == after
    with pytest.raises(ValueError, match="outside"):
        load.reload_late(spark.createDataFrame([(9, 1, 2)], schema), "test_late", ["k"], "month", inside)
    assert files() == after
