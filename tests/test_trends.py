"""Point-in-time lookups at version boundaries, balances and year-to-date totals on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starloom.operators.validity import join_versions

DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


@pytest.mark.parametrize("hot", [[], ["a"]])
def test_versions_at_their_boundaries(spark, hot):
    versions = spark.createDataFrame(
        [("a", 1, DAY[1], DAY[3], "old"), ("a", 2, DAY[3], None, "new"), ("a", 3, DAY[3], None, None), ("b", 4, DAY[1], DAY[2], "gone"), (None, 5, DAY[1], None, "no key")],
        "code string, id int, start timestamp_ntz, end timestamp_ntz, name string",
    )
    facts = spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(
        [("a", DAY[0]), ("a", DAY[1]), ("a", DAY[3] - dt.timedelta(microseconds=1)), ("a", DAY[3]), ("b", DAY[1]), ("b", DAY[2]), ("c", DAY[1]), (None, DAY[1])]
    )], "n int, code string, at timestamp_ntz")
    values = {"then": ("name", F.col("at")), "then_id": ("id", F.col("at")), "now_id": ("id", None)}
    found = join_versions(facts, versions, "code", "start", "end", ["id"], values, hot=hot, salt_by=["n"])
    assert found.columns == ["n", "code", "at", "then", "then_id", "now_id"]
    got = [tuple(r)[3:] for r in found.orderBy("n").collect()]
    assert got == [(None, None, 3), ("old", 1, 3), ("old", 1, 3), (None, 3, 3), ("gone", 4, None), (None, None, None), (None, None, None), (None, None, None)]
