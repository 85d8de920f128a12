"""Unknown members and undated times keep their meaning."""

import datetime as dt
from starloom.operators.normalize import join_coverage
from starloom.operators.scd import scd2


def test_type_2_history_keeps_the_unknown_member_open(spark):
    start = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame(
        [(-1, "?", "unknown", start, None), (1, "a", "old", start, None)],
        "sid bigint, code string, name string, valid_from timestamp_ntz, valid_until timestamp_ntz",
    )
    stage = spark.createDataFrame([("a", "new")], "code string, name string")
    for month in (2, 3):
        dim = scd2(dim, stage, ["code"], ["name"], dt.datetime(2024, month, 1))
    rows = {(r["sid"], r["code"], r["name"], r["valid_until"]) for r in dim.collect()}
    assert rows == {(-1, "?", "unknown", None), (1, "a", "old", dt.datetime(2024, 2, 1)), (2, "a", "new", None)}


def test_rows_already_keyed_to_the_unknown_member_are_covered(spark):
    child = spark.createDataFrame([(1,), (None,), (-1,), (7,)], "fk int")
    parent = spark.createDataFrame([(1,)], "pk int")
    assert tuple(join_coverage(child, parent, "fk", "pk").first()) == (1, 4, 4)
