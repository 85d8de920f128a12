"""Published views: one per source of key-value rows, and unknown members only where they are missing."""
from starloom.operators.keys import ensure_unknown_member


def test_unknown_member_is_added_once(spark):
    dim = spark.createDataFrame([(1, "a")], "k int, v string")
    once = ensure_unknown_member(dim, "k", {"v": "N/A"})
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, ensure_unknown_member(once, "k", {"v": "other"}).collect())) == [(-1, "N/A"), (1, "a")]
