"""Connected components of a link table, without bringing it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component for every node in the columns a and b of ``links``.

    A component is named by one of its nodes.  In each round every node joins
    the first of its neighbours and itself in a random order, and the links are
    drawn between the nodes joined to, once each.  Links inside a group vanish,
    so each round leaves a fraction of the nodes.  The rounds' choices are then
    followed from the last one back.
    """
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    links = links.select(*ordered("a", "b")).where("a <> b").distinct().checkpoint()
    rounds = []
    while not links.isEmpty() or not rounds:
        both = links.union(links.select("b", "a"))
        place = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("up"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(place("b")), F.min(place("a")))["up"].alias("up")).checkpoint()
        rounds.append(up)
        one, two = (up.select(F.col("node").alias(c), F.col("up").alias(f"up_{c}")) for c in "ab")
        links = links.join(one, "a").join(two, "b").select(*ordered("up_a", "up_b")).where("a <> b").distinct().checkpoint()
    found = rounds.pop().withColumnRenamed("up", "component")
    while rounds:
        after = found.select(F.col("node").alias("up"), "component")
        found = rounds.pop().join(after, "up", "left").select("node", F.coalesce("component", "up").alias("component")).checkpoint()
    return found
