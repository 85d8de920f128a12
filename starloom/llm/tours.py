"""Subtree sums of a forest too large for one task, by ranking its Euler tour.

The tour enters and leaves every node: a list of two arcs per node.  Nodes
are numbered so that neighbours in the tour mostly have near numbers.  Blocks
of numbers first shorten their own stretches of the list; what is left, one
arc for each way into a block, is ranked by pointer jumping, so that the
number of rounds grows with the logarithm of what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_NODES = 1 << 15
SIBLINGS = 1 << 16
ENDS = ["enter", "leave"]


def tour_links(nodes: DataFrame) -> DataFrame:
    """first_child, n_children and next (the next sibling) of every node of ``number`` and ``parent``.

    Children are in the order of their numbers.  A node with very many
    children has them linked in runs of at most SIBLINGS numbers, and then the runs.
    """
    run = F.floor(F.col("number") / SIBLINGS)
    runs = nodes.where("parent IS NOT NULL").groupBy("parent", run.alias("run")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    after = runs.withColumn("after", F.lead("first").over(Window.partitionBy("parent").orderBy("run"))).select("parent", "run", "after")
    order = Window.partitionBy("parent", "run").orderBy("number")
    children = nodes.where("parent IS NOT NULL").withColumn("run", run).withColumn("next", F.lead("number").over(order))
    linked = children.join(after, ["parent", "run"]).select("number", F.coalesce("next", "after").alias("next"))
    below = runs.groupBy(F.col("parent").alias("number")).agg(F.min("first").alias("first_child"), F.sum("size").alias("n_children"))
    return nodes.join(linked, "number", "left").join(below, "number", "left")


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` (whole numbers) over every node's subtree, itself included.

    ``nodes`` has number (0, 1, ...; a parent's is smaller than its
    children's), parent (NULL for the one root), first_child and next, as
    :func:`tour_links` gives them.  Returns number and the sums.
    """
    names = [f"{end}_{x}" for end in ENDS for x in ("to", "open", *values)]

    def shorten(table: pa.Table) -> pa.Table:
        """Follow every arc to the end of its stretch in this block, adding up the values on the way."""
        number = table["number"].to_numpy()
        order = np.argsort(number)
        at = {c: table[c].to_numpy()[order] for c in ["enter_to", "leave_to", *values]}
        number = number[order]
        to = np.stack([at["enter_to"], at["leave_to"]], axis=1).ravel()
        sums = np.zeros((len(to), len(values)), dtype=np.int64)
        sums[::2] = np.stack([at[v] for v in values], axis=1)
        low = 2 * number[0]  # numbers of a block have no gaps
        inside = (to >= low) & (to < low + len(to))
        opened = np.ones(len(to), dtype=np.int64)
        opened[to[inside] - low] = 0
        while inside.any():
            ahead = to[inside] - low
            sums[inside] += sums[ahead]
            to[inside] = to[ahead]
            inside = (to >= low) & (to < low + len(to))
        columns = [x[end::2] for end in (0, 1) for x in (to, opened, *sums.T)]
        return pa.table([number, *columns], names=["number", *names])

    arcs = nodes.select(
        "number", *values,
        F.coalesce(2 * F.col("first_child"), 2 * F.col("number") + 1).alias("enter_to"),
        F.coalesce(2 * F.col("next"), 2 * F.col("parent") + 1, F.lit(-1)).cast("bigint").alias("leave_to"),
    )
    schema = ", ".join(f"{n} bigint" for n in ["number", *names])
    short = arcs.groupBy(F.floor(F.col("number") / BLOCK_NODES).alias("block")).applyInArrow(shorten, schema).checkpoint()
    left = [
        short.where(f"{end}_open = 1").select((2 * F.col("number") + i).alias("arc"), F.col(f"{end}_to").alias("to"), *[F.col(f"{end}_{v}").alias(v) for v in values])
        for i, end in enumerate(ENDS)
    ]
    ranked = left[0].union(left[1]).checkpoint()
    while not ranked.where("to >= 0").isEmpty():
        ahead = ranked.select(F.col("arc").alias("key"), F.col("to").alias("ahead"), *[F.col(v).alias(f"next_{v}") for v in values])
        key = F.when(F.col("to") >= 0, F.col("to")).otherwise(-1 - F.col("arc"))  # finished arcs match nothing, each by itself
        ranked = ranked.withColumn("key", key).join(ahead, "key", "left").select(
            "arc", F.coalesce("ahead", F.lit(-1)).alias("to"), *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]
        ).checkpoint()
    own = [F.col(f"enter_{v}") - F.col(f"leave_{v}") for v in values]
    done = short.where("enter_to = leave_to").select("number", *[x.alias(v) for x, v in zip(own, values)])
    rest = short.where("enter_to <> leave_to")
    for end in ENDS:
        total = ranked.select(F.col("arc").alias(f"{end}_to"), *[F.col(v).alias(f"{end}_after_{v}") for v in values])
        rest = rest.join(total, f"{end}_to", "left")
    gap = [F.coalesce(f"enter_after_{v}", F.lit(0)) - F.coalesce(f"leave_after_{v}", F.lit(0)) for v in values]
    return done.union(rest.select("number", *[(x + y).alias(v) for x, y, v in zip(own, gap, values)]))
