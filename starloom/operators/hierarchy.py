"""Parent-child hierarchies: walking a tree from its roots, leaf flags,
fixed level columns, ancestor rows and subtree roll-ups.

Paths are built by doubling: every node starts with itself and its parent,
and in each round puts the path of the node it hangs below before its own.
Path lengths double, so the number of rounds grows with the logarithm of the
depth.  Each round is one distributed join, checkpointed to the session's
shared folder, so a lost executor only costs the current round.  Nodes that
never connect to a root (orphans, cycles and everything below them) drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.storage import ensure_checkpoint_dir


def check_unique(df: DataFrame, key: str) -> None:
    """Raise when a node key occurs twice."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"duplicate {key} values: {[r[key] for r in dup]}")


def hierarchy_paths(
    df: DataFrame,
    node: str,
    parent: str,
    label: str,
    max_depth: int = 100,
) -> DataFrame:
    """Every node reachable from a root (NULL parent) with its depth (root =
    1), ``path`` (labels root first, NULL labels kept as elements) and
    ``path_keys`` (node keys root first).

    Raises on duplicate node keys and when a path would exceed
    ``max_depth`` levels.
    """
    ensure_checkpoint_dir(df.sparkSession)
    check_unique(df, node)
    fits = F.col("depth") <= max_depth  # longer paths are followed to their end, but not written out
    state = df.select(
        F.col(node).alias("_n"), F.col(parent).alias("_p"), F.col(parent).alias("_up"), F.lit(1).cast("bigint").alias("depth"),
        F.array(label).alias("path"), F.array(node).alias("path_keys"),
    ).checkpoint()
    hanging = F.col("_up").isNotNull()
    for _ in range(state.count().bit_length() + 1):  # what still hangs after that hangs below a cycle
        if state.where(hanging).isEmpty():
            break
        above = state.select(F.col("_n").alias("_up"), F.col("_up").alias("_next"), *[F.col(c).alias(f"_{c}") for c in ("depth", "path", "path_keys")])
        longer = state.where(hanging).join(above, "_up").select(
            "_n", "_p", F.col("_next").alias("_up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            *[F.concat(f"_{c}", c).alias(c) for c in ("path", "path_keys")],
        )
        longer = longer.withColumns({c: F.when(fits, F.col(c)) for c in ("path", "path_keys")})
        repeats = F.size(F.array_distinct("path_keys")) < F.col("depth")  # a cycle
        state = state.where(~hanging).unionByName(longer.where(~F.coalesce(fits & repeats, F.lit(False)))).checkpoint()
    reached = state.where(~hanging)
    if not reached.where(~fits).isEmpty():
        raise ValueError(f"hierarchy deeper than {max_depth} levels")
    return reached.select(
        F.col("_n").alias(node), F.col("_p").alias(parent), F.col("depth").cast("int").alias("depth"), "path", "path_keys"
    )


def hierarchy_leaves(df: DataFrame, node: str, parent: str, flag: str = "is_leaf") -> DataFrame:
    """Flag nodes that no row names as parent."""
    parents = df.select(F.col(parent).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return (
        df.join(parents, F.col(node) == F.col("_parent"), "left")
        .withColumn(flag, F.col("_parent").isNull())
        .drop("_parent")
    )


def hierarchy_levels(paths: DataFrame, levels: int = 7, path: str = "path", prefix: str = "level_") -> DataFrame:
    """Level columns 1..levels, root first; short paths pad with NULL and
    deeper elements remain only in the path."""
    return paths.withColumns(
        {f"{prefix}{i}": F.try_element_at(F.col(path), F.lit(i)) for i in range(1, levels + 1)}
    )


def hierarchy_ancestors(
    paths: DataFrame, node: str, path: str = "path", path_keys: str = "path_keys"
) -> DataFrame:
    """One row per node and member of its path, the node itself included:
    node, level (the member's depth), ancestor key and label."""
    zipped = F.arrays_zip(F.col(path_keys).alias("k"), F.col(path).alias("l"))
    return paths.select(node, F.posexplode(zipped).alias("_pos", "_a")).select(
        node,
        (F.col("_pos") + 1).cast("int").alias("level"),
        F.col("_a.k").alias("ancestor_key"),
        F.col("_a.l").alias("ancestor_label"),
    )


def subtree_totals(
    paths: DataFrame,
    facts: DataFrame,
    node: str,
    fact_node: str,
    count_col: str,
    sum_col: str,
    path_keys: str = "path_keys",
) -> DataFrame:
    """Per reachable node: fact count and sum over the node and everyone below.

    Facts are first reduced to one row per node, then each node's totals are
    credited to every member of its path and summed per member.  A fact of
    an unknown or unreachable node counts for nobody; a node without facts
    below it gets 0 and 0.
    """
    own = facts.where(F.col(fact_node).isNotNull()).groupBy(F.col(fact_node).alias("_n")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(sum_col).alias("_s")
    )
    credited = (
        paths.select(F.col(node).alias("_n"), F.explode(F.col(path_keys)).alias("_a"))
        .join(own, "_n", "inner")
        .groupBy("_a")
        .agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
    )
    t = facts.schema[sum_col].dataType
    total_type = f"decimal({min(38, t.precision + 10)},{t.scale})" if hasattr(t, "scale") else None
    zero = F.lit(0).cast(total_type) if total_type else F.lit(0)
    total = F.col("_s").cast(total_type) if total_type else F.col("_s")
    return paths.join(credited, F.col(node) == F.col("_a"), "left").select(
        node,
        "depth",
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias(count_col),
        F.coalesce(total, zero).alias(sum_col),
    )
