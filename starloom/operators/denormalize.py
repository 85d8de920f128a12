"""Denormalising: flattening a snowflake, searching the flattened
dimension, fixed-depth hierarchy levels and bridges between facts of
different grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """One parent level of a snowflake.

    ``table`` is joined where the previous level's ``fk`` equals its ``pk``;
    ``names`` maps its descriptive columns to output names, and ``carry``
    lists key columns passed on unchanged so the next level can join on
    them.
    """

    table: DataFrame
    fk: str
    pk: str
    names: Mapping[str, str]
    carry: Sequence[str] = ()


def flatten_dimension(leaf: DataFrame, chain: Sequence[Level], fill: str | None = "unknown") -> DataFrame:
    """Left-join a snowflake up its chain into one table.

    Each parent level's columns get its output names.  A missing ancestor
    (NULL or dangling key) leaves that level and every level above it
    missing; missing names become ``fill``, or stay NULL with ``fill=None``.
    Leaf rows are never dropped or repeated as long as parent keys are
    unique.
    """
    out = leaf
    found_prev = None
    for i, level in enumerate(chain):
        marker = f"_found_{i}"
        cols = [F.col(level.pk).alias(f"_pk_{i}"), F.lit(True).alias(marker)] + [
            F.col(src).alias(dst) for src, dst in level.names.items()
        ] + [F.col(c) for c in level.carry]
        parent = level.table.select(*cols)
        out = out.join(parent, F.col(level.fk) == F.col(f"_pk_{i}"), "left").drop(f"_pk_{i}")
        if found_prev is not None:
            out = out.withColumn(marker, F.col(marker) & F.col(found_prev))
        found_prev = marker
        if fill is not None:
            out = out.withColumns(
                {dst: F.when(F.col(marker).isNull() | ~F.col(marker), F.lit(fill)).otherwise(F.col(dst))
                 for dst in level.names.values()}
            )
    return out.drop(*[f"_found_{i}" for i in range(len(chain))])


def search_dimension(dim: DataFrame, patterns: Mapping[str, str | None]) -> DataFrame:
    """Rows whose columns all match their LIKE pattern, case-insensitively.

    ``%`` matches any run of characters and ``_`` one character; a NULL
    pattern means ``%``; a NULL value matches no pattern, not even ``%``.
    The filters are plain predicates, so they push down into any scan below.
    """
    cond = None
    for col, pattern in patterns.items():
        c = F.col(col).ilike(pattern if pattern is not None else "%")
        cond = c if cond is None else cond & c
    return dim if cond is None else dim.where(cond)


def natural_hierarchy(
    leaf: DataFrame, leaf_key: str, chain: Sequence[Level], leaf_name: str, fill: str = "unknown"
) -> DataFrame:
    """Fixed-depth levels root first (level_1 the top) keeping the leaf key.

    A missing member, or a NULL name, is ``fill``; a missing parent makes
    every level above it ``fill`` too.
    """
    flat = flatten_dimension(leaf, chain, fill)
    names = [n for level in chain for n in level.names.values()][::-1]
    out = [F.col(leaf_key)]
    for i, n in enumerate(names + [leaf_name]):
        out.append(F.coalesce(F.col(n), F.lit(fill)).alias(f"level_{i + 1}"))
    return flat.select(*out)


def bridge_table(parts: Sequence[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Distinct union of a key over tables of different grain, values found
    on only one side included."""
    out = None
    for df, col in parts:
        p = df.select(F.col(col).alias(key))
        out = p if out is None else out.unionByName(p)
    return out.distinct()
