"""Normalising a flat table into a star or snowflake schema.

Dimensions hold the distinct members of one or more attributes, keyed
1..n in natural-key order (see :mod:`starloom.operators.keys`), plus an
unknown member -1.  Facts replace attributes by member keys through
left joins, so no fact row is ever lost; dimension tables are far smaller
than facts, and adaptive execution broadcasts them at run time when they
fit, or splits a hot fact key across tasks when they do not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_or_unknown
from starloom.operators.keys import add_unknown_member, extract_dimension, number_rows, resolve_key


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension of a star: its natural column in the flat table and the
    name of its surrogate key."""

    column: str
    key: str


def build_dimensions(
    flat: DataFrame, specs: Sequence[DimensionSpec], unknown_label: str = "unknown"
) -> dict[str, DataFrame]:
    """One keyed dimension per spec, each with its unknown member -1.

    NULL is a member of its own (keyed first), as observed in the data.
    When the attributes share one type they are numbered together: the
    columns are stacked into (dimension, value) pairs, reduced to distinct
    pairs on the map side and numbered in one pass, and each dimension's
    keys are shifted to start at 1 by its first key (one row per
    dimension).
    """
    types = {flat.schema[s.column].dataType for s in specs}
    dims = {}
    if len(specs) > 1 and len(types) == 1:
        pairs = flat.select(
            F.explode(
                F.array(*[F.struct(F.lit(i).alias("_d"), F.col(s.column).alias("_v")) for i, s in enumerate(specs)])
            ).alias("_p")
        ).select("_p._d", "_p._v").distinct()
        numbered = number_rows(pairs, ["_d", "_v"], "_g")
        firsts = numbered.groupBy("_d").agg(F.min("_g").alias("_first"))
        keyed = numbered.join(F.broadcast(firsts), "_d").withColumn("_k", F.col("_g") - F.col("_first") + 1)
        for i, spec in enumerate(specs):
            dim = keyed.where(F.col("_d") == i).select(
                F.col("_k").cast("bigint").alias(spec.key), F.col("_v").alias(spec.column)
            )
            dims[spec.column] = add_unknown_member(dim, spec.key, [spec.column], unknown_label)
        return dims
    for spec in specs:
        dim = extract_dimension(flat, [spec.column], spec.key)
        dims[spec.column] = add_unknown_member(dim, spec.key, [spec.column], unknown_label)
    return dims


def build_fact(
    flat: DataFrame,
    dims: Mapping[str, DataFrame],
    specs: Sequence[DimensionSpec],
    date_col: str | None,
    measures: Sequence[str],
    date_key_col: str = "date_key",
) -> DataFrame:
    """Replace attributes by surrogate keys and the date by its yyyymmdd key.

    Matching uses plain equality, so a NULL attribute resolves to -1 (the
    NULL member is never referenced) and so does a value missing from the
    dimension.  Every flat row is kept, repeated rows included.
    """
    used = [*(spec.column for spec in specs), *([date_col] if date_col else []), *measures]
    fact = flat.select(*dict.fromkeys(used))  # NULL keys are spread by a hash of all columns
    for spec in specs:
        dim = dims[spec.column].where(F.col(spec.key) != -1)
        fact = resolve_key(fact, dim, {spec.column: spec.column}, spec.key, default=-1)
    cols = [spec.key for spec in specs]
    if date_col is not None:
        fact = fact.withColumn(date_key_col, date_key_or_unknown(date_col))
        cols.append(date_key_col)
    return fact.select(*cols, *measures)


def default_foreign_keys(df: DataFrame, keys: Sequence[str], unknown: int = -1) -> DataFrame:
    """Turn NULL foreign keys into the unknown member, so that an inner join
    to dimensions holding member -1 loses no NULL-keyed row.  Dangling
    non-NULL keys are left as they are."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(unknown).cast(df.schema[k].dataType)) for k in keys})


def check_references(
    fact: DataFrame, dims: Mapping[str, DataFrame], specs: Sequence[DimensionSpec]
) -> DataFrame:
    """Per dimension: duplicate keys in the dimension and fact keys with no
    member.  One row per dimension and check, zeros included."""
    rows = []
    for spec in specs:
        dim = dims[spec.column]
        dup = dim.groupBy(spec.key).count().where(F.col("count") > 1).agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations")
        )
        orphans = (
            fact.select(spec.key)
            .groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("n"))
            .join(dim.select(spec.key), spec.key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        )
        rows.append(dup.select(F.lit("duplicate_key").alias("check_name"), F.lit(spec.key).alias("column_name"), "violations"))
        rows.append(orphans.select(F.lit("orphan").alias("check_name"), F.lit(spec.key).alias("column_name"), "violations"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def assert_no_violations(report: DataFrame) -> None:
    """Raise when any check of a reference report found violations."""
    bad = report.where(F.col("violations") > 0).limit(20).collect()
    if bad:
        raise ValueError(f"reference checks failed: {[r.asDict() for r in bad]}")


def fact_at_key_grain(
    flat: DataFrame,
    dim: DataFrame,
    natural: str,
    key: str,
    sums: Sequence[str],
    row_id: str = "row_id",
) -> DataFrame:
    """Sum ``sums`` per member key (misses pool under -1) and number the result
    rows 1.. in key order.  Rows are summed per natural key first, so the
    dimension is joined to one row for each."""
    members = dim.where(F.col(key) != -1)
    per_name = flat.groupBy(natural).agg(*[F.sum(c).alias(c) for c in sums])
    kinds = {c: per_name.schema[c].dataType for c in sums}
    resolved = resolve_key(per_name, members, {natural: natural}, key, default=-1)
    summed = resolved.groupBy(key).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in sums])
    return number_rows(summed, [key], row_id).select(row_id, key, *sums)


def junk_dimension(df: DataFrame, cols: Sequence[str], key: str = "junk_key") -> DataFrame:
    """One keyed row per observed combination of ``cols`` (NULL is a value),
    numbered in ascending order of the columns with NULL first.  Not a cross
    product, and no unknown member."""
    return extract_dimension(df, list(cols), key)


def junk_fact(
    df: DataFrame,
    junk: DataFrame,
    cols: Sequence[str],
    key: str = "junk_key",
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the columns by the junk key.

    With plain equality a combination holding a NULL never matches and its
    key is NULL, not -1; ``null_safe=True`` matches NULLs too.  ``hot``
    (from :func:`~starloom.operators.keys.hot_key_hashes`) salts the
    combinations that carry a large share of the rows, spread by a hash of
    ``salt_by``.
    """
    on = {c: c for c in cols}
    return resolve_key(df, junk, on, key, default=None, null_safe=null_safe, hot=hot, salt_by=salt_by)


def composite_key(cols: Sequence[str], sep: str = "|") -> Column:
    """The columns as text joined by ``sep`` (unescaped); any NULL part
    makes the key NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def composite_key_dimension(
    df: DataFrame, cols: Sequence[str], key: str = "composite_key", sep: str = "|"
) -> DataFrame:
    """Junk dimension keyed by the joined attribute values instead of a number."""
    return df.select(*cols).distinct().select(composite_key(cols, sep).alias(key), *cols)


def composite_key_fact(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], key: str = "composite_key", sep: str = "|"
) -> DataFrame:
    """The same key computed on the fact rows: no lookup, no shuffle.

    ``keep`` lists the output columns in order; ``key`` among them marks
    where the composite key goes (it is appended when absent).
    """
    out = [composite_key(cols, sep).alias(key) if c == key else F.col(c) for c in keep]
    if key not in keep:
        out.append(composite_key(cols, sep).alias(key))
    return df.select(*out)


def snowflake(flat: DataFrame, levels: Sequence[str]) -> dict[str, DataFrame]:
    """One table per level of a hierarchy given root first.

    A member of level i is a distinct path (levels[0], ..., levels[i]), so a
    name that occurs under two parents is two members.  Members are keyed
    1.. in path order; each table holds ``<level>_key``, the path columns
    and the parent's key ``<parent level>_key``.
    """
    tables: dict[str, DataFrame] = {}
    for i, level in enumerate(levels):
        path = list(levels[: i + 1])
        members = number_rows(flat.select(*path).distinct(), path, f"{level}_key")
        if i > 0:
            parent = levels[i - 1]
            members = resolve_key(
                members, tables[parent], {c: c for c in levels[:i]}, f"{parent}_key",
                default=None, null_safe=True,
            )
        tables[level] = members
    return tables


def snowflake_natural(flat: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Distinct (level, parent name, child name) pairs per level below the root."""
    out = None
    for parent, child in zip(levels[:-1], levels[1:]):
        pairs = flat.select(
            F.lit(child).alias("level"), F.col(parent).alias("parent_name"), F.col(child).alias("child_name")
        ).distinct()
        out = pairs if out is None else out.unionByName(pairs)
    return out


def join_coverage(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Row counts of child-to-parent joins: inner, left, and inner over
    unknown members, where NULL foreign keys become -1, the child gains its
    own unknown row with key -1 and the parent gains member -1.

    All three come from one left join against the parent's key counts:
    matches give the inner count, every row (at least once) the left count,
    and the unknown-member join adds one row per NULL or unmatched -1 key plus
    the child's unknown row.  Other dangling keys stay unmatched in all three.
    """
    keys = parent.groupBy(F.col(pk).alias("_pk")).agg(F.count(F.lit(1)).alias("_m"))
    joined = child.select(F.col(fk).alias("_fk")).join(keys, F.col("_fk") == F.col("_pk"), "left")
    matched = F.coalesce(F.sum("_m"), F.lit(0))
    to_unknown = F.count(F.when(F.col("_fk").isNull() | ((F.col("_fk") == -1) & F.col("_m").isNull()), 1))
    return joined.agg(
        matched.cast("bigint").alias("inner_count"),
        F.coalesce(F.sum(F.coalesce(F.col("_m"), F.lit(1))), F.lit(0)).cast("bigint").alias("left_count"),
        (matched + to_unknown + 1).cast("bigint").alias("unknown_member_count"),
    )


@dataclass(frozen=True)
class Constraint:
    """A rule on a table's column: ``duplicate_key``, ``null_key``, or ``orphan``
    for keys that the ``parent`` (table, column) must hold."""

    check: str
    table: str
    column: str
    parent: tuple[str, str] | None = None


def constraint_report(tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]) -> DataFrame:
    """check_name, table_name, column_name and the number of violations of every constraint.

    Violations are a primary key's rows beyond one per value, the rows whose
    mandatory key is NULL, and the rows whose key the parent doesn't hold.
    Each table is read once: a row gives its key for every constraint it takes
    part in, on the child's or the parent's side, and all constraints are
    counted per key in one shuffle.  Equal keys combine before it, so a hot key
    costs one row per task.  Keys compare as text.
    """

    def sides(table: str) -> list[Column]:
        found = []
        for number, c in enumerate(constraints):
            if c.table == table:
                found.append((number, c.column, 1, 0))
            if c.parent and c.parent[0] == table:
                found.append((number, c.parent[1], 0, 1))
        return [
            F.struct(F.lit(number).alias("number"), F.col(column).cast("string").alias("key"), F.lit(rows).alias("rows"), F.lit(held).alias("held"))
            for number, column, rows, held in found
        ]

    stacked = reduce(DataFrame.unionByName, [df.select(F.inline(F.array(*sides(name)))) for name, df in tables.items() if sides(name)])
    keys = stacked.groupBy("number", "key").agg(F.sum("rows").alias("rows"), F.max("held").alias("held"))
    listed = tables[constraints[0].table].sparkSession.createDataFrame(
        [(i, c.check, c.table, c.column) for i, c in enumerate(constraints)], "number int, check_name string, table_name string, column_name string"
    )
    has_key = F.col("key").isNotNull()
    is_a = lambda check: F.col("number").isin([i for i, c in enumerate(constraints) if c.check == check])
    violations = (
        F.when(is_a("duplicate_key"), F.col("rows") - has_key.cast("int"))
        .when(is_a("null_key"), F.when(~has_key, F.col("rows")))
        .otherwise(F.when(has_key & (F.col("held") == 0), F.col("rows")))
    )
    counts = keys.groupBy("number").agg(F.sum(violations).alias("n"))
    return listed.join(counts, "number", "left").select(
        "check_name", "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")
    )
