"""Surrogate keys: dense numbering, unknown members and key lookups.

Dense keys 1..n in the order of a natural key are the backbone of every
dimension.  A global ``row_number()`` window would move all rows into one
task, and ``monotonically_increasing_id`` alone depends on how the input
happens to be partitioned.  :func:`number_rows` instead

1. range-partitions the rows by the ordering columns and sorts each
   partition (one shuffle, spread over all tasks),
2. tags each row with its partition and position and checkpoints that, so
   the sampled range boundaries can never change between the two uses
   below,
3. counts rows per partition (a table with one row per partition, the only
   thing that is broadcast), turns the counts into offsets, and adds each
   row's offset to its position.

The result is the same dense numbering whatever the input partitioning,
with no single-task step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.storage import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str = "key",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``key`` = start, start+1, ... in the order of ``order_by``.

    ``order_by`` must order the rows totally (for example distinct natural
    keys); string columns sort ascending with NULL first, by code point.
    ``start`` may be a one-value column expression such as a stored maximum
    plus one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_cols(order_by)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(key, (first + F.col("_offset") + position).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def extract_dimension(
    df: DataFrame,
    natural: Sequence[str],
    key: str,
    attrs: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Distinct members of ``natural`` (NULL is a member) keyed 1..n in natural-key order.

    ``attrs`` are dependent attributes carried along; they must be
    functionally dependent on the natural key, otherwise a natural key
    would get two members.
    """
    members = df.select(*natural, *attrs).distinct()
    return number_rows(members, list(natural), key=key, start=start).select(
        key, *natural, *attrs
    )


def add_unknown_member(
    dim: DataFrame,
    key: str,
    label_cols: Sequence[str] | str = (),
    label: str = "unknown",
    key_value: int = -1,
) -> DataFrame:
    """Append the unknown member: key -1, ``label`` in label columns, NULL elsewhere."""
    if isinstance(label_cols, str):
        label_cols = [label_cols]
    types = dict((f.name, f.dataType) for f in dim.schema.fields)
    row = dim.sparkSession.range(1).select(
        *[
            (
                F.lit(key_value).cast(types[c])
                if c == key
                else F.lit(label).cast(types[c])
                if c in label_cols
                else F.lit(None).cast(types[c])
            ).alias(c)
            for c in dim.columns
        ]
    )
    return dim.unionByName(row)


def ensure_unknown_member(dim: DataFrame, key: str, values: Mapping[str, object], key_value: int = -1) -> DataFrame:
    """``dim`` with a member ``key_value`` that has ``values`` and is NULL elsewhere,
    unless it holds that key already."""
    types = {f.name: f.dataType for f in dim.schema.fields}
    given = {**values, key: key_value}
    member = dim.sparkSession.range(1).select(*[F.lit(given.get(c)).cast(types[c]).alias(c) for c in dim.columns])
    held = dim.where(F.col(key) == key_value).select(F.count("*")).scalar()
    return dim.unionByName(member.where(held == 0))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_values(
    df: DataFrame, cols: Sequence[str], support: float | None = None, sample: float | None = 0.1
) -> dict[str, list]:
    """Candidate values holding at least ``support`` of the rows, per column.

    By default that is what one shuffle partition holds on average, between
    0.02 % and 1 % of the rows.

    One pass with Spark's frequent-items sketch over all columns at once,
    reading only those columns and, with ``sample``, counting a seeded
    fraction of the rows.  The lists hold at most about 1 / ``support``
    values each, so they are safe to ship to every task.  They only steer
    how a join spreads its work: a missed or a false candidate changes the
    speed, never the result.
    """
    if df.isStreaming or not cols:
        return {c: [] for c in cols}
    support = support or min(0.01, max(0.0002, 1 / shuffle_partitions(df.sparkSession)))
    src = df.select(*cols)
    if sample:
        src = src.sample(fraction=sample, seed=17)
    row = src.freqItems(list(cols), support).collect()[0]
    return {c: [v for v in row[f"{c}_freqItems"] if v is not None] for c in cols}


def hot_key_hashes(
    df: DataFrame, cols: Sequence[str], support: float | None = None, sample: float | None = 0.1
) -> list[int]:
    """Hashes of the column combinations holding at least ``support`` of the
    rows: the multi-column counterpart of :func:`hot_values`, for
    :func:`resolve_key` on several columns."""
    if df.isStreaming or not cols:
        return []
    hashed = df.select(F.xxhash64(*[F.col(c) for c in cols]).alias("_h"))
    return hot_values(hashed, ["_h"], support, sample)["_h"]


def resolve_key(
    fact: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key: str,
    alias: str | None = None,
    default: int | None = -1,
    null_safe: bool = False,
    hot: Sequence | None = None,
    salts: int | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``on`` (fact column -> dimension column)
    and add the dimension's ``key`` as ``alias``; a miss gets ``default``.

    The dimension's natural key must be unique, so the join never
    multiplies fact rows.  No broadcast is forced: adaptive execution turns
    the join into a broadcast at run time when the dimension is small.

    ``hot`` lists key values that hold a large share of the fact: values of
    a single-column key (see :func:`hot_values`), or hashes of a
    multi-column key whose columns have the same types on both sides (see
    :func:`hot_key_hashes`).  Fact rows with a hot key are spread over
    ``salts`` sub-keys (by default as many as there are shuffle partitions) by a hash of the ``salt_by`` columns (the whole row
    when not given; name a few narrow columns that vary between rows, such
    as a line key, so wide text columns need not be read), and only the hot
    dimension members are repeated once per sub-key, so no join task
    receives a hot key's rows alone.  Rows with a NULL key match nothing and
    are always spread in the same way.  The hash is deterministic, so a
    retried task sends every row to the same place.
    """
    alias = alias or key
    d = dim.select(
        F.col(key).alias("_resolved"), *[F.col(dc).alias(f"_nk_{i}") for i, dc in enumerate(on.values())]
    )
    conds = [
        (F.col(fc).eqNullSafe(F.col(f"_nk_{i}")) if null_safe else F.col(fc) == F.col(f"_nk_{i}"))
        for i, fc in enumerate(on.keys())
    ]
    salted = bool(hot) or not null_safe
    if salted:
        values = list(hot or [])
        salts = salts or shuffle_partitions(fact.sparkSession)
        no_match = F.lit(False) if null_safe else reduce(or_, [F.col(c).isNull() for c in on])
        if len(on) == 1:
            fact_key = F.col(next(iter(on)))
            dim_key = F.col("_nk_0")
        else:
            fact_key = F.xxhash64(*[F.col(c) for c in on])
            dim_key = F.xxhash64(*[F.col(f"_nk_{i}") for i in range(len(on))])
        is_hot = no_match | (F.coalesce(fact_key.isin(values), F.lit(False)) if values else F.lit(False))
        fact = fact.withColumn(
            "_salt",
            F.when(
                is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or fact.columns)]), F.lit(salts))
            ).otherwise(0),
        )
        repeated = F.explode(
            F.when(F.coalesce(dim_key.isin(values), F.lit(False)), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                F.array(F.lit(0))
            )
        )
        d = d.withColumn("_dsalt", repeated if values else F.lit(0))
        conds.append(F.col("_salt") == F.col("_dsalt"))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = fact.join(d, cond, "left")
    value = F.col("_resolved") if default is None else F.coalesce(F.col("_resolved"), F.lit(default))
    extra = ["_salt", "_dsalt"] if salted else []
    return joined.withColumn(alias, value.cast("bigint")).drop(
        "_resolved", *[f"_nk_{i}" for i in range(len(on))], *extra
    )
