"""Slowly changing dimensions (types 0, 1 and 2) and keyed change sets.

A stage is a complete snapshot of the source: a key missing from it has
been deleted.  Every operator takes the current dimension state and one
stage and returns the next state; nothing is updated in place.  All of them
rest on one full outer join of dimension and stage on the natural key
(:func:`detect_changes`), a single shuffle whatever the dimension size, and
new surrogate keys come from the distributed numbering in
:mod:`starloom.operators.keys`.

Conventions: one ``as_of`` time per application; validity intervals are
``[valid_from, valid_until)`` and a NULL ``valid_until`` marks the open
version; NULL to value and value to NULL are changes, NULL to NULL is not.
Re-applying the same stage at the same time changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import ntz

from starloom.operators.keys import number_rows

NEW, CHANGED, UNCHANGED, MISSING = "new", "changed", "unchanged", "missing"


def _any_difference(tracked: Sequence[str], left: str, right: str) -> Column:
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return diff


def detect_changes(
    dim: DataFrame, stage: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Classify every key of either side as new, changed, unchanged or missing.

    Returns the keys, ``change_class``, the dimension's row as struct ``d``
    and the stage's row as struct ``s`` (NULL on the absent side).
    """
    d = dim.select(*keys, F.struct(*dim.columns).alias("d"), F.lit(True).alias("_in_d"))
    s = stage.select(*keys, F.struct(*stage.columns).alias("s"), F.lit(True).alias("_in_s"))
    joined = d.join(s, list(keys), "full")
    change = (
        F.when(F.col("_in_d").isNull(), F.lit(NEW))
        .when(F.col("_in_s").isNull(), F.lit(MISSING))
        .when(_any_difference(tracked, "d", "s"), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(*keys, change.alias("change_class"), "d", "s")


def check_as_of(latest, as_of: _dt.datetime) -> None:
    """Refuse a stage older than the stored state."""
    if latest is not None and as_of < latest:
        raise ValueError(f"as_of {as_of} is earlier than stored time {latest}")


def scd0(dim: DataFrame | None, stage: DataFrame, keys: Sequence[str], as_of: _dt.datetime,
         created: str = "created_at") -> DataFrame:
    """New rows of the next type 0 state: stage keys not yet in the
    dimension, stamped with ``as_of``.  Changes and deletions are ignored
    and a returning key is not inserted again.  Append them to the stored
    dimension."""
    fresh = stage.dropDuplicates(list(keys)) if dim is None else stage.join(dim.select(*keys), list(keys), "left_anti")
    return fresh.withColumn(created, ntz(as_of))


def scd1(
    dim: DataFrame | None,
    stage: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: _dt.datetime,
    changed: str = "changed_at",
    deleted: str = "deleted_at",
    restamp: bool = False,
) -> DataFrame:
    """Next type 1 state: overwrite changed values, insert new keys, revive
    returning keys, and soft-delete missing ones.

    An inserted, changed or revived key gets ``changed`` = as_of and a
    cleared ``deleted``.  A missing key keeps its values and change time
    and gets ``deleted`` = as_of the first time it goes missing; later runs
    keep that first time unless ``restamp`` is set.
    """
    ts = ntz(as_of)
    cols = [*keys, *tracked]
    if dim is None:
        return stage.select(*cols).withColumn(changed, ts).withColumn(deleted, F.lit(None).cast("timestamp_ntz"))
    c = detect_changes(dim, stage.select(*cols), keys, tracked)
    cls = F.col("change_class")
    revived = (cls == UNCHANGED) & F.col(f"d.{deleted}").isNotNull()
    takes_stage = (cls == NEW) | (cls == CHANGED) | revived
    out = [F.col(k) for k in keys]
    out += [F.when(takes_stage, F.col(f"s.{t}")).otherwise(F.col(f"d.{t}")).alias(t) for t in tracked]
    out.append(F.when(takes_stage, ts).otherwise(F.col(f"d.{changed}")).alias(changed))
    stamp = ts if restamp else F.coalesce(F.col(f"d.{deleted}"), ts)
    out.append(
        F.when(cls == MISSING, stamp)
        .when(takes_stage, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col(f"d.{deleted}"))
        .alias(deleted)
    )
    return c.select(*out)


def scd1_upsert(dim: DataFrame, stage: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                as_of: _dt.datetime) -> DataFrame:
    """Type 1 phase one: the rows an upsert writes (new, changed and revived
    keys) with their new change time; to be merged over the dimension."""
    nxt = scd1(dim, stage, keys, tracked, as_of)
    return nxt.where(F.col("changed_at") == ntz(as_of))


def scd1_soft_delete(dim: DataFrame, stage: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                     as_of: _dt.datetime) -> DataFrame:
    """Type 1 phase two: the rows whose key is missing from the stage, with
    their (first) delete time."""
    nxt = scd1(dim, stage, keys, tracked, as_of)
    return nxt.where(F.col("deleted_at").isNotNull())


def scd2_phases(dim: DataFrame, stage: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> dict:
    """The three type 2 phases as key sets of one change detection against
    the open versions: ``open_new`` (keys without an open version),
    ``version_changes`` (changed keys: close and reopen) and
    ``expire_missing`` (keys missing from the stage: close)."""
    open_rows = dim.where(F.col("valid_until").isNull())
    c = detect_changes(open_rows, stage, keys, tracked)
    return {
        "open_new": c.where(F.col("change_class") == NEW).select(*keys),
        "version_changes": c.where(F.col("change_class") == CHANGED).select(*keys),
        "expire_missing": c.where(F.col("change_class") == MISSING).select(*keys),
    }


def scd2(
    dim: DataFrame | None,
    stage: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: _dt.datetime,
    sid: str = "sid",
    valid_from: str = "valid_from",
    valid_until: str = "valid_until",
    first_sid: int | None = None,
) -> DataFrame:
    """Next type 2 state.

    A key with no open version (new, or returning after a deletion) opens
    one; a changed key closes its open version at ``as_of`` and opens a new
    one from ``as_of``; a missing key closes its open version.  Closed
    history is carried over untouched.  New versions get surrogates
    ``first_sid``, ``first_sid + 1``, ... in ascending key order
    (``first_sid`` defaults to one above the largest stored surrogate), so
    each key has at most one open version and its intervals never overlap.
    Members with a surrogate below 1 (such as the unknown member) stay as they are.
    """
    ts = ntz(as_of)
    null_ts = F.lit(None).cast("timestamp_ntz")
    cols = [*keys, *tracked]
    staged = stage.select(*cols)
    if dim is None:
        fresh = staged
        history = None
    else:
        current = F.col(valid_until).isNull() & (F.col(sid) >= 1)
        open_rows = dim.where(current)
        history = dim.where(~current)
        c = detect_changes(open_rows, staged, keys, tracked)
        cls = F.col("change_class")
        kept = c.where(cls != NEW).select(
            F.col(f"d.{sid}").alias(sid),
            *[F.col(k) for k in keys],
            *[F.col(f"d.{t}").alias(t) for t in tracked],
            F.col(f"d.{valid_from}").alias(valid_from),
            F.when((cls == CHANGED) | (cls == MISSING), ts).otherwise(null_ts).alias(valid_until),
        )
        history = history.unionByName(kept)
        fresh = c.where((cls == NEW) | (cls == CHANGED)).select(
            *[F.col(k) for k in keys], *[F.col(f"s.{t}").alias(t) for t in tracked]
        )
    if first_sid is None:
        # One above the stored maximum, as a scalar subquery of the same job.
        first_sid = 1 if dim is None else dim.select(F.greatest(F.max(sid), F.lit(0)) + 1).scalar()
    opened = number_rows(fresh, list(keys), sid, start=first_sid).select(
        sid, *cols, ts.alias(valid_from), null_ts.alias(valid_until)
    )
    return opened if history is None else history.unionByName(opened)


def apply_changes(
    df: DataFrame, keys: Sequence[str], deletes: DataFrame, updates: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Next snapshot of a keyed table: remove ``deletes`` keys, replace rows
    with ``updates`` (all values), then add ``inserts``."""
    k = list(keys)
    remaining = df.join(deletes.select(*k), k, "left_anti")
    untouched = remaining.join(updates.select(*k), k, "left_anti")
    updated = updates.join(remaining.select(*k), k, "left_semi").select(*df.columns)
    return untouched.unionByName(updated).unionByName(inserts.select(*df.columns))


def change_sets(base: DataFrame, nxt: DataFrame, keys: Sequence[str]):
    """Deletes, updates and inserts that turn ``base`` into ``nxt``."""
    k = list(keys)
    deletes = base.select(*k).join(nxt.select(*k), k, "left_anti")
    updates = nxt.join(base.select(*k), k, "left_semi")
    inserts = nxt.join(base.select(*k), k, "left_anti")
    return deletes, updates, inserts


def classify_consecutive(
    snapshots: DataFrame, time_col: str, keys: Sequence[str], tracked: Sequence[str], times: Sequence
) -> DataFrame:
    """Change class of every key between each pair of consecutive snapshots.

    All pairs are classified in one full outer join: each snapshot row is
    offered once as the later side of its pair and once as the earlier side
    of the next pair, keyed by pair number.  ``times`` lists the snapshot
    times in order (a short list: one entry per snapshot).
    """
    spark = snapshots.sparkSession
    order = spark.createDataFrame([(t, i) for i, t in enumerate(times)], f"{time_col} timestamp_ntz, _i int")
    rows = snapshots.select(time_col, *keys, *tracked).distinct().join(F.broadcast(order), time_col)
    n = len(times)
    earlier = rows.where(F.col("_i") < n - 1).select(
        F.col("_i").alias("_pair"), *keys, F.struct(*tracked).alias("a"), F.lit(True).alias("_in_a")
    )
    later = rows.where(F.col("_i") > 0).select(
        (F.col("_i") - 1).alias("_pair"), *keys, F.struct(*tracked).alias("b"), F.lit(True).alias("_in_b")
    )
    joined = earlier.join(later, ["_pair", *keys], "full")
    change = (
        F.when(F.col("_in_a").isNull(), F.lit(NEW))
        .when(F.col("_in_b").isNull(), F.lit(MISSING))
        .when(_any_difference(tracked, "a", "b"), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    pairs = spark.createDataFrame(
        [(i, times[i], times[i + 1]) for i in range(n - 1)],
        "_pair int, from_snapshot timestamp_ntz, to_snapshot timestamp_ntz",
    )
    return joined.join(F.broadcast(pairs), "_pair").select(
        "from_snapshot", "to_snapshot", *keys, change.alias("change_class")
    )


def extend_dimension(
    stored: DataFrame, batch: DataFrame, natural: Sequence[str], key: str
) -> DataFrame:
    """Members of ``batch`` not yet stored, numbered above the stored maximum
    in natural-key order; stored members keep their keys.  Append the
    result to the stored dimension."""
    top = stored.agg(F.max(key)).collect()[0][0]
    start = 1 if top is None else int(top) + 1
    fresh = batch.select(*natural).distinct().join(stored.select(*natural), list(natural), "left_anti")
    return number_rows(fresh, list(natural), key, start=start).select(key, *natural)


def snapshot_events(
    snapshots: DataFrame, time_col: str, keys: Sequence[str], tracked: Sequence[str], times: Sequence[_dt.datetime]
) -> DataFrame:
    """Each key's rows across a series of complete snapshots, numbered by
    snapshot (``_i`` from 1), with ``_opens`` (the key appears after an
    absence or with changed values) and ``_gap`` (the snapshot number right
    after this row in which the key is absent, if any).

    Rows are shuffled once by key; the windows then see at most one row per
    key and snapshot, so no key can hold up a task.
    """
    spark = snapshots.sparkSession
    n = len(times)
    order = spark.createDataFrame([(t, i + 1) for i, t in enumerate(times)], f"{time_col} timestamp_ntz, _i int")
    rows = snapshots.select(time_col, *keys, *tracked).distinct().join(F.broadcast(order), time_col)
    w = Window.partitionBy(*keys).orderBy("_i")
    prev_i = F.lag("_i").over(w)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    next_i = F.lead("_i").over(w)
    return rows.select(
        "*",
        (prev_i.isNull() | (prev_i < F.col("_i") - 1) | changed).alias("_opens"),
        F.when((next_i.isNull() & (F.col("_i") < n)) | (next_i > F.col("_i") + 1), F.col("_i") + 1).alias("_gap"),
    )


def _time_of(times: Sequence[_dt.datetime], i: Column) -> Column:
    return F.when(i.isNotNull(), F.element_at(F.array(*[ntz(t) for t in times]), i))


def scd2_from_snapshots(
    snapshots: DataFrame,
    time_col: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    times: Sequence[_dt.datetime],
    sid: str = "sid",
    valid_from: str = "valid_from",
    valid_until: str = "valid_until",
) -> DataFrame:
    """The type 2 history of a series of complete snapshots in one pass.

    Equal to applying :func:`scd2` to each snapshot in order, without the
    replay: a version opens where a key appears after an absence or with
    changed values, and closes at the key's next opening or first absence.
    ``times`` lists the snapshot times in order (one entry per snapshot).
    """
    events = snapshot_events(snapshots, time_col, keys, tracked, times)
    w = Window.partitionBy(*keys).orderBy("_i")
    closes = F.least(
        F.min(F.when(F.col("_opens"), F.col("_i"))).over(w.rowsBetween(1, Window.unboundedFollowing)),
        F.min("_gap").over(w.rowsBetween(0, Window.unboundedFollowing)),
    )
    versions = (
        events.withColumn("_close", closes)
        .where(F.col("_opens"))
        .select(
            *keys,
            *tracked,
            F.col(time_col).cast("timestamp_ntz").alias(valid_from),
            _time_of(times, F.col("_close")).alias(valid_until),
        )
    )
    return number_rows(versions, [valid_from, *keys], sid).select(sid, *keys, *tracked, valid_from, valid_until)


def scd1_from_snapshots(
    snapshots: DataFrame,
    time_col: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    times: Sequence[_dt.datetime],
    changed: str = "changed_at",
    deleted: str = "deleted_at",
) -> DataFrame:
    """The type 1 state after a series of complete snapshots, in one pass.

    Equal to applying :func:`scd1` to each snapshot in order: values of the
    latest snapshot holding the key, ``changed`` at its latest insert,
    change or revival, and ``deleted`` at the first snapshot missing it
    after its last appearance (NULL when it is in the last snapshot).
    """
    events = snapshot_events(snapshots, time_col, keys, tracked, times)
    last = events.groupBy(*keys).agg(
        F.max_by(F.struct(*tracked), F.col("_i")).alias("_v"),
        F.max(F.when(F.col("_opens"), F.col("_i"))).alias("_changed"),
        F.max("_i").alias("_last"),
    )
    n = len(times)
    return last.select(
        *keys,
        *[F.col(f"_v.{c}").alias(c) for c in tracked],
        _time_of(times, F.col("_changed")).alias(changed),
        _time_of(times, F.when(F.col("_last") < n, F.col("_last") + 1)).alias(deleted),
    )
