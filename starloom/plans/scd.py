"""Reseller dimension jobs: slowly changing dimensions of types 0, 1 and 2
fed by the staged reseller snapshots, change classes between snapshots,
keyed change sets and incremental extension of a keyed dimension.

Snapshots are applied one at a time in snapshot order, as they would
arrive in production; each new state replaces the stored table's rows only
after it has been written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import ntz

from starloom.operators import scd
from starloom.operators.keys import number_rows
from starloom.sources.catalog import append_rows, properties, replace_table, stored
from starloom.sources.tables import read_table

KEYS = ["reseller_code"]
TRACKED = ["reseller_name", "business_type", "territory_code", "annual_revenue", "number_employees", "email"]

AS_OF = "as_of"  # the table property that holds the time of the latest snapshot applied

# The snapshots that define the keyed change set, and the first stored
# dimension before incremental extension.
BASE_SNAPSHOT = _dt.datetime(2024, 1, 1, 2, 0)
NEXT_SNAPSHOT = _dt.datetime(2024, 3, 1, 0, 0)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Staged snapshots with exact repeated rows removed."""
    return read_table(spark, folder, "reseller_snapshots").select("snapshot_at", *KEYS, *TRACKED).distinct()


def snapshot_times(snaps: DataFrame) -> list[_dt.datetime]:
    """The snapshot times in order (one small row per snapshot)."""
    return [r[0] for r in snaps.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]


def stage_at(snaps: DataFrame, t: _dt.datetime) -> DataFrame:
    """The rows of one snapshot, without its time column."""
    return snaps.where(F.col("snapshot_at") == ntz(t)).select(*KEYS, *TRACKED)


def apply_snapshot(
    name: str, stage: DataFrame, as_of: _dt.datetime, step: Callable, append: bool = False
) -> DataFrame:
    """Bring the stored dimension ``name`` to the state of one snapshot.

    ``step(current, stage, as_of)`` gives the next state or, with ``append``, the
    rows to add.  The snapshot's time is noted with the table, and a snapshot
    older than the noted one is refused.
    """
    spark = stage.sparkSession
    latest = properties(spark, name).get(AS_OF)
    scd.check_as_of(latest and _dt.datetime.fromisoformat(latest), as_of)
    nxt = step(stored(spark, name), stage, as_of)
    return (append_rows if append else replace_table)(nxt, name, notes={AS_OF: as_of.isoformat()})


def _apply_all(spark: SparkSession, folder: str, name: str, step: Callable, append: bool = False) -> DataFrame:
    """Build the stored dimension ``name`` anew from the first snapshot on."""
    snaps = snapshots(spark, folder)
    first, *later = snapshot_times(snaps)
    result = replace_table(step(None, stage_at(snaps, first), first), name, notes={AS_OF: first.isoformat()})
    for t in later:
        result = apply_snapshot(name, stage_at(snaps, t), t, step, append)
    return result


def reseller_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned reseller dimension after applying every snapshot."""
    return _apply_all(
        spark, folder, "reseller_scd2",
        lambda cur, stage, t: scd.scd2(cur, stage, KEYS, TRACKED, t),
    ).select("sid", *KEYS, *TRACKED, "valid_from", "valid_until")


def reseller_scd2_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The same versioned history rebuilt from all snapshots in one pass,
    as a backfill would, without replaying them one by one."""
    snaps = snapshots(spark, folder)
    return scd.scd2_from_snapshots(snaps, "snapshot_at", KEYS, TRACKED, snapshot_times(snaps))


def reseller_scd1_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The current reseller values derived from all snapshots in one pass."""
    snaps = snapshots(spark, folder)
    return scd.scd1_from_snapshots(snaps, "snapshot_at", KEYS, TRACKED, snapshot_times(snaps))


def reseller_scd1_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current reseller values with change and soft-delete times."""
    return _apply_all(
        spark, folder, "reseller_scd1",
        lambda cur, stage, t: scd.scd1(cur, stage, KEYS, TRACKED, t),
    ).select(*KEYS, *TRACKED, "changed_at", "deleted_at")


def reseller_scd0_members(spark: SparkSession, folder: str) -> DataFrame:
    """Resellers as first seen; new members are appended per snapshot."""
    return _apply_all(
        spark, folder, "reseller_scd0",
        lambda cur, stage, t: scd.scd0(cur, stage, KEYS, t),
        append=True,
    ).select(*KEYS, *TRACKED, "created_at")


def scd_change_classes(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed, unchanged or missing per code between consecutive snapshots."""
    snaps = snapshots(spark, folder)
    return scd.classify_consecutive(snaps, "snapshot_at", KEYS, TRACKED, snapshot_times(snaps))


def _snapshot_on(snaps: DataFrame, day: _dt.datetime) -> DataFrame:
    d = F.lit(day.date())
    return snaps.where(F.to_date("snapshot_at") == d).select(*KEYS, *TRACKED)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024-01-01 snapshot with the deletes, updates and inserts that lead
    to the 2024-03-01 snapshot applied in that order."""
    snaps = snapshots(spark, folder)
    base = _snapshot_on(snaps, BASE_SNAPSHOT)
    nxt = _snapshot_on(snaps, NEXT_SNAPSHOT)
    deletes, updates, inserts = scd.change_sets(base, nxt, KEYS)
    return scd.apply_changes(base, KEYS, deletes, updates, inserts)


def dimension_incremental_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Reseller keys from the first snapshot, extended with codes first seen
    later; stored keys never change."""
    snaps = read_table(spark, folder, "reseller_snapshots").select("snapshot_at", "reseller_code")
    first = snaps.agg(F.min("snapshot_at")).collect()[0][0]
    initial = snaps.where(F.col("snapshot_at") == ntz(first))
    later = snaps.where(F.col("snapshot_at") > ntz(first))
    members = replace_table(
        number_rows(initial.select("reseller_code").distinct(), ["reseller_code"], "reseller_key"), "reseller_keys"
    )
    members = append_rows(scd.extend_dimension(members, later, ["reseller_code"], "reseller_key"), "reseller_keys")
    seen = snaps.groupBy("reseller_code").agg(F.min("snapshot_at").alias("first_seen_at"))
    return members.join(seen, "reseller_code").select("reseller_key", "reseller_code", "first_seen_at")


_SNAPS = """
snaps AS (SELECT DISTINCT snapshot_at, reseller_code, reseller_name, business_type, territory_code,
            annual_revenue, number_employees, email FROM reseller_snapshots)
"""

SCD_CHANGE_CLASSES_SQL = (
    "WITH "
    + _SNAPS
    + """,
t AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS i
      FROM (SELECT DISTINCT snapshot_at FROM snaps)),
p AS (SELECT x.snapshot_at AS f, y.snapshot_at AS t FROM t x JOIN t y ON y.i = x.i + 1),
a AS (SELECT p.f, p.t, s.* FROM p JOIN snaps s ON s.snapshot_at = p.f),
b AS (SELECT p.f, p.t, s.* FROM p JOIN snaps s ON s.snapshot_at = p.t)
SELECT coalesce(a.f, b.f) AS from_snapshot, coalesce(a.t, b.t) AS to_snapshot,
  coalesce(a.reseller_code, b.reseller_code) AS reseller_code,
  CASE WHEN a.reseller_code IS NULL THEN 'new' WHEN b.reseller_code IS NULL THEN 'missing'
       WHEN a.reseller_name IS DISTINCT FROM b.reseller_name OR a.business_type IS DISTINCT FROM b.business_type
         OR a.territory_code IS DISTINCT FROM b.territory_code OR a.annual_revenue IS DISTINCT FROM b.annual_revenue
         OR a.number_employees IS DISTINCT FROM b.number_employees OR a.email IS DISTINCT FROM b.email
       THEN 'changed' ELSE 'unchanged' END AS change_class
FROM a FULL OUTER JOIN b ON a.f = b.f AND a.reseller_code = b.reseller_code
"""
)

APPLY_CHANGES_SQL = """
SELECT DISTINCT reseller_code, reseller_name, business_type, territory_code, annual_revenue,
  number_employees, email
FROM reseller_snapshots WHERE CAST(snapshot_at AS DATE) = DATE '2024-03-01'
"""

RESELLER_SCD0_MEMBERS_SQL = (
    "WITH "
    + _SNAPS
    + """
SELECT reseller_code, reseller_name, business_type, territory_code, annual_revenue, number_employees, email,
  snapshot_at AS created_at
FROM snaps
QUALIFY row_number() OVER (PARTITION BY reseller_code ORDER BY snapshot_at) = 1
"""
)

DIMENSION_INCREMENTAL_EXTEND_SQL = """
WITH s AS (SELECT snapshot_at, reseller_code FROM reseller_snapshots),
first AS (SELECT min(snapshot_at) AS t FROM s),
seen AS (SELECT reseller_code, min(snapshot_at) AS first_seen_at FROM s GROUP BY 1),
old AS (SELECT reseller_code, row_number() OVER (ORDER BY reseller_code) AS k
        FROM (SELECT DISTINCT reseller_code FROM s, first WHERE s.snapshot_at = first.t)),
n AS (SELECT count(*) AS n FROM old),
new AS (SELECT reseller_code, (SELECT n FROM n) + row_number() OVER (ORDER BY reseller_code) AS k
        FROM (SELECT DISTINCT reseller_code FROM s WHERE reseller_code NOT IN (SELECT reseller_code FROM old)))
SELECT CAST(k AS BIGINT) AS reseller_key, reseller_code, first_seen_at
FROM (SELECT * FROM old UNION ALL SELECT * FROM new) JOIN seen USING (reseller_code)
"""

# The history in closed form: a version opens where a code appears after an
# absence or with changed values, and closes at the next opening or absence.
_EVENTS = (
    "WITH "
    + _SNAPS
    + """,
t AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS i
      FROM (SELECT DISTINCT snapshot_at FROM snaps)),
n AS (SELECT max(i) AS n FROM t),
s AS (SELECT snaps.*, t.i FROM snaps JOIN t USING (snapshot_at)),
e AS (
  SELECT s.*,
    lag(i) OVER w AS prev_i, lead(i) OVER w AS next_i,
    (lag(i) OVER w IS NULL OR lag(i) OVER w < i - 1
     OR lag(reseller_name) OVER w IS DISTINCT FROM reseller_name
     OR lag(business_type) OVER w IS DISTINCT FROM business_type
     OR lag(territory_code) OVER w IS DISTINCT FROM territory_code
     OR lag(annual_revenue) OVER w IS DISTINCT FROM annual_revenue
     OR lag(number_employees) OVER w IS DISTINCT FROM number_employees
     OR lag(email) OVER w IS DISTINCT FROM email) AS opens
  FROM s WINDOW w AS (PARTITION BY reseller_code ORDER BY i)
),
g AS (
  SELECT e.*, CASE WHEN (next_i IS NULL AND i < (SELECT n FROM n)) OR next_i > i + 1 THEN i + 1 END AS gap_after
  FROM e
)
"""
)

RESELLER_SCD2_HISTORY_SQL = (
    _EVENTS
    + """,
o AS (SELECT * FROM g WHERE opens),
c AS (
  SELECT o.reseller_code, o.i, min(CASE WHEN x.i > o.i AND x.opens THEN x.i ELSE x.gap_after END) AS k
  FROM o JOIN g x ON x.reseller_code = o.reseller_code AND x.i >= o.i
  WHERE (x.i > o.i AND x.opens) OR x.gap_after IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY o.snapshot_at, o.reseller_code) AS BIGINT) AS sid,
  o.reseller_code, o.reseller_name, o.business_type, o.territory_code, o.annual_revenue, o.number_employees,
  o.email, o.snapshot_at AS valid_from, t.snapshot_at AS valid_until
FROM o LEFT JOIN c USING (reseller_code, i) LEFT JOIN t ON t.i = c.k
"""
)

RESELLER_SCD1_CURRENT_SQL = (
    _EVENTS
    + """,
last AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY reseller_code ORDER BY i DESC) = 1),
ch AS (SELECT reseller_code, max(i) AS ci FROM g WHERE opens GROUP BY 1)
SELECT last.reseller_code, last.reseller_name, last.business_type, last.territory_code, last.annual_revenue,
  last.number_employees, last.email, tc.snapshot_at AS changed_at, td.snapshot_at AS deleted_at
FROM last JOIN ch USING (reseller_code)
JOIN t tc ON tc.i = ch.ci
LEFT JOIN t td ON td.i = last.i + 1
"""
)
