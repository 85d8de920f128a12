"""Jobs that keep stored tables up to date run by run: the reseller star and
the monthly order fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators import load, scd
from starloom.operators.keys import add_unknown_member, hot_values, resolve_key
from starloom.plans.common import order_lines
from starloom.plans.loads import DELTA_CUTOFF, LINE_KEYS
from starloom.plans.scd import (
    KEYS, RESELLER_SCD2_HISTORY_SQL, TRACKED, apply_snapshot, snapshot_times, snapshots, stage_at,
)
from starloom.sources.catalog import append_rows, replace_table, stored

STAR_FACT, STAR_RESELLERS, MONTHLY_FACT = "reseller_star_fact", "reseller_star_resellers", "monthly_order_fact"
STAR_COLUMNS = ["order_number", "line_number", "run_number", "reseller_sid", "order_date_key", "order_quantity", "sales_amount"]


def _utc(t: _dt.datetime) -> _dt.datetime:
    return t.replace(tzinfo=_dt.timezone.utc)


def start_reseller_star(spark: SparkSession) -> None:
    """Store an empty fact, and a reseller dimension that holds the unknown member only."""
    versions = f"sid bigint, {', '.join(f'{c} string' for c in KEYS)}, reseller_name string, business_type string, territory_code string, " \
        "annual_revenue decimal(19,4), number_employees int, email string, valid_from timestamp_ntz, valid_until timestamp_ntz"
    replace_table(add_unknown_member(spark.createDataFrame([], versions), "sid", ["reseller_name"]), STAR_RESELLERS)
    fact = "order_number string, line_number int, reseller_sid bigint, order_date_key int, order_quantity int, sales_amount decimal(19,4), run_number int"
    replace_table(spark.createDataFrame([], fact), STAR_FACT, ["run_number"])


def refresh_reseller_star(spark: SparkSession, folder: str, run: int, hot: list | None = None) -> DataFrame:
    """One run: apply snapshot number ``run`` (from 1) to the stored resellers,
    then append the order lines that arrived from then until the next snapshot.

    The first run also takes all earlier lines, the last one all later lines.
    A line keeps the version that was open when it was loaded.  Repeating the
    latest run changes nothing; an older one is refused.
    """
    snaps = snapshots(spark, folder)
    times = snapshot_times(snaps)
    as_of = times[run - 1]
    versions = apply_snapshot(
        STAR_RESELLERS, stage_at(snaps, as_of), as_of, lambda now, stage, t: scd.scd2(now, stage, KEYS, TRACKED, t)
    )
    lines = order_lines(spark, folder)
    if run > 1:
        lines = lines.where(F.col("loaded_at") >= F.lit(_utc(as_of)))
    if run < len(times):
        lines = lines.where(F.col("loaded_at") < F.lit(_utc(times[run])))
    current = versions.where("valid_until IS NULL AND sid >= 1")
    batch = resolve_key(
        lines.select(*LINE_KEYS, "reseller_code", "order_date", "order_quantity", "sales_amount").dropDuplicates(LINE_KEYS),
        current, {"reseller_code": "reseller_code"}, "sid", alias="reseller_sid", hot=hot, salt_by=LINE_KEYS,
    ).withColumns({"order_date_key": date_key("order_date"), "run_number": F.lit(run)})
    present = stored(spark, STAR_FACT).where(F.col("run_number") == run)  # copies arrive together, so in one run
    return append_rows(load.pending_rows(batch.select(*STAR_COLUMNS), present, LINE_KEYS), STAR_FACT)


def check_reseller_star(spark: SparkSession) -> None:
    """Raise when a stored line names a reseller version that isn't stored."""
    used = stored(spark, STAR_FACT).select(F.col("reseller_sid").alias("sid")).distinct()
    lost = used.join(stored(spark, STAR_RESELLERS), "sid", "left_anti").limit(20).collect()
    if lost:
        raise ValueError(f"lines name reseller versions that don't exist: {sorted(r[0] for r in lost)}")


def reseller_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The reseller fact after one refresh for every snapshot, from empty tables on."""
    start_reseller_star(spark)
    hot = hot_values(order_lines(spark, folder), ["reseller_code"])["reseller_code"]
    for run in range(1, len(snapshot_times(snapshots(spark, folder))) + 1):
        refresh_reseller_star(spark, folder, run, hot)
    check_reseller_star(spark)
    return stored(spark, STAR_FACT).select(*STAR_COLUMNS)


def monthly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the first day of their order month, for a fact stored by month."""
    lines = order_lines(spark, folder).select(
        *LINE_KEYS, "order_date", "product_code", "reseller_code", "order_quantity", "sales_amount", "loaded_at"
    )
    return lines.withColumn("month_start", F.trunc("order_date", "month"))


def late_lines_partition_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the stored order fact after late lines were brought in, with
    their line counts before and after.

    The fact starts with the lines that had arrived before the cutoff; the
    others come as one batch that rebuilds only the months it touches.
    """
    lines = monthly_lines(spark, folder)
    early = F.col("loaded_at") < F.lit(DELTA_CUTOFF)
    fact = load.load_full(lines.where(early).dropDuplicates(LINE_KEYS), MONTHLY_FACT, ["month_start"])
    before = fact.groupBy("month_start").agg(F.count("*").alias("lines_before")).checkpoint()
    inside = F.trunc("order_date", "month") == F.col("month_start")
    fact = load.reload_late(lines.where(~early), MONTHLY_FACT, LINE_KEYS, "month_start", inside)
    now = fact.groupBy("month_start").agg(F.count("*").alias("line_count"), F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount"))
    lines_before = F.coalesce("lines_before", F.lit(0))
    return now.join(before, "month_start", "left").select(
        "month_start", lines_before.alias("lines_before"), "line_count", "sales_amount", (F.col("line_count") > lines_before).alias("reloaded")
    )


RESELLER_STAR_REFRESH_SQL = "WITH h AS (" + RESELLER_SCD2_HISTORY_SQL + """),
t AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS i FROM (SELECT DISTINCT snapshot_at FROM reseller_snapshots)),
o AS (SELECT DISTINCT order_number, line_number, reseller_code, order_date, order_quantity, sales_amount,
        CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrived FROM reseller_orders),
r AS (SELECT o.*, greatest((SELECT count(*) FROM t WHERE t.snapshot_at <= o.arrived), 1) AS run FROM o)
SELECT order_number, line_number, CAST(run AS INTEGER) AS run_number, CAST(coalesce(h.sid, -1) AS BIGINT) AS reseller_sid,
  CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
  order_quantity, sales_amount
FROM r JOIN t ON t.i = r.run
LEFT JOIN h ON h.reseller_code = r.reseller_code AND h.valid_from <= t.snapshot_at
  AND (h.valid_until IS NULL OR h.valid_until > t.snapshot_at)
"""

LATE_LINES_PARTITION_RELOAD_SQL = """
WITH o AS (SELECT DISTINCT order_number, line_number, order_date, sales_amount, loaded_at FROM reseller_orders)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
  count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS lines_before, count(*) AS line_count,
  CAST(sum(sales_amount) AS DECIMAL(29, 4)) AS sales_amount,
  count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') > 0 AS reloaded
FROM o GROUP BY 1
"""
