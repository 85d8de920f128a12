"""Measures: additive and non-additive roll-ups, row formulas, report
formatting, aggregate facts and periodic snapshots.

Several roll-ups return a misleading variant next to the right one (mean of
ratios against ratio of sums, averaged prices against summed amounts); the
comparison is the point.  Sums stay decimal and only ratios become doubles.
Table-wide totals are scalar subqueries: computed once, read by every task,
with no cross join and no single-partition window over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def measure_summary(
    fact: DataFrame,
    by: Sequence[str],
    sales: str = "sales_amount",
    cost: str = "total_product_cost",
    quantity: str = "order_quantity",
    discount: str = "discount_amount",
    price: str = "unit_price",
) -> DataFrame:
    """Per group: sales, cost, quantity and discount totals, margin, margin
    ratio, mean price, line count and mean sales."""
    return (
        fact.groupBy(*by)
        .agg(
            F.sum(sales).alias("sales"),
            F.sum(cost).alias("cost"),
            F.sum(quantity).cast("bigint").alias("quantity"),
            F.sum(discount).alias("discount"),
            F.avg(F.col(price).cast("double")).alias("mean_price"),
            F.count(F.lit(1)).alias("line_count"),
            F.avg(F.col(sales).cast("double")).alias("mean_sales"),
        )
        .withColumn("margin", F.col("sales") - F.col("cost"))
        .withColumn("margin_ratio", ratio(F.col("margin"), F.col("sales")))
        .select(
            *by, "sales", "cost", "quantity", "discount", "margin", "margin_ratio",
            "mean_price", "line_count", "mean_sales",
        )
    )


def measure_partials(
    fact: DataFrame,
    by: Sequence[str],
    sales: str = "sales_amount",
    cost: str = "total_product_cost",
    quantity: str = "order_quantity",
    discount: str = "discount_amount",
    price: str = "unit_price",
) -> DataFrame:
    """Mergeable partial totals of :func:`measure_summary` per ``by`` group.

    Summing partials at a fine grain (say per product) and finishing them
    at a coarser one (say per subcategory) gives the same summary as
    summarising the rows directly, but the rows meet the join that maps
    fine to coarse keys as one row per fine key: a hot product costs one
    row, not millions.
    """
    return fact.groupBy(*by).agg(
        F.sum(sales).alias("_sales"),
        F.sum(cost).alias("_cost"),
        F.sum(quantity).cast("bigint").alias("_quantity"),
        F.sum(discount).alias("_discount"),
        F.sum(F.col(price).cast("double")).alias("_price_sum"),
        F.count(price).alias("_price_n"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col(sales).cast("double")).alias("_sales_sum"),
        F.count(sales).alias("_sales_n"),
    )


def summary_from_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Finish :func:`measure_partials` into the :func:`measure_summary` columns."""

    def total(c: str) -> Column:
        t = partials.schema[c].dataType
        return F.sum(c).cast(t) if hasattr(t, "scale") else F.sum(c)

    return (
        partials.groupBy(*by)
        .agg(
            total("_sales").alias("sales"),
            total("_cost").alias("cost"),
            F.sum("_quantity").cast("bigint").alias("quantity"),
            total("_discount").alias("discount"),
            (F.sum("_price_sum") / F.sum("_price_n")).alias("mean_price"),
            F.sum("_lines").cast("bigint").alias("line_count"),
            (F.sum("_sales_sum") / F.sum("_sales_n")).alias("mean_sales"),
        )
        .withColumn("margin", F.col("sales") - F.col("cost"))
        .withColumn("margin_ratio", ratio(F.col("margin"), F.col("sales")))
        .select(
            *by, "sales", "cost", "quantity", "discount", "margin", "margin_ratio",
            "mean_price", "line_count", "mean_sales",
        )
    )


def product_partials(
    lines: DataFrame,
    by: Sequence[str],
    price: str = "unit_price",
    quantity: str = "order_quantity",
    discount: str = "discount_amount",
) -> DataFrame:
    """Mergeable partial totals of :func:`rollup_product` per ``by`` group,
    over the lines with a discount."""
    kept = lines.where(F.col(discount).isNotNull())
    return kept.groupBy(*by).agg(
        F.sum(F.col(price) * F.col(quantity) - F.col(discount)).alias("_true"),
        F.sum(F.col(price).cast("double")).alias("_sp"),
        F.count(price).alias("_np"),
        F.sum(F.col(quantity).cast("double")).alias("_sq"),
        F.sum(F.col(discount).cast("double")).alias("_sd"),
    )


def rollup_product_from_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`rollup_product` finished from :func:`product_partials`."""
    groups = partials.groupBy(*by).agg(
        F.sum("_true").alias("_true"),
        F.sum("_sp").alias("_sp"),
        F.sum("_np").alias("_np"),
        F.sum("_sq").alias("_sq"),
        F.sum("_sd").alias("_sd"),
    )
    return groups.agg(
        F.sum("_true").cast("double").alias("true_sales"),
        F.sum(F.col("_sp") / F.col("_np") * F.col("_sq") - F.col("_sd")).alias("group_rebuild"),
        (F.sum("_sp") / F.sum("_np") * F.sum("_sq") - F.sum("_sd")).alias("total_rebuild"),
    )


def rollup_additive(summary: DataFrame, a: str = "sales", b: str = "cost") -> DataFrame:
    """Difference of totals next to total of differences; they differ when a
    group's ``a`` or ``b`` is NULL."""
    return summary.agg(
        (F.sum(a) - F.sum(b)).alias("diff_of_sums"),
        F.sum(F.col(a) - F.col(b)).alias("sum_of_diffs"),
    )


def rollup_product(
    lines: DataFrame,
    by: Sequence[str],
    price: str = "unit_price",
    quantity: str = "order_quantity",
    discount: str = "discount_amount",
) -> DataFrame:
    """True sales next to two rebuilds from averaged prices: per group and on
    grand totals.  Lines with a NULL discount are left out of all three."""
    kept = lines.where(F.col(discount).isNotNull()).select(
        *by,
        F.col(price).cast("double").alias("_p"),
        F.col(quantity).cast("double").alias("_q"),
        F.col(discount).cast("double").alias("_d"),
    )
    exact = lines.where(F.col(discount).isNotNull()).select(
        *by, (F.col(price) * F.col(quantity) - F.col(discount)).alias("_line")
    )
    true_sales = exact.select(F.sum("_line").cast("double")).scalar()
    groups = kept.groupBy(*by).agg(
        F.sum("_p").alias("_sp"),
        F.count("_p").alias("_np"),
        F.sum("_q").alias("_sq"),
        F.sum("_d").alias("_sd"),
    )
    return groups.agg(
        F.sum(F.col("_sp") / F.col("_np") * F.col("_sq") - F.col("_sd")).alias("group_rebuild"),
        (F.sum("_sp") / F.sum("_np") * F.sum("_sq") - F.sum("_sd")).alias("total_rebuild"),
    ).select(true_sales.alias("true_sales"), "group_rebuild", "total_rebuild")


def reconcile_measure(
    fact: DataFrame,
    stored: str = "sales_amount",
    quantity: str = "order_quantity",
    price: str = "unit_price",
    discount: str = "discount_amount",
) -> DataFrame:
    """Total of a stored amount next to the total of its row formula
    quantity * price - discount (NULL discount counts as 0)."""
    formula = (
        F.col(quantity) * F.col(price) - F.coalesce(F.col(discount), F.lit(0))
    ).cast("decimal(38,4)")
    return (
        fact.select(F.col(stored).cast("decimal(38,4)").alias("_s"), formula.alias("_f"))
        .agg(
            F.sum("_s").alias("stored_total"),
            F.sum("_f").alias("formula_total"),
            F.count(F.when(~F.col("_s").eqNullSafe(F.col("_f")), 1)).alias("mismatch_lines"),
        )
        .select(
            "stored_total",
            "formula_total",
            (F.col("stored_total") - F.col("formula_total")).cast("decimal(38,4)").alias("difference"),
            "mismatch_lines",
        )
    )


def rollup_ratio(
    summary: DataFrame, num: str = "margin", den: str = "sales", group_ratio: str = "margin_ratio"
) -> DataFrame:
    """Mean of group ratios (misleading) next to the ratio of totals (right)."""
    return summary.agg(
        F.sum(den).alias("total_sales"),
        F.sum(num).alias("total_margin"),
        F.avg(group_ratio).alias("mean_of_ratios"),
    ).select(
        "total_sales",
        "total_margin",
        "mean_of_ratios",
        ratio(F.col("total_margin"), F.col("total_sales")).alias("ratio_of_sums"),
    )


def rollup_average(
    summary: DataFrame, total: str = "sales", count: str = "line_count", mean: str = "mean_sales"
) -> DataFrame:
    """Count-weighted mean next to the mean of group means."""
    return summary.agg(
        F.sum(total).alias("total_sales"),
        F.sum(count).cast("bigint").alias("total_lines"),
        F.count(F.lit(1)).alias("group_count"),
        F.avg(mean).alias("mean_of_means"),
    ).select(
        "total_sales",
        "total_lines",
        "group_count",
        ratio(F.col("total_sales"), F.col("total_lines")).alias("weighted_mean"),
        "mean_of_means",
    )


def row_measures(
    df: DataFrame, price: str = "unit_price", quantity: str = "order_quantity", cost: str = "total_product_cost"
) -> DataFrame:
    """Per row: amount = price * quantity, margin = amount - cost, and
    margin ratio by true division (NULL on a zero amount)."""
    amount = F.col(price) * F.col(quantity)
    return (
        df.withColumn("amount", amount)
        .withColumn("margin", F.col("amount") - F.col(cost))
        .withColumn("margin_ratio", ratio(F.col("margin"), F.col("amount")))
    )


def attach_grand_total(df: DataFrame, col: str, total_col: str = "grand_total", share_col: str = "share") -> DataFrame:
    """Repeat the table-wide total of ``col`` on every row, with each row's share.

    The total is a scalar subquery: one partial aggregate per task, computed
    once and read by every task.
    """
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(total_col, total).withColumn(share_col, ratio(F.col(col), F.col(total_col)))


def format_grouped_integer(c: Column) -> Column:
    """Round half away from zero and print with ',' between thousands."""
    return F.format_number(F.round(c, 0), 0)


def format_padded(c: Column, width: int = 3) -> Column:
    """Decimal digits left-padded with zeros to at least ``width``."""
    return F.format_string(f"%0{width}d", c.cast("bigint"))


def format_percent(c: Column, decimals: int = 2) -> Column:
    """ratio * 100 rounded half away from zero, with a '%' sign; NULL stays NULL."""
    return F.when(
        c.isNotNull(), F.format_string(f"%.{decimals}f%%", F.round(c * 100, decimals))
    )


def format_measures(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report texts per group: sales, zero-padded line count, margin percentage."""
    return summary.select(
        *by,
        format_grouped_integer(F.col("sales")).alias("sales_text"),
        format_padded(F.col("line_count")).alias("lines_text"),
        format_percent(F.col("margin_ratio")).alias("margin_pct_text"),
    )


def aggregate_fact(
    fact: DataFrame, date_col: str, sums: Sequence[str], key_col: str = "order_date_key"
) -> DataFrame:
    """Line count and sums per day of ``date_col``; only days with rows."""
    from starloom.functions.dates import date_key

    return fact.groupBy(date_key(date_col).alias(key_col)).agg(
        F.count(F.lit(1)).alias("line_count"), *[F.sum(c).alias(c) for c in sums]
    )


def periodic_snapshot(
    fact: DataFrame, calendar: DataFrame, date_col: str, measure: str, calendar_date: str = "full_date"
) -> DataFrame:
    """One row per calendar month: line count (0 when none) and the measure's
    total (NULL when none).  A period total, not a running balance; facts
    outside the calendar drop out.

    Facts are first reduced to one row per day, so only the daily totals
    meet the calendar.
    """
    t = fact.schema[measure].dataType
    total_type = f"decimal({min(38, t.precision + 10)},{t.scale})" if hasattr(t, "scale") else None
    daily = fact.groupBy(F.to_date(date_col).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_s")
    )
    days = calendar.select(F.col(calendar_date).alias("_day"), F.trunc(calendar_date, "month").alias("month_start"))
    return (
        days.join(daily, "_day", "left")
        .groupBy("month_start")
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("line_count"),
            (F.sum("_s").cast(total_type) if total_type else F.sum("_s")).alias(measure),
        )
    )
