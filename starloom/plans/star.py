"""Star and snowflake jobs: the financials star schema, junk and composite
dimensions, the product snowflake and its flattened dimension, and star
queries over the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import denormalize, normalize
from starloom.operators.denormalize import Level
from starloom.operators.keys import ensure_unknown_member, hot_key_hashes, number_rows
from starloom.operators.normalize import Constraint, DimensionSpec
from starloom.plans.common import current_products, order_lines
from starloom.sources.storage import run_folder, write_table
from starloom.sources.tables import FINANCIALS_SCHEMA, load_typed, read_table

FINANCIALS_DIMENSIONS = [
    DimensionSpec("segment", "segment_key"),
    DimensionSpec("country", "country_key"),
    DimensionSpec("product", "product_key"),
    DimensionSpec("discount_band", "band_key"),
]

FINANCIALS_MEASURES = [
    "units_sold", "manufacturing_price", "sale_price", "gross_sales",
    "discounts", "net_sales", "cogs", "profit",
]

# The low-cardinality codes of an order line that form its junk dimension.
JUNK_COLUMNS = ["territory_code", "currency_code", "status_code", "promo_flag"]


def financials(spark: SparkSession, folder: str) -> DataFrame:
    """The flat financials export in its declared types."""
    return load_typed(read_table(spark, folder, "financials"), FINANCIALS_SCHEMA)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Four keyed dimensions and a keyed fact from the flat financials
    export, stored, checked, and the stored fact returned."""
    flat = financials(spark, folder)
    out = run_folder(spark, "financials_star")
    dims = normalize.build_dimensions(flat, FINANCIALS_DIMENSIONS)
    stored = {}
    for spec in FINANCIALS_DIMENSIONS:
        path = f"{out}/dim_{spec.column}"
        stored[spec.column] = write_table(dims[spec.column], path)
    fact = normalize.build_fact(flat, stored, FINANCIALS_DIMENSIONS, "sale_date", FINANCIALS_MEASURES)
    stored_fact = write_table(fact, f"{out}/fact_financials")
    normalize.assert_no_violations(
        normalize.check_references(stored_fact, stored, FINANCIALS_DIMENSIONS)
    )
    return stored_fact


def fact_at_key_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and units per product key of the financials star."""
    flat = financials(spark, folder)
    spec = DimensionSpec("product", "product_key")
    dim = normalize.build_dimensions(flat, [spec])["product"]
    return normalize.fact_at_key_grain(flat, dim, "product", "product_key", ["units_sold", "net_sales"])


def junk_dimension_table(spark: SparkSession, folder: str) -> DataFrame:
    """The junk dimension of the order-line codes, not stored."""
    return normalize.junk_dimension(order_lines(spark, folder), JUNK_COLUMNS, "junk_key")


def junk_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the junk dimension of the order-line codes."""
    out = run_folder(spark, "junk_dimension")
    return write_table(junk_dimension_table(spark, folder).select("junk_key", *JUNK_COLUMNS), out)


def junk_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their four codes replaced by the junk key."""
    lines = order_lines(spark, folder).select("order_number", "line_number", *JUNK_COLUMNS, "sales_amount")
    junk = junk_dimension_table(spark, folder)
    hot = hot_key_hashes(lines, JUNK_COLUMNS)
    return normalize.junk_fact(
        lines, junk, JUNK_COLUMNS, "junk_key", hot=hot, salt_by=["order_number", "line_number"]
    ).select(
        "order_number", "line_number", "junk_key", "sales_amount"
    )


def composite_key_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Observed code combinations keyed by their pipe-joined values."""
    return normalize.composite_key_dimension(order_lines(spark, folder), JUNK_COLUMNS)


def composite_key_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines carrying the pipe-joined key of their codes."""
    return normalize.composite_key_fact(
        order_lines(spark, folder),
        JUNK_COLUMNS,
        ["order_number", "line_number", "composite_key", "sales_amount"],
    )


def product_chain(spark: SparkSession, folder: str) -> list[Level]:
    """The subcategory and category levels above a product."""
    subcategories = read_table(spark, folder, "subcategories")
    categories = read_table(spark, folder, "categories")
    return [
        Level(subcategories, "subcategory_key", "subcategory_key",
              {"subcategory_name": "subcategory_name"}, carry=["category_key"]),
        Level(categories, "category_key", "category_key", {"category_name": "category_name"}),
    ]


def flattened_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with subcategory and category names filled
    with 'unknown' where missing."""
    products = read_table(spark, folder, "products").select(
        "product_key", "product_code", "product_name", "subcategory_key"
    )
    return denormalize.flatten_dimension(products, product_chain(spark, folder), "unknown")


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened products under a new surrogate key in product_key order."""
    flat = flattened_products(spark, folder)
    return number_rows(flat, ["product_key"], "product_sk").select(
        "product_sk", "product_key", "product_code", "product_name", "subcategory_name", "category_name"
    )


def product_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the flattened product dimension."""
    out = run_folder(spark, "product_dimension")
    return write_table(product_dimension(spark, folder), out)


def search_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose subcategory ends in 'wheels' and whose category starts
    with 'c', any case."""
    return denormalize.search_dimension(
        product_dimension(spark, folder),
        {"product_name": None, "subcategory_name": "%wheels", "category_name": "c%"},
    )


def natural_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Category, subcategory and product name levels of each product version."""
    products = read_table(spark, folder, "products").select("product_key", "product_name", "subcategory_key")
    return denormalize.natural_hierarchy(products, "product_key", product_chain(spark, folder), "product_name")


def classified_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose subcategory and category both resolve, with their names."""
    products = read_table(spark, folder, "products").select("product_code", "subcategory_key")
    subs = read_table(spark, folder, "subcategories")
    cats = read_table(spark, folder, "categories")
    return (
        products.join(subs, "subcategory_key", "inner")
        .join(cats, "category_key", "inner")
        .select("category_name", "subcategory_name", "product_code")
    )


def snowflake_from_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Category, subcategory and product levels with own and parent keys,
    each stored as its own table; returned as one listing."""
    levels = ["category_name", "subcategory_name", "product_code"]
    tables = normalize.snowflake(classified_products(spark, folder), levels)
    out = run_folder(spark, "product_snowflake")
    names = {"category_name": "category", "subcategory_name": "subcategory", "product_code": "product"}
    listing = None
    parent_key = None
    for level in levels:
        path = f"{out}/{names[level]}"
        stored = write_table(tables[level], path)
        part = stored.select(
            F.lit(names[level]).alias("level"),
            F.col(f"{level}_key").alias("member_key"),
            F.col(level).alias("member_name"),
            (F.col(parent_key) if parent_key else F.lit(None).cast("bigint")).alias("parent_key"),
        )
        listing = part if listing is None else listing.unionByName(part)
        parent_key = f"{level}_key"
    return listing


def snowflake_natural(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parent and child name pairs per level of the product hierarchy."""
    pairs = normalize.snowflake_natural(
        classified_products(spark, folder), ["category_name", "subcategory_name", "product_code"]
    )
    return pairs.withColumn(
        "level", F.when(F.col("level") == "subcategory_name", "subcategory").otherwise("product")
    )


def materialize_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by category, subcategory and product name, stored.

    Lines are summed per product code first, so the product chain is joined
    to one row per code instead of one per line.
    """
    per_code = order_lines(spark, folder).groupBy("product_code").agg(
        F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("line_count")
    )
    products = current_products(spark, folder, "product_code", "product_name", "subcategory_key")
    subs = read_table(spark, folder, "subcategories")
    cats = read_table(spark, folder, "categories")
    summed = (
        per_code.join(products, "product_code", "inner")
        .join(subs, "subcategory_key", "inner")
        .join(cats, "category_key", "inner")
        .groupBy("category_name", "subcategory_name", "product_name")
        .agg(
            F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount"),
            F.sum("line_count").cast("bigint").alias("line_count"),
        )
    )
    out = run_folder(spark, "product_sales")
    return write_table(summed, out)


def category_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and quantity per product category through the flattened
    product dimension; lines without a current product are 'unknown'."""
    per_code_month = (
        order_lines(spark, folder)
        .groupBy("product_code", F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("order_quantity").alias("order_quantity"),
            F.sum("sales_amount").alias("sales_amount"),
        )
    )
    current = current_products(spark, folder, "product_code", "product_key")
    categories = flattened_products(spark, folder).select("product_key", "category_name")
    code_category = current.join(categories, "product_key", "inner").select("product_code", "category_name")
    return (
        per_code_month.join(code_category, "product_code", "left")
        .withColumn("category_name", F.coalesce(F.col("category_name"), F.lit("unknown")))
        .groupBy("category_name", "year_month")
        .agg(
            F.sum("line_count").cast("bigint").alias("line_count"),
            F.sum("order_quantity").cast("bigint").alias("order_quantity"),
            F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount"),
        )
    )


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly plan budget next to actual sales per product group, over the
    bridge of groups found on either side."""
    per_code_month = (
        order_lines(spark, folder)
        .groupBy("product_code", F.trunc("order_date", "month").alias("budget_month"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    products = current_products(spark, folder, "product_code", "subcategory_key")
    subs = read_table(spark, folder, "subcategories")
    actual = (
        per_code_month.join(products, "product_code", "inner")
        .join(subs, "subcategory_key", "inner")
        .groupBy(F.col("subcategory_name").alias("product_group"), "budget_month")
        .agg(F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount"))
    )
    budget = (
        read_table(spark, folder, "budgets")
        .where(F.col("version") == "plan")
        .distinct()
        .groupBy("product_group", "budget_month")
        .agg(F.sum("budget_amount").cast("decimal(29,2)").alias("budget_amount"))
    )
    bridge = denormalize.bridge_table([(budget, "product_group"), (actual, "product_group")], "product_group")
    both = budget.join(actual, ["product_group", "budget_month"], "full")
    return both.join(bridge, "product_group", "inner").select(
        "product_group", "budget_month", "budget_amount", "sales_amount"
    )


def products_without_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their subcategories through a plain inner join of the
    views ``products_with_unknown`` and ``subcategories_with_unknown``.

    NULL subcategory keys name the unknown member there, so unclassified
    products stay; keys that match no subcategory are not repaired.
    """
    products = normalize.default_foreign_keys(read_table(spark, folder, "products"), ["subcategory_key"])
    subcategories = read_table(spark, folder, "subcategories")
    ensure_unknown_member(products, "product_key", {"subcategory_key": -1, "product_name": "N/A"}).createOrReplaceTempView("products_with_unknown")
    ensure_unknown_member(subcategories, "subcategory_key", {"subcategory_name": "N/A"}).createOrReplaceTempView("subcategories_with_unknown")
    joined = spark.table("products_with_unknown").join(spark.table("subcategories_with_unknown"), "subcategory_key")
    return joined.select("product_key", "product_name", "subcategory_key", "subcategory_name")


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Products joined to subcategories: inner, left and unknown-member counts."""
    products = read_table(spark, folder, "products")
    subs = read_table(spark, folder, "subcategories")
    return normalize.join_coverage(products, subs, "subcategory_key", "subcategory_key")


CONSTRAINTS = [
    Constraint("duplicate_key", "products", "product_key"),
    Constraint("duplicate_key", "subcategories", "subcategory_key"),
    Constraint("duplicate_key", "categories", "category_key"),
    Constraint("duplicate_key", "employees", "employee_key"),
    Constraint("null_key", "reseller_orders", "product_code"),
    Constraint("null_key", "reseller_orders", "employee_key"),
    Constraint("null_key", "products", "subcategory_key"),
    Constraint("null_key", "subcategories", "category_key"),
    Constraint("orphan", "products", "subcategory_key", ("subcategories", "subcategory_key")),
    Constraint("orphan", "subcategories", "category_key", ("categories", "category_key")),
    Constraint("orphan", "employees", "parent_employee_key", ("employees", "employee_key")),
    Constraint("orphan", "reseller_orders", "employee_key", ("employees", "employee_key")),
    Constraint("orphan", "reseller_orders", "product_code", ("products", "product_code")),
]


def reference_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys, NULL mandatory keys and orphans across the product
    chain, the employee tree and the order lines."""
    tables = {n: read_table(spark, folder, n) for n in ["reseller_orders", "products", "subcategories", "categories", "employees"]}
    return normalize.constraint_report(tables, CONSTRAINTS)


STAR_FACT_SQL = """
WITH seg AS (SELECT segment, row_number() OVER (ORDER BY segment NULLS FIRST) AS k
             FROM (SELECT DISTINCT segment FROM financials)),
cty AS (SELECT country, row_number() OVER (ORDER BY country NULLS FIRST) AS k
        FROM (SELECT DISTINCT country FROM financials)),
prd AS (SELECT product, row_number() OVER (ORDER BY product NULLS FIRST) AS k
        FROM (SELECT DISTINCT product FROM financials)),
bnd AS (SELECT discount_band, row_number() OVER (ORDER BY discount_band NULLS FIRST) AS k
        FROM (SELECT DISTINCT discount_band FROM financials))
SELECT CAST(coalesce(seg.k, -1) AS BIGINT) AS segment_key, CAST(coalesce(cty.k, -1) AS BIGINT) AS country_key,
  CAST(coalesce(prd.k, -1) AS BIGINT) AS product_key, CAST(coalesce(bnd.k, -1) AS BIGINT) AS band_key,
  CAST(coalesce(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date), -1) AS INTEGER)
    AS date_key,
  f.units_sold, f.manufacturing_price, f.sale_price, f.gross_sales, f.discounts, f.net_sales, f.cogs, f.profit
FROM financials f
LEFT JOIN seg ON f.segment = seg.segment
LEFT JOIN cty ON f.country = cty.country
LEFT JOIN prd ON f.product = prd.product
LEFT JOIN bnd ON f.discount_band = bnd.discount_band
"""

FACT_AT_KEY_GRAIN_SQL = """
WITH prd AS (SELECT product, row_number() OVER (ORDER BY product NULLS FIRST) AS k
             FROM (SELECT DISTINCT product FROM financials)),
g AS (
  SELECT CAST(coalesce(prd.k, -1) AS BIGINT) AS product_key,
    CAST(sum(f.units_sold) AS DECIMAL(28, 2)) AS units_sold, CAST(sum(f.net_sales) AS DECIMAL(28, 2)) AS net_sales
  FROM financials f LEFT JOIN prd ON f.product = prd.product GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY product_key) AS BIGINT) AS row_id, * FROM g
"""

JUNK_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY territory_code NULLS FIRST, currency_code NULLS FIRST,
  status_code NULLS FIRST, promo_flag NULLS FIRST) AS BIGINT) AS junk_key, *
FROM (SELECT DISTINCT territory_code, currency_code, status_code, promo_flag FROM reseller_orders)
"""

JUNK_FACT_SQL = (
    "WITH j AS ("
    + JUNK_DIMENSION_SQL
    + """)
SELECT o.order_number, o.line_number, j.junk_key, o.sales_amount
FROM reseller_orders o LEFT JOIN j
  ON o.territory_code = j.territory_code AND o.currency_code = j.currency_code
 AND o.status_code = j.status_code AND o.promo_flag = j.promo_flag
"""
)

COMPOSITE_KEY_DIMENSION_SQL = """
SELECT territory_code || '|' || currency_code || '|' || status_code || '|' || CAST(promo_flag AS VARCHAR)
  AS composite_key, *
FROM (SELECT DISTINCT territory_code, currency_code, status_code, promo_flag FROM reseller_orders)
"""

COMPOSITE_KEY_FACT_SQL = """
SELECT order_number, line_number,
  territory_code || '|' || currency_code || '|' || status_code || '|' || CAST(promo_flag AS VARCHAR)
    AS composite_key,
  sales_amount
FROM reseller_orders
"""

_PRODUCT_DIMENSION = """
SELECT CAST(row_number() OVER (ORDER BY p.product_key) AS BIGINT) AS product_sk,
  p.product_key, p.product_code, p.product_name,
  CASE WHEN s.subcategory_key IS NULL THEN 'unknown' ELSE s.subcategory_name END AS subcategory_name,
  CASE WHEN c.category_key IS NULL THEN 'unknown' ELSE c.category_name END AS category_name
FROM products p
LEFT JOIN subcategories s ON p.subcategory_key = s.subcategory_key
LEFT JOIN categories c ON s.category_key = c.category_key
"""

PRODUCT_DIMENSION_SQL = _PRODUCT_DIMENSION

SEARCH_DIMENSION_SQL = (
    "SELECT * FROM ("
    + _PRODUCT_DIMENSION
    + """) d
WHERE d.product_name ILIKE '%' AND d.subcategory_name ILIKE '%wheels' AND d.category_name ILIKE 'c%'
"""
)

NATURAL_HIERARCHY_SQL = """
SELECT p.product_key,
  CASE WHEN s.subcategory_key IS NULL OR c.category_key IS NULL THEN 'unknown'
       ELSE coalesce(c.category_name, 'unknown') END AS level_1,
  CASE WHEN s.subcategory_key IS NULL THEN 'unknown' ELSE coalesce(s.subcategory_name, 'unknown') END AS level_2,
  coalesce(p.product_name, 'unknown') AS level_3
FROM products p
LEFT JOIN subcategories s ON p.subcategory_key = s.subcategory_key
LEFT JOIN categories c ON s.category_key = c.category_key
"""

_CLASSIFIED = """
f AS (
  SELECT c.category_name, s.subcategory_name, p.product_code
  FROM products p JOIN subcategories s ON p.subcategory_key = s.subcategory_key
  JOIN categories c ON s.category_key = c.category_key
)
"""

SNOWFLAKE_FROM_FLAT_SQL = (
    "WITH "
    + _CLASSIFIED
    + """,
cat AS (SELECT category_name, row_number() OVER (ORDER BY category_name) AS k
        FROM (SELECT DISTINCT category_name FROM f)),
sub AS (SELECT category_name, subcategory_name,
          row_number() OVER (ORDER BY category_name, subcategory_name) AS k
        FROM (SELECT DISTINCT category_name, subcategory_name FROM f)),
prd AS (SELECT category_name, subcategory_name, product_code,
          row_number() OVER (ORDER BY category_name, subcategory_name, product_code) AS k
        FROM (SELECT DISTINCT category_name, subcategory_name, product_code FROM f))
SELECT 'category' AS level, CAST(k AS BIGINT) AS member_key, category_name AS member_name,
  CAST(NULL AS BIGINT) AS parent_key FROM cat
UNION ALL
SELECT 'subcategory', CAST(sub.k AS BIGINT), sub.subcategory_name, CAST(cat.k AS BIGINT)
FROM sub JOIN cat USING (category_name)
UNION ALL
SELECT 'product', CAST(prd.k AS BIGINT), prd.product_code, CAST(sub.k AS BIGINT)
FROM prd JOIN sub USING (category_name, subcategory_name)
"""
)

SNOWFLAKE_NATURAL_SQL = (
    "WITH "
    + _CLASSIFIED
    + """
SELECT DISTINCT 'subcategory' AS level, category_name AS parent_name, subcategory_name AS child_name FROM f
UNION
SELECT DISTINCT 'product', subcategory_name, product_code FROM f
"""
)

_CURRENT = """
cur AS (
  SELECT product_code, max_by(product_key, product_key) AS product_key,
    max_by(product_name, product_key) AS product_name, max_by(subcategory_key, product_key) AS subcategory_key
  FROM products WHERE end_date IS NULL GROUP BY product_code
)
"""

MATERIALIZE_PRODUCT_SALES_SQL = (
    "WITH "
    + _CURRENT
    + """
SELECT c.category_name, s.subcategory_name, cur.product_name,
  CAST(sum(o.sales_amount) AS DECIMAL(29, 4)) AS sales_amount, CAST(count(*) AS BIGINT) AS line_count
FROM reseller_orders o JOIN cur USING (product_code)
JOIN subcategories s ON cur.subcategory_key = s.subcategory_key
JOIN categories c ON s.category_key = c.category_key
GROUP BY 1, 2, 3
"""
)

CATEGORY_MONTH_SALES_SQL = (
    "WITH "
    + _CURRENT
    + """
SELECT CASE WHEN cur.product_code IS NULL THEN 'unknown'
            WHEN s.subcategory_key IS NULL OR c.category_key IS NULL THEN 'unknown'
            ELSE c.category_name END AS category_name,
  strftime(o.order_date, '%Y-%m') AS year_month,
  CAST(count(*) AS BIGINT) AS line_count, CAST(sum(o.order_quantity) AS BIGINT) AS order_quantity,
  CAST(sum(o.sales_amount) AS DECIMAL(29, 4)) AS sales_amount
FROM reseller_orders o LEFT JOIN cur USING (product_code)
LEFT JOIN subcategories s ON cur.subcategory_key = s.subcategory_key
LEFT JOIN categories c ON s.category_key = c.category_key
GROUP BY 1, 2
"""
)

BUDGET_VS_ACTUAL_SQL = (
    "WITH "
    + _CURRENT
    + """,
a AS (
  SELECT s.subcategory_name AS product_group, CAST(date_trunc('month', o.order_date) AS DATE) AS budget_month,
    CAST(sum(o.sales_amount) AS DECIMAL(29, 4)) AS sales_amount
  FROM reseller_orders o JOIN cur USING (product_code)
  JOIN subcategories s ON cur.subcategory_key = s.subcategory_key
  GROUP BY 1, 2
),
b AS (
  SELECT product_group, budget_month, CAST(sum(budget_amount) AS DECIMAL(29, 2)) AS budget_amount
  FROM (SELECT DISTINCT * FROM budgets WHERE version = 'plan') GROUP BY 1, 2
)
SELECT coalesce(b.product_group, a.product_group) AS product_group,
  coalesce(b.budget_month, a.budget_month) AS budget_month, b.budget_amount, a.sales_amount
FROM b FULL OUTER JOIN a ON b.product_group = a.product_group AND b.budget_month = a.budget_month
"""
)

JOIN_COVERAGE_SQL = """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM products p JOIN subcategories s USING (subcategory_key)) AS inner_count,
  (SELECT CAST(count(*) AS BIGINT) FROM products p LEFT JOIN subcategories s USING (subcategory_key))
    AS left_count,
  (SELECT CAST(count(*) AS BIGINT) FROM
     (SELECT coalesce(subcategory_key, -1) AS k FROM products UNION ALL SELECT -1) p
     JOIN (SELECT subcategory_key AS k FROM subcategories UNION ALL SELECT -1) s USING (k))
    AS unknown_member_count
"""

REFERENCE_CHECK_REPORT_SQL = """
SELECT 'duplicate_key' AS check_name, 'products' AS table_name, 'product_key' AS column_name,
  CAST(count(*) - count(DISTINCT product_key) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'duplicate_key', 'subcategories', 'subcategory_key',
  CAST(count(*) - count(DISTINCT subcategory_key) AS BIGINT) FROM subcategories
UNION ALL SELECT 'duplicate_key', 'categories', 'category_key',
  CAST(count(*) - count(DISTINCT category_key) AS BIGINT) FROM categories
UNION ALL SELECT 'duplicate_key', 'employees', 'employee_key',
  CAST(count(*) - count(DISTINCT employee_key) AS BIGINT) FROM employees
UNION ALL SELECT 'null_key', 'reseller_orders', 'product_code',
  CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) FROM reseller_orders
UNION ALL SELECT 'null_key', 'reseller_orders', 'employee_key',
  CAST(count(*) FILTER (WHERE employee_key IS NULL) AS BIGINT) FROM reseller_orders
UNION ALL SELECT 'null_key', 'products', 'subcategory_key',
  CAST(count(*) FILTER (WHERE subcategory_key IS NULL) AS BIGINT) FROM products
UNION ALL SELECT 'null_key', 'subcategories', 'category_key',
  CAST(count(*) FILTER (WHERE category_key IS NULL) AS BIGINT) FROM subcategories
UNION ALL SELECT 'orphan', 'products', 'subcategory_key', CAST(count(*) AS BIGINT) FROM products p
  WHERE p.subcategory_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM subcategories s WHERE s.subcategory_key = p.subcategory_key)
UNION ALL SELECT 'orphan', 'subcategories', 'category_key', CAST(count(*) AS BIGINT) FROM subcategories s
  WHERE s.category_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_key = s.category_key)
UNION ALL SELECT 'orphan', 'employees', 'parent_employee_key', CAST(count(*) AS BIGINT) FROM employees e
  WHERE e.parent_employee_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_key = e.parent_employee_key)
UNION ALL SELECT 'orphan', 'reseller_orders', 'employee_key', CAST(count(*) AS BIGINT) FROM reseller_orders o
  WHERE o.employee_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_key = o.employee_key)
UNION ALL SELECT 'orphan', 'reseller_orders', 'product_code', CAST(count(*) AS BIGINT) FROM reseller_orders o
  WHERE o.product_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = o.product_code)
"""

PRODUCTS_WITHOUT_NULL_KEYS_SQL = """
WITH p AS (
  SELECT product_key, product_name, coalesce(subcategory_key, -1) AS subcategory_key FROM products
  UNION ALL SELECT -1, 'N/A', -1 WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_key = -1)
),
s AS (
  SELECT subcategory_key, subcategory_name FROM subcategories
  UNION ALL SELECT -1, 'N/A' WHERE NOT EXISTS (SELECT 1 FROM subcategories WHERE subcategory_key = -1)
)
SELECT product_key, product_name, subcategory_key, subcategory_name FROM p JOIN s USING (subcategory_key)
"""
