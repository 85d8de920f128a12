"""Employee hierarchy jobs: the flattened tree, ancestor rows and sales
rolled up over each manager's whole subtree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import hierarchy
from starloom.plans.common import order_lines
from starloom.sources.storage import run_folder, write_table
from starloom.sources.tables import read_table

MAX_DEPTH = 100
LEVELS = 7


def employee_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Reachable employees with depth, label path and key path."""
    employees = read_table(spark, folder, "employees").select(
        "employee_key",
        "parent_employee_key",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("label"),
    )
    return hierarchy.hierarchy_paths(employees, "employee_key", "parent_employee_key", "label", MAX_DEPTH)


def employee_hierarchy_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the flattened employee hierarchy."""
    paths = employee_paths(spark, folder)
    everyone = read_table(spark, folder, "employees").select("employee_key", "parent_employee_key")
    leaves = hierarchy.hierarchy_leaves(everyone, "employee_key", "parent_employee_key").select(
        "employee_key", "is_leaf"
    )
    flat = hierarchy.hierarchy_levels(
        paths.join(leaves, "employee_key", "left").withColumn("label", F.element_at("path", -1)),
        LEVELS,
    ).select(
        "employee_key", "parent_employee_key", "depth", "label", "path", "is_leaf",
        *[f"level_{i}" for i in range(1, LEVELS + 1)],
    )
    out = run_folder(spark, "employee_hierarchy")
    return write_table(flat, out)


def hierarchy_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reachable employee and member of its path from the root,
    with the member's level."""
    return hierarchy.hierarchy_ancestors(employee_paths(spark, folder), "employee_key")


def sales_by_manager_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and sales of each reachable employee's subtree."""
    lines = order_lines(spark, folder).select("employee_key", "sales_amount")
    return hierarchy.subtree_totals(
        employee_paths(spark, folder), lines, "employee_key", "employee_key", "subtree_lines", "sales_amount"
    ).withColumnRenamed("sales_amount", "subtree_sales")


_TREE = """
WITH RECURSIVE e AS (
  SELECT employee_key, parent_employee_key, first_name || ' ' || last_name AS label FROM employees
),
t(employee_key, parent_employee_key, depth, path, path_keys) AS (
  SELECT employee_key, parent_employee_key, 1, [label], [employee_key] FROM e WHERE parent_employee_key IS NULL
  UNION ALL
  SELECT e.employee_key, e.parent_employee_key, t.depth + 1, list_append(t.path, e.label),
    list_append(t.path_keys, e.employee_key)
  FROM e JOIN t ON e.parent_employee_key = t.employee_key
)
"""

EMPLOYEE_HIERARCHY_BUILD_SQL = (
    _TREE
    + """SELECT t.employee_key, t.parent_employee_key, CAST(t.depth AS INTEGER) AS depth,
  t.path[len(t.path)] AS label, t.path,
  NOT EXISTS (SELECT 1 FROM employees c WHERE c.parent_employee_key = t.employee_key) AS is_leaf,
  t.path[1] AS level_1, t.path[2] AS level_2, t.path[3] AS level_3, t.path[4] AS level_4,
  t.path[5] AS level_5, t.path[6] AS level_6, t.path[7] AS level_7
FROM t"""
)

HIERARCHY_ANCESTORS_SQL = (
    _TREE
    + """SELECT t.employee_key, CAST(u.i AS INTEGER) AS level, t.path_keys[u.i] AS ancestor_key,
  t.path[u.i] AS ancestor_label
FROM t, unnest(range(1, len(t.path) + 1)) AS u(i)"""
)

SALES_BY_MANAGER_ROLLUP_SQL = (
    _TREE
    + """, own AS (SELECT employee_key, count(*) AS c, sum(sales_amount) AS s FROM reseller_orders
        WHERE employee_key IS NOT NULL GROUP BY 1),
credit AS (
  SELECT u.a AS employee_key, sum(own.c) AS c, sum(own.s) AS s
  FROM t, unnest(t.path_keys) AS u(a), own WHERE own.employee_key = t.employee_key GROUP BY 1
)
SELECT t.employee_key, CAST(t.depth AS INTEGER) AS depth, CAST(coalesce(credit.c, 0) AS BIGINT) AS subtree_lines,
  CAST(coalesce(credit.s, 0) AS DECIMAL(29, 4)) AS subtree_sales
FROM t LEFT JOIN credit USING (employee_key)"""
)
