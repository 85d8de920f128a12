"""Hand-made inputs for the edge cases of each operator.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starloom.operators import bins, hierarchy, keys, measures, normalize, partitions, scd
from starloom.operators.normalize import DimensionSpec

T1, T2, T3, T4 = (dt.datetime(2024, m, 1) for m in (1, 2, 3, 4))
STAGES = [
    (T1, [(1, "a"), (2, "b")]),
    (T2, [(1, None), (3, "c")]),
    (T3, [(1, None), (3, "c")]),
    (T4, [(1, None), (2, "z"), (3, "c")]),
]


def stage(spark, rows):
    return spark.createDataFrame(rows, "alternate_key int, region string")


def test_scd2_versions_reruns_and_returning_keys(spark):
    state = None
    for t, rows in STAGES:
        state = scd.scd2(state, stage(spark, rows), ["alternate_key"], ["region"], t).checkpoint()
    got = sorted(
        (r.sid, r.alternate_key, r.region, r.valid_from, r.valid_until) for r in state.collect()
    )
    assert got == [
        (1, 1, "a", T1, T2),
        (2, 2, "b", T1, T2),
        (3, 1, None, T2, None),
        (4, 3, "c", T2, None),
        (5, 2, "z", T4, None),
    ]


def test_scd2_same_stage_twice_changes_nothing(spark):
    first = scd.scd2(None, stage(spark, STAGES[0][1]), ["alternate_key"], ["region"], T1).checkpoint()
    again = scd.scd2(first, stage(spark, STAGES[0][1]), ["alternate_key"], ["region"], T1)
    assert sorted(first.collect()) == sorted(again.collect())


def test_scd1_keeps_first_delete_time_and_revives(spark):
    state = None
    seen = {}
    for t, rows in STAGES:
        state = scd.scd1(state, stage(spark, rows), ["alternate_key"], ["region"], t).checkpoint()
        seen[t] = {r.alternate_key: (r.region, r.changed_at, r.deleted_at) for r in state.collect()}
    assert seen[T2][2] == ("b", T1, T2)
    assert seen[T3][2] == ("b", T1, T2)
    assert seen[T4] == {1: (None, T2, None), 2: ("z", T4, None), 3: ("c", T2, None)}


def test_scd0_keeps_first_values(spark):
    state = None
    for t, rows in STAGES:
        fresh = scd.scd0(state, stage(spark, rows), ["alternate_key"], t)
        state = fresh if state is None else state.unionByName(fresh)
        state = state.checkpoint()
    assert sorted((r.alternate_key, r.region, r.created_at) for r in state.collect()) == [
        (1, "a", T1), (2, "b", T1), (3, "c", T2)
    ]


def test_scd_rejects_earlier_as_of():
    with pytest.raises(ValueError):
        scd.check_as_of(T2, T1)


def test_thresholds_and_ranges_disagree_at_edges(spark):
    df = spark.createDataFrame([(4,), (5,), (10,), (11,), (None,)], "q int")
    labelled = df.select("q", bins.threshold_label(F.col("q"), [5, 10], ["Small", "Medium", "Large"]).alias("b"))
    assert dict((r.q, r.b) for r in labelled.collect()) == {
        4: "Small", 5: "Small", 10: "Medium", 11: "Large", None: "Large"
    }
    ranges = [("Small", None, 5), ("Medium", 5, 10), ("Large", 10, None)]
    joined = bins.bin_range_join(df, "q", ranges)
    assert sorted((r.q, r.bin_label) for r in joined.collect()) == [
        (4, "Small"), (5, "Medium"), (10, "Large"), (11, "Large")
    ]


def test_scaled_bins_label_the_key(spark):
    df = spark.createDataFrame([(Decimal("4800"),), (Decimal("5200"),), (Decimal("5600"),)], "a decimal(19,4)")
    out = bins.bin_scaled(df, "a", 1000, [5, 10], ["Small", "Medium", "Large"])
    assert sorted((r.amount_key, r.bin_label) for r in out.collect()) == [
        (5, "Small"), (5, "Small"), (6, "Medium")
    ]


def test_dense_bins_start_at_zero(spark):
    df = spark.createDataFrame([(3,), (7,)], "q int")
    out = bins.bin_dense(df, "q", [5], ["Small", "Large"])
    assert [r.quantity_value for r in out.orderBy("quantity_value").collect()] == list(range(8))


def test_mean_of_ratios_against_ratio_of_sums(spark):
    summary = spark.createDataFrame(
        [(Decimal(100), Decimal(50)), (Decimal(900), Decimal(810))], "sales decimal(29,4), cost decimal(29,4)"
    ).withColumn("margin", F.col("sales") - F.col("cost")).withColumn(
        "margin_ratio", measures.ratio(F.col("margin"), F.col("sales"))
    )
    r = measures.rollup_ratio(summary).collect()[0]
    assert r.mean_of_ratios == pytest.approx(0.30)
    assert r.ratio_of_sums == pytest.approx(0.14)


def test_row_margin_ratio_is_true_division_and_null_on_zero(spark):
    df = spark.createDataFrame([(3, 2, 4), (0, 5, 1)], "unit_price int, order_quantity int, total_product_cost int")
    got = [r.margin_ratio for r in measures.row_measures(df).collect()]
    assert got[0] == pytest.approx(2 / 6)
    assert got[1] is None


def test_report_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.5"), 7, 0.125), (Decimal("0"), 1234, None), (Decimal("-1200.4"), 12, -0.5)],
        "sales decimal(29,4), line_count bigint, margin_ratio double",
    )
    out = measures.format_measures(df, []).collect()
    assert [(r.sales_text, r.lines_text, r.margin_pct_text) for r in out] == [
        ("1,234,568", "007", "12.50%"), ("0", "1234", None), ("-1,200", "012", "-50.00%")
    ]


def test_tree_walk_keeps_labels_and_skips_orphans_and_cycles(spark):
    rows = [(1, None, "root")] + [(i, i - 1, f"n{i}") for i in range(2, 9)]
    rows[4] = (5, 4, "a|b")
    rows += [(20, 99, "orphan"), (30, 31, "c1"), (31, 30, "c2")]
    df = spark.createDataFrame(rows, "id long, parent long, label string")
    paths = hierarchy.hierarchy_paths(df, "id", "parent", "label")
    got = {r.id: r for r in hierarchy.hierarchy_levels(paths, 7).collect()}
    assert sorted(got) == list(range(1, 9))
    deepest = got[8]
    assert deepest.depth == 8
    assert deepest.path[4] == "a|b"
    assert deepest.level_7 == "n7" and len(deepest.path) == 8


def test_tree_walk_rejects_duplicates_and_depth(spark):
    dup = spark.createDataFrame([(1, None, "a"), (1, None, "b")], "id long, parent long, label string")
    with pytest.raises(ValueError):
        hierarchy.hierarchy_paths(dup, "id", "parent", "label")
    chain = spark.createDataFrame(
        [(1, None, "r")] + [(i, i - 1, "x") for i in range(2, 6)], "id long, parent long, label string"
    )
    with pytest.raises(ValueError):
        hierarchy.hierarchy_paths(chain, "id", "parent", "label", max_depth=3)


def test_null_member_is_keyed_first_but_never_referenced(spark):
    flat = spark.createDataFrame([("x", 1), (None, 2)], "attr string, m int")
    spec = DimensionSpec("attr", "attr_key")
    dims = normalize.build_dimensions(flat, [spec])
    members = {r.attr: r.attr_key for r in dims["attr"].collect()}
    assert members == {None: 1, "x": 2, "unknown": -1}
    fact = normalize.build_fact(flat, dims, [spec], None, ["m"])
    assert {r.m: r.attr_key for r in fact.collect()} == {1: 2, 2: -1}
    junk = normalize.junk_dimension(flat, ["attr"])
    jf = normalize.junk_fact(flat, junk, ["attr"])
    assert {r.m: r.junk_key for r in jf.collect()} == {1: 2, 2: None}


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "c string, f tinyint")
    got = [r.composite_key for r in normalize.composite_key_fact(df, ["c", "f"], ["composite_key"]).collect()]
    assert got == ["a|1", None]


def test_partition_edges(spark):
    b = dt.datetime(2022, 1, 1)
    df = spark.createDataFrame([(b,), (None,)], "d timestamp_ntz")
    right = [r[0] for r in df.select(partitions.partition_number(F.col("d"), [b], "RIGHT")).collect()]
    left = [r[0] for r in df.select(partitions.partition_number(F.col("d"), [b], "LEFT")).collect()]
    assert right == [2, 1]
    assert left == [1, 1]


def test_partition_predicates_name_the_column():
    bounds = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)]
    assert partitions.partition_predicate("d", bounds, "LEFT", 2) == (
        "d > '2022-01-01T00:00:00' AND d <= '2023-01-01T00:00:00'"
    )
    assert partitions.partition_predicate("d", bounds, "RIGHT", 1) == "d < '2022-01-01T00:00:00'"


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_keys_do_not_depend_on_partitioning(spark, parts):
    values = [f"k{i:03d}" for i in range(200)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(parts)
    out = keys.number_rows(df, ["v"], "key").collect()
    expected = {v: i + 1 for i, v in enumerate([None] + sorted(values[:-1]))}
    assert {r.v: r.key for r in out} == expected


def test_dimension_extension_never_renumbers(spark):
    stored = spark.createDataFrame([(1, "b"), (2, "d")], "k long, code string")
    batch = spark.createDataFrame([("a",), ("d",), ("e",)], "code string")
    fresh = scd.extend_dimension(stored, batch, ["code"], "k")
    assert sorted((r.k, r.code) for r in fresh.collect()) == [(3, "a"), (4, "e")]


def test_one_pass_history_equals_replay(spark):
    rows = [(t, k, v) for t, stage_rows in STAGES for k, v in stage_rows]
    snaps = spark.createDataFrame(rows, "snapshot_at timestamp_ntz, alternate_key int, region string")
    rebuilt = scd.scd2_from_snapshots(snaps, "snapshot_at", ["alternate_key"], ["region"], [t for t, _ in STAGES])
    got = sorted((r.sid, r.alternate_key, r.region, r.valid_from, r.valid_until) for r in rebuilt.collect())
    assert got == [
        (1, 1, "a", T1, T2),
        (2, 2, "b", T1, T2),
        (3, 1, None, T2, None),
        (4, 3, "c", T2, None),
        (5, 2, "z", T4, None),
    ]


def test_scd_phases(spark):
    t1 = scd.scd2(None, stage(spark, STAGES[0][1]), ["alternate_key"], ["region"], T1).checkpoint()
    phases = scd.scd2_phases(t1, stage(spark, STAGES[1][1]), ["alternate_key"], ["region"])
    assert {k: sorted(r[0] for r in v.collect()) for k, v in phases.items()} == {
        "open_new": [3], "version_changes": [1], "expire_missing": [2]
    }
    d1 = scd.scd1(None, stage(spark, STAGES[0][1]), ["alternate_key"], ["region"], T1).checkpoint()
    ups = scd.scd1_upsert(d1, stage(spark, STAGES[1][1]), ["alternate_key"], ["region"], T2)
    dels = scd.scd1_soft_delete(d1, stage(spark, STAGES[1][1]), ["alternate_key"], ["region"], T2)
    assert sorted(r.alternate_key for r in ups.collect()) == [1, 3]
    assert [r.alternate_key for r in dels.collect()] == [2]


def test_default_foreign_keys(spark):
    df = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r.k for r in normalize.default_foreign_keys(df, ["k"]).collect()] == [1, -1]


def test_materialize_flat_drops_unclassified(spark, tmp_path):
    from starloom.operators import load

    fact = spark.createDataFrame([(1, 5), (1, 7), (2, 1), (9, 4)], "p int, amount int")
    prod = spark.createDataFrame([(1, 10), (2, 20)], "pid int, sid int")
    sub = spark.createDataFrame([(10, "a"), (20, "b")], "id int, name string")
    out = load.materialize_flat(fact, [(prod, "p", "pid"), (sub, "sid", "id")], ["name"], ["amount"], str(tmp_path / "t"))
    assert sorted((r.name, r.amount) for r in out.collect()) == [("a", 12), ("b", 1)]


def test_approximate_distinct_counts_within_five_percent(spark, data_dir):
    from starloom.operators import profiling

    df = spark.read.parquet(f"{data_dir}/sf0.01/reseller_orders.parquet")
    approx = {r.column_name: r.approx_distinct for r in profiling.profile_cardinality_approx(df).collect()}
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).collect()[0].asDict()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_salted_lookup_equals_plain_lookup(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", 1), (None, 2), ("gone", 3)]
    fact = spark.createDataFrame(rows, "code string, n int")
    dim = spark.createDataFrame([("hot", 10), ("cold", 20)], "code string, k long")
    hot = keys.hot_values(fact, ["code"], 0.3)["code"]
    assert "hot" in hot
    salted = keys.resolve_key(fact, dim, {"code": "code"}, "k", hot=hot, salts=8)
    plain = keys.resolve_key(fact, dim, {"code": "code"}, "k")
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)
    assert salted.count() == len(rows)


def test_salted_multi_column_lookup_equals_plain_lookup(spark):
    rows = [("a", 1, i) for i in range(300)] + [("b", 2, 0), (None, 1, 0)]
    fact = spark.createDataFrame(rows, "c string, f int, n int")
    junk = normalize.junk_dimension(fact, ["c", "f"])
    hot = keys.hot_key_hashes(fact, ["c", "f"], 0.3, None)
    assert hot
    salted = normalize.junk_fact(fact, junk, ["c", "f"], hot=hot)
    plain = normalize.junk_fact(fact, junk, ["c", "f"])
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_tree_walk_allows_exactly_max_depth(spark):
    chain = spark.createDataFrame(
        [(1, None, "r")] + [(i, i - 1, "x") for i in range(2, 4)], "id long, parent long, label string"
    )
    paths = hierarchy.hierarchy_paths(chain, "id", "parent", "label", max_depth=3)
    assert max(r.depth for r in paths.collect()) == 3


def test_null_and_hot_keys_are_spread_over_join_tasks(spark):
    rows = [(None, i) for i in range(4000)] + [("hot", i) for i in range(4000)] + [(f"c{i}", i) for i in range(100)]
    fact = spark.createDataFrame(rows, "code string, n int")
    dim = spark.createDataFrame([("hot", 10), ("c1", 20)], "code string, k long")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        joined = keys.resolve_key(fact, dim, {"code": "code"}, "k", hot=["hot"])
        sizes = joined.groupBy(F.spark_partition_id().alias("task"), "code").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for code in (None, "hot"):
        assert max(r["count"] for r in sizes if r["code"] == code) < 2000


def test_empty_partitions_have_a_total(spark):
    from starloom.plans.partitions import _totals

    df = spark.createDataFrame([(2, 5)], "partition_number int, sales_amount int")
    assert [(r[0], r[1]) for r in sorted(_totals(df).collect())] == [(1, 0), (2, 1), (3, 0), (4, 0)]


def test_paths_of_deep_trees_take_few_rounds(spark):
    chain = [(i, i - 1 if i > 1 else None, str(i)) for i in range(1, 101)]
    cycles = [(200, 202, "a"), (201, 200, "b"), (202, 201, "c"), (203, 202, "below a cycle"), (300, 999, "orphan"), (301, 300, "below it"), (400, 400, "itself")]
    df = spark.createDataFrame(chain + cycles, "id int, parent int, label string")
    rounds = []
    stored = type(df).checkpoint
    type(df).checkpoint = lambda self, *a, **k: rounds.append(1) or stored(self, *a, **k)
    try:
        paths = hierarchy.hierarchy_paths(df, "id", "parent", "label").collect()
    finally:
        type(df).checkpoint = stored
    assert {r["id"]: r["path_keys"] for r in paths} == {i: list(range(1, i + 1)) for i in range(1, 101)}
    assert len(rounds) <= 9


def test_constraints_count_rows_of_every_kind(spark):
    parents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    children = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (4, None)], "id int, k int")
    rules = [
        normalize.Constraint("duplicate_key", "parents", "k"), normalize.Constraint("null_key", "children", "k"),
        normalize.Constraint("orphan", "children", "k", ("parents", "k")), normalize.Constraint("duplicate_key", "children", "id"),
    ]
    found = normalize.constraint_report({"parents": parents, "children": children}, rules)
    assert {tuple(r)[:3]: r["violations"] for r in found.collect()} == {
        ("duplicate_key", "parents", "k"): 2, ("null_key", "children", "k"): 1, ("orphan", "children", "k"): 2, ("duplicate_key", "children", "id"): 0,
    }
