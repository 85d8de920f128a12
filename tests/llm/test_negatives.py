"""Hard negatives against a full comparison, on made-up vectors with clusters, copies and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import negatives
from starloom.llm.covertree import CoverTree

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, block int"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i % 4), (centres[i % 6] + rng.normal(size=8) * 0.05).tolist(), "clash", 0) for i in range(600)]
    rows += [(600 + i, i % 2, [0.5] * 8, None, None) for i in range(200)]  # one vector many times
    rows += [
        (900, 1, None, None, None), (901, None, [1.0] * 8, None, None), (902, 1, [None] + [1.0] * 7, None, None),
        (903, 1, [float("nan")] * 8, None, None), (904, 1, [float("inf")] * 8, None, None), (None, 1, [1.0] * 8, None, None),
        (905, 1, [1.0, 2.0], None, None), (906, 1, [], None, None), (907, 1, [1e30] * 8, None, None), (910, 2, [3e5] * 8, None, None),
    ]
    return rows + rows[:20]  # repeated rows


def expected(rows: list[tuple], step: int) -> list[tuple]:
    sound = {}
    for i, label, v, *_ in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v) and i != 907:
            whole = [math.floor(256 * float(np.float32(x))) for x in v]
            sound[i, label] = whole + [0] * (8 - len(whole))
    out = []
    for (i, label), v in sound.items():
        if i % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for (j, other), w in sound.items())
            for p, j, _ in [s for s in scores if s[2] == label and s[1] != i][:5]:
                found = [s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize(("cell_rows", "block_values"), [(negatives.CELL_ROWS, negatives.BLOCK_VALUES), (50, 400)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, cell_rows, block_values):
    monkeypatch.setattr(negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    rows = made_up_rows()
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_no_rows(spark):
    empty = spark.createDataFrame([(1, 1, None, None, None)], SCHEMA)
    assert negatives.hard_negatives(empty, F.lit(True)).collect() == []


def test_tree_covers_clusters_and_halves_radii():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * np.repeat(rng.normal(size=(10, 16)), 200, axis=0) + rng.normal(size=(2000, 16)))
    tree = CoverTree(np.arange(2000), np.zeros(2000), rows)
    assert len(tree.nodes) > 10 and sum(n.end - n.begin for n in tree.nodes if not n.children) == 2000
    for node in tree.nodes:
        for child in node.children:
            assert tree.nodes[child].radius <= node.radius / 2 + 1e-6
        far = np.linalg.norm(tree.rows[node.begin : node.end] - node.centre[:-1], axis=1)
        assert far.max() <= node.radius + 1e-6
