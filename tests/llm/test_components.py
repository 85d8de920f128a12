"""Connected components against a plain search, on made-up links."""

import random

import pytest

from starloom.llm.components import connected_components


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(5, 4), (4, 5)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 50)], [(50, i) for i in range(50)],
    random.Random(3).choices([(a, b) for a in range(80) for b in range(80)], k=60),
])
def test_components_equal_a_plain_search(spark, links):
    label = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    name = {r["component"]: label[r["node"]] for r in found}
    assert {r["node"]: name[r["component"]] for r in found} == label and len(found) == len(label)
    assert len(name) == len(set(label.values()))
