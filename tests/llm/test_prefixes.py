"""The prefix trie against a plain one, on made-up chats with long, repeated and odd conversations."""

import collections
import hashlib
import random

import pytest

from starloom.llm import prefixes, tours

SCHEMA = "conv_id bigint, turn int, role string, text string, number int, depth string"


def made_up_turns() -> list[tuple]:
    rows = []
    for i in range(60):
        words = random.Random(i % 40)
        rows += [(i * 7 % 61, t, "user", words.choice("abc")) for t in range(words.randint(1, 6))]
    rows += [(100, t, "user", "long") for t in range(300)]
    rows += [(101, None, None, None), (101, None, None, ""), (101, 2, "", "x"), (None, 1, "user", "lost")]
    rows += [(102, 1, "user", "same turn"), (102, 1, "user", "same turn"), (102, 1, "bot", "same turn")]
    rows += [(i, 0, "user", "common") for i in range(200, 260)]
    return [(*r, 0, "clash") for r in rows]


def expected(rows: list[tuple], turnless: list[int]) -> set[tuple]:
    own = collections.defaultdict(list, {i: [] for i in turnless})
    for i, turn, role, text, *_ in rows:
        if i is not None:
            own[i].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for i in sorted(own):
        path = tuple(x[2:] for x in sorted(own[i]))
        ends[path].append(str(i))
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    children, leaves, saved, size = (collections.Counter() for _ in range(4))
    for path in members:
        children[path[:-1]] += bool(path)
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children or not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
            size[path[:d]] += 1
    return {
        (ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(ends[p]).encode()).hexdigest(), size[p])
        for p, ids in members.items()
    }


@pytest.mark.parametrize(("block", "siblings"), [(tours.BLOCK_NODES, tours.SIBLINGS), (16, 4)])
def test_trie_equals_a_plain_one(spark, monkeypatch, block, siblings):
    monkeypatch.setattr(tours, "BLOCK_NODES", block)
    monkeypatch.setattr(tours, "SIBLINGS", siblings)
    monkeypatch.setattr(prefixes, "LISTED", 7)
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id bigint")
    found = [tuple(r) for r in prefixes.trie_report(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, [900, 901])


def test_no_conversations(spark):
    assert prefixes.trie_report(spark.createDataFrame([], SCHEMA)).collect() == []
