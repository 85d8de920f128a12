"""The prefix trie of conversations: which turns they share from the start on,
and what a cache of shared prefixes would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tours import subtree_sums, tour_links
from starloom.operators.keys import number_rows
from starloom.sources.storage import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in these
LISTED = 512
NODE = ["depth", "hash_a", "hash_b"]


def numbered_turns(turns: DataFrame, *columns: Column) -> DataFrame:
    """conv_id, depth (1, 2, ... in a conversation), n_turns and ``columns`` of every turn.

    Turns are in the order of turn (NULL first), then role and text, where
    NULL is empty.  Rows without a conv_id are left out.  The sort is spread over all
    tasks, so a conversation may have any number of turns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in filled.columns]
    rows = (
        filled.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", F.monotonically_increasing_id().alias("row_id"), *columns).checkpoint()
    ).withColumn("part", F.shiftright("row_id", _POSITION_BITS))
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("size"), F.min("row_id").alias("first"))
    own = Window.partitionBy("conv_id")
    parts = parts.select(
        "conv_id", "part", F.sum("size").over(own).alias("n_turns"),
        (F.sum("size").over(own.orderBy("part")) - F.col("size") - F.col("first") + 1).alias("shift"),
    )
    return rows.join(parts, ["conv_id", "part"]).withColumn("depth", F.col("row_id") + F.col("shift")).drop("row_id", "shift")


def prefix_steps(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: conv_id, depth, n_turns, chars of the last text,
    two 64-bit hashes of the prefix and (step_a, step_b) what its last turn adds to them."""
    steps = numbered_turns(
        turns, F.xxhash64("role", "text").alias("turn_a"), F.xxhash64(F.lit(1), "text", "role").alias("turn_b"),
        F.char_length("text").cast("bigint").alias("chars"),
    )
    for x in "ab":
        steps = steps.withColumn(f"step_{x}", F.xxhash64("depth", f"turn_{x}"))
    steps = steps.drop("turn_a", "turn_b").checkpoint()
    parts = steps.groupBy("conv_id", "part").agg(*[F.bit_xor(f"step_{x}").alias(f"part_{x}") for x in "ab"])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(f"part_{x}").over(before), F.lit(0)).alias(f"before_{x}") for x in "ab"])
    upto = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = steps.join(parts, ["conv_id", "part"])
    return joined.select(
        "conv_id", "depth", "n_turns", "chars", "step_a", "step_b",
        *[F.bit_xor(f"step_{x}").over(upto).bitwiseXOR(F.col(f"before_{x}")).alias(f"hash_{x}") for x in "ab"],
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations' turns, and where each conversation ends.

    A node is a distinct sequence of first turns (role and text); the root is
    the empty one.  ``turns`` has conv_id, turn, role and text in the order
    that :func:`numbered_turns` describes; repeated rows are turns of their own,
    other columns are not read.  ``conversations`` may list more conv_ids, for
    conversations without any turn.  Sequences are compared by 128-bit hash.

    The nodes have number, depth, conv_id (the smallest that starts so),
    parent_conv_id (NULL for the root), n_convs, n_children, n_leaves (in the
    subtree), n_nodes (likewise) and saved_chars: over the subtree, the
    characters of a node's last text for every conversation but the first.
    The ends have number and conv_id.  Without conversations both are empty.
    """
    steps = prefix_steps(turns).checkpoint()
    ids = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = F.lit(0).cast("bigint")
    root = root.select(*[zero.alias(c) for c in NODE], "conv_id", "n_convs", *[zero.alias(c) for c in ("chars", "step_a", "step_b")])
    found = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("chars", "step_a", "step_b")]
    )
    nodes = number_rows(root.unionByName(found), ["conv_id", "depth"], key="number", start=0).checkpoint()
    above = nodes.select(*[F.col(c).alias(f"above_{c}") for c in NODE], F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumns(
        {"above_depth": F.col("depth") - 1, "above_hash_a": F.col("hash_a").bitwiseXOR(F.col("step_a")), "above_hash_b": F.col("hash_b").bitwiseXOR(F.col("step_b"))}
    ).join(above, [f"above_{c}" for c in NODE], "left")
    linked = tour_links(nodes.select("number", *NODE, "conv_id", "parent", "parent_conv_id", "n_convs", "chars")).withColumns(
        {"n_nodes": F.lit(1).cast("bigint"), "n_leaves": F.col("first_child").isNull().cast("bigint"), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}
    ).checkpoint()
    values = ["n_nodes", "n_leaves", "saved_chars"]
    sums = subtree_sums(linked, values)
    trie = linked.drop(*values).join(sums, "number").select(
        "number", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), *values
    )
    ends = steps.where("depth = n_turns").join(linked.select("number", *NODE), NODE).select("number", "conv_id")
    turnless = ids.join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(zero.alias("number"), "conv_id")
    return trie, ends.union(turnless)


def listed_digests(ends: DataFrame) -> DataFrame:
    """number and ends_sha256: the SHA-256 of each node's conv_ids in ascending order, joined by commas.

    Ids are first written out in runs of at most LISTED, in all tasks.  A node's
    runs then pass through one task as a stream, since each step of the hash needs the one before.
    """

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, texts, rows = batch["number"].to_pylist(), pc.cast(batch["conv_id"], pa.string()).to_pylist(), []
            begin = 0
            for i in range(1, len(number) + 1):
                if i == len(number) or number[i] != number[begin] or i - begin == LISTED:
                    rows.append((number[begin], batch["conv_id"][begin].as_py(), ",".join(texts[begin:i])))
                    begin = i
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["number", "first", "listed"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for number, listed in zip(batch["number"].to_pylist(), batch["listed"].to_pylist()):
                if number == now:
                    state.update(b",")
                else:
                    done.append((now, state.hexdigest()))
                    now, state = number, hashlib.sha256()
                state.update(listed.encode())
            done = [x for x in done if x[0] is not None]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["number", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([state.hexdigest()])], names=["number", "ends_sha256"])

    order = ["number", "conv_id"]
    runs = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write_out, "number bigint, first bigint, listed string")
    return runs.repartition("number").sortWithinPartitions("number", "first").mapInArrow(digest, "number bigint, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end there."""
    trie, ends = prefix_trie(turns, conversations)
    return trie.join(listed_digests(ends), "number", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "n_nodes",
    )
