"""SimHash fingerprints of documents, and search by Hamming distance."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.words import mix, words
from starloom.sources.storage import ensure_checkpoint_dir
from starloom.sources.tables import read_table

BITS = 128
SIMILARITY = 0.8
SEARCH_EVERY = 100
BLOCK = 256  # fingerprints of a key that are compared with as many others at a time


def radius_for(similarity: float, run: int = 5) -> int:
    """Within how many bits nearly all texts lie whose runs of ``run`` words have this Jaccard similarity.

    Scattered edits that leave the similarity leave a share of the words, and
    so of the pairs of words, which is the cosine of the term vectors.  Each
    bit differs with probability angle / pi; two standard deviations are added.
    """
    kept = 2 * similarity / (1 + similarity)
    differ = math.acos(kept ** (2 / run)) / math.pi
    return math.floor(BITS * differ + 2 * math.sqrt(BITS * differ * (1 - differ)))


RADIUS = radius_for(SIMILARITY)
MOST_FLIPS = 3  # changed bits per block that a search looks up at most

_SIGNS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1).reshape(256, 8)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes per text.

    Terms are pairs of neighbouring words, and the last word by itself.  Each
    votes for the bits set in its hash and against the others, with a weight
    that grows with its letters, since longer terms say more.  A text without
    words has all bits 0.
    """
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    place = np.arange(BITS // 8) * 256
    for part in words(texts):
        if not len(part.hashes):
            continue
        last = part.bounds[1:] - 1
        following = np.append(part.hashes[1:], np.uint64(0))
        following[last[np.diff(part.bounds) > 0]] = 0
        letters = (part.ends - part.starts).astype(np.float64)
        paired = letters + np.where(following > 0, np.append(letters[1:], 0), 0)
        weight = np.sqrt(np.minimum(paired, 40))
        term = part.hashes * np.uint64(3) + following
        code = np.stack([mix(term + np.uint64(k)) for k in range(BITS // 64)], axis=1).view(np.uint8) + place
        for t in np.flatnonzero(np.diff(part.bounds)):
            a, b = part.bounds[t], part.bounds[t + 1]
            votes = np.bincount(code[a:b].ravel(), np.repeat(weight[a:b], BITS // 8), minlength=BITS * 32)
            out[part.first + t] = np.packbits((votes.reshape(-1, 256) @ _SIGNS) > 0)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of two texts' term vectors: 1 for equal fingerprints, 0 from half of the bits on."""
    differ = np.unpackbits(a ^ b, axis=1).sum(axis=1)
    return np.maximum(0.0, np.cos(np.pi * differ / BITS))


def _compare(keys: pa.Array, texts: list[str], following: list[str]) -> dict[str, pa.Array]:
    """Fingerprints of texts, of the texts with their second half replaced by
    the start of the following ones, and how alike they are."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, edited, following))
    return {
        "doc_id": keys,
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([f.tobytes().hex() for f in own], pa.string()),
        "edited_fingerprint": pa.array([f.tobytes().hex() for f in changed], pa.string()),
        "near_edited": pa.array(likeness(own, changed)),
        "near_next": pa.array(likeness(own, after)),
    }


_RESULT = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare every text with the next one by descending doc_id.

    The last is followed by the first, equal ids are ordered by text, NULL
    ids come last and a NULL text is empty.  Documents are spread by ranges
    of doc_id, so all neighbours but those at the range ends meet in one
    task; the first and last document of each range are matched afterwards.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(keys: pa.Array, text: str, first: bool) -> pa.RecordBatch:
            none = {name: pa.nulls(1, kind) for name, kind in zip(names, kinds)}
            given = {"part": pa.array([part]), "is_first": pa.array([first]), "text": pa.array([text], pa.string())}
            return pa.RecordBatch.from_pydict({"doc_id": keys, **none, **given})

        names = [x.split()[0] for x in _RESULT.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        waiting = None  # the last document so far: its id and text
        for batch in batches:
            for lo in range(0, len(batch), 500):
                keys, texts = batch.column(0).slice(lo, 500), [t or "" for t in batch.column(1).slice(lo, 500).to_pylist()]
                if waiting is None:
                    yield edge(keys.slice(0, 1), texts[0], True)
                else:
                    keys, texts = pa.concat_arrays([waiting[0], keys]), [waiting[1], *texts]
                waiting = keys.slice(len(keys) - 1), texts[-1]
                if len(texts) > 1:
                    done = _compare(keys.slice(0, len(keys) - 1), texts[:-1], texts[1:])
                    n = len(texts) - 1
                    rest = {"part": pa.nulls(n, pa.int64()), "is_first": pa.nulls(n, pa.bool_()), "text": pa.nulls(n, pa.string())}
                    yield pa.RecordBatch.from_pydict({**done, **rest})
        if waiting:
            yield edge(*waiting, False)

    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc_nulls_first()]
    ranged = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    rows = ranged.mapInArrow(run, f"doc_id {kind}, {_RESULT}, part bigint, is_first boolean, text string").checkpoint()
    inner = rows.where(F.col("part").isNull()).drop("part", "is_first", "text")
    ends = rows.where(F.col("part").isNotNull())  # two rows per range
    along = Window.orderBy("part", F.col("is_first").desc())
    top = Window.orderBy("part", F.col("is_first").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tails = ends.select(
        "doc_id", "text", "is_first", F.coalesce(F.lead("text").over(along), F.first("text").over(top)).alias("following")
    ).where(~F.col("is_first"))

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(_compare(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()))

    return inner.unionByName(tails.select("doc_id", "text", "following").mapInArrow(join_ends, f"doc_id {kind}, {_RESULT}"))


def block_cuts(radius: int, flips: int) -> list[tuple[int, int]]:
    """Hex digits at which the blocks begin and end: so many blocks that two fingerprints
    within ``radius`` bits differ in at most ``flips`` bits of one of them."""
    blocks, digits = radius // (flips + 1) + 1, BITS // 4
    cuts = [round(i * digits / blocks) for i in range(blocks + 1)]
    return list(zip(cuts, cuts[1:]))


def best_flips(prints: int, radius: int = RADIUS) -> int:
    """How many changed bits to look up in a collection of ``prints`` fingerprints.

    Fewer blocks are wider, so fewer fingerprints share one by chance, but
    have more keys near them.  The least sum of keys and chance matches wins, so
    keys get wider as the collection grows.
    """

    def cost(flips: int) -> float:
        widths = [4 * (b - a) for a, b in block_cuts(radius, flips)]
        return sum(sum(comb(w, n) for n in range(flips + 1)) * (1 + prints / 2**w) for w in widths)

    return min(range(min(radius, MOST_FLIPS) + 1), key=cost)


def block_keys(fingerprint: Column, radius: int, flips: int, near: bool = False) -> Column:
    """Keys of the block tables: a fingerprint's blocks or, if ``near``, all blocks up to ``flips`` bits away.

    One side of a search is stored by its blocks as they are, and the other looks up all keys that near.
    """
    cuts, keys = block_cuts(radius, flips), []
    for i, (a, b) in enumerate(cuts):
        masks = [sum(1 << bit for bit in some) for n in range(near * flips + 1) for some in combinations(range(4 * (b - a)), n)]
        block = F.conv(F.substring(fingerprint, a + 1, b - a), 16, 10).cast("long")
        own = F.transform(F.lit(masks).cast("array<bigint>"), lambda mask: block.bitwiseXOR(mask))
        keys.append(F.transform(own, lambda value: value * len(cuts) + i))
    return F.flatten(F.array(*keys))


def in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """key and a list of at most BLOCK rows (bits of the fingerprint, copies) that have it; a key of more rows has several lists."""
    place = F.row_number().over(Window.partitionBy("key").orderBy(*[f"bits_{i}" for i in range(BITS // 64)]))
    numbered = rows.withColumn("block", F.floor((place - 1) / BLOCK))
    columns = [F.collect_list(F.struct(*[f"bits_{i}" for i in range(BITS // 64)], "copies")).alias(name)]
    return numbered.groupBy("key", "block").agg(*columns).drop("block")


def count_near(asked: np.ndarray, found: np.ndarray, copies: np.ndarray, cut: int, cuts: list[tuple[int, int]], radius: int, flips: int) -> np.ndarray:
    """For each fingerprint in ``asked``, the copies in ``found`` within ``radius`` bits whose first block within ``flips`` bits is number ``cut``.

    Two fingerprints may meet by several blocks; only the first one counts.
    """
    differ = np.bitwise_count(asked[:, None, :] ^ found[None, :, :]).sum(axis=2, dtype=np.int64)
    i, j = np.nonzero(differ <= radius)
    for a, b in cuts[:cut]:
        mask = np.array([int(("0" * a + "f" * (b - a)).ljust(BITS // 4, "0")[k : k + 16], 16) for k in range(0, BITS // 4, 16)], dtype=np.uint64)
        later = np.bitwise_count((asked[i] ^ found[j]) & mask).sum(axis=1, dtype=np.int64) > flips
        i, j = i[later], j[later]
    out = np.zeros(len(asked), dtype=np.int64)
    np.add.at(out, i, copies[j])
    return out


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits of each distinct
    fingerprint in ``queries``; returns fingerprint and n_near.

    Every row within the radius is found.  Equal fingerprints are counted once
    and weighted, so copies cost nothing; rows without a fingerprint count for
    nobody, and other columns are not read.  Fingerprints with a common key are
    compared list by list and only counted, so a large group of similar texts
    doesn't make a row for each of its pairs.
    """
    halves = range(BITS // 64)
    bits = [F.conv(F.substring("fingerprint", 16 * i + 1, 16), 16, -10).cast("long").alias(f"bits_{i}") for i in halves]
    stored = prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    flips = best_flips(prints.count(), radius)
    cuts = block_cuts(radius, flips)
    own, near = (block_keys(F.col("fingerprint"), radius, flips, near) for near in (False, True))
    names = queries.where("fingerprint IS NOT NULL").select("fingerprint", *bits).distinct()
    found = in_blocks(stored.select("copies", *bits, F.explode(own).alias("key")), "found")
    asked = in_blocks(names.select(F.lit(1).alias("copies"), *[f"bits_{i}" for i in halves], F.explode(near).alias("key")), "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ends, rows = column.offsets.to_numpy(), column.values
            values = np.stack([rows.field(i).to_numpy() for i in halves], axis=1)
            copies = rows.field(len(halves)).to_numpy()
            return ((values[a:b], copies[a:b]) for a, b in zip(ends[:-1], ends[1:]))

        for batch in batches:
            counted = [(np.empty((0, len(halves)), np.int64), np.empty(0, np.int64))]
            for key, (one, _), (two, copies) in zip(batch.column(0).to_pylist(), lists(batch.column(1)), lists(batch.column(2))):
                counts = count_near(one.view(np.uint64), two.view(np.uint64), copies, key % len(cuts), cuts, radius, flips)
                counted.append((one[counts > 0], counts[counts > 0]))
            values, counts = (np.concatenate(c) for c in zip(*counted))
            yield pa.RecordBatch.from_arrays([*(pa.array(values[:, i]) for i in halves), pa.array(counts)], names=[*(f"bits_{i}" for i in halves), "n"])

    # keys compress so well that they would look small enough to send to every task
    pairs = asked.hint("merge").join(found, "key").select("key", "asked", "found")
    counts = pairs.mapInArrow(run, ", ".join([*(f"bits_{i} bigint" for i in halves), "n bigint"]))
    return counts.groupBy(*[f"bits_{i}" for i in halves]).agg(F.sum("n").alias("n_near")).join(
        names, [f"bits_{i}" for i in halves]
    ).select("fingerprint", "n_near")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, how alike
    they are, and for each document whose id is divisible by SEARCH_EVERY the
    number of documents within RADIUS bits (n_near, itself included)."""
    rows = compare_with_next(read_table(spark, folder, "documents"))
    asked = F.col("doc_id") % SEARCH_EVERY == 0
    found = near_counts(rows, rows.where(asked))
    searched = rows.where(asked).join(found, "fingerprint", "left").select(*rows.columns, "n_near")
    return rows.where(~F.coalesce(asked, F.lit(False))).withColumn("n_near", F.lit(None).cast("long")).unionByName(searched)
