"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

The vectors are dealt to cells around far-apart centres, and a cell to one or
more blocks that each fit in a task.  A block keeps its vectors in a cover
tree.  Anchors visit only the cells whose covering radius allows a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.covertree import CoverTree, augmented, distances
from starloom.operators.keys import shuffle_partitions

SCALE = 256
SAMPLE_ROWS = 1024
CELLS = 256
CELL_ROWS = 2048
BLOCK_VALUES = 1 << 22
LARGEST_SQUARE = 2.0**62
ANY = (1 << 63) - 1
MARK = "struct<id: bigint, score: bigint, low: bigint, high: bigint>"
_MARK = pa.struct([(n, pa.int64()) for n in ("id", "score", "low", "high")])


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (whole numbers: each component times ``scale``, rounded down).

    Rows without an id, label or vector, with a NULL or non-finite component,
    or so long that scores could exceed 64 bits are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") * scale, 2))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & (square < LARGEST_SQUARE)).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` components; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Cells:
    """Far-apart centres out of a sample, with the covering radius and blocks of each one's cell."""

    def __init__(self, sample: list, size: int, norm: float, cells: int):
        self.size, self.norm = size, norm
        self.ids = np.array([r["vec_id"] for r in sample], dtype=np.int64)
        self.labels = np.array([r["label"] for r in sample], dtype=np.int64)
        self.rows = matrix(pa.array([r["vector"] for r in sample], pa.list_(pa.int64())), size)
        points = augmented(self.rows, norm)
        far, chosen = np.full(len(points), np.inf), []
        while len(chosen) < cells and far.max() > 0:
            chosen.append(int(np.argmax(far)))
            far = np.minimum(far, distances(points, points[chosen[-1]]))
        self.centres = points[chosen]
        self.radii = np.zeros(len(chosen))
        self.first = np.zeros(len(chosen) + 1, dtype=np.int64)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell and its distance from the centre."""
        points = augmented(rows, self.norm)
        cell = np.argmax(points @ self.centres.T - (self.centres**2).sum(axis=1) / 2, axis=1)
        return cell, np.sqrt(((points - self.centres[cell]) ** 2).sum(axis=1))

    def blocks(self, query: np.ndarray, windows: list[tuple[int, int]]) -> list[int]:
        """Blocks that can hold a score inside one of the windows."""
        size = float(np.sqrt(query @ query))
        slack = 1e-6 * size * self.norm + 1e-3
        middle, reach = self.centres[:, :-1] @ query, size * self.radii + slack
        fits = np.zeros(len(middle), dtype=bool)
        for low, high in windows:
            fits |= (middle + reach >= low) & (middle - reach <= high)
        return [b for c in np.flatnonzero(fits) for b in range(self.first[c], self.first[c + 1])]

    def floor(self, query: np.ndarray, label: int, own_id: int, k: int) -> int:
        """A score that the query's ``k``-th best vector of the same label reaches at least."""
        scores = (self.rows @ query)[(self.labels == label) & (self.ids != own_id)]
        slack = 1e-9 * float(np.sqrt(query @ query)) * self.norm + 1
        return int(np.sort(scores)[-k] - slack) if len(scores) >= k else -ANY


def _search(blocks: DataFrame, anchors: DataFrame, size: int, same: bool, k: int, tasks: int) -> DataFrame:
    """The first ``k`` rows of every block for each mark of the anchors that visit it."""
    names = ["anchor", "mark_id", "mark_score", "found_id", "found_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tree = None, [], None
        for batch in batches:
            at = batch["block"].to_numpy()
            ends = [*(np.flatnonzero(np.diff(at)) + 1).tolist(), len(at)] if len(at) else []
            for begin, end in zip([0, *ends], ends):
                run = batch.slice(begin, end - begin)
                if at[begin] != block:
                    block, parts, tree = at[begin], [], None
                stored = run["marks"].null_count
                if stored:
                    parts.append((run["vec_id"].to_numpy()[:stored], run["label"].to_numpy()[:stored], matrix(run["vector"].slice(0, stored), size)))
                if stored == len(run) or not parts and tree is None:
                    continue
                if tree is None:
                    ids, labels, rows = (np.concatenate(x) for x in zip(*parts))
                    order = np.lexsort((*rows.T, labels, ids))
                    ids, labels, rows = ids[order], labels[order], rows[order]
                    new = np.append(True, (np.diff(ids) != 0) | (np.diff(labels) != 0) | (np.diff(rows, axis=0) != 0).any(axis=1))
                    tree, parts = CoverTree(ids[new], labels[new], rows[new]), []
                out = []
                asked = run.slice(stored)
                queries = matrix(asked["vector"], size)
                for query, anchor, label, own, marks in zip(queries, *(asked[c].to_pylist() for c in ("anchor", "label", "vec_id", "marks"))):
                    found = tree.search(query, label, own, same, [(m["low"], m["high"]) for m in marks], k)
                    out += [(anchor, m["id"], m["score"], i, score) for m, best in zip(marks, found) for score, i in best]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    stored = blocks.select("block", F.lit(0).cast("bigint").alias("anchor"), "vec_id", "label", "vector", F.lit(None).cast(f"array<{MARK}>").alias("marks"))
    asked = anchors.select(F.explode("blocks").alias("block"), "anchor", "vec_id", "label", "vector", "marks")
    rows = stored.unionByName(asked).repartition(tasks, "block").sortWithinPartitions("block", F.col("marks").isNotNull())
    return rows.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = SCALE
) -> DataFrame:
    """Hard negatives of the rows that fulfil ``anchor``.

    ``rows`` has vec_id, label and embedding (an array of numbers).  A score is
    the inner product of two vectors after :func:`whole_vectors`, so it is
    exact; higher ones come first, ties by smaller vec_id.  An anchor's
    positives are its first ``positives`` other rows of the same label.  For
    each, the negatives are the first ``negatives`` rows of other labels whose
    score is between ``low`` and ``high`` percent of the positive's.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; anchors without positives or negatives give no rows.

    A shorter vector counts as followed by zeros.  Rows that repeat id, label
    and vector count once; rows that share only an id are never each other's
    positive.  Other columns are not read.  At most SAMPLE_ROWS
    rows are sampled, to place the cells and for a first bound; every result
    is exact, and all rows are searched or ruled out by a bound.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, scale)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(x.cast("double"), 2))
    n, size, norm = vectors.select(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not n:
        return spark.createDataFrame([], columns)
    sample = vectors.orderBy(F.xxhash64("vec_id", "label"), "vec_id", "label", "vector").limit(SAMPLE_ROWS).collect()
    cells = Cells(sample, size, norm * (1 + 1e-12), min(CELLS, max(1, n // CELL_ROWS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = cells.nearest(matrix(batch["vector"], size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], names=[*batch.schema.names, "cell", "far"])

    placed = vectors.mapInArrow(place, "vec_id bigint, label bigint, vector array<bigint>, cell bigint, far double")
    parts = np.zeros(len(cells.centres), dtype=np.int64)
    for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("radius")).collect():  # a row per cell
        parts[r["cell"]], cells.radii[r["cell"]] = -(-r["rows"] * size // BLOCK_VALUES), r["radius"] * (1 + 1e-9)
    parts = np.maximum(parts, 1)
    cells.first = np.append(0, np.cumsum(parts))
    of_cell = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), (F.col("cell") + 1).cast("int"))
    block = of_cell(cells.first[:-1]) + F.pmod(F.xxhash64("vec_id", "label"), of_cell(parts))
    blocks = placed.select(block.cast("bigint").alias("block"), "vec_id", "label", "vector")
    tasks = max(shuffle_partitions(spark), int(cells.first[-1]))

    def sent(anchors: DataFrame, marks: Callable) -> DataFrame:
        """The anchors with their marks and the blocks that these can lie in."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, where = [], []
                for query, row in zip(matrix(batch["vector"], size), batch.drop_columns(["vector"]).to_pylist()):
                    own.append(marks(query, row))
                    where.append(cells.blocks(query, [(m["low"], m["high"]) for m in own[-1]]))
                kept = [batch[c] for c in ("anchor", "vec_id", "label", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(own, pa.list_(_MARK)), pa.array(where, pa.list_(pa.int64()))],
                    names=["anchor", "vec_id", "label", "vector", "marks", "blocks"],
                )

        return anchors.mapInArrow(run, f"anchor bigint, vec_id bigint, label bigint, vector array<bigint>, marks array<{MARK}>, blocks array<bigint>")

    def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = whole_vectors(rows.where(anchor), scale).dropDuplicates().withColumn("anchor", F.xxhash64("vec_id", "label", "vector"))
    near = sent(asked, lambda query, row: [{"id": 0, "score": 0, "low": cells.floor(query, row["label"], row["vec_id"], positives), "high": ANY}])
    first = best(_search(blocks, near, size, True, positives, tasks), ["anchor"], positives)
    own = first.groupBy("anchor").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("own"))

    def window(query: np.ndarray, row: dict) -> list[dict]:
        return [m | {"low": -(-low * m["score"] // 100), "high": high * m["score"] // 100} for m in row["own"]]

    found = best(_search(blocks, sent(asked.join(own, "anchor"), window), size, False, negatives, tasks), ["anchor", "mark_id", "mark_score"], negatives)
    ids = asked.select("anchor", F.col("vec_id").alias("anchor_id"))
    return found.join(ids, "anchor").select(
        "anchor_id", F.col("mark_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("mark_score").alias("positive_score"), F.col("found_score").alias("negative_score"),
    )
