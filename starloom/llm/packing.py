"""Packing documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import tokenizer_text
from starloom.llm.vocabulary import library_encoder
from starloom.sources.storage import ensure_checkpoint_dir
from starloom.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
GROUP_PIECES = 4096


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN, with_ids: bool = False
) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``size``.

    A document is its token ids followed by the id ``end``, so an empty or
    NULL text is one token.  Documents that fit stay whole; of longer ones
    every piece but the first is full.  Returns doc_id, piece (from 0), start,
    length, ids_crc32 and, if asked for, ids (binary, little-endian unsigned
    32-bit integers); one row per piece, for repeated and NULL ids too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch.column(1)):
                rows = []
                for text, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[lo:hi], np.uint32(end)).astype("<u4")
                    cut = len(own) % size or size
                    for piece, stop in enumerate(range(cut, len(own) + 1, size)):
                        start = max(0, stop - size)
                        raw = own[start:stop].tobytes()
                        rows.append((first + text, piece, start, stop - start, zlib.crc32(raw), raw if with_ids else None))
                which, piece, start, length, crc, raw = zip(*rows)
                columns = [
                    batch.column(0).take(pa.array(which)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(raw, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids binary" if with_ids else ""))


def best_fit(
    items: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Assign item vectors to as few bins as best fit finds.

    ``items`` has a row of demands per item, largest first; ``capacity`` is
    what a bin has of each.  An item goes to a bin that has room in every
    dimension: the one left with the smallest weighted norm (``norm``), or
    whose room has the largest weighted dot product with the item (``dot``).
    Returns each item's bin and the first demand used there before it.
    """
    items = items / capacity
    room = np.empty((len(items), items.shape[1]))
    where, offset, bins = np.empty(len(items), dtype=np.int64), np.zeros(len(items)), 0
    for i, item in enumerate(items):
        left = room[:bins] - item
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            if rule == "norm":
                best = fits[np.argmin((left[fits] ** 2) @ weights)]
            else:
                best = fits[np.argmax((room[fits] * item) @ weights)]
        else:
            best, bins = bins, bins + 1
            room[best] = 1
        where[i], offset[i] = best, 1 - room[best, 0]
        room[best] -= item
    return where, np.rint(offset * capacity[0]).astype(np.int64)


def pack(
    pieces: DataFrame,
    size: int = SEQUENCE_TOKENS,
    max_pieces: int = SEQUENCE_TOKENS,
    max_attention: int = SEQUENCE_TOKENS**2,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    rule: str = "norm",
) -> DataFrame:
    """Place pieces in sequences of at most ``size`` tokens.

    A sequence also holds at most ``max_pieces`` pieces, and the squares of
    their lengths (the cost of attention within pieces) sum to at most
    ``max_attention``.  Pieces are dealt by a hash of their row's number to
    groups of about GROUP_PIECES that are packed apart, so a group fits in a
    task whatever the input, repeated rows included, and a group wastes about
    one sequence.  Pieces of one length are placed in the order of doc_id,
    piece and ids_crc32.  Adds sequence_id
    (unique, not dense) and offset, the piece's place there; pieces without
    gaps start at 0.  A piece that exceeds a limit by itself is an error.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    stored = pieces.withColumn("group_id", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, -(-stored.count() // GROUP_PIECES))
    capacity = np.array([size, max_pieces, max_attention], dtype=float)
    scale = np.array(weights)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        length = table["length"].to_numpy()
        if len(length) and max(length[0], length[0] ** 2 * size / max_attention) > size:
            raise ValueError(f"a piece of {length[0]} tokens exceeds a sequence's limits")
        full = int(np.searchsorted(-length, -size, side="right"))
        part = length[full:].astype(float)
        where, offset = best_fit(np.stack([part, np.ones_like(part), part**2], axis=1), capacity, scale, rule)
        number = table["group_id"][0].as_py() << 32
        return table.drop_columns("group_id").append_column(
            "sequence_id", pa.array(number + np.concatenate([np.arange(full), full + where]))
        ).append_column("offset", pa.array(np.concatenate([np.zeros(full, dtype=np.int64), offset])))

    key = F.pmod(F.xxhash64("group_id"), F.lit(groups))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        stored.withColumn("group_id", key)
        .groupBy("group_id")
        .applyInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return pack(token_pieces(read_table(spark, folder, "documents"), tokenizer_text()))
