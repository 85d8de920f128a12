"""Packing documents into full training sequences by first-fit decreasing.

Documents are dealt to random groups of about GROUP_BYTES of text that are
packed apart, so a group fits in a task whatever the input.  In a group the documents' ends (what is left
after cutting off full sequences) go, longest first, to the first sequence
with room.  A tournament tree over the sequences' rooms finds that one in
logarithmic time.  The least filled sequences then fill the gaps of the
others, so that only their documents are cut.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import tokenizer_text
from starloom.llm.word_tokens import word_encoder
from starloom.sources.tables import read_table

FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 2
GROUP_BYTES = 16 << 20


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item: the first one with room for it.

    The leaves of the tournament tree are the bins' rooms and every other
    node is the larger of its two children, so the way down from the root
    to the first bin with enough room is clear at each node.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    found = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        found.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return found


def fill_up(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Close the bins' gaps with parts of the least filled bins' items.

    A part is (item, begin, length).  Afterwards every bin is full but for
    what the total leaves over; that becomes bins whose fill is a power of two.
    """
    used = {id(b): sum(part[2] for part in b) for b in bins}
    bins = sorted(bins, key=lambda b: -used[id(b)])
    rooms = [capacity - used[id(b)] for b in bins]
    first = 0
    while first < len(bins) - 1:
        if not rooms[first]:
            first += 1
            continue
        item, begin, length = bins[-1].pop()
        moved = min(length, rooms[first])
        bins[first].append((item, begin, moved))
        rooms[first] -= moved
        if moved < length:
            bins[-1].append((item, begin + moved, length - moved))
        if not bins[-1]:
            bins.pop()
            rooms.pop()
    rest = bins.pop() if bins else []
    total = sum(part[2] for part in rest)
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            need, own = 1 << bit, []
            while need:
                item, begin, length = rest.pop(0)
                own.append((item, begin, min(length, need)))
                if length > need:
                    rest.insert(0, (item, begin + need, length - need))
                need -= own[-1][2]
            bins.append(own)
    return bins


def fill_sequences(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN, with_ids: bool = False
) -> DataFrame:
    """Place all documents' tokens in sequences of ``size`` tokens without padding.

    ``tokenizer`` is the content of a tokenizer file that encodes word by
    word.  A document is its token ids followed by the id ``end``, so an
    empty or NULL text is one token.  Returns a row per piece: doc_id, start
    (the document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id (unique, not dense), offset (the piece's place there) and, if
    asked for, ids (binary, little-endian unsigned 32-bit integers).

    Each group leaves at most one sequence's worth of tokens over; they form
    shorter sequences whose lengths are powers of two.  Equal lengths keep
    the order of doc_id and tokens.  Repeated rows and rows without an id are
    documents of their own, an empty table gives no rows, other columns are
    not read.  Groups follow the rows' numbers, so ``docs`` should be read from
    storage, where a task that runs again finds its rows in the same order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a file of fixed size
    kind = docs.schema["doc_id"].dataType.simpleString()
    volume = docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64))).first()[0]
    groups = max(1, -(-(volume or 0) // GROUP_BYTES))
    names = ["group_id", "doc_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch.column(2)):
                rows = []
                for text, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                    own = np.append(ids[lo:hi], np.uint32(end)).astype("<u4")
                    rows += [(text, at, min(size, len(own) - at), len(own), own[at : at + size].tobytes()) for at in range(0, len(own), size)]
                which, start, length, total, raw = zip(*rows)
                keys = [batch.column(i).take(pa.array(which)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(x, pa.int64()) for x in (start, length, total)), pa.array(raw, pa.binary())], names=names
                )

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("ids", "ascending"), ("start", "ascending")])
        length, start, raw = table["length"].to_pylist(), table["start"].to_pylist(), table["ids"]
        bins: dict[int, list] = {}
        for item, where in enumerate(first_fit(length, size)):
            bins.setdefault(where, []).append((item, 0, length[item]))
        rows, number = [], table["group_id"][0].as_py() << 32
        for sequence, parts in enumerate(fill_up(list(bins.values()), size), number):
            offset = 0
            for item, begin, tokens in parts:
                own = raw[item].as_py()[4 * begin : 4 * (begin + tokens)]
                rows.append((item, start[item] + begin, tokens, zlib.crc32(own), sequence, offset, own if with_ids else None))
                offset += tokens
        which, *columns, ids = zip(*rows)
        which = pa.array(which)
        start, length, crc, sequence, offset = (pa.array(c, pa.int64()) for c in columns)
        out = [table["doc_id"].take(which), start, length, crc, table["doc_tokens"].take(which), sequence, offset]
        return pa.table([*out, pa.array(ids, pa.binary())][: 7 + with_ids], names=result[: 7 + with_ids])

    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    key = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups))
    pieces = docs.select(key.alias("group_id"), "doc_id", "text").mapInArrow(
        cut, f"group_id bigint, doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return pieces.groupBy("group_id").applyInArrow(place, schema + (", ids binary" if with_ids else ""))


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    tokenizer = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    return fill_sequences(read_table(spark, folder, "documents"), tokenizer)
