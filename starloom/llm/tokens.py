"""Encoding documents into token ids and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.vocabulary import vocabulary
from starloom.sources.tables import read_table

FILE = "byte_bpe_50k.json"


def tokenizer_text(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        return f.read()


def binary_column(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of the byte ranges between ``bounds``."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  Returns
    ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded``, one row per input row in any order; repeated rows stay, a
    NULL text counts as empty, a NULL key stays NULL, other columns are not
    read.  Each text is encoded where it is read: there is no shuffle, and a
    task holds a few megabytes of text at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            for first, ids, bounds in vocab.encode(batch.column(1)):
                data, ends = vocab.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(bounds) - 1),
                        binary_column(ids.astype("<u4").view(np.uint8), bounds * 4, pa.binary()),
                        binary_column(data, np.append(0, ends)[bounds], pa.string()),
                    ],
                    names=["key", "ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = rows.mapInArrow(run, f"key {kind}, ids binary, decoded string")
    return out.withColumnRenamed("key", key)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them,
    to compare tokenizer versions or to prove a lossless round trip."""
    coded = encode_texts(read_table(spark, folder, "documents"), tokenizer_text())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
