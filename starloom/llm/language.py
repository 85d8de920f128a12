"""Language identification: averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import _LOWER, chunks
from starloom.sources.tables import read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
GRAMS = (3, 4)
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_CHARS = 20_000
UNKNOWN = "und"


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed byte n-grams of a chunk of texts, A-Z folded: for every n-gram
    size, the bucket of each n-gram and each text's bounds in them."""
    data = _LOWER[data].astype(np.uint32)
    for size in GRAMS:
        n = max(0, len(data) - size + 1)
        code = np.zeros(n, dtype=np.uint32)
        for i in range(size):
            code = (code << np.uint32(8)) | data[i : i + n]
        code = ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)
        inside = np.ones(n, dtype=bool)
        for i in range(1, size):
            cut = offsets[1:-1] - i
            inside[cut[(cut >= 0) & (cut < n)]] = False
        kept = np.append(0, np.cumsum(inside))
        yield code[inside], kept[np.minimum(offsets, n)]


@dataclass
class LanguageModel:
    """Languages, the scores that every bucket gives them, biases, temperature and rejection bound."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Logits of a text column, chunk by chunk, with the chunk's first position."""
        for first, data, offsets in chunks(texts):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            count = np.zeros(len(offsets) - 1)
            for code, bounds in subwords(data, offsets):
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    for k in range(len(self.languages)):
                        total[some, k] += np.add.reduceat(self.scores[k][code], bounds[some], dtype=np.float64)
                count += np.diff(bounds)
            yield first, total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def subword_bags(texts: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct buckets of each text's n-grams and their shares.

    All are slices of two arrays with room for every n-gram, of which only the
    part in use takes memory.  Thousands of small arrays would leave gaps in
    the process's memory, which it then keeps.
    """
    room = len(GRAMS) * texts.nbytes
    codes, shares = np.empty(room, dtype=np.uint16), np.empty(room, dtype=np.float32)  # BUCKETS fit in 16 bits
    bags, end = [], 0
    for lo in range(0, len(texts), 100):
        for _, data, offsets in chunks(texts.slice(lo, 100)):
            parts = list(subwords(data, offsets))
            for t in range(len(offsets) - 1):
                found, counts = np.unique(np.concatenate([c[b[t] : b[t + 1]] for c, b in parts]), return_counts=True)
                own = slice(end, end := end + len(found))
                codes[own], shares[own] = found, counts / max(1, counts.sum())
                bags.append((codes[own], shares[own]))
    return bags


def train(texts: pa.ChunkedArray | list[str], labels: list[str], epochs: int = 12, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate.

    Every fifth text is kept back: on these the temperature is chosen by
    likelihood, and the rejection bound is the smallest confidence in a right
    answer, at most one half.  No texts give a model without languages.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    y = np.array([languages.index(x) for x in labels])
    bags = subword_bags(texts if isinstance(texts, pa.ChunkedArray) else pa.chunked_array([texts], pa.string()))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    held = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), dtype=bool)
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            codes, share = bags[i]
            mean = share @ table[codes]
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[i]] -= 1
            table[codes] -= (10 * step) * np.outer(share, out @ p)
            out -= step * np.outer(mean, p)
            bias -= step * 0.1 * p
    model = LanguageModel(languages, np.ascontiguousarray((table @ out).T), bias)
    kept = np.flatnonzero(held) if held.any() else learn
    z = np.stack([share @ model.scores[:, codes].T + bias for codes, share in (bags[i] for i in kept)])
    right = np.arange(len(kept)), y[kept]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(z)[right] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 5, 40), key=loss)
    p = model.probabilities(z)
    sure = p[right][p.argmax(axis=1) == y[kept]]
    model.least = float(min(0.5, sure.min(initial=0.5)))
    return model


def sample_labelled(docs: DataFrame, usable) -> tuple[pa.ChunkedArray | list[str], list[str]]:
    """Up to about SAMPLE_PER_LANGUAGE texts of every language, and their languages.

    Rows are picked by a hash of id and text; texts over SAMPLE_CHARS aren't
    used for learning, which bounds what the driver holds.
    """
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    picked = rows.where(place < share[F.col("lang")]).select("lang", "text").orderBy("lang", F.xxhash64("text"))
    table = picked.toArrow()
    return table["text"], table["lang"].to_pylist()


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of every whole text.

    Returns the columns ``keep``, lang_pred, score (calibrated probability) and accepted
    (false where the score is under the model's bound), one row per input
    row.  A NULL text, or one without any letter, is ``und`` with score 0 and
    not accepted, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages, a fixed size
    letter = regex.compile(r"\p{L}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(0)
            for first, logits in model.logits(texts):
                part = texts.slice(first, len(logits))
                known = [bool(model.languages and t and letter.search(t)) for t in part.to_pylist()]
                best, score = [UNKNOWN] * len(part), np.zeros(len(part))
                if model.languages:
                    p = model.probabilities(logits)
                    best = [model.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1), known)]
                    score = np.where(known, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(first, len(part)).columns[1:],
                        pa.array(best, pa.string()),
                        pa.array(score),
                        pa.array(np.array(known, dtype=bool) & (score >= model.least)),
                    ],
                    names=[*keep, "lang_pred", "score", "accepted"],
                )

    fields = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in keep)
    rows = docs.select(F.col("text").alias("text_to_identify"), *keep)
    return rows.mapInArrow(run, f"{fields}lang_pred string, score double, accepted boolean")


def fold_of(folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them (held_out) is
    never learned from, so accuracy can be measured there."""
    docs = read_table(spark, folder, "documents")
    model = train(*sample_labelled(docs, fold_of(4) != 2))
    found = identify(docs, model)
    return found.select("doc_id", F.coalesce(fold_of(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
