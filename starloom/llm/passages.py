"""Removal of passages that recur anywhere in a collection of documents.

A passage recurs where the same run of WINDOW words begins in two places.
Every window names its phrase with the smallest hash, so equal windows name
equal phrases.  That allows three steps, each of which moves only what is left:

1. *Repeated phrases.*  Phrases named once rule their windows out.  A bitmap
   of fixed size marks the others; where it is too small for a collection it
   rules out less, and the result stays the same.
2. *Confirmed windows.*  The windows left are counted by hash.  Those found
   twice or more, and the phrases that windows name, are dealt to shards.
3. *Automata.*  Each shard compiles its phrases into an Aho-Corasick automaton
   with one letter per word.  The documents' stretches around repeated phrases
   stream through the automaton of their shard, and confirmed windows around
   the phrases it finds are the occurrences.

A stretch visits only the shard of its own phrase, so the work grows with the
recurring text and not with documents times shards.  A shard whose phrases are
frequent is repeated in several tasks, as many as keep its stretches and its
phrases in balance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import Words, mix, words
from starloom.sources.storage import ensure_checkpoint_dir
from starloom.sources.tables import read_table

WINDOW = 35
PHRASE = 8
BITMAP_BITS = 1 << 28
BLOCK_BITS = 1 << 15
SHARD_PHRASES = 1 << 14
LETTERS = 0xD800  # code points below the surrogates


def named_phrases(part: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, hashes and named phrases of all windows."""
    at, hashes = part.windows(window)
    phrase = min(PHRASE, window)
    first, phrases = part.windows(phrase)
    least = np.full(len(part.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[first] = phrases
    span, width = window - phrase + 1, 1  # phrases in a window; phrases that ``least`` looks over so far
    while width < span:
        step = min(width, span - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    return at, hashes, least[at]


@dataclass
class Repeated:
    """The phrases named in more than one place: their bitmap, and how they are dealt to shards.

    A shard has the phrases of ``blocks`` neighbouring blocks of the bitmap, or
    one of ``parts`` parts of a block.  ``tasks`` says for each block how many
    tasks repeat its shard.
    """

    bitmap: np.ndarray
    blocks: int
    parts: int
    tasks: np.ndarray

    def likely(self, named: np.ndarray) -> np.ndarray:
        """Positions of the phrases that are marked."""
        bit = (named % np.uint64(BITMAP_BITS)).astype(np.int64)
        return np.flatnonzero((self.bitmap[bit >> 3] >> (bit & 7)) & 1)

    def shard(self, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard of each phrase, and the number of tasks that repeat it."""
        block = (named % np.uint64(BITMAP_BITS)).astype(np.int64) // BLOCK_BITS
        part = (mix(named) % np.uint64(self.parts)).astype(np.int64)
        return block // self.blocks * self.parts + part, self.tasks[block]

    def tasks_of(self, shard: int) -> int:
        """The number of tasks that repeat a shard."""
        return int(self.tasks[shard // self.parts * self.blocks])


def repeated_phrases(docs: DataFrame, window: int) -> Repeated:
    """The phrases that windows name in more than one place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0)):
                at, _, named = named_phrases(part, window)
                if len(at):  # neighbouring windows around one phrase stand for one place, or for two if it recurs there
                    runs = run_starts(part, at, named)
                    own = named[runs]
                    found, counts = np.unique(np.append(own, own[recurs_in_run(part, at, runs, own, window)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["phrase", "n"])

    counts = docs.select("text").mapInArrow(run, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
    bit = F.pmod("phrase", F.lit(BITMAP_BITS))
    blocks = (
        counts.where("n > 1")
        .groupBy(F.shiftright(bit, 15).alias("block"))
        .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(BLOCK_BITS - 1))).alias("bits"), F.count("*").alias("phrases"), F.sum("n").alias("places"))
    )
    found = blocks.toArrow()  # BITMAP_BITS at most; as rows they would take several times the room
    bitmap = np.zeros((BITMAP_BITS // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    phrases, places = np.zeros(len(bitmap)), np.zeros(len(bitmap))
    for part in found.to_batches():
        block, bits, *counts = part.columns
        block = block.to_numpy()
        for at, own in zip(block.tolist(), bits):
            bitmap[at] = np.frombuffer(own.as_buffer(), dtype=np.uint8)
        phrases[block], places[block] = (c.to_numpy() for c in counts)
    each = max(1.0, phrases.sum()) / len(bitmap)
    together, parts = max(1, min(len(bitmap), int(SHARD_PHRASES / each))), int(np.ceil(each / SHARD_PHRASES))
    begins = np.arange(0, len(bitmap), together)
    tasks = np.ceil(np.add.reduceat(places, begins) / np.maximum(1, np.add.reduceat(phrases, begins)))
    return Repeated(bitmap.ravel(), together, parts, np.maximum(1, np.repeat(tasks, together)[: len(bitmap)]).astype(np.int64))


def run_starts(part: Words, at: np.ndarray, named: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows that name the same phrase begin."""
    return np.flatnonzero(np.append(True, (named[1:] != named[:-1]) | (part.text_of[at[1:]] != part.text_of[at[:-1]])))


def recurs_in_run(part: Words, at: np.ndarray, runs: np.ndarray, named: np.ndarray, window: int) -> np.ndarray:
    """Whether each run's phrase stands at two places in it, as in text that repeats after a few words.

    Equal windows of one run hold the phrase at different places.  The first
    of all its places is in the run's first window and the last in its last.
    """
    phrase = min(PHRASE, window)
    first, hashes = part.windows(phrase)
    there = np.zeros(len(part.hashes), dtype=np.uint64)
    there[first] = hashes
    span = window - phrase + 1
    begin, end = at[runs], at[np.append(runs[1:], len(at)) - 1]
    low = begin + (there[begin[:, None] + np.arange(span)] == named[:, None]).argmax(axis=1)
    high = end + span - 1 - (there[end[:, None] + np.arange(span - 1, -1, -1)] == named[:, None]).argmax(axis=1)
    return low < high


def letters(hashes: np.ndarray) -> np.ndarray:
    """One letter per word."""
    return (hashes % np.uint64(LETTERS)).astype(np.uint16)


def phrase_letters(part: Words, first: np.ndarray, named: np.ndarray, window: int) -> np.ndarray:
    """The letters of the phrase that each window beginning at ``first`` names, one row per window."""
    phrase = min(PHRASE, window)
    at, hashes = part.windows(phrase)
    there = np.zeros(len(part.hashes), dtype=np.uint64)
    there[at] = hashes
    place = first + (there[first[:, None] + np.arange(window - phrase + 1)] == named[:, None]).argmax(axis=1)
    out = np.zeros((len(first), PHRASE), dtype=np.uint16)
    out[:, :phrase] = letters(part.hashes)[place[:, None] + np.arange(phrase)]
    return out


def confirmed_windows(docs: DataFrame, window: int, shared) -> DataFrame:
    """Windows found twice or more and, in rows of their own, the phrases that
    windows name (``p`` and ``q``, their letters), both with their shard.

    There are many more windows than phrases, so a window is moved and counted
    as no more than its hash and shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            for part in words(batch.column(0)):
                at, hashes, named = named_phrases(part, window)
                likely = repeated.likely(named)
                if not len(likely):
                    continue
                found, first, counts = np.unique(hashes[likely], return_index=True, return_counts=True)
                own, place = np.unique(named[likely], return_index=True)
                phrase = phrase_letters(part, at[likely[place]], own, window).view(np.int64)
                columns = [
                    pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(len(own), pa.int64())]),
                    *(pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(phrase[:, i])]) for i in (0, 1)),
                    pa.array(np.concatenate([repeated.shard(x)[0] for x in (named[likely[first]], own)])),
                    pa.array(np.append(counts, np.zeros(len(own), dtype=np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "p", "q", "shard", "n"])

    rows = docs.select("text").mapInArrow(run, "window bigint, p bigint, q bigint, shard bigint, n bigint")
    return rows.groupBy("window", "p", "q", "shard").agg(F.sum("n").alias("n")).where("n > 1 OR window IS NULL").drop("n")


STRETCH = "shard bigint, task bigint, key bigint, start int, letters binary, windows binary"


def shard_contents(confirmed: DataFrame, shared) -> DataFrame:
    """The phrases and windows of each shard, for every task that repeats it; ``key`` is NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_window = np.asarray(batch.column(0).is_valid())
            window, p, q, shard = (c.fill_null(0).to_numpy() for c in batch.columns)
            order = np.argsort(shard, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(own):
                    n = shared.value.tasks_of(int(shard[own[0]]))
                    named, own_windows = own[~is_window[own]], window[own[is_window[own]]].tobytes()
                    phrases = np.stack([p[named], q[named]], axis=1).tobytes()
                    for lo in range(0, n, 100):
                        some = np.arange(lo, min(n, lo + 100))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(some), shard[own[0]])), pa.array(some), pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.int32()),
                                pa.array([phrases] * len(some), pa.binary()), pa.array([own_windows] * len(some), pa.binary()),
                            ],
                            names=["shard", "task", "key", "start", "letters", "windows"],
                        )

    return confirmed.select("window", "p", "q", "shard").mapInArrow(run, STRETCH)


def stretches(docs: DataFrame, window: int, shared) -> DataFrame:
    """The stretches of text whose windows name a repeated phrase: their letters and windows, by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            once = np.zeros(len(keys), dtype=bool)  # repeated rows have the same occurrences
            once[np.unique(keys, return_index=True)[1]] = True
            for part in words(batch.column(1)):
                at, hashes, named = named_phrases(part, window)
                if not len(at):
                    continue
                runs = run_starts(part, at, named)
                size = np.diff(np.append(runs, len(at)))
                text = part.text_of[at[runs]]
                kept = repeated.likely(named[runs])
                kept = kept[once[part.first + text[kept]]]
                if not len(kept):
                    continue
                runs, size, text = runs[kept], size[kept], text[kept]
                shard, tasks = repeated.shard(named[runs])
                key, start = keys[part.first + text], at[runs] - part.bounds[text]
                task = (mix(key.view(np.uint64) + start.astype(np.uint64)) % tasks.astype(np.uint64)).astype(np.int64)
                codes, _ = slices(letters(part.hashes), at[runs], size + window - 1)
                own, _ = slices(hashes, runs, size)
                columns = [pa.array(shard), pa.array(task), pa.array(key), pa.array(start.astype(np.int32)), binaries(codes, size + window - 1), binaries(own, size)]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "task", "key", "start", "letters", "windows"])

    return docs.select("key", "text").mapInArrow(run, STRETCH)


def slices(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[begin:begin + size]`` one after another, and where each begins there."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))], before


def binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows have ``sizes`` of the values each."""
    ends = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


class Shard:
    """An automaton of phrases and the confirmed windows around them."""

    def __init__(self, phrases: list[bytes], windows: list[bytes], window: int):
        self.window, self.phrase = window, min(PHRASE, window)
        self.windows = np.unique(np.frombuffer(b"".join(windows), dtype=np.uint64))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for row in np.unique(np.frombuffer(b"".join(phrases), dtype="V16")).tolist():
            self.automaton.add_word(row[: 2 * self.phrase].decode("utf-16-le"))
        self.automaton.make_automaton()

    def occurrences(self, codes: bytes, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which of the windows, beginning at letters ``at``, are confirmed ones around a phrase."""
        if not len(self.windows):
            return np.zeros(len(at), dtype=bool)
        ends = np.fromiter((end for end, _ in self.automaton.iter(codes.decode("utf-16-le"))), dtype=np.int64)
        found = np.searchsorted(ends, at + self.phrase - 1) < np.searchsorted(ends, at + self.window)
        place = np.minimum(np.searchsorted(self.windows, hashes), len(self.windows) - 1)
        return found & (self.windows[place] == hashes)


def recurring_spans(docs: DataFrame, window: int) -> DataFrame:
    """key and span (first word * 2**32 + end) of recurring stretches; ``docs`` has key and text.

    A task reads each shard's contents first and then its stretches, so it
    holds one shard and one batch at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_phrases(docs, window))  # BITMAP_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, shard, phrases, windows = None, None, [], []
        for batch in batches:
            number, task = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            content = np.asarray(batch.column(2).is_null())
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(task) != 0) | (np.diff(content.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if lo == hi:
                    continue
                if now != (number[lo], task[lo]):
                    now, shard, phrases, windows = (number[lo], task[lo]), None, [], []
                part = batch.slice(lo, hi - lo)
                if content[lo]:
                    phrases += part.column(4).to_pylist()
                    windows += part.column(5).to_pylist()
                    continue
                if shard is None:
                    shard, phrases, windows = Shard(phrases, windows, window), [], []
                own = part.column(5).to_pylist()
                size = np.array([len(w) // 8 for w in own])
                before = np.cumsum(size) - size
                within = np.arange(int(size.sum())) - np.repeat(before, size)
                at = np.repeat(np.cumsum(size + window - 1) - (size + window - 1), size) + within
                hit = np.flatnonzero(shard.occurrences(b"".join(part.column(4).to_pylist()), at, np.frombuffer(b"".join(own), dtype=np.uint64)))
                if not len(hit):
                    continue
                row = np.repeat(np.arange(len(own)), size)[hit]
                new = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(row) != 0)))
                last = np.append(new[1:], len(hit)) - 1
                start = part.column(3).to_numpy().astype(np.int64)[row] + within[hit]
                span = (start[new] << 32) + start[last] + window
                yield pa.RecordBatch.from_arrays([pa.array(part.column(2).to_numpy(zero_copy_only=False)[row[new]].astype(np.int64)), pa.array(span)], names=["key", "span"])

    rows = shard_contents(confirmed_windows(docs, window, shared), shared).union(stretches(docs, window, shared))
    dealt = rows.repartition("shard", "task").sortWithinPartitions("shard", "task", F.col("key").isNotNull())
    return dealt.mapInArrow(run, "key bigint, span bigint")


def without_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds to ``docs`` n_words, n_removed and kept_text.

    Words are runs of characters other than ASCII white space.  Each word that
    a recurring window covers is removed, in all places where it recurs; the
    others are joined by one space.  Windows are judged on the texts as given.
    A NULL or empty text has no words; repeated rows recur in each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")  # keeps the caller's columns apart
    names = [*docs.columns, "n_words", "n_removed", "kept_text"]
    spans = recurring_spans(keyed, window).groupBy("key").agg(F.collect_set("span").alias("spans"))  # those of one text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(batch.schema.get_field_index("text")), batch.column(len(batch.schema) - 1)
            for lo in range(0, len(batch), 1000):
                total, removed, kept = [], [], []
                for text, own in zip(texts.slice(lo, 1000), found.slice(lo, 1000)):
                    own_words = (text.as_py() or "").encode().split()
                    total.append(len(own_words))
                    if own.is_valid:
                        covered = np.zeros(len(own_words) + 1, dtype=np.int64)
                        spans = own.values.to_numpy()
                        np.add.at(covered, spans >> 32, 1)
                        np.add.at(covered, spans & 0xFFFFFFFF, -1)
                        stay = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
                        own_words = [own_words[i] for i in stay.tolist()]
                    removed.append(total[-1] - len(own_words))
                    kept.append(b" ".join(own_words).decode())
                part = batch.slice(lo, 1000)
                columns = [*part.columns[:-1], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = keyed.join(spans, "key", "left").select(*[F.col("row")[c].alias(c) for c in docs.columns], "spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return rows.mapInArrow(run, f"{fields}, n_words bigint, n_removed bigint, kept_text string")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in recurring passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
