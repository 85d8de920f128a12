"""Toxicity scores from a weighted lexicon matched in disguised spellings."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.language import fold_of
from starloom.llm.words import chunks, mix, words
from starloom.sources.tables import read_table

SAMPLE_PER_LABEL = 2500
SAMPLE_CHARS = 10_000
STEM = (3, 8)

# Letters of other scripts that look like Latin ones, and the Latin ones.
LOOKALIKES = ("аеіјорсухѕԁһԛԝοαενικρτυχı", "aeijopcyxsdhqwoaevikptuxi")
# Digits and signs written for letters, and the letters.
SUBSTITUTES = ("013457@$", "oieastas")
# Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash folder")


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its folded letter (a space for what isn't a
    letter or digit), whether it is a letter, and the letter it may stand for."""
    fold = np.full(0x110000, 32, dtype=np.uint32)
    letter = np.zeros(0x110000, dtype=bool)
    for code in range(0x110000):
        c = chr(code)
        if c.isalnum():
            low = c.lower()
            fold[code] = ord(low) if len(low) == 1 else code
            letter[code] = c.isalpha()
    for c, latin in zip(*LOOKALIKES):
        fold[[ord(c), ord(c.upper()) if len(c.upper()) == 1 else ord(c)]] = ord(latin)
    stands = np.zeros(0x110000, dtype=np.uint32)
    stands[[ord(c) for c in SUBSTITUTES[0]]] = [ord(c) for c in SUBSTITUTES[1]]
    return fold, letter, stands


def folded(texts: pa.Array) -> Iterator[tuple[int, str, np.ndarray]]:
    """Texts with look-alike letters and disguising digits replaced, lower-case,
    other characters as spaces: chunk by chunk the first text's position, the
    texts joined by spaces, and their offsets.  A digit or sign counts as a letter
    at a word's start or after a letter, if a letter follows; one other such sign
    may stand between."""
    fold, letter, stands = _tables()
    for first, data, offsets in chunks(texts):
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        out = fold[codes]
        signs = np.flatnonzero(stands[codes])
        if len(signs):
            padded = np.concatenate([[0, 0], codes, [0, 0]])
            side = lambda one, two: letter[one] | ((stands[one] > 0) & letter[two])
            before = side(padded[signs + 1], padded[signs]) | (fold[padded[signs + 1]] == 32)
            inside = before & side(padded[signs + 3], padded[signs + 4])
            out[signs[inside]] = stands[codes[signs[inside]]]
        out = np.insert(out, starts[1:], 32)  # keeps the last word of a text apart from the next text
        yield first, out.tobytes().decode("utf-32-le"), starts + np.arange(len(starts))


@dataclass
class Lexicon:
    """Stems with weights, exception phrases, and the evidence at which a text counts as toxic.

    A stem matches at the start of words; one that ends in a space matches
    whole words only.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bound: float = 1.0

    def machine(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            machine.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            machine.add_word(f"{phrase} ", (len(phrase), None))
        machine.make_automaton()
        return machine

    def evidence(self, texts: pa.Array, machine: ahocorasick.Automaton) -> np.ndarray:
        """For each text, the weight of its matched stems over the logarithm of its words."""
        total = np.zeros(len(texts))
        for first, line, starts in folded(texts):
            hits, harmless = [], []
            for end, (size, weight) in machine.iter(line) if self.weights else ():
                begin = end - size + 1 - (weight is None)
                if begin and line[begin - 1] != " ":
                    continue
                (hits if weight is not None else harmless).append((begin, end, weight))
            if harmless:
                hits = [h for h in hits if not any(a <= h[0] <= b for a, b, _ in harmless)]
            if hits:
                begin, end, weight = map(np.array, zip(*hits))
                text = np.searchsorted(starts, begin, side="right") - 1
                whole = end < starts[text + 1]  # not across the end of its text
                codes = np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32)
                ends = np.append(0, np.cumsum((codes != 32) & (np.append(codes[1:], 32) == 32)))[starts]
                np.add.at(total, first + text[whole], weight[whole] / (1 + np.log1p(np.diff(ends)[text[whole]])))
        return total

    def score(self, texts: pa.Array, machine: ahocorasick.Automaton) -> np.ndarray:
        found = self.evidence(texts, machine)
        return found / (found + self.bound)


def stems_of(text: str) -> set[str]:
    """The words of a folded text, each with a space after it, and their first letters."""
    own = set(text.split())
    return {w[:k] for w in own for k in range(STEM[0], min(len(w), STEM[1]) + 1)} | {f"{w} " for w in own}


def without_copies(texts: list[str], tries: int = 4) -> list[int]:
    """Positions of the texts that aren't near copies of an earlier one: none
    of their smallest five-word hashes, in ``tries`` orders, was seen before."""
    kept, seen = [], set()
    for part in words(pa.array(texts, pa.string())):
        at, hashes = part.windows(5)
        bounds = np.searchsorted(part.text_of[at], np.arange(part.texts + 1))
        for t in range(part.texts):
            own = hashes[bounds[t] : bounds[t + 1]]
            least = {(k, int(mix(own + np.uint64(k)).min())) for k in range(tries) if len(own)}
            if not least & seen:
                kept.append(part.first + t)
            seen |= least
    return kept


def learn(texts: list[str], toxic: list[int], least: int = 3) -> Lexicon:
    """A lexicon that separates labelled texts; near copies count once.

    Whole words and word stems that toxic texts hold much more often than
    clean ones are weighted by the logarithm of that ratio.  The best are
    taken first, and no stem is taken whose words an earlier one matches, so
    one stem stands for its many word forms.  The bound is set between the
    toxic and the clean texts, where the fewest are on the wrong side.
    """
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    column = pa.array(texts, pa.string())
    plain = [line[a:b] for _, line, at in folded(column) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    bad = sum(1 for y in toxic if y)
    clean = len(toxic) - bad
    in_bad, in_good = Counter(), Counter()
    for text, y in zip(plain, toxic):
        if y:
            in_bad.update(stems_of(text))
    likely = {s: n for s, n in in_bad.items() if n >= max(least, 0.01 * bad)}
    for text, y in zip(plain, toxic):
        if not y:
            in_good.update(likely.keys() & stems_of(text))
    weight = {s: math.log((n + 0.5) / (bad + 1)) - math.log((in_good[s] + 0.5) / (clean + 1)) for s, n in likely.items()}
    strong = [s for s, n in likely.items() if in_good[s] * 20 <= n and weight[s] > 3]
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for s in sorted(strong, key=lambda s: (-likely[s] * weight[s], -len(s), s)):
        if s not in covered and not any(s[:k] in chosen for k in range(STEM[0], len(s))):
            chosen[s] = weight[s]
            covered.update(s[:k] for k in range(STEM[0], len(s)))
    lexicon = Lexicon(chosen)
    marks = np.array([bool(y) for y in toxic])
    found = lexicon.evidence(column, lexicon.machine()) if chosen else np.zeros(len(texts))
    steps = np.unique(np.append(found, 0))
    cuts = np.append((steps[1:] + steps[:-1]) / 2, steps[-1] + 1)
    wrong = [((found >= c) != marks).sum() for c in cuts]
    lexicon.bound = float(cuts[int(np.argmin(wrong))])
    return lexicon


def sample_labels(docs: DataFrame, labels: DataFrame, usable) -> tuple[list[str], list[int]]:
    """Up to about SAMPLE_PER_LABEL texts of either label, picked by a hash of
    their id; texts over SAMPLE_CHARS aren't used for learning."""
    marks = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = lambda y: F.lit(min(1.0, SAMPLE_PER_LABEL / max(1, counts.get(y, 0))))
    marks = marks.where(place < F.when(F.col("toxic") == 1, share(1)).otherwise(share(0)))
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    table = F.broadcast(marks).join(texts, "doc_id").select("toxic", "text").toArrow()  # 2 x SAMPLE_PER_LABEL ids
    return table["text"].to_pylist(), table["toxic"].to_pylist()


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1, one half at the lexicon's bound) of every whole text.

    One row per input row; a NULL or empty text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # stems of a bounded sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value.machine()
        for batch in batches:
            scores = shared.value.score(batch.column(1), machine)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them (held_out) are
    never learned from, so accuracy can be measured there."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    lexicon = learn(*sample_labels(docs, labels, fold_of(5) != 0))
    held = F.coalesce(fold_of(5) == 0, F.lit(False)).alias("held_out")
    return score_texts(docs, lexicon).select("doc_id", held, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
