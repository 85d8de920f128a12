"""Near-duplicate groups: a size-aware join of documents by word n-gram Jaccard similarity.

Two sets link when their shared n-grams are at least PERCENT of their union.
Such sets share one of their first few n-grams in any fixed order (and two of
their first few plus one), so only sets with a common key are compared:

* a small set enumerates all pairs of its first n-grams as keys, which are
  selective even where its n-grams are frequent;
* a large set would have too many pairs, so it stands in the inverted lists
  of its first n-grams.

The boundary is where the pairs would cost more than scanning the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.words import Words, mix, range_hashes, words
from starloom.sources.storage import ensure_checkpoint_dir, run_folder, write_table
from starloom.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
MAPS = 16  # 64-bit words of a set's parity map
FREQUENT = 50_000
LOCALLY_FREQUENT = 8
CODE_BYTES = 5
KEY_BITS = 40  # short keys take less room in shuffles; where two happen to be equal, more sets are compared
SMALL_LIST = 500_000  # set ids that every task may hold
HUB_ROUNDS = 4  # at most; all pairs that are still apart are compared afterwards
LEAST_GAIN = 0.8  # another round follows one that left at most this part of the long lists
SHORT_LIST = 16  # sets of a key that are compared with each other right away
HUBS = 3  # sets that one is compared with first; the others follow unless they are joined by then


def shingle_sets(part: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed n-grams of each text; of a shorter text, its whole sequence."""
    at, hashes = part.windows(size)
    bounds = np.searchsorted(part.text_of[at], np.arange(part.texts + 1))
    for t in range(part.texts):
        a, b = part.bounds[t], part.bounds[t + 1]
        if 0 < b - a < size:
            yield range_hashes(part.hashes[a:b], np.array([0]), np.array([b - a]))
        else:
            yield np.unique(hashes[bounds[t] : bounds[t + 1]])


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """The most frequent n-grams, FREQUENT at most, and how long the list of an average n-gram is.

    They are put last in the order of n-grams, which keeps lists short; the
    result doesn't depend on which they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0), lower=True):
                own = [s for s in shingle_sets(part, size) if len(s)]
                if own:
                    found, counts = np.unique(np.concatenate(own), return_counts=True)
                    often = counts >= LOCALLY_FREQUENT
                    rest = counts[~often].astype(np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.append(found[often].view(np.int64), 0)),
                            pa.array(np.append(counts[often], (rest**2).sum()).astype(np.float64)),
                            pa.array(np.append(np.zeros(often.sum()), rest.sum())),
                        ],
                        names=["shingle", "n", "total"],
                    )

    counts = docs.select("text").mapInArrow(run, "shingle bigint, n double, total double").groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    top = counts.orderBy((F.col("shingle") == 0).desc(), F.col("n").desc(), "shingle").limit(FREQUENT).toArrow()
    if not len(top):
        return np.empty(0, dtype=np.uint64), 1.0
    shingles = top["shingle"].to_numpy()
    return np.sort(shingles[1:].view(np.uint64)), float(top["n"][0].as_py() / max(1.0, top["total"][0].as_py()))


def set_keys(own: np.ndarray, last: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """Join keys of one set: pairs of its first n-grams if it is small, single ones if it is large.

    A large set that a small one may link to has both.
    """
    n = len(own)
    needed = -(-percent * n // 100)
    if n * 100 < percent * (n + 1):  # no other set is close enough
        return own[:0]
    order = own[np.argsort(np.searchsorted(last, own, side="right") > np.searchsorted(last, own), kind="stable")]
    keys = []
    if n * percent <= boundary * 100:
        first = mix(order[: n - needed + 2])
        i, j = np.triu_indices(len(first), 1)
        keys.append(mix(first[i] + first[j]))
    if n > boundary:
        keys.append(order[: n - needed + 1])
    return np.concatenate(keys)


def parity(own: np.ndarray, bits: int) -> np.ndarray:
    """Bits that an odd number of the n-grams fall on, packed into bytes."""
    return np.packbits((np.bincount((mix(own) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def set_name(own: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(range_hashes(own, np.array([0]), np.array([len(own)])).view(np.int64)[0])


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set_id (a hash of the whole set), n, parity (how often n-grams fall on each bit, modulo 2) and wide (the same with about a bit for each n-gram)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), lower=True):
                ids, sizes, maps, wide = [], [], [], []
                for own in shingle_sets(part, size):
                    ids.append(set_name(own) if len(own) else None)
                    sizes.append(len(own))
                    maps.append(parity(own, MAPS * 64).view(np.int64))
                    wide.append(parity(own, max(8, 1 << (len(own) - 1).bit_length())).tobytes() if len(own) else b"")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.texts),
                        pa.array(ids, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(np.arange(part.texts + 1, dtype=np.int32) * MAPS, np.concatenate(maps)),
                        pa.array(wide, pa.binary()),
                    ],
                    names=["doc_id", "set_id", "n", "parity", "wide"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, set_id bigint, n bigint, parity array<bigint>, wide binary")


def key_rows(docs: DataFrame, last: np.ndarray, size: int, percent: int, boundary: int) -> DataFrame:
    """key, set_id and n of every join key; a set that several texts have comes once from each task that reads some."""
    shared = docs.sparkSession.sparkContext.broadcast(last)  # FREQUENT hashes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in words(batch.column(0), lower=True):
                ids, sizes, keys = [], [], [np.empty(0, dtype=np.uint64)]
                for own in shingle_sets(part, size):
                    if len(own) and (name := set_name(own)) not in seen:
                        seen.add(name)
                        ids.append(name)
                        sizes.append(len(own))
                        keys.append(set_keys(own, shared.value, percent, boundary))
                each = [len(k) for k in keys[1:]]
                columns = (np.concatenate(keys) >> np.uint64(64 - KEY_BITS)).view(np.int64), np.repeat(np.array(ids, np.int64), each), np.repeat(np.array(sizes, np.int32), each)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "set_id", "n"])

    return docs.select("text").mapInArrow(run, "key bigint, set_id bigint, n int")


def shared_keys(rows: DataFrame, percent: int) -> DataFrame:
    """key, set_id and sets (how many sets the key has) for the keys of several sets.

    Sets whose sizes are further apart than PERCENT can't be close.  So the sets of
    a key are put in order of size and cut where the next one is too large for the
    one before it; each stretch is a key of its own, and sets that stand alone drop out.
    """
    along = Window.partitionBy("key").orderBy("n", "set_id")
    once = rows.withColumn("before", F.lag("set_id").over(along)).where("before IS NULL OR before <> set_id")
    placed = once.select(
        "key", "set_id", "n", F.lag("n").over(along).alias("smaller"), F.lead("n").over(along).alias("larger")
    ).selectExpr(
        "key", "set_id", "n", f"smaller IS NULL OR smaller * 100 < n * {percent} AS first", f"larger IS NULL OR n * 100 < larger * {percent} AS last"
    )
    runs = placed.where("NOT (first AND last)").withColumn("run", F.sum(F.col("first").cast("long")).over(along))
    return runs.select((F.col("key") + F.shiftleft("run", KEY_BITS)).alias("key"), "set_id", F.count("*").over(Window.partitionBy("key", "run")).alias("sets"))


def set_bodies(docs: DataFrame, size: int) -> DataFrame:
    """set_id and body: the set's n-grams, CODE_BYTES each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0), lower=True):
                own = [s for s in shingle_sets(part, size) if len(s)]
                ids = [set_name(s) for s in own]
                bodies = [s.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes() for s in own]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(bodies, pa.binary())], names=["set_id", "body"])

    return docs.select("text").mapInArrow(run, "set_id bigint, body binary")


def rule_out(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose wide maps differ in more bits than close sets have n-grams apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, m, x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))  # the longer map folds onto the shorter one
                kept.append(int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= (n + m) * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one = maps.select(F.col("set_id").alias("a"), "n", F.col("wide").alias("x"))
    two = maps.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("wide").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a bigint, b bigint")


def verify(pairs: DataFrame, maps: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are close enough, by their whole bodies."""
    pairs = rule_out(pairs, maps, percent).checkpoint()
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    if pairs.count() <= SMALL_LIST // 2:
        used = F.broadcast(used)
    bodies = bodies.join(used, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes(body: pa.Scalar) -> np.ndarray:
            out = np.zeros((len(body.as_py()) // CODE_BYTES, 8), dtype=np.uint8)
            out[:, :CODE_BYTES] = np.frombuffer(body.as_py(), dtype=np.uint8).reshape(-1, CODE_BYTES)
            return out.view(np.uint64).ravel()

        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = codes(x), codes(y)
                both = len(np.intersect1d(x, y))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one = bodies.select(F.col("set_id").alias("a"), F.col("body").alias("x"))
    two = bodies.select(F.col("set_id").alias("b"), F.col("body").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def near_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every document.

    Documents with equal sets are one set from the start.  Sets with a common
    key are first compared with one set of that key only, the one whose keys
    most others have, and of those sets with the HUBS that share most keys.  Most
    of a large group is joined through these few comparisons; where much is left
    apart, other sets take that place in up to HUB_ROUNDS rounds, as long as that helps.  Then all pairs with
    a common key that are still apart are compared.  Before whole sets are
    read, the number of bits in which two parity maps differ, which never
    exceeds the number of n-grams in which the sets differ, rules pairs out:
    first by small maps of one size, then by maps as wide as the sets are large.

    A NULL or empty text has an empty set and is its own component, as has
    every row with a NULL doc_id; repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "near-groups")  # both sides of a join can share the shuffle of a stored table, but not of a checkpoint
    last, length = frequent_shingles(docs, size)
    boundary = int(2 * max(1.0, length) * 100 / (100 - percent))  # pairs(p + 1) <= p * length up to about p = 2 * length
    described = write_table(describe_sets(docs, size), f"{folder}/sets")
    known = described.where("set_id IS NOT NULL")
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    lists = write_table(shared_keys(key_rows(docs, last, size, percent, boundary), percent), f"{folder}/lists")
    maps, wide = (known.select("set_id", "n", c).dropDuplicates(["set_id"]) for c in ("parity", "wide"))
    bodies = set_bodies(docs, size)
    along = Window.partitionBy("key")
    differ = " + ".join(f"bit_count(p[{i}] ^ q[{i}])" for i in range(MAPS))
    # |A and B| >= percent / (100 + percent) * (|A| + |B|) bounds the n-grams that are in one set only
    close = F.expr(f"({differ}) * {100 + percent} <= (n + m) * {100 - percent} AND least(n, m) * 100 >= greatest(n, m) * {percent}")
    p = maps.select(F.col("set_id").alias("a"), "n", F.col("parity").alias("p"))
    q = maps.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("parity").alias("q"))

    def merge(groups: DataFrame, pairs: DataFrame) -> tuple[DataFrame, bool]:
        """The groups (set_id, part) after linking the close ones of ``pairs``, and whether any were.  Groups stand for their sets."""
        found = verify(pairs, wide, bodies, percent)
        of = lambda c: groups.select(F.col("set_id").alias(c), F.col("part").alias(f"part_{c}"))
        between = found.join(of("a"), "a").join(of("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
        merged = connected_components(between).select(F.col("node").alias("part"), F.col("component").alias("merged"))
        groups = groups.join(merged, "part", "left").select("set_id", F.coalesce("merged", "part").alias("part")).checkpoint()
        return groups, not merged.isEmpty()

    def still_apart(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
        """The rows of keys whose sets are in several groups, with the number of each key's sets."""
        spread = rows.select("key", "set_id").join(groups, "set_id").select(
            "*", F.count("*").over(along).alias("sets"), F.min("part").over(along).alias("low"), F.max("part").over(along).alias("high")
        )
        return write_table(spread.where("low <> high").drop("low", "high"), f"{folder}/{name}")

    groups, apart = lists.select("set_id", F.col("set_id").alias("part")).distinct().checkpoint(), lists.withColumn("part", F.col("set_id"))
    left = lists.where(f"sets > {SHORT_LIST}").count()
    for number in range(HUB_ROUNDS):
        # first the set whose keys most others have, which is the likeliest to link to all of them, then others
        rank = F.sum("sets").over(Window.partitionBy("set_id")) if number == 0 else F.xxhash64("set_id", F.lit(number))
        hub = F.max(F.struct("rank", "set_id", "part")).over(along)
        common = apart.withColumn("rank", rank).select("set_id", "part", hub.alias("hub")).where("part <> hub.part")
        common = common.groupBy(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).agg(F.count("*").alias("keys"))
        hubs = common.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("keys", "b")), asc=False).alias("hubs"))  # a set's keys
        hubs = hubs.select("a", F.explode(F.slice("hubs.b", 1, HUBS)).alias("b"))
        groups, changed = merge(groups, hubs.join(p, "a").join(q, "b").where(close).select("a", "b"))
        apart, before = still_apart(apart, groups, f"apart-{number}"), left
        left = apart.where(f"sets > {SHORT_LIST}").count()
        if not changed or not left or left > LEAST_GAIN * before:  # mostly different texts with a passage in common
            break
    apart = apart.join(maps, "set_id").select("key", "set_id", "part", "n", "parity").repartition("key")  # one shuffle for both sides
    one = apart.select("key", F.col("set_id").alias("a"), F.col("part").alias("c"), "n", F.col("parity").alias("p"))
    two = apart.select(F.col("key").alias("same"), F.col("set_id").alias("b"), F.col("part").alias("d"), F.col("n").alias("m"), F.col("parity").alias("q"))
    across = one.join(two, (F.col("key") == F.col("same")) & (F.col("a") < F.col("b")) & (F.col("c") != F.col("d")) & close)
    groups, _ = merge(groups, across.select("a", "b").distinct())
    groups = groups.withColumnRenamed("part", "component")

    named = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(least, "component").select("set_id", "component_id")
    return described.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_groups(read_table(spark, folder, "documents"))
