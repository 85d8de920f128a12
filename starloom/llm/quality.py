"""Quality rules: repetition counts and a likelihood ratio against trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GRAM = 1
BUCKETS = 1 << 16
TRUSTED = 20_000
LEAST_WORDS = 50
MOST_REPEATED = 50
LEAST_RATIO = -0.3


def with_words(docs: DataFrame) -> DataFrame:
    """Adds the column words; a NULL text has none.

    A word is put before and after the text, so that splitting leaves no
    empty words at its ends, and taken away again.
    """
    padded = F.split(F.concat(F.lit("x "), F.coalesce("text", F.lit("")), F.lit(" x")), GAP)
    return docs.withColumn("words", padded).withColumn("words", F.expr("slice(words, 2, size(words) - 2)"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds to ``docs`` the columns words, n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words of the whole text; a NULL text has none.

    Repeated words are those in runs of three words that the text holds more
    than once.  Each run becomes one number, its hash followed by its place;
    sorted, equal runs stand side by side.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    runs = (
        "transform(slice(words, 1, greatest(n_words - 2, 0)), "
        "(w, i) -> shiftleft(xxhash64(w, words[i + 1], words[i + 2]), place_bits) | i)"
    )
    again = (
        "filter(runs, (x, i) -> shiftright(x ^ coalesce(get(runs, i + 1), ~x), place_bits) = 0 "
        "OR shiftright(x ^ coalesce(get(runs, i - 1), ~x), place_bits) = 0)"
    )
    covered = "aggregate(transform(again, (p, i) -> coalesce(least(get(again, i + 1) - p, 3L), 3L)), 0L, (n, x) -> n + x)"
    return (
        with_words(docs)
        .withColumn("n_words", F.size("words"))
        .withColumn("place_bits", F.length(F.bin("n_words")))
        .withColumn("lines", lines)
        .withColumn("runs", F.sort_array(F.expr(runs)))
        .withColumn("again", F.sort_array(F.expr(f"transform({again}, x -> x & (shiftleft(1L, place_bits) - 1))")))
        .withColumn("n_words", F.col("n_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", F.expr(covered))
        .drop("lines", "runs", "again", "place_bits")
    )


def gram_buckets(size: int) -> str:
    """The hash bucket of every run of ``size`` words (fewer at the text's end)."""
    more = "".join(f", get(words, i + {k})" for k in range(1, size))
    return f"transform(words, (w, i) -> pmod(xxhash64(w{more}), {BUCKETS}))"


def gram_ratios(docs: DataFrame, trusted: DataFrame, size: int = GRAM) -> DataFrame:
    """One row with ``ratios``: for each of BUCKETS hash buckets of runs of
    ``size`` words, the logarithm of its share in trusted texts over its share
    in all of ``docs``.

    ``trusted`` lists doc_ids; up to about TRUSTED of them, picked by hash,
    stand for the target.  The corpus side counts every word of every document.
    """
    n = trusted.count()
    chosen = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, TRUSTED / max(1, n)))
    marked = docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", F.lit(1).alias("target"))), "doc_id", "left"  # TRUSTED ids
    )
    counts = (
        with_words(marked)
        .select("target", F.explode(F.expr(gram_buckets(size))).alias("id"))
        .groupBy("id")
        .agg(F.count("target").alias("target"), F.count(F.lit(1)).alias("corpus"))
    )
    every = docs.sparkSession.range(BUCKETS).join(counts, "id", "left").fillna(0)
    packed = every.agg(F.sort_array(F.collect_list(F.struct("id", "target", "corpus"))).alias("b"), F.sum("target").alias("t"), F.sum("corpus").alias("c"))
    ratio = f"transform(b, x -> IF(t = 0, 0D, ln((x.target + 0.5) / (t + {BUCKETS / 2})) - ln((x.corpus + 0.5) / (c + {BUCKETS / 2}))))"
    return packed.select(F.expr(ratio).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Adds to ``docs`` the measures of :func:`text_measures`, base_failed,
    ratio and kept.

    A text fails the base rules with fewer than LEAST_WORDS words, or when
    over MOST_REPEATED per cent of them are repeated.  ``ratio`` is the mean
    log ratio of its runs of words (0 without words); a text under
    ``least_ratio`` reads unlike trusted text and isn't kept.  Without trusted
    documents every ratio is 0.  Columns of ``docs`` with one of these names
    are replaced; repeated rows are judged alike.
    """
    model = gram_ratios(docs, trusted).scalar()
    measured = text_measures(docs).withColumn("model", model)
    total = f"aggregate({gram_buckets(GRAM)}, 0D, (s, b) -> s + model[b])"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("ratio", F.coalesce(F.expr(total) / F.nullif(F.col("n_words"), F.lit(0)), F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
        .drop("words", "model")
    )


def kept_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their columns unchanged.

    The verdict is made to depend on the row's number: else the optimizer
    would move the filter below the measures and work them out again for
    every word.
    """
    verdict = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    apart = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))  # from the columns that judge adds
    return judge(apart, trusted).withColumn("verdict", verdict).where("verdict").select("row.*")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of the documents labelled as good."""
    return read_table(spark, folder, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents"), trusted_documents(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
