"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, is written as
Parquet to the shared work folder and read again, so a lost executor costs at
most one stage's running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, packing, passages, quality, similarity, tokens
from starloom.sources.storage import run_folder, write_table
from starloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.kept_documents(docs, quality.trusted_documents(spark, folder))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, by a model learned from the others' lang."""
    model = language.train(*language.sample_labelled(docs, F.lit(True)))
    named = docs.select(*[F.col(c).alias(f"own_{c}") for c in docs.columns], "doc_id", "text")
    found = language.identify(named, model, keep=tuple(f"own_{c}" for c in docs.columns))
    return found.where("accepted").select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Near duplicates share at least 80 % of their runs of five words.  An id
    with several texts names several documents, and documents without an id
    come last.  Of rows that repeat an id and its text, one stays."""
    name = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.xxhash64("text").alias("digest"))
    groups = similarity.near_groups(docs.select(name.alias("doc_id"), "text"), size=5, percent=80)
    first = groups.select(F.col("component_id").alias("name")).distinct()
    named = docs.select(name.alias("name"), F.struct(*docs.columns).alias("row"))
    return named.join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def drop_recurring_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take recurring passages out of the texts; texts without any stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = passages.without_passages(docs.select("doc_id", "text", *[F.col(c).alias(f"own_{c}") for c in others]))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    now = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select(*[now.get(c, F.col(f"own_{c}")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokens.tokenizer_text()))


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate groups", keep_one_of_each_group),
    ("recurring passages", drop_recurring_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{out}/{number}")
    return docs
