"""Preparing a text corpus for training: filter, de-duplicate, clean and pack.

Each stage is a function ``(spark, docs, base)`` that returns a DataFrame. All but the last
return the columns of the documents they get; ``run`` writes each stage's result as Parquet to
the cluster's shared folder and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm import dedup_exact, dedup_simhash, dedup_substrings, packing, quality
from keytrace.llm.shared import held_out, join_dealt, read_table, settle, shared_folder, tokenizer_file

SEQUENCE_TOKENS = 2048
# Ids of dropped documents that every task may get. The driver needs some tens of MB to send them out.
SENT_IDS = 100_000


def _wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text and a struct of all columns, so that none can clash with an operator's results."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, which are sent out if they are few enough and else joined by key."""
    dropped = settle(dropped.select("doc_id"))
    few = dropped.count() <= SENT_IDS
    left = docs.join(F.broadcast(dropped), "doc_id", "left_anti") if few else join_dealt(docs, dropped, "doc_id", "left_anti")
    return left.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scorer = quality.train(docs.where(~held_out("doc_id")), read_table(spark, base, "labels"))
    return quality.score_quality(_wrapped(docs), scorer, keep=("document",)).where("predicted = 1").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, dedup_exact.exact_groups(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return _without(docs, dedup_simhash.near_duplicates(docs).where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    left = dedup_substrings.remove_repeats(rows, keep=("others",)).where("n_removed = 0 OR n_removed < n_bytes")
    return left.select(*[F.col("doc_id") if c == "doc_id" else F.col("kept_text").alias("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table documents in ``base``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
