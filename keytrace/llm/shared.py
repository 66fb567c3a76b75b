"""Helpers that several corpus operators use."""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; set from ``spark.checkpoint.dir``.

    Only a local session may go without that setting and then gets a temporary folder, as
    executors elsewhere could not read one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by a checkpoint in the shared folder.

    The shuffle files behind it are no longer needed then, but Spark only deletes them once the
    driver has collected its garbage, so this asks for that.
    """
    spark = df.sparkSession
    shared_folder(spark)
    settled = df.checkpoint()
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return settled


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str | Column) -> Column:
    """True for the fourth of the documents kept out of training: crc32 of the id as text is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2, F.lit(False))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row for each group, so that a group of any size can be split over tasks.

    Spark splits the large partitions of a join only where both sides are dealt out for that
    join. The further key, a hash of the others, makes it deal out a grouped table anew.
    """
    again = F.hash(*keys)
    return join_dealt(rows.withColumn("_again", again), groups.withColumn("_again", again), [*keys, "_again"], how).drop("_again")


def join_dealt(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """A join whose sides are both dealt out by key, for tables that grow with the corpus.

    Left to itself, Spark sends out a side of up to ten megabytes. The driver has to build its
    hash table, which takes many times that, so several such joins fill a small driver.
    """
    return left.join(right.hint("merge"), keys, how)
