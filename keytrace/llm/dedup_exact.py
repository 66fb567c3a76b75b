"""Exact de-duplication by progressive refinement.

Most texts differ from all others in something cheap, so groups are refined step by step:
by length, then by a hash of the beginning, then by a digest of the whole text. Each step
only looks at rows whose group had company in the step before. What survives a step is kept
as a bitmap of fixed size, which is cheap to send to every executor; a bit set by chance
lets a row go on to the next step and never changes the result. Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.shared import join_groups, read_table

PREFIX = 256
BITMAP_BITS = 1 << 20


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bit(keys: list[Column], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def _with_company(df: DataFrame, keys: list[str], bits: int) -> DataFrame:
    """A bitmap of the key values that two or more rows have, in at most ``bits / 32`` rows."""
    repeated = df.groupBy(*keys).count().where("count > 1").select(_bit([F.col(k) for k in keys], bits).alias("bit"))
    return repeated.groupBy(F.expr("bit div 32").alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("_bits"))


def _survivors(df: DataFrame, keys: list[str], bitmap: DataFrame, bits: int) -> DataFrame:
    """``df`` with ``_alive`` false where the bitmap lacks the row's key."""
    bit = _bit([F.col(k) for k in keys], bits)
    joined = df.withColumn("_bit", bit).withColumn("_word", F.expr("_bit div 32")).join(F.broadcast(bitmap), "_word", "left")
    alive = F.expr("coalesce(shiftright(_bits, cast(_bit % 32 as int)) & 1, 0) = 1")
    return joined.withColumn("_alive", alive & F.col("_alive")).drop("_bit", "_word", "_bits")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = (), bits: int = BITMAP_BITS) -> DataFrame:
    """Find rows with equal texts, white space aside.

    Returns a row for each row of ``docs``: the id, the columns in ``keep``, keep_id (the
    smallest id with that text), group_size and kept (true for the row that stays). Null
    texts count as empty. Of rows that repeat with their id, each is a row of the group and
    all that carry the smallest id count as kept; a null id stays only in a group without any other.
    """
    rows = docs.select(docs[doc_id].alias("_id"), *[docs[c].alias(f"_keep_{c}") for c in keep], normalised(docs[text]).alias("_text"))
    rows = rows.select(
        "*", F.length("_text").alias("_size"), F.xxhash64(F.substring("_text", 1, PREFIX)).alias("_prefix"), F.lit(True).alias("_alive")
    )
    steps = [["_size"], ["_size", "_prefix"]]
    for keys in steps:
        rows = _survivors(rows, keys, _with_company(rows.where("_alive"), keys, bits), bits)
    # a text without company is its own group: its key is its id, which no digest equals
    alone = F.concat_ws(":", F.lit("alone"), F.col("_id").cast("string"), F.col("_size"), F.col("_prefix"))
    rows = rows.withColumn("_key", F.when(F.col("_alive"), F.sha2("_text", 256)).otherwise(alone)).drop("_text", "_size", "_prefix", "_alive")
    groups = rows.groupBy("_key").agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = join_groups(rows, groups, ["_key"])
    return joined.select(
        F.col("_id").alias(doc_id), *[F.col(f"_keep_{c}").alias(c) for c in keep], "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the one that stays in its place and the digest of its normalised text."""
    docs = read_table(spark, base, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(normalised(docs["text"]), 256))
    return exact_groups(docs, keep=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# The same on DuckDB.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
