"""Near-duplicate detection by SimHash fingerprints and anchor points.

A covering code is a set of anchors such that every bit string lies within a small radius
of one. Each fingerprint has the nearest anchor as its home and also visits all anchors
within that radius plus the threshold; two fingerprints within the threshold then always
meet at the home of either, and only there are they compared.

Fingerprints of 64 bits that differ in at most three have a half that differs in at most one.
So each half has its own anchors, the words of the perfect Hamming code over 31 bits (radius
one) with the 32nd bit as it is, and 17 anchors are enough for a half.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.bpe import small_batches
from keytrace.llm.graph import components
from keytrace.llm.shared import join_dealt, join_groups, read_table, settle

MAX_BITS = 3
SEED = 42
BLOCK = 1 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _words(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in blocks; each block begins with the last ``overlap`` words before it."""
    words: list[bytes] = []
    at = 0
    while at < len(text):
        cut = WHITE_SPACE.search(text, at + BLOCK) if at + BLOCK < len(text) else None
        stop = cut.start() if cut else len(text)
        words = words[max(0, len(words) - overlap) :] + text[at:stop].split()
        yield words
        at = stop


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint: a bit is set if it is in over half the hashes of the text's word shingles.

    ASCII letters count as lower case. A text with fewer words than a shingle is one shingle;
    without any word the fingerprint is zero.
    """
    counts, total, rest = np.zeros(64, np.int64), 0, []
    for words in _words(text.encode().lower(), shingle_words - 1):
        if len(words) < shingle_words:
            rest = words
            continue
        rest = []
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if not total and rest:
        return xxhash.xxh64_intdigest(b" ".join(rest), SEED)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and the fingerprint, as a signed 64-bit integer, of every row; null texts count as empty."""
    source = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    schema = source.select("doc_id").schema.add("fingerprint", "long", False)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            prints = np.array([simhash(t, shingle_words) for t in rows.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))], names=schema.names)

    return source.mapInArrow(run, schema)


def _anchors(half: Column) -> tuple[Column, Column]:
    """The home anchor of 32 bits, and all anchors at which a string one bit away could have its home."""
    code = half.bitwiseAND(0x7FFFFFFF)
    spare = half.bitwiseAND(0x80000000)
    # the position of the bit that differs from the nearest word of the code, or 0
    odd = F.lit(0)
    for j in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1)
        odd = odd + F.bit_count(code.bitwiseAND(mask)) % 2 * (1 << j)
    flip = lambda position: F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))).otherwise(0)
    home = code.bitwiseXOR(flip(odd)).bitwiseOR(spare)
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(odd))
    others = F.transform(pairs, lambda i: code.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(odd))).bitwiseOR(spare))
    return home, F.concat(F.array(home, home.bitwiseXOR(0x80000000)), others)


def near_links(prints: DataFrame) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most three bits, as columns a and b.

    ``prints`` has distinct values in its column fingerprint. A pair may come twice.
    """
    value = F.col("fingerprint")
    sides = _anchors(value.bitwiseAND(0xFFFFFFFF)), _anchors(F.shiftrightunsigned(value, 32))
    # anchors of the first half get negative numbers, so that the halves stay apart
    (lower, near_lower), (upper, near_upper) = sides
    homes = prints.select(value.alias("a"), F.explode(F.array(lower, -1 - upper)).alias("anchor"))
    visits = prints.select(value.alias("b"), F.explode(F.concat(near_lower, F.transform(near_upper, lambda x: -1 - x))).alias("anchor"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return join_dealt(homes, visits, "anchor").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three differing bits.

    Returns a row for each row of ``docs``: doc_id, fingerprint (signed 64-bit integer) and
    component_id, the smallest id of the group. Texts without words share the fingerprint
    zero and are linked like others. A group in which every id is null has a null
    component_id. Repeated rows are members of their group like any others.
    """
    rows = settle(fingerprints(docs, shingle_words, doc_id, text))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    prints = join_dealt(prints, roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = join_groups(prints.drop("first"), prints.groupBy("root").agg(F.min("first").alias("component_id")), ["root"])
    return join_groups(rows, groups.drop("root"), ["fingerprint"]).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and the smallest id of its group."""
    found = near_duplicates(read_table(spark, base, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
