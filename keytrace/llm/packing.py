"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; everything else stays whole. Only the lengths
decide what goes together, and there are no more different lengths than a sequence has
tokens. So the packing is planned once on a small table of lengths and counts, whatever
the size of the corpus, and Spark then deals the pieces out to the planned places by
their rank among the pieces of equal length.

The plan fixes sets that dominate all alternatives first (the reduction procedure of
Martello and Toth), which shrinks the instance, and packs the rest by best fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keytrace.llm.bpe import encoder, small_batches
from keytrace.llm.shared import read_table, settle, tokenizer_file

ROWS_PER_BUCKET = 4096


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, separator: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    A document's ids are those of its text (null: none) followed by ``separator``. Returns
    doc_id, piece (from 0), start (ids of the document before the piece), length and
    ids_crc32 of the ids as little-endian 32-bit integers. When a document is cut, only its
    first piece may be shorter than ``capacity``. Null and repeated ids are kept as they are.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    schema = source.select("doc_id").schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema = schema.add(name, kind, False)
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for rows in small_batches(batches):
            owner, cells = [], []
            for i, ids in enumerate(bpe.encode(rows.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    cells.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = [pa.array(c, f.dataType.typeName() == "integer" and pa.int32() or pa.int64()) for c, f in zip(zip(*cells), schema.fields[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(owner, pa.int64())), *columns], names=schema.names)

    return source.mapInArrow(run, schema)


class Plan:
    """How many sequences of which lengths; ``slots`` has a row for each length in each kind of sequence."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.slots: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, pieces in each, offset
        self.sequences = 0
        while self._reduce():
            pass
        self._best_fit()

    def _take(self, size: int, n: int) -> None:
        self.left[size] -= n
        if not self.left[size]:
            self.sizes.pop(bisect_left(self.sizes, size))

    def _close(self, n: int, contents: list[tuple[int, int]]) -> None:
        """``n`` sequences alike; contents: a length and how many pieces of it each has."""
        offset = 0
        for size, each in contents:
            self.slots.append((size, self.used[size], self.sequences, each, offset))
            self.used[size] += n * each
            offset += size * each
        self.sequences += n

    def _smallest(self, n: int) -> list[int]:
        out: list[int] = []
        for size in self.sizes:
            out += [size] * min(self.left[size], n - len(out))
            if len(out) == n:
                break
        return out

    def _reduce(self) -> bool:
        """Fix every set that dominates the alternatives for its longest piece; True if any was found."""
        found = False
        for size in self.sizes[::-1]:
            while self.left[size]:
                room = self.capacity - size
                self._take(size, 1)  # look at one piece of this length and at the others
                small = self._smallest(3)
                at = bisect_right(self.sizes, room)
                partner = self.sizes[at - 1] if at else 0
                self.left[size] += 1
                if self.left[size] == 1:
                    insort(self.sizes, size)
                if not partner:  # nothing fits beside it
                    n = self.left[size]
                elif (
                    partner == room  # a full sequence
                    or sum(small[:2]) > room  # only one more fits, so the longest that does
                    or sum(small) > room and self._best_pair(room) <= partner  # any two that fit are no longer than the partner
                ):
                    n = self.left[size] // 2 if partner == size else min(self.left[size], self.left[partner])
                else:
                    break
                found = True
                self._take(size, n)
                if partner:
                    self._take(partner, n)
                self._close(n, [(size, 1)] + [(partner, 1)] * bool(partner) if partner != size else [(size, 2)])
        return found

    def _best_pair(self, room: int) -> int:
        """The largest sum of two lengths that is at most ``room``."""
        sizes = np.array(self.sizes)
        at = np.searchsorted(sizes, room - sizes, side="right") - 1
        return int((sizes + sizes[at])[at >= 0].max(initial=0))

    def _best_fit(self) -> None:
        """Longest first, each into the fullest sequence that has room; equal sequences are handled together."""
        open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
        rooms: list[int] = []

        def put(room: int, n: int, contents: list[tuple[int, int]]) -> None:
            if n and room < 1:
                self._close(n, contents)
            elif n:
                if room not in open_:
                    insort(rooms, room)
                open_.setdefault(room, []).append((n, contents))

        for size in self.sizes[::-1]:
            n = self.left[size]
            while n:
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    bins, contents = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                else:
                    room, bins, contents = self.capacity, -(-n // (self.capacity // size)), []
                each = room // size
                full = min(bins, n // each)
                put(room - each * size, full, [*contents, (size, each)])
                n -= full * each
                if full < bins and n:
                    put(room - n * size, 1, [*contents, (size, n)])
                    full, n = full + 1, 0
                if contents:
                    put(room, bins - full, contents)
        for room in rooms:
            for bins, contents in open_[room]:
                self._close(bins, contents)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and an offset in it.

    Needs an integer column ``length`` from 1 to ``capacity``; all columns are kept. The
    pieces of a sequence follow each other from offset 0 without gaps. Equal rows are
    packed like any others, and an empty table stays empty.
    """
    pieces = settle(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    plan = np.array(sorted(Plan(counts, capacity).slots), np.int64).reshape(-1, 5)
    key = plan[:, 0] << 44 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, sequence, each, offset = plan[np.searchsorted(key, length << 44 | rank, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    buckets = max(1, sum(counts.values()) // ROWS_PER_BUCKET)
    names = pieces.columns
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    before = W.partitionBy("length").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_bucket").count().select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    ranked = dealt.withColumn("_rank", F.row_number().over(W.partitionBy("length", "_bucket").orderBy(*names)) - 1)
    placed = ranked.join(bases, ["length", "_bucket"]).withColumn("_place", place("length", F.col("_base") + F.col("_rank")))
    return placed.select(*names, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """All documents packed into as few training sequences as the planner finds."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return pack(token_pieces(read_table(spark, base, "documents"), vocabulary, capacity), capacity)
