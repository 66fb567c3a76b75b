"""Removing long passages that occur more than once, by suffix arrays.

A passage counts as repeated if its ``length`` bytes also start anywhere else. A suffix array
over the whole corpus would be one sorted list of everything, so the work is cut into shards:

* Every window of ``length`` bytes has an anchor: of the short strings in it, the one with the
  smallest hash. Equal windows have equal anchors, so all windows of an anchor go to one shard,
  and an anchor that occurs once in the corpus needs no further look. Neighbouring windows
  mostly share their anchor and travel as one segment of text; equal segments travel once.
* Each shard sorts the suffixes of its segments (Larsson and Sadakane's refinement: only groups
  that are still equal are sorted again, by what follows them), and takes the common prefixes of
  neighbours from Kasai's inequality. A window that shares ``length`` bytes with another is repeated.
* An anchor with too many segments is spread over several shards. The hashes of its windows are
  then counted over all those shards, and each window is joined with its count. No task holds
  all windows of an anchor, nor all copies of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keytrace.llm.bpe import small_batches
from keytrace.llm.shared import join_dealt, join_groups, read_table, settle

GRAM = 32
CHUNK = 1 << 20
SHARD_BYTES = 1 << 20
SHARD_SEGMENTS = 8192
U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> U(32))
    x *= U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a big-endian number."""
    key = data.astype(U)
    for step in (1, 2, 4):
        key = key[:-step] << U(8 * step) | key[step:]
    return key


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position."""
    key = _mixed(_eights(data))
    for step in (8, 16):
        key = _mixed(key[:-step] * U(0x9E3779B97F4A7C15) + key[step:])
    return key


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, ~U(0))
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in joined texts that end at ``ends``.

    Returns for each run the text's number, the first window's place in the joined data, the
    number of windows and the anchor's hash. Windows that reach over a text's end are left out.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = gram_hashes(data)
    packed = grams & U(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=U)  # ties go to the first
    anchor = (sliding_minimum(packed, length - GRAM + 1) & U(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[text]
    new = np.flatnonzero(inside & ((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)))
    windows = np.add.reduceat(inside.astype(np.int64), new) if len(new) else new
    return text[new], new, windows, grams[anchor[new]].view(np.int64)


def _chunks(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text's number, offset, bytes); parts of a long text overlap so that no window is lost."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), CHUNK):
            part = text[at : at + CHUNK + length - 1]
            group.append((i, at, part))
            size += len(part)
            if size >= CHUNK:
                yield group
                group, size = [], 0
    yield group


def cut(docs: DataFrame, length: int) -> DataFrame:
    """All segments: the row's keys, anchor, digest of the segment's text, start and number of windows."""
    schema = docs.select("doc_id", "text_hash").schema
    for name, kind in (("anchor", "long"), ("digest", "long"), ("start", "long"), ("windows", "long")):
        schema = schema.add(name, kind, False)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            texts = [t.encode() for t in rows.column("text").to_pylist()]
            for group in _chunks(texts, length):
                joined = b"".join(part for *_, part in group)
                ends = np.cumsum([len(part) for *_, part in group], dtype=np.int64)
                if not len(joined):
                    continue
                text, at, windows, anchor = segments(np.frombuffer(joined, np.uint8), ends, length)
                if not len(text):
                    continue
                spans = zip(at.tolist(), (at + windows + length - 1).tolist())
                digest = np.frombuffer(b"".join([hashlib.blake2b(joined[a:b], digest_size=8).digest() for a, b in spans]), np.int64)
                owner, offset = np.array([(i, base) for i, base, _ in group], np.int64).T
                start = at - (ends - np.diff(ends, prepend=0))[text] + offset[text]
                keys = [rows.column(c).take(pa.array(owner[text])) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, (anchor, digest, start, windows))], names=schema.names)

    return docs.select("doc_id", "text_hash", "text").mapInArrow(run, schema)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order: sort by eight bytes, then sort groups of equals by the rank of what follows."""
    n = len(data)
    key = _eights(np.append(data, np.zeros(7, np.uint8)))
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    rank[n] = 0  # the end comes before everything
    places, depth = np.flatnonzero(~(new & np.append(new[1:], True))), 8
    if n and data[-1] == 0:  # zeros at the end look like the padding, so start from single bytes there
        order = np.argsort(data, kind="stable")
        new = np.append(True, np.diff(data[order]) != 0)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
        places, depth = np.flatnonzero(~(new & np.append(new[1:], True))), 1
    while len(places):
        suffixes = order[places]
        pair = rank[suffixes] << 32 | rank[np.minimum(suffixes + depth, n)]
        by = np.argsort(pair)
        suffixes, pair = suffixes[by], pair[by]
        order[places] = suffixes
        new = np.append(True, np.diff(pair) != 0)
        rank[suffixes] = places[new][np.cumsum(new) - 1] + 1
        places = places[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it.

    By Kasai's inequality the shared length falls by at most one from a suffix to the next in
    the text, and by exactly one where the bytes before both are equal. So only the others are
    compared, and a running maximum gives the rest.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order] = np.append(-1, order[:-1])
    place = np.arange(n)
    same = np.append(False, (before[1:] > 0) & (data[:-1] == data[np.maximum(before[1:], 1) - 1]))
    heads = np.flatnonzero(~same & (before >= 0))
    shared = np.zeros(n, np.int64)
    key = _eights(np.append(data, np.zeros(7, np.uint8)))
    at, other, offset = heads, before[heads], 0
    while len(at):
        inside = np.maximum(at, other) + offset < n
        shared[at[~inside]] = offset
        at, other = at[inside], other[inside]
        difference = key[at + offset] ^ key[other + offset]
        equal = difference == 0
        bytes_ = 7 - np.searchsorted(U(1) << U(8) * np.arange(1, 8, dtype=U), difference, side="right")
        shared[at[~equal]] = offset + bytes_[~equal]
        at, other, offset = at[equal], other[equal], offset + 8
    shared = np.minimum(np.maximum.accumulate(shared + place) - place, n - np.maximum(place, before))
    shared[order[:1]] = 0
    return shared[order]


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each segment, which of its windows also start elsewhere in the shard or in a copy of the segment."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    window = np.arange(len(data)) + length <= np.cumsum(sizes)[owner]
    order = suffix_array(data)
    shared = common_prefixes(data, order)
    # suffixes that are no windows drop out; what neighbours share then is the least in between
    kept = np.flatnonzero(window[order])
    shared = np.minimum.reduceat(np.append(shared, 0), kept + 1)[:-1]
    close = shared >= length
    found = np.zeros(len(data), bool)
    found[order[kept]] = np.append(False, close) | np.append(close, False)
    found |= copies[owner] > 1
    return [f[: size - length + 1] for f, size in zip(np.split(found, np.cumsum(sizes)[:-1]), sizes.tolist())]


def _runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2].tolist(), (edges[1::2] - 1).tolist()


def _search_shards(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows of each segment; ``hashes`` has those of all windows if the anchor has more shards."""
    schema = "anchor long, digest long, first array<int>, last array<int>, hashes array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(rows: pa.Table) -> pa.RecordBatch:
            parts = rows["part"].to_pylist()
            flags = repeated_windows(parts, rows["copies"].to_numpy(), length)
            first, last = zip(*map(_runs, flags))
            hashes = [
                [int.from_bytes(hashlib.blake2b(p[i : i + length], digest_size=8).digest(), "little", signed=True) for i in range(len(f))] if shards > 1 else None
                for p, f, shards in zip(parts, flags, rows["shards"].to_pylist())
            ]
            columns = [pa.array(first, pa.list_(pa.int32())), pa.array(last, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([rows["anchor"].combine_chunks(), rows["digest"].combine_chunks(), *columns], names=["anchor", "digest", "first", "last", "hashes"])

        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in small_batches(batches, 4096):
            # rows come sorted, so a shard may end wherever the anchor or its block changes
            key = batch.column("anchor").to_numpy() ^ batch.column("block").to_numpy()
            sizes = np.cumsum(pa.compute.binary_length(batch.column("part")).to_numpy())
            start = 0
            changes = np.flatnonzero(np.diff(key, prepend=waiting[-1].column("anchor")[-1].as_py() ^ waiting[-1].column("block")[-1].as_py() if waiting else key[0]))
            for at in changes.tolist():
                if size + sizes[at - 1] * (at > 0) - sizes[start - 1] * (start > 0) >= SHARD_BYTES:
                    yield shard(pa.Table.from_batches([*waiting, batch.slice(start, at - start)]))
                    waiting, size, start = [], 0, at
            waiting.append(batch.slice(start))
            size += int(sizes[-1] - sizes[start - 1] * (start > 0))
        if waiting:
            yield shard(pa.Table.from_batches(waiting))

    return texts.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInArrow(run, schema)


def _merge_shards(searched: DataFrame) -> DataFrame:
    """Runs of windows of spread anchors that occur in several segments."""
    windows = searched.where("hashes IS NOT NULL").select("anchor", "digest", F.posexplode("hashes").alias("first", "hash"))
    repeated = windows.groupBy("anchor", "hash").count().where("count > 1")
    found = join_groups(windows, repeated, ["anchor", "hash"])
    # neighbouring windows keep their distance to their rank, so that tells the runs apart
    rank = F.row_number().over(W.partitionBy("anchor", "digest").orderBy("first"))
    runs = found.withColumn("run", F.col("first") - rank).groupBy("anchor", "digest", "run").agg(F.min("first").alias("a"), F.max("first").alias("b"))
    return runs.select("anchor", "digest", F.col("a").alias("first"), F.col("b").alias("last"))


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = (), shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts elsewhere, in the same text or another.

    Returns a row for each row of ``docs``: doc_id, the columns in ``keep``, kept (the remaining
    bytes), kept_text (the same as text, without characters that a cut went through), n_bytes,
    n_removed and n_spans (runs of removed bytes). Repeats are judged on the texts as given, so all copies
    go; overlapping repeats count. Null texts count as empty, repeated rows as copies of each
    other. ``length`` is from 64 to 400.
    """
    keyed = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"), F.struct(F.lit(0), *[docs[c] for c in keep]).alias("keep"))
    keyed = keyed.withColumn("text_hash", F.xxhash64("doc_id", "text"))
    pieces = cut(keyed, length)
    anchors = pieces.groupBy("anchor").count().where("count > 1")
    found = settle(join_groups(pieces.drop("doc_id"), anchors, ["anchor"]))

    # one sample of each distinct segment, and its text
    sample = F.min(F.struct("text_hash", "start", "windows")).alias("at")
    distinct = found.groupBy("anchor", "digest").agg(sample, F.count("*").alias("copies"), F.first("count").alias("count"))
    wanted = distinct.groupBy("at.text_hash").agg(F.collect_list(F.struct("anchor", "digest", "copies", "count", "at.start", "at.windows")).alias("wanted"))
    texts = join_dealt(keyed.select("text_hash", F.col("text").cast("binary").alias("text")), wanted, "text_hash").dropDuplicates(["text_hash"])
    shards = (F.col("w.count") / shard_segments).cast("int") + 1
    parts = texts.select("text", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.digest", "w.copies", shards.alias("shards"), F.pmod("w.digest", shards).cast("long").alias("block"),
        F.substring("text", (F.col("w.start") + 1).cast("int"), (F.col("w.windows") + length - 1).cast("int")).alias("part"),
    )
    searched = settle(_search_shards(parts, length))
    runs = searched.select("anchor", "digest", F.explode(F.arrays_zip("first", "last")).alias("run")).select("anchor", "digest", "run.first", "run.last")
    runs = runs.union(_merge_shards(searched)).groupBy("anchor", "digest").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    # a segment's runs stay in one row, however many there are, until its text is cut
    start = F.col("start")
    span = F.transform("runs", lambda run: F.struct((start + run["first"]).alias("a"), (start + run["last"] + length).alias("b")))
    covered = join_groups(found, runs, ["anchor", "digest"]).select("text_hash", span.alias("spans"))
    spans = covered.groupBy("text_hash").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    left = _without(join_dealt(keyed, spans, "text_hash", "left"))
    return left.select("doc_id", *[f"keep.{c}" for c in keep], "kept", "kept_text", "n_bytes", "n_removed", "n_spans")


def _without(rows: DataFrame) -> DataFrame:
    schema = rows.select("doc_id", "keep").schema.add("kept", "binary").add("kept_text", "string")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long", False)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                text, kept, at, runs = text.encode(), [], 0, 0
                if spans.is_valid:
                    a, b = (spans.values.field(i).to_numpy() for i in (0, 1))
                    by = np.argsort(a)
                    a, b = a[by], np.maximum.accumulate(b[by])
                    new = np.append(True, a[1:] > b[:-1])
                    for start, stop in zip(a[new].tolist(), b[np.append(new[1:], True)].tolist()):
                        kept.append(text[at:start])
                        at, runs = stop, runs + 1
                rest = b"".join([*kept, text[at:]])
                out.append((rest, rest.decode(errors="ignore"), len(text), len(text) - len(rest), runs))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("keep"), *columns], names=schema.names)

    return rows.select("doc_id", "keep", "text", "spans").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document once passages of 200 bytes that occur twice are gone."""
    left = remove_repeats(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
