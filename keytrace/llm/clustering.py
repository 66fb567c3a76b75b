"""Exact k-means on whole-number vectors, by dictionaries of subvectors.

Vectors lie in shards. In each, every block of neighbouring components has a dictionary of its
distinct subvectors, and a vector is one code for each block; nothing is lost. A round computes
the squared distance of every dictionary entry to each centroid once, and a vector's distances
are the sums of those of its codes. The new centroids come from the codes too, by counting them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from keytrace.llm.shared import read_table, settle

BLOCK = 2
SHARD_ROWS = 32768


def distinct_rows(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, and for each row the place of its equal among them."""
    codes = np.zeros(len(part), np.int64)
    for column in part.T:
        values, found = np.unique(column, return_inverse=True)
        # at most as many codes as rows, so the product of two counts can't overflow
        _, codes = np.unique(codes * len(values) + found, return_inverse=True)
    first = np.zeros(codes.max() + 1, np.int64)
    first[codes] = np.arange(len(part))
    return part[first], codes


def encode(vectors: DataFrame, length: int) -> DataFrame:
    """Shards of ``kept`` and ``vector``, an array of ``length`` whole numbers.

    A shard has the kept structs of its rows, their codes, and the dictionaries end to end.
    """
    schema = vectors.select("kept").schema
    kept_type = schema["kept"].dataType
    schema = schema.add("codes", "binary").add("entries", "binary").add("sizes", ArrayType(IntegerType()))
    schema["kept"].dataType = ArrayType(kept_type)

    def shard(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(tables).combine_chunks()
        kept = rows.column("kept").combine_chunks()
        matrix = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
        blocks = [distinct_rows(matrix[:, at : at + BLOCK]) for at in range(0, length, BLOCK)]
        codes = np.stack([found for _, found in blocks]).astype(np.uint16)
        entries = b"".join(values.astype(np.int64).tobytes() for values, _ in blocks)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), kept), pa.array([codes.tobytes()]), pa.array([entries]), pa.array([[len(v) for v, _ in blocks]], pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(at, SHARD_ROWS)
                if sum(b.num_rows for b in waiting) + part.num_rows > SHARD_ROWS:
                    yield shard(waiting)
                    waiting = []
                waiting.append(part)
        if waiting:
            yield shard(waiting)

    return vectors.select("kept", "vector").mapInArrow(run, schema)


class Shard:
    """One row of ``encode``, without the kept columns."""

    def __init__(self, codes: bytes, entries: bytes, sizes: list[int], length: int):
        self.codes = np.frombuffer(codes, np.uint16).reshape(len(sizes), -1)
        self.blocks, at = [], 0
        values = np.frombuffer(entries, np.int64)
        for i, size in enumerate(sizes):
            width = min(BLOCK, length - i * BLOCK)
            self.blocks.append(values[at : at + size * width].reshape(size, width))
            at += size * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for i, (entries, codes) in enumerate(zip(self.blocks, self.codes)):
            part = centroids[:, i * BLOCK : i * BLOCK + entries.shape[1]]
            distances = ((entries[:, None] - part) ** 2).sum(2)
            total += distances[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """The sum of each cluster's vectors, from how often it has each code."""
        parts = []
        for entries, codes in zip(self.blocks, self.codes):
            counts = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
            parts.append(counts @ entries)
        return np.concatenate(parts, 1)


def _totals(shards: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid the sum of its vectors, and their number and summed distance."""
    k, length = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 2), np.int64)
        for batch in batches:
            for codes, entries, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                shard = Shard(codes, entries, sizes, length)
                cluster, distance = shard.nearest(centroids)
                total[:, :length] += shard.sums(cluster, k)
                total[:, length] += np.bincount(cluster, minlength=k)
                np.add.at(total[:, length + 1], cluster, distance)
        place = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "total"])

    parts = shards.select("codes", "entries", "sizes").mapInArrow(run, "place int, total long")
    total = np.zeros((k, length + 2), np.int64)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        total.flat[row.place] = row.total
    return total[:, :length], total[:, length:]


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """K-means from the given centroids, with centroids rounded down to whole numbers.

    ``vectors`` has vector, an array of whole numbers, and any other columns. Null vectors, those
    with null components and those of another length than the centroids take no part. Squared
    distances must stay below 2^63. Returns the rows (``kept``, a struct of the other columns, so
    that no name can clash; cluster; distance, squared), the centroids, and the summed distance
    of each cluster. Equal rows are kept, ties go to the smaller number, a centroid without
    vectors stays where it is, and without centroids the result is empty.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "vector"]
    length = len(starts[0]) if starts else 0
    usable = (F.size("vector") == length) & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(usable if length else F.lit(False)).select(F.struct(*others).alias("kept"), F.col("vector").cast("array<long>").alias("vector"))
    schema = rows.select("kept").schema.add("cluster", "integer").add("distance", "long")
    if not length:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((0, 0), np.int64), np.zeros(0, np.int64)

    shards, centroids = settle(encode(rows, length)), np.array(starts, np.int64)
    for _ in range(rounds):
        sums, counts = _totals(shards, centroids)
        centroids = np.where(counts[:, :1] > 0, sums // np.maximum(counts[:, :1], 1), centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                kept = batch.column("kept")[i].values
                found, distance = Shard(*(batch.column(c)[i].as_py() for c in ("codes", "entries", "sizes")), length).nearest(centroids)
                yield pa.RecordBatch.from_arrays([kept, pa.array(found.astype(np.int32)), pa.array(distance)], names=schema.names)

    return shards.mapInArrow(run, schema), centroids, _totals(shards, centroids)[1][:, 1]


def embedding_clusters(spark: SparkSession, base: str, k: int = 40, rounds: int = 5, length: int = 64) -> DataFrame:
    """The cluster of every finite embedding, on components in steps of 1/256, from ``k`` starts chosen by hash."""
    finite = f"size(embedding) = {length} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, base, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), "vector").limit(k)
    rows, centroids, inertia = cluster(vectors, [r.vector for r in chosen.collect()], rounds)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame(
        [(i, int(x), int(inertia.sum()), d) for i, (x, d) in enumerate(zip(inertia, digests))], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    # one row for each of the k clusters
    return rows.select("kept.vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
