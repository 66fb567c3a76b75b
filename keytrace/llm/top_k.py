"""Exact search for the largest inner products, by ball trees.

The vectors are dealt into cells around centres, and large cells into shards of bounded size.
In each shard, a ball tree gives an upper bound on the inner product with anything below a node,
so nodes are visited in the order of that bound and skipped where it can't reach the k-th best
score so far. A cell is such a ball too: every query first searches a shard of the cell whose
centre has the largest product with it, and then only those cells whose bound reaches the k-th
score found there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytrace.llm.shared import read_table, settle

SHARD_ROWS = 8192
# Most centres, and so most cells: every task holds them all.
CENTRES = 4096
QUERY_ROWS = 2048
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball]


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Split at the median of the widest component until few rows are left; equal vectors may be apart."""
    part = vectors[rows]
    centre = part.mean(0)
    radius = float(np.sqrt(((part - centre) ** 2).sum(1).max()))
    if len(rows) <= LEAF_ROWS:
        return Ball(rows, centre, radius, [])
    order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
    halves = rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]
    return Ball(rows, centre, radius, [ball_tree(vectors, half) for half in halves])


class Search:
    """The k best rows of one shard for a block of queries, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.query_ids, self.queries, self.least, self.k = ids, vectors, query_ids, queries, least.copy(), k
        self.norms = np.sqrt((queries**2).sum(1))
        self.best = np.zeros((0, 3))  # query's position, score, id
        self.visit(ball_tree(vectors, np.arange(len(ids))), np.arange(len(queries)))

    def bound(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        return self.queries[active] @ ball.centre + self.norms[active] * ball.radius * (1 + 1e-9) + 1e-3

    def visit(self, ball: Ball, active: np.ndarray) -> None:
        active = active[self.bound(ball, active) >= self.least[active]]
        if not len(active):
            return
        if ball.children:
            for child in sorted(ball.children, key=lambda c: -self.bound(c, active).sum()):
                self.visit(child, active)
            return
        scores = self.queries[active] @ self.vectors[ball.rows].T
        hit, row = np.nonzero((scores >= self.least[active][:, None]) & (self.ids[ball.rows] != self.query_ids[active][:, None]))
        if not len(hit):
            return
        best = np.concatenate([self.best, np.stack([active[hit], scores[hit, row], self.ids[ball.rows][row]], 1)])
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        self.best = best[place < self.k]
        last = best[place == self.k - 1]
        self.least[last[:, 0].astype(int)] = last[:, 1]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _search(vectors: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Search the vectors with the queries that have the same ``keys``."""

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = np.zeros((0, 3))
        if len(shard) and len(block):
            query_ids = block["query_id"].to_numpy()
            least = block["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
            found = Search(shard["vec_id"].to_numpy(), _matrix(shard["vector"]), query_ids, _matrix(block["vector"]), least, k).best
            found[:, 0] = query_ids[found[:, 0].astype(int)]
        query, score, vec = found.astype(np.int64).T
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, FOUND)


class Cells:
    """Balls around centres, which are some of the vectors; a length without centres has one ball around zero, cell -1."""

    def __init__(self, centres: list[list[int]]):
        self.centres = {}
        for length in {len(c) for c in centres}:
            cells = [i for i, c in enumerate(centres) if len(c) == length]
            self.centres[length] = np.array(cells), np.array([centres[i] for i in cells], np.float64)
        self.radius = np.zeros(len(centres) + 1)  # the last is that of cell -1

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        return self.centres.get(length, (np.array([-1]), np.zeros((1, length))))

    def nearest(self, vectors: np.ndarray, _) -> tuple[list, list]:
        """Each vector's cell, and how far it lies from the centre."""
        cells, centres = self.of_length(vectors.shape[1])
        at = ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)
        return cells[at].tolist(), np.sqrt(((vectors - centres[at]) ** 2).sum(1)).tolist()

    def best(self, queries: np.ndarray, _) -> tuple[list]:
        """The cell whose centre has the largest product with each query."""
        cells, centres = self.of_length(queries.shape[1])
        return (cells[(queries @ centres.T).argmax(1)].tolist(),)

    def reached(self, queries: np.ndarray, least: np.ndarray) -> tuple[list]:
        """The cells that may hold a product of at least ``least`` with each query."""
        cells, centres = self.of_length(queries.shape[1])
        bound = queries @ centres.T + np.sqrt((queries**2).sum(1))[:, None] * self.radius[cells] * (1 + 1e-9) + 1e-3
        return ([cells[b].tolist() for b in bound >= least[:, None]],)


def _with_cells(rows: DataFrame, describe: Callable, columns: str) -> DataFrame:
    """``rows`` with the results of ``describe(vectors, least)``, called for some vectors of one length at a time."""
    new = StructType.fromDDL(columns)
    names, schema = new.names, StructType([*rows.schema.fields, *new.fields])
    has_least = "least" in rows.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                same = pa.Table.from_batches([batch]).filter(pa.array(lengths == length))
                for at in range(0, len(same), 256):
                    part = same.slice(at, 256)
                    least = part["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy() if has_least else None
                    for name, values in zip(names, describe(_matrix(part["vector"]), least)):
                        kind = {"cell": pa.int32(), "away": pa.float64(), "cells": pa.list_(pa.int32())}[name]
                        part = part.append_column(name, pa.array(values, kind))
                    yield from part.combine_chunks().to_batches()

    return rows.mapInArrow(run, schema)


def _searches(queries: DataFrame, cells: Cells, shards: DataFrame) -> DataFrame:
    """A row for each query and shard that may hold one of its results, but for the shard it has searched."""
    reached = _with_cells(queries.withColumnsRenamed({"cell": "own", "shard": "own_shard"}), cells.reached, "cells array<int>")
    pairs = reached.withColumn("cell", F.explode("cells")).drop("cells").join(F.broadcast(shards), "cell")
    pairs = pairs.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    return pairs.where("cell != own OR shard != own_shard").drop("own", "own_shard", "shards")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k other rows with the largest inner product.

    ``vectors`` and ``queries`` have vec_id (below 2^53) and vector, an array of whole numbers
    whose products stay below 2^53; queries are rows of vectors. Only vectors of equal length
    are compared, null and empty ones and null ids take no part, and of rows that repeat an id
    the smallest vector counts. Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and there are fewer than k rows if there are fewer others.
    """
    usable = lambda df: df.where("vec_id IS NOT NULL AND size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    # of equal vectors, only the k + 1 smallest ids can be among the k results of a query
    copy = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    vectors = settle(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    queries = usable(queries).withColumnRenamed("vec_id", "query_id")

    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(vectors.count() // SHARD_ROWS + 1, CENTRES))
    cells = Cells([r.vector for r in some.collect()])
    vectors = settle(_with_cells(vectors, cells.nearest, "cell int, away double"))
    # a row for each cell, so at most one more than there are centres
    sizes = vectors.groupBy("cell").agg(F.max("away").alias("radius"), F.floor(F.count("*") / SHARD_ROWS + 1).alias("shards")).collect()
    for cell in sizes:
        cells.radius[cell.cell] = cell.radius
    shards = queries.sparkSession.createDataFrame([(c.cell, c.shards) for c in sizes], "cell int, shards long")
    in_shard = lambda df, key: df.join(F.broadcast(shards), "cell").withColumn("shard", F.pmod(F.xxhash64(key), "shards")).drop("shards")
    vectors = in_shard(vectors.drop("away"), "vec_id")
    queries = in_shard(_with_cells(queries, cells.best, "cell int"), "query_id")

    def search(pairs: DataFrame) -> DataFrame:
        """Search shards with blocks of queries; a shard goes to as many tasks as its cell has blocks."""
        blocks = pairs.groupBy("cell", "shard").count().groupBy("cell").agg(F.floor(F.max("count") / QUERY_ROWS + 1).alias("blocks"))
        blocks = F.broadcast(settle(blocks))
        dealt = pairs.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), "blocks"))
        repeated = vectors.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        return _search(repeated, dealt, ["cell", "shard", "block", "length"], k)

    queries = settle(queries)
    first = settle(search(queries.withColumn("least", F.lit(None).cast("long"))))
    shared = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    rest = search(settle(_searches(queries.join(shared, "query_id", "left"), cells, shards)))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.union(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best matches of every 50th embedding among all others, on components in steps of 1/256."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, base, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
