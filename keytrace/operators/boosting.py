"""Boosted regression trees, any number of models in shared passes.

A bagged ensemble, a grid of settings or a single model is a list of ``Member``s fitted together.
Features are binned once. To grow the next level of every member's tree, tasks add up, for each
node, feature and bin, the residuals and weights of their sessions; executors add up the tasks'
sums and find the best splits; the driver only sees the splits. Sessions that fit in one block
need no exchange, so there each task grows whole members by the same steps.

Residuals are rounded to a fixed unit before they are added up. Their sums are then exact, and the
trees the same however sessions are partitioned.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from keytrace.sources.lineage import checkpointed

BINS = 32
# Cut points are quantiles of at most so many sessions, chosen by a hash of the id.
QUANTILE_ROWS = 20_000
# Sessions that one task can hold: some tens of MB of bins.
BLOCK_ROWS = 262_144
# Rounds between two stored states of a fit over several blocks.
STORE_ROUNDS = 10
# Features whose sums are added up together.
CHUNK = 32
UNIT = 2.0**20
SHRINK = 1.0


@dataclass(frozen=True)
class Member:
    """One boosted model: which sessions and features it sees, and how its trees grow.

    ``share`` is the part of the sessions drawn, or with ``replacement`` the mean number of times
    that a session is drawn. ``subsample`` is the part of these that each tree sees. A split must
    lower half the squared error by more than ``min_gain``.
    """

    seed: int = 0
    columns: tuple[int, ...] = ()
    share: float = 1.0
    replacement: bool = False
    rate: float = 0.1
    depth: int = 3
    rounds: int = 100
    subsample: float = 1.0
    min_gain: float = 0.0


def chance(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """A number in [0, 1) for each key, by mixing its bits with the seeds."""
    x = keys.astype(np.uint64)
    for seed in (*seeds, 0):
        x = x + np.uint64((seed * 2 + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) / 2.0**53


def draws(keys: np.ndarray, seed: int, share: float, replacement: bool) -> np.ndarray:
    """How often each session is drawn; with replacement this follows a Poisson distribution."""
    value = chance(keys, seed)
    if not replacement:
        return (value < share).astype(np.float64)
    times, k, mass = np.zeros(len(keys)), 0, math.exp(-share)
    below = mass
    while (value >= below).any() and k < 20 * share + 50:
        times += value >= below
        k += 1
        mass *= share / k
        below += mass
    return times


@dataclass
class Trees:
    """A member's trees as arrays: (rounds, nodes) of features and cuts, (rounds, leaves) of values.

    Nodes are numbered level by level from the root; where one isn't split, all go left.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, rounds: int, depth: int) -> Trees:
        nodes = 2**depth - 1
        return cls(np.zeros((rounds, nodes), np.int32), np.full((rounds, nodes), BINS, np.uint8), np.zeros((rounds, nodes + 1)))

    def places(self, bins: np.ndarray, tree: int | slice, levels: int) -> np.ndarray:
        """The place within the level that each session (row) reaches in a tree, or in several (columns)."""
        feature, cut = np.atleast_2d(self.feature[tree]), np.atleast_2d(self.cut[tree])
        which, row = np.arange(len(feature)), np.arange(len(bins))[:, None]
        place = np.zeros((len(bins), len(feature)), np.int64)
        for level in range(levels):
            node = place + (2**level - 1)
            place = 2 * place + (bins[row, feature[which, node]] > cut[which, node])
        return place if isinstance(tree, slice) else place[:, 0]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """The summed leaf values of every session."""
        place = self.places(bins, slice(None), self.value.shape[1].bit_length() - 1)
        return self.value[np.arange(len(self.value)), place].sum(1)


@dataclass
class Splits:
    """The best split of each node: its gain, feature and cut; sums of the node and of its left part."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    total: np.ndarray
    left: np.ndarray


def best_splits(sums: np.ndarray, columns: np.ndarray, shrink: float = SHRINK) -> Splits:
    """From sums (nodes, features, bins, 2) of residuals and weights; the first of equally good splits."""
    below = sums.cumsum(2)
    total, left = below[:, :1, -1:], below[:, :, :-1]
    right = total - left

    def fit(part: np.ndarray) -> np.ndarray:
        return (part[..., 0] / UNIT) ** 2 / np.maximum(part[..., 1] + shrink, 1)

    gain = (fit(left) + fit(right) - fit(total)) / 2
    gain[(left[..., 1] < 1) | (right[..., 1] < 1)] = -np.inf
    flat, node = gain.reshape(len(gain), -1), np.arange(len(gain))
    best = flat.argmax(1)
    column, cut = np.divmod(best, left.shape[2])
    return Splits(flat[node, best], columns[column], cut, total[:, 0, 0], left[node, column, cut])


class Bag:
    """The sessions of one block that a member is fitted on, and what its trees predict for them so far."""

    def __init__(self, member: Member, keys: np.ndarray, labels: np.ndarray, bins: np.ndarray, start: float, scores: np.ndarray | None = None):
        times = draws(keys, member.seed, member.share, member.replacement)
        rows = np.flatnonzero(times)
        self.member, self.times, self.keys, self.labels, self.bins = member, times[rows], keys[rows], labels[rows], bins[rows]
        self.scores = np.full(len(rows), start) if scores is None else scores
        self.columns = np.array(member.columns)

    def add(self, trees: Trees, tree: int) -> None:
        self.scores = self.scores + trees.value[tree][trees.places(self.bins, tree, self.member.depth)]

    def seen(self, round_: int) -> np.ndarray:
        """How often the tree of a round sees each session."""
        if self.member.subsample < 1:
            return self.times * (chance(self.keys, self.member.seed, round_ + 1) < self.member.subsample)
        return self.times

    def sums(self, trees: Trees, tree: int, round_: int, level: int, nodes: np.ndarray) -> np.ndarray:
        """Sums of residuals and weights for each of the nodes of a level, feature and bin."""
        times = self.seen(round_)
        slot = np.full(2**level, -1)
        slot[nodes] = np.arange(len(nodes))
        slot = slot[trees.places(self.bins, tree, level)]
        used = np.flatnonzero((slot >= 0) & (times > 0))
        width = len(self.columns)
        cells = (self.bins[used][:, self.columns] + np.arange(width) * BINS + slot[used, None] * (width * BINS)).ravel()
        residuals = np.rint((self.labels[used] - self.scores[used]) * UNIT)
        parts = [np.bincount(cells, np.repeat(w, width), len(nodes) * width * BINS) for w in (residuals * times[used], times[used])]
        return np.stack(parts, -1).reshape(len(nodes), width, BINS, 2)


def split_nodes(trees: Trees, tree: int, member: Member, level: int, nodes: np.ndarray, found: Splits) -> np.ndarray:
    """Enter the splits of a level in a tree and give leaves their values; returns the nodes of the next level."""

    def value(part: np.ndarray) -> np.ndarray:
        return member.rate * part[:, 0] / UNIT / (part[:, 1] + SHRINK)

    splits = found.gain > max(member.min_gain, 1e-12)
    place, below = nodes[splits], member.depth - level
    trees.feature[tree, 2**level - 1 + place] = found.feature[splits]
    trees.cut[tree, 2**level - 1 + place] = found.cut[splits]
    trees.value[tree, nodes[~splits] << below] = value(found.total[~splits])
    children = np.stack([2 * place, 2 * place + 1], 1).ravel()
    if below > 1:
        return children
    trees.value[tree, children] = value(np.stack([found.left[splits], found.total[splits] - found.left[splits]], 1).reshape(-1, 2))
    return children[:0]


class JointTables:
    """Sums for each feature and bin, made from fewer tables of several features together.

    Features of few bins share a digit of up to BINS values, and two digits share a table if there
    are enough sessions. Adding up a table along its other features is cheap next to a look at every
    session for each feature.
    """

    def __init__(self, bins: np.ndarray, pairs: bool):
        digits, sizes, self.digit = [], [], []
        self.part = np.zeros((bins.shape[1], BINS, BINS))
        for i, column in enumerate(bins.T):
            n = int(column.max(initial=0)) + 1
            at = next((d for d, size in enumerate(sizes) if size * n <= BINS), len(digits))
            if at == len(digits):
                digits.append(np.zeros(len(bins), np.int16))
                sizes.append(1)
            digits[at] += column.astype(np.int16) * sizes[at]
            self.digit.append((at, sizes[at], n))
            sizes[at] *= n
        for i, (_, below, n) in enumerate(self.digit):
            self.part[i, np.arange(BINS), np.arange(BINS) // below % n] = 1
        self.digit = np.array([d for d, _, _ in self.digit])
        if pairs and len(digits) % 2:
            digits.append(np.zeros(len(bins), np.int16))
        self.pairs = pairs
        self.codes = [a * BINS + b for a, b in zip(digits[::2], digits[1::2])] if pairs else digits

    def sums(self, weights: list[np.ndarray], rows: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        """Sums (slots, features, bins, weights) over the rows, each of which is in one of ``n`` slots."""
        cells = BINS * BINS if self.pairs else BINS
        tables, offset = np.empty((len(self.codes), len(weights), n * cells)), slots * cells
        for table, code in zip(tables, self.codes):
            cell = code[rows] + offset
            for k, w in enumerate(weights):
                table[k] = np.bincount(cell, w, n * cells)
        tables = tables.reshape(len(self.codes), len(weights) * n, cells)
        if self.pairs:
            both = tables.reshape(*tables.shape[:2], BINS, BINS)
            tables = np.stack([both.sum(3), both.sum(2)], 1).reshape(-1, len(weights) * n, BINS)
        each = tables[self.digit] @ self.part
        return each.reshape(-1, len(weights), n, BINS).transpose(2, 0, 3, 1)


def grow_alone(member: Member, keys: np.ndarray, labels: np.ndarray, bins: np.ndarray, start: float) -> Trees:
    """All trees of one member on a single block.

    Of two nodes with the same parent only the smaller one is added up; the other has the rest.
    """
    trees, bag = Trees.empty(member.rounds, member.depth), Bag(member, keys, labels, bins, start)
    tables = JointTables(bag.bins[:, bag.columns], len(bag.keys) >= 512 << member.depth)
    flat, first = np.ascontiguousarray(bag.bins).ravel(), np.arange(len(bag.keys)) * bins.shape[1]
    for tree in range(member.rounds):
        times, nodes = bag.seen(tree), np.zeros(1, np.int64)
        residuals = np.rint((bag.labels - bag.scores) * UNIT) * times
        place = np.zeros(len(times), np.int64)
        for level in range(member.depth):
            if len(nodes):
                slot = np.full(2**level, -1)
                if level:
                    # one of each two children, and their parents' sums
                    sizes = np.bincount(place[times > 0], minlength=2**level)[nodes].reshape(-1, 2)
                    small = np.arange(0, len(nodes), 2) + sizes.argmin(1)
                    parents = sums[np.searchsorted(before, nodes[::2] // 2)]
                else:
                    small = np.zeros(1, np.int64)
                slot[nodes[small]] = np.arange(len(small))
                slots = slot[place]
                rows = np.flatnonzero((slots >= 0) & (times > 0))
                found = tables.sums([residuals[rows], times[rows]], rows, slots[rows], len(small))
                if level:
                    sums = np.empty((len(nodes), *found.shape[1:]))
                    sums[small], sums[small ^ 1] = found, parents - found
                else:
                    sums = found
                before, nodes = nodes, split_nodes(trees, tree, member, level, nodes, best_splits(sums, bag.columns))
            node = place + (2**level - 1)
            place = 2 * place + (flat[first + trees.feature[tree][node]] > trees.cut[tree][node])
        bag.scores = bag.scores + trees.value[tree][place]
    return trees


# --------------------------------------------------------------------------- on Spark

BLOCK = "keys binary, labels binary, bins binary, scores binary"


def _read_block(row: dict) -> tuple[np.ndarray, ...]:
    keys, labels = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["labels"], np.float64)
    bins = np.frombuffer(row["bins"], np.uint8).reshape(len(keys), -1)
    return keys, labels, bins, np.frombuffer(row["scores"], np.float64)


def _bags(row: dict, members: list[Member], start: float) -> Iterator[Bag]:
    """The bag of every member in a block; stored scores lie end to end."""
    keys, labels, bins, scores = _read_block(row)
    at = 0
    for member in members:
        bag = Bag(member, keys, labels, bins, start)
        if len(scores):
            bag.scores = scores[at : at + len(bag.scores)]
        at += len(bag.scores)
        yield bag


def _grow_together(blocks: DataFrame, members: list[Member], start: float) -> list[Trees]:
    """All members over many blocks, one level of their current trees in each pass."""
    trees = [Trees.empty(m.rounds, m.depth) for m in members]
    stored = 0

    def recent(round_: int) -> list[Trees]:
        return [Trees(t.feature[stored : round_ + 1], t.cut[stored : round_ + 1], t.value[stored : round_ + 1]) for t in trees]

    for round_ in range(max(m.rounds for m in members)):
        active = {i: np.zeros(1, np.int64) for i, m in enumerate(members) if round_ < m.rounds}
        for level in range(max(m.depth for m in members)):
            active = {i: nodes for i, nodes in active.items() if len(nodes) and level < members[i].depth}
            if not active:
                break
            for i, found in _find_splits(blocks, members, start, recent(round_), stored, round_, level, active).items():
                active[i] = split_nodes(trees[i], round_, members[i], level, active[i], found)
        if round_ + 1 - stored == STORE_ROUNDS:
            blocks = checkpointed(_store_scores(blocks, members, start, recent(round_)))
            stored = round_ + 1
    return trees


def _store_scores(blocks: DataFrame, members: list[Member], start: float, trees: list[Trees]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bags = list(_bags(row, members, start))
                for bag, own in zip(bags, trees):
                    for tree in range(len(own.value)):
                        bag.add(own, tree)
                row["scores"] = np.concatenate([b.scores for b in bags]).tobytes()
                yield pa.RecordBatch.from_pylist([row], batch.schema)

    return blocks.mapInArrow(run, BLOCK)


def _find_splits(blocks: DataFrame, members: list[Member], start: float, trees: list[Trees], stored: int, round_: int, level: int,
                 active: dict[int, np.ndarray]) -> dict[int, Splits]:
    """The best split of every active node, from sums that tasks make and executors add up."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for i, bag in enumerate(_bags(row, members, start)):
                    if i in active:
                        for tree in range(round_ - stored):
                            bag.add(trees[i], tree)
                        part = bag.sums(trees[i], round_ - stored, round_, level, active[i])
                        total[i] = total[i] + part if i in total else part
        for i, part in total.items():
            for chunk in range(0, part.shape[1], CHUNK):
                data = np.ascontiguousarray(part[:, chunk : chunk + CHUNK]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([chunk], pa.int32()), pa.array([data])], names=["member", "chunk", "sums"])

    def best(key: tuple, rows: pa.Table) -> pa.Table:
        i, chunk = (k.as_py() for k in key)
        total = sum(np.frombuffer(s) for s in rows["sums"].to_pylist()).reshape(len(active[i]), -1, BINS, 2)
        found = best_splits(total, np.array(members[i].columns)[chunk : chunk + CHUNK])
        columns = [found.gain, found.feature.astype(np.int32), found.cut.astype(np.int32), *found.total.T, *found.left.T]
        n = len(found.gain)
        head = [np.full(n, i, np.int32), np.full(n, chunk, np.int32), np.arange(n, dtype=np.int32)]
        return pa.table([pa.array(c) for c in head + columns], names=names)

    names = ["member", "chunk", "node", "gain", "feature", "cut", "residuals", "weight", "left_residuals", "left_weight"]
    schema = ", ".join(f"{n} {'int' if i < 3 or n in ('feature', 'cut') else 'double'}" for i, n in enumerate(names))
    parts = blocks.mapInArrow(sums, "member int, chunk int, sums binary").groupBy("member", "chunk").applyInArrow(best, schema)
    rows = sorted(parts.collect(), key=lambda r: (r.member, r.node, -r.gain, r.chunk))
    found = {}
    for i in active:
        own: dict[int, tuple] = {}
        for r in rows:
            if r.member == i:
                own.setdefault(r.node, r)
        r = np.array([own[n][3:] for n in range(len(active[i]))], float)
        found[i] = Splits(r[:, 0], r[:, 1].astype(int), r[:, 2].astype(int), r[:, 3:5], r[:, 5:7])
    return found


def binned(columns: list[str], cuts: list[np.ndarray]) -> Callable[[pa.RecordBatch], np.ndarray]:
    """How to turn the feature columns of a batch into bins."""

    def bins(batch: pa.RecordBatch) -> np.ndarray:
        out = np.empty((batch.num_rows, len(columns)), np.uint8)
        for i, (name, cut) in enumerate(zip(columns, cuts)):
            out[:, i] = np.searchsorted(cut, batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False))
        return out

    return bins


def bin_limits(data: DataFrame, n: int, columns: list[str]) -> list[np.ndarray]:
    """The values between the bins of each column of ``data``, which has ``n`` rows and their _key."""
    sample = data.select(*columns) if n <= QUANTILE_ROWS else data.orderBy("_key").limit(QUANTILE_ROWS).select(*columns)
    return [_cut_points(v) for v in sample.toPandas().to_numpy(dtype=np.float64).T]


def to_blocks(data: DataFrame, columns: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of sessions: their _key, _label and bins."""
    to_bins = binned(columns, cuts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                arrays = [part.column("_key").to_numpy(), part.column("_label").to_numpy(), to_bins(part)]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in arrays] + [pa.array([b""])], names=["keys", "labels", "bins", "scores"])

    return data.mapInArrow(run, BLOCK)


def send_block(blocks: DataFrame) -> Broadcast | None:
    """Keys, labels and bins of all sessions, at most one block of them, for every task; None if there are none."""
    parts = [_read_block(r.asDict())[:3] for r in blocks.collect()]
    return blocks.sparkSession.sparkContext.broadcast(tuple(np.concatenate(p) for p in zip(*parts))) if parts else None


@dataclass
class BoostedTrees:
    """The mean of boosted members; ``fit`` draws features for those that name none.

    ``column_share`` is the part of the features that such a member sees. ``rows`` gives the number
    of sessions drawn for a member, in place of its share.
    """

    members: list[Member]
    column_share: float = 1.0
    rows: int | None = None
    columns: list[str] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0
    trees: list[Trees] = field(default_factory=list)

    def fit(self, df: DataFrame, columns: list[str]) -> BoostedTrees:
        """``df`` has id, label and the feature columns, without nulls in id and label."""
        self.columns = list(columns)
        key = F.xxhash64("id").alias("_key")
        data = df.select(key, F.col("label").cast("double").alias("_label"), *columns).persist()
        n, mean = data.agg(F.count("*"), F.avg("_label")).first()
        # rounded, so that it doesn't depend on the order of adding up
        self.start = round(mean or 0.0, 9)
        self.cuts = bin_limits(data, n, columns)
        draw = []
        for i, m in enumerate(self.members):
            k = max(1, round(self.column_share * len(columns)))
            own = m.columns or tuple(sorted(random.Random(m.seed * 7919 + i).sample(range(len(columns)), k)))
            draw.append(replace(m, columns=own, share=self.rows / max(n, 1) if self.rows else m.share))
        self.members = draw
        blocks = to_blocks(data, self.columns, self.cuts)
        try:
            if n <= BLOCK_ROWS:
                self.trees = self._fit_alone(df.sparkSession, blocks)
            else:
                self.trees = _grow_together(blocks.persist(), self.members, self.start)
        finally:
            blocks.unpersist()
            data.unpersist()
        return self

    def _fit_alone(self, spark: SparkSession, blocks: DataFrame) -> list[Trees]:
        """Members spread over tasks that each get all sessions, at most one block of them."""
        block = send_block(blocks)
        if block is None:
            return [Trees.empty(m.rounds, m.depth) for m in self.members]
        members, start = self.members, self.start

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in batch.column("id").to_pylist():
                    trees = grow_alone(members[i], *block.value, start)
                    yield _tree_rows([(i, trees)])

        rows = spark.range(0, len(members), 1, len(members)).mapInArrow(run, TREES).collect()
        block.unpersist()
        return [_read_trees(r) for r in sorted(rows, key=lambda r: r.member)]

    def member_predictions(self, df: DataFrame, name: str = "predictions") -> DataFrame:
        """``df`` with an array of what each member predicts."""
        return self._predict(df, name, False)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with prediction, the mean over the members."""
        return self._predict(df.drop("prediction"), "prediction", True)

    def _predict(self, df: DataFrame, name: str, mean: bool) -> DataFrame:
        # all members in one step: their arrays are sent out once, and every batch walks all trees
        model = df.sparkSession.sparkContext.broadcast(self.trees)
        to_bins, start = binned(self.columns, self.cuts), self.start
        schema = StructType(list(df.schema.fields)).add(name, DoubleType() if mean else ArrayType(DoubleType()))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    bins = to_bins(part)
                    each = np.stack([start + t.predict(bins) for t in model.value], 1)
                    result = pa.array(each.mean(1)) if mean else pa.array(list(each), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, result], names=schema.names)

        return df.mapInArrow(run, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The model as a table, one row for each member."""
        rows = _tree_rows(list(enumerate(self.trees))).to_pylist()
        return spark.createDataFrame([(*r.values(), self.start, self.columns, [c.tolist() for c in self.cuts]) for r in rows], f"{TREES}, start double, columns array<string>, cuts array<array<double>>")

    @classmethod
    def from_table(cls, table: DataFrame) -> BoostedTrees:
        rows = table.orderBy("member").collect()
        model = cls([Member(depth=r.depth) for r in rows], columns=list(rows[0].columns), cuts=[np.array(c, float) for c in rows[0].cuts], start=rows[0].start)
        model.trees = [_read_trees(r) for r in rows]
        return model


TREES = "member int, depth int, feature binary, cut binary, value binary"


def _tree_rows(trees: list[tuple[int, Trees]]) -> pa.RecordBatch:
    columns = [[i for i, _ in trees], [t.value.shape[1].bit_length() - 1 for _, t in trees]]
    arrays = [pa.array(c, pa.int32()) for c in columns] + [pa.array([getattr(t, f).tobytes() for _, t in trees], pa.binary()) for f in ("feature", "cut", "value")]
    return pa.RecordBatch.from_arrays(arrays, names=["member", "depth", "feature", "cut", "value"])


def _read_trees(row) -> Trees:
    nodes = 2**row.depth - 1
    kinds = ((row.feature, np.int32, nodes), (row.cut, np.uint8, nodes), (row.value, np.float64, nodes + 1))
    return Trees(*(np.frombuffer(data, kind).reshape(-1, width) for data, kind, width in kinds))


def _cut_points(values: np.ndarray) -> np.ndarray:
    """At most BINS - 1 values that separate bins of about equally many sessions."""
    values = np.sort(values[np.isfinite(values)])
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return (distinct[1:] + distinct[:-1]) / 2
    places = (np.arange(1, BINS) * len(values)) // BINS
    return np.unique(values[places])
