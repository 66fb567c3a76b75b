"""How far the columns of two tables have drifted apart."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
RISK = 0.05  # of flagging any column at all if nothing has changed


def _counts(table: DataFrame, columns: list[str], cuts: list[np.ndarray], side: int) -> DataFrame:
    """For each column and bin (-1: null) the number, distances from the middle cut, and extremes of its values."""
    names = ["side", "feature", "bin", "n", "sum", "squares", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(columns), BINS + 1, 5))
        total[:, :, 3:] = np.inf, -np.inf
        for batch in batches:
            for i, cut in enumerate(cuts):
                x = batch.column(i).to_numpy(zero_copy_only=False)
                known = ~np.isnan(x)
                place = np.where(known, np.searchsorted(cut, np.where(known, x, 0)), BINS)
                away = np.where(known, x - (cut[len(cut) // 2] if len(cut) else 0), 0)
                for k, w in enumerate((None, away, away**2)):
                    total[i, :, k] += np.bincount(place, w, BINS + 1)
                np.minimum.at(total[i, :, 3], place[known], x[known])
                np.maximum.at(total[i, :, 4], place[known], x[known])
        feature, place = np.nonzero(total[:, :, 0])
        columns_ = [np.full(len(feature), side, np.int32), feature.astype(np.int32), np.where(place == BINS, -1, place).astype(np.int32), *total[feature, place].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns_], names=names)

    schema = ", ".join(f"{n} {'int' if i < 3 else 'double'}" for i, n in enumerate(names))
    return table.select(*[F.col(f"`{c}`").cast("double") for c in columns]).mapInArrow(run, schema)


def drift_report(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Mean, population deviation and null share of each column in both tables, and whether it drifted.

    One pass over each table counts all columns in shared bins. A column drifted if the largest gap
    between its two distribution functions, nulls coming first, is wider than chance allows for
    tables of these sizes, with the risk of a false alarm shared among the columns.
    """
    spark = before.sparkSession
    points = before.select(*[F.col(f"`{c}`").cast("double").alias(str(i)) for i, c in enumerate(columns)])
    quantiles = points.approxQuantile([str(i) for i in range(len(columns))], [k / BINS for k in range(1, BINS)], 0.001)
    cuts = [np.unique(np.array(q, float)) for q in quantiles]
    counted = _counts(before, columns, cuts, 0).union(_counts(after, columns, cuts, 1)).groupBy("side", "feature", "bin")
    rows = counted.agg(*[F.sum(c) for c in ("n", "sum", "squares")], F.min("low"), F.max("high")).collect()
    found = np.zeros((2, len(columns), BINS + 1, 5))
    found[..., 3:] = np.inf, -np.inf
    for side, feature, place, *values in rows:
        found[side, feature, place + 1] = values  # nulls come first
    out = []
    for i, name in enumerate(columns):
        sides, sizes = found[:, i], found[:, i, :, 0].sum(1)
        middle = cuts[i][len(cuts[i]) // 2] if len(cuts[i]) else 0.0
        stats = []
        for part, size in zip(sides, sizes):
            n = part[1:, 0].sum()
            low, high = part[1:, 3].min(), part[1:, 4].max()
            mean = part[1:, 1].sum() / n if n else None
            deviation = None if not n else 0.0 if low == high else math.sqrt(max(part[1:, 2].sum() / n - mean**2, 0.0))
            stats.append((None if not n else float(low if low == high else mean + middle), deviation, float(part[0, 0] / size) if size else None))
        gap, allowed = 0.0, np.inf
        if sizes.all():
            gap = np.abs(np.diff(sides[:, :, 0].cumsum(1) / sizes[:, None], axis=0)).max()
            allowed = math.sqrt(-math.log(RISK / len(columns) / 2) / 2 * sizes.sum() / sizes.prod())
        out.append((name, stats[0][0], stats[1][0], stats[0][1], stats[1][1], stats[0][2], stats[1][2], bool(gap > allowed and stats[0] != stats[1])))
    schema = "feature string, train_mean double, test_mean double, train_sd double, test_sd double, train_null_share double, test_null_share double, drifted boolean"
    return spark.createDataFrame(out, schema)
