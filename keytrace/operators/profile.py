"""Table profiling: exact quartiles, column descriptions, histograms, top-k.

All of these run as distributed aggregates; what reaches the driver is bounded by
the number of columns, bins or requested rows, never by the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets per refinement pass of the exact quantile search.
QUANTILE_BUCKETS = 1024


def long_format(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """(column, value) rows, one per input row and column (the unpivot of ``cols``)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
        ).alias("cv")
    ).select("cv.column", "cv.value")


def exact_integer_quantiles(long: DataFrame, probs: list[float]) -> dict[str, dict[float, float]]:
    """Exact quantiles (linear interpolation at position (n - 1) * p) of integer columns.

    ``long`` holds (column, value) with integer values. The order statistics needed
    are found by narrowing a value interval per target rank: each pass counts values
    per equal-width bucket of every open interval in one aggregate job, so no task
    holds more than bucket counts. Integer values converge in about
    log_1024(range) passes.
    """
    vals = long.where(F.col("value").isNotNull()).select("column", F.col("value").cast("long").alias("value"))
    stats = {
        r["column"]: (r["n"], r["lo"], r["hi"])
        for r in vals.groupBy("column").agg(F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    }
    # target ranks (0-based) per column
    targets: dict[tuple[str, int], list] = {}
    for c, (n, lo, hi) in stats.items():
        for p in probs:
            pos = (n - 1) * p
            for r in {math.floor(pos), math.ceil(pos)}:
                targets[(c, r)] = [lo, hi, 0]  # interval [a, b] and count of values below a
    spark = long.sparkSession
    found: dict[tuple[str, int], int] = {}
    while len(found) < len(targets):
        open_t = [(c, r, a, b, below) for (c, r), (a, b, below) in targets.items() if (c, r) not in found]
        for c, r, a, b, _ in open_t:
            if a == b:
                found[(c, r)] = a
        open_t = [t for t in open_t if (t[0], t[1]) not in found]
        if not open_t:
            break
        rows = [(c, r, a, b, max(1, -(-(b - a + 1) // QUANTILE_BUCKETS))) for c, r, a, b, _ in open_t]
        # one row per open target: small, bounded by (columns x probabilities)
        tgt = spark.createDataFrame(rows, "column string, rank long, a long, b long, width long")
        counts = (
            vals.join(F.broadcast(tgt), "column")
            .where((F.col("value") >= F.col("a")) & (F.col("value") <= F.col("b")))
            .groupBy("column", "rank", ((F.col("value") - F.col("a")) / F.col("width")).cast("long").alias("bucket"))
            .count()
            .collect()
        )
        per: dict[tuple[str, int], dict[int, int]] = {}
        for row in counts:
            per.setdefault((row["column"], row["rank"]), {})[row["bucket"]] = row["count"]
        for c, r, a, b, width in rows:
            below = targets[(c, r)][2]
            acc = below
            for bucket in sorted(per.get((c, r), {})):
                cnt = per[(c, r)][bucket]
                if acc + cnt > r:
                    na = a + bucket * width
                    targets[(c, r)] = [na, min(b, na + width - 1), acc]
                    if width == 1:
                        found[(c, r)] = na
                    break
                acc += cnt
    out: dict[str, dict[float, float]] = {}
    for c, (n, _, _) in stats.items():
        out[c] = {}
        for p in probs:
            pos = (n - 1) * p
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = found[(c, lo_r)], found[(c, hi_r)]
            out[c][p] = v_lo + (v_hi - v_lo) * (pos - lo_r)
    return out


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sd, min, q25, q50, q75, max of each integer column; exact quartiles."""
    long = long_format(df, cols, "long")
    base = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )
    qs = exact_integer_quantiles(long, [0.25, 0.5, 0.75])
    rows = [(c, float(v[0.25]), float(v[0.5]), float(v[0.75])) for c, v in qs.items()]
    quart = df.sparkSession.createDataFrame(rows, "column string, q25 double, q50 double, q75 double")
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    return (
        order.join(base, "column", "left")
        .join(quart, "column", "left")
        .orderBy("_o")
        .select("column", "count", "mean", "sd", "min", "q25", "q50", "q75", "max")
    )


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, n_distinct, most frequent value (ties to the smallest) and its frequency per column."""
    counts = long_format(df, cols, "string").where(F.col("value").isNotNull()).groupBy("column", "value").count()
    summary = counts.groupBy("column").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("n_distinct"), F.max("count").alias("freq")
    )
    top = (
        counts.join(summary.select("column", "freq"), "column")
        .where(F.col("count") == F.col("freq"))
        .groupBy("column")
        .agg(F.min("value").alias("top"))
    )
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    return (
        order.join(summary, "column", "left")
        .join(top, "column", "left")
        .orderBy("_o")
        .select(
            "column",
            F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            "top",
            F.col("freq").cast("long").alias("freq"),
        )
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """(bin, lower, upper, n) over [min, max] in ``bins`` equal bins; the last bin holds the max."""
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    spark = values.sparkSession
    if lo is None:
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = values.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).count()
    edges = spark.createDataFrame(
        [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)], "bin int, lower double, upper double"
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n_sessions"))
        .orderBy("bin")
    )
