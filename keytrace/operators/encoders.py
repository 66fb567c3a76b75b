"""Label-aware encoders: describe a session by the score classes it most resembles.

Fitting learns a small profile per score class from labelled sessions (a handful of
numbers per class; the number of classes is bounded by the score grid). Encoding is
then row-local: every class's statistic is a Column expression over the session's
own counts with the profile as literals, and classes are ranked by sorting a small
array inside the row. Sessions are never paired with classes by a join, and unlabelled
or test sessions are encoded the same way as training sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statistics are compared after rounding to this many decimals, ties to the lower score.
RANK_DECIMALS = 9


@dataclass
class ClassProfile:
    """Per-class proportions of count columns: {score: [p_1, ..., p_m]} (None if a class sums to 0)."""

    columns: list[str]
    proportions: dict[float, list[float | None]]
    totals: dict[float, list[int]]
    sizes: dict[float, int]

    @property
    def scores(self) -> list[float]:
        return sorted(self.proportions)


def fit_class_profile(labelled: DataFrame, columns: list[str], smooth: int = 0) -> ClassProfile:
    """Sum each count column per score class (adding ``smooth`` per session) and normalise.

    ``labelled`` holds one row per labelled session with ``score`` and the count columns.
    """
    rows = (
        labelled.groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[(F.sum(F.coalesce(F.col(c), F.lit(0))) + F.count(F.lit(1)) * smooth).alias(c) for c in columns],
        )
        .collect()
    )
    props, totals, sizes = {}, {}, {}
    for r in rows:
        tot = [int(r[c]) for c in columns]
        s = sum(tot)
        props[float(r["score"])] = [t / s if s > 0 else None for t in tot]
        totals[float(r["score"])] = tot
        sizes[float(r["score"])] = int(r["_n"])
    return ClassProfile(columns, props, totals, sizes)


def with_chisq_fits(df: DataFrame, profile: ClassProfile, obs_offset: int = 0, out: str = "fits") -> DataFrame:
    """Add ``out``: array of struct(last, key, score, statistic) per class, sorted best fit first.

    O_j = count_j + obs_offset, E_j = p_j * sum(O). statistic = sum of (O_j - E_j)^2 / E_j
    over terms with E_j > 0; a term with E_j = 0 and O_j = 0 adds 0; E_j = 0 with
    O_j > 0 (or a class with no profile) puts the class after all others, there by score.
    """
    obs_names = [f"_obs{j}" for j in range(len(profile.columns))]
    df = df.withColumns(
        {
            o: F.coalesce(F.col(c), F.lit(0)).cast("double") + F.lit(float(obs_offset))
            for o, c in zip(obs_names, profile.columns)
        }
    )
    df = df.withColumn("_obs_total", sum((F.col(o) for o in obs_names[1:]), F.col(obs_names[0])))
    total = F.col("_obs_total")
    items = []
    for score in profile.scores:
        props = profile.proportions[score]
        terms, bad = [], F.lit(props[0] is None)
        for o, p in zip(obs_names, props):
            p = 0.0 if p is None else p
            oc = F.col(o)
            if p > 0:
                e = total * F.lit(p)
                terms.append(F.when(total > 0, (oc - e) * (oc - e) / e).otherwise(F.lit(0.0)))
                bad = bad | ((total <= 0) & (oc > 0))
            else:
                bad = bad | (oc > 0)
        stat = sum(terms[1:], terms[0]) if terms else F.lit(0.0)
        items.append(
            F.struct(
                bad.alias("last"),
                F.when(bad, 0.0).otherwise(F.round(stat, RANK_DECIMALS)).alias("key"),
                F.lit(score).alias("score"),
                stat.alias("statistic"),
            )
        )
    return df.withColumn(out, F.array_sort(F.array(*items))).drop(*obs_names, "_obs_total")


def ranked_scores(sorted_fits: Column) -> Column:
    """Class scores in rank order (best first)."""
    return F.transform(sorted_fits, lambda x: x["score"])


def mean_of_ranks(ranked: Column, ranks: list[int], need_all: bool) -> Column:
    """Mean of the scores at 1-based ``ranks`` (a rank may repeat). With ``need_all`` NULL if a
    rank is missing; otherwise the mean over the ranks that exist."""
    vals = [F.get(ranked, r - 1) for r in ranks]
    if need_all:
        s = vals[0]
        for v in vals[1:]:
            s = s + v
        return F.when(F.size(ranked) >= max(ranks), s / len(ranks))
    present = [F.when(v.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vals]
    num, den = F.coalesce(vals[0], F.lit(0.0)), present[0]
    for v, p in zip(vals[1:], present[1:]):
        num, den = num + F.coalesce(v, F.lit(0.0)), den + p
    return F.when(den > 0, num / den)


@dataclass
class MomentProfile:
    """Per-class mean and population deviation of each count column: {score: [(mean, sd), ...]}."""

    columns: list[str]
    moments: dict[float, list[tuple[float, float]]]
    sizes: dict[float, int]

    @property
    def scores(self) -> list[float]:
        return sorted(self.moments)


def fit_moment_profile(labelled: DataFrame, columns: list[str]) -> MomentProfile:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}")]
    rows = labelled.groupBy("score").agg(*aggs).collect()
    moments, sizes = {}, {}
    for r in rows:
        moments[float(r["score"])] = [(r[f"_m{i}"], r[f"_s{i}"]) for i in range(len(columns))]
        sizes[float(r["score"])] = int(r["_n"])
    return MomentProfile(columns, moments, sizes)


def zscore_rank_means(profile: MomentProfile, top: int = 3) -> list[Column]:
    """For each column, the mean score of the ``top`` classes closest in |x - mean| / sd.

    With sd = 0 the distance is 0 when x equals the mean; otherwise the class ranks
    after all classes with a finite distance. Distances are compared after rounding,
    ties to the lower score.
    """
    # as SQL text: a column object for every class and length would take seconds to build
    out = []
    for i, c in enumerate(profile.columns):
        x, items = f"CAST(`{c}` AS DOUBLE)", []
        for score in profile.scores:
            mean, sd = (0.0 if v is None else float(v) for v in profile.moments[score][i])
            if sd > 0:
                z, last = f"abs({x} - {mean!r}D) / {sd!r}D", "false"
            else:
                z, last = "0D", f"coalesce({x} != {mean!r}D, true)"
            items.append(f"struct({last} AS last, round({z}, {RANK_DECIMALS}) AS key, {score!r}D AS score)")
        nearest = f"slice(array_sort(array({', '.join(items)})), 1, {top})"
        out.append(F.expr(f"aggregate({nearest}, 0D, (total, x) -> total + x.score) / least({top}, {len(items)})"))
    return out
