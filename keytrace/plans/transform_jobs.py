"""Jobs applying the feature transforms to session features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.operators import features as fb
from keytrace.operators import transforms as tr
from keytrace.plans import session_features as sfq
from keytrace.plans.profiles import labels
from keytrace.sources.tables import test_logs, train_logs

CURSOR_COLUMNS = ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep", "average_cp"]


def _long(df: DataFrame, cols: dict, name: str = "feature", value: str = "value", extra: dict | None = None) -> DataFrame:
    items = []
    for k, v in cols.items():
        fields = [F.lit(k).alias(name), v.alias(value)]
        for ek, ev in (extra or {}).get(k, {}).items():
            fields.append(ev.alias(ek))
        items.append(F.struct(*fields))
    return df.select("id", F.explode(F.array(*items)).alias("x")).select("id", "x.*")


def standard_scale(spark: SparkSession, base: str, with_mean: bool = False) -> DataFrame:
    """Each cursor feature divided by its population deviation over training sessions."""
    t = fb.session_features(train_logs(spark, base), [fb.cursor_block()])
    fit = tr.fit_scale(t, CURSOR_COLUMNS)
    scaled = tr.scale_columns(fit, with_mean)
    items = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("raw"), scaled[c].alias("scaled"))
        for c in CURSOR_COLUMNS
    ]
    return t.select("id", F.explode(F.array(*items)).alias("x")).select("id", "x.*")


def polynomial_expand(spark: SparkSession, base: str) -> DataFrame:
    """The four cursor step features expanded into all terms of degree one and two."""
    t = fb.session_features(train_logs(spark, base), [fb.cursor_block()])
    terms = tr.polynomial_terms(CURSOR_COLUMNS[:4])
    items = [F.struct(F.lit(n).alias("term"), c.alias("value")) for n, c in terms]
    return t.select("id", F.explode(F.array(*items)).alias("x")).select("id", "x.*")


def spline_expand(spark: SparkSession, base: str) -> DataFrame:
    """Four quadratic B-spline values per cursor feature, knots fitted on training sessions,
    applied to training and test sessions."""
    train = fb.session_features(train_logs(spark, base), [fb.cursor_block()])
    fit = tr.fit_splines(train, CURSOR_COLUMNS)
    both = train.unionByName(fb.session_features(test_logs(spark, base), [fb.cursor_block()]))
    items = []
    for c in CURSOR_COLUMNS:
        for j, b in enumerate(tr.spline_columns(c, fit[c])):
            items.append(F.struct(F.lit(c).alias("feature"), F.lit(j).alias("basis"), b.alias("value")))
    return both.select("id", F.explode(F.array(*items)).alias("x")).select("id", "x.*")


def power_transform_label(spark: SparkSession, base: str) -> DataFrame:
    """Yeo-Johnson transform of the clean scores with maximum-likelihood lambda, standardised,
    and its exact inverse."""
    lab = labels(spark, base)
    pt = tr.fit_power_transform(lab, "score")
    z = pt.forward(F.col("score"))
    return lab.select("id", "score", z.alias("transformed"), F.lit(pt.lam).alias("lambda")).withColumn(
        "restored", pt.inverse(F.col("transformed"))
    )


# --------------------------------------------------------------------------- reference SQL

STANDARD_SCALE_SQL = (
    f"WITH c AS ({sfq.CURSOR_FEATURES_SQL}),\n"
    + "s AS (SELECT "
    + ", ".join(f"coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in CURSOR_COLUMNS)
    + " FROM c)\n"
    + "\nUNION ALL\n".join(f"SELECT id, '{c}' AS feature, {c} AS raw, {c} / s_{c} AS scaled FROM c, s" for c in CURSOR_COLUMNS)
)

_P4 = CURSOR_COLUMNS[:4]
POLYNOMIAL_EXPAND_SQL = f"WITH c AS ({sfq.CURSOR_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    [f"SELECT id, '{a}' AS term, {a} AS value FROM c" for a in _P4]
    + [f"SELECT id, '{a}^2', {a} * {a} FROM c" for a in _P4]
    + [f"SELECT id, '{a}*{b}', {a} * {b} FROM c" for i, a in enumerate(_P4) for b in _P4[i + 1:]]
)


def _uniform_bspline_sql(u: str) -> str:
    """Closed form of the uniform quadratic B-spline at offset u (in knot spacings)."""
    return (
        f"CASE WHEN {u} >= 0 AND {u} < 1 THEN {u} * {u} / 2 WHEN {u} >= 1 AND {u} < 2 "
        f"THEN (-2 * {u} * {u} + 6 * {u} - 3) / 2 WHEN {u} >= 2 AND {u} < 3 THEN (3 - {u}) * (3 - {u}) / 2 ELSE 0 END"
    )


_TEST_CURSOR = sfq.CURSOR_FEATURES_SQL.replace("train_logs", "test_logs")

SPLINE_EXPAND_SQL = (
    f"WITH tr AS ({sfq.CURSOR_FEATURES_SQL}), te AS ({_TEST_CURSOR}), a AS (SELECT * FROM tr UNION ALL SELECT * FROM te),\n"
    + "r AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in CURSOR_COLUMNS)
    + " FROM tr),\n"
    + "l AS ("
    + "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS feature, {c} AS x, lo_{c} AS lo, hi_{c} AS hi FROM a, r" for c in CURSOR_COLUMNS
    )
    + "),\n"
    + "k AS (SELECT id, feature, x, lo, hi, (hi - lo) / 2 AS h, greatest(lo, least(hi, x)) AS xc, b FROM l, range(0, 4) t(b))\n"
    + "SELECT id, feature, CAST(b AS INT) AS basis, CASE WHEN x IS NULL OR hi <= lo THEN NULL ELSE "
    + _uniform_bspline_sql("((xc - (lo - 2 * h)) / h - b)")
    + " END AS value FROM k"
)
