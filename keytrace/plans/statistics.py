"""Statistical studies of session features against the essay score.

Correlation matrices, per-feature correlations with the score, a sweep over powers
of the score, a Pearson test, and ordinary least squares. The feature tables are
distributed; only pair sums and small matrices reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.operators import features as fb
from keytrace.operators import stats as st
from keytrace.plans import encodings as encq
from keytrace.plans import session_features as sfq
from keytrace.plans.profiles import labels
from keytrace.sources.tables import train_logs

ACTIVITY_TIME_COLUMNS = [f"at_{s}" for _, s in fb.ACTIVITY_CATEGORIES]
CURSOR_COLUMNS = ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep", "average_cp"]


def _feature_table(spark: SparkSession, base: str, blocks: list[fb.FeatureBlock]) -> DataFrame:
    return fb.session_features(train_logs(spark, base), blocks)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations between the activity-time and cursor features, pairwise complete."""
    t = _feature_table(spark, base, [fb.activity_time_block(), fb.cursor_block()])
    return st.correlation_matrix(t, ACTIVITY_TIME_COLUMNS + CURSOR_COLUMNS)


LABEL_CORRELATION_BLOCKS = [
    fb.cursor_block,
    fb.word_count_block,
    fb.activity_counts_block,
    fb.activity_time_block,
    fb.text_flags_block,
    fb.key_flags_block,
    fb.event_combo_block,
]


def label_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each session feature with the score over labelled sessions."""
    t = _feature_table(spark, base, [b() for b in LABEL_CORRELATION_BLOCKS]).join(labels(spark, base), "id")
    cols = [c for c in t.columns if c not in ("id", "score")]
    return st.label_correlations(t, cols)


def label_power_sweep(spark: SparkSession, base: str) -> DataFrame:
    """For p = 0.1 .. 4.4: 1 + sum of correlations of the 15 raw word-length counts with score^p."""
    raw = encq._raw_word_lengths(spark, base).join(labels(spark, base), "id")
    powers = F.array(*[F.lit(k / 10) for k in range(1, 45)])
    swept = raw.select("*", F.explode(powers).alias("p")).withColumn("target", F.pow("score", F.col("p")))
    aggs = []
    for c in encq.RAW_WORD_COLUMNS:
        _, r = st.guarded_corr(F.col(c), F.col("target"))
        aggs.append(F.coalesce(r, F.lit(0.0)))
    total = sum(aggs[1:], aggs[0]) + F.lit(1.0)
    return swept.groupBy("p").agg(total.alias("total")).orderBy("p")


def _volume_with_labels(spark: SparkSession, base: str) -> DataFrame:
    return _feature_table(spark, base, [fb.volume_block()]).join(labels(spark, base), "id")


def pearson_test(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of log max word count with score, with its two-sided t-test p-value."""
    t = _volume_with_labels(spark, base)
    n_col, r_col = st.guarded_corr(F.col("ln_max_word_count"), F.col("score"))
    row = t.agg(n_col.alias("n"), r_col.alias("r")).first()
    n, r = int(row["n"]), row["r"]
    p = None
    if r is not None and n >= 3:
        if abs(r) >= 1.0:
            p = 0.0
        else:
            p = st.t_two_sided_p(r * ((n - 2) / (1 - r * r)) ** 0.5, n - 2)
    else:
        r = None
    return spark.createDataFrame([(n, r, p)], "n long, r double, p_value double")


def ols_summary(spark: SparkSession, base: str, features: tuple[str, ...] = ("cp_sum_backstep", "wc_max")) -> DataFrame:
    """OLS of score on session features, with coefficient inference and fit statistics."""
    t = _feature_table(spark, base, [fb.cursor_block(), fb.word_count_block()]).join(labels(spark, base), "id")
    return ols_table(spark, t, list(features), reduce=False)


def ols_table(spark: SparkSession, table: DataFrame, features: list[str], label: str = "score", reduce: bool = True) -> DataFrame:
    fit = st.ols_fit(table, features, label, reduce)
    rows = [
        (term, fit["coef"][i], fit["std_err"][i], fit["t"][i], fit["p_value"][i], fit["n"], fit["r2"],
         fit["adj_r2"], fit["f_stat"], fit["aic"], fit["bic"])
        for i, term in enumerate(fit["terms"])
    ]
    schema = ("term string, coef double, std_err double, t double, p_value double, n long, r2 double, "
              "adj_r2 double, f_stat double, aic double, bic double")
    return spark.createDataFrame(rows, schema)


def linear_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of score on ln_max_word_count with in-sample R squared."""
    t = _volume_with_labels(spark, base).where(F.col("ln_max_word_count").isNotNull())
    x, y = F.col("ln_max_word_count"), F.col("score")
    row = t.agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"), F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"), F.var_pop(y).alias("vy"),
    ).first()
    n = int(row["n"])
    if n < 2 or not row["vx"] or row["vx"] <= 0:
        return spark.createDataFrame([(n, row["my"], None, None)], "n long, intercept double, slope double, r2 double")
    slope = row["cxy"] / row["vx"]
    intercept = row["my"] - slope * row["mx"]
    r2 = (row["cxy"] ** 2) / (row["vx"] * row["vy"]) if row["vy"] and row["vy"] > 0 else None
    return spark.createDataFrame([(n, intercept, slope, r2)], "n long, intercept double, slope double, r2 double")


def linear_feature_study(spark: SparkSession, base: str) -> DataFrame:
    """The 28-column linear preset joined with scores: correlation matrix rows and an OLS fit.

    Rows are (section, term_a, term_b, value): 'corr' rows hold pairwise correlations,
    'ols' rows the coefficient of each term.
    """
    from keytrace.plans.presets import linear_preset

    table = linear_preset(spark, base).join(labels(spark, base), "id")
    cols = [c for c in table.columns if c not in ("id", "score")]
    corr = st.correlation_matrix(table, cols + ["score"]).select(
        F.lit("corr").alias("section"), F.col("feature_a").alias("term_a"), F.col("feature_b").alias("term_b"),
        F.col("r").alias("value"),
    )
    fit = st.ols_fit(table, cols)
    ols = spark.createDataFrame(
        [("ols", t, None, c) for t, c in zip(fit["terms"], fit["coef"])],
        "section string, term_a string, term_b string, value double",
    )
    return corr.unionByName(ols)


# --------------------------------------------------------------------------- reference SQL

_LABELS = encq._LABELS


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"count(*) FILTER (WHERE {both}) AS n, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND stddev_samp({a}) FILTER (WHERE {both}) > 0 AND stddev_samp({b}) FILTER (WHERE {both}) > 0 "
        f"THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / (stddev_samp({a}) FILTER (WHERE {both}) "
        f"* stddev_samp({b}) FILTER (WHERE {both})) END AS r"
    )


CORRELATION_MATRIX_SQL = (
    f"WITH a AS ({sfq.ACTIVITY_TIME_SQL}), c AS ({sfq.CURSOR_FEATURES_SQL}), t AS (SELECT * FROM a JOIN c USING (id))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS feature_a, '{y}' AS feature_b, {_corr_sql(x, y)} FROM t"
        for x in ACTIVITY_TIME_COLUMNS + CURSOR_COLUMNS
        for y in ACTIVITY_TIME_COLUMNS + CURSOR_COLUMNS
    )
)

_LABEL_CORR_COLUMNS = (
    CURSOR_COLUMNS
    + ["wc_changing_nsteps", "wc_step_count", "wc_max", "wc_change_stat", "interaction"]
    + [f"ac_{s}" for _, s in fb.ACTIVITY_CATEGORIES]
    + ACTIVITY_TIME_COLUMNS
    + [f"tc_{i}" for i in range(1, 6)]
    + ["ue_1", "ue_2", "ue_3", "media_key", "all_keys_match"]
)

LABEL_CORRELATIONS_SQL = (
    f"""WITH f1 AS ({sfq.CURSOR_FEATURES_SQL}), f2 AS ({sfq.WORD_COUNT_FEATURES_SQL}), f3 AS ({sfq.ACTIVITY_COUNTS_SQL}),
f4 AS ({sfq.ACTIVITY_TIME_SQL}), f5 AS ({sfq.TEXT_FLAGS_SQL}), f6 AS ({sfq.KEY_FLAGS_SQL}), f7 AS ({sfq.EVENT_COMBO_SQL}),
{_LABELS},
t AS (SELECT * FROM f1 JOIN f2 USING (id) JOIN f3 USING (id) JOIN f4 USING (id) JOIN f5 USING (id)
      JOIN f6 USING (id) JOIN f7 USING (id) JOIN lab USING (id))
"""
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, {_corr_sql(c, 'score')} FROM t" for c in _LABEL_CORR_COLUMNS)
)

LABEL_POWER_SWEEP_SQL = (
    f"""WITH c AS ({encq.RAW_WORD_LENGTHS_SQL}), {_LABELS},
t AS (SELECT c.*, p / 10.0 AS p, pow(lab.score, p / 10.0) AS target FROM c JOIN lab USING (id), range(1, 45) r(p))
SELECT p, 1.0 + """
    + " + ".join(f"coalesce(CASE WHEN stddev_samp(n_{k}) > 0 AND stddev_samp(target) > 0 AND count(*) >= 2 "
                 f"THEN covar_samp(n_{k}, target) / (stddev_samp(n_{k}) * stddev_samp(target)) END, 0)"
                 for k in range(1, 16))
    + " AS total FROM t GROUP BY p ORDER BY p"
)

LINEAR_REGRESSION_SQL = f"""
WITH v AS ({sfq.VOLUME_FEATURES_SQL}), {_LABELS},
t AS (SELECT ln_max_word_count AS x, score AS y FROM v JOIN lab USING (id) WHERE ln_max_word_count IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) ELSE avg(y) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND count(*) >= 2 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 AND count(*) >= 2
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM t
"""
