"""Jobs for the label-aware session encoders.

Profiles are learned from sessions that have logs and one good label; every session
with logs is encoded. Each ``*_SQL`` constant restates the result in SQL (pairing
sessions with classes explicitly, which is fine for a small check run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrace.operators import encoders as enc
from keytrace.operators import features as fb
from keytrace.plans import session_features as sfq
from keytrace.plans.profiles import labels
from keytrace.sources.tables import train_logs

BAND_NAMES = ["one", "two", "three", "four", "five"]
ACTIVITY_COUNT_COLUMNS = [f"ac_{s}" for _, s in fb.ACTIVITY_CATEGORIES]
WORD_LENGTHS = 15
RAW_WORD_COLUMNS = [f"n_{k}" for k in range(1, WORD_LENGTHS + 1)]


def _features(spark: SparkSession, base: str, blocks: list[fb.FeatureBlock]) -> DataFrame:
    return fb.session_features(train_logs(spark, base), blocks)


def _with_labels(spark: SparkSession, base: str, per_session: DataFrame) -> DataFrame:
    return per_session.join(labels(spark, base), "id")


def class_proportions(spark: SparkSession, base: str) -> DataFrame:
    """Per score class and action-time band: summed band count and its share of the class total."""
    bins = _with_labels(spark, base, _features(spark, base, [fb.action_time_bins_block()]))
    sums = bins.groupBy("score").agg(*[F.sum(b).alias(b) for b in BAND_NAMES])
    long = sums.select(
        "score",
        F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("total")) for b in BAND_NAMES])).alias("x"),
    ).select("score", "x.band", F.col("x.total").cast("long").alias("total"))
    class_total = F.sum("total").over(Window.partitionBy("score"))
    return long.withColumn("proportion", F.try_divide(F.col("total").cast("double"), class_total))


def chisq_distance(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square fit of each session's activity counts to every class profile, with its rank."""
    counts = _features(spark, base, [fb.activity_counts_block()])
    profile = enc.fit_class_profile(_with_labels(spark, base, counts), ACTIVITY_COUNT_COLUMNS, smooth=1)
    fits = enc.with_chisq_fits(counts, profile, 1).select("id", F.posexplode("fits").alias("pos", "f"))
    return fits.select(
        "id", F.col("f.score").alias("score"), F.col("f.statistic").alias("statistic"), (F.col("pos") + 1).cast("int").alias("rank")
    )


def action_time_chisq(spark: SparkSession, base: str, ranks: tuple[int, ...] = (1, 3, 3, 4)) -> DataFrame:
    """Band ratios plus the mean score of the classes at ``ranks`` by chi-square fit on band counts."""
    feats = _features(spark, base, [fb.action_time_bins_block(), fb.action_time_ratios_block()])
    profile = enc.fit_class_profile(_with_labels(spark, base, feats), BAND_NAMES, smooth=0)
    ranked = enc.ranked_scores(F.col("fits"))
    return enc.with_chisq_fits(feats, profile, 1).select(
        "id", "at_1", "at_2", "at_3", enc.mean_of_ranks(ranked, list(ranks), True).alias("at_chisq")
    )


def action_time_class_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the four best-fitting classes by chi-square on raw action-time band counts."""
    feats = _features(spark, base, [fb.action_time_bins_block()])
    profile = enc.fit_class_profile(_with_labels(spark, base, feats), BAND_NAMES, smooth=0)
    ranked = enc.ranked_scores(F.col("fits"))
    return enc.with_chisq_fits(feats, profile, 0).select("id", *[F.get(ranked, i).alias(f"at{i + 1}") for i in range(4)])


def activity_chisq(spark: SparkSession, base: str, ranks: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Mean score of the best-fitting classes on smoothed activity counts, then the raw counts."""
    counts = _features(spark, base, [fb.activity_counts_block()])
    profile = enc.fit_class_profile(_with_labels(spark, base, counts), ACTIVITY_COUNT_COLUMNS, smooth=1)
    ranked = enc.ranked_scores(F.col("fits"))
    return enc.with_chisq_fits(counts, profile, 1).select(
        "id", enc.mean_of_ranks(ranked, list(ranks), False).alias("act_chisq"), *ACTIVITY_COUNT_COLUMNS
    )


def _raw_word_lengths(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, [fb.word_length_block(WORD_LENGTHS, log=False, prefix="n_")])


def class_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per score class and word length k: mean and population deviation of the raw counts."""
    lab = _with_labels(spark, base, _raw_word_lengths(spark, base))
    long = lab.select(
        "score",
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"n_{k}").alias("x")) for k in range(1, WORD_LENGTHS + 1)])).alias("v"),
    ).select("score", "v.k", F.col("v.x").cast("double").alias("x"))
    return long.groupBy("score", "k").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.count(F.lit(1)).alias("n_sessions")
    )


def word_length_zscore(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Per word length, the mean score of the ``top`` classes closest in z-score; and their mean."""
    raw = _raw_word_lengths(spark, base)
    profile = enc.fit_moment_profile(_with_labels(spark, base, raw), RAW_WORD_COLUMNS)
    tz = enc.zscore_rank_means(profile, top)
    out = raw.select("id", *[c.alias(f"tz_{k}") for k, c in enumerate(tz, 1)])
    mean = sum((F.col(f"tz_{k}") for k in range(2, WORD_LENGTHS + 1)), F.col("tz_1")) / WORD_LENGTHS
    return out.withColumn("tc_ave", mean)


# --------------------------------------------------------------------------- reference SQL

_LABELS = """lab AS (SELECT id, max(score) AS score FROM train_scores
      WHERE id IS NOT NULL AND score IN (SELECT score FROM score_grid)
      GROUP BY id HAVING count(DISTINCT score) = 1)"""

CLASS_PROPORTIONS_SQL = f"""
WITH b AS ({sfq.ACTION_TIME_BINS_SQL}), {_LABELS},
s AS (SELECT score, sum(one) AS one, sum(two) AS two, sum(three) AS three, sum(four) AS four, sum(five) AS five
      FROM b JOIN lab USING (id) GROUP BY score),
l AS (UNPIVOT s ON one, two, three, four, five INTO NAME band VALUE total)
SELECT score, band, CAST(total AS BIGINT) AS total,
       CASE WHEN sum(total) OVER (PARTITION BY score) > 0 THEN total / sum(total) OVER (PARTITION BY score) END AS proportion
FROM l
"""


def _chisq_sql(counts_sql: str, cols: list[str], smooth: int, offset: int) -> str:
    """Rows (id, score, statistic, last, rank) of a chi-square fit, in SQL."""
    sums = ", ".join(f"sum({c}) + {smooth} * count(*) AS t_{c}" for c in cols)
    tot = " + ".join(f"t_{c}" for c in cols)
    props = ", ".join(f"CASE WHEN ({tot}) > 0 THEN t_{c} / ({tot}) END AS p_{c}" for c in cols)
    o_sum = " + ".join(f"({c} + {offset})" for c in cols)
    terms = " + ".join(
        f"CASE WHEN coalesce(p_{c}, 0) * ({o_sum}) > 0 THEN pow(({c} + {offset}) - p_{c} * ({o_sum}), 2) / (p_{c} * ({o_sum})) ELSE 0 END"
        for c in cols
    )
    bad = " OR ".join(f"(coalesce(p_{c}, 0) * ({o_sum}) <= 0 AND ({c} + {offset}) > 0)" for c in cols)
    return f"""
c AS ({counts_sql}), {_LABELS},
t AS (SELECT score, {sums} FROM c JOIN lab USING (id) GROUP BY score),
p AS (SELECT score, {props} FROM t),
f AS (SELECT c.id, p.score, {terms} AS statistic, ({bad}) AS last FROM c, p),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last, CASE WHEN last THEN 0 ELSE round(statistic, 9) END, score) AS rank FROM f)"""


CHISQ_DISTANCE_SQL = (
    "WITH "
    + _chisq_sql(sfq.ACTIVITY_COUNTS_SQL, ACTIVITY_COUNT_COLUMNS, 1, 1)
    + "\nSELECT id, score, statistic, CAST(rank AS INT) AS rank FROM r\n"
)

ACTION_TIME_CHISQ_SQL = (
    "WITH "
    + _chisq_sql(sfq.ACTION_TIME_BINS_SQL, BAND_NAMES, 0, 1)
    + f""",
q AS (SELECT id, count(*) AS n, max(score) FILTER (WHERE rank = 1) AS s1, max(score) FILTER (WHERE rank = 3) AS s3,
             max(score) FILTER (WHERE rank = 4) AS s4 FROM r GROUP BY id),
ra AS ({sfq.ACTION_TIME_RATIOS_SQL})
SELECT ra.id, ra.at_1, ra.at_2, ra.at_3, CASE WHEN q.n >= 4 THEN (s1 + s3 + s3 + s4) / 4 END AS at_chisq
FROM ra LEFT JOIN q USING (id)
"""
)

ACTION_TIME_CLASS_RANKS_SQL = (
    "WITH "
    + _chisq_sql(sfq.ACTION_TIME_BINS_SQL, BAND_NAMES, 0, 0)
    + """,
ids AS (SELECT DISTINCT id FROM train_logs)
SELECT ids.id, max(score) FILTER (WHERE rank = 1) AS at1, max(score) FILTER (WHERE rank = 2) AS at2,
       max(score) FILTER (WHERE rank = 3) AS at3, max(score) FILTER (WHERE rank = 4) AS at4
FROM ids LEFT JOIN r USING (id) GROUP BY ids.id
"""
)

ACTIVITY_CHISQ_SQL = (
    "WITH "
    + _chisq_sql(sfq.ACTIVITY_COUNTS_SQL, ACTIVITY_COUNT_COLUMNS, 1, 1)
    + """,
m AS (SELECT id, avg(score) FILTER (WHERE rank <= 3) AS act_chisq FROM r GROUP BY id)
SELECT c.id, m.act_chisq, c.ac_input, c.ac_move, c.ac_nonpro, c.ac_paste, c.ac_remcut, c.ac_replace
FROM c LEFT JOIN m USING (id)
"""
)

RAW_WORD_LENGTHS_SQL = (
    """
WITH ev AS (SELECT DISTINCT * FROM train_logs),
j AS (SELECT id, string_agg(text_change, '' ORDER BY event_id) AS s FROM ev WHERE text_change IS NOT NULL GROUP BY id),
w AS (SELECT DISTINCT ev.id, coalesce(regexp_extract_all(j.s, '(q+) ', 1), []) AS words FROM ev LEFT JOIN j USING (id))
SELECT id, """
    + ", ".join(f"CAST(len(list_filter(words, lambda x: length(x) = {k})) AS BIGINT) AS n_{k}" for k in range(1, 16))
    + " FROM w"
)

CLASS_MOMENTS_SQL = f"""
WITH c AS ({RAW_WORD_LENGTHS_SQL}), {_LABELS},
l AS (SELECT score, CAST(replace(k, 'n_', '') AS INT) AS k, x FROM (UNPIVOT (SELECT * FROM c JOIN lab USING (id))
      ON {", ".join(RAW_WORD_COLUMNS)} INTO NAME k VALUE x))
SELECT score, k, avg(x) AS mean, stddev_pop(x) AS sd, count(*) AS n_sessions FROM l GROUP BY score, k
"""

WORD_LENGTH_ZSCORE_SQL = f"""
WITH c AS ({RAW_WORD_LENGTHS_SQL}), {_LABELS},
l AS (SELECT id, CAST(replace(k, 'n_', '') AS INT) AS k, x FROM (UNPIVOT c ON {", ".join(RAW_WORD_COLUMNS)} INTO NAME k VALUE x)),
pm AS (SELECT score, k, avg(x) AS mean, stddev_pop(x) AS sd
       FROM (SELECT lab.score, l.k, l.x FROM l JOIN lab USING (id)) GROUP BY score, k),
z AS (SELECT l.id, l.k, pm.score,
             CASE WHEN pm.sd > 0 THEN abs(l.x - pm.mean) / pm.sd ELSE 0 END AS z,
             NOT (pm.sd > 0) AND l.x <> pm.mean AS last
      FROM l JOIN pm USING (k)),
r AS (SELECT *, row_number() OVER (PARTITION BY id, k ORDER BY last, round(z, 9), score) AS rank FROM z),
tz AS (SELECT id, k, avg(score) AS tz FROM r WHERE rank <= 3 GROUP BY id, k)
SELECT id, {", ".join(f"max(tz) FILTER (WHERE k = {k}) AS tz_{k}" for k in range(1, 16))}, avg(tz) AS tc_ave
FROM tz GROUP BY id
"""
