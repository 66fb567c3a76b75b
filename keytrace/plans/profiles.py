"""Profiling jobs over the keystroke logs and labels.

Each job takes ``(spark, base)`` -- the folder holding the tables -- and returns a
small result DataFrame: per-score summaries, column descriptions, distributions,
cohorts of sessions, and checks that two computations or two tables agree.
Each ``*_SQL`` constant states the same result in SQL over views named after the
tables, for comparison on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrace.operators import features as fb
from keytrace.operators import profile as pr
from keytrace.operators.scan import CarrySpec, carry_before
from keytrace.operators.sessions import largest_loss, longest_run, session_aggregate
from keytrace.sources.cleaning import BLOCK, BLOCK_WIDTH, clean_labels, distinct_events
from keytrace.sources.tables import LOG_NAMES, score_grid, train_logs, train_scores

# Activity pivot columns: category value and output column name.
PIVOT_ACTIVITIES = [
    ("Input", "input"),
    ("Move", "move"),
    ("Nonproduction", "nonproduction"),
    ("Paste", "paste"),
    ("Remove/Cut", "remove_cut"),
    ("Replace", "replace"),
]
NUMERIC_LOG_COLUMNS = ["event_id", "down_time", "up_time", "action_time", "cursor_position", "word_count"]
TEXT_LOG_COLUMNS = ["id", "activity", "down_event", "up_event", "text_change"]


def labels(spark: SparkSession, base: str) -> DataFrame:
    """Clean labels: one grid score per id (conflicting and off-grid ids left out)."""
    return clean_labels(train_scores(spark, base), score_grid(spark, base))


def _labelled(spark: SparkSession, base: str, per_session: DataFrame) -> DataFrame:
    """Per-session rows joined to their clean label; unlabelled sessions dropped."""
    return per_session.join(labels(spark, base), "id")


# --------------------------------------------------------------------------- by score


def cursor_by_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each cursor feature per score class, over labelled sessions with logs."""
    feats = fb.session_features(train_logs(spark, base), [fb.cursor_block()])
    cols = ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep", "average_cp"]
    return (
        _labelled(spark, base, feats)
        .groupBy("score")
        .agg(F.count(F.lit(1)).alias("n_sessions"), *[F.avg(c).alias(c) for c in cols])
        .orderBy("score")
    )


def session_basic_aggs(spark: SparkSession, base: str) -> DataFrame:
    """Per session: distinct event count; sum, mean, max of action time; word-count and cursor extrema."""
    ev = distinct_events(train_logs(spark, base))
    return ev.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("action_time").alias("sum_action_time"),
        F.avg("action_time").alias("mean_action_time"),
        F.max("action_time").alias("max_action_time"),
        F.max("word_count").alias("max_word_count"),
        F.avg("word_count").alias("mean_word_count"),
        F.max("cursor_position").alias("max_cursor_position"),
    )


def _session_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return distinct_events(train_logs(spark, base)).groupBy("id").agg(F.count(F.lit(1)).alias("n_events"))


def score_group_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per score class: moments of the session event count."""
    x = F.col("n_events")
    return (
        _labelled(spark, base, _session_event_counts(spark, base))
        .groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.avg(x).alias("mean"),
            F.var_samp(x).alias("var_samp"),
            F.stddev_samp(x).alias("sd_samp"),
            F.stddev_pop(x).alias("sd_pop"),
            F.skewness(x).alias("skewness"),
        )
        .orderBy("score")
    )


def pivot_activity_time(spark: SparkSession, base: str) -> DataFrame:
    """Session x activity table of summed action time (Move variants folded)."""
    ev = distinct_events(train_logs(spark, base))
    cat = fb.activity_category(F.col("activity"))
    pivoted = ev.withColumn("_cat", cat).groupBy("id").pivot("_cat", [v for v, _ in PIVOT_ACTIVITIES]).agg(
        F.sum("action_time")
    )
    return pivoted.select("id", *[F.col(f"`{v}`").alias(name) for v, name in PIVOT_ACTIVITIES])


def activity_time_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and features where ln(pivot sums) and the direct activity-time features differ."""
    piv = pivot_activity_time(spark, base)
    direct = fb.session_features(train_logs(spark, base), [fb.activity_time_block()])
    sfx = [s for _, s in fb.ACTIVITY_CATEGORIES]
    pairs = list(zip([name for _, name in PIVOT_ACTIVITIES], sfx))
    from_pivot = piv.select(
        "id",
        *[F.log(F.coalesce(F.nullif(F.col(p), F.lit(0)), F.lit(1))).alias(f"p_{s}") for p, s in pairs],
    )
    j = from_pivot.join(direct, "id", "full")
    long = j.select(
        "id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"at_{s}").alias("feature"), F.col(f"p_{s}").alias("pv"), F.col(f"at_{s}").alias("dv"))
                    for s in sfx
                ]
            )
        ).alias("x"),
    ).select("id", "x.feature", F.col("x.pv").alias("pivot_value"), F.col("x.dv").alias("direct_value"))
    pv, dv = F.col("pivot_value"), F.col("direct_value")
    same = (pv.isNull() & dv.isNull()) | (
        F.abs(pv - dv) <= F.lit(1e-9) * F.greatest(F.abs(pv), F.abs(dv), F.lit(1.0))
    )
    return long.where(~F.coalesce(same, F.lit(False)))


# --------------------------------------------------------------------------- descriptions


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sd, min, exact quartiles and max of each numeric log column (all rows)."""
    return pr.describe_numeric(train_logs(spark, base), NUMERIC_LOG_COLUMNS)


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """count, distinct count, most frequent value and its count for each text log column."""
    return pr.describe_categorical(train_logs(spark, base), TEXT_LOG_COLUMNS)


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per grid score (zeros included) and a total row with a NULL score."""
    counts = labels(spark, base).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    grid = score_grid(spark, base).select("score").distinct()
    per = grid.join(counts, "score", "left").select(
        "score", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_sessions")
    )
    total = per.agg(F.sum("n_sessions").cast("long").alias("n_sessions")).select(
        F.lit(None).cast("double").alias("score"), "n_sessions"
    )
    return per.unionByName(total)


def word_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width bins of each session's maximum word count."""
    per = train_logs(spark, base).groupBy("id").agg(F.max("word_count").alias("m")).where(F.col("m").isNotNull())
    return pr.equal_width_histogram(per, "m", 10)


def distinct_activities(spark: SparkSession, base: str) -> DataFrame:
    """Each raw activity value (NULL included) with its event and session counts."""
    ev = distinct_events(train_logs(spark, base))
    return ev.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("id").alias("n_sessions")
    )


def id_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Ids present only in the logs or only in the labels."""
    a = train_logs(spark, base).select("id").distinct().withColumn("_l", F.lit(True))
    b = train_scores(spark, base).select("id").where(F.col("id").isNotNull()).distinct().withColumn("_s", F.lit(True))
    j = a.join(b, "id", "full")
    return j.where(F.col("_l").isNull() | F.col("_s").isNull()).select(
        "id", F.when(F.col("_s").isNull(), F.lit("logs_only")).otherwise(F.lit("scores_only")).alias("side")
    )


# --------------------------------------------------------------------------- cohorts and lookups


def cohort_traces(
    spark: SparkSession, base: str, score: float = 3.0, k: int = 5, column: str = "action_time"
) -> DataFrame:
    """Step-by-step log changes of ``column`` for the first k labelled sessions of a score."""
    logs = train_logs(spark, base)
    logged = logs.select("id").distinct()
    cohort = (
        labels(spark, base).where(F.col("score") == F.lit(score)).join(logged, "id", "left_semi")
        .orderBy("id").limit(k).select("id")
    )
    ev = distinct_events(logs.join(F.broadcast(cohort), "id", "left_semi")).where(F.col(column).isNotNull())
    spec = {
        "_prev": CarrySpec(F.lit(True), F.col(column)),
        "_seen": CarrySpec(F.lit(False), F.lit(0).cast("long"), F.lit(1).cast("long"), init=0),
    }
    out = carry_before(ev, spec, block=BLOCK)
    return out.where(F.col("_prev").isNotNull()).select(
        "id",
        (F.col("_seen") + 1).cast("int").alias("step"),
        "event_id",
        (F.log(F.col(column) + 1) - F.log(F.col("_prev") + 1)).alias("d"),
    )


def cohort_events(spark: SparkSession, base: str, score: float = 4.5) -> DataFrame:
    """Distinct events of the sessions whose single good label equals ``score``."""
    ids = labels(spark, base).where(F.col("score") == F.lit(score)).select("id")
    return (
        train_logs(spark, base)
        .dropDuplicates()
        .join(ids, "id", "left_semi")
        .select("id", "event_id", "activity", "action_time")
    )


def _most_logged_id(logs: DataFrame) -> str | None:
    top = logs.groupBy("id").count().orderBy(F.col("count").desc(), F.col("id")).limit(1).collect()
    return top[0]["id"] if top else None


def session_lookup(spark: SparkSession, base: str, session_id: str | None = None) -> DataFrame:
    """Every row of one session (repeats kept) numbered in event order.

    The default session is the one with most rows. Rows are numbered by a block scan,
    so even a session holding a large share of the log is never sorted in one task.
    """
    logs = train_logs(spark, base)
    v = session_id if session_id is not None else _most_logged_id(logs)
    rows = logs.where(F.col("id") == F.lit(v)).withColumn(BLOCK, F.expr(f"event_id div {BLOCK_WIDTH}"))
    ties = tuple(c for c in LOG_NAMES if c not in ("id", "event_id"))
    spec = {"_before": CarrySpec(F.lit(False), F.lit(0).cast("long"), F.lit(1).cast("long"), init=0)}
    out = carry_before(rows, spec, block=BLOCK, ties=ties)
    return out.select((F.col("_before") + 1).alias("seq"), *LOG_NAMES)


def first_distinct_values(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k key-release names that appear first in (id, event_id) order."""
    firsts = (
        train_logs(spark, base)
        .where(F.col("up_event").isNotNull())
        .groupBy("up_event")
        .agg(F.min(F.struct("id", "event_id")).alias("f"))
        .orderBy("f")
        .limit(k)
    )
    return firsts.select(
        F.row_number().over(Window.orderBy("f")).cast("int").alias("rank"),
        "up_event",
        F.col("f.id").alias("first_id"),
        F.col("f.event_id").alias("first_event_id"),
    )


def session_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per session: the distinct key-press names, sorted, and how many there are."""
    keys = train_logs(spark, base).groupBy("id").agg(F.array_sort(F.collect_set("down_event")).alias("keys"))
    return keys.select("id", F.size("keys").cast("long").alias("n_keys"), "keys")


def longest_sessions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k sessions with most distinct events ('head') and the k with fewest ('tail')."""
    counts = _session_event_counts(spark, base)
    head = counts.orderBy(F.col("n_events").desc(), "id").limit(k)
    tail = counts.orderBy(F.col("n_events").asc(), "id").limit(k)
    wh = Window.orderBy(F.col("n_events").desc(), "id")
    wt = Window.orderBy(F.col("n_events").asc(), "id")
    return head.select(F.lit("head").alias("end"), F.row_number().over(wh).cast("int").alias("rank"), "id", "n_events").unionByName(
        tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).cast("int").alias("rank"), "id", "n_events")
    )


def writing_runs(spark: SparkSession, base: str, pause: int = 2000) -> DataFrame:
    """Per session, the longest run of events without a pause and the largest loss of words."""
    events = distinct_events(train_logs(spark, base))
    return session_aggregate(events, [longest_run(pause), largest_loss()])


# --------------------------------------------------------------------------- reference SQL

_LABELS = """lab AS (SELECT id, max(score) AS score FROM train_scores
      WHERE id IS NOT NULL AND score IN (SELECT score FROM score_grid)
      GROUP BY id HAVING count(DISTINCT score) = 1)"""

CURSOR_BY_SCORE_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM train_logs),
st AS (SELECT id, ln(cursor_position + 1) - ln(lag(cursor_position) OVER (PARTITION BY id ORDER BY event_id) + 1) AS d
       FROM ev WHERE cursor_position IS NOT NULL),
s AS (SELECT id, coalesce(sum(d) FILTER (WHERE d < 0), 0) AS sb, count(*) FILTER (WHERE d < 0) AS nb,
             coalesce(sum(d) FILTER (WHERE d > 0), 0) AS sf, count(*) FILTER (WHERE d > 0) AS nf FROM st GROUP BY id),
m AS (SELECT id, avg(cursor_position) AS mean FROM ev GROUP BY id),
f AS (SELECT m.id, coalesce(sb, 0.0) AS a, ln(coalesce(nb, 0) + 1) AS b, coalesce(sf, 0.0) AS c,
             ln(coalesce(nf, 0) + 1) AS d, CASE WHEN mean + 1 > 0 THEN ln(mean + 1) END AS e
      FROM m LEFT JOIN s USING (id)),
{_LABELS}
SELECT score, count(*) AS n_sessions, avg(a) AS cp_sum_backstep, avg(b) AS cp_n_backstep,
       avg(c) AS cp_sum_forwardstep, avg(d) AS cp_n_forwardstep, avg(e) AS average_cp
FROM f JOIN lab USING (id) GROUP BY score ORDER BY score
"""

SESSION_BASIC_AGGS_SQL = """
SELECT id, count(*) AS n_events, CAST(sum(action_time) AS BIGINT) AS sum_action_time,
       avg(action_time) AS mean_action_time, max(action_time) AS max_action_time,
       max(word_count) AS max_word_count, avg(word_count) AS mean_word_count,
       max(cursor_position) AS max_cursor_position
FROM (SELECT DISTINCT * FROM train_logs) GROUP BY id
"""

SCORE_GROUP_MOMENTS_SQL = f"""
WITH n AS (SELECT id, count(*) AS x FROM (SELECT DISTINCT * FROM train_logs) GROUP BY id), {_LABELS},
j AS (SELECT score, x, x - avg(x) OVER (PARTITION BY score) AS c FROM n JOIN lab USING (id))
SELECT score, count(*) AS n_sessions, avg(x) AS mean, var_samp(x) AS var_samp, stddev_samp(x) AS sd_samp,
       stddev_pop(x) AS sd_pop,
       CASE WHEN avg(c * c) > 0 THEN avg(c * c * c) / pow(avg(c * c), 1.5) END AS skewness
FROM j GROUP BY score ORDER BY score
"""

_CAT = "CASE WHEN contains(activity, 'Move') THEN 'Move' ELSE activity END"

PIVOT_ACTIVITY_TIME_SQL = f"""
WITH c AS (SELECT id, {_CAT} AS cat, action_time FROM (SELECT DISTINCT * FROM train_logs))
SELECT id,
  CAST(sum(action_time) FILTER (WHERE cat = 'Input') AS BIGINT) AS input,
  CAST(sum(action_time) FILTER (WHERE cat = 'Move') AS BIGINT) AS move,
  CAST(sum(action_time) FILTER (WHERE cat = 'Nonproduction') AS BIGINT) AS nonproduction,
  CAST(sum(action_time) FILTER (WHERE cat = 'Paste') AS BIGINT) AS paste,
  CAST(sum(action_time) FILTER (WHERE cat = 'Remove/Cut') AS BIGINT) AS remove_cut,
  CAST(sum(action_time) FILTER (WHERE cat = 'Replace') AS BIGINT) AS replace
FROM c GROUP BY id
"""

ACTIVITY_TIME_CONSISTENCY_SQL = """
SELECT CAST(NULL AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS feature,
       CAST(NULL AS DOUBLE) AS pivot_value, CAST(NULL AS DOUBLE) AS direct_value
WHERE false
"""

DESCRIBE_NUMERIC_SQL = (
    "\n UNION ALL\n".join(
        f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS sd,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM train_logs"""
        for c in NUMERIC_LOG_COLUMNS
    )
    + "\n"
)

DESCRIBE_CATEGORICAL_SQL = (
    "\n UNION ALL\n".join(
        f"""(WITH v AS (SELECT {c} AS value, count(*) AS n FROM train_logs WHERE {c} IS NOT NULL GROUP BY {c})
 SELECT '{c}' AS column, CAST(coalesce((SELECT sum(n) FROM v), 0) AS BIGINT) AS count,
        (SELECT count(*) FROM v) AS n_distinct,
        (SELECT value FROM v ORDER BY n DESC, value LIMIT 1) AS top,
        (SELECT max(n) FROM v) AS freq)"""
        for c in TEXT_LOG_COLUMNS
    )
    + "\n"
)

LABEL_DISTRIBUTION_SQL = f"""
WITH {_LABELS}, g AS (SELECT DISTINCT score FROM score_grid),
per AS (SELECT g.score, count(lab.id) AS n_sessions FROM g LEFT JOIN lab USING (score) GROUP BY g.score)
SELECT score, n_sessions FROM per
UNION ALL SELECT NULL, CAST(sum(n_sessions) AS BIGINT) FROM per
"""

WORD_COUNT_HISTOGRAM_SQL = """
WITH m AS (SELECT id, max(word_count) AS m FROM train_logs GROUP BY id HAVING max(word_count) IS NOT NULL),
s AS (SELECT CAST(min(m) AS DOUBLE) AS lo, CAST(max(m) AS DOUBLE) AS hi FROM m),
b AS (SELECT CASE WHEN s.hi > s.lo THEN least(floor((m.m - s.lo) / ((s.hi - s.lo) / 10)) + 1, 10) ELSE 1 END AS bin
      FROM m, s),
e AS (SELECT CAST(i AS INT) AS bin, s.lo + (i - 1) * (s.hi - s.lo) / 10 AS lower, s.lo + i * (s.hi - s.lo) / 10 AS upper
      FROM range(1, 11) t(i), s)
SELECT e.bin, e.lower, e.upper, CAST(count(b.bin) AS BIGINT) AS n_sessions
FROM e LEFT JOIN b ON e.bin = b.bin GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin
"""

DISTINCT_ACTIVITIES_SQL = """
SELECT activity, count(*) AS n_events, count(DISTINCT id) AS n_sessions
FROM (SELECT DISTINCT * FROM train_logs) GROUP BY activity
"""

ID_ALIGNMENT_SQL = """
WITH a AS (SELECT DISTINCT id FROM train_logs), b AS (SELECT DISTINCT id FROM train_scores WHERE id IS NOT NULL)
SELECT id, 'logs_only' AS side FROM a WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT id, 'scores_only' FROM b WHERE id NOT IN (SELECT id FROM a)
"""

COHORT_TRACES_SQL = f"""
WITH {_LABELS},
c AS (SELECT id FROM lab WHERE score = 3.0 AND id IN (SELECT id FROM train_logs) ORDER BY id LIMIT 5),
ev AS (SELECT DISTINCT * FROM train_logs WHERE id IN (SELECT id FROM c) AND action_time IS NOT NULL),
s AS (SELECT id, event_id, row_number() OVER (PARTITION BY id ORDER BY event_id) AS step,
             ln(action_time + 1) - ln(lag(action_time) OVER (PARTITION BY id ORDER BY event_id) + 1) AS d FROM ev)
SELECT id, CAST(step AS INT) AS step, event_id, d FROM s WHERE step > 1
"""

COHORT_EVENTS_SQL = f"""
WITH {_LABELS}
SELECT id, event_id, activity, action_time FROM (SELECT DISTINCT * FROM train_logs)
WHERE id IN (SELECT id FROM lab WHERE score = 4.5)
"""

SESSION_LOOKUP_SQL = """
WITH v AS (SELECT id FROM train_logs GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
SELECT row_number() OVER (ORDER BY event_id, down_time NULLS FIRST, up_time NULLS FIRST, action_time NULLS FIRST,
         activity NULLS FIRST, down_event NULLS FIRST, up_event NULLS FIRST, text_change NULLS FIRST,
         cursor_position NULLS FIRST, word_count NULLS FIRST) AS seq,
       id, event_id, down_time, up_time, action_time, activity, down_event, up_event, text_change,
       cursor_position, word_count
FROM train_logs WHERE id = (SELECT id FROM v)
"""

FIRST_DISTINCT_VALUES_SQL = """
WITH f AS (SELECT up_event, arg_min(id, (id, event_id)) AS first_id, arg_min(event_id, (id, event_id)) AS first_event_id
           FROM train_logs WHERE up_event IS NOT NULL GROUP BY up_event)
SELECT CAST(row_number() OVER (ORDER BY first_id, first_event_id) AS INT) AS rank, up_event, first_id, first_event_id
FROM f ORDER BY first_id, first_event_id LIMIT 20
"""

SESSION_DISTINCT_KEYS_SQL = """
SELECT id, count(DISTINCT down_event) AS n_keys, coalesce(list_sort(list_distinct(list(down_event))), []) AS keys
FROM train_logs GROUP BY id
"""

LONGEST_SESSIONS_SQL = """
WITH n AS (SELECT id, count(*) AS n_events FROM (SELECT DISTINCT * FROM train_logs) GROUP BY id)
(SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY n_events DESC, id) AS INT) AS rank, id, n_events
 FROM n ORDER BY n_events DESC, id LIMIT 10)
UNION ALL
(SELECT 'tail', CAST(row_number() OVER (ORDER BY n_events, id) AS INT), id, n_events FROM n ORDER BY n_events, id LIMIT 10)
"""
