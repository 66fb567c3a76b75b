"""Jobs computing one per-session feature block from a folder of log tables.

Each job takes ``(spark, base)`` -- ``base`` being the folder holding
``train_logs.parquet`` and friends -- and returns one row per session id. Exact
repeated rows count once and events are ordered by ``event_id``.

Each ``*_SQL`` constant states the same result in plain SQL over views named after
the tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytrace.operators import features as fb
from keytrace.sources.tables import train_logs


def _block_job(spark: SparkSession, base: str, *blocks: fb.FeatureBlock) -> DataFrame:
    return fb.session_features(train_logs(spark, base), list(blocks))


def cursor_features(spark: SparkSession, base: str) -> DataFrame:
    """Sums and log counts of backward/forward log cursor steps, log mean position."""
    return _block_job(spark, base, fb.cursor_block())


def cursor_step_shape(spark: SparkSession, base: str) -> DataFrame:
    """Skewness of backward/forward cursor steps, unsmoothed log counts, step deviation."""
    return _block_job(spark, base, fb.cursor_step_shape_block())


def cursor_level_stats(spark: SparkSession, base: str) -> DataFrame:
    """Log sample variance, log mean and skewness of the raw cursor position."""
    return _block_job(spark, base, fb.cursor_level_block())


def word_count_features(spark: SparkSession, base: str) -> DataFrame:
    """Changing word-count steps, log length, log(max + 1), mean step, interaction."""
    return _block_job(spark, base, fb.word_count_block())


def word_count_unsmoothed(spark: SparkSession, base: str) -> DataFrame:
    """Word-count features with ln(max) and the deviation of steps."""
    return _block_job(spark, base, fb.word_count_unsmoothed_block())


def volume_features(spark: SparkSession, base: str) -> DataFrame:
    """Log max word count, words per event, log event count, longest action."""
    return _block_job(spark, base, fb.volume_block())


def text_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags for ?, =>, (, double quote and hyphen in any single text change."""
    return _block_job(spark, base, fb.text_flags_block())


def single_q_counts(spark: SparkSession, base: str) -> DataFrame:
    """Log count of isolated `` q `` matches in the space-joined change stream."""
    return _block_job(spark, base, fb.single_q_block())


def char_counts(spark: SparkSession, base: str) -> DataFrame:
    """Totals of q, comma, space and full stop across text changes; ln of the q total."""
    return _block_job(spark, base, fb.char_count_block())


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """ln(count + 1) of words of each length 1..15 in the unseparated change stream."""
    return _block_job(spark, base, fb.word_length_block(15))


def key_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags for a key release equal to |, Shift or Tab."""
    return _block_job(spark, base, fb.key_flags_block())


def action_time_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Log ratios of action-time step magnitudes in three gapped bands to the step count."""
    return _block_job(spark, base, fb.action_time_ratios_block())


def action_time_bins(spark: SparkSession, base: str) -> DataFrame:
    """Counts of action-time step magnitudes in five gapped bands."""
    return _block_job(spark, base, fb.action_time_bins_block())


def activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per activity category, Move variants folded."""
    return _block_job(spark, base, fb.activity_counts_block())


def activity_time(spark: SparkSession, base: str) -> DataFrame:
    """ln of total action time per activity category, 0 when absent."""
    return _block_job(spark, base, fb.activity_time_block())


def time_budget(spark: SparkSession, base: str) -> DataFrame:
    """Total and per-activity time with productive, combined and residual move time."""
    return _block_job(spark, base, fb.time_budget_block())


def step_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Variance of action-time and cursor log steps; mean action time."""
    return _block_job(spark, base, fb.step_volatility_block())


def typing_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """ln of q characters changed per millisecond of action time."""
    return _block_job(spark, base, fb.typing_efficiency_block())


def event_combo(spark: SparkSession, base: str) -> DataFrame:
    """Whether a media key was pressed and whether every release matched its press."""
    return _block_job(spark, base, fb.event_combo_block())


# --------------------------------------------------------------------------- reference SQL

# distinct events and the log step of one column between consecutive non-null values
_EV = "ev AS (SELECT DISTINCT * FROM train_logs)"


def _steps_cte(col: str) -> str:
    return (
        f"st_{col} AS (SELECT id, event_id, ln({col} + 1) - ln(lag({col}) OVER "
        f"(PARTITION BY id ORDER BY event_id) + 1) AS d FROM ev WHERE {col} IS NOT NULL)"
    )


CURSOR_FEATURES_SQL = f"""
WITH {_EV}, {_steps_cte("cursor_position")},
s AS (SELECT id, coalesce(sum(d) FILTER (WHERE d < 0), 0) AS sb, count(*) FILTER (WHERE d < 0) AS nb,
             coalesce(sum(d) FILTER (WHERE d > 0), 0) AS sf, count(*) FILTER (WHERE d > 0) AS nf
      FROM st_cursor_position GROUP BY id),
m AS (SELECT id, avg(cursor_position) AS mean FROM ev GROUP BY id)
SELECT m.id, coalesce(sb, 0.0) AS cp_sum_backstep, ln(coalesce(nb, 0) + 1) AS cp_n_backstep,
       coalesce(sf, 0.0) AS cp_sum_forwardstep, ln(coalesce(nf, 0) + 1) AS cp_n_forwardstep,
       CASE WHEN mean + 1 > 0 THEN ln(mean + 1) END AS average_cp
FROM m LEFT JOIN s USING (id)
"""

CURSOR_STEP_SHAPE_SQL = f"""
WITH {_EV}, {_steps_cte("cursor_position")},
neg AS (SELECT id, d, d - avg(d) OVER (PARTITION BY id) AS c FROM st_cursor_position WHERE d < 0),
pos AS (SELECT id, d, d - avg(d) OVER (PARTITION BY id) AS c FROM st_cursor_position WHERE d > 0),
skn AS (SELECT id, count(*) AS n, CASE WHEN count(*) >= 2 AND avg(c * c) > 0
               THEN avg(c * c * c) / pow(avg(c * c), 1.5) END AS sk FROM neg GROUP BY id),
skp AS (SELECT id, count(*) AS n, CASE WHEN count(*) >= 2 AND avg(c * c) > 0
               THEN avg(c * c * c) / pow(avg(c * c), 1.5) END AS sk FROM pos GROUP BY id),
sd AS (SELECT id, stddev_samp(d) AS sd FROM st_cursor_position GROUP BY id),
ids AS (SELECT DISTINCT id FROM ev)
SELECT ids.id, skn.sk AS cp_skew_backstep, skp.sk AS cp_skew_forwardstep,
       CASE WHEN skn.n > 0 THEN ln(skn.n) END AS cp_n_backstep,
       CASE WHEN skp.n > 0 THEN ln(skp.n) END AS cp_n_forwardstep,
       sd.sd AS cp_change_stat
FROM ids LEFT JOIN skn USING (id) LEFT JOIN skp USING (id) LEFT JOIN sd USING (id)
"""

CURSOR_LEVEL_STATS_SQL = f"""
WITH {_EV},
c AS (SELECT id, cursor_position AS x, cursor_position - avg(cursor_position) OVER (PARTITION BY id) AS c FROM ev),
g AS (SELECT id, var_samp(x) AS v, avg(x) AS m, avg(c * c) AS m2, avg(c * c * c) AS m3 FROM c GROUP BY id)
SELECT id, CASE WHEN v > 0 THEN ln(v) END AS ln_cp_var, CASE WHEN m > 0 THEN ln(m) END AS ln_cp_mean,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS cp_skew
FROM g
"""

WORD_COUNT_FEATURES_SQL = f"""
WITH {_EV}, {_steps_cte("word_count")},
s AS (SELECT id, count(*) FILTER (WHERE d <> 0) AS nch, avg(d) AS mean FROM st_word_count GROUP BY id),
m AS (SELECT id, count(word_count) AS n, max(word_count) AS mx FROM ev GROUP BY id)
SELECT m.id, CAST(coalesce(nch, 0) AS BIGINT) AS wc_changing_nsteps,
       CASE WHEN n > 0 THEN ln(n) END AS wc_step_count,
       CASE WHEN mx + 1 > 0 THEN ln(mx + 1) END AS wc_max,
       mean AS wc_change_stat,
       CASE WHEN coalesce(nch, 0) * ln(mx + 1) + 1 > 0 THEN ln(coalesce(nch, 0) * ln(mx + 1) + 1) END AS interaction
FROM m LEFT JOIN s USING (id)
"""

WORD_COUNT_UNSMOOTHED_SQL = f"""
WITH {_EV}, {_steps_cte("word_count")},
s AS (SELECT id, count(*) FILTER (WHERE d <> 0) AS nch, stddev_samp(d) AS sd FROM st_word_count GROUP BY id),
m AS (SELECT id, count(word_count) AS n, max(word_count) AS mx FROM ev GROUP BY id),
j AS (SELECT m.id, CAST(coalesce(nch, 0) AS BIGINT) AS nch, n, sd,
             CASE WHEN mx > 0 THEN ln(mx) END AS wmax FROM m LEFT JOIN s USING (id))
SELECT id, nch AS wc_changing_nsteps, CASE WHEN n > 0 THEN ln(n) END AS wc_step_count, wmax AS wc_max,
       sd AS wc_change_stat, CASE WHEN nch * wmax > 0 THEN ln(nch * wmax) END AS wc_interaction
FROM j
"""

VOLUME_FEATURES_SQL = f"""
WITH {_EV}
SELECT id, CASE WHEN max(word_count) > 0 THEN ln(max(word_count)) END AS ln_max_word_count,
       max(word_count) / count(*) AS max_wc_ratio, ln(count(*)) AS ln_events,
       max(action_time) AS max_action_time
FROM ev GROUP BY id
"""

TEXT_FLAGS_SQL = """
SELECT id,
       CAST(coalesce(bool_or(contains(text_change, '?')), false) AS INT) AS tc_1,
       CAST(coalesce(bool_or(contains(text_change, '=>')), false) AS INT) AS tc_2,
       CAST(coalesce(bool_or(contains(text_change, '(')), false) AS INT) AS tc_3,
       CAST(coalesce(bool_or(contains(text_change, '"')), false) AS INT) AS tc_4,
       CAST(coalesce(bool_or(contains(text_change, '-')), false) AS INT) AS tc_5
FROM train_logs GROUP BY id
"""

SINGLE_Q_COUNTS_SQL = f"""
WITH {_EV},
j AS (SELECT id, string_agg(text_change, ' ' ORDER BY event_id) AS s FROM ev
      WHERE text_change IS NOT NULL GROUP BY id),
n AS (SELECT id, count(*) AS n FROM ev GROUP BY id),
c AS (SELECT n.id, n.n, coalesce(len(regexp_extract_all(j.s, ' q ')), 0) AS c FROM n LEFT JOIN j USING (id))
SELECT id, ln(c + 1) AS tc_6, ln((c + 1) / (n + 1)) AS tc_7 FROM c
"""

CHAR_COUNTS_SQL = f"""
WITH {_EV},
c AS (SELECT id,
        CAST(coalesce(sum(length(text_change) - length(replace(text_change, 'q', ''))), 0) AS BIGINT) AS n_q,
        CAST(coalesce(sum(length(text_change) - length(replace(text_change, ',', ''))), 0) AS BIGINT) AS n_comma,
        CAST(coalesce(sum(length(text_change) - length(replace(text_change, ' ', ''))), 0) AS BIGINT) AS n_space,
        CAST(coalesce(sum(length(text_change) - length(replace(text_change, '.', ''))), 0) AS BIGINT) AS n_stop
      FROM ev GROUP BY id)
SELECT id, n_q, n_comma, n_space, n_stop, CASE WHEN n_q > 0 THEN ln(n_q) END AS ln_n_char_changes FROM c
"""

WORD_LENGTH_HISTOGRAM_SQL = (
    f"""
WITH {_EV},
j AS (SELECT id, string_agg(text_change, '' ORDER BY event_id) AS s FROM ev
      WHERE text_change IS NOT NULL GROUP BY id),
w AS (SELECT DISTINCT ev.id, coalesce(regexp_extract_all(j.s, '(q+) ', 1), []) AS words
      FROM ev LEFT JOIN j USING (id))
SELECT id, """
    + ", ".join(f"ln(len(list_filter(words, lambda x: length(x) = {k})) + 1) AS wl_{k}" for k in range(1, 16))
    + "\nFROM w\n"
)

KEY_FLAGS_SQL = """
SELECT id,
       CAST(coalesce(bool_or(up_event = '|'), false) AS INT) AS ue_1,
       CAST(coalesce(bool_or(up_event = 'Shift'), false) AS INT) AS ue_2,
       CAST(coalesce(bool_or(up_event = 'Tab'), false) AS INT) AS ue_3
FROM train_logs GROUP BY id
"""

ACTION_TIME_RATIOS_SQL = f"""
WITH {_EV}, {_steps_cte("action_time")},
a AS (SELECT id, abs(d) AS a FROM st_action_time),
c AS (SELECT id, count(a) AS m, count(*) FILTER (WHERE a > 0 AND a < 1) AS b1,
             count(*) FILTER (WHERE a > 1 AND a < 2) AS b2, count(*) FILTER (WHERE a >= 3) AS b3
      FROM a GROUP BY id),
ids AS (SELECT DISTINCT id FROM ev)
SELECT ids.id, CASE WHEN m > 0 THEN ln((b1 + 1) / m) END AS at_1,
       CASE WHEN m > 0 THEN ln((b2 + 1) / m) END AS at_2,
       CASE WHEN m > 0 THEN ln((b3 + 1) / m) END AS at_3
FROM ids LEFT JOIN c USING (id)
"""

ACTION_TIME_BINS_SQL = f"""
WITH {_EV}, {_steps_cte("action_time")},
a AS (SELECT id, abs(d) AS a FROM st_action_time),
c AS (SELECT id, count(*) FILTER (WHERE a > 0 AND a < 1) AS one, count(*) FILTER (WHERE a > 1 AND a < 2) AS two,
             count(*) FILTER (WHERE a > 2 AND a < 3) AS three, count(*) FILTER (WHERE a > 3 AND a < 4) AS four,
             count(*) FILTER (WHERE a >= 5) AS five FROM a GROUP BY id),
ids AS (SELECT DISTINCT id FROM ev)
SELECT ids.id, CAST(coalesce(one, 0) AS BIGINT) AS one, CAST(coalesce(two, 0) AS BIGINT) AS two,
       CAST(coalesce(three, 0) AS BIGINT) AS three, CAST(coalesce(four, 0) AS BIGINT) AS four,
       CAST(coalesce(five, 0) AS BIGINT) AS five
FROM ids LEFT JOIN c USING (id)
"""

_CAT = "CASE WHEN contains(activity, 'Move') THEN 'Move' ELSE activity END"

ACTIVITY_COUNTS_SQL = f"""
WITH {_EV}, c AS (SELECT id, {_CAT} AS cat FROM ev)
SELECT id, CAST(count(*) FILTER (WHERE cat = 'Input') AS BIGINT) AS ac_input,
       CAST(count(*) FILTER (WHERE cat = 'Move') AS BIGINT) AS ac_move,
       CAST(count(*) FILTER (WHERE cat = 'Nonproduction') AS BIGINT) AS ac_nonpro,
       CAST(count(*) FILTER (WHERE cat = 'Paste') AS BIGINT) AS ac_paste,
       CAST(count(*) FILTER (WHERE cat = 'Remove/Cut') AS BIGINT) AS ac_remcut,
       CAST(count(*) FILTER (WHERE cat = 'Replace') AS BIGINT) AS ac_replace
FROM c GROUP BY id
"""

ACTIVITY_TIME_SQL = (
    f"""
WITH {_EV}, c AS (SELECT id, {_CAT} AS cat, action_time FROM ev),
s AS (SELECT id, """
    + ", ".join(
        f"sum(action_time) FILTER (WHERE cat = '{cat}') AS s_{sfx}"
        for cat, sfx in [
            ("Input", "input"),
            ("Move", "move"),
            ("Nonproduction", "nonpro"),
            ("Paste", "paste"),
            ("Remove/Cut", "remcut"),
            ("Replace", "replace"),
        ]
    )
    + """ FROM c GROUP BY id)
SELECT id, """
    + ", ".join(
        f"CASE WHEN s_{sfx} > 0 THEN ln(s_{sfx}) ELSE 0.0 END AS at_{sfx}"
        for sfx in ["input", "move", "nonpro", "paste", "remcut", "replace"]
    )
    + "\nFROM s\n"
)

TIME_BUDGET_SQL = f"""
WITH {_EV}, c AS (SELECT id, {_CAT} AS cat, action_time FROM ev),
s AS (SELECT id, sum(action_time) AS total_time,
             sum(action_time) FILTER (WHERE cat = 'Input') AS t_input,
             sum(action_time) FILTER (WHERE cat = 'Nonproduction') AS t_nonpro,
             sum(action_time) FILTER (WHERE cat = 'Remove/Cut') AS t_remcut,
             sum(action_time) FILTER (WHERE cat = 'Replace') AS t_replace,
             sum(action_time) FILTER (WHERE cat = 'Paste') AS t_paste
      FROM c GROUP BY id)
SELECT id, CAST(total_time AS BIGINT) AS total_time, CAST(t_input AS BIGINT) AS t_input,
       CAST(t_nonpro AS BIGINT) AS t_nonpro, CAST(t_remcut AS BIGINT) AS t_remcut,
       CAST(t_replace AS BIGINT) AS t_replace, CAST(t_paste AS BIGINT) AS t_paste,
       CASE WHEN total_time - coalesce(t_nonpro, 0) > 0 THEN ln(total_time - coalesce(t_nonpro, 0)) END
           AS productive_time,
       CASE WHEN coalesce(t_input, 0) + coalesce(t_remcut, 0) + coalesce(t_paste, 0) > 0 AND total_time > 0
            THEN ln(coalesce(t_input, 0) + coalesce(t_remcut, 0) + coalesce(t_paste, 0)) * ln(total_time) END
           AS combo_action_time,
       CAST(total_time - t_input - t_nonpro - t_remcut - t_replace AS BIGINT) AS move_action_time
FROM s
"""

STEP_VOLATILITY_SQL = f"""
WITH {_EV}, {_steps_cte("action_time")}, {_steps_cte("cursor_position")},
a AS (SELECT id, var_samp(d) AS v FROM st_action_time GROUP BY id),
c AS (SELECT id, var_samp(d) AS v FROM st_cursor_position GROUP BY id),
m AS (SELECT id, avg(action_time) AS mean_action_time FROM ev GROUP BY id)
SELECT m.id, a.v AS at_step_var, c.v AS cp_step_var, m.mean_action_time
FROM m LEFT JOIN a USING (id) LEFT JOIN c USING (id)
"""

TYPING_EFFICIENCY_SQL = f"""
WITH {_EV},
s AS (SELECT id, CAST(coalesce(sum(length(text_change) - length(replace(text_change, 'q', ''))), 0) AS BIGINT) AS n_q,
             CAST(sum(action_time) AS BIGINT) AS total_time FROM ev GROUP BY id)
SELECT id, n_q, total_time,
       CASE WHEN n_q > 0 AND total_time > 0 THEN ln(n_q / total_time) END AS typing_efficiency
FROM s
"""

EVENT_COMBO_SQL = """
SELECT id, CAST(coalesce(bool_or(contains(down_event, 'MediaPlayPause')), false) AS INT) AS media_key,
       CAST(bool_and(coalesce(up_event = down_event, false)) AS INT) AS all_keys_match
FROM train_logs GROUP BY id
"""
