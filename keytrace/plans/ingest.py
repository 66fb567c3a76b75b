"""Ingestion jobs: validate raw logs and labels and publish clean tables.

* ``ingest_train_logs`` / ``ingest_test_logs`` bind the eleven log columns by name,
  quarantine rows with missing required values, negative durations, cursors or word
  counts, and keys shared by different rows; exact repeats count once. The clean
  table (one row per (id, event_id), plus ``activity_group``), the quarantine with
  reasons and a row-count report are published under the output folder.
* ``ingest_train_scores`` keeps one grid score per session and reports ids that are
  only on one side, conflicting or invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.operators.compare import differing_rows
from keytrace.sources import sinks
from keytrace.sources.cleaning import check_logs, label_status, split_checked
from keytrace.sources.tables import LOG_NAMES, read_logs, score_grid, table_path, train_scores

CLEAN_COLUMNS = LOG_NAMES + ["activity_group"]


def ingest_logs(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Validate a raw log file and publish clean/quarantine/report tables under ``out_dir``."""
    raw = read_logs(spark, raw_path)
    checked = check_logs(raw).persist()  # both tables come from one pass over the raw log
    clean, quarantine = split_checked(checked)
    quarantined = spark.read.parquet(sinks.publish_parquet(quarantine, f"{out_dir}/quarantine"))
    published = spark.read.parquet(sinks.publish_parquet(clean.select(CLEAN_COLUMNS), f"{out_dir}/clean"))
    checked.unpersist()
    n_read, n_quarantined, n_kept = raw.count(), quarantined.count(), published.count()
    report = spark.createDataFrame(
        [(n_read, n_read - n_quarantined - n_kept, n_quarantined, n_kept)],
        "n_read long, n_repeated long, n_quarantined long, n_kept long",
    )
    sinks.publish_parquet(report, f"{out_dir}/report")
    return published


def ingest_train_logs(spark: SparkSession, base: str) -> DataFrame:
    """Clean training log, one row per (id, event_id), published as Parquet."""
    return ingest_logs(spark, table_path(base, "train_logs"), f"{sinks.output_root(spark)}/train_logs")


def delivered_against_clean(spark: SparkSession, base: str) -> DataFrame:
    """Every row that the delivered training log and its clean table don't hold equally often."""
    return differing_rows(read_logs(spark, table_path(base, "train_logs")), ingest_train_logs(spark, base).select(LOG_NAMES))


def ingest_test_logs(spark: SparkSession, base: str) -> DataFrame:
    """Clean test log for prediction jobs, published as Parquet."""
    return ingest_logs(spark, table_path(base, "test_logs"), f"{sinks.output_root(spark)}/test_logs")


def ingest_train_scores(spark: SparkSession, base: str) -> DataFrame:
    """Label status per id; the clean labels (status ok) are published as Parquet."""
    logs = read_logs(spark, table_path(base, "train_logs")).select("id")
    status = label_status(train_scores(spark, base), score_grid(spark, base), logs)
    out = f"{sinks.output_root(spark)}/train_scores"
    version = sinks.publish_parquet(status, f"{out}/status")
    published = spark.read.parquet(version)
    sinks.publish_parquet(published.where(F.col("status") == "ok").select("id", "score"), f"{out}/clean")
    return published


_GOOD = " AND ".join(
    [f"{c} IS NOT NULL" for c in ["id", "event_id", "action_time", "activity", "down_event", "up_event",
                                  "text_change", "cursor_position", "word_count"]]
    + ["action_time >= 0", "cursor_position >= 0", "word_count >= 0"]
)


def _ingest_sql(table: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT * FROM {table} WHERE {_GOOD}),
k AS (SELECT id, event_id FROM g GROUP BY id, event_id HAVING count(*) = 1)
SELECT g.id, g.event_id, down_time, up_time, action_time, activity, down_event, up_event, text_change,
       cursor_position, word_count,
       CASE WHEN activity IN ('Input', 'Remove/Cut', 'Nonproduction', 'Replace', 'Paste') THEN activity
            WHEN contains(activity, 'Move') THEN 'Move' ELSE 'Other' END AS activity_group
FROM g JOIN k ON g.id = k.id AND g.event_id = k.event_id
"""


INGEST_TRAIN_LOGS_SQL = _ingest_sql("train_logs")
INGEST_TEST_LOGS_SQL = _ingest_sql("test_logs")

INGEST_TRAIN_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_scores WHERE id IS NOT NULL),
g AS (SELECT d.id, d.score, d.score IN (SELECT score FROM score_grid) AS good FROM d),
l AS (SELECT id, count(DISTINCT score) FILTER (WHERE good) AS n_good, max(score) FILTER (WHERE good) AS s FROM g GROUP BY id),
t AS (SELECT DISTINCT id FROM train_logs),
a AS (SELECT coalesce(l.id, t.id) AS id, l.n_good, l.s, t.id IS NOT NULL AS has_logs FROM l FULL JOIN t ON l.id = t.id)
SELECT id, CASE WHEN n_good = 1 THEN s END AS score, has_logs,
       CASE WHEN n_good IS NULL THEN 'no_label' WHEN n_good > 1 THEN 'conflict' WHEN n_good = 0 THEN 'invalid'
            WHEN has_logs THEN 'ok' ELSE 'no_logs' END AS status
FROM a
"""
