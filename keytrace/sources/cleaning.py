"""Cleaning rules for logs and labels.

* ``distinct_events`` removes exact repeated log rows and range-partitions the
  result on ``(id, event_id)``, so one very long session is spread over many
  tasks and every later ordered scan (see ``operators.scan``) can run on it.
* ``validate_logs`` splits a log into kept rows and a quarantine with reasons.
* ``label_status`` / ``clean_labels`` keep one grid score per session.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrace.sources.tables import LOG_NAMES

# Activities that keep their own name; any activity containing "Move" is Move.
ACTIVITY_NAMES = ["Input", "Remove/Cut", "Nonproduction", "Replace", "Paste"]
# The columns that must be present (non-null) on a good log row.
REQUIRED_LOG_COLUMNS = [
    "id",
    "event_id",
    "action_time",
    "activity",
    "down_event",
    "up_event",
    "text_change",
    "cursor_position",
    "word_count",
]
NON_NEGATIVE_LOG_COLUMNS = ["action_time", "cursor_position", "word_count"]

BLOCK = "_blk"
# Events per block of an ordered session scan (consecutive event_id values).
BLOCK_WIDTH = 4096
# Events in a partition of a log dealt out by key, which bounds what one task sorts.
EVENTS_PER_PARTITION = 250_000


def activity_group(activity: Column) -> Column:
    """The activity category: Move for any ``Move From .. To ..`` text, Other for unknown values."""
    return (
        F.when(activity.isin(*ACTIVITY_NAMES), activity)
        .when(activity.contains("Move"), F.lit("Move"))
        .when(activity.isNotNull(), F.lit("Other"))
    )


def deal_out(logs: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """The log hash-partitioned on ``keys``, with more partitions the more rows it has.

    ``rows`` is their number; they are counted when it is not given.
    """
    parts = math.ceil((logs.count() if rows is None else rows) / EVENTS_PER_PARTITION)
    few = parts <= logs.sparkSession.sparkContext.defaultParallelism
    return logs.repartition(*keys) if few else logs.repartition(parts, *keys)


def deal_blocks(logs: DataFrame, width: int | None = None, rows: int | None = None) -> DataFrame:
    """The log hash-partitioned on (id, block) and tagged with the block.

    The block (``_blk``) is ``event_id div width``: a slice of one session's events, so
    a session holding a large share of all rows is spread over many tasks.
    """
    return deal_out(logs.withColumn(BLOCK, F.expr(f"event_id div {width or BLOCK_WIDTH}")), ["id", BLOCK], rows)


def distinct_in_blocks(dealt: DataFrame) -> DataFrame:
    """The rows of ``deal_blocks`` without repeats, sorted by event within each block.

    Rows with the same (id, event_id) are copies of one event, so repeats are removed by
    that key alone: the scan then reads only the columns a job uses, not every column.
    """
    in_block = Window.partitionBy("id", BLOCK).orderBy("event_id")
    # of copies, which share a rank, only the first has it as its row number too
    numbered = dealt.withColumns({"_row": F.row_number().over(in_block), "_rank": F.rank().over(in_block)})
    return numbered.where("_row = _rank").drop("_row", "_rank")


def distinct_events(logs: DataFrame, width: int | None = None, rows: int | None = None) -> DataFrame:
    """Exact repeats removed; rows dealt out by ``deal_blocks``.

    The ordered scans of ``operators.scan`` share its exchange and its sort.
    """
    return distinct_in_blocks(deal_blocks(logs, width, rows))


def check_logs(logs: DataFrame, blocks: bool = False) -> DataFrame:
    """The distinct rows of a log with the ``reason`` why a row is bad, null for clean rows.

    A row is bad if a required column is null or a duration, cursor or word count is
    negative, or if another good row with other values has the same (id, event_id).
    With ``blocks`` the rows keep the tag of their block.
    """
    null_reason = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED_LOG_COLUMNS]
    )
    neg_reason = F.concat_ws(
        ",", *[F.when(F.col(c) < 0, F.lit(f"negative {c}")) for c in NON_NEGATIVE_LOG_COLUMNS]
    )
    reason = F.concat_ws(",", F.nullif(null_reason, F.lit("")), F.nullif(neg_reason, F.lit("")))
    # dedup, the key check and ordered scans of the result share one hash exchange on (id, block)
    rows = deal_blocks(logs.select(LOG_NAMES)).dropDuplicates().withColumn("reason", F.nullif(reason, F.lit("")))
    good = F.count(F.when(F.col("reason").isNull(), 1)).over(_key_window(["id", BLOCK, "event_id"]))
    conflict = F.when(F.col("_good") > 1, F.lit("conflicting rows for (id, event_id)"))
    checked = rows.withColumn("_good", good).withColumn("reason", F.coalesce("reason", conflict)).drop("_good")
    return checked if blocks else checked.drop(BLOCK)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of ``check_logs``: clean rows gain ``activity_group``, the others keep ``reason``."""
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean.withColumn("activity_group", activity_group(F.col("activity"))), checked.where(F.col("reason").isNotNull())


def validate_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a log into (clean, quarantine) by the rules of ``check_logs``."""
    return split_checked(check_logs(logs))


def clean_events(logs: DataFrame) -> DataFrame:
    """The clean rows of a log, dealt out and tagged like those of ``distinct_events``.

    Feature blocks take them as they are, without a further exchange, sort or search for repeats.
    """
    return check_logs(logs, blocks=True).where(F.col("reason").isNull()).drop("reason")


def _key_window(key: list[str]):
    return Window.partitionBy(*key)


def label_status(scores: DataFrame, grid: DataFrame, log_ids: DataFrame) -> DataFrame:
    """One row per id in the labels or the logs: (id, score, has_logs, status).

    A label row is bad if id or score is null or the score is not on the grid.
    Exact repeats count once. An id with two or more different good scores is a
    ``conflict``; ``invalid`` if all its label rows were bad; ``no_logs`` /
    ``no_label`` when one side is missing; ``ok`` otherwise.
    """
    grid_scores = grid.select(F.col("score").alias("_g")).distinct()
    labelled = (
        scores.dropDuplicates()
        .join(F.broadcast(grid_scores), F.col("score") == F.col("_g"), "left")
        .withColumn("_good", F.col("id").isNotNull() & F.col("_g").isNotNull())
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct(F.when(F.col("_good"), F.col("score"))).alias("_n_good"),
            F.max(F.when(F.col("_good"), F.col("score"))).alias("_score"),
        )
    )
    logged = log_ids.select("id").distinct().withColumn("_has_logs", F.lit(True))
    both = labelled.join(logged, "id", "full")
    has_logs = F.coalesce(F.col("_has_logs"), F.lit(False))
    status = (
        F.when(F.col("_n_good").isNull(), F.lit("no_label"))
        .when(F.col("_n_good") > 1, F.lit("conflict"))
        .when(F.col("_n_good") == 0, F.lit("invalid"))
        .when(has_logs, F.lit("ok"))
        .otherwise(F.lit("no_logs"))
    )
    return both.select(
        "id",
        F.when(F.col("_n_good") == 1, F.col("_score")).alias("score"),
        has_logs.alias("has_logs"),
        status.alias("status"),
    )


def clean_labels(scores: DataFrame, grid: DataFrame) -> DataFrame:
    """(id, score): one good grid score per id; conflicting and off-grid ids left out.

    Does not look at the logs; join with a log to keep only sessions that have both.
    """
    grid_scores = grid.select(F.col("score").alias("_g")).distinct()
    return (
        scores.where(F.col("id").isNotNull() & F.col("score").isNotNull())
        .join(F.broadcast(grid_scores), F.col("score") == F.col("_g"), "left_semi")
        .groupBy("id")
        .agg(F.count_distinct("score").alias("_n"), F.max("score").alias("score"))
        .where(F.col("_n") == 1)
        .select("id", "score")
    )
