"""Reading the log, label and score-grid tables, binding columns by name.

A table folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
CSV input is read with a header and quoted multi-line values, since text changes
contain commas, quotes and newlines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytrace.sources.delimited import read_delimited

# The eleven columns of a keystroke log, in table order, with their types.
LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("event_id", T.LongType()),
    ("down_time", T.LongType()),
    ("up_time", T.LongType()),
    ("action_time", T.LongType()),
    ("activity", T.StringType()),
    ("down_event", T.StringType()),
    ("up_event", T.StringType()),
    ("text_change", T.StringType()),
    ("cursor_position", T.LongType()),
    ("word_count", T.LongType()),
]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_COLUMNS])
LOG_NAMES = [n for n, _ in LOG_COLUMNS]

SCORE_COLUMNS: list[tuple[str, T.DataType]] = [("id", T.StringType()), ("score", T.DoubleType())]
GRID_COLUMNS: list[tuple[str, T.DataType]] = [
    ("score", T.DoubleType()),
    ("label", T.StringType()),
    ("band", T.StringType()),
]


class SchemaError(ValueError):
    """A table lacks a required column or holds one of an unusable type."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def bind_columns(df: DataFrame, columns: list[tuple[str, T.DataType]], table: str = "table") -> DataFrame:
    """Select the named columns, cast to the declared types; extra columns are ignored.

    Columns are bound by header name, never by position.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [n for n, _ in columns if n.lower() not in present]
    if missing:
        raise SchemaError(f"{table}: missing column(s) {missing}; found {df.columns}")
    return df.select([F.col(present[n.lower()]).cast(t).alias(n) for n, t in columns])


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or CSV table; CSV keeps quoted newlines and doubled quotes."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_delimited(spark, path)
    return spark.read.parquet(path)


def read_logs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A keystroke log with the eleven named columns, typed."""
    return bind_columns(read_table(spark, path, fmt), LOG_COLUMNS, path)


def read_scores(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Label rows ``(id, score)``, typed; not yet cleaned."""
    return bind_columns(read_table(spark, path, fmt), SCORE_COLUMNS, path)


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """The score grid ``(score, label, band)``."""
    return bind_columns(read_table(spark, path), GRID_COLUMNS, path)


def train_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_logs(spark, table_path(base, "train_logs"))


def test_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_logs(spark, table_path(base, "test_logs"))


def train_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_scores(spark, table_path(base, "train_scores"))


def score_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_grid(spark, table_path(base, "score_grid"))
