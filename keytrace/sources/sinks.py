"""Writing results: versioned Parquet tables, CSV predictions, output folders.

A published table is a folder of versions. Each write goes to a new version
folder; Spark's ``_SUCCESS`` marker, written last, commits it. Readers take the
newest committed version, so a job stopped mid-write leaves nothing a reader would
accept, and a rerun replaces the table without deleting anything first.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "keytrace.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``keytrace.output.dir`` if set, else under the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/keytrace"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; return the version folder."""
    version = f"{path.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """The committed version folders of a published table, newest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted((f.toString() for f in folders if fs.exists(done(f, "_SUCCESS"))), reverse=True)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of a published table, or None."""
    return next(iter(committed_versions(spark, path)), None)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(v)


def write_predictions_csv(df: DataFrame, path: str) -> str:
    """Write ``id,score`` as comma-separated text with a header, ids kept as text.

    Values are quoted only where needed; leading and trailing spaces are kept.
    """
    version = f"{path.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    (
        df.select("id", "score")
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(version)
    )
    return version
