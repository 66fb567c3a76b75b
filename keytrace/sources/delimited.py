"""Comma-separated text, read by many tasks even if it is one large file.

A quoted value may hold line breaks, so where a record starts depends on all quotes before it.
Lines are read in splits as plain text. The number of quotes in each split tells whether the next
one starts within a quoted value; within a split, a running count tells it for every line. Lines are
put together to records where they are read, and only records that several splits share are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# As written by most tools: quotes within a value are doubled, nothing else is special. The mark
# that stands in for an empty field keeps it apart from a pair of quotes.
FORMAT = {"escape": '"', "multiLine": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "nullValue": "\0", "emptyValue": ""}
PARTS = pa.schema([("file", pa.string()), ("block", pa.int64()), ("opened", pa.bool_()), ("first", pa.bool_()), ("value", pa.string())])


def _cut(edges: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the lines of each split together to records.

    Yields the records that lie within a split or, with ``edges``, the parts of those that don't.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, opened, first, held = None, False, False, False, []

        def part() -> list[dict]:
            # what is left of a split lies in a record that goes on in the next one
            return [{"file": split[0], "block": split[1], "opened": opened, "first": first, "value": "\n".join(held)}] if held and edges else []

        for batch in batches:
            files, blocks, lines = batch.column("file"), batch.column("block").to_numpy(), batch.column("value")
            odd = batch.column("quotes").to_numpy() % 2 == 1
            new = (blocks[1:] != blocks[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for start, stop in zip(bounds, bounds[1:]):
                if start == stop:
                    continue
                here, rows, begins = (files[start].as_py(), int(blocks[start])), [], False
                if here != split:
                    rows += part()
                    split, opened, first, held = here, False, False, []
                    inside, begins = batch.column("quotes_before")[start].as_py() % 2 == 1, here[1] == 0
                within = (inside + np.cumsum(odd[start:stop]) - odd[start:stop]) % 2 == 1
                whole = ~within & ~odd[start:stop]
                if not edges:
                    values = lines.slice(start, stop - start).filter(pa.array(whole))
                    yield _batch(values, np.arange(len(values)) == (0 if begins and whole[0] else -1))
                for i in np.flatnonzero(~whole).tolist():
                    if not within[i]:
                        opened, first, held = True, begins and i == 0, []
                    held.append(lines[start + i].as_py())
                    if within[i] and odd[start + i]:
                        if opened != edges:
                            rows.append({"file": split[0], "block": split[1], "opened": opened, "first": first, "value": "\n".join(held)})
                        opened, first, held = False, False, []
                inside = bool(within[-1] ^ odd[stop - 1])
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, PARTS) if edges else _batch(pa.array([r["value"] for r in rows]), [r["first"] for r in rows])
        if rows := part():
            yield pa.RecordBatch.from_pylist(rows, PARTS)

    return cut


def _batch(values: pa.Array, first: Iterable[bool]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([values, pa.array(first, pa.bool_())], names=["value", "first"])


def records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the files in ``path``: its text, and whether it is a file's first."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each split
    splits = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    splits = splits.select("file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"))
    # lines stay where they are read, in their order
    lines = lines.join(F.broadcast(splits), ["file", "block"])
    whole = lines.mapInArrow(_cut(edges=False), "value string, first boolean")

    # a record that several splits share has a part in each, at most two to a split
    parts = lines.mapInArrow(_cut(edges=True), "file string, block long, opened boolean, first boolean, value string")
    number = F.count_if("opened").over(Window.partitionBy("file").orderBy("block", "opened"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "opened", "value"))), lambda x: x["value"]), "\n")
    spanning = parts.withColumn("number", number).groupBy("file", "number").agg(joined.alias("value"), F.bool_or("first").alias("first"))
    return whole.union(spanning.select("value", "first"))


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header line that every file starts with.

    An empty field is null, a pair of quotes an empty string. Lines end with a line feed, or with a
    carriage return before it if the header does.
    """
    header = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if header is None:
        return spark.createDataFrame([], T.StructType())
    line = header["value"]
    names = [c or "" for c in spark.createDataFrame([(line.rstrip("\r"),)], "v string").select(F.split(F.regexp_replace("v", '"', ""), ",")).first()[0]]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    text = F.regexp_replace("value", "\r$", "") if line.endswith("\r") else F.col("value")
    rows = records(spark, path).where("NOT first AND value != ''")
    return rows.select(F.from_csv(text, schema.simpleString()[7:-1].replace(":", " "), FORMAT).alias("row")).select("row.*")
