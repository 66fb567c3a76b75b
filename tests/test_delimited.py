"""Comma-separated text with awkward values, in one file that is read by many tasks."""


import random

import pytest

from keytrace.sources.delimited import read_delimited
from keytrace.sources.tables import LOG_NAMES, read_logs
from tests.exchanges import moved_rows

# made-up values that a careless reader would change
VALUES = [None, "", " ", "a,b", 'say "hi"', '"', '""', "two\nlines", "\n", "\n\n,\n", "\r", "x\r\ny", "\\", "\\n", 'a\\"b', "NA", "null", "é … “q”", "00000001", "1e100000", "#", "'", " lead", "trail ", '",\n"']


def write(path, rows, names, end="\n"):
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or any(c in v for c in ',"\r\n') else v
    with open(path, "w", newline="", encoding="utf-8") as f:
        for row in [names, *rows]:
            f.write(",".join(map(quote, row)) + end)


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 27])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_values_arrive_unchanged(spark, tmp_path, split_bytes, end):
    rng = random.Random(split_bytes)
    rows = [(str(i), rng.choice(VALUES), rng.choice(VALUES), "z") for i in range(300)] + [("300", "long\n" * 200, "x", "z")]
    write(tmp_path / "a.csv", rows, ["n", "a", "b", "c"], end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert split_bytes > 1000 or spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 3
        got = read_delimited(spark, str(tmp_path / "a.csv"))
        assert got.columns == ["n", "a", "b", "c"]
        assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_columns_are_bound_by_name(spark, tmp_path):
    names = [*reversed(LOG_NAMES), "extra"]
    for part in range(2):  # every file has a header
        row = dict.fromkeys(names, "7") | {"id": f"0000000{part}", "text_change": "a\nb", "word_count": None}
        write(tmp_path / f"{part}.csv", [[row[n] for n in names]] * 2, names)
    rows = read_logs(spark, str(tmp_path), "csv").collect()
    assert len(rows) == 4 and {r.id for r in rows} == {"00000000", "00000001"}
    assert all(r.text_change == "a\nb" and r.word_count is None and r.event_id == 7 for r in rows)


def test_only_records_shared_by_splits_are_moved(spark, tmp_path):
    rows = [(str(i), "two\nlines" if i % 3 else "one") for i in range(3000)]
    write(tmp_path / "a.csv", rows, ["n", "a"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        got = read_delimited(spark, str(tmp_path / "a.csv"))
        assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows
        assert moved_rows(got) < 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
