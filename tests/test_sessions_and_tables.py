"""The caller's functions over sessions, and the comparison of tables, against plain Python."""

import random
from collections import Counter

import pytest

from keytrace.operators.compare import differing_rows
from tests.exchanges import moved_rows


def plain(events, pause):
    """(longest_run, run_start, largest_loss) of ordered (event_id, down, up, words)."""
    best, run = (0, None), None
    for i, (event, down, up, _) in enumerate(events):
        before = events[i - 1][2] if i else None
        parted = not i or down is None or before is None or down - before >= pause
        run = (1, event) if parted else (run[0] + 1, run[1])
        best = run if run[0] > best[0] else best
    words = [w for *_, w in events if w is not None]
    return *best, max((a - b for i, a in enumerate(words) for b in words[i:]), default=None)


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_differing_rows(spark, buckets):
    left = [("a", 1), ("a", 1), ("b", None), (None, 1), ("", 0), ("é", 2), ("same", 3), ("same", 3)]
    right = [("a", 1), ("b", None), ("b", None), (None, None), ("", None), ("é", 2), ("same", 3), ("same", 3)]
    tables = [spark.createDataFrame(rows, "t string, n long") for rows in (left, right)]
    a, b = Counter(left), Counter(right)
    want = {row: (a[row], b[row]) for row in a | b if a[row] != b[row]}
    got = differing_rows(tables[0], tables[1].select("n", "t"), buckets).collect()
    assert {(r.t, r.n): (r.left_count, r.right_count) for r in got} == want and len(got) == len(want)
    assert differing_rows(tables[0], tables[0].repartition(4), buckets).count() == 0
    with pytest.raises(ValueError):
        differing_rows(tables[0], tables[1].drop("n"))


@pytest.mark.parametrize("sent_hashes", [0, 100])
def test_only_differing_rows_are_compared(spark, sent_hashes):
    table = spark.range(5000).selectExpr("id", "concat('t', id) AS t")
    other = table.where("id != 7").unionByName(table.where("id = 9"))
    found = differing_rows(table, other, 4, sent_hashes)
    assert sorted(map(tuple, found.collect())) == [(7, "t7", 1, 0), (9, "t9", 1, 2)]
    assert not sent_hashes or moved_rows(found) < 10
