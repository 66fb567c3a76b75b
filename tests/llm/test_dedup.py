"""Exact, near and passage de-duplication against brute force on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from keytrace.llm import dedup_exact, dedup_simhash, dedup_substrings
from tests.llm.reference import duck_sql
from tests.oracle import assert_same

DOCS = "doc_id long, text string, _text string, kept string, fingerprint string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], DOCS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_groups_match_sql(spark, data, folder):
    base = f"{data}/{folder}"
    assert_same(dedup_exact.duplicate_documents(spark, base), duck_sql(base, dedup_exact.DUPLICATE_DOCUMENTS_SQL))


def test_exact_groups_of_odd_texts(spark):
    texts = [(5, "a  b"), (3, "a\t\nb"), (3, "a b"), (7, None), (8, ""), (9, " "), (None, "z"), (1, "x" * 300 + "1"), (2, "x" * 300 + "2")]
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in dedup_exact.exact_groups(docs(spark, texts), bits=64).collect()}
    assert rows == {(5, 3, 3, False), (3, 3, 3, True), (7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True), (None, None, 1, True), (1, 1, 1, True), (2, 2, 1, True)}
    assert dedup_exact.exact_groups(docs(spark, [])).count() == 0


def plain_simhash(text, n=3):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(monkeypatch):
    rng = random.Random(1)
    texts = ["", " \n", "One", "one TWO", "É a b\x0bc"] + [" ".join(rng.choice("ab cd ef gh".split()) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for block in (dedup_simhash.BLOCK, 10):  # long texts are read in blocks
        monkeypatch.setattr(dedup_simhash, "BLOCK", block)
        assert [dedup_simhash.simhash(t, 3) for t in texts] == [plain_simhash(t) for t in texts]


def test_every_near_pair_is_found(spark):
    rng = random.Random(2)
    values = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))}
    for v in list(values):
        for bits in range(1, 6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = dedup_simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 300


def test_near_copies_send_no_table_through_the_driver(spark):
    found = dedup_simhash.near_duplicates(docs(spark, [(i, f"w{i} w{i % 3} w") for i in range(30)]))
    assert found.count() == 30
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_groups_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, long), (4, long + " end"), (6, None), (2, ""), (3, "alone here now"), (3, "alone here now"), (None, long.upper())]
    got = sorted(((r.doc_id, r.component_id) for r in dedup_simhash.near_duplicates(docs(spark, rows)).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (6, 2), (2, 2), (3, 3), (3, 3), (None, 4)], key=str)
    assert dedup_simhash.near_duplicates(docs(spark, [])).count() == 0


def test_chains_become_one_component(spark):
    from keytrace.llm.graph import components

    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    random.Random(3).shuffle(links)
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(4)
    for text in [b"a", b"banana", b"a" * 50, b"\0\0\0a\0\0"] + [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 90))) for _ in range(100)]:
        data = np.frombuffer(text, np.uint8)
        order = dedup_substrings.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for k, shared in enumerate(dedup_substrings.common_prefixes(data, order)[1:], 1):
            a, b = text[order[k - 1] :], text[order[k] :]
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_repeat_that_sorts_last_among_the_windows():
    # the ends yyz, yz and z are too short for a window and sort after it
    found = dedup_substrings.repeated_windows([b"ayyyz", b"byyyz"], np.array([1, 1]), 4)
    assert [f.tolist() for f in found] == [[False, True], [False, True]]
    assert [f.tolist() for f in dedup_substrings.repeated_windows([b"abcd"], np.array([1]), 4)] == [[False]]


def without_repeats(texts, length):
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = {j for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1 for j in range(i, i + length)}
        yield bytes(b for j, b in enumerate(text) if j not in gone), sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("segments", [dedup_substrings.SHARD_SEGMENTS, 1])
def test_repeated_passages_go(spark, monkeypatch, segments):
    rng = random.Random(5)
    words = ["é", "ab", "cde", "fg", "hijk"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = make(60)
    texts = [make(rng.randint(0, 80)) for _ in range(12)] + [make(20) + shared + make(30) for _ in range(6)] + [shared, shared, "z" * 150, None, "", shared[:63]]
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in dedup_substrings.remove_repeats(docs(spark, enumerate(texts)), length=64, shard_segments=segments).collect()}
    assert got == dict(enumerate(without_repeats([(t or "").encode() for t in texts], 64)))


def test_copies_of_a_window_in_many_shards_need_not_share_a_task(spark):
    # segment i has the windows i, 7, 8 and -i; the first row's anchor is not spread
    rows = [(1, 0, [], [], None)] + [(2, i, [], [], [i, 7, 8, -i]) for i in range(100, 400)] + [(3, 1, [], [], [7, 9])]
    found = dedup_substrings._merge_shards(spark.createDataFrame(rows, "anchor long, digest long, first array<int>, last array<int>, hashes array<long>"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, i, 1, 2) for i in range(100, 400)]
    # a grouped Python function would load all copies of a window at once
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()


def test_passages_in_empty_table(spark):
    assert dedup_substrings.remove_repeats(docs(spark, [])).count() == 0
