"""Encoding against the tiktoken library, exact round trips, and packings without gaps or losses."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from keytrace.llm import bpe, packing
from keytrace.llm.shared import read_table, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_ids_and_round_trip(monkeypatch, reference, chunk):
    rng = random.Random(1)
    marks = "  \n\t'''sstrevlmd09,!é\u3000漢😀A\u00a0"
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["", "ab" * 3000, "<|endoftext|>", "\0'll\0"]
    monkeypatch.setattr(bpe, "CHUNK", chunk)
    encoder = bpe.Encoder(reference._mergeable_ranks, cached_words=100)
    packed = list(encoder.encode(texts))
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [reference.encode_ordinary(t) for t in texts]
    assert [encoder.decode(p, encoder.offsets(p)).decode() for p in packed] == texts


def test_vocabulary_files_agree():
    assert bpe.read_ranks(tokenizer_file("byte_bpe_50k.json")) == bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


def test_encoded_documents(spark, data, reference):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, f"{data}/odd", "documents").collect()}
    for row in bpe.encoded_documents(spark, f"{data}/odd").collect():
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def check_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packed_documents(spark, data, reference):
    rows = packing.packed_documents(spark, f"{data}/odd").collect()
    texts = {r.doc_id: r.text or "" for r in read_table(spark, f"{data}/odd", "documents").collect()}
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for doc_id, text in texts.items():
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(reference.encode_ordinary(text)) + 1
        assert all(p.length == 2048 for p in pieces[1:])
    assert check_sequences(rows, 2048) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


@pytest.mark.parametrize("lengths", [[], [10], [6, 6, 6], [5] * 7, [9, 1, 1, 8, 2, 7, 3, 3, 4, 10], [3] * 50 + [4] * 50])
def test_packing_of_few_lengths(spark, lengths):
    pieces = spark.createDataFrame([(n, "same") for n in lengths], "length long, name string")
    rows = packing.pack(pieces, 10).collect()
    assert Counter(r.length for r in rows) == Counter(lengths)
    assert check_sequences(rows, 10) == packing.Plan(Counter(lengths), 10).sequences


def fewest(lengths, capacity):
    """The fewest sequences, by trying everything."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best and i < len(lengths):
            return
        if i == len(lengths):
            best = min(best, len(rooms))
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest[rest.index(room)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    rng = random.Random(7)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.Plan.__new__(packing.Plan)
        plan.capacity, plan.left, plan.slots, plan.sequences = 12, dict(Counter(lengths)), [], 0
        plan.sizes, plan.used = sorted(plan.left), dict.fromkeys(plan.left, 0)
        while plan._reduce():
            pass
        rest = [size for size in plan.sizes for _ in range(plan.left[size])]
        assert plan.sequences + fewest(rest[::-1], 12) == fewest(lengths, 12)
