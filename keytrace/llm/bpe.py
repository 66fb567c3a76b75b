"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are cut into words without a regular expression. Every character gets a symbol
from its class and its neighbours, each symbol is a function from the state before the
character to the state after it, and composing those functions (an associative scan over
blocks of characters) gives the state everywhere at once. A table of symbols and states
says where words start. Each word's bytes are then merged pair by pair, lowest rank
first; a bounded cache keeps the ids of words already seen.
"""

from __future__ import annotations

import base64
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.shared import read_table, tokenizer_file

# Character classes, which are also the states "inside a run of this class".
LETTER, NUMBER, OTHER, SPACE = range(4)
# Further states: after a blank that the next word takes in; with one or two letters of a
# contraction to come; after a finished word.
BLANK, ONE_MORE, TWO_MORE, DONE = range(4, 8)
# Further symbols: a blank or another white-space character right before a word, and an
# apostrophe that would start a contraction of two or three characters.
TO_BLANK, TO_WORD, SHORT, LONG = range(4, 8)
# Added to the symbol of a text's first character.
FIRST = 8

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_RANK = 1 << 60
BLOCK = 64
CHUNK = 1 << 20
LONG_WORD = 200


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray]:
    """For ``8 * symbol + state``: the next state, and whether a word starts at the character."""
    after, starts = np.zeros(128, np.uint8), np.zeros(128, bool)
    for symbol in range(8):
        for state in range(8):
            if state in (ONE_MORE, TWO_MORE):
                step = (DONE if state == ONE_MORE else ONE_MORE, False)
            elif symbol in (SHORT, LONG):
                step = (OTHER, False) if state in (OTHER, BLANK) else (ONE_MORE if symbol == SHORT else TWO_MORE, True)
            elif symbol in (TO_BLANK, TO_WORD):
                step = (BLANK if symbol == TO_BLANK else DONE, True)
            else:
                step = (symbol, state != symbol and (state != BLANK or symbol == SPACE))
            after[8 * symbol + state], starts[8 * symbol + state] = step
    for symbol in range(8):
        at = 8 * (symbol + FIRST)
        after[at : at + 8], starts[at : at + 8] = after[8 * symbol + DONE], True
    return after, starts


def symbols(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each character; ``first`` marks characters that begin a text."""
    classes = character_classes()
    following = np.append(codes[1:], 0x20)
    following[np.flatnonzero(first[1:])] = 0x20
    out = classes[codes]
    before_word = (out == SPACE) & (classes[following] != SPACE)
    out[before_word] = np.where(codes[before_word] == 0x20, TO_BLANK, TO_WORD)
    quotes = np.flatnonzero(codes == ord("'"))
    one, two = following[quotes], np.append(following[1:], 0x20)[quotes]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    out[quotes[np.isin(one.astype(np.int64) << 32 | two, pairs)]] = LONG
    return out + FIRST * first.astype(np.uint8)


def word_starts(symbol: np.ndarray, state: int = DONE) -> tuple[np.ndarray, int]:
    """Positions where words start, given the state before the first character, and the last state."""
    after, starts = automaton()
    n, blocks = len(symbol), -(-len(symbol) // BLOCK)
    rows = np.zeros((blocks, BLOCK), np.int16)
    rows.reshape(-1)[:n] = symbol
    columns = np.ascontiguousarray(rows.T) * 8
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))  # each block as one function of the state before it
    for column in columns:
        whole = after.take(column[:, None] + whole)
    step = 1
    while step < blocks:  # compose with ever more blocks before
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step], axis=1)
        step *= 2
    current = np.append(np.uint8(state), whole[:-1, state]).astype(np.uint8)
    found = np.empty((BLOCK, blocks), bool)
    last = state
    for i, column in enumerate(columns):
        at = column + current
        found[i], current = starts[at], after[at]
        if i == (n - 1) % BLOCK:
            last = int(current[-1])
    return np.flatnonzero(found.T.reshape(-1)[:n]), last


class Merges:
    """Pair merging: the neighbours of lowest rank join, leftmost first, until none has a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_RANK)

    def together(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many short words; every round joins one pair in each word that still has one."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        place, word = np.arange(len(ids)), np.repeat(np.arange(len(words)), lengths)
        tokens, kept = ids.copy(), np.zeros(len(ids), bool)

        def scores(at: np.ndarray) -> np.ndarray:
            inside = np.minimum(at + 1, len(ids) - 1)
            return np.where((word[at] == word[inside]) & (inside > at), self.rank(ids[at], ids[inside]), NO_RANK)

        score = scores(np.arange(len(ids)))
        while len(ids):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(np.where(score < NO_RANK, score << 32 | np.arange(len(ids)), NO_RANK), firsts)
            going = lowest < NO_RANK
            if not going.all():  # these words are finished
                stay = np.repeat(going, np.diff(firsts, append=len(ids)))
                tokens[place[~stay]], kept[place[~stay]] = ids[~stay], True
                moved = np.cumsum(stay) - 1
                ids, place, word, score = ids[stay], place[stay], word[stay], score[stay]
                at = moved[lowest[going] & 0xFFFFFFFF]
            else:
                at = lowest & 0xFFFFFFFF
            if not len(ids):
                break
            ids[at] = score[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))  # each word before has lost one
            ids, place, word, score = ids[stay], place[stay], word[stay], score[stay]
            score[at] = scores(at)
            left = at[at > 0] - 1
            score[left] = scores(left)
        packed = tokens[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.repeat(np.arange(len(words)), lengths)[kept], minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def alone(self, word: bytes) -> bytes:
        """Packed ids of one long word, by a heap in n log n steps."""
        n, ranks = len(word), self.ranks
        end, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), bytearray(b"\1") * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2], NO_RANK)) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not alive[i] or middle >= n or end[middle] != stop:
                continue
            alive[middle], end[i] = 0, stop
            pairs = [(before[i], stop)] if before[i] >= 0 else []
            if stop < n:
                before[stop] = i
                pairs.append((i, end[stop]))
            for a, b in pairs:
                if (r := ranks.get(word[a:b], NO_RANK)) < NO_RANK:
                    heapq.heappush(heap, (r, a, b))
        return np.array([ranks[word[i : end[i]]] for i in range(n) if alive[i]], "<u4").tobytes()


class WordIds(dict):
    """Packed ids of the words seen first; those of later words are in ``others`` while a batch lasts."""

    def __init__(self, merges: Merges, limit: int):
        super().__init__()
        self.merges, self.limit, self.others = merges, limit, {}

    def __missing__(self, word: str) -> bytes:
        return self.others[word]

    def look_up(self, words: list[str]) -> list[bytes]:
        self.others = {}
        new = [w for w in set(words) if w not in self]
        short = [w for w in new if len(w) <= LONG_WORD]
        ids = dict(zip(short, self.merges.together([w.encode() for w in short])))
        self.others = {w: self.merges.alone(w.encode()) for w in new if len(w) > LONG_WORD}
        (self if len(self) + len(ids) <= self.limit else self.others).update(ids)
        return list(map(self.__getitem__, words))


class Encoder:
    """Encodes texts to packed little-endian 32-bit ids, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], cached_words: int = 500_000):
        self.words = WordIds(Merges(ranks), cached_words)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.length) - self.length

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text, in order."""
        batch: list[str] = []
        size = 0
        for text in texts:
            if size + len(text) > CHUNK and batch:
                yield from self._short(batch)
                batch, size = [], 0
            if len(text) > CHUNK:
                yield b"".join(self._long(text))
            else:
                batch.append(text)
                size += len(text)
        yield from self._short(batch)

    def _words(self, text: str, starts: np.ndarray) -> list[bytes]:
        at = [*starts.tolist(), len(text)]
        return self.words.look_up([text[a:b] for a, b in zip(at, at[1:])])

    def _short(self, texts: list[str]) -> Iterator[bytes]:
        joined = "".join(texts)
        if not joined:
            yield from (b"" for _ in texts)
            return
        ends = np.cumsum([len(t) for t in texts])
        first = np.zeros(len(joined) + 1, bool)
        first[np.append(0, ends)] = True
        starts, _ = word_starts(symbols(np.frombuffer(joined.encode("utf-32-le"), "<u4"), first[:-1]))
        ids, done = self._words(joined, starts), 0
        for upto in np.searchsorted(starts, ends).tolist():
            yield b"".join(ids[done:upto])
            done = upto

    def _long(self, text: str) -> Iterator[bytes]:
        """One text in pieces; the state goes on from piece to piece, and so does an unfinished word."""
        state, rest = DONE, ""
        for at in range(0, len(text), CHUNK):
            piece = text[at : at + CHUNK]
            codes = np.frombuffer(text[at : at + CHUNK + 2].encode("utf-32-le"), "<u4")
            found, state = word_starts(symbols(codes, np.zeros(len(codes), bool))[: len(piece)], state)
            if not len(found):
                rest += piece
                continue
            at = found.tolist()
            words = [rest + piece[: at[0]], *(piece[a:b] for a, b in zip(at, at[1:]))]
            yield from self.words.look_up(words if words[0] else words[1:])
            rest = piece[at[-1] :]
        yield from self.words.look_up([rest])

    def offsets(self, packed: bytes) -> bytes:
        """The byte at which each token starts in its text, packed like the ids."""
        length = self.length[np.frombuffer(packed, "<u4")]
        return (np.cumsum(length) - length).astype("<u4").tobytes()

    def decode(self, packed: bytes, offsets: bytes) -> bytes:
        """The bytes of the text: each token's bytes go to its offset."""
        ids, at = np.frombuffer(packed, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        length = self.length[ids]
        source = np.repeat(self.start[ids] - at, length)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` rank file or the vocabulary of a byte-level ``.json`` tokenizer."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in model.get("added_tokens", [])}
        return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and vocabulary, so that its cache serves all tasks."""
    return Encoder(read_ranks(path))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text.

    Returns the columns in ``keep`` plus ``token_ids`` and ``token_offsets``: for each token
    its id and the byte where it starts, as packed little-endian unsigned 32-bit integers.
    A null text counts as empty and gives no tokens. Other columns do not matter, rows may
    repeat, and an empty table gives an empty result. ``vocabulary`` is a file that every
    executor can read.
    """
    source = docs.select(*[docs[c] for c in keep], F.coalesce(docs[text], F.lit("")).alias("_text"))
    schema = docs.select(*[docs[c] for c in keep]).schema.add("token_ids", "binary").add("token_offsets", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for rows in small_batches(batches):
            ids = list(bpe.encode(rows.column("_text").to_pylist()))
            columns = [*rows.columns[:-1], pa.array(ids, pa.binary()), pa.array([bpe.offsets(x) for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The inverse of ``encode``: the columns in ``keep`` plus ``decoded``, the text's bytes."""
    schema = encoded.select(*keep).schema.add("decoded", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for rows in small_batches(batches):
            pairs = zip(rows.column("token_ids").to_pylist(), rows.column("token_offsets").to_pylist())
            texts = [bpe.decode(a, b) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-2], pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(*keep, "token_ids", "token_offsets").mapInArrow(run, schema)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Slices of few rows, so that what is made of their texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encoded_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = encode(read_table(spark, base, "documents"), vocabulary).withColumns(
        {"n_tokens": (F.octet_length("token_ids") / 4).cast("long"), "ids_sha256": F.sha2("token_ids", 256)}
    )
    kept = ("doc_id", "n_tokens", "ids_sha256")
    return decode(encoded, vocabulary, kept).select(*kept, F.sha2("decoded", 256).alias("decoded_sha256"))
