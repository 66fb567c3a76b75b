"""Licence detection by weighted terms, with inheritance along directories.

The passages of a file are compared with the full licence texts and with the short notices that
headers carry, by the cosine of their term vectors, weighted by how rare a term is among all
files. A passage is as long as the text it is compared with, so that years, holders and code
around it don't count. A file without a notice of its own takes the licence of the licence file
in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.bpe import small_batches
from keytrace.llm.shared import join_groups, read_table, settle
from keytrace.llm.url_rules import url_host_and_path

GPL_HEADER = "GNU General Public License as published by the Free Software Foundation, either version {} of the License, or at your option any later version"
# Short notices and titles. The texts of Creative Commons are told apart by their titles.
NOTICES = [
    ("All rights reserved", "All rights reserved"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ("GPL", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", GPL_HEADER.format(2)),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", GPL_HEADER.format(3)),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
SIMILARITY = 0.8
# In a notice of up to so many terms each one matters, so all must occur.
SHORT = 8


def licence_texts() -> list[tuple[str, str]]:
    """The full licence texts by licence, without copyright lines."""
    files = sorted(resources.files("keytrace.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), re.sub(r"(?im)^\s*copyright\b.*$", "", f.read_text("utf-8"))) for f in files]


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


@lru_cache(maxsize=None)
def damped(n: int) -> float:
    """A term's number as it counts: every further one adds less, or common words would decide."""
    return 1 + math.log(n) if n else 0.0


class Templates:
    """Licence texts and notices as weighted vectors; a term that none has weighs as much as a term of a single file."""

    def __init__(self, texts: list[tuple[str, str]], files: int, containing: dict[str, int], similarity: float = SIMILARITY):
        self.rarest = (math.log(files + 1) + 1) ** 2
        self.weight = {t: (math.log((files + 1) / (containing.get(t, 0) + 1)) + 1) ** 2 for _, text in texts for t in terms(text)}
        self.texts = []
        for name, text in texts:
            words = terms(text)
            own = Counter(words)
            # a term's value is its damped count times its weight's root, so this is its part of the squared length
            part = {w: damped(n) ** 2 * self.weight[w] for w, n in own.items()}
            total = sum(part[w] for w in sorted(own))
            needed = 1 - 1e-9 if len(own) <= SHORT else similarity
            # without any of these, the other terms weigh too little for a similar passage
            telling, rest = set(), total
            for word in sorted(own, key=lambda w: (-part[w], w)):
                if rest < needed**2 * total:
                    break
                telling.add(word)
                rest -= part[word]
            self.texts.append((name, own, part, frozenset(telling), len(words), total, needed))

    def closest_passage(self, words: list[str], own: Counter[str], length: int, total: float) -> tuple[float, float]:
        """The highest cosine of any ``length`` neighbouring words with a text, and the weight of the terms they share."""
        count: Counter[str] = Counter()
        all_, shared, common, best = 0.0, 0.0, 0.0, (0.0, 0.0)
        for i, word in enumerate(words):
            weight = self.weight.get(word, self.rarest)
            few, more = damped(count[word]), damped(count[word] + 1)
            all_ += weight * (more**2 - few**2)
            shared += weight * damped(own[word]) * (more - few)
            common += weight * (word in own and not count[word])
            count[word] += 1
            if i >= length:
                gone = words[i - length]
                weight = self.weight.get(gone, self.rarest)
                count[gone] -= 1
                few, more = damped(count[gone]), damped(count[gone] + 1)
                all_ -= weight * (more**2 - few**2)
                shared -= weight * damped(own[gone]) * (more - few)
                common -= weight * (gone in own and not count[gone])
            if shared > 0 and shared * shared > best[0] ** 2 * all_ * total:
                best = (shared / math.sqrt(all_ * total), common)
        return best

    def best(self, text: str) -> tuple[str | None, float | None]:
        """The licence that most of the text speaks for, and its similarity; a full text outweighs the notices in it."""
        words = terms(text)
        distinct = frozenset(words)
        found: tuple[float, float, str | None] = (0.0, 0.0, None)
        for name, own, part, telling, length, total, needed in self.texts:
            if telling.isdisjoint(distinct) or sum(part[w] for w in part.keys() & distinct) < needed**2 * total:
                continue
            score, common = self.closest_passage(words, own, length, total)
            if score >= needed:
                found = max(found, (round(common, 6), min(round(score, 9), 1.0), name), key=lambda x: x[:2])
        return (found[2], found[1]) if found[2] else (None, None)


def _count_terms(files: DataFrame, vocabulary: frozenset[str]) -> dict[str | None, int]:
    """In how many files each term occurs, and under None the number of files."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys([None, *sorted(vocabulary)], 0)
        for rows in small_batches(batches):
            for text in rows.column("text").to_pylist():
                counts[None] += 1
                for word in vocabulary.intersection(terms(text or "")):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"])

    return {r["term"]: r["n"] for r in files.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


def find_notices(files: DataFrame, keep: tuple[str, ...] = ("path",), similarity: float = SIMILARITY) -> DataFrame:
    """The columns in ``keep`` plus license and score, from each file's own text; both are null without a notice."""
    texts = [*NOTICES, *licence_texts()]
    counts = _count_terms(files, frozenset(t for _, text in texts for t in terms(text)))
    templates = Templates(texts, counts.pop(None, 0), counts, similarity)
    schema = files.select(*keep).schema.add("license", "string").add("score", "double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            found = [templates.best(t or "") for t in rows.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *columns], names=schema.names)

    return files.select(*keep, "text").mapInArrow(run, schema)


def scan_licences(files: DataFrame, keep: tuple[str, ...] = (), similarity: float = SIMILARITY) -> DataFrame:
    """The licence of every file.

    ``files`` has path (directories separated by ``/``) and text. Returns the columns in ``keep``,
    path, license, score (the similarity to the licence's text or notice), and licensed_by: the
    path that carries the notice, the file's own or a licence file's. The last three are null if
    no notice applies. In a directory with several licence files the most similar counts, then the
    first by path. Null texts have no notice, null paths no directory; repeated rows get the same
    result.
    """
    # used three times below, so that the texts are read once
    own = settle(find_notices(files, (*keep, "path"), similarity))
    own = own.withColumn("directory", F.regexp_extract("path", r"^(?s)(.*/)?", 0))
    licence_files = own.where(F.col("license").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    order = F.struct(-F.col("score"), "path")
    by_directory = licence_files.groupBy("directory").agg(F.min_by(F.struct("license", "score", F.col("path").alias("licensed_by")), order).alias("given"))

    # each directory looks at itself and all above it, and takes the deepest that has a licence file
    directories = own.where("license IS NULL AND directory IS NOT NULL").select("directory").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))
    above = directories.select(F.col("directory").alias("below"), F.explode(above).alias("directory"))
    nearest = above.join(by_directory, "directory").groupBy("below").agg(F.max_by("given", F.length("directory")).alias("given"))
    joined = join_groups(own, nearest.withColumnRenamed("below", "directory"), ["directory"], "left")
    has_own = F.col("license").isNotNull()
    return joined.select(
        *keep,
        "path",
        F.coalesce("license", "given.license").alias("license"),
        F.coalesce("score", "given.score").alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("given.licensed_by")).alias("licensed_by"),
    )


MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """One row for each document (doc_id) and each page (page_id, path, licensed_by).

    Documents have no paths, so each has only its own notice. Pages lie at the host and path of
    their url and also take the licence of a licence page in a directory above them.
    """
    documents = find_notices(read_table(spark, base, "documents"), ("doc_id",))
    host, path = url_host_and_path(F.col("url"))
    pages = read_table(spark, base, "pages").select("page_id", F.when(host != "", F.concat(host, path)).alias("path"), F.regexp_replace("html", MARKUP, " ").alias("text"))
    return documents.unionByName(scan_licences(pages, ("page_id",)), allowMissingColumns=True)
