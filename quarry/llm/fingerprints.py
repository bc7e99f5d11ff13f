"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is the set of digests of its paragraphs.  These are cut after sentences,
and long sentences at places chosen by the characters before them, so that an
edit inside a long paragraph leaves the rest recognisable.  Each digest is
added to one cell in each of three tables; a cell holds a count, a sum of
digests and a sum of check values.  The difference of two sketches holds only
what the texts do not share, and is peeled: a cell with a single digest reveals
it, and taking it out frees others.  If a difference is too large for the cells,
both sketches are built anew with four times as many.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, shingles, slices
from quarry.sources.tables import read_table

#: Sentence marks, and the same with a line break.
SENTENCE_ENDS = [(". ", ".\n"), ("! ", "!\n"), ("? ", "?\n"), *((mark, mark + "\n") for mark in "。！？।؟")]
#: Characters in a part of a long sentence, and how many of them choose where it ends.
SHORTEST, LONGEST, CHOOSING = 128, 256, 8
TABLES = 3
#: Cells of one table in the fingerprint that is returned.
CELLS = 8
#: Cells of all sketches that are compared at once.
MOST_CELLS = 1 << 20


@dataclass
class Digests:
    """Distinct paragraph digests of many texts; ``owner`` is ascending."""

    owner: np.ndarray
    keys: np.ndarray
    count: int

    def of(self, texts: np.ndarray) -> Digests:
        """The digests of the texts with the given numbers, renumbered from 0."""
        first = np.searchsorted(self.owner, np.arange(self.count + 1))
        sizes = np.diff(first)[texts]
        at = np.repeat(first[texts] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Digests(np.repeat(np.arange(len(texts)), sizes), self.keys[at], len(texts))


def cut_sentence(text: str) -> list[str]:
    """Parts of a long sentence; where one ends depends on the text before it alone."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    ends = np.flatnonzero(shingles(codes, CHOOSING) % np.uint64(32) == 0) + CHOOSING
    parts, at = [], 0
    while len(text) - at > SHORTEST:
        chosen = ends[np.searchsorted(ends, at + SHORTEST):][:1]
        end = min([at + LONGEST, *chosen.tolist()])
        parts.append(text[at:end])
        at = end
    return [*parts, text[at:]]


def split_text(text: str) -> list[str]:
    """The paragraphs of a text, cut into sentences and parts of long sentences."""
    for mark, end in SENTENCE_ENDS:
        text = text.replace(mark, end)
    parts = text.split("\n")
    if max(map(len, parts)) <= SHORTEST:
        return parts
    return [p for part in parts for p in (cut_sentence(part) if len(part) > SHORTEST else [part])]


def part_digests(parts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each part of a text."""
    return pd.util.hash_array(parts, categorize=False) if len(parts) else np.zeros(0, dtype=np.uint64)


def paragraph_digests(texts: list[str]) -> Digests:
    """64-bit digests of the paragraphs of each text, without empty and repeated ones."""
    parts = [split_text(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    every = np.array([p for own in parts for p in own], dtype=object)
    some = np.fromiter(map(bool, every), dtype=bool, count=len(every))
    owner, every = owner[some], every[some]
    keys = part_digests(every)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return Digests(owner[new], keys[new], len(texts))


class Sketches:
    """One sketch per text, as three rows of counts, digest sums and check sums."""

    def __init__(self, digests: Digests, cells: int):
        self.cells, self.number = cells, digests.count
        size = digests.count * TABLES * cells
        self.counts = np.zeros(size, dtype=np.int64)
        self.sums = np.zeros(size, dtype=np.uint64)
        self.checks = np.zeros(size, dtype=np.uint64)
        self.add(digests.owner, digests.keys, np.ones(len(digests.keys), dtype=np.int64))

    def add(self, owner: np.ndarray, keys: np.ndarray, times: np.ndarray) -> None:
        signed = times.astype(np.uint64)
        for table in range(TABLES):
            place = (mix(keys + np.uint64(table + 1)) % np.uint64(self.cells)).astype(np.int64)
            at = (owner * TABLES + table) * self.cells + place
            np.add.at(self.counts, at, times)
            np.add.at(self.sums, at, keys * signed)
            np.add.at(self.checks, at, mix(~keys) * signed)

    def minus(self, other: Sketches) -> Sketches:
        out = object.__new__(Sketches)
        out.cells, out.number = self.cells, self.number
        out.counts, out.sums, out.checks = (self.counts - other.counts, self.sums - other.sums, self.checks - other.checks)
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owners, digests and signs of all that could be taken out, and which sketches are empty then."""
        found = []
        look = np.flatnonzero(np.abs(self.counts) == 1)
        while len(look):
            sign = self.counts[look]
            keys = self.sums[look] * sign.astype(np.uint64)
            pure = (np.abs(sign) == 1) & (self.checks[look] == mix(~keys) * sign.astype(np.uint64))
            rows = np.unique(np.rec.fromarrays([look[pure] // (TABLES * self.cells), keys[pure], sign[pure]]))
            if not len(rows):
                break
            owner, keys, sign = (np.ascontiguousarray(rows[name]) for name in rows.dtype.names)
            found.append((owner, keys, sign))
            self.add(owner, keys, -sign)
            look = np.unique(np.concatenate([(owner * TABLES + t) * self.cells + (
                mix(keys + np.uint64(t + 1)) % np.uint64(self.cells)).astype(np.int64) for t in range(TABLES)]))
        left = (self.counts != 0) | (self.sums != 0)
        clean = ~left.reshape(self.number, -1).any(axis=1) if self.number else np.zeros(0, dtype=bool)
        parts = [np.concatenate(p) for p in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        return (*parts, clean)

    def texts(self) -> list[str]:
        """Each sketch as text: equal sets of paragraphs give equal texts."""
        width = TABLES * self.cells
        parts = [self.counts.astype(np.int32).view(np.uint8).reshape(-1, width * 4),
                 self.sums.view(np.uint8).reshape(-1, width * 8),
                 self.checks.astype(np.uint32).view(np.uint8).reshape(-1, width * 4)]
        return [base64.b64encode(row).decode() for row in np.hstack(parts)]


def differences(left: Digests, right: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, digest and side (1 left, -1 right) of every paragraph that only one text of a pair has."""
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))]
    waiting, cells = np.arange(left.count), CELLS
    while len(waiting):
        failed = []
        step = max(1, MOST_CELLS // (TABLES * cells))
        for part in (waiting[i:i + step] for i in range(0, len(waiting), step)):
            owner, keys, side, clean = Sketches(left.of(part), cells).minus(Sketches(right.of(part), cells)).peel()
            whole = clean[owner]
            found.append((part[owner[whole]], keys[whole], side[whole]))
            failed.append(part[~clean])
        waiting, cells = np.concatenate(failed), cells * 4
    text, keys, side = (np.concatenate(column) for column in zip(*found))
    return text, keys, side


def likeness(left: Digests, right: Digests) -> np.ndarray:
    """Jaccard similarity of the paragraph sets of text pairs, from peeled sketch differences."""
    text, _, side = differences(left, right)
    size = np.bincount(left.owner, minlength=left.count)
    only_left, only_right = (np.bincount(text[side == s], minlength=left.count) for s in (1, -1))
    union = size + only_right
    return np.where(union > 0, (size - only_left) / np.maximum(union, 1), 1.0)


def changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """``doc_id, paragraph, digest, change``: what was removed from and added to each document between two versions.

    ``paragraph`` is the text of the part that changed.  A document that only
    one table holds, or whose text is null there, is empty in the other
    version.  Rows that repeat a ``doc_id`` are compared with each row of the
    other table; rows without one count as removed or added.  Parts that only
    moved or were repeated are no change.
    """
    id_type = old.schema["doc_id"].dataType.simpleString()
    both = old.select("doc_id", "text").join(
        new.select("doc_id", F.col("text").alias("new_text")), "doc_id", "full").where("NOT text <=> new_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches), "new_text"):
            versions = [[text or "" for text in batch.column(name).to_pylist()] for name in ("text", "new_text")]
            text, keys, side = differences(*map(paragraph_digests, versions))
            order = np.lexsort((keys, side, text))
            text, keys, side = text[order], keys[order], side[order]
            parts = {}
            for i in np.unique(text):
                for s, version in zip((1, -1), versions):
                    own = np.array(split_text(version[i]), dtype=object)
                    parts.update(((i, s, key), part) for key, part in zip(part_digests(own).tolist(), own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)),
                 pa.array([parts[place] for place in zip(text.tolist(), side.tolist(), keys.tolist())], pa.string()),
                 pa.array(keys.view(np.int64)),
                 pa.array(np.where(side > 0, "removed", "added").tolist(), pa.string())],
                ["doc_id", "paragraph", "digest", "change"])

    return both.mapInArrow(compare, f"doc_id {id_type}, paragraph string, digest bigint, change string")


def with_neighbours(docs: DataFrame) -> DataFrame:
    """``doc_id, text, bucket, lent`` dealt so that each document is followed by the next smaller ``doc_id``.

    Documents are cut into ranges of ``doc_id``, and each range is lent the
    first document of the range after it (the last range that of the first), so
    texts are shuffled once.  Within a partition the rows of a range come in
    descending order, the lent one last.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("order"))
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.where("doc_id IS NOT NULL").select("order").approxQuantile(
        "order", [i / parts for i in range(1, parts)], 0.2 / parts)))
    cut = Bucketizer(splits=[float("-inf"), *cuts, float("inf")] if cuts else [float("-inf"), 0.0, float("inf")],
                     inputCol="order", outputCol="bucket")
    placed = cut.transform(docs).withColumn("bucket", F.col("bucket").cast("int"))
    first = sorted((r.bucket, r.top) for r in placed.groupBy("bucket").agg(F.max("order").alias("top")).collect())
    lent = [(first[i - 1][1], bucket) for i, (bucket, _) in enumerate(first)]
    tops = F.broadcast(spark.createDataFrame(lent, "order double, to int"))
    extra = (docs.where(F.col("order").isin([top for top, _ in lent])).dropDuplicates(["order"]).join(tops, "order")
             .select("doc_id", "text", "order", F.col("to").alias("bucket"), F.lit(1).alias("lent")))
    return (placed.withColumn("lent", F.lit(0)).unionByName(extra).repartition("bucket")
            .sortWithinPartitions("bucket", "lent", F.desc("order"), F.desc("doc_id")).drop("order"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edited text has its second half (the smaller one) replaced by the
    beginning of the next text, in descending ``doc_id``; after the last comes
    the first.  A null text counts as empty; rows without ``doc_id`` come last.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = batch.slice(batch.num_rows - 1)
            texts = batch.column("text").to_pylist()
            lent = batch.column("lent").to_numpy(zero_copy_only=False)
            own = np.flatnonzero(lent[:-1] == 0)
            if not len(own):
                continue
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
            before, after = paragraph_digests(texts), paragraph_digests(edited)
            mine = before.of(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                 pa.array(Sketches(mine, CELLS).texts()), pa.array(Sketches(after, CELLS).texts()),
                 pa.array(likeness(mine, after)), pa.array(likeness(mine, before.of(own + 1)))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_neighbours(docs).mapInArrow(
        compare, f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
