"""Removal of repeated word passages by recompression.

Recompression shortens a text by rounds that name runs and pairs of symbols.
Whether two neighbours become one symbol depends only on the few words around
them, and a name is a hash of what it stands for, so equal passages get equal
symbols in their interior wherever they lie - in every task and document,
without a dictionary to agree on.

After ``ROUNDS`` rounds every passage of ``WINDOW`` words contains at least one
symbol border whose surroundings lie inside the passage.  The smallest hash of
the words around such a border is the passage's key.  Neighbouring passages mostly share a key, so one
row per key leaves a task instead of one per word.  Passages that meet under a
key are verified by hashes of all their words, and every occurrence but the
first is marked in a sparse bitmap of its document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import written
from quarry.llm.words import WHITE_SPACE, Words, WordSplitter, mix, shingles, slices
from quarry.sources.tables import read_table

WINDOW = 20
ROUNDS = 2
#: Words on either side of a border that decide, over two rounds, whether it is one.
REACH = 6
#: Bytes of a passage's hash; passages are only compared under a common key of 32 bits.
HASH_BYTES = 6
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def name_round(names: np.ndarray, starts: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: give runs of exactly two equal symbols and left-right pairs a new name.

    A hash bit makes each symbol a left or a right one; a left symbol followed
    by a right one is a pair, so pairs never overlap.  Longer runs keep their
    single symbols, since a passage may begin anywhere inside them.
    """
    if len(names) < 2:
        return names, starts
    equal = np.zeros(len(names) + 1, dtype=bool)  # equal[i]: symbols i - 1 and i are the same
    equal[1:-1] = names[1:] == names[:-1]
    in_run = equal[1:] | equal[:-1]
    right = (mix(names + np.uint64(salt)) & np.uint64(1)).astype(bool)
    pair = ~right[:-1] & right[1:] & ~in_run[:-1] & ~in_run[1:]
    run = equal[1:-1] & ~equal[:-2] & ~equal[2:]
    joined = np.flatnonzero(pair | run)
    names = names.copy()
    names[joined] = mix(names[joined] * np.uint64(3) + names[joined + 1] + np.uint64(salt))
    stays = np.ones(len(names), dtype=bool)
    stays[joined + 1] = False
    return names[stays], starts[stays]


def passage_keys(hashes: np.ndarray) -> np.ndarray:
    """A key for each passage of ``WINDOW`` words: the smallest hash of the words around a symbol border inside it."""
    names, starts = hashes, np.arange(len(hashes))
    for salt in range(1, ROUNDS + 1):
        names, starts = name_round(names, starts, salt)
    around = shingles(hashes, 2 * REACH)
    border = np.zeros(len(hashes), dtype=bool)
    border[starts] = True
    low = np.where(border[REACH:REACH + len(around)], around, _ALL)
    width, span = 1, WINDOW - 2 * REACH + 1
    while width < span:  # minima over growing spans
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def _passage_rows(words: Words) -> tuple[np.ndarray, ...]:
    """First words, keys, passage hashes and row borders of all passages.

    A row is a stretch of neighbouring, different passages with one key, or a
    stretch of passages that repeat one of the few before them (as in ``a b a b``).
    The last array tells which rows are such repeats.
    """
    if len(words.hashes) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none.view(np.uint64), none.view(np.uint64), np.zeros(1, dtype=np.int64), none.astype(bool)
    keys, full = passage_keys(words.hashes), shingles(words.hashes, WINDOW)
    at = np.flatnonzero(words.left()[:len(full)] >= WINDOW)
    keys, full = keys[at], full[at]
    document = words.left()[at] + at
    again = np.zeros(len(at), dtype=bool)
    for back in range(1, WINDOW - 2 * REACH + 1):
        again[back:] |= (full[back:] == full[:-back]) & (document[back:] == document[:-back])
    new = np.ones(len(at), dtype=bool)
    new[1:] = (again[1:] != again[:-1]) | (document[1:] != document[:-1]) | (~again[1:] & (keys[1:] != keys[:-1]))
    begins = np.flatnonzero(new)
    return at, keys, full, np.append(begins, len(at)), again[begins]


def later_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, marked``: where passages begin that also begin earlier.

    Earlier means in a smaller ``doc_id``, or before in the same document.
    ``marked`` maps ``position div 64`` to 64 bits.  Rows without ``doc_id``
    take no part; rows that repeat a ``doc_id`` count as one document.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(WHITE_SPACE)
        for batch in slices(batches):
            words = split(batch.column("text"))
            at, keys, full, borders, again = _passage_rows(words)
            begins = borders[:-1]
            first = at[begins]
            owner = np.searchsorted(words.first, first, "right") - 1
            # Repeats within a document need no meeting: they are spread by place, and have a length but no hashes.
            key = np.where(again, mix(keys[begins] + first.astype(np.uint64)), keys[begins])
            length = np.diff(borders)
            hashes = full[np.repeat(~again, length)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            ends = np.append(0, np.cumsum(np.where(again, 0, length))) * HASH_BYTES
            yield pa.RecordBatch.from_arrays(
                [pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 batch.column("doc_id").take(pa.array(owner)),
                 pa.array((first - words.first[owner]).astype(np.int32)),
                 pa.array(np.where(again, length, 0).astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(first), [
                     None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(hashes.tobytes())])],
                ["key", "doc_id", "start", "repeats", "hashes"])

    keyed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "key int, doc_id bigint, start int, repeats int, hashes binary")
    # Both windows need rows of one key together, so the rows are shuffled once.
    met = Window.partitionBy("key")
    shared = (keyed.withColumn("place", F.struct("doc_id", "start"))
              .withColumns({"least": F.min("place").over(met), "most": F.max("place").over(met)})
              .where("least < most OR repeats > 0"))
    count = F.when(F.col("repeats") > 0, F.col("repeats")).otherwise(F.expr(f"length(hashes) div {HASH_BYTES}").cast("int"))
    passages = shared.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("pos")).select(
        "key", "repeats", F.substring("hashes", F.col("pos") * HASH_BYTES + 1, F.lit(HASH_BYTES)).alias("hash"),
        F.struct("doc_id", (F.col("start") + F.col("pos")).alias("start")).alias("place"))
    same = Window.partitionBy("key", "hash")
    later = passages.withColumn("least", F.min("place").over(same)).where("least < place OR repeats > 0")
    bits = later.select("place.*").groupBy("doc_id", F.expr("start div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, start % 64)")).alias("bits"))
    return bits.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("marked"))


def covered_words(marked: list[tuple[int, int]], n_words: int) -> np.ndarray:
    """Which words of a document lie in a marked passage."""
    starts = np.zeros(n_words + 64, dtype=np.int32)
    for word, bits in marked:
        own = np.unpackbits(np.array([bits], dtype="<i8").view(np.uint8), bitorder="little")
        own = own[:len(starts) - word * 64]
        starts[word * 64:word * 64 + len(own)] = own
    ends = np.zeros_like(starts)
    ends[WINDOW:] = starts[:-WINDOW] if len(starts) > WINDOW else 0
    return np.cumsum(starts - ends)[:n_words] > 0


def drop_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` holds the words outside repeated passages, joined by one space, or
    their SHA-256 if ``digest``.  A null text has no words; a row without
    ``doc_id`` keeps all its words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, marked in zip(batch.column("text"), batch.column("marked")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                kept = words
                if marked.is_valid:
                    kept = list(compress(words, ~covered_words(marked.as_py(), len(words))))
                left = b" ".join(kept)
                out.append((len(words), len(words) - len(kept),
                            hashlib.sha256(left).hexdigest() if digest else left.decode()))
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    marks = written(later_passages(docs), "later-passages")
    # The marks grow with the corpus, so they are merged at every size, never broadcast.
    return docs.select(F.col("doc_id").cast("long"), "text").join(marks.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and the digest of the others."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"), digest=True).withColumnRenamed(
        "kept", "kept_sha256")
