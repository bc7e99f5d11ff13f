"""Benchmark passages in a corpus: a prefix-filtered join of shingle sets.

Every benchmark item is cut into windows of consecutive words, and a window
into short shingles.  A document can hold a window only if it holds *all* its
shingles, so one of them - the rarest in the corpus - is a sufficient prefix
to join on.  Where it occurs, its offset gives the window's only possible
place; places that overrun the document are dropped, and the remaining ones are
verified over the whole window.

Windows travel to the tasks in blocks of bounded size; every block is held
against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import written
from quarry.llm.words import NOT_ALPHANUMERIC, WordSplitter, shingles, shingles_at, slices
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
BLOCK_WINDOWS = 200_000


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``item_id, window, n_words, shingles``: every distinct window of every item.

    An item with fewer words than ``window_words`` is one window; an item
    without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)
        for batch in slices(batches):
            words = split(batch.column("text"))
            rows = set()
            for item, begin, end in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                own = words.hashes[begin:end]
                if len(own):
                    size = min(window_words, len(own))
                    small = shingles(own, min(SHINGLE_WORDS, size)).view(np.int64)
                    for at, window in enumerate(shingles(own, size).view(np.int64).tolist()):
                        rows.add((item, window, size, tuple(small[at:at + size - min(SHINGLE_WORDS, size) + 1].tolist())))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.list_(pa.int64()))], ["item_id", "window", "n_words", "shingles"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, window bigint, n_words int, shingles array<bigint>")


class WindowBlock:
    """A bounded block of windows, held by every task: each under the rarest of its shingles."""

    def __init__(self, rows: list):
        self.windows = np.array([r.window for r in rows], dtype=np.int64).view(np.uint64)
        self.n_words = np.array([r.n_words for r in rows], dtype=np.int64)
        self.items = [r.items for r in rows]
        counts = [len(r.shingles) for r in rows]
        every = np.array([s for r in rows for s in r.shingles], dtype=np.int64).view(np.uint64)
        self.shingles, self.which = np.unique(every, return_inverse=True)
        self.owner = np.repeat(np.arange(len(rows)), counts)
        self.place = np.concatenate([np.arange(c) for c in counts] or [np.zeros(0, dtype=np.int64)])
        self.sizes = sorted(set(np.minimum(self.n_words, SHINGLE_WORDS).tolist()))

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Keep, of each window, the shingle that occurs least in the corpus."""
        order = np.lexsort((self.place, counts[self.which], self.owner))
        first = order[np.unique(self.owner[order], return_index=True)[1]]
        by_token = first[np.argsort(self.which[first], kind="stable")]
        self.tokens, self.begin, self.number = np.unique(
            self.shingles[self.which[by_token]], return_index=True, return_counts=True)
        self.owner, self.place = self.owner[by_token], self.place[by_token]

    @staticmethod
    def find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``values`` that are in ``sorted_values``, and where they are there."""
        # The low 16 bits rule out almost every value before the search.
        seen = np.zeros(1 << 16, dtype=bool)
        seen[(sorted_values & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(seen[(values & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.searchsorted(sorted_values, values[maybe])
        hit = sorted_values[np.minimum(at, len(sorted_values) - 1)] == values[maybe]
        return maybe[hit], at[hit]

    def hits(self, words) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of the windows that occur in the documents of ``words``."""
        starts, numbers = [], []
        left = words.left()
        for size in self.sizes:
            at, token = self.find(self.tokens, shingles(words.hashes, size))
            times = self.number[token]
            entry = np.repeat(self.begin[token] - np.cumsum(times) + times, times) + np.arange(times.sum())
            window, start = self.owner[entry], np.repeat(at, times) - self.place[entry]
            # Position and length: the window begins in the document of its shingle and ends there too.
            fits = (start >= 0) & (np.minimum(self.n_words[window], SHINGLE_WORDS) == size)
            window, start, at = window[fits], start[fits], np.repeat(at, times)[fits]
            fits = (left[start] >= self.n_words[window]) & (left[start] - left[at] == at - start)
            window, start = window[fits], start[fits]
            for length in np.unique(self.n_words[window]):
                own = self.n_words[window] == length
                w, s = window[own], start[own]
                same = shingles_at(words.hashes, s, int(length)) == self.windows[w]
                starts.append(s[same])
                numbers.append(w[same])
        empty = np.zeros(0, dtype=np.int64)
        return np.concatenate([empty, *starts]), np.concatenate([empty, *numbers])


def _shingle_counts(docs: DataFrame, block, size: int) -> np.ndarray:
    """How often each shingle of the block occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, own = WordSplitter(NOT_ALPHANUMERIC, lower=True), block.value
        total = np.zeros(len(own.shingles), dtype=np.int64)
        for batch in slices(batches):
            hashes = split(batch.column("text")).hashes
            for n in own.sizes:
                total += np.bincount(own.find(own.shingles, shingles(hashes, n))[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["shingle", "times"])

    rows = docs.select("text").mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(
        F.sum("times").alias("times")).toPandas()
    counts = np.zeros(size, dtype=np.int64)
    counts[rows["shingle"].to_numpy(dtype=np.int64)] = rows["times"].to_numpy(dtype=np.int64)
    return counts


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                         carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all) with ``n_words``, ``hit_words`` and ``hit_items``.

    ``hit_words`` are the positions of the words inside any occurrence of a
    benchmark window, ``hit_items`` the ids of the items with such windows.
    Rows stay as they are, repeated ones too; a null text has no words.  Input
    columns with the names of the three results are replaced.
    """
    spark = docs.sparkSession
    new = ["n_words", "hit_words", "hit_items"]
    carry = [c for c in carry or docs.columns if c not in new]
    windows = written(
        benchmark_windows(benchmark, window_words).groupBy("window", "n_words").agg(
            F.first("shingles").alias("shingles"), F.array_sort(F.collect_set("item_id")).alias("items")),
        "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    marked = docs.select(*dict.fromkeys([*carry, "text"]), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("hit_items"))
    for number in range(blocks):
        block = WindowBlock(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == number).collect())
        if len(block.windows):
            shared = spark.sparkContext.broadcast(block)
            block.order_by_rarity(_shingle_counts(docs, shared, len(block.shingles)))
        marked = _mark_block(marked, spark.sparkContext.broadcast(block),
                             [*carry, *new] if number == blocks - 1 else marked.columns)
    return marked


def _mark_block(docs: DataFrame, block, columns: list[str]) -> DataFrame:
    """Add the hits of one block of windows to those that ``docs`` already has."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, own = WordSplitter(NOT_ALPHANUMERIC, lower=True), block.value
        for batch in slices(batches):
            words = split(batch.column("text"))
            hit_words, hit_items = batch.column("hit_words").to_pylist(), batch.column("hit_items").to_pylist()
            starts, numbers = own.hits(words) if len(own.windows) else (np.zeros(0, dtype=np.int64),) * 2
            order = np.argsort(starts, kind="stable")
            starts, numbers = starts[order], numbers[order]
            owners, begins = np.unique(np.searchsorted(words.first, starts, "right") - 1, return_index=True)
            for doc, begin, end in zip(owners, begins, [*begins[1:], len(starts)]):
                own_words, items = set(hit_words[doc]), set(hit_items[doc])
                for start, number in zip(starts[begin:end].tolist(), numbers[begin:end].tolist()):
                    own_words.update(range(start - words.first[doc], start - words.first[doc] + own.n_words[number]))
                    items.update(i for i in own.items[number] if i is not None)
                hit_words[doc], hit_items[doc] = sorted(own_words), sorted(items)
            done = {"n_words": pa.array(np.diff(words.first)), "hit_words": pa.array(hit_words, pa.list_(pa.int32())),
                    "hit_items": pa.array(hit_items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([done[c] if c in done else batch.column(c) for c in columns], columns)

    return docs.mapInArrow(mark, docs.select(*columns).schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with the columns of ``docs``."""
    row = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    marked = mark_benchmark_words(row, benchmark, window_words, carry=["row"])
    return marked.where(F.size("hit_words") == 0).select("row.*")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words inside benchmark windows and the items that these come from."""
    marked = mark_benchmark_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                  carry=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))
