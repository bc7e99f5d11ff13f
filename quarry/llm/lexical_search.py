"""Ranked lexical search: the best documents for each item of a query set.

``build_index`` reads every document once and writes an inverted index in shards
of some megabytes of text, one row a shard.  ``search`` takes the document counts
of the query terms from all shards, then visits the shards with the queries.
Nothing but the query terms and at most ``k`` documents per query and task moves
between machines, and a word found in every document costs each shard only its
own part.

Within a shard, a query is answered term at a time, rarest term first.  Each
document that holds the term gets an accumulator with its partial score.  Once
the highest possible score of the terms still to come is below the ``k``-th best
score known so far, no document without an accumulator can reach the result:
from then on no accumulators are created, and those there are go on to their
exact scores.

Scores are whole numbers, so they do not depend on the order of addition:

    weight(term)  = floor(1000 ln((2 N + 2) / (2 df + 1)))
    length(doc)   = 10 + 90 n N div L
    score         = sum of weight * (10^9 tf div (1000 tf + 8 length)) over the query's distinct terms

with N documents that hold any term, L terms in them, n in this one, df documents
with the term and tf times it occurs in this one.  Terms are runs of ASCII letters,
ASCII digits and any other character beyond ASCII; only A-Z are lower-cased.  They are kept
as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import written
from quarry.llm.words import NOT_ALPHANUMERIC, SLICE_BYTES, WordSplitter, slices, text_bytes
from quarry.sources.tables import read_table

#: Query terms (counted once for each item) that visit the shards together.
BLOCK_TERMS = 1_000_000
#: Shards in a row group of the index, so that writing and reading hold few of them.
GROUP_SHARDS = 8


def _gathered(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` bytes of text: small ones are joined, large ones cut."""
    held, size = [], 0
    for batch in slices(batches, limit=limit):
        _, offsets = text_bytes(batch.column("text"))
        if held and size + offsets[-1] > limit:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
        held.append(batch)
        size += offsets[-1]
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _small(values: np.ndarray) -> bytes:
    """Counts or positions in the fewest bytes that hold the largest of them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _numbers(data: pa.Scalar, count: int) -> np.ndarray:
    """The values that ``_small`` wrote."""
    return np.frombuffer(data.as_buffer(), dtype=f"<u{data.as_buffer().size // count}").astype(np.int64)


def _as_list(values: pa.Array) -> pa.ListArray:
    """One row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_index(docs: DataFrame) -> DataFrame:
    """An inverted index of ``doc_id, text``, written to the shared folder; one row per shard.

    Rows without ``doc_id`` and texts without terms (null ones too) are left
    out, as no query finds them; rows that repeat a ``doc_id`` are documents of
    their own.  The columns: ``doc_ids`` in ascending order and ``lengths``, their
    terms with repeats; ``terms`` and ``term_docs``, the documents holding each;
    ``places`` and ``times``, per term the documents' positions and its
    occurrences there.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)
        for batch in _gathered(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            words = split(batch.column("text"))
            lengths = np.diff(words.first)
            held = np.flatnonzero(lengths)
            if not len(held):
                continue
            terms, column = np.unique(words.hashes.view(np.int64), return_inverse=True)
            cells, times = np.unique(column * len(held) + np.repeat(np.arange(len(held)), lengths[held]),
                                     return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": _as_list(batch.column("doc_id").take(pa.array(held))),
                "lengths": pa.array([_small(lengths[held])]),
                "terms": _as_list(pa.array(terms)),
                "term_docs": _as_list(pa.array(np.bincount(cells // len(held)))),
                "places": pa.array([_small(cells % len(held))]),
                "times": pa.array([_small(times)]),
                "n_docs": pa.array([len(held)]),
                "n_terms": pa.array([int(lengths.sum())])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return written(
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(
            shard, f"doc_ids array<{id_type}>, lengths binary, terms array<bigint>, term_docs array<bigint>, "
                   "places binary, times binary, n_docs bigint, n_terms bigint"),
        "search-index", **{"parquet.block.row.count.limit": GROUP_SHARDS})


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of every item."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)
        for batch in slices(batches):
            words = split(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner)), pa.array(words.hashes.view(np.int64))],
                ["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.where(F.col("item_id").isNotNull()).select("item_id", "text").mapInArrow(
        split_items, f"item_id {id_type}, term bigint").distinct()


class QueryBlock:
    """Queries that visit the shards together, their terms rarest first, and the corpus figures."""

    def __init__(self, rows: list, n_docs: int, n_terms: int):
        """``rows`` holds ``item_id, term, docs``, the documents of the whole corpus with the term."""
        rows = sorted(rows, key=lambda r: (r.docs, r.term))
        docs = dict((r.term, r.docs) for r in rows)
        self.terms = np.array(sorted(docs), dtype=np.int64)
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs[t] + 1)))
                                 for t in self.terms.tolist()], dtype=np.int64)
        at = {t: i for i, t in enumerate(self.terms.tolist())}
        items: dict = {}
        for row in rows:
            items.setdefault(row.item_id, []).append(at[row.term])
        self.items = {item: np.array(own) for item, own in items.items()}
        self.n_docs, self.n_terms = n_docs, n_terms


class Shard:
    """The part of an index shard that a block of queries needs, with each posting's share of the score."""

    def __init__(self, row: dict, block: QueryBlock):
        terms = row["terms"].values.to_numpy()
        self.doc_ids = row["doc_ids"].values
        length = _numbers(row["lengths"], len(self.doc_ids))
        length = 10 + 90 * length * block.n_docs // block.n_terms
        ends = np.cumsum(row["term_docs"].values.to_numpy())
        place = np.minimum(np.searchsorted(terms, block.terms), len(terms) - 1)
        held = terms[place] == block.terms
        counts = np.where(held, np.diff(ends, prepend=0)[place], 0)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        picked = np.repeat(ends[place] - counts - self.starts, counts) + np.arange(self.ends[-1])
        self.places = _numbers(row["places"], ends[-1])[picked]
        times = _numbers(row["times"], ends[-1])[picked]
        self.shares = np.repeat(block.weights, counts) * (
            1_000_000_000 * times // (1000 * times + 8 * length[self.places]))
        self.bounds = np.zeros(len(counts), dtype=np.int64)
        if len(self.shares):
            self.bounds[held] = np.maximum.reduceat(self.shares, self.starts[held])
        self.scores = np.zeros(len(self.doc_ids), dtype=np.int64)

    def search(self, terms: np.ndarray, k: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may be among the best ``k``.

        ``terms`` are positions in the block, rarest first; ``known`` is a score
        that ``k`` documents of other shards reach (0 if there are fewer).
        """
        terms = terms[self.ends[terms] > self.starts[terms]]
        rest = np.cumsum(self.bounds[terms][::-1])[::-1]
        scores, touched, creating = self.scores, [], True
        for term, left in zip(terms.tolist(), rest.tolist()):
            places, shares = (a[self.starts[term]:self.ends[term]] for a in (self.places, self.shares))
            if creating and touched:
                partial = scores[np.concatenate(touched)]
                kth = np.partition(partial, -k)[-k] if len(partial) >= k else 0
                creating = left >= max(kth, known)
            elif creating:
                creating = left >= known
            if creating:
                touched.append(places[(scores[places] == 0) & (shares > 0)])
            else:
                survives = scores[places] > 0
                places, shares = places[survives], shares[survives]
            scores[places] += shares
        found = np.unique(np.concatenate(touched)) if touched else np.zeros(0, dtype=np.int64)
        own = scores[found]
        scores[found] = 0
        lowest = max(np.partition(own, -k)[-k] if len(own) >= k else 1, known, 1)
        return found[own >= lowest], own[own >= lowest]


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best ``k`` documents of an index for every item.

    Only scores above 0 count, so an item may have fewer rows or none; equal
    scores are ranked by ascending ``doc_id``.  Rows of ``items`` that share an
    ``item_id`` are one query with the terms of all their texts; rows without
    ``item_id`` are left out.
    """
    spark = index.sparkSession
    wanted = written(query_terms(items), "query-terms")
    docs = index.select(F.inline(F.arrays_zip("terms", "term_docs"))).join(
        wanted.select("term").distinct(), F.col("terms") == F.col("term"), "left_semi").groupBy(
        F.col("terms").alias("term")).agg(F.sum("term_docs").alias("docs"))
    counted = written(wanted.join(docs, "term"), "query-term-counts")
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    blocks = max(1, -(-counted.count() // BLOCK_TERMS))
    id_type, item_type = index.schema["doc_ids"].dataType.elementType, wanted.schema["item_id"].dataType
    schema = f"item_id {item_type.simpleString()}, doc_id {id_type.simpleString()}, score bigint"
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        rows = counted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if rows:
            block = spark.sparkContext.broadcast(QueryBlock(rows, size.docs, size.terms))
            found = found.union(_visit_shards(index, block, k, schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _visit_shards(index: DataFrame, shared, k: int, schema: str) -> DataFrame:
    """The best ``k`` documents of each task for the queries of one block."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, id_type = shared.value, {}, None
        for batch in batches:
            id_type = batch.schema.field("doc_ids").type.value_type
            for i in range(batch.num_rows):
                shard = Shard({name: batch.column(name)[i] for name in batch.schema.names}, block)
                for item, terms in block.items.items():
                    own = best.get(item, [])
                    places, scores = shard.search(terms, k, -own[-1][0] if len(own) == k else 0)
                    if len(places):
                        top = np.argsort(-scores, kind="stable")[:k]  # places, and so equal scores, go by doc_id
                        ids = shard.doc_ids.take(pa.array(places[top])).to_pylist()
                        best[item] = sorted([*own, *zip((-scores[top]).tolist(), ids)])[:k]
        if best:
            rows = [(item, doc, -score) for item, own in best.items() for score, doc in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], id_type), pa.array([r[2] for r in rows])],
                ["item_id", "doc_id", "score"])

    return index.drop("n_docs", "n_terms").mapInArrow(visit, schema)


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return search(build_index(docs), items)
