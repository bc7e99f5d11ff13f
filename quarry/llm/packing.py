"""Training sequences of related documents, packed by lexical retrieval.

Documents are tokenised and cut into full windows; what is left of each, less
than a window, is packed with the remainders of related documents.  For that,
remainders are ordered so that related ones lie together, and every stretch of
``SHARD_DOCS`` of them is an index shard of its own: an inverted index with BM25
weights.  A seed document opens a window, and the index returns its unused
neighbours, best first, until the window is full.  If the seed has none left, the
next unused document goes on with its own.  The last document of a window is cut
where the window ends, and its rest waits for a later one.

The order comes from the whole text of the remainders.  Their BM25 vectors are
projected on the main directions of a sample, which are its topics, and a tree
that parts the projected sample group by group puts each remainder into a leaf.
The sample has a fixed size and is learned from in one task.  In a leaf that holds
more than a shard, remainders are ordered by the side of the sample's median on
which they lie along each direction, so leaves part further without a larger tree.
Documents without any common topic have neighbours everywhere, and only part of
those share their shard.

The terms are token ids, so the table of document frequencies, which is counted
over all documents, has a fixed size.
"""

from __future__ import annotations

import base64
import os
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import written
from quarry.llm.words import slices
from quarry.sources.tables import read_table

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text that spells this out gets its id.
SPECIAL = "<|endoftext|>"
WINDOW = 1024
SHARD_DOCS = 2048
#: Query terms of a seed.
QUERY_TERMS = 12
END_ID = 0
#: Directions that remainders are compared by, the remainders they are drawn from, and those that the tree parts.
DIRECTIONS = 128
TOPIC_SAMPLE = 4096
TREE_SAMPLE = 8192
#: Directions that order the remainders of a leaf.
LEAF_DIRECTIONS = 31
#: Leaves of the tree in a shard, and sampled remainders in a leaf.
SHARD_LEAVES = 4
LEAF_SAMPLE = 8
#: Random starts of the search for the two main groups of a node; the ones furthest apart are taken.
STARTS = 16
VOCABULARY = 1 << 16


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (one base64 token and its id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The encoding of a rank file, with its one special token on the first free id."""
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL: max(ranks.values()) + 1})


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def cut_windows(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Pieces of all documents: full windows, and the remainder of each document with its ``ids``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = build_encoding(shared.value)
        for batch in slices(batches):
            rows = []
            for number, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], dtype=np.uint32)
                for start in range(0, len(ids), WINDOW):
                    piece = ids[start:start + WINDOW]
                    full = len(piece) == WINDOW
                    rows.append((number, start, len(piece), _crc(piece) if full else None, len(ids),
                                 None if full else piece.astype(np.uint16).tobytes()))
            number, start, length, crc, total, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(number)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        tokenise, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")


def term_weights(rests: DataFrame) -> tuple[np.ndarray, int]:
    """BM25's inverse document frequency of every token id, over all remainders, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << 16) + 1, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total[np.unique(np.frombuffer(ids.as_buffer(), dtype=np.uint16))] += 1
                total[-1] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    found = np.zeros((1 << 16) + 1)
    for row in rests.select("ids").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():
        found[row.term] = row.docs
    return np.log(1 + (found[-1] - found[:-1] + 0.5) / (found[:-1] + 0.5)), int(found[-1])


def _vectors(ids: list[np.ndarray], weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """BM25 vectors of unit length, a block of remainders at a time, and the terms of their columns."""
    for at in range(0, len(ids), 128):
        block = ids[at:at + 128]
        sizes = np.array([len(i) for i in block])
        terms, column = np.unique(np.concatenate(block), return_inverse=True)
        cells = np.repeat(np.arange(len(block)), sizes) * len(terms) + column
        times = np.bincount(cells, minlength=len(block) * len(terms)).reshape(len(block), -1).astype(np.float32)
        scores = weights[terms].astype(np.float32) * times / (times + np.float32(1.2))
        yield scores / np.maximum(np.linalg.norm(scores, axis=1, keepdims=True), 1e-9), terms


def main_directions(ids: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the remainders' BM25 vectors, one row per token id."""
    found = np.random.default_rng(1).standard_normal((VOCABULARY, DIRECTIONS)).astype(np.float32)
    for _ in range(4):
        total = np.zeros_like(found)
        for vectors, terms in _vectors(ids, weights):
            total[terms] += vectors.T @ (vectors @ found[terms])
        found = np.linalg.qr(total)[0]
    return found


def project(ids: list[np.ndarray], weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Where the remainders lie along the directions, at unit length."""
    out = np.concatenate([np.zeros((0, DIRECTIONS), np.float32), *(
        vectors @ directions[terms] for vectors, terms in _vectors(ids, weights))])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class TopicTree:
    """Parts a sample of projected remainders between its two main groups, and these again, down to small leaves."""

    def __init__(self, sample: np.ndarray, leaf: int):
        ways, cuts, self.following = [], [], []
        rng, waiting = np.random.default_rng(1), [(np.arange(len(sample)), 0, 0)]
        while waiting:
            members, parent, upper = waiting.pop()
            own, node = sample[members], len(ways)
            way, cut = self._parting(own, rng) if len(own) > leaf else (np.zeros(DIRECTIONS, np.float32), 0.0)
            above = own @ way > cut
            ways.append(way)
            cuts.append(cut)
            self.following.append([node, node])
            self.following[parent][upper] = node
            if above.any() and not above.all():
                waiting += [(members[above], node, 1), (members[~above], node, 0)]
        self.ways, self.cuts, self.following = np.array(ways), np.array(cuts), np.array(self.following)

    @staticmethod
    def _parting(own: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
        """The plane between two groups that leaves a tenth or more on each side; the best of several starts."""
        ways = (own[rng.integers(len(own), size=STARTS)] - own[rng.integers(len(own), size=STARTS)]).T
        middle = own.mean(axis=0) @ ways
        for _ in range(12):
            places = own @ ways
            cuts = np.clip(middle, *np.quantile(places, [0.1, 0.9], axis=0))
            side = (places > cuts).astype(np.float32)
            above = np.clip(side.sum(axis=0), 1, len(own) - 1)
            high, low = own.T @ side / above, own.T @ (1 - side) / (len(own) - above)
            gain = ((high - low) ** 2).sum(axis=0) * above * (len(own) - above)
            best = np.argmax(gain)
            found = ways[:, best].copy(), float(cuts[best])
            ways = high - low
            middle = (ways * (high + low)).sum(axis=0) / 2
        return found

    def leaves(self, places: np.ndarray) -> np.ndarray:
        """The leaf of each remainder; leaves with near numbers are near each other in the tree."""
        node, before = np.zeros(len(places), dtype=np.int64), None
        while before is None or (node != before).any():
            before = node
            node = self.following[node, (np.einsum("ij,ij->i", places, self.ways[node]) > self.cuts[node]).astype(int)]
        return node


def _token_ids(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), dtype=np.uint16) for ids in column]


class Topics:
    """What a sample of remainders teaches about their order."""

    def __init__(self, ids: list[np.ndarray], weights: np.ndarray, leaves: int):
        self.weights = weights
        self.directions = main_directions(ids[:TOPIC_SAMPLE], weights).astype(np.float16)
        places = project(ids, weights, self.directions)
        self.middle = np.median(places, axis=0)[:LEAF_DIRECTIONS] if len(places) else np.zeros(LEAF_DIRECTIONS)
        self.tree = TopicTree(places, max(len(ids) // leaves, LEAF_SAMPLE))

    def numbers(self, ids: list[np.ndarray]) -> np.ndarray:
        """A number for each remainder; related ones have the same or near numbers."""
        places = project(ids, self.weights, self.directions)
        sides = (places[:, :LEAF_DIRECTIONS] > self.middle) @ (1 << np.arange(LEAF_DIRECTIONS)[::-1])
        return (self.tree.leaves(places) << LEAF_DIRECTIONS) | sides


def by_topic(rests: DataFrame, weights: np.ndarray, count: int) -> DataFrame:
    """``rests`` with the column ``topic``: related remainders have the same or near numbers."""
    context = rests.sparkSession.sparkContext
    idf, leaves = context.broadcast(weights), max(SHARD_LEAVES * count // SHARD_DOCS, 1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [own for batch in batches for own in _token_ids(batch.column("ids"))]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Topics(ids, idf.value, leaves))], pa.binary())], ["topics"])

    sample = rests.where(F.rand(1) < TREE_SAMPLE / max(count, 1)).select("ids").repartition(1)
    learned = sample.mapInArrow(learn, "topics binary").first()
    if learned is None:  # no remainders at all
        return rests.withColumn("topic", F.lit(0).cast("long"))
    topics = context.broadcast(bytes(learned.topics))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(topics.value)
        for batch in batches:
            numbers = own.numbers(_token_ids(batch.column("ids")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "topic"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rests.schema)
    return rests.mapInArrow(route, f"{columns}, topic bigint")


class Shard:
    """A BM25 index over a bounded number of remainders that hands each token out once."""

    def __init__(self, ids: list[np.ndarray], weights: np.ndarray):
        sizes = np.array([len(i) for i in ids])
        self.left = sizes.copy()  # tokens of each remainder that no window has yet
        owner = np.repeat(np.arange(len(ids)), sizes)
        pairs, times = np.unique(np.concatenate(ids).astype(np.int64) * len(ids) + owner, return_counts=True)
        self.terms, self.docs = pairs // len(ids), pairs % len(ids)
        norm = 1.2 * (0.25 + 0.75 * sizes / sizes.mean())
        self.scores = weights[self.terms] * times * 2.2 / (times + norm[self.docs])
        self.first = np.searchsorted(self.terms, np.arange((1 << 16) + 1))
        by_doc = np.lexsort((-self.scores, self.docs))
        self.own = np.split(self.terms[by_doc], np.searchsorted(self.docs[by_doc], np.arange(1, len(ids))))

    def neighbours(self, seed: int) -> np.ndarray:
        """All unused remainders that share a telling term with the seed, by falling BM25 score."""
        total = np.zeros(len(self.left))
        for term in self.own[seed][:QUERY_TERMS]:
            part = slice(self.first[term], self.first[term + 1])
            total[self.docs[part]] += self.scores[part]
        total[self.left == 0] = 0
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]

    def windows(self) -> Iterator[list[tuple[int, int, int]]]:
        """Windows as lists of (remainder, first token, tokens); only the last may not be full."""
        seed, window, room = 0, [], WINDOW
        while seed < len(self.left):
            if not self.left[seed]:
                seed += 1
                continue
            for doc in (seed, *self.neighbours(seed).tolist()):
                take = min(room, int(self.left[doc]))
                if take:
                    window.append((doc, int(self.left[doc]), take))
                    self.left[doc] -= take
                    room -= take
                if not room:
                    yield window
                    window, room = [], WINDOW
                    break
        if window:
            yield window


def pack(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every token of every document, and the end token after each, lies in one
    piece; the pieces of a sequence follow each other without gaps.  All
    sequences have ``WINDOW`` tokens but for the last ones of a partition, which
    are cut to powers of two.  A null text is an end token alone; rows without
    ``doc_id`` and repeated rows are packed like others.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = written(cut_windows(docs, ranks), "pieces")
    rests = pieces.where("ids IS NOT NULL")
    idf, count = term_weights(rests)
    weights = docs.sparkSession.sparkContext.broadcast(idf)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sequence, rows = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            while rows >= 2 * SHARD_DOCS:
                table = pa.Table.from_batches(held).combine_chunks()
                out, rest, sequence = _fill_shard(table.slice(0, SHARD_DOCS), weights.value, sequence, False)
                yield out
                held = [*rest, *table.slice(SHARD_DOCS).to_batches()]
                rows = sum(b.num_rows for b in held)
        if rows:
            yield _fill_shard(pa.Table.from_batches(held).combine_chunks(), weights.value, sequence, True)[0]

    schema = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    routed = (by_topic(rests.drop("length", "ids_crc32"), idf, count)
        .repartitionByRange("topic", "doc_id", "start").sortWithinPartitions("topic", "doc_id", "start").drop("topic"))
    packed = routed.mapInArrow(fill, f"{schema}, sequence_id bigint, offset bigint").withColumn(
        "sequence_id", (F.spark_partition_id().cast("long") * (1 << 32) + F.col("sequence_id")) * 2 + 1)
    full = pieces.where("ids IS NULL").drop("ids").select(
        "*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(packed)


def _fill_shard(table: pa.Table, weights: np.ndarray, sequence: int, last: bool) -> tuple:
    """Pack one shard; unless it is the ``last``, an unfilled window goes back to the next shard."""
    ids = [np.frombuffer(i.as_buffer(), dtype=np.uint16) for i in table.column("ids").combine_chunks()]
    starts, rows, back = table.column("start").to_numpy(), [], []
    for window in Shard(ids, weights).windows():
        size = sum(take for _, _, take in window)
        if size < WINDOW and not last:
            back = window
            break
        room, offset = 1 << (size.bit_length() - 1), 0
        for doc, left, take in window:
            at = len(ids[doc]) - left
            while take:  # a window that is not full is cut into powers of two
                now = min(take, room - offset)
                rows.append((doc, starts[doc] + at, now, _crc(ids[doc][at:at + now]), sequence, offset))
                at, take, offset, size = at + now, take - now, offset + now, size - now
                if offset == room:
                    sequence, offset, room = sequence + 1, 0, 1 << max(size.bit_length() - 1, 0)
    doc, start, length, crc, sequences, offset = zip(*rows) if rows else [[]] * 6
    own = table.take(pa.array(doc, pa.int64()))
    out = pa.RecordBatch.from_arrays(
        [own.column("doc_id").combine_chunks(), *(pa.array(c, pa.int64()) for c in (start, length, crc)),
         own.column("doc_tokens").combine_chunks(), pa.array(sequences, pa.int64()), pa.array(offset, pa.int64())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    if not back:
        return out, [], sequence
    own = table.take(pa.array([doc for doc, _, _ in back]))
    begin = [len(ids[doc]) - left for doc, left, _ in back]
    rest = [ids[doc][at:at + take].tobytes() for at, (doc, _, take) in zip(begin, back)]
    own = own.set_column(own.schema.get_field_index("start"), "start", pa.array(own.column("start").to_numpy() + begin))
    own = own.set_column(own.schema.get_field_index("ids"), "ids", pa.array(rest, pa.binary()))
    return out, own.combine_chunks().to_batches(), sequence


def packing_job(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as training sequences; the vocabulary's rank file is in ``TOKENIZER_DIR`` by default."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, data_dir, "documents"), load_ranks(path))
