"""Training sequences written in their final random order.

Documents are tokenised and laid end to end into sequences of a fixed number of
ids.  A keyed Feistel network permutes the numbers 0 to n - 1 of the sequences:
it is a bijection on a power of four, and values of n or more are sent through
it again until they fall below n.  So every task computes where its sequences
belong without a shuffled list.  Slots are then dealt to tasks by range, and
each task writes whole shards of a fixed stride.  Sequences that go from one task
to another travel as one compressed block.  A reader that stopped at slot
``s`` goes on at byte ``s % SHARD * stride`` of shard ``s // SHARD``.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import END_ID, build_encoding, load_ranks
from quarry.llm.storage import written
from quarry.llm.words import mix, slices
from quarry.session import shared_dir
from quarry.sources.tables import read_table

SEQUENCE = 1024
SHARD = 4096
ROUNDS = 6
#: Of zstd, for sequences that are stored or sent.
LEVEL = 9


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each of ``numbers`` (below ``size``) goes under the permutation of ``range(size)`` that ``key`` picks."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> half, value & low
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & low)
        out[walking] = value = left << half | right
        walking = walking[value >= np.uint64(size)]
    return out.astype(np.int64)


def lay_out(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``part, number, doc_id, start, ids``: sequences of each partition, with the document and token they begin in.

    Every document ends with an end token; the last sequence of a partition is
    filled up with them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["part", "number", "doc_id", "start", "ids"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, number = build_encoding(shared.value), TaskContext.get().partitionId(), 0
        rest, origin = np.zeros(0, dtype=np.uint16), (None, 0)

        def rows(sequences, docs_at):
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(sequences), pa.int32()), pa.array(range(number, number + len(sequences)), pa.int64()),
                 pa.array([d for d, _ in docs_at], docs_type), pa.array([s for _, s in docs_at], pa.int64()),
                 pa.array([s.tobytes() for s in sequences], pa.binary())], names)

        docs_type = None
        for batch in slices(batches):
            docs_type = batch.schema.field("doc_id").type
            ids = [np.array([*encoding.encode(t or "", allowed_special="all"), END_ID], dtype=np.uint16)
                   for t in batch.column("text").to_pylist()]
            every = np.concatenate([rest, *ids])
            begin = len(rest) + np.append(0, np.cumsum([len(i) for i in ids]))
            heads = np.arange(0, len(every), SEQUENCE)
            owner = np.searchsorted(begin, heads, "right") - 1
            doc_ids = batch.column("doc_id").to_pylist()
            places = [(doc_ids[o], int(h - begin[o])) if o >= 0 else origin for h, o in zip(heads, owner)]
            full = len(every) // SEQUENCE
            if full:
                yield rows(every[:full * SEQUENCE].reshape(-1, SEQUENCE), places[:full])
            number += full
            rest = every[full * SEQUENCE:]
            origin = places[full] if len(places) > full else (None, 0)
        if len(rest):
            yield rows([np.append(rest, np.full(SEQUENCE - len(rest), END_ID, dtype=np.uint16))], [origin])

    return docs.select("doc_id", "text").mapInArrow(
        tokenise, f"part int, number bigint, doc_id {id_type}, start bigint, ids binary")


def pack_blocks(batch: pa.RecordBatch, slot: np.ndarray, task: np.ndarray) -> pa.RecordBatch:
    """One row for each task, with the slots and origins of its sequences as lists and their ids as one compressed block.

    Tasks follow from slots: a later slot never has an earlier task.
    """
    order = np.argsort(slot)
    task = task[order]
    cuts = np.append(np.flatnonzero(np.diff(task, prepend=-1)), len(task))
    batch = batch.take(pa.array(order))
    codec, sequences = pa.Codec("zstd", compression_level=LEVEL), batch.column("ids")
    blocks = [codec.compress(b"".join(sequences[i:j].to_pylist()), asbytes=True) for i, j in zip(cuts[:-1], cuts[1:])]
    lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), column)
             for column in (pa.array(slot[order]), batch.column("doc_id"), batch.column("start"))]
    return pa.RecordBatch.from_arrays([pa.array(task[cuts[:-1]], pa.int32()), *lists, pa.array(blocks, pa.binary())],
                                      ["task", "slot", "doc_id", "start", "ids"])


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slot, doc_id, start, ids`` of each sequence in the rows of ``pack_blocks``, a block at a time."""
    codec, stride = pa.Codec("zstd"), SEQUENCE * 2
    for batch in batches:
        for i in range(batch.num_rows):
            own = [batch.column(c)[i].values for c in ("slot", "doc_id", "start")]
            data = codec.decompress(batch.column("ids")[i].as_buffer(), len(own[0]) * stride, asbytes=True)
            ids = pa.array([data[at:at + stride] for at in range(0, len(data), stride)], pa.binary())
            yield pa.RecordBatch.from_arrays([*own, ids], ["slot", "doc_id", "start", "ids"])


def _write_shard(folder: str, shard: int, parts: list[bytes]) -> None:
    """Write one shard under a name of its own, then move it into place, so a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(folder)
    target = f"{path}/shard-{shard:08d}.bin"
    draft = f"{target}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, target)


def write_in_training_order(docs: DataFrame, ranks: dict[bytes, int], folder: str, key: int = 1) -> DataFrame:
    """Write all sequences to ``folder``; returns ``slot, shard, byte_offset, doc_id, start, ids_crc32`` of each.

    ``folder`` must be reachable from every executor.  Ids are little-endian
    unsigned 16-bit integers.  The shards are written when the result is
    computed, and again with the same bytes if a task is repeated.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    laid = written(lay_out(docs, ranks), "sequences", **{"parquet.compression.codec.zstd.level": LEVEL})
    counts = {r.part: r["count"] for r in laid.groupBy("part").count().collect()}
    total, begin = 0, {}
    for part in sorted(counts):
        begin[part], total = total, total + counts[part]
    tasks = max(1, min(-(-total // SHARD), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([begin[p] for p in batch.column("part").to_pylist()], dtype=np.int64)
            slot = permute(first + batch.column("number").to_numpy(), total, key)
            yield pack_blocks(batch, slot, slot // SHARD * tasks // -(-total // SHARD))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            ids = [i.as_buffer().to_pybytes() for i in batch.column("ids")]
            for slot, own in zip(slots.tolist(), ids):
                if slot // SHARD != shard:
                    if parts:
                        _write_shard(folder, shard, parts)
                    shard, parts = slot // SHARD, []
                parts.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(slots // SHARD), pa.array(slots % SHARD * SEQUENCE * 2),
                 batch.column("doc_id"), batch.column("start"), pa.array([zlib.crc32(i) for i in ids], pa.int64())],
                ["slot", "shard", "byte_offset", "doc_id", "start", "ids_crc32"])
        if parts:
            _write_shard(folder, shard, parts)

    placed = laid.mapInArrow(place, f"task int, slot array<bigint>, doc_id array<{id_type}>, start array<bigint>, ids binary")
    dealt = placed.repartitionById(tasks, F.col("task")).drop("task").mapInArrow(
        unpack_blocks, f"slot bigint, doc_id {id_type}, start bigint, ids binary")
    return dealt.sortWithinPartitions("slot").mapInArrow(
        write, f"slot bigint, shard bigint, byte_offset bigint, doc_id {id_type}, start bigint, ids_crc32 bigint")


def training_order_job(spark: SparkSession, data_dir: str, ranks_path: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """All documents as shards in training order, in a new folder of the shared storage by default."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = folder or shared_dir(spark, "corpus", f"training-order-{uuid.uuid4().hex}")
    return write_in_training_order(read_table(spark, data_dir, "documents"), load_ranks(path), folder)
