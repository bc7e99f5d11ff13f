"""Training order: a true permutation, and shards that hold every token in its slot."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa

from conftest import data_dir
from quarry.llm import training_order
from quarry.llm.packing import build_encoding, load_ranks
from quarry.sources.tables import read_table


def test_permutation():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        slots = training_order.permute(np.arange(size), size, 7)
        assert sorted(slots.tolist()) == list(range(size))
    one, other = (training_order.permute(np.arange(1000), 1000, k) for k in (1, 2))
    assert (one != other).mean() > 0.9 and abs(np.corrcoef(np.arange(1000), one)[0, 1]) < 0.2


def test_sequences_travel_compressed():
    """Sequences for one task are one block, smaller than single ones compressed, and come back unchanged."""
    rng = np.random.default_rng(3)
    phrases = rng.integers(0, 50_000, (300, 16)).astype(np.uint16)
    ids = [phrases[rng.integers(0, 300, 64)].tobytes() for _ in range(90)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(90)), pa.array([7] * 90), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
    slot = rng.permutation(90)
    packed = training_order.pack_blocks(batch, slot, slot // 30)
    assert packed.column("task").to_pylist() == [0, 1, 2]
    assert sum(map(len, packed.column("ids").to_pylist())) < 0.5 * sum(len(pa.compress(i, "zstd", asbytes=True)) for i in ids)
    rows = pa.Table.from_batches(training_order.unpack_blocks([packed])).to_pylist()
    assert rows == [{"slot": s, "doc_id": int(d), "start": 7, "ids": ids[d]} for s, d in enumerate(np.argsort(slot))]


def test_shards_hold_every_token(spark, tmp_path, monkeypatch):
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(None, None), (-1, "")], "doc_id bigint, text string")).repartition(3)
    rows = training_order.write_in_training_order(docs, ranks, str(tmp_path)).collect()
    encoding = build_encoding(ranks)
    ids = {r.doc_id: [*encoding.encode_ordinary(r.text or ""), 0] for r in docs.collect()}
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    data = {p.name: np.frombuffer(p.read_bytes(), dtype="<u2") for p in tmp_path.iterdir()}
    assert sum(map(len, data.values())) == len(rows) * 1024
    found = Counter()
    for r in rows:
        own = data[f"shard-{r.shard:08d}.bin"][r.byte_offset // 2:r.byte_offset // 2 + 1024]
        start = ids[r.doc_id][r.start:r.start + 1024]
        assert own[:len(start)].tolist() == start
        found.update(own.tolist())
    want = Counter(i for own in ids.values() for i in own)
    assert all(found[i] == n for i, n in want.items() if i) and found[0] >= want[0]
    assert training_order.write_in_training_order(docs.where("false"), ranks, str(tmp_path / "none")).count() == 0
