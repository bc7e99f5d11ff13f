"""Packed sequences: an exact round trip, gapless sequences, ids of the reference tokenizer."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from conftest import data_dir
from quarry.llm import packing
from quarry.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]


def check(rows, docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in docs}
    pieces, sequences = {}, {}
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert len(own) == r.length > 0 and zlib.crc32(own.tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for parts, total in [(pieces[d], len(ids[d])) for d in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total else at in {1 << i for i in range(11)}
    return sequences


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 50)
    frame = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "  a  b \n\n c  d's 12 %%"), (-4, "x" * 5000), (-5, "漢字 𝄞"),
           (-6, "ends <|endoftext|> and<|endoftext|>")]
    frame = frame.union(spark.createDataFrame(odd, "doc_id bigint, text string")).repartition(3)
    ranks = packing.load_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    sequences = check(packing.pack(frame, ranks).collect(), [tuple(r) for r in frame.collect()])
    assert sum(sum(p[1] for p in s) < 1024 for s in sequences.values()) < 100
    assert packing.pack(frame.where("false"), ranks).count() == 0


def test_related_documents_share_windows():
    rng = random.Random(1)
    topics = [[rng.randrange(1, 60_000) for _ in range(80)] for _ in range(8)]
    ids = [np.array([rng.choice(topics[i % 8]) for _ in range(256)], dtype=np.uint16) for i in range(64)]
    windows = list(packing.Shard(ids, np.ones(1 << 16)).windows())
    assert sum(len({doc % 8 for doc, _, _ in w}) == 1 for w in windows) >= len(windows) - 1


def test_short_related_documents_fill_whole_windows():
    rng = random.Random(4)
    topics = [range(100 * t + 1, 100 * t + 31) for t in range(8)]
    ids = [np.array(rng.sample(topics[i % 8], 20), dtype=np.uint16) for i in range(1600)]
    windows = list(packing.Shard(ids, np.ones(1 << 16)).windows())
    assert sum(len({doc % 8 for doc, _, _ in w}) == 1 for w in windows) >= len(windows) - 8


def test_best_neighbours_over_all_documents_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 100)
    rng = np.random.default_rng(3)
    topics = rng.integers(3000, 50_000, (50, 120))
    ids = [np.where(rng.random(300) < 0.3, rng.choice(topics[i % 50], 300), rng.zipf(1.3, 300) % 3000).astype(np.uint16)
           for i in range(2000)]
    rests = spark.createDataFrame([(i, 0, own.tobytes()) for i, own in enumerate(ids)], "doc_id int, start int, ids binary")
    weights, count = packing.term_weights(rests)
    order = packing.by_topic(rests, weights, count).sort("topic", "doc_id").select("doc_id").toPandas()["doc_id"]
    shard = np.empty(2000, dtype=int)
    shard[order] = np.arange(2000) // 100
    everything = packing.Shard(ids, weights)
    shares = [(shard[everything.neighbours(seed)[1:16]] == shard[seed]).mean() for seed in range(0, 2000, 7)]
    assert count == 2000 and np.mean(shares) > 0.8
