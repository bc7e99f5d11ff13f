"""Ranked search against a plain scoring of every document."""

import math
import random
from collections import Counter

import pytest

from conftest import data_dir
from llm.brute import ascii_lower, words
from quarry.llm import lexical_search
from quarry.sources.tables import read_table

PATTERN = r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def plain(docs, items, k=10):
    """``(item, rank, document, score)`` by the stated formula."""
    counts = [(doc, Counter(words(ascii_lower(text), PATTERN))) for doc, text in docs if doc is not None]
    counts = [(doc, own) for doc, own in counts if own]
    total = sum(sum(own.values()) for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        terms = {t for i, text in items if i == item for t in words(ascii_lower(text), PATTERN)}
        scored = []
        for doc, own in counts:
            length = 10 + 90 * sum(own.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t in terms if own[t])
            scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1) if score < 0]
    return out


def found(frame):
    assert frame.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("shard_bytes, block_terms", [(8 << 20, 1_000_000), (600, 1_000_000), (150, 9)])
def test_random_texts(spark, monkeypatch, shard_bytes, block_terms):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß1", "the", "a"]
    weights = [1 / (i + 1) for i in range(60)] + [0.2, 0.2, 3, 3]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 3, 8, 20, 60]))) for i in range(300)]
    docs += [(i + 300, t) for i, t in docs[:80]]  # equal texts tie
    docs += [(900, None), (901, ""), (902, " -- "), (None, "w1 w2"), (903, "THE W1 É"), (904, "w7 " * 5000)]
    items = [(i, text(rng.choice([1, 2, 5, 12]))) for i in range(25)]
    items += [(50, None), (51, "?"), (52, "unheard"), (None, "w1"), (3, "w40 w41"), (4, items[4][1])]
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    small = lambda batches, limit=0, cut=lexical_search._gathered: cut(batches, shard_bytes)
    monkeypatch.setattr(lexical_search, "_gathered", small)
    index = lexical_search.build_index(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(2))
    assert index.count() >= {8 << 20: 1, 600: 10, 150: 40}[shard_bytes]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    for k in (1, 10):
        assert found(lexical_search.search(index, queries, k)) == plain(docs, items, k)


def test_text_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two"), ("c", "three")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "One!")], "item_id string, text string")
    got = found(lexical_search.search(lexical_search.build_index(docs), items))
    assert [r[:3] for r in got] == [("q", 1, "a"), ("q", 2, "b")]
    assert not found(lexical_search.search(lexical_search.build_index(docs.where("false")), items))
    assert not found(lexical_search.search(lexical_search.build_index(docs), items.where("false")))


def test_tables(spark):
    folder = data_dir("sf0.001")
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    want = plain([tuple(r) for r in docs.select("doc_id", "text").collect()],
                 [tuple(r) for r in items.select("item_id", "text").collect()])
    assert found(lexical_search.lexical_search_job(spark, folder)) == want
