"""Near duplicates against all pairs, and the keys' promise on random sets."""

import random

import numpy as np
import pytest

from llm.brute import ascii_lower, ngrams, words
from quarry.llm.components import connected_components
from quarry.llm import ngram_join
from quarry.llm.ngram_join import common_counts, drop_near_duplicates, index_keys, near_duplicates, spanning_links


def plain(docs):
    sets = {}
    for doc, text in docs:
        own = words(ascii_lower(text))
        sets[doc] = set(ngrams(own, min(5, len(own)))) if own else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + 1] = rng.choice([[], ["new"], [f"n{rng.randrange(99)}", text[at]]])
    return text


@pytest.mark.parametrize("block", [1000, 3])
def test_copies_with_edits(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng = random.Random(11)
    common = [f"c{i}" for i in range(60)]
    docs = []
    for _ in range(30):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 6, 12, 40, 150, 300]))]
        if rng.random() < 0.5:
            base += common
        docs += [edited(rng, base, rng.choice([0, 1, 2, len(base) // 45])) for _ in range(rng.choice([1, 2, 6, 20]))]
    docs = [(i * 3 + 1, " ".join(d) if i % 9 else " ".join(d).upper() + "\n") for i, d in enumerate(docs)]
    docs += [(1000, None), (1001, ""), (1002, " "), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three")]
    want = plain(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()} == want
    left = drop_near_duplicates(frame.selectExpr("*", "'x' AS copy", "1 AS digest"))
    assert left.columns == ["doc_id", "text", "copy", "digest"]
    assert {r.doc_id for r in left.collect()} == {c for _, c in want.values()}


def test_similar_sets_share_a_key_in_every_class():
    rng = np.random.default_rng(1)
    for share_frequent in (0, 0.5, 0.9, 1):
        classes = (rng.random(1 << 10) < share_frequent).astype(np.uint8) * rng.integers(1, 4, 1 << 10).astype(np.uint8)
        for size in [*range(5, 40), 63, 64, 65, 127, 128, 300]:
            for _ in range(4):
                union = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
                apart = size // 5
                left = rng.integers(0, apart + 1)
                a, b = np.sort(union[left:]), np.sort(union[:size - (apart - left)])
                if len(a) == len(b) == size:
                    continue
                (keys_a, need_a), (keys_b, need_b) = index_keys(a, classes), index_keys(b, classes)
                common, at, other = np.intersect1d(keys_a, keys_b, return_indices=True)
                most = np.maximum(need_a[at], need_b[other])
                assert len(common) and ((most == 0).any() or len(common) >= most.max()), (size, apart, left)


def test_block_comparison(monkeypatch):
    monkeypatch.setattr(ngram_join, "PRODUCT_SHINGLES", 16)
    rng = np.random.default_rng(2)
    left, right = ([np.unique(rng.integers(0, 90, rng.integers(1, 60), dtype=np.uint64)) for _ in range(n)]
                   for n in (7, 12))
    assert common_counts(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert not common_counts(left, [np.array([99], dtype=np.uint64)]).any()
    for share in (0.02, 0.1, 0.3, 1):
        similar = rng.random((20, 30)) < share

        def parts(links):
            part = list(range(50))
            for row, column in links:
                low, high = sorted((part[row], part[20 + column]))
                part = [low if p == high else p for p in part]
            return part

        few = spanning_links(similar)
        assert len(few) < 50 and all(similar[link] for link in few)
        assert parts(few) == parts(np.argwhere(similar))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 99)] + [(7, 7), (50, 51), (51, 50)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 90 for i in range(91, 99)}, 100: 90, 51: 50}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, None), (2, 2), (3, 2), (3, 2)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_shingle_frequencies_reach_the_driver_as_one_byte_a_cell(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"these words stand in every text but the last one {i}") for i in range(40)],
                                 "doc_id bigint, text string")
    collect, sizes = type(docs).collect, []

    def spied(df):
        rows = collect(df)
        sizes.append(sum(len(v) for row in rows for v in row if isinstance(v, (bytes, bytearray))))
        return rows

    monkeypatch.setattr(type(docs), "collect", spied)
    ngram_join.near_duplicates(docs).collect()
    assert max(sizes) == 1 << ngram_join.CELL_BITS
