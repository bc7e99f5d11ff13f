"""Benchmark windows in documents against a plain search."""

import random

from llm.brute import ascii_lower, ngrams, words
from quarry.llm import decontamination

PATTERN = r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def plain(docs, items):
    windows = {}
    for item, text in items:
        own = words(ascii_lower(text), PATTERN)
        for w in ngrams(own, min(10, len(own))) if own else []:
            windows.setdefault(w, set()).add(item)
    out = {}
    for doc, text in docs:
        own = words(ascii_lower(text), PATTERN)
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i, w in enumerate(ngrams(own, size)):
                if w in windows:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        out[doc] = (len(own), sorted(hit), sorted(found))
    return out


def test_random_texts_with_few_words(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n, k: " ".join(rng.choice("ab é C d-e x1".split()[:k]) for _ in range(n))
    items = [(str(i), text(rng.choice([1, 2, 5, 9, 10, 11, 14]), rng.choice([3, 5]))) for i in range(12)]
    items += [("n", None), ("e", " -- "), ("same", items[0][1])]
    docs = [(i, text(rng.randrange(60), rng.choice([4, 5, 6]))) for i in range(60)] + [(60, None), (61, "")]
    docs += [(62, "--" + items[3][1].upper().replace("É", "é") + ".")]
    want = plain(docs, items)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block in (200_000, 7):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        rows = decontamination.mark_benchmark_words(frame, bench).collect()
        assert {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in rows} == want
    assert sum(bool(v[1]) for v in want.values()) > 5
    clean = decontamination.drop_contaminated(frame.selectExpr("*", "1 AS n_words"), bench)
    assert clean.columns == ["doc_id", "text", "n_words"]
    assert {r.doc_id for r in clean.collect()} == {d for d, v in want.items() if not v[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.drop_contaminated(docs, bench).count() == 1
    assert decontamination.drop_contaminated(docs.where("false"), bench).count() == 0
