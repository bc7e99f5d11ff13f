"""Repeated passages against a plain search, on texts of few different words."""

import random

from llm.brute import ngrams, words
from quarry.llm.substring_dedup import drop_repeated_passages


def plain(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        own = words(text)
        gone = set()
        for i, gram in enumerate(ngrams(own, 20)):
            if gram in seen:
                gone.update(range(i, i + 20))
            seen.add(gram)
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def test_random_copies(spark):
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(50)]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(15, 45))] for _ in range(15)]
    passages += [["a"] * 30, ["a", "b"] * 15, ["a", "a", "b"] * 12, ["é"] * 19]
    docs = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages)
            cut = rng.randrange(len(part))
            text += part[cut:] if rng.random() < 0.3 else part[:cut] if rng.random() < 0.3 else part
            text += [rng.choice(pool) for _ in range(rng.randrange(6))]
        docs.append((i * 7, rng.choice([" ", "\n", " \t"]).join(text)))
    docs += [(2000, None), (2001, ""), (2002, " \x0b"), (2003, "long " * 5000), (2004, "x" * 3_000_000)]
    want = plain(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(frame).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 1000


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert drop_repeated_passages(docs.where("false")).count() == 0
