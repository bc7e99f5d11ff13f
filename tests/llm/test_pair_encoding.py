"""Encoding against the tokenizers library, and merging against a plain loop."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from quarry.llm import pair_encoding
from quarry.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return pair_encoding.Vocabulary.load(PATH)


def plain_merge(word, ranks, whole):
    word = list(word)
    while True:
        found = [(ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks]
        if not found:
            return word
        rank, i = min(found)
        word[i:i + 2] = [whole[rank]]


def test_merging_of_random_rules():
    """Rules in any order: a new pair may rank below the one being applied."""
    rng = random.Random(2)
    for _ in range(300):
        pairs = [(a, b) for a in range(12) for b in range(12)]
        rng.shuffle(pairs)
        pairs = pairs[:rng.choice([3, 20, 60])]
        whole = rng.sample(range(4, 4 + 2 * len(pairs)), len(pairs))
        words = [[rng.randrange(3) for _ in range(rng.choice([1, 2, 5, 30]))] for _ in range(5)]
        ends = np.cumsum([len(w) for w in words])
        got = pair_encoding.merge_pairs(np.array(sum(words, [])), ends,
                                        {a << 32 | b: r for r, (a, b) in enumerate(pairs)},
                                        ([a for a, _ in pairs], [b for _, b in pairs], whole))
        own = {p: r for r, p in enumerate(pairs)}
        assert [part[part >= 0].tolist() for part in np.split(got, ends[:-1])] == [
            plain_merge(w, own, whole) for w in words]


def odd_texts():
    rng = random.Random(4)
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    near = chars[:0x500]
    texts = ["".join(rng.choice(near if rng.random() < 0.8 else chars) for _ in range(rng.randrange(80)))
             for _ in range(400)]
    return texts + [
        None, "", " \n\t", "It's ΑΣ ΑΣ. İstanbul é ﬁ Ǆ", "<|endoftext|>", "a<|startoftext|><|endoftext|>b <|ENDOFTEXT|>",
        "x" * 70_000 + "the" * 20_000, "a \x1c b\x85c d​e", "͸ new ͸", "12345 ½ ٣٤"] + texts[:5]


def test_equals_the_library_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(pair_encoding, "KEPT_WORDS", 50)
    monkeypatch.setattr(pair_encoding, "SLICE_BYTES", 2000)
    library = Tokenizer.from_file(PATH)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    encoded = pair_encoding.encode_texts(docs.repartition(3), vocabulary)
    for row in pair_encoding.decode_ids(encoded, vocabulary).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == want, texts[row.doc_id]
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_ids_without_tokens_and_null(spark, vocabulary):
    data = np.array([3306, 10**6, 49407], dtype="<u4").tobytes()
    rows = spark.createDataFrame([(1, bytearray(data)), (2, None), (None, bytearray())], "doc_id bigint, ids binary")
    got = {r.doc_id: r.decoded for r in pair_encoding.decode_ids(rows, vocabulary).collect()}
    assert got == {1: "hello</w> <|endoftext|>", 2: None, None: ""}
    assert pair_encoding.encode_texts(
        spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).count() == 0


def test_other_vocabulary_is_refused():
    with pytest.raises(ValueError):
        pair_encoding.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tables(spark):
    library, folder = Tokenizer.from_file(PATH), data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    rows = pair_encoding.pair_encoding_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
