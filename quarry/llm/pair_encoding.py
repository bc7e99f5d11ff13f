"""Byte-pair encoding and decoding with a pair occurrence index.

The words of a slice of documents are collected once each, however often they
occur, and their symbols lie in one long array.  An index maps every mergeable
pair to all its positions there.  The active ranks are applied in ascending order:
each occurrence of the pair becomes one symbol, and only the lists of the pairs to
its left and right change.  So the work follows the number of merges, also for a
single word of millions of characters.

A vocabulary file is read as ``tokenizers`` writes it.  Its text rules are those of
the lower-casing word vocabulary: NFC, letters lower-cased, words cut by
``WORD_PATTERN``, white space dropped, and ``</w>`` on the last symbol of a word.
Special tokens that a text spells out become their ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from quarry.llm.words import slices
from quarry.sources.tables import read_table

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: Text that a task encodes at once, and words whose ids it keeps for what follows.
SLICE_BYTES = 2 << 20
KEPT_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return [chr(b) if b in set(plain) else chr(256 + others.index(b)) for b in range(256)]


@dataclass
class Vocabulary:
    """What encoding and decoding need of a vocabulary file, small enough for every task."""

    #: The text of every id; ids without a token are empty.
    tokens: list[str]
    #: Left, right and merged id of every rank.
    rules: tuple[list[int], list[int], list[int]]
    #: Ids of the bytes inside a word and of those that end one.
    bytes_inside: np.ndarray
    bytes_at_end: np.ndarray
    special: dict[str, int]
    #: The file's text rules in its own format.
    text_rules: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, cuts = parts["model"], parts["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern")
        if cuts != {"Regex": WORD_PATTERN} or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} cuts words by other rules")
        ids, special = model["vocab"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, number in (ids | special).items():
            tokens[number] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(tokens, ([ids[a] for a, _ in merges], [ids[b] for _, b in merges], [ids[a + b] for a, b in merges]),
                   np.array([ids[s] for s in byte_symbols()]), np.array([ids[s + WORD_END] for s in byte_symbols()]),
                   special, json.dumps(parts | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}))

    @cached_property
    def ranks(self) -> dict[int, int]:
        """The rank of every mergeable pair, keyed by left id * 2^32 + right id."""
        return {a << 32 | b: rank for rank, (a, b) in enumerate(zip(*self.rules[:2]))}

    @cached_property
    def _patterns(self) -> tuple:
        special = sorted(self.special, key=len, reverse=True)
        return (regex.compile("|".join(map(regex.escape, special)) if special else r"(?!)"),
                regex.compile(WORD_PATTERN.replace(r"\s", r"\p{White_Space}")))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.text_rules)

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        special, _ = self._patterns
        out, at = [], 0
        for match in special.finditer(text):
            out += self._plain_words(text[at:match.start()])
            out.append(match[0])
            at = match.end()
        return out + self._plain_words(text[at:] if at else text)

    def _plain_words(self, text: str) -> list[str]:
        _, pattern = self._patterns
        if text.isascii():
            return pattern.findall(text.lower())
        if any(unicodedata.category(c) == "Cn" for c in set(text)):  # newer than Python's tables of characters
            text = self._library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]
        return pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has."""
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.bytes_inside[data]
        symbols[ends - 1] = self.bytes_at_end[data[ends - 1]]
        merged = merge_pairs(symbols, ends, self.ranks, self.rules)
        alive = merged >= 0
        return merged[alive], np.diff(np.cumsum(alive)[ends - 1], prepend=0)


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def merge_pairs(symbols: np.ndarray, ends: np.ndarray, ranks: dict[int, int],
                rules: tuple[list[int], list[int], list[int]]) -> np.ndarray:
    """Merge all words at once; a symbol stands where it begins, and -1 where it goes on.

    Words end before the positions ``ends``.  Among the pairs of a word, the lowest
    rank goes first, and of equal pairs the leftmost.
    """
    pairs = (symbols[:-1].astype(np.int64) << 32) | symbols[1:]
    distinct, column = np.unique(pairs, return_inverse=True)
    rank = np.array([ranks.get(p, -1) for p in distinct.tolist()], dtype=np.int64)[column]
    rank[ends[:-1] - 1] = -1
    at = np.flatnonzero(rank >= 0)
    at = at[np.argsort(rank[at], kind="stable")]
    active, begins = np.unique(rank[at], return_index=True)
    positions = dict(zip(active.tolist(), map(np.ndarray.tolist, np.split(at, begins[1:]))))
    active = active.tolist()

    left, right, whole = rules
    size = len(symbols)
    before, after = np.arange(-1, size - 1), np.arange(1, size + 1)
    before[[0, *ends[:-1]]] = -1
    after[ends - 1] = -1
    symbols, before, after = symbols.tolist(), before.tolist(), after.tolist()
    while active:
        now = heapq.heappop(active)
        places = positions.pop(now)
        places.sort()
        first, second, merged = left[now], right[now], whole[now]
        for number, here in enumerate(places, 1):
            there = after[here]
            if symbols[here] != first or there < 0 or symbols[there] != second:
                continue  # one of the two went into another symbol
            symbols[here], symbols[there] = merged, -1
            follower, lowest = after[there], now + 1
            after[here] = follower
            if follower >= 0:
                before[follower] = here
                new = ranks.get(merged << 32 | symbols[follower])
                if new is not None:
                    lowest = new
                    if new in positions:
                        positions[new].append(here)
                    else:
                        positions[new] = [here]
                        heapq.heappush(active, new)
            previous = before[here]
            if previous >= 0:
                new = ranks.get(symbols[previous] << 32 | merged)
                if new is not None:
                    lowest = min(lowest, new)
                    if new in positions:
                        positions[new].append(previous)
                    else:
                        positions[new] = [previous]
                        heapq.heappush(active, new)
            if lowest <= now:  # the new pair goes first; what is left of this one waits
                if now not in positions:
                    positions[now] = []
                    heapq.heappush(active, now)
                positions[now] += places[number:]
                break
    return np.array(symbols, dtype=np.int64)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text as little-endian unsigned 32-bit integers.

    Rows stay as they are, repeated ones and those without ``doc_id`` too.  A null
    or empty text, or one of white space only, has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, numbers = shared.value, WordNumbers()
        for batch in slices(batches, limit=SLICE_BYTES):
            if not numbers or len(numbers) > KEPT_WORDS:
                numbers = WordNumbers({word: i for i, word in enumerate(own.special)})
                flat, counts = np.array(list(own.special.values()), dtype=np.int64), np.ones(len(numbers), dtype=np.int64)
            texts = [np.fromiter(map(numbers.__getitem__, own.words(text.as_py() or "")), dtype=np.int32)
                     for text in batch.column("text")]
            ids, more = own.encode_words(list(islice(numbers, len(counts), None)))
            flat, counts = np.append(flat, ids), np.append(counts, more)
            starts = np.cumsum(counts) - counts
            out = []
            for words in texts:
                sizes = counts[words]
                skipped = np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes)
                out.append(flat[skipped + np.arange(len(skipped))].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the column ``decoded``: the tokens of ``ids``, joined by one space.

    Special tokens are kept, and ids that the vocabulary lacks are left out.  Null
    ids give null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(shared.value.tokens, dtype=object)
        for batch in slices(batches, "ids", SLICE_BYTES):
            texts = []
            for data in batch.column("ids"):
                ids = np.frombuffer(data.as_buffer() or b"", dtype="<u4")
                texts.append(" ".join(filter(None, tokens[ids[ids < len(tokens)]])) if data.is_valid else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())],
                                             [*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(
        decode, StructType([*encoded.select(*columns).schema, StructField("decoded", StringType())]))


def pair_encoding_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the text they decode to."""
    vocabulary = Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
