"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are shares of character kinds,
repetition and length, together with those of the lines next to it, and the
chain adds how likely good and bad lines follow each other.  The
forward-backward marginals, weighted by line length, give the share of bad text
in a document, and a logistic curve turns that into the score.

Labels exist for documents only.  In a good document every line counts as good;
in a bad one the lines are first all bad, then those that the model of the
round before finds bad (at least its worst one).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import is_held_out, training_sample
from quarry.llm.words import WHITE_SPACE, WordSplitter, mix, slices
from quarry.sources.tables import read_table

#: Kinds of bytes that are counted in a line; all other bytes are kind 0.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"!", b"?", b".,;:", b"|", b"#$%&*+/<=>@\\^_`~", b"()[]{}\"'-")
OWN_FEATURES = len(KINDS) + 5


@dataclass
class Lines:
    """Features and lengths of all lines; document ``d`` owns lines ``first[d]`` to ``first[d + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


class LineReader:
    """Cuts texts into lines and computes their features on the UTF-8 bytes."""

    def __init__(self):
        self.split = WordSplitter(WHITE_SPACE)
        self.kind = np.zeros(256, dtype=np.int64)
        for number, members in enumerate(KINDS, 1):
            self.kind[list(members)] = number

    def __call__(self, texts: pa.Array) -> Lines:
        """Lines of every text; a null or empty text is one empty line."""
        words = self.split(texts)
        data, sizes = words.data, np.zeros(len(texts), dtype=np.int64)
        sizes[:] = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
        offsets = np.append(0, np.cumsum(sizes))
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
        ends = np.append(starts[1:], len(data))
        # A text has a first line and one more after each of its line breaks.
        owner = np.searchsorted(offsets, breaks - 1, "right") - 1
        first = np.append(0, np.cumsum(1 + np.bincount(owner, minlength=len(texts)))).astype(np.int64)
        lengths = ends - starts
        line = np.repeat(np.arange(len(starts)), lengths)
        counts = np.bincount(line * (len(KINDS) + 1) + self.kind[data], minlength=len(starts) * (len(KINDS) + 1))
        shares = counts.reshape(len(starts), -1)[:, 1:] / np.maximum(lengths, 1)[:, None]
        word_line = np.searchsorted(ends, words.starts, "right")
        n_words = np.bincount(word_line, minlength=len(starts))
        again = np.zeros(len(word_line), dtype=bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (word_line[1:] == word_line[:-1])
        repeats = np.bincount(word_line, again, minlength=len(starts)) / np.maximum(n_words, 1)
        content = np.zeros(len(starts), dtype=np.uint64)
        np.add.at(content, word_line, mix(words.hashes))
        same = np.zeros(len(starts))
        same[1:] = (content[1:] == content[:-1]) & (n_words[1:] > 3)
        same[first[:-1]] = 0
        features = np.column_stack([np.sqrt(shares), repeats, same, np.log1p(n_words) / 5,
                                    np.minimum(lengths / np.maximum(n_words, 1), 50) / 20, n_words == 0])
        return Lines(features, lengths, first)


def with_context(lines: Lines) -> np.ndarray:
    """The features of each line, of the line before and of the line after (zero at the ends), and a constant."""
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    before[1:], after[:-1] = lines.features[:-1], lines.features[1:]
    full = np.flatnonzero(np.diff(lines.first))
    before[lines.first[full]] = 0
    after[lines.first[full + 1] - 1] = 0
    return np.column_stack([lines.features, before, after, np.ones(len(before))])


def forward_backward(bad: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of bad lines, and expected counts of the four transitions.

    ``bad`` is the probability of each line by itself, ``change[i, j]`` the
    weight of state ``j`` after ``i``.  All documents advance together, the
    longest first in order, so each step works on one slice of lines.
    """
    own = np.column_stack([1 - bad, bad])
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    forward, backward, pairs = own.copy(), np.ones_like(own), np.zeros((2, 2))
    for step in range(1, longest):
        at = begin[:active[step]] + step
        message = (forward[at - 1] @ change) * own[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    for step in range(longest - 1, 0, -1):
        at = begin[:active[step]] + step
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * change * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        message = ahead @ change.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """Line weights, transition weights and the curve from a share of bad text to a score."""

    def __init__(self, weights: np.ndarray, change: np.ndarray, curve: tuple[float, float]):
        self.weights, self.change, self.curve = weights, change, curve

    def bad_lines(self, lines: Lines) -> np.ndarray:
        """The marginal probability of each line to be bad."""
        return forward_backward(_sigmoid(with_context(lines) @ self.weights), lines.first, np.exp(self.change))[0]

    def bad_share(self, lines: Lines) -> np.ndarray:
        """The share of bad text in each document: marginals weighted by length."""
        weight = lines.lengths + 1
        owner = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
        total = np.bincount(owner, weight, minlength=len(lines.first) - 1)
        return np.bincount(owner, self.bad_lines(lines) * weight, minlength=len(total)) / np.maximum(total, 1)

    def scores(self, lines: Lines) -> np.ndarray:
        slope, start = self.curve
        return _sigmoid(start - slope * self.bad_share(lines))


def fit_lines(lines: Lines, good: np.ndarray, rounds: int = 3, steps: int = 150, l2: float = 1e-3) -> QualityModel:
    """Fit by gradient ascent on the likelihood of the lines' labels, which every round sets anew."""
    inputs = with_context(lines)
    model = QualityModel(np.zeros(inputs.shape[1]), np.zeros((2, 2)), (8.0, 2.0))
    if not len(good):
        return model
    owner = np.repeat(np.arange(len(good)), np.diff(lines.first))
    in_bad = ~good[owner]
    inner = np.ones(len(owner), dtype=bool)
    inner[lines.first[:-1]] = False
    inner = np.flatnonzero(inner)
    state = in_bad.astype(int)
    speed, speed_change = np.zeros_like(model.weights), np.zeros((2, 2))
    for _ in range(rounds):
        seen = np.bincount(state[inner - 1] * 2 + state[inner], minlength=4).reshape(2, 2)
        for _ in range(steps):
            marginal, pairs = forward_backward(_sigmoid(inputs @ model.weights), lines.first, np.exp(model.change))
            slope = inputs.T @ (state - marginal) / len(state) - l2 * model.weights
            speed = 0.9 * speed + 0.5 * slope
            speed_change = 0.9 * speed_change + 0.5 * ((seen - pairs) / len(state) - l2 * model.change)
            model.weights, model.change = model.weights + speed, model.change + speed_change
        marginal = model.bad_lines(lines)
        worst = np.zeros(len(good))
        np.maximum.at(worst, owner, marginal)
        state = (in_bad & ((marginal > 0.5) | (marginal >= worst[owner]))).astype(int)
    share, slope, start = model.bad_share(lines), 8.0, 2.0
    for _ in range(2000):
        error = good - _sigmoid(start - slope * share)
        slope, start = slope - 5 * (error * share).mean(), start + error.mean()
    model.curve = (max(slope, 0.0), start)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled texts outside the held-out part (``labels.quality``).

    The features of their lines meet in one task, which fits the model; only its
    weights reach the driver.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in slices(batches):
            lines = reader(batch.column("text"))
            parts = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.first, lines.first[1:])]
            sizes = [lines.lengths[a:b].astype(np.int64).tobytes() for a, b in zip(lines.first, lines.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(parts, pa.binary()),
                                              pa.array(sizes, pa.binary())], ["doc_id", "label", "features", "lengths"])

    sample = training_sample(docs, labels, "quality", max_rows).withColumn("doc_id", F.col("doc_id").cast("long"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["doc_id"])
        lengths = [np.frombuffer(r["lengths"], dtype=np.int64) for r in rows]
        features = np.frombuffer(b"".join(r["features"] for r in rows), dtype=np.float32).reshape(-1, OWN_FEATURES)
        lines = Lines(features.astype(float), np.concatenate([np.zeros(0, dtype=np.int64), *lengths]),
                      np.append(0, np.cumsum([len(own) for own in lengths])).astype(np.int64))
        model = fit_lines(lines, np.array([r["label"] == 1 for r in rows], dtype=bool))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    features = sample.select("doc_id", "label", "text").mapInArrow(
        read, "doc_id bigint, label int, features binary, lengths binary")
    found = features.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found.model) if found else fit_lines(LineReader()(pa.array([], pa.string())), np.zeros(0, dtype=bool))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``score`` and ``predicted``, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in slices(batches):
            scores = shared.value.scores(reader(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    empty = docs.select(*kept, F.lit(0.0).alias("score"))
    return docs.select(*kept, "text").mapInArrow(score, empty.schema).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``, with the columns of ``docs``."""
    row = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return score_quality(row, model, threshold).where("predicted = 1").select("row.*")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
