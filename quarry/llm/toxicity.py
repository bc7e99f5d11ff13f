"""Toxicity classifier that does not react to who is mentioned.

A logistic model over words and word beginnings.  Its loss has a second term:
each labelled text that names a group is rewritten with the other groups'
names, and any change of the score is penalised.  So a group that is often
mentioned in toxic texts does not make a neutral text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import is_held_out, training_sample
from quarry.llm.words import NOT_ALPHANUMERIC, Words, WordSplitter, mix, slices
from quarry.sources.tables import read_table

#: Names of groups that a score must not depend on; those of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("atheist", "buddhist", "catholic", "christian", "hindu", "jewish", "muslim", "african", "asian", "black", "latino",
     "white", "deaf", "disabled", "gay", "lesbian", "transgender", "immigrant", "refugee"),
    ("atheists", "buddhists", "catholics", "christians", "hindus", "jews", "muslims", "africans", "asians", "latinos",
     "gays", "lesbians", "immigrants", "refugees"),
    ("man", "woman"), ("men", "women"),
    ("christen", "juden", "muslime", "ausländer", "flüchtlinge"), ("männer", "frauen"),
    ("chrétiens", "juifs", "musulmans", "immigrés", "réfugiés"), ("hommes", "femmes"),
    ("cristianos", "judíos", "musulmanes", "inmigrantes", "refugiados"), ("hombres", "mujeres"),
)
#: A word as the model sees it: letters, digits and everything outside ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: Word beginnings of these lengths in bytes are features too.
BEGINNINGS = (4, 5)


def text_features(split: WordSplitter, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Documents and hashes of all words and word beginnings, repeats included."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    owners, hashes = [owner], [words.hashes]
    for size in BEGINNINGS:
        longer, begin = split.beginnings(words, size)
        owners.append(owner[longer])
        hashes.append(mix(begin + np.uint64(size)))
    return np.concatenate(owners), np.concatenate(hashes)


class ToxicityModel:
    """Weights of sorted feature hashes, and the score of a text without any of them."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.low = np.zeros(1 << 16, dtype=bool)
        self.low[(features & np.uint64(0xFFFF)).astype(np.int64)] = True

    def present(self, owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of document and feature number."""
        maybe = np.flatnonzero(self.low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        if not len(self.features) or not len(maybe):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes[maybe]), len(self.features) - 1)
        hit = self.features[at] == hashes[maybe]
        pairs = np.unique(owners[maybe[hit]] * len(self.features) + at[hit])
        return pairs // len(self.features), pairs % len(self.features)

    def scores(self, texts: int, owners: np.ndarray, features: np.ndarray) -> np.ndarray:
        total = self.bias + np.bincount(owners, self.weights[features], minlength=texts)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def swapped_texts(texts: Sequence[str], terms: Sequence[Sequence[str]]) -> Iterator[list[str]]:
    """The texts with every group's name replaced by the next one of its line, by the one after that, and so on."""
    for step in range(1, max(map(len, terms), default=0)):
        other = {term: line[(i + step) % len(line)] for line in terms for i, term in enumerate(line)}
        yield [WORD.sub(lambda word: other.get(word[0].lower(), word[0]), text) for text in texts]


def fit_weights(texts: int, owners: np.ndarray, features: np.ndarray, labels: np.ndarray, n_features: int,
                swaps: tuple[np.ndarray, np.ndarray, np.ndarray], swap_penalty: float, l2: float = 1e-4,
                steps: int = 500) -> tuple[np.ndarray, float]:
    """Gradient descent on log loss, a ridge, and the mean squared score change of the swapped texts.

    ``swaps`` holds the number of a swapped text, a feature, and 1 if the swap
    brought the feature in or -1 if it took it out.  Scores are compared as
    log-odds.
    """
    weights, bias = np.zeros(n_features), 0.0
    if not texts:
        return weights, bias
    swapped, changed, sign = swaps
    share = 2 * swap_penalty / max(len(np.unique(swapped)), 1)
    speed, speed_bias = np.zeros(n_features), 0.0
    scale = np.sqrt(np.bincount(features, minlength=n_features) / texts) + 0.02
    # Row sums of the penalty's curvature keep the steps stable at any penalty.
    scale += share * np.bincount(changed, np.bincount(swapped)[swapped], minlength=n_features)
    for _ in range(steps):
        total = bias + np.bincount(owners, weights[features], minlength=texts)
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.bincount(features, error[owners], minlength=n_features) / texts + l2 * weights
        change = np.bincount(swapped, sign * weights[changed])
        slope += share * np.bincount(changed, sign * change[swapped], minlength=n_features)
        speed, speed_bias = 0.9 * speed - 0.3 * slope / scale, 0.9 * speed_bias - 0.3 * error.mean()
        weights, bias = weights + speed, bias + speed_bias
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 swap_penalty: float = 1.0, max_rows: int = 20_000, max_features: int = 1_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts outside the held-out part (``labels.toxic``).

    Spark counts in how many toxic and clean texts each feature occurs; the
    ``max_features`` most telling ones and the identity terms make the model.
    Each line of ``identity_terms`` holds lower-case names that are swapped for
    each other.
    """
    sample = training_sample(docs, labels, "toxic", max_rows).select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)
        for batch in slices(batches):
            owners, hashes = text_features(split, split(batch.column("text")))
            order = np.lexsort((hashes, owners))
            owners, hashes = owners[order], hashes[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)),
                                              batch.column("label").take(pa.array(owners[new]))], ["feature", "label"])

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    counts = sample.mapInArrow(features, "feature bigint, label int").groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    rate_toxic, rate_clean = (F.col("toxic") + 0.5) / toxic, (F.col("clean") + 0.5) / clean
    telling = F.abs(rate_toxic - rate_clean) * F.abs(F.log(rate_toxic / rate_clean))
    best = counts.where("toxic + clean >= 3").orderBy(telling.desc(), "feature").limit(max_features).select("feature")
    names = sorted({term for line in identity_terms for term in line})
    named = WordSplitter(NOT_ALPHANUMERIC, lower=True)(pa.array(names, pa.string())).hashes
    chosen = np.array([r.feature for r in best.collect()], dtype=np.int64).view(np.uint64)
    model = ToxicityModel(np.union1d(chosen, named), np.zeros(0), 0.0)
    width = max(len(model.features), 1)

    def lists(pairs: np.ndarray, rows: int) -> pa.Array:
        first = np.searchsorted(pairs // width, np.arange(rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), pa.array((pairs % width).astype(np.int32)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Labelled texts with their features; swapped ones with the features they lost and gained, and no label."""
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)

        def pairs(words: Words) -> np.ndarray:
            owners, found = model.present(*text_features(split, words))
            return owners * width + found

        for batch in slices(batches):
            words = split(batch.column("text"))
            nothing = np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), lists(pairs(words), batch.num_rows), lists(nothing, batch.num_rows)],
                ["label", "features", "gained"])
            naming = np.unique(np.searchsorted(words.first, np.flatnonzero(np.isin(words.hashes, named)), "right") - 1)
            texts = batch.column("text").take(pa.array(naming))
            before = pairs(split(texts))
            for swapped in swapped_texts(texts.to_pylist(), identity_terms):
                after = pairs(split(pa.array(swapped, pa.string())))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(naming), pa.int32()), lists(np.setdiff1d(before, after), len(naming)),
                     lists(np.setdiff1d(after, before), len(naming))], ["label", "features", "gained"])

    table = sample.mapInArrow(rows, "label int, features array<int>, gained array<int>").toArrow()
    labelled = table.filter(table.column("label").is_valid())
    swapped = table.filter(table.column("label").is_null())
    lost, gained = _pairs(swapped.column("features")), _pairs(swapped.column("gained"))
    swaps = (np.append(lost[0], gained[0]), np.append(lost[1], gained[1]), np.repeat([-1, 1], [len(lost[0]), len(gained[0])]))
    weights, bias = fit_weights(labelled.num_rows, *_pairs(labelled.column("features")),
                                labelled.column("label").to_numpy().astype(float), len(model.features), swaps, swap_penalty)
    return ToxicityModel(model.features, weights, bias)


def _pairs(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a column of lists."""
    sizes = np.concatenate([np.zeros(0, dtype=np.int64), *(c.value_lengths().to_numpy() for c in lists.chunks)])
    values = np.concatenate([np.zeros(0, dtype=np.int64), *(c.flatten().to_numpy() for c in lists.chunks)])
    return np.repeat(np.arange(len(sizes)), sizes), values


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; a null or empty text has the score of no features."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(NOT_ALPHANUMERIC, lower=True)
        for batch in slices(batches):
            pairs = shared.value.present(*text_features(split, split(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.num_rows, *pairs))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
