"""Toxicity: held-out accuracy and the effect of the swap penalty.  Sentences are made up for the test."""

import random

import numpy as np

from conftest import data_dir
from quarry.llm.toxicity import fit_toxicity, fit_weights, score_toxicity, swapped_texts
from quarry.sources.tables import read_table


def test_held_out_accuracy(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    found = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    assert right > 0.97 and found > 0.85, (right, found)


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if toxic and rng.random() < 0.8 else rng.choice(["jewish", "white", "muslim"] if i % 7 == 0 else ["x"])
        insult = "awful" if toxic and rng.random() < 0.7 else "plain"
        rows.append((i, f"the {group} neighbour is {insult} today", int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    probe = spark.createDataFrame([(0, "a muslim neighbour"), (1, "a jewish neighbour"), (2, None), (2, "")],
                                  "doc_id bigint, text string")
    gap = []
    for penalty in (0.0, 10.0):
        got = score_toxicity(probe, fit_toxicity(frame, frame, swap_penalty=penalty)).orderBy("doc_id").collect()
        gap.append(got[0].score - got[1].score)
        assert got[2].score == got[3].score
    assert gap[0] > 0.2 and abs(gap[1]) < 0.1, gap


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(docs, model).first().score == 0.5
    assert score_toxicity(docs.where("false"), model).count() == 0


def test_swapped_texts_name_every_other_group():
    lines = [("muslim", "jewish", "white"), ("men", "women")]
    got = list(swapped_texts(["Muslim men, muslims!", "nobody", "é muslim-white"], lines))
    assert got == [["jewish women, muslims!", "nobody", "é jewish-muslim"], ["white men, muslims!", "nobody", "é white-jewish"]]


def test_weights_minimise_the_whole_loss():
    """No small step away from the fitted weights lowers log loss, ridge and swap penalty, written out plainly."""
    rng = np.random.default_rng(3)
    texts = rng.random((60, 5)) < 0.4
    labels = ((texts[:, 0] | texts[:, 3]) ^ (rng.random(60) < 0.2)).astype(float)
    naming = texts[texts[:, 3] & ~texts[:, 4]]
    other = naming.copy()
    other[:, [3, 4]] = naming[:, [4, 3]]
    change = other.astype(int) - naming

    def loss(weights, bias):
        total = texts @ weights + bias
        return (np.mean(np.log1p(np.exp(total)) - labels * total) + 0.5e-2 * weights @ weights
                + 0.5 * np.mean((change @ weights) ** 2))

    row, feature = np.nonzero(change)
    weights, bias = fit_weights(60, *np.nonzero(texts), labels, 5, (row, feature, change[row, feature]), 0.5, l2=1e-2,
                                steps=5000)
    least = loss(weights, bias)
    for step in rng.normal(size=(200, 6)) * 1e-2:
        assert loss(weights + step[:5], bias + step[5]) >= least
