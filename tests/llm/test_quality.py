"""Line model: marginals against enumeration, lines and features, held-out accuracy."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.llm.quality import LineReader, fit_quality, forward_backward, keep_good, score_quality
from quarry.llm.labelled import is_held_out
from quarry.sources.tables import read_table


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    sizes = [1, 4, 2, 6, 4]
    first = np.append(0, np.cumsum(sizes))
    bad, change = rng.random(first[-1]), rng.random((2, 2)) + 0.1
    want, pairs = np.zeros(len(bad)), np.zeros((2, 2))
    for begin, size in zip(first, sizes):
        total, own, own_pairs = 0, np.zeros(size), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=size):
            weight = np.prod([bad[begin + i] if s else 1 - bad[begin + i] for i, s in enumerate(states)])
            weight *= np.prod([change[a, b] for a, b in zip(states, states[1:])])
            total += weight
            own += weight * np.array(states)
            for a, b in zip(states, states[1:]):
                own_pairs[a, b] += weight
        want[begin:begin + size] = own / total
        pairs += own_pairs / total
    got, got_pairs = forward_backward(bad, first, change)
    assert np.allclose(got, want) and np.allclose(got_pairs, pairs)


def test_lines_of_odd_texts():
    texts = ["a b\n", None, "", "\n\nx x x x", "ÀB!", "last"]
    lines = LineReader()(pa.array(texts))
    assert np.diff(lines.first).tolist() == [len((t or "").split("\n")) for t in texts]
    assert lines.lengths.sum() == sum(len((t or "").encode()) for t in texts)


def test_held_out_accuracy_and_rows(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels)
    rows = score_quality(docs, model).join(labels, "doc_id").where(is_held_out(F.col("doc_id"))).collect()
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    kept = sum(r.predicted for r in rows if r.quality) / sum(r.quality for r in rows)
    assert right > 0.95 and kept > 0.98, (right, kept)
    odd = spark.createDataFrame([(None, None, 1.5), (1, "", 2.5), (1, "A fine line.", 3.5)], "doc_id long, text string, score double")
    assert [0 <= r.score <= 1 for r in score_quality(odd, model).collect()] == [True] * 3
    assert keep_good(odd, model).columns == odd.columns
    assert keep_good(odd.where("false"), model).count() == 0
