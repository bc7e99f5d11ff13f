"""Eigenpairs against a dense solver, and whitening against plain numpy on small tables."""

import numpy as np
import pytest

from conftest import data_dir
from quarry.llm import eigen, whitening
from quarry.sources.tables import read_table


def spectra():
    rng = np.random.default_rng(0)
    turn = lambda n: np.linalg.qr(rng.standard_normal((n, n)))[0]
    for n in (1, 2, 3, 9, 64):
        yield n, rng.uniform(1, 2, n), turn(n)
    yield "falling", np.logspace(0, -9, 40), turn(40)
    yield "equal", np.repeat([5.0, 1.0, 0.0], [3, 9, 4]), np.eye(16)
    yield "one large", np.append(1e6, 1e-3 * (1 + 1e-6 * rng.random(50))), turn(51)
    yield "few directions", np.append([3.0, 2.0], np.zeros(30)), turn(32)
    yield "below zero", -np.arange(1.0, 20), turn(19)
    yield "zero", np.zeros(4), turn(4)


@pytest.mark.parametrize("name, own, turn", spectra(), ids=lambda v: str(v) if isinstance(v, (str, int)) else "")
@pytest.mark.parametrize("count", [1, 8, 20])
def test_eigenpairs(name, own, turn, count):
    matrix = (turn * own) @ turn.T
    count = min(count, len(own))
    values, vectors = eigen.largest_eigenpairs(matrix, count)
    size = np.abs(own).max()
    assert values == pytest.approx(np.sort(own)[::-1][:count], abs=1e-13 * max(size, 1e-300))
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * size
    assert vectors.T @ vectors == pytest.approx(np.eye(count), abs=1e-13)


def test_inertia_counts_every_shift():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 12))
    matrix = matrix + matrix.T
    own = np.linalg.eigvalsh(matrix)
    parts = eigen.tridiagonal(matrix)
    shifts = rng.uniform(own.min() - 1, own.max() + 1, 200)
    assert eigen.count_above(*parts, shifts).tolist() == [(own > shift).sum() for shift in shifts]


def plain(vectors, k=8):
    x = np.floor(1024 * np.array(vectors, dtype=float)) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    exact = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*exact)]
    deviations = [sum((len(x) * v - s)**2 for v, s in zip(row, sums)) for row in exact]
    return centred @ axes / np.sqrt(values), values / (centred**2).sum() * len(x), deviations


def test_tables(spark):
    folder = data_dir("sf0.01")
    rows = whitening.whitening_job(spark, folder).collect()
    table = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect() if r.embedding}
    ids = sorted(i for i, v in table.items() if None not in v and np.isfinite(v).all())
    whitened, explained, deviations = plain([table[i] for i in ids])
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == 8 * len(ids)
    for c in range(8):
        own = np.array([got[i, c + 1].whitened for i in ids])
        sign = np.sign(own @ whitened[:, c])
        assert own * sign == pytest.approx(whitened[:, c], abs=1e-9)
    for i, deviation in zip(ids, deviations):
        assert got[i, 1].n == len(ids) and got[i, 8].deviation == deviation
    assert [got[ids[0], c + 1].explained for c in range(8)] == pytest.approx(explained, rel=1e-9)
    assert rows[0].identity_error < 1e-9


def test_odd_rows(spark):
    good = [[1.0, 0.0, 2.0], [0.5, 4.0, -2.0], [3.0, -1.0, 0.0], [0.0, 0.0, 1.0], [3.0, -1.0, 0.0]]
    bad = [None, [], [1.0, 2.0], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [0.0, float("inf"), 0.0]]
    rows = [(i, v, "w") for i, v in enumerate(good + bad)] + [(None, [1.0, 1.0, 1.0], None)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string").repartition(3)
    fit = whitening.fit_whitening(table)
    out = whitening.whiten(table, fit)
    assert out.columns == ["vec_id", "embedding", "whitened", "deviation"] and fit.n == 6 and len(fit.values) == 3
    got = {r.vec_id: r for r in out.collect()}
    assert set(got) == {0, 1, 2, 3, 4, None} and got[2].whitened == got[4].whitened
    whitened, _, deviations = plain(good + [[1.0, 1.0, 1.0]])
    assert [got[i].deviation for i in (0, 1, 2, 3, 4, None)] == deviations
    own = np.array([got[i].whitened for i in (0, 1, 2, 3, 4, None)])
    assert np.abs(own) == pytest.approx(np.abs(whitened), abs=1e-9)
    assert whitening.identity_error(table, fit) < 1e-9


def test_large_entries_and_no_variance(spark):
    frame = lambda rows: spark.createDataFrame([(v,) for v in rows], "embedding array<double>")
    huge = frame([[1e300, 1.0], [-1e300, 2.0], [0.0, 1.0]])
    fit = whitening.fit_whitening(huge)
    assert {r.deviation for r in whitening.whiten(huge, fit).collect()} == {None, 1310720 - 262144}
    same = frame([[1.0, 2.0]] * 4)
    assert len(whitening.fit_whitening(same).values) == 0
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 4
    assert whitening.fit_whitening(frame([None, [], [float("nan")]])) is None
    assert whitening.fit_whitening(frame([])) is None
