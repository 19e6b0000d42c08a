import numpy as np
import pytest

from steerage.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, steps long"


def table(spark, vectors):
    return spark.createDataFrame([(at, vector, 0, 0) for at, vector in enumerate(vectors)], SCHEMA).repartition(4)


def drawn(seed, rows, size):
    draw = np.random.default_rng(seed)
    return (draw.standard_normal((rows, size)) @ (draw.standard_normal((size, size)) * 0.7 ** np.arange(size)[:, None])).astype(np.float32)


@pytest.mark.parametrize("kind", ["spread", "few directions", "equal values"])
def test_spectrum_equals_a_direct_solution(kind):
    vectors = drawn(1, 40, 8).astype(float)
    if kind == "few directions":
        vectors[:, 3:] = vectors[:, :1]
    elif kind == "equal values":
        vectors = np.vstack([np.eye(8), np.eye(8)[:3], vectors[:1], vectors[:1]])
    first, second = Spectrum.empty(8), Spectrum.empty(8)
    for at, vector in enumerate(vectors):
        (first if at % 2 else second).add(vector)
    both = first.merge(second)
    whole = vectors.T @ vectors
    assert np.allclose(both.values, np.linalg.eigvalsh(whole), atol=1e-11 * np.trace(whole))
    assert np.allclose(both.vectors @ both.vectors.T, np.eye(8), atol=1e-12)
    assert np.allclose(both.vectors * both.values @ both.vectors.T, whole, atol=1e-11 * np.trace(whole))


def test_equals_whitening_in_one_place(spark):
    vectors = drawn(2, 700, 10)
    odd = [None, [], [float("nan")] * 10, [float("inf")] + [0.0] * 9, [None] + [0.0] * 9, [1.0, 2.0]]
    rows = whiten(table(spark, [*vectors.tolist(), *odd]), 4).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(vectors.astype(float) * 64) + 1_000_000
    centred = steps - steps.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(steps))
    expected = (centred @ components / np.sqrt(variances))[:, ::-1][:, :4]
    got = rows["whitened"].to_numpy().reshape(-1, 4)
    got = got * np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected).max() < 1e-9
    assert rows["vec_id"].to_numpy().tolist() == np.repeat(np.arange(700), 4).tolist() and set(rows["n"]) == {700}
    whole = [[int(x) for x in row] for row in steps]
    sums = [sum(column) for column in zip(*whole)]
    assert rows["deviation"].to_numpy()[::4].tolist() == [sum((700 * x - s) ** 2 for x, s in zip(row, sums)) for row in whole]
    assert np.allclose(rows["explained"].to_numpy()[:4], variances[::-1][:4] / variances.sum(), rtol=1e-10)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].iloc[0] < 1e-10


def test_tables_without_variance(spark):
    assert whiten(table(spark, [[1.0, 2.0]]).where("false")).count() == 0
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    # On a line there is one component; repeated rows count.
    line = whiten(table(spark, [[0.0, 0.0], [1.0, 1.0], [1.0, 1.0], [2.0, 2.0]])).toPandas()
    assert len(line) == 4 and abs(line["explained"].iloc[0] - 1) < 1e-12
