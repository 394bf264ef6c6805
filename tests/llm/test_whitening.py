"""Whitening against sums and products taken one by one; all vectors are made up."""

import numpy as np
import pytest

from innkeep.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<double>, n string, whitened int"


def vectors(count, width, seed=1):
    random = np.random.default_rng(seed)
    return (random.normal(size=(count, width)) @ random.normal(size=(width, width))).tolist()


@pytest.mark.parametrize("most", [1, 2, 5000, 1 << 40])
def test_bit_planes_give_exact_products(most):
    values = np.random.default_rng(2).integers(0, most, (131, 5))
    values[:, 3] = 0
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()
    assert cross_products(values[:0]).tolist() == [[0] * 5] * 5


def test_whitened_rows_match_a_plain_computation(spark):
    good = vectors(300, 10)
    good[7] = good[8]
    odd = [None, [], [1.0] * 9, [*good[0][:9], None], [*good[0][:9], float("nan")], [*good[0][:9], float("inf")]]
    rows = [(i if i % 50 else None, v, "x", 1) for i, v in enumerate(good + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    x = np.floor(np.array(good) * 1024).astype(np.int64).astype(object) + 100000
    n, sums = len(x), x.sum(axis=0)
    want = sorted(int(((n * row - sums) ** 2).sum()) for row in x)
    assert sorted(int(r.deviation) for r in got) == want
    assert {r.n for r in got} == {n}
    centred = np.array(n * x - sums, float) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    by_key = {r.vec_id: r for r in got if r.vec_id is not None}
    assert len(got) - len(by_key) == sum(i % 50 == 0 for i in range(n))
    for place in range(4):
        column = -1 - place
        plain = centred @ axes[:, column] / np.sqrt(values[column])
        mine = np.array([by_key[i].whitened[place] if i in by_key else np.nan for i in range(n)])
        known = ~np.isnan(mine)
        sign = np.sign(mine[known] @ plain[known])
        assert np.allclose(mine[known], sign * plain[known], atol=1e-9)
        assert got[0].explained[place] == pytest.approx(values[column] / values.sum())
    assert got[0].identity_error < 1e-9


def test_tables_without_variance_or_rows(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (1, [1.0, 2.0], "x", 1)], SCHEMA)
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in whiten(equal).collect()] == [(1, 2, 0, [])] * 2
    assert whiten(equal.where("vec_id > 1")).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "x", 1) for i in range(20)], SCHEMA)
    assert {len(r.whitened) for r in whiten(flat).collect()} == {1}
    wide = spark.createDataFrame([(i, [i * 6e10, -i * 1e-3], "x", 1) for i in range(2)], SCHEMA)
    assert whiten(wide).count() == 2
