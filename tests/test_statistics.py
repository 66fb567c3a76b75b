"""Least squares and class ranks on small tables made up for the tests."""

import numpy as np

from keytrace.operators import encoders, stats


def test_least_squares_without_dependent_columns(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(5, 1, 80), rng.normal(0, 1000, 80)
    y = 2 + 3 * a - 0.01 * b + rng.normal(0, 0.1, 80)
    rows = [(float(i), float(j), 7.0, float(2 * i - j), float(k)) for i, j, k in zip(a, b, y)]
    fit = stats.ols_fit(spark.createDataFrame(rows, "a double, b double, same double, mix double, score double"), ["a", "same", "b", "mix"])
    want = np.linalg.lstsq(np.stack([np.ones(80), a, b], 1), y, rcond=None)[0]
    assert np.allclose([fit["coef"][i] for i in (0, 1, 3)], want, rtol=1e-6)
    assert fit["coef"][2] is None and fit["coef"][4] is None and fit["std_err"][2] is None and fit["r2"] > 0.99


def test_classes_that_cannot_fit_rank_last_by_score(spark):
    profile = encoders.ClassProfile(["x", "y"], {1.0: [1.0, 0.0], 2.0: [0.9, 0.1], 3.0: [0.0, 1.0]}, {1.0: 10.0, 2.0: 10.0, 3.0: 10.0}, {1.0: 1, 2.0: 1, 3.0: 1})
    row = encoders.with_chisq_fits(spark.createDataFrame([(2, 9)], "x long, y long"), profile).first()
    assert [f["score"] for f in row["fits"]] == [2.0, 1.0, 3.0]
