"""Drift between two made-up tables: statistics against numpy, and which columns are flagged."""

import numpy as np
import pytest

from keytrace.operators.drift import drift_report


def test_drift_report(spark):
    rng = np.random.default_rng(8)

    def table(n, shift, nulls):
        same, moved, gaps = rng.normal(5, 2, n), rng.normal(shift, 1, n), rng.normal(0, 1, n)
        rows = [(float(a), float(b), None if rng.random() < nulls else float(c), 3.0, None) for a, b, c in zip(same, moved, gaps)]
        return spark.createDataFrame(rows, "same double, moved double, gaps double, constant double, empty double"), rows

    (before, a), (after, b) = table(1500, 0, 0.0), table(400, 0.8, 0.3)
    names = before.columns
    got = {r.feature: r for r in drift_report(before, after, names).collect()}
    assert {n for n in names if got[n].drifted} == {"moved", "gaps"}
    for i, name in enumerate(names[:4]):
        for side, rows in (("train", a), ("test", b)):
            known = [r[i] for r in rows if r[i] is not None]
            want = np.mean(known), np.std(known), 1 - len(known) / len(rows)
            assert [got[name][f"{side}_{s}"] for s in ("mean", "sd", "null_share")] == pytest.approx(want, abs=1e-9)
    assert got["constant"].train_sd == 0 and got["empty"].train_mean is None and got["empty"].test_null_share == 1
    assert not any(r.drifted for r in drift_report(before, before.limit(0), names).collect())
