"""Transforms, token bags and clustering: reference SQL and their defining laws."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytrace.operators import stats as st
from keytrace.plans import transform_jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("mod,name", [
    
    (transform_jobs, "standard_scale"), (transform_jobs, "polynomial_expand"), (transform_jobs, "spline_expand"),
])
def test_matches_reference_sql(spark, odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd), duck(odd, getattr(mod, name.upper() + "_SQL")))


def test_power_transform_round_trip(spark, odd):
    out = transform_jobs.power_transform_label(spark, odd).toPandas()
    assert np.allclose(out["restored"], out["score"], atol=1e-9)
    assert abs(out["transformed"].mean()) < 1e-9
    assert abs(out["transformed"].std(ddof=0) - 1) < 1e-9


def test_spline_bases_sum_to_one(spark, odd):
    s = transform_jobs.spline_expand(spark, odd).groupBy("id", "feature").agg(F.sum("value").alias("t"), F.min("value").alias("m"))
    rows = s.where(F.col("t").isNotNull()).collect()
    assert rows and all(abs(r["t"] - 1) < 1e-9 and r["m"] >= -1e-12 for r in rows)


def test_student_t_p_values():
    # large degrees of freedom approach the normal: |t| = 1.96 gives about 0.05
    assert abs(st.t_two_sided_p(1.959964, 1e6) - 0.05) < 1e-4
    # one degree of freedom is the Cauchy distribution: p = 1 - 2 atan(t) / pi
    assert abs(st.t_two_sided_p(2.0, 1) - (1 - 2 * math.atan(2.0) / math.pi)) < 1e-10
