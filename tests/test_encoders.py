"""Label-aware encoders against reference SQL, plus ranking edge cases."""

import pytest
from pyspark.sql import functions as F

from keytrace.operators import encoders as enc
from keytrace.plans import encodings
from tests.oracle import assert_same, duck

JOBS = ["class_proportions", "chisq_distance", "action_time_chisq", "action_time_class_ranks",
        "activity_chisq", "class_moments", "word_length_zscore"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, odd, name):
    assert_same(getattr(encodings, name)(spark, odd), duck(odd, getattr(encodings, name.upper() + "_SQL")))


def test_equal_profiles_rank_lower_score_first(spark):
    profile = enc.ClassProfile(["a", "b"], {2.0: [0.5, 0.5], 1.0: [0.5, 0.5]}, {}, {})
    df = spark.createDataFrame([("s", 3, 1)], "id string, a long, b long")
    row = enc.with_chisq_fits(df, profile, 1).select(enc.ranked_scores(F.col("fits")).alias("r")).first()
    assert row["r"] == [1.0, 2.0]


def test_zero_expected_count_ranks_last(spark):
    profile = enc.ClassProfile(["a", "b"], {1.0: [1.0, 0.0], 2.0: [0.5, 0.5]}, {}, {})
    df = spark.createDataFrame([("s", 5, 5)], "id string, a long, b long")
    row = enc.with_chisq_fits(df, profile, 0).select(enc.ranked_scores(F.col("fits")).alias("r")).first()
    assert row["r"] == [2.0, 1.0]


def test_zero_deviation_class(spark):
    profile = enc.MomentProfile(["x"], {1.0: [(2.0, 0.0)], 2.0: [(10.0, 1.0)], 3.0: [(30.0, 5.0)]}, {})
    df = spark.createDataFrame([(2,), (3,)], "x long")
    got = [r[0] for r in df.select(enc.zscore_rank_means(profile, top=1)[0]).collect()]
    # x equal to the one-member class's mean matches it; otherwise that class ranks last
    assert got == [1.0, 3.0]


def test_missing_class_is_never_chosen(spark, small):
    """Scores are real class values: a class absent from training never appears."""
    out = encodings.action_time_class_ranks(spark, small)
    present = {r[0] for r in encodings.labels(spark, small).select("score").distinct().collect()}
    seen = {v for r in out.collect() for v in list(r)[1:] if v is not None}
    assert seen <= present
