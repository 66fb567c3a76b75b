"""Per-session feature blocks against reference SQL, golden cases and edge cases."""

import math
import os

import pytest
from pyspark.sql import functions as F

from keytrace.operators import features as fb
from keytrace.plans import session_features as sf
from keytrace.sources import cleaning
from tests.oracle import assert_same, duck

FEATURE_JOBS = [
    "cursor_features",
    "cursor_step_shape",
    "cursor_level_stats",
    "word_count_features",
    "word_count_unsmoothed",
    "volume_features",
    "text_flags",
    "single_q_counts",
    "char_counts",
    "word_length_histogram",
    "key_flags",
    "action_time_ratios",
    "action_time_bins",
    "activity_counts",
    "activity_time",
    "time_budget",
    "step_volatility",
    "typing_efficiency",
    "event_combo",
]


@pytest.mark.parametrize("name", FEATURE_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(sf, name)(spark, odd)
    assert_same(df, duck(odd, getattr(sf, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["cursor_features", "word_length_histogram", "single_q_counts"])
def test_matches_reference_sql_medium(spark, medium, name):
    df = getattr(sf, name)(spark, medium)
    assert_same(df, duck(medium, getattr(sf, name.upper() + "_SQL")))


LOG_DDL = (
    "id string, event_id long, down_time long, up_time long, action_time long, activity string, "
    "down_event string, up_event string, text_change string, cursor_position long, word_count long"
)


def _log(spark, rows):
    full = []
    for r in rows:
        base = dict(id="s1", event_id=1, down_time=0, up_time=0, action_time=0, activity="Input",
                    down_event="q", up_event="q", text_change="q", cursor_position=0, word_count=0)
        base.update(r)
        full.append(tuple(base[c] for c in [f.split()[0] for f in LOG_DDL.split(", ")]))
    return spark.createDataFrame(full, LOG_DDL)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def _word_counts(spark, texts, k=9):
    logs = _log(spark, [dict(event_id=i + 1, text_change=t) for i, t in enumerate(texts)])
    row = _one(fb.session_features(logs, [fb.word_length_block(k, log=False)]))
    return [row[f"wl_{i}"] for i in range(1, k + 1)]


# Joined texts with their expected raw word-length counts for lengths 1..9.
GOLDEN_WORD_LENGTHS = [
    ("qqqqqqq qqq qqqq qqqq qqqq qq qqqqqqqq qqqqqqq  => q", [0, 1, 1, 3, 0, 0, 2, 1, 0]),
    ("qq qqqqqqqq qqqqqqq qq => q", [0, 2, 0, 0, 0, 0, 1, 1, 0]),
    ("qq qq => q", [0, 2, 0, 0, 0, 0, 0, 0, 0]),
    ("q qq => q", [1, 1, 0, 0, 0, 0, 0, 0, 0]),
    ("q", [0] * 9),
    ("NoChange", [0] * 9),
]


@pytest.mark.parametrize("text,expected", GOLDEN_WORD_LENGTHS)
def test_word_length_golden_one_event(spark, text, expected):
    assert _word_counts(spark, [text]) == expected


@pytest.mark.parametrize("text,expected", GOLDEN_WORD_LENGTHS)
def test_word_length_golden_split_into_characters(spark, text, expected):
    # the same stream typed one character per event gives the same words
    assert _word_counts(spark, list(text)) == expected


def test_word_length_edge_cases(spark):
    assert _word_counts(spark, ["qq. qqq q"]) == [0, 0, 1, 0, 0, 0, 0, 0, 0]
    assert _word_counts(spark, ["qNoChangeqq "]) == [0, 1, 0, 0, 0, 0, 0, 0, 0]
    assert _word_counts(spark, ["qqqqqqqqqq q "]) == [1, 0, 0, 0, 0, 0, 0, 0, 0]
    assert _word_counts(spark, ["q", "q", None, "q", " "]) == [0, 0, 1, 0, 0, 0, 0, 0, 0]


def test_single_q_five_events(spark):
    logs = _log(spark, [dict(event_id=i, text_change="q") for i in range(1, 6)])
    row = _one(fb.session_features(logs, [fb.single_q_block()]))
    assert row["tc_6"] == pytest.approx(__import__("math").log(3))


def test_cursor_example(spark):
    import math

    logs = _log(spark, [dict(event_id=i + 1, cursor_position=x) for i, x in enumerate([0, 1, 3, 1])])
    row = _one(fb.session_features(logs, [fb.cursor_block()]))
    assert row["cp_sum_backstep"] == pytest.approx(-math.log(2))
    assert row["cp_n_backstep"] == pytest.approx(math.log(2))
    assert row["cp_sum_forwardstep"] == pytest.approx(math.log(4))
    assert row["cp_n_forwardstep"] == pytest.approx(math.log(3))
    assert row["average_cp"] == pytest.approx(math.log(2.25))


def test_word_count_example(spark):
    import math

    logs = _log(spark, [dict(event_id=i + 1, word_count=x) for i, x in enumerate([0, 1, 1, 3])])
    row = _one(fb.session_features(logs, [fb.word_count_block()]))
    assert row["wc_changing_nsteps"] == 2
    assert row["wc_step_count"] == pytest.approx(math.log(4))
    assert row["wc_max"] == pytest.approx(math.log(4))
    assert row["wc_change_stat"] == pytest.approx(math.log(4) / 3)
    assert row["interaction"] == pytest.approx(math.log(2 * math.log(4) + 1))


def test_one_event_session(spark):
    logs = _log(spark, [dict(event_id=1, cursor_position=5, word_count=2, action_time=3)])
    row = _one(fb.session_features(logs, [fb.cursor_block(), fb.word_count_block(), fb.action_time_ratios_block()]))
    assert (row["cp_sum_backstep"], row["cp_n_backstep"], row["cp_sum_forwardstep"], row["cp_n_forwardstep"]) == (
        0.0, 0.0, 0.0, 0.0)
    assert row["wc_change_stat"] is None
    assert row["at_1"] is None and row["at_3"] is None


def test_action_time_bands(spark):
    def bins(times):
        logs = _log(spark, [dict(event_id=i + 1, action_time=t) for i, t in enumerate(times)])
        return _one(fb.session_features(logs, [fb.action_time_bins_block(), fb.action_time_ratios_block()]))

    r = bins([5, 5])
    assert [r[k] for k in ["one", "two", "three", "four", "five"]] == [0, 0, 0, 0, 0]
    r = bins([0, 9])
    assert r["three"] == 1 and r["at_1"] == pytest.approx(0.0) and r["at_3"] == pytest.approx(0.0)
    r = bins([0, 99])
    assert r["at_3"] == pytest.approx(__import__("math").log(2))
    assert [r[k] for k in ["one", "two", "three", "four", "five"]] == [0, 0, 0, 0, 0]


def test_text_flags_are_per_event(spark):
    logs = _log(spark, [dict(event_id=1, text_change="="), dict(event_id=2, text_change=">")])
    assert _one(fb.session_features(logs, [fb.text_flags_block()]))["tc_2"] == 0


def test_keys_mismatch_flag(spark):
    logs = _log(spark, [dict(event_id=1, down_event="q", up_event="Shift")])
    assert _one(fb.session_features(logs, [fb.event_combo_block()]))["all_keys_match"] == 0


def test_long_session_spans_many_blocks(spark):
    """A session far longer than one scan block gives the same steps as a direct lag."""
    from pyspark.sql import Window

    n = 20000
    logs = spark.range(1, n + 1).select(
        F.lit("big").alias("id"), (F.col("id") * 3).alias("event_id"), F.lit(0).cast("long").alias("down_time"),
        F.lit(0).cast("long").alias("up_time"), ((F.col("id") * 7919) % 1000).alias("action_time"),
        F.lit("Input").alias("activity"), F.lit("q").alias("down_event"), F.lit("q").alias("up_event"),
        F.when(F.col("id") % 5 == 0, F.lit(" ")).otherwise(F.lit("q")).alias("text_change"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 31) % 500).cast("long")
        .alias("cursor_position"), (F.col("id") / 4).cast("long").alias("word_count"),
    )
    got = _one(fb.session_features(logs, [fb.cursor_block(), fb.word_length_block(5, log=False)]))
    w = Window.partitionBy("id").orderBy("event_id")
    d = F.log(F.col("cursor_position") + 1) - F.log(F.lag("cursor_position").over(w) + 1)
    ref = logs.where(F.col("cursor_position").isNotNull()).withColumn("d", d).agg(
        F.sum(F.when(F.col("d") < 0, F.col("d"))).alias("sb"), F.count_if(F.col("d") > 0).alias("nf")
    ).first()
    assert got["cp_sum_backstep"] == pytest.approx(ref["sb"])
    assert got["cp_n_forwardstep"] == pytest.approx(__import__("math").log(ref["nf"] + 1))
    # every 5th event is a space after four single-q events: n/5 words of length 4
    assert got["wl_4"] == n // 5


def test_results_ignore_row_order_and_partitioning(spark, small):
    logs = sf.train_logs(spark, small)
    a = fb.session_features(logs, [fb.cursor_block(), fb.single_q_block()])
    b = fb.session_features(logs.repartition(7).orderBy(F.rand(3)), [fb.cursor_block(), fb.single_q_block()])
    assert sorted(a.collect()) == sorted(b.collect())


def test_large_logs_lie_in_more_partitions(spark, small, monkeypatch):
    """The rows of a partition are bounded, however many the log has, and results stay the same."""
    logs = sf.train_logs(spark, small)
    blocks = lambda: [fb.cursor_block(), fb.word_count_block(), fb.activity_counts_block()]
    before = sorted(fb.session_features(logs, blocks()).collect())
    monkeypatch.setattr(cleaning, "EVENTS_PER_PARTITION", 300)
    assert cleaning.distinct_events(logs).rdd.getNumPartitions() == math.ceil(logs.count() / 300) > 8
    for a, b in zip(sorted(fb.session_features(logs, blocks()).collect()), before, strict=True):
        assert a.id == b.id and list(a[1:]) == pytest.approx(list(b[1:]), rel=1e-12, nan_ok=True)


def test_clean_events_are_not_dealt_out_again(spark, small):
    """Features of clean events need no further exchange of the events, and equal those of validated rows."""
    blocks = lambda: [fb.cursor_block(), fb.single_q_block(), fb.word_length_block(5), fb.event_count_block()]
    logs = sf.train_logs(spark, small)
    clean = cleaning.clean_events(logs).cache()
    assert clean.count() == cleaning.validate_logs(logs)[0].count()
    for a, b in zip(sorted(fb.session_features(clean, blocks()).collect()),
                    sorted(fb.session_features(cleaning.validate_logs(logs)[0], blocks()).collect()), strict=True):
        assert a.id == b.id and list(a[1:]) == pytest.approx(list(b[1:]), rel=1e-12, nan_ok=True)
    assert "Repartition" not in str(fb.event_table(clean, ("cursor_position",))._jdf.queryExecution().withCachedData())
    clean.unpersist()
