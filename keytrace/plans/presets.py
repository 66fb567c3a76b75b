"""Preset session feature tables and the fitted featuriser used by the models.

* ``SessionFeaturizer`` -- the full preset: cursor, word-count, text-flag, word-length,
  z-score and activity chi-square encodings, activity times, key flags and the
  learned key-press/key-release vocabularies; nulls imputed with training means and
  every column divided by its training population deviation (no centring). ``fit``
  learns everything from labelled training sessions; the fitted state is a small
  JSON document that can be saved, loaded and applied to new logs.
* ``spline_preset``, ``polynomial_preset`` and ``linear_preset`` build the other
  published feature tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.operators import encoders as enc
from keytrace.operators import features as fb
from keytrace.operators import transforms as tr
from keytrace.operators import vectorize as vz
from keytrace.operators.drift import drift_report
from keytrace.plans.encodings import ACTIVITY_COUNT_COLUMNS, BAND_NAMES
from keytrace.plans.profiles import labels
from keytrace.sources import sinks
from keytrace.sources.cleaning import validate_logs
from keytrace.sources.tables import test_logs, train_logs

WORD_LENGTHS = 15
SIDES = ("up", "down")
RAW_WORD = [f"n_{k}" for k in range(1, WORD_LENGTHS + 1)]


def _full_blocks() -> list[fb.FeatureBlock]:
    return [
        fb.cursor_block(),
        fb.word_count_block(),
        fb.text_flags_block(),
        fb.select_outputs(fb.single_q_block(), ["tc_6"]),
        fb.word_length_block(WORD_LENGTHS - 1, log=True),
        fb.word_length_block(WORD_LENGTHS, log=False, prefix="n_", name="wr"),
        fb.activity_counts_block(),
        fb.activity_time_block(),
        fb.event_combo_block(),
    ]


@dataclass
class FittedFeaturizer:
    """Everything the full preset learns from training sessions."""

    activity_profile: dict
    moment_profile: dict
    vocab_down: list[str]
    vocab_up: list[str]
    columns: list[str] = field(default_factory=list)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    # ---------------------------------------------------------------- persistence
    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FittedFeaturizer":
        d = json.loads(text)
        d["activity_profile"]["proportions"] = {float(k): v for k, v in d["activity_profile"]["proportions"].items()}
        d["moment_profile"]["moments"] = {
            float(k): [tuple(x) for x in v] for k, v in d["moment_profile"]["moments"].items()
        }
        return cls(**d)

    def save(self, spark: SparkSession, path: str) -> str:
        return sinks.publish_parquet(spark.createDataFrame([(self.to_json(),)], "state string"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeaturizer":
        return cls.from_json(sinks.read_published(spark, path).first()["state"])

    # ---------------------------------------------------------------- transform
    def _profiles(self):
        ap = enc.ClassProfile(ACTIVITY_COUNT_COLUMNS, self.activity_profile["proportions"], {}, {})
        mp = enc.MomentProfile(RAW_WORD, self.moment_profile["moments"], {})
        return ap, mp

    def raw(self, logs: DataFrame | None, blocks: DataFrame | None = None) -> DataFrame:
        """Unscaled preset columns for every session of ``logs`` (NULLs kept).

        ``blocks`` may pass the already computed block features of these logs.
        """
        base = blocks if blocks is not None else block_features(logs)
        ap, mp = self._profiles()
        ranked = enc.ranked_scores(F.col("fits"))
        base = enc.with_chisq_fits(base, ap, 1).withColumn("act_chisq", enc.mean_of_ranks(ranked, [1, 2, 3], False))
        tz = enc.zscore_rank_means(mp, 3)
        base = base.withColumns({f"tz_{k}": c for k, c in enumerate(tz, 1)})
        base = base.withColumn("tc_ave", sum((F.col(f"tz_{k}") for k in range(2, WORD_LENGTHS + 1)), F.col("tz_1")) / WORD_LENGTHS)
        for side, vocab in (("up", self.vocab_up), ("down", self.vocab_down)):
            count = [F.coalesce(F.col(f"{side}_tokens")[token], F.lit(0)).cast("double") for token in vocab]
            base = base.withColumns({f"{side}_{i}": c for i, c in enumerate(count)})
        keep = ["id"] + preset_columns(self.vocab_down, self.vocab_up)
        return base.select(*keep)

    def transform(self, logs: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
        """Imputed and scaled preset columns, one row per session."""
        return self.scaled(self.raw(logs, blocks))

    def scaled(self, raw: DataFrame) -> DataFrame:
        """The result of ``raw`` with nulls imputed, divided by the training deviations."""
        return raw.select(
            "id",
            *[
                (F.coalesce(F.col(c).cast("double"), F.lit(self.means.get(c, 0.0))) / F.lit(self.scales.get(c, 1.0))).alias(c)
                for c in self.columns
            ],
        )


def preset_blocks(vocab_down: list[str], vocab_up: list[str]) -> dict[str, list[str]]:
    """The columns of the full preset by the feature block they come from."""
    return {
        "cursor_features": ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep", "average_cp"],
        "word_count_features": ["wc_changing_nsteps", "wc_step_count", "wc_max", "wc_change_stat", "interaction"],
        "text_flags": [f"tc_{i}" for i in range(1, 7)],
        # the z-score encodings look one length further than the log counts
        "word_length_histogram": [f"wl_{k}" for k in range(1, WORD_LENGTHS)],
        "word_length_zscore": [f"tz_{k}" for k in range(1, WORD_LENGTHS + 1)] + ["tc_ave"],
        "activity_chisq": ["act_chisq"] + ACTIVITY_COUNT_COLUMNS,
        "activity_time": [f"at_{s}" for _, s in fb.ACTIVITY_CATEGORIES],
        "event_combo": ["media_key", "all_keys_match"],
        "up_event_bag": [f"up_{i}" for i in range(len(vocab_up))],
        "down_event_bag": [f"down_{i}" for i in range(len(vocab_down))],
    }


def preset_columns(vocab_down: list[str], vocab_up: list[str]) -> list[str]:
    return [c for columns in preset_blocks(vocab_down, vocab_up).values() for c in columns]


def _sided(side: str, tokens: Column) -> Column:
    """Structs (side, token) for an array of tokens."""
    return F.transform(tokens, lambda t: F.struct(F.lit(side).alias("side"), t.alias("token")))


def block_features(logs: DataFrame) -> DataFrame:
    """The label-free features of the full preset, one row per session.

    ``up_tokens`` and ``down_tokens`` map each key name of the session to its count, so that
    vocabularies and their columns need no further look at the events.
    """
    none = F.array().cast("array<string>")
    sides = [_sided(s, F.coalesce(vz.tokens(F.col(f"{s}_event")), none)) for s in SIDES]
    # a session has few different keys, so only these are taken apart
    keys = fb.event_table(logs).groupBy("id", *[f"{s}_event" for s in SIDES]).agg(F.count("*").alias("n"))
    found = keys.select("id", "n", F.explode(F.concat(*sides)).alias("t")).groupBy("id", "t.side", "t.token").agg(F.sum("n").alias("count"))
    counts = found.groupBy("id").agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("side") == s, F.struct("token", "count")))).alias(f"{s}_tokens") for s in SIDES]
    )
    nothing = F.create_map().cast("map<string,bigint>")
    blocks = fb.session_features(logs, _full_blocks()).join(counts, "id", "left")
    return blocks.withColumns({f"{s}_tokens": F.coalesce(f"{s}_tokens", nothing) for s in SIDES})


class SessionFeaturizer:
    """Fits the full preset on labelled training logs."""

    def fit(self, logs: DataFrame, label_table: DataFrame, blocks: DataFrame | None = None) -> FittedFeaturizer:
        """Learn the preset from the labelled sessions of ``logs``.

        ``blocks`` may pass precomputed ``block_features`` of (at least) these sessions.
        """
        return self.fit_raw(label_table, blocks if blocks is not None else block_features(logs))[0]

    def fit_raw(self, label_table: DataFrame, every: DataFrame) -> tuple[FittedFeaturizer, DataFrame]:
        """Learn the preset from the labelled ones of the sessions whose block features are ``every``.

        Also returns the unscaled preset columns of every session, persisted, so that transforming
        the same sessions doesn't work them out again.
        """
        ids = label_table.select("id")
        blocks = every.join(ids, "id", "left_semi")
        base = blocks.join(label_table, "id")
        ap = enc.fit_class_profile(base, ACTIVITY_COUNT_COLUMNS, smooth=1)
        mp = enc.fit_moment_profile(base, RAW_WORD)
        pairs = [_sided(s, F.map_keys(f"{s}_tokens")) for s in SIDES]
        found = blocks.select(F.explode(F.concat(*pairs)).alias("t")).select("t.*").distinct().collect()
        fitted = FittedFeaturizer(
            {"proportions": ap.proportions},
            {"moments": mp.moments},
            sorted(r["token"] for r in found if r["side"] == "down"),
            sorted(r["token"] for r in found if r["side"] == "up"),
        )
        everyone = fitted.raw(None, every).persist()
        raw = everyone.join(ids, "id", "left_semi")
        cols = preset_columns(fitted.vocab_down, fitted.vocab_up)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"k{i}")]
        r = raw.agg(*aggs).first()
        fitted.means, fitted.scales = {}, {}
        for i, c in enumerate(cols):
            mean = float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0
            # imputing with the mean keeps the mean and shrinks the variance by the present share
            var = (float(r[f"v{i}"] or 0.0) * r[f"k{i}"] / r["_n"]) if r["_n"] else 0.0
            fitted.means[c] = mean
            fitted.scales[c] = var ** 0.5 if var > 0 else 1.0
        fitted.columns = cols
        return fitted, everyone


def session_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The full preset fitted on labelled training logs: one scaled row per labelled session."""
    logs, lab = train_logs(spark, base), labels(spark, base)
    logs = logs.join(lab.select("id"), "id", "left_semi")
    blocks = block_features(logs).cache()
    fitted, raw = SessionFeaturizer().fit_raw(lab, blocks)
    return fitted.scaled(raw)


# --------------------------------------------------------------------------- other presets


def _encoded_blocks(spark: SparkSession, base: str, blocks: list[fb.FeatureBlock]) -> tuple[DataFrame, DataFrame]:
    logs, lab = train_logs(spark, base), labels(spark, base)
    labelled = logs.join(lab.select("id"), "id", "left_semi")
    # the per-session table is reused by every encoder fit below: keep it once
    return fb.session_features(labelled, blocks).cache(), lab


def _action_time_chisq(df: DataFrame, lab: DataFrame) -> DataFrame:
    prof = enc.fit_class_profile(df.join(lab, "id"), BAND_NAMES, smooth=0)
    ranked = enc.ranked_scores(F.col("fits"))
    return enc.with_chisq_fits(df, prof, 1).withColumn("at_chisq", enc.mean_of_ranks(ranked, [1, 3, 3, 4], True)).drop("fits")


def _activity_rank1(df: DataFrame, lab: DataFrame) -> DataFrame:
    prof = enc.fit_class_profile(df.join(lab, "id"), ACTIVITY_COUNT_COLUMNS, smooth=1)
    ranked = enc.ranked_scores(F.col("fits"))
    return enc.with_chisq_fits(df, prof, 1).withColumn("act_chisq", F.get(ranked, 0)).drop("fits")


SPLINE_BASE = (
    ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep", "ln_cp_mean"]
    + ["wc_changing_nsteps", "wc_step_count", "wc_max"]
    + [f"tc_{i}" for i in range(1, 7)]
    + [f"wl_{k}" for k in range(1, 13)]
    + ["ue_1", "ue_2", "ue_3", "at_1", "at_2", "at_3", "at_chisq", "act_chisq"]
    + ACTIVITY_COUNT_COLUMNS
    + [f"at_{s}" for _, s in fb.ACTIVITY_CATEGORIES]
)


def spline_preset_raw(spark: SparkSession, base: str) -> DataFrame:
    """The 46 unexpanded columns of the spline preset, one row per labelled session."""
    cursor = fb.cursor_block()
    blocks = [
        fb.select_outputs(cursor, ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep"]),
        fb.select_outputs(fb.cursor_level_block(), ["ln_cp_mean"]),
        fb.select_outputs(fb.word_count_block(), ["wc_changing_nsteps", "wc_step_count", "wc_max"]),
        fb.text_flags_block(),
        fb.select_outputs(fb.single_q_block(), ["tc_6"]),
        fb.word_length_block(12),
        fb.key_flags_block(),
        fb.action_time_ratios_block(),
        fb.action_time_bins_block(),
        fb.activity_counts_block(),
        fb.activity_time_block(),
    ]
    df, lab = _encoded_blocks(spark, base, blocks)
    df = _activity_rank1(_action_time_chisq(df, lab), lab)
    return df.select("id", *SPLINE_BASE)


def preset_spline_features(spark: SparkSession, base: str) -> DataFrame:
    """46 preset columns, each expanded into 4 quadratic spline bases (184) and standardised.

    Missing values get the mean of their column, 0 once standardised; so do columns with one value only.
    """
    raw = spline_preset_raw(spark, base).cache()
    knots = tr.fit_splines(raw, SPLINE_BASE)
    cols = {}
    for c in SPLINE_BASE:
        for j, b in enumerate(tr.spline_columns(c, knots[c])):
            cols[f"{c}_s{j}"] = b
    expanded = raw.select("id", *[v.alias(k) for k, v in cols.items()])
    scales = tr.fit_scale(expanded, list(cols))
    return expanded.select("id", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in tr.scale_columns(scales, with_mean=True).items()])


POLY_BASE = (
    ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep"]
    + ["wc_changing_nsteps", "wc_step_count", "wc_max"]
    + [f"tc_{i}" for i in range(1, 6)]
    + ["ue_1", "ue_2", "ue_3", "at_1", "at_2", "at_3", "at_chisq", "act_chisq"]
)


def preset_polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """20 preset columns expanded into all degree-1 and degree-2 terms (230) and standardised.

    Missing values get the mean of their column before they are expanded.
    """
    blocks = [
        fb.select_outputs(fb.cursor_block(), ["cp_sum_backstep", "cp_n_backstep", "cp_sum_forwardstep", "cp_n_forwardstep"]),
        fb.select_outputs(fb.word_count_block(), ["wc_changing_nsteps", "wc_step_count", "wc_max"]),
        fb.text_flags_block(),
        fb.key_flags_block(),
        fb.action_time_ratios_block(),
        fb.action_time_bins_block(),
        fb.activity_counts_block(),
    ]
    df, lab = _encoded_blocks(spark, base, blocks)
    df = _activity_rank1(_action_time_chisq(df, lab), lab).select("id", *POLY_BASE)
    means = df.agg(*[F.avg(c).alias(c) for c in POLY_BASE]).first()
    filled = df.select("id", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)).alias(c) for c in POLY_BASE])
    terms = tr.polynomial_terms(POLY_BASE)
    expanded = filled.select("id", *[c.alias(n) for n, c in terms]).cache()
    scales = tr.fit_scale(expanded, [n for n, _ in terms])
    return expanded.select("id", *[v.alias(k) for k, v in tr.scale_columns(scales, with_mean=True).items()])


LINEAR_COLUMNS = (
    ["cp_sum_backstep", "cp_sum_forwardstep", "cp_skew_backstep", "cp_skew_forwardstep", "cp_n_backstep", "cp_n_forwardstep", "cp_change_stat"]
    + ["wc_changing_nsteps", "wc_step_count", "wc_max", "wc_change_stat", "wc_interaction"]
    + [f"tc_{i}" for i in range(1, 6)]
    + ["ue_1", "ue_2", "ue_3", "at_1", "at_2", "at_3", "at1", "at2", "at3", "at4", "act_chisq"]
)


def linear_preset(spark: SparkSession, base: str) -> DataFrame:
    """The 28-column table of the linear study, one row per labelled session."""
    blocks = [
        fb.select_outputs(fb.cursor_block(), ["cp_sum_backstep", "cp_sum_forwardstep"]),
        fb.cursor_step_shape_block(),
        fb.word_count_unsmoothed_block(),
        fb.text_flags_block(),
        fb.key_flags_block(),
        fb.action_time_ratios_block(),
        fb.action_time_bins_block(),
        fb.activity_counts_block(),
    ]
    df, lab = _encoded_blocks(spark, base, blocks)
    bins = enc.fit_class_profile(df.join(lab, "id"), BAND_NAMES, smooth=0)
    ranked = enc.ranked_scores(F.col("fits"))
    df = enc.with_chisq_fits(df, bins, 0).withColumns({f"at{i + 1}": F.get(ranked, i) for i in range(4)}).drop("fits")
    # exploratory activity encoding: +1 per class, raw observed counts, best class only
    labelled = df.join(lab, "id")
    act = enc.fit_class_profile(labelled, ACTIVITY_COUNT_COLUMNS, smooth=0)
    act = _smooth_per_class(act)
    df = enc.with_chisq_fits(df, act, 0).withColumn("act_chisq", F.get(ranked, 0)).drop("fits")
    return df.select("id", *LINEAR_COLUMNS)


def _smooth_per_class(profile: enc.ClassProfile) -> enc.ClassProfile:
    props = {}
    for s, tot in profile.totals.items():
        sm = [t + 1 for t in tot]
        props[s] = [t / sum(sm) for t in sm]
    return enc.ClassProfile(profile.columns, props, profile.totals, profile.sizes)


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Which unscaled columns of the full preset are distributed differently in the test log than in training."""
    lab = labels(spark, base)
    clean, unlabelled = (validate_logs(read(spark, base))[0].drop("activity_group") for read in (train_logs, test_logs))
    blocks = block_features(clean.join(lab.select("id"), "id", "left_semi")).cache()
    fitted, raw = SessionFeaturizer().fit_raw(lab, blocks)
    tokens = [f"up_{t}" for t in fitted.vocab_up] + [f"down_{t}" for t in fitted.vocab_down]
    names = fitted.columns[: len(fitted.columns) - len(tokens)] + tokens
    return drift_report(raw.toDF("id", *names), fitted.raw(unlabelled).toDF("id", *names), names)
