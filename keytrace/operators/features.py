"""Per-session feature blocks.

A block is a list of aggregate expressions over an *event table* plus the final
projections that turn the aggregates into feature columns. Any selection of blocks
runs as one ``groupBy("id").agg(...)`` over one event table, so the log is
deduplicated, scanned and shuffled once however many blocks are asked for.

The event table (``event_table``) holds one row per distinct event with the
ordered quantities the blocks need, computed by the skew-safe scans of
``operators.scan``:

* ``d_<col>`` -- step ln(x + 1) - ln(prev + 1) between consecutive non-null values
  of cursor_position, word_count or action_time;
* ``word_lengths`` -- lengths of the words (runs of ``q`` directly followed by a
  space) that end in this event's text, in the text stream joined without separator;
* ``single_q`` -- matches of `` q `` that this event completes in the text stream
  joined with single spaces, counted left to right without overlap.

All aggregates are algebraic (sums, counts, extrema, moments), so Spark combines
them map-side and a session holding a large share of all rows costs no single task
more than its share.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrace.functions.text import count_char, trailing_chain_parity, trimmed_length
from keytrace.operators.scan import CarrySpec, carry_before, order_extent
from keytrace.sources.cleaning import BLOCK, deal_blocks, distinct_events, distinct_in_blocks

STEP_COLUMNS = ("cursor_position", "word_count", "action_time")

# Activity categories in feature order, with the suffix used in column names.
ACTIVITY_CATEGORIES = [
    ("Input", "input"),
    ("Move", "move"),
    ("Nonproduction", "nonpro"),
    ("Paste", "paste"),
    ("Remove/Cut", "remcut"),
    ("Replace", "replace"),
]
# Characters whose presence in any one text change is flagged (question mark, arrow,
# bracket, double quote, hyphen-minus).
TEXT_FLAG_STRINGS = ["?", "=>", "(", '"', "-"]
# Key releases flagged by default: vertical bar, Shift, Tab.
DEFAULT_FLAG_KEYS = ["|", "Shift", "Tab"]


@dataclass
class FeatureBlock:
    """Aggregates over the event table and the feature columns derived from them."""

    name: str
    aggs: dict[str, Column]
    outputs: dict[str, Column]
    steps: tuple[str, ...] = ()
    words: bool = False
    single_q: bool = False
    distinct: bool = True
    needs_order: bool = field(init=False)

    def __post_init__(self):
        self.needs_order = bool(self.steps) or self.words or self.single_q


def _a(block: str, name: str) -> str:
    return f"_{block}__{name}"


def activity_category(activity: Column) -> Column:
    """Activity with every ``Move ...`` variant folded into ``Move``."""
    return F.when(activity.contains("Move"), F.lit("Move")).otherwise(activity)


def _single_qs(text: Column) -> Column:
    """Matches of `` q `` in a text; only texts that have one are searched."""
    return F.when(text.contains(" q "), F.regexp_count(text, F.lit(" q "))).when(text.isNotNull(), 0).cast("long")


# --------------------------------------------------------------------------- event table


def event_table(
    logs: DataFrame,
    steps: tuple[str, ...] = (),
    words: bool = False,
    single_q: bool = False,
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """Distinct events with the ordered per-event quantities the blocks ask for.

    ``span`` is the (min, max) event_id of the log; it is computed when not given. A log that
    is tagged with its blocks already holds each event once (``cleaning.clean_events``).
    """
    tagged = BLOCK in logs.columns
    if not (steps or words or single_q):
        return logs if tagged else distinct_events(logs)
    if tagged:
        dealt = ev = logs
        span = span or order_extent(logs)[:2]
    else:
        *found, rows = order_extent(logs)
        span = span or tuple(found)
        dealt = deal_blocks(logs, rows=rows)
        ev = distinct_in_blocks(dealt)
    t = F.col("text_change")
    specs: dict[str, CarrySpec] = {}
    for c in steps:
        specs[f"prev_{c}"] = CarrySpec(F.col(c).isNotNull(), F.col(c))
    if words:
        ev = ev.withColumns(
            {
                "_allq": trimmed_length("text_change", "BOTH") == 0,
                "_len": F.length(t).cast("long"),
                "_lead": (F.length(t) - trimmed_length("text_change", "LEADING")).cast("long"),
                "_trail": (F.length(t) - trimmed_length("text_change", "TRAILING")).cast("long"),
            }
        )
        # trailing q-run carried into an event: reset by any text that is not all q
        specs["q_carry"] = CarrySpec(
            t.isNotNull() & ~F.col("_allq"),
            F.col("_trail"),
            F.when(t.isNotNull() & F.col("_allq"), F.col("_len")).otherwise(F.lit(0).cast("long")),
            init=0,
        )
    if single_q:
        u1 = F.concat(F.lit(" "), t)
        ev = ev.withColumns(
            {
                "_c0": _single_qs(t),
                "_c1": _single_qs(u1),
                "_p": trailing_chain_parity(t),
                "_q": trailing_chain_parity(u1),
            }
        )
        # parity of "a ' q' is pending" before the event; the session starts as if one was
        specs["sq_state"] = CarrySpec(
            t.isNotNull() & (F.col("_p") == F.col("_q")),
            F.col("_p"),
            F.when(t.isNotNull() & (F.col("_p") == 0) & (F.col("_q") == 1), F.lit(1)).otherwise(F.lit(0)).cast("long"),
            init=1,
        )
        specs["sq_seen"] = CarrySpec(t.isNotNull(), F.lit(1).cast("long"))
    ev = carry_before(ev, specs, span=span, block=BLOCK, copies=None if words or single_q else dealt)
    out: dict[str, Column] = {}
    for c in steps:
        out[f"d_{c}"] = F.when(
            F.col(c).isNotNull() & F.col(f"prev_{c}").isNotNull(),
            F.log(F.col(c) + 1) - F.log(F.col(f"prev_{c}") + 1),
        )
    if words:
        carry = F.coalesce(F.col("q_carry"), F.lit(0))
        lead_word = carry + F.col("_lead")
        after_lead = F.expr("substring(text_change, _lead + 1, 1)")
        starts = F.when(~F.col("_allq") & (after_lead == " ") & (lead_word > 0), F.array(lead_word.cast("int")))
        none = F.array().cast("array<int>")
        inner = F.transform(
            F.regexp_extract_all(t, F.lit(r"(?<=[^q])(q+) "), 1), lambda w: F.length(w).cast("int")
        )
        # most events are single letters, which hold no word
        inner = F.when(t.contains("q "), inner).otherwise(none)
        out["word_lengths"] = F.when(t.isNotNull(), F.concat(F.coalesce(starts, none), inner))
    if single_q:
        prev_pending = (F.col("sq_state") % 2) == 1
        out["single_q"] = (
            F.when(t.isNull(), F.lit(None))
            .when(F.col("sq_seen").isNull(), F.col("_c0"))
            .when(prev_pending, F.col("_c0") + 1)
            .otherwise(F.col("_c1"))
        ).cast("long")
    ev = ev.withColumns(out)
    return ev.drop(*[c for c in ev.columns if c.startswith("_") and c != BLOCK])


# --------------------------------------------------------------------------- blocks


def cursor_block() -> FeatureBlock:
    """Sums and log counts of backward and forward log-scale cursor steps; log mean position."""
    b = "cf"
    d = F.col("d_cursor_position")
    return FeatureBlock(
        b,
        aggs={
            _a(b, "sb"): F.sum(F.when(d < 0, d)),
            _a(b, "nb"): F.count_if(d < 0),
            _a(b, "sf"): F.sum(F.when(d > 0, d)),
            _a(b, "nf"): F.count_if(d > 0),
            _a(b, "mean"): F.avg("cursor_position"),
        },
        outputs={
            "cp_sum_backstep": F.coalesce(F.col(_a(b, "sb")), F.lit(0.0)),
            "cp_n_backstep": F.log(F.col(_a(b, "nb")) + 1),
            "cp_sum_forwardstep": F.coalesce(F.col(_a(b, "sf")), F.lit(0.0)),
            "cp_n_forwardstep": F.log(F.col(_a(b, "nf")) + 1),
            "average_cp": F.log(F.col(_a(b, "mean")) + 1),
        },
        steps=("cursor_position",),
    )


def cursor_step_shape_block() -> FeatureBlock:
    """Skewness of backward and forward cursor steps, unsmoothed log counts, spread of steps."""
    b = "cs"
    d = F.col("d_cursor_position")
    return FeatureBlock(
        b,
        aggs={
            _a(b, "skb"): F.skewness(F.when(d < 0, d)),
            _a(b, "skf"): F.skewness(F.when(d > 0, d)),
            _a(b, "nb"): F.count_if(d < 0),
            _a(b, "nf"): F.count_if(d > 0),
            _a(b, "sd"): F.stddev_samp(d),
        },
        outputs={
            "cp_skew_backstep": F.col(_a(b, "skb")),
            "cp_skew_forwardstep": F.col(_a(b, "skf")),
            "cp_n_backstep": F.log(F.col(_a(b, "nb"))),
            "cp_n_forwardstep": F.log(F.col(_a(b, "nf"))),
            "cp_change_stat": F.col(_a(b, "sd")),
        },
        steps=("cursor_position",),
    )


def cursor_level_block() -> FeatureBlock:
    """Log sample variance, log mean and skewness of the raw cursor position."""
    b = "cl"
    x = F.col("cursor_position")
    return FeatureBlock(
        b,
        aggs={_a(b, "var"): F.var_samp(x), _a(b, "mean"): F.avg(x), _a(b, "skew"): F.skewness(x)},
        outputs={
            "ln_cp_var": F.log(F.col(_a(b, "var"))),
            "ln_cp_mean": F.log(F.col(_a(b, "mean"))),
            "cp_skew": F.col(_a(b, "skew")),
        },
    )


def word_count_block() -> FeatureBlock:
    """Changing steps, log length, log(max + 1), mean step and their interaction."""
    b = "wc"
    d = F.col("d_word_count")
    wc_max = F.log(F.col(_a(b, "max")) + 1)
    return FeatureBlock(
        b,
        aggs={
            _a(b, "nch"): F.count_if(d != 0),
            _a(b, "n"): F.count("word_count"),
            _a(b, "max"): F.max("word_count"),
            _a(b, "mean"): F.avg(d),
        },
        outputs={
            "wc_changing_nsteps": F.col(_a(b, "nch")),
            "wc_step_count": F.log(F.col(_a(b, "n"))),
            "wc_max": wc_max,
            "wc_change_stat": F.col(_a(b, "mean")),
            "interaction": F.log(F.col(_a(b, "nch")) * wc_max + 1),
        },
        steps=("word_count",),
    )


def word_count_unsmoothed_block() -> FeatureBlock:
    """Word-count features with ln(max) and the sample deviation of steps."""
    b = "wu"
    d = F.col("d_word_count")
    wc_max = F.log(F.col(_a(b, "max")))
    return FeatureBlock(
        b,
        aggs={
            _a(b, "nch"): F.count_if(d != 0),
            _a(b, "n"): F.count("word_count"),
            _a(b, "max"): F.max("word_count"),
            _a(b, "sd"): F.stddev_samp(d),
        },
        outputs={
            "wc_changing_nsteps": F.col(_a(b, "nch")),
            "wc_step_count": F.log(F.col(_a(b, "n"))),
            "wc_max": wc_max,
            "wc_change_stat": F.col(_a(b, "sd")),
            "wc_interaction": F.log(F.col(_a(b, "nch")) * wc_max),
        },
        steps=("word_count",),
    )


def volume_block() -> FeatureBlock:
    """Log maximum word count, words per event, log event count, longest action."""
    b = "vo"
    return FeatureBlock(
        b,
        aggs={
            _a(b, "max"): F.max("word_count"),
            _a(b, "n"): F.count(F.lit(1)),
            _a(b, "at"): F.max("action_time"),
        },
        outputs={
            "ln_max_word_count": F.log(F.col(_a(b, "max"))),
            "max_wc_ratio": F.col(_a(b, "max")) / F.col(_a(b, "n")),
            "ln_events": F.log(F.col(_a(b, "n"))),
            "max_action_time": F.col(_a(b, "at")),
        },
    )


def event_count_block() -> FeatureBlock:
    """Number of events."""
    return FeatureBlock("en", {_a("en", "n"): F.count(F.lit(1))}, {"n_events": F.col(_a("en", "n"))})


def text_flags_block(strings: list[str] | None = None) -> FeatureBlock:
    """tc_i = 1 if any single text change contains the i-th string."""
    b = "tf"
    strings = strings or TEXT_FLAG_STRINGS
    t = F.col("text_change")
    aggs = {_a(b, str(i)): F.bool_or(t.contains(s)) for i, s in enumerate(strings, 1)}
    outs = {
        f"tc_{i}": F.coalesce(F.col(_a(b, str(i))), F.lit(False)).cast("int") for i in range(1, len(strings) + 1)
    }
    return FeatureBlock(b, aggs, outs, distinct=False)


def single_q_block() -> FeatureBlock:
    """tc_6 = ln(c + 1), tc_7 = ln((c + 1)/(n + 1)); c = `` q `` matches in the space-joined stream."""
    b = "sq"
    c = F.coalesce(F.col(_a(b, "c")), F.lit(0))
    return FeatureBlock(
        b,
        aggs={_a(b, "c"): F.sum("single_q"), _a(b, "n"): F.count(F.lit(1))},
        outputs={"tc_6": F.log(c + 1), "tc_7": F.log((c + 1) / (F.col(_a(b, "n")) + 1))},
        single_q=True,
    )


def char_count_block() -> FeatureBlock:
    """Totals of q, comma, space and full stop over all text changes; ln of the q total."""
    b = "cc"
    t = F.col("text_change")
    chars = {"n_q": "q", "n_comma": ",", "n_space": " ", "n_stop": "."}
    aggs = {_a(b, k): F.sum(count_char(t, ch)) for k, ch in chars.items()}
    outs = {k: F.coalesce(F.col(_a(b, k)), F.lit(0)).cast("long") for k in chars}
    outs["ln_n_char_changes"] = F.log(F.col(_a(b, "n_q")))
    return FeatureBlock(b, aggs, outs)


def word_length_block(max_len: int = 15, log: bool = True, prefix: str = "wl_", name: str = "wl") -> FeatureBlock:
    """Counts of words of each length 1..K in the text stream joined without separator."""
    b = name
    w = F.col("word_lengths")
    # events without a word count nothing, so their arrays aren't searched for each length
    aggs = {_a(b, str(k)): F.sum(F.when(F.size(w) > 0, F.size(w) - F.size(F.array_remove(w, k)))) for k in range(1, max_len + 1)}
    outs = {}
    for k in range(1, max_len + 1):
        cnt = F.coalesce(F.col(_a(b, str(k))), F.lit(0)).cast("long")
        outs[f"{prefix}{k}"] = F.log(cnt + 1) if log else cnt
    return FeatureBlock(b, aggs, outs, words=True)


def key_flags_block(keys: list[str] | None = None) -> FeatureBlock:
    """ue_i = 1 if some key release equals the i-th key exactly."""
    b = "kf"
    keys = keys or DEFAULT_FLAG_KEYS
    ue = F.col("up_event")
    aggs = {_a(b, str(i)): F.bool_or(ue == F.lit(k)) for i, k in enumerate(keys, 1)}
    outs = {f"ue_{i}": F.coalesce(F.col(_a(b, str(i))), F.lit(False)).cast("int") for i in range(1, len(keys) + 1)}
    return FeatureBlock(b, aggs, outs, distinct=False)


_BAND_BOUNDS = {
    # five gapped bands of |step|: (lower, upper) open intervals, upper None = "at least lower"
    "bins": [(0, 1), (1, 2), (2, 3), (3, 4), (5, None)],
    # three gapped bands used in the ratios
    "ratios": [(0, 1), (1, 2), (3, None)],
}


def _band(a: Column, lo: float, hi: float | None) -> Column:
    return (a >= lo) if hi is None else ((a > lo) & (a < hi))


def action_time_bins_block() -> FeatureBlock:
    """Counts of |action-time log steps| in (0,1), (1,2), (2,3), (3,4) and [5, inf)."""
    b = "ab"
    a = F.abs(F.col("d_action_time"))
    names = ["one", "two", "three", "four", "five"]
    aggs = {_a(b, nm): F.count_if(_band(a, lo, hi)) for nm, (lo, hi) in zip(names, _BAND_BOUNDS["bins"])}
    return FeatureBlock(b, aggs, {nm: F.col(_a(b, nm)) for nm in names}, steps=("action_time",))


def action_time_ratios_block() -> FeatureBlock:
    """at_i = ln((count in band i + 1) / number of steps) for (0,1), (1,2), [3, inf)."""
    b = "ar"
    a = F.abs(F.col("d_action_time"))
    aggs = {_a(b, str(i)): F.count_if(_band(a, lo, hi)) for i, (lo, hi) in enumerate(_BAND_BOUNDS["ratios"], 1)}
    aggs[_a(b, "m")] = F.count(a)
    outs = {f"at_{i}": F.log(F.try_divide(F.col(_a(b, str(i))) + 1, F.col(_a(b, "m")))) for i in range(1, 4)}
    return FeatureBlock(b, aggs, outs, steps=("action_time",))


def activity_counts_block() -> FeatureBlock:
    """Events per activity category (Move variants folded)."""
    b = "ac"
    cat = activity_category(F.col("activity"))
    aggs = {_a(b, sfx): F.count_if(cat == F.lit(name)) for name, sfx in ACTIVITY_CATEGORIES}
    return FeatureBlock(b, aggs, {f"ac_{sfx}": F.col(_a(b, sfx)) for _, sfx in ACTIVITY_CATEGORIES})


def activity_time_block() -> FeatureBlock:
    """ln of summed action time per activity category; 0 when absent or not positive."""
    b = "at"
    cat = activity_category(F.col("activity"))
    aggs = {_a(b, sfx): F.sum(F.when(cat == F.lit(name), F.col("action_time"))) for name, sfx in ACTIVITY_CATEGORIES}
    outs = {
        f"at_{sfx}": F.coalesce(F.log(F.when(F.col(_a(b, sfx)) > 0, F.col(_a(b, sfx)))), F.lit(0.0))
        for _, sfx in ACTIVITY_CATEGORIES
    }
    return FeatureBlock(b, aggs, outs)


def time_budget_block() -> FeatureBlock:
    """Total and per-activity time; productive, combined and residual move time."""
    b = "tb"
    cat = activity_category(F.col("activity"))
    at = F.col("action_time")
    parts = {"input": "Input", "nonpro": "Nonproduction", "remcut": "Remove/Cut", "replace": "Replace", "paste": "Paste"}
    aggs = {_a(b, "total"): F.sum(at)}
    for sfx, name in parts.items():
        aggs[_a(b, sfx)] = F.sum(F.when(cat == F.lit(name), at))
    total = F.col(_a(b, "total"))
    p = {k: F.col(_a(b, k)) for k in parts}
    z = {k: F.coalesce(v, F.lit(0)) for k, v in p.items()}
    outs = {
        "total_time": total,
        "t_input": p["input"],
        "t_nonpro": p["nonpro"],
        "t_remcut": p["remcut"],
        "t_replace": p["replace"],
        "t_paste": p["paste"],
        "productive_time": F.log(total - z["nonpro"]),
        "combo_action_time": F.log(z["input"] + z["remcut"] + z["paste"]) * F.log(total),
        "move_action_time": total - p["input"] - p["nonpro"] - p["remcut"] - p["replace"],
    }
    return FeatureBlock(b, aggs, outs)


def step_volatility_block() -> FeatureBlock:
    """Sample variance of action-time and cursor log steps; mean action time."""
    b = "sv"
    return FeatureBlock(
        b,
        aggs={
            _a(b, "at"): F.var_samp("d_action_time"),
            _a(b, "cp"): F.var_samp("d_cursor_position"),
            _a(b, "mean"): F.avg("action_time"),
        },
        outputs={
            "at_step_var": F.col(_a(b, "at")),
            "cp_step_var": F.col(_a(b, "cp")),
            "mean_action_time": F.col(_a(b, "mean")),
        },
        steps=("action_time", "cursor_position"),
    )


def typing_efficiency_block() -> FeatureBlock:
    """ln(q characters changed / total action time)."""
    b = "te"
    nq = F.coalesce(F.col(_a(b, "nq")), F.lit(0)).cast("long")
    total = F.col(_a(b, "tt"))
    return FeatureBlock(
        b,
        aggs={_a(b, "nq"): F.sum(count_char(F.col("text_change"), "q")), _a(b, "tt"): F.sum("action_time")},
        outputs={
            "n_q": nq,
            "total_time": total,
            "typing_efficiency": F.log(F.try_divide(nq.cast("double"), total.cast("double"))),
        },
    )


def event_combo_block() -> FeatureBlock:
    """Whether a media key was pressed; whether every key release matched its press."""
    b = "ec"
    return FeatureBlock(
        b,
        aggs={
            _a(b, "media"): F.bool_or(F.col("down_event").contains("MediaPlayPause")),
            _a(b, "all"): F.bool_and(F.coalesce(F.col("up_event") == F.col("down_event"), F.lit(False))),
        },
        outputs={
            "media_key": F.coalesce(F.col(_a(b, "media")), F.lit(False)).cast("int"),
            "all_keys_match": F.col(_a(b, "all")).cast("int"),
        },
        distinct=False,
    )


def select_outputs(block: FeatureBlock, names: list[str], rename: dict[str, str] | None = None) -> FeatureBlock:
    """The same block keeping only some of its feature columns (optionally renamed)."""
    rename = rename or {}
    outs = {rename.get(n, n): block.outputs[n] for n in names}
    return FeatureBlock(block.name, block.aggs, outs, block.steps, block.words, block.single_q, block.distinct)


# --------------------------------------------------------------------------- assembly


def aggregate_blocks(events: DataFrame, blocks: list[FeatureBlock], key: str = "id") -> DataFrame:
    """One aggregate over an event table that already holds the needed columns."""
    aggs: dict[str, Column] = {}
    outs: dict[str, Column] = {}
    for blk in blocks:
        aggs.update(blk.aggs)
        for name, col in blk.outputs.items():
            if name in outs:
                raise ValueError(f"feature column {name!r} produced twice")
            outs[name] = col
    grouped = events.groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])
    return grouped.select(key, *[c.alias(n) for n, c in outs.items()])


def session_features(logs: DataFrame, blocks: list[FeatureBlock], key: str = "id", span: tuple[int, int] | None = None) -> DataFrame:
    """Feature columns of the given blocks, one row per session, in one pass over the log.

    ``span`` may pass bounds of the log's event_id.
    """
    steps = tuple(dict.fromkeys(c for b in blocks for c in b.steps))
    words = any(b.words for b in blocks)
    single_q = any(b.single_q for b in blocks)
    if not any(b.distinct or b.needs_order for b in blocks):
        # order- and repeat-insensitive blocks aggregate the raw log directly
        return aggregate_blocks(logs, blocks, key)
    events = event_table(logs, steps, words, single_q, span)
    return aggregate_blocks(events, blocks, key)
