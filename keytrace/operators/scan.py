"""Ordered scans over sessions that stay parallel when one session is huge.

Every ordered feature of a session (the previous cursor position, the run of ``q``
characters carried over from earlier text changes, ...) is an *exclusive prefix
state*: the state just before an event, after all earlier events of the session.
The states used here all have the form

    state_after(event) = value            if the event resets the state
                       = state_before + add otherwise

which composes associatively: a run of events is summarised by (did it reset, the
state after it, its add total), which is again a (reset, value, add) triple. So the
scan runs in levels instead of one window over a whole session:

1. Events are cut into blocks of ``width`` consecutive ``event_id`` values
   (``event_id div width``). Running windows over each (id, block) give the
   in-block prefix state; no window group holds more than ``width`` events.
2. Each block becomes one summary row; the same scan, one level up, over the
   summary rows (ordered by block) gives the state carried into each block. It
   recurses until all blocks of a session fit in one window group.
3. The carried state is joined back to the events of its block.

Blocks are a pure function of the data, so results do not depend on partitioning
and are the same when a task is retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrace.sources.cleaning import BLOCK, BLOCK_WIDTH

# Summary rows in a group of the next level, as a multiple of the rows in a block.
SUMMARY_WIDTH = 256


@dataclass(frozen=True)
class CarrySpec:
    """A prefix state: ``reset`` (bool), ``value`` on reset, ``add`` otherwise.

    Without ``add`` the state only changes on a reset. ``init`` is the state at the start
    of a session; ``None`` makes the state NULL until the first reset.
    """

    reset: Column
    value: Column
    add: Column | None = None
    init: int | float | None = None


def order_extent(df: DataFrame, order: str = "event_id") -> tuple[int, int, int]:
    """Smallest and largest ``order`` value and the number of rows (one small aggregate job)."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count("*").alias("n")).first()
    lo, hi = row["lo"], row["hi"]
    return (0, 0, row["n"]) if lo is None else (int(lo), int(hi), row["n"])


def carry_before(
    df: DataFrame,
    specs: dict[str, CarrySpec],
    key: str = "id",
    order: str = "event_id",
    width: int = BLOCK_WIDTH,
    span: tuple[int, int] | None = None,
    block: str | None = None,
    ties: tuple[str, ...] = (),
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec holding the state just before each row.

    ``span`` is the (min, max) of ``order``; it is computed when not given. ``block``
    names an existing column equal to ``order div width`` (reused to avoid a shuffle).
    ``ties`` are further columns ordering rows that share an ``order`` value. ``copies``
    may pass the rows before repeats were removed: states that nothing is added to can be
    summed up from these without sorting.
    """
    lo, hi = span if span is not None else order_extent(df, order)[:2]
    made: list[str] = []

    def n(name: str, part: str) -> str:
        col = f"_{name}__{part}"
        made.append(col)
        return col

    adding = [s for s, c in specs.items() if c.add is not None]
    marks = {
        **{n(s, "r"): F.coalesce(c.reset, F.lit(False)) for s, c in specs.items()},
        **{n(s, "v"): c.value for s, c in specs.items()},
        **{n(s, "a"): F.coalesce(specs[s].add, F.lit(0)) for s in adding},
    }
    single = hi - lo < width
    if single:
        # every session's events fit in one group of at most `width` rows
        parts = [key]
    else:
        if block is None:
            block, copies = f"_lvl_{order}", None
            df = df.withColumn(block, F.expr(f"`{order}` div {width}"))
        parts = [key, block]
    df = df.withColumns(marks)
    unsorted = df if copies is None else copies.withColumns(marks)
    w = Window.partitionBy(*parts).orderBy(order, *ties)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    # the state on a reset, less what was added up to there in the group
    kept = {s: F.col(n(s, "v")) for s in specs}
    added = {s: F.lit(0) for s in specs}
    if adding:
        df = df.withColumns({n(s, "cum"): F.sum(n(s, "a")).over(incl) for s in adding})
        kept |= {s: F.col(n(s, "v")) - F.col(n(s, "cum")) for s in adding}
        added |= {s: F.col(n(s, "cum")) - F.col(n(s, "a")) for s in adding}
    kept = {s: F.when(F.col(n(s, "r")), k) for s, k in kept.items()}
    df = df.withColumns({n(s, "k"): k for s, k in kept.items()})
    df = df.withColumns({n(s, "prior"): F.last(n(s, "k"), ignorenulls=True).over(excl) for s in specs})

    if single:
        out = {}
        for s, c in specs.items():
            state = F.col(n(s, "prior")) + added[s]
            if c.init is not None:
                state = F.coalesce(state, F.lit(c.init) + added[s])
            out[s] = state
        df = df.withColumns(out)
    else:
        # one summary row per block, itself a (reset, value, add) row ordered by block
        place = F.struct(order, *ties) if ties else F.col(order)
        aggs = []
        for s in specs:
            aggs.append(F.max_by(kept[s], F.when(kept[s].isNotNull(), place)).alias(n(s, "kl")))
            if s in adding:
                aggs.append(F.sum(n(s, "a")).alias(n(s, "total")))
        summary = (df if adding else unsorted).groupBy(key, block).agg(*aggs)
        up = {}
        for s, c in specs.items():
            last, total = F.col(n(s, "kl")), F.col(n(s, "total")) if s in adding else None
            up[n(s, "carried")] = CarrySpec(last.isNotNull(), last if total is None else last + total, total, c.init)
        # summary rows are small, so a group may hold more of them and fewer levels read the events anew
        summary = carry_before(summary, up, key, block, width * SUMMARY_WIDTH, (lo // width - 1, hi // width + 1))
        summary = summary.select(key, block, *[n(s, "carried") for s in specs])
        df = df.join(summary, [key, block], "left")
        df = df.withColumns({s: F.coalesce(F.col(n(s, "prior")) + added[s], F.col(n(s, "carried")) + added[s]) for s in specs})
    internal = set(made) | {f"_lvl_{order}"}
    return df.drop(*[c for c in df.columns if c in internal])


def with_log_steps(df: DataFrame, cols: list[str], key: str = "id", order: str = "event_id") -> DataFrame:
    """Add ``d_<col>`` = ln(x + 1) - ln(prev + 1) between consecutive non-null values.

    ``d_<col>`` is NULL on an event whose value is NULL and on the first non-null value
    of a session. ``prev_<col>`` holds the previous non-null value.
    """
    specs = {f"prev_{c}": CarrySpec(F.col(c).isNotNull(), F.col(c)) for c in cols}
    blk = BLOCK if BLOCK in df.columns else None
    out = carry_before(df, specs, key, order, block=blk)
    return out.withColumns(
        {
            f"d_{c}": F.when(
                F.col(c).isNotNull() & F.col(f"prev_{c}").isNotNull(),
                F.log(F.col(c) + 1) - F.log(F.col(f"prev_{c}") + 1),
            )
            for c in cols
        }
    )
