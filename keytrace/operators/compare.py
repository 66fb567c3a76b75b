"""Which rows two tables don't have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrace.sources.lineage import checkpointed

BUCKETS = 1 << 16
# Up to this many differing rows their hashes are sent to every task, so that no other row has to move.
SENT_HASHES = 4_000_000


def _hash(names: list[str], seed: int) -> Column:
    # hashing skips nulls, so where they are is hashed too
    return F.xxhash64(F.lit(seed), *[x for n in names for x in (F.col(f"`{n}`").isNull(), F.col(f"`{n}`"))])


def differing_rows(left: DataFrame, right: DataFrame, buckets: int = BUCKETS, sent_hashes: int = SENT_HASHES) -> DataFrame:
    """Every distinct row that doesn't occur equally often in both tables, with left_count and right_count.

    Columns are matched by name and must be the same; a null equals a null only. Rows are dealt into
    buckets by a hash, and a bucket's digest doesn't depend on their order. In buckets whose digests
    differ, hashes are counted in place of rows. Only rows whose hashes don't occur equally often are
    compared, so tables that are almost equal move few rows.
    """
    names = left.columns
    if sorted(names) != sorted(right.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(names) ^ set(right.columns))}")
    sides = [side.select(*[F.col(f"`{n}`") for n in names]).withColumn("_bucket", F.pmod(_hash(names, 0), F.lit(buckets))) for side in (left, right)]

    def digests(side: DataFrame, name: str) -> DataFrame:
        # halves of two hashes, so that the sums can't overflow
        halves = [h for seed in (1, 2) for h in (_hash(names, seed).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(_hash(names, seed), 32))]
        return side.groupBy("_bucket").agg(F.struct(F.count("*"), *[F.sum(h) for h in halves]).alias(name))

    differing = digests(sides[0], "a").join(digests(sides[1], "b"), "_bucket", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("_bucket")
    # there are few buckets, however many rows the tables have
    near = [side.join(F.broadcast(differing), "_bucket", "left_semi") for side in sides]
    hashes = [side.select(_hash(names, 1).alias("_hash"), _hash(names, 2).bitwiseAND(0xFFFFFFFF).alias("_more"), F.lit(sign).alias("_sign")) for side, sign in zip(near, (1, -1))]
    uneven = hashes[0].unionByName(hashes[1]).groupBy("_hash", "_more").agg(F.sum("_sign").alias("_sum")).where("_sum != 0").select("_hash")
    uneven = checkpointed(uneven)
    if uneven.count() <= sent_hashes:
        uneven = F.broadcast(uneven)
    counted = [s.withColumn("_hash", _hash(names, 1)).join(uneven, "_hash", "left_semi").withColumns({"_left": F.lit(i == 0).cast("long"), "_right": F.lit(i == 1).cast("long")}) for i, s in enumerate(sides)]
    rows = counted[0].unionByName(counted[1]).groupBy(*[F.col(f"`{n}`") for n in names]).agg(F.sum("_left").alias("left_count"), F.sum("_right").alias("right_count"))
    return rows.where("left_count != right_count")
