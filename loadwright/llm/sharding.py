"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from loadwright.llm.tables import saved, without

ROWS_PER_SLICE = 250_000


def rendezvous_shard(key: Column, shards: int | Sequence[float]) -> Column:
    """The shard (from 0) at which the key wins.

    Every shard draws a number from the key and its own index; the lowest wins. ``shards`` is a count, or the
    shards' weights: a shard of weight 2 gets twice the keys of one of weight 1. A further shard only draws anew
    for itself, so keys move to it or stay. Equal keys, nulls among them, share a shard.
    """
    weights = [1.0] * shards if isinstance(shards, int) else [float(w) for w in shards]
    if not weights or min(weights) <= 0:
        raise ValueError("shards needs a positive count or positive weights")
    draws = []
    for i, weight in enumerate(weights):
        # 53 bits as a number between 0 and 1; -ln(u) / weight is the least for a shard in proportion to its weight
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11)
        draw = bits.cast("double") if len(set(weights)) == 1 else -F.ln((bits + 0.5) / float(1 << 53)) / weight
        draws.append(F.struct(draw.alias("draw"), F.lit(i).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    records: DataFrame, key: str, shards: int | Sequence[float], grown: int | Sequence[float] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0; ``grown`` adds ``grown_shard``,
    the shard under that later count or weights.

    Input columns of these names are replaced. Records are dealt into even slices, and the slices' sizes are saved
    with them: each slice is numbered on its own, by the key and ``order``, and starts where the slices before it
    end, so no task numbers a whole shard, however often a key repeats. Records with a null key are kept, as one
    key. Repeated rows get a place each. An empty table gives an empty result.
    """
    added = ["shard", "slot"] + (["grown_shard"] if grown is not None else [])
    df = without(records, *added, "__slice", "__base").withColumn("shard", rendezvous_shard(F.col(key), shards))
    if grown is not None:
        df = df.withColumn("grown_shard", rendezvous_shard(F.col(key), grown))
    slices = max(1, math.ceil(records.count() / ROWS_PER_SLICE))
    # the id depends on how the input is split, which the saved table fixes
    df = saved(df.withColumn("__slice", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slices))))
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy("shard", "__slice").agg(F.count("*").alias("n"))
    bases = sizes.select("shard", "__slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__base"))
    place = F.row_number().over(Window.partitionBy("shard", "__slice").orderBy(key, *order)) - 1
    numbered = df.withColumn("slot", place.cast("long")).join(bases, ["shard", "__slice"])
    names = [c for c in df.columns if c not in ("shard", "grown_shard", "__slice")]
    return numbered.withColumn("slot", F.col("slot") + F.col("__base")).select(*names, *added)
