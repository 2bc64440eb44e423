"""Changes between two stored states of a table whose rows carry no change time.

A state is stored in ranges of the keys' hashes, one folder each, with a digest of every block of a range: the number of its rows
and two sums of hashes over them. Two states are compared from coarse to fine: first the digests, which are small; then, only in
ranges with a differing block, the rows of such blocks. Equal ranges aren't read at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = 256  # in each range
PLACE = ("key_range", "key_block")


def _place(key: Sequence[str], ranges: int) -> dict[str, Column]:
    hashed = F.xxhash64(*key)
    return {"key_range": F.pmod(hashed, F.lit(ranges)), "key_block": F.pmod(F.shiftright(hashed, 32), F.lit(BLOCKS))}


def store_state(rows: DataFrame, path: str, key: Sequence[str], ranges: int = 64) -> None:
    """Write a table's rows and digests to a new folder. States that are to be compared need the same number of ranges.

    A range should hold some million rows. Column names may not be ``key_range`` or ``key_block``.
    """
    placed = rows.withColumns(_place(key, ranges))
    placed.repartition("key_range").write.partitionBy("key_range").parquet(f"{path}/rows")
    stored = rows.sparkSession.read.schema(placed.schema).parquet(f"{path}/rows")
    # a hash passes over NULLs, so which columns are NULL goes into it, too
    content = [*rows.columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    stored.groupBy(*PLACE).agg(F.count("*").alias("rows"), *sums).withColumn("ranges", F.lit(ranges)).coalesce(1).write.parquet(f"{path}/digests")


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored state."""
    return spark.read.parquet(f"{path}/rows").drop(*PLACE)


def changed_blocks(spark: SparkSession, old: str, new: str) -> DataFrame:
    """``key_range`` and ``key_block`` of the blocks in which two states differ."""
    before, after = (spark.read.parquet(f"{path}/digests") for path in (old, new))
    if before.unionByName(after).select("ranges").distinct().count() > 1:
        raise ValueError("the two states are stored in different numbers of ranges")
    measures = ("rows", "sum1", "sum2")
    signed = after.unionByName(before.withColumns({m: -F.col(m) for m in measures}))
    totals = signed.groupBy(*PLACE).agg(*[F.sum(m).alias(m) for m in measures])
    return totals.where(" or ".join(f"{m} <> 0" for m in measures)).select(*PLACE)


def state_changes(spark: SparkSession, old: str, new: str, key: Sequence[str]) -> DataFrame:
    """The ``key``, ``change`` and ``changed_columns`` of every row that differs between two stored states.

    ``change`` is insert, update or delete, from the old state to the new one. ``changed_columns`` names an update's
    differing columns in the table's order; NULL equals NULL only. Keys must be unique in both; a NULL key is one, too.
    """
    blocks = changed_blocks(spark, old, new)
    ranges = [r[0] for r in blocks.select("key_range").distinct().collect()]  # at most as many as there are folders

    def rows(path: str, name: str) -> DataFrame:
        state = spark.read.parquet(f"{path}/rows")
        columns = [c for c in state.columns if c not in PLACE]
        read = state.where(F.col("key_range").isin(ranges)).join(blocks, list(PLACE), "left_semi")
        return read.select(F.struct(*key).alias(f"{name}_key"), F.struct(*columns).alias(name))

    before, after = rows(old, "old"), rows(new, "new")
    columns = after.schema["new"].dataType.names
    differing = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    joined = before.join(after, before["old_key"] == after["new_key"], "full_outer").withColumns({
        "change": change, "key": F.coalesce("old_key", "new_key"),
        "changed_columns": F.when(change == "update", F.filter(differing, lambda c: c.isNotNull())).otherwise(F.array().cast("array<string>")),
    })
    return joined.where((F.col("change") != "update") | (F.size("changed_columns") > 0)).select("key.*", "change", "changed_columns")


def apply_changes(copy: DataFrame, source: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The copy's next state: changed rows as the source has them, without the deleted ones."""
    def same(rows: DataFrame, others: DataFrame) -> Column:
        return F.struct(*[rows[k] for k in key]) == F.struct(*[others[k] for k in key])

    new = changes.where("change <> 'delete'")
    return copy.join(changes, same(copy, changes), "left_anti").unionByName(source.join(new, same(source, new), "left_semi"))


def sync_copy(copy: DataFrame, source: DataFrame, folder: str, key: Sequence[str], ranges: int = 64) -> DataFrame:
    """Bring a copy of a table up to date: stores both states and the copy's next one below a new folder, and returns the changes."""
    spark = copy.sparkSession
    for name, rows in (("copy", copy), ("source", source)):
        store_state(rows, f"{folder}/{name}", key, ranges)
    state_changes(spark, f"{folder}/copy", f"{folder}/source", key).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    store_state(apply_changes(*[read_state(spark, f"{folder}/{n}") for n in ("copy", "source")], changes, key), f"{folder}/next", key, ranges)
    return changes
