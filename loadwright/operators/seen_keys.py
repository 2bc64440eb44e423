"""Keys that earlier loads already brought, found without reading those loads again.

After each load two things are stored: its different keys, and a Bloom filter of them. The filter is spread over bitmaps of 4 KB:
a key's hash picks a bitmap and ``PROBES`` bits in it. Filters of several loads merge by a bitwise or. The next load compares its keys with the
merged bitmaps first; only keys whose bits are all set, which are those seen before and few others, are joined with the stored keys. So
the result is exact, while most new keys never meet the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITMAP_BITS = 32_768  # as Spark's bitmap functions have it
PROBES = 4


def _bitmap(key: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(0)), F.lit(bitmaps))


def _bits(key: Column) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(i + 1)), F.lit(BITMAP_BITS)) for i in range(PROBES)])


def key_filter(keys: DataFrame, bitmaps: int, key: str = "key") -> DataFrame:
    """The Bloom filter of a table's keys: ``bitmap`` (its number) and ``bits``. A bitmap suits some 3,000 keys."""
    return keys.select(_bitmap(F.col(key), bitmaps).alias("bitmap"), F.explode(_bits(F.col(key))).alias("bit")).groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))


def merge_filters(filters: DataFrame) -> DataFrame:
    """One filter from those of several loads."""
    return filters.groupBy("bitmap").agg(F.bitmap_or_agg("bits").alias("bits"))


def maybe_seen(keys: DataFrame, filters: DataFrame, bitmaps: int, key: str = "key") -> DataFrame:
    """The keys whose bits are all set in a merged filter: every key seen before, and few new ones."""
    byte = F.transform("probes", lambda b: F.conv(F.hex(F.substring("bits", (F.floor(b / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int"))
    is_set = F.zip_with(byte, "probes", lambda x, b: F.call_function("shiftright", x, (b % 8).cast("int")).bitwiseAND(F.lit(1)) == 1)
    probed = keys.withColumns({"bitmap": _bitmap(F.col(key), bitmaps), "probes": _bits(F.col(key))}).join(filters, "bitmap")
    return probed.where(F.forall(is_set, lambda x: x)).select(*keys.columns)


class KeyHistory:
    """The keys of all loads so far, below a folder. Loads are numbered and stored in order."""

    def __init__(self, spark: SparkSession, folder: str, bitmaps: int = 1024) -> None:
        self.spark, self.folder, self.bitmaps = spark, folder, bitmaps

    def _stored(self, name: str, before: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("load") < before)
        except AnalysisException:  # no load is stored yet
            return None

    def earlier(self, keys: DataFrame, load: int) -> DataFrame:
        """``key``, ``sources`` (how many had it) and the ``last`` source, for the given different keys that a load before ``load`` brought."""
        filters, stored = self._stored("filters", load), self._stored("keys", load)
        if filters is None or stored is None:
            return self.spark.createDataFrame([], "key string, sources bigint, last struct<at:timestamp_ntz,source:string>")
        likely = maybe_seen(keys.select("key"), merge_filters(filters), self.bitmaps)
        return stored.join(likely, "key", "left_semi").groupBy("key").agg(F.sum("sources").alias("sources"), F.max("last").alias("last"))

    def add(self, sources: DataFrame, load: int) -> None:
        """Store a load from its ``key``, ``at`` and ``source`` rows. A load that is stored again replaces itself."""
        keys = sources.groupBy("key").agg(F.count("*").alias("sources"), F.max(F.struct("at", "source")).alias("last"))
        for name, rows in (("keys", keys), ("filters", key_filter(keys, self.bitmaps))):
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/load={load}")


def repeated_keys(records: DataFrame, history: KeyHistory, load: int, on_repeat: str = "warn") -> DataFrame:
    """The records whose key an earlier source already had, in this load or one before; then the load is stored.

    ``records`` have ``key``, ``source`` and ``at``, the source's time; sources follow each other by time, then name, and a
    load's all come after those of earlier loads. Adds ``previous``, the latest earlier source with the key, and ``earlier``, their
    number. With ``on_repeat`` "fail", such records stop the load before it is stored. Pass stored records: they are read several times.
    """
    sources = records.select("key", "at", "source").distinct()
    before = Window.partitionBy("key").orderBy("at", "source")
    here = sources.withColumns({"rank": F.row_number().over(before) - 1, "near": F.lag("source").over(before)})
    known = history.earlier(sources.select("key").distinct(), load)
    counted = here.join(known, "key", "left").select(
        "key", "source", F.coalesce("near", "last.source").alias("previous"), (F.col("rank") + F.coalesce("sources", F.lit(0))).alias("earlier"))
    repeats = records.join(counted.where("earlier > 0"), ["key", "source"])
    if on_repeat == "fail" and not repeats.isEmpty():
        raise ValueError(f"load {load} has records whose keys were loaded before")
    path = f"{history.folder}/repeats/load={load}"
    repeats.write.mode("overwrite").parquet(path)
    history.add(sources, load)
    return history.spark.read.parquet(path)
