"""Which earlier run wrote what a run read, and which runs stand on data of a bad one, however far back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import new_work_dir


def writers_of_reads(runs: DataFrame) -> DataFrame:
    """For each run that reads a table, the run that wrote the table last before.

    ``runs`` has ``oid``, ``reads`` and ``writes`` (tables, NULL for none), ``start_time`` (when it reads), ``end_time`` (when it
    has written) and ``bad``. Gives ``oid``, the run's own ``bad``, ``writer`` and ``writer_bad``. A write that ends just when the reader
    starts is too late for it; of writes that end together, the greatest oid counts. Reads of tables that nobody wrote before are left out.

    Reads and writes are lined up by table and hour. Hours without an earlier write take the last one of the hours before, from a table of
    one row per table and hour, so the runs on a busy table are spread over many tasks.
    """
    write = F.struct("end_time", "oid", "bad")
    event = F.struct(F.col("reads").alias("object"), F.col("start_time").alias("at"), F.lit(None).cast("struct<end_time:timestamp_ntz,oid:string,bad:boolean>").alias("write"))
    events = runs.select("oid", "bad", F.inline(F.array(event, F.struct(F.col("writes").alias("object"), F.col("end_time").alias("at"), write.alias("write")))))
    events = events.where("object is not null").withColumn("hour", F.date_trunc("hour", "at"))
    # A read sorts before a write of the same moment.
    so_far = Window.partitionBy("object", "hour").orderBy("at", F.col("write").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    hours_before = Window.partitionBy("object").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("object", "hour").agg(F.max("write").alias("last")).select("object", "hour", F.max("last").over(hours_before).alias("earlier"))
    reads = events.withColumn("last", F.max("write").over(so_far)).where("write is null").join(hours, ["object", "hour"])
    found = reads.select("oid", "bad", F.coalesce("last", "earlier").alias("w")).where("w is not null")
    return found.select("oid", "bad", F.col("w.oid").alias("writer"), F.col("w.bad").alias("writer_bad"))


def runs_on_bad_data(runs: DataFrame) -> DataFrame:
    """Runs that are not bad themselves but read data that a bad run wrote, or that was derived from it.

    ``runs`` is as in ``writers_of_reads``. Gives ``oid``, ``source`` (the first bad run on the way back) and ``hops`` (how many steps back it is).

    Every run has one writer at most, so the ways back are chains. Each pass doubles the distance that every run has looked back, so a
    chain of a million runs takes twenty passes. Each pass is written to the shared folder, and lost tasks start from there.
    """
    spark = runs.sparkSession
    folder = new_work_dir(spark, "run-origins")
    # ``seen`` is the run that a row has looked back to, ``hit`` whether that one is bad.
    ahead = writers_of_reads(runs).where("not bad").select("oid", F.col("writer").alias("seen"), F.lit(1).alias("hops"), F.col("writer_bad").alias("hit"))
    passes = 0
    while True:
        path = f"{folder}/pass-{passes}"
        ahead.write.parquet(path)
        ahead = spark.read.parquet(path)
        open_ends = ahead.where("not hit")
        if open_ends.isEmpty():
            return ahead.select("oid", F.col("seen").alias("source"), "hops")
        further = ahead.select(F.col("oid").alias("seen"), F.col("seen").alias("next"), F.col("hops").alias("more"), F.col("hit").alias("next_hit"))
        # A run that looks back to one without a writer has no bad data and goes.
        moved = open_ends.join(further, "seen").select("oid", F.col("next").alias("seen"), (F.col("hops") + F.col("more")).alias("hops"), F.col("next_hit").alias("hit"))
        ahead = ahead.where("hit").unionByName(moved)
        passes += 1
