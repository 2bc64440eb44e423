"""Families of messages: the few wordings behind many different texts.

A message is reduced to its wording first: lower case, words with digits as ``<*>``, and without the details after a bar. Wordings that
differ in a name or the like are then found with a prefix tree: where more than a few words can follow the same beginning, that
place holds a value and becomes ``<*>``, too. The tree is looked at one value further in each round, always over distinct wordings
only, so neither the number of messages nor their order matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.session import work_root

VALUE = "<*>"
DETAILS = " | "


def wording(message: Column) -> Column:
    """The words of a message before its details, lower-cased, with ``<*>`` for those that hold a digit."""
    main = F.lower(F.trim(F.regexp_replace(F.split_part(message, F.lit(DETAILS), F.lit(1)), r"\s+", " ")))
    return F.transform(F.split(main, " "), lambda w: F.when(w.rlike("[0-9]"), VALUE).otherwise(w))


def learn_templates(wordings: DataFrame, branches: int = 20, depth: int = 30) -> DataFrame:
    """``words`` and ``template``, an array like it, for distinct wordings.

    A place becomes a value if more than ``branches`` different words stand there after the same beginning, in
    wordings of the same length. The first word always stays, as do two thirds of the words without digits and all beyond ``depth``.
    """
    work_root(wordings.sparkSession)
    plain = F.size(F.filter("words", lambda w: w != VALUE))
    current = wordings.select("words").distinct().select("words", F.col("words").alias("template"), F.floor(plain / 3).cast("int").alias("left")).checkpoint()
    while True:
        places = F.sequence(F.lit(2), F.least(F.size("template"), F.lit(depth)))
        open_ = F.filter(places, lambda i: F.element_at("template", i) != VALUE)
        nodes = current.where("left > 0 and size(template) > 1").select(
            "words", "template", F.explode(open_).alias("place"),
        ).select("words", "place", F.size("template").alias("length"), F.xxhash64(F.expr("slice(template, 1, place - 1)")).alias("beginning"), F.element_at("template", F.col("place")).alias("word"))
        node = ["length", "place", "beginning"]
        wide = nodes.select(*node, "word").distinct().groupBy(*node).count().where(F.col("count") > branches).drop("count")
        found = nodes.join(wide, node).groupBy("words").agg(F.min("place").alias("place")).checkpoint()
        if found.isEmpty():
            return current.select("words", "template")
        replaced = F.transform("template", lambda w, i: F.when(i + 1 == F.col("place"), VALUE).otherwise(w))
        changed = current.join(found, "words", "left")
        current = changed.select(
            "words", F.when(F.col("place").isNull(), F.col("template")).otherwise(replaced).alias("template"),
            (F.col("left") - F.col("place").isNotNull().cast("int")).alias("left"),
        ).checkpoint()


def message_families(messages: DataFrame, message: str = "message", branches: int = 20) -> DataFrame:
    """The messages with ``template``, the text of their family; NULL and blank ones are left out.

    Every message fits its template if case and blanks are ignored and ``<*>`` stands for any text, even none.
    Messages that differ in case, outer blanks, numbers or details share a family.
    """
    worded = messages.where(F.trim(F.regexp_replace(message, r"\s+", " ")) != "").withColumn("words", wording(F.col(message)))
    detailed = F.max(F.contains(F.col(message), F.lit(DETAILS))).alias("detailed")
    wordings = worded.groupBy("words").agg(detailed)
    templates = learn_templates(wordings, branches).join(wordings, "words")
    shared = templates.groupBy("template").agg(F.max("detailed").alias("detailed"))
    text = F.concat(F.array_join("template", " "), F.when(F.col("detailed"), f" {VALUE}").otherwise(""))
    named = templates.select("words", "template").join(shared, "template").select("words", text.alias("template"))
    return worded.join(named, "words").drop("words")


def family_table(families: DataFrame, message: str = "message") -> DataFrame:
    """One row per family: ``template``, ``messages`` (their number) and two ``examples``, the first and last in text order."""
    return families.groupBy("template").agg(F.count("*").alias("messages"), F.array_distinct(F.array(F.min(message), F.max(message))).alias("examples"))
