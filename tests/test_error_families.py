"""Families of made-up error messages."""

from __future__ import annotations

import re

from loadwright.operators.error_families import family_table, message_families
from loadwright.plans import notes


def fits(message: str, template: str) -> bool:
    parts = [re.escape(re.sub(r"\s", "", p)) for p in template.lower().split("<*>")]
    return re.fullmatch(".*".join(parts), re.sub(r"\s", "", message.lower()), re.S) is not None


def test_values_are_left_out(spark):
    names = [f"{a}{b}x" for a in "abcdef" for b in "ghijkl"]
    messages = [f"User {n} has no access to table {t}" for n in names for t in ("orders", "prices")]
    messages += ["  Timeout after 5 s ", "TIMEOUT after 71 s | at line 3", "timeout\nafter 8 s", "Disk full", None, " \n", "42", "7 | x"]
    df = spark.createDataFrame(list(enumerate(messages)), "id int, message string")
    families = message_families(df).collect()
    found = {r["id"]: r["template"] for r in families}
    assert len(found) == len(messages) - 2 and all(fits(messages[i], t) for i, t in found.items())
    assert set(found.values()) == {"user <*> has no access to table orders", "user <*> has no access to table prices", "timeout after <*> s <*>", "disk full", "<*> <*>"}
    again = {r["id"]: r["template"] for r in message_families(df.orderBy("message")).collect()}
    assert again == found
    counted = {r["template"]: (r["messages"], len(r["examples"])) for r in family_table(message_families(df)).collect()}
    assert counted["timeout after <*> s <*>"] == (3, 2) and counted["disk full"] == (1, 1)


def test_logged_errors(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/step_runs.parquet").select("oid", "error_message")
    rows = notes.error_families(spark, sf001).where("table_name = 'step_runs'").join(runs, "oid").collect()
    assert all(fits(r["error_message"], r["template"]) for r in rows) and 3 < len({r["template"] for r in rows}) < 15
