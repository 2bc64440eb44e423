"""Operators driven by a declaration: column rules of a database table, and objects imported from JSON records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import json as J

UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class ColumnRule:
    """What a database column accepts: a text length in characters, the uuid format, an upper bound."""

    column: str
    max_length: int | None = None
    uuid: bool = False
    maximum: int | None = None

    def violations(self) -> list[Column]:
        value = F.col(self.column)
        broken = []
        if self.max_length is not None:
            broken.append(("maxLength", F.char_length(value) > self.max_length))
        if self.uuid:
            broken.append(("format", ~value.rlike(UUID_PATTERN)))
        if self.maximum is not None:
            broken.append(("maximum", value > self.maximum))
        return [F.when(test, F.struct(F.lit(self.column).alias("property"), F.lit(rule).alias("rule"))) for rule, test in broken]


def column_violations(rows: DataFrame, rules: Sequence[ColumnRule], keep: Sequence[str]) -> DataFrame:
    """One row per broken rule: the ``keep`` columns, ``property`` and ``rule``. NULL breaks no rule."""
    found = F.array_compact(F.array(*[v for rule in rules for v in rule.violations()]))
    return rows.select(*keep, F.explode(found).alias("__v")).select(*keep, "__v.property", "__v.rule")


@dataclass(frozen=True)
class ObjectField:
    """A column filled from a property of a JSON record. ``kind`` is text, integer or number."""

    column: str
    source: str
    kind: str = "text"
    required: bool = False

    def _raw(self, record: Column) -> Column:
        return F.try_variant_get(record, f"$.{self.source}", "variant")

    def value(self, record: Column) -> Column:
        raw = self._raw(record)
        if self.kind == "text":
            return F.when(J.filled(raw), F.try_variant_get(raw, "$", "string"))
        number = F.when(J.json_kind(raw) == "number", F.try_variant_get(raw, "$", "double"))
        if self.kind == "integer":
            return F.when(number == F.floor(number), F.try_variant_get(raw, "$", "bigint"))
        return number

    def failed(self, record: Column) -> Column:
        """True when a required value is missing, or a present one has another type."""
        missing = self.value(record).isNull()
        return missing if self.required else missing & F.coalesce(J.filled(self._raw(record)), F.lit(False))


@dataclass(frozen=True)
class ImportObject:
    """An importable object: its fields, and the columns that identify one row of its table."""

    fields: tuple[ObjectField, ...]
    match: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


def checked_records(rows: DataFrame, record: str, declared: ImportObject) -> DataFrame:
    """Replaces the variant column ``record`` by the declared columns and ``reasons``, the columns that failed.

    A match column that comes from outside the record must be filled, too.
    """
    rec = F.col(record)
    outside = [c for c in declared.match if c not in declared.columns]
    failed = [F.when(F.coalesce(F.col(c).cast("string"), F.lit("")) == "", F.lit(c)) for c in outside]
    failed += [F.when(f.failed(rec), F.lit(f.column)) for f in declared.fields]
    return rows.select(
        *[c for c in rows.columns if c != record],
        *[f.value(rec).alias(f.column) for f in declared.fields],
        F.array_compact(F.array(*failed)).alias("reasons"),
    )


def latest_accepted(checked: DataFrame, declared: ImportObject, order: Sequence[str]) -> DataFrame:
    """The object's table: per match key, every column of the last accepted record in ``order``."""
    rest = [c for c in declared.columns if c not in declared.match]
    last = checked.where(F.size("reasons") == 0).groupBy(*declared.match).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("__last"))
    return last.select(*declared.match, *[F.col(f"__last.{c}").alias(c) for c in rest])
