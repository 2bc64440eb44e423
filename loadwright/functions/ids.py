"""Stable ids and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``: equal on every rerun and task retry."""
    return F.md5(F.concat_ws("|", *parts))


def uuid_text(hex32: Column) -> Column:
    """32 hex digits formatted as a uuid (8-4-4-4-12)."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4), F.substring(hex32, 13, 4),
                       F.substring(hex32, 17, 4), F.substring(hex32, 21, 12))


def random_id() -> Column:
    """A new random uuid; use only where a fresh id per evaluation is wanted."""
    return F.expr("uuid()")


# Character classes replaced by the mask: upper-case letters, lower-case letters, decimal digits.
MASK_UPPER = "X"
MASK_LOWER = "x"
MASK_DIGIT = "n"


def mask_text(col: Column) -> Column:
    """Upper-case letters to X, lower-case to x, decimal digits to n; other characters stay."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(col, r"\p{Lu}", MASK_UPPER), r"\p{Ll}", MASK_LOWER), r"\p{Nd}", MASK_DIGIT)
