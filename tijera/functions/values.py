"""Checks and conversions of values typed as text (forms and SQL seed lines)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain amount: optional minus, digits, optionally a point and one or two digits.
PLAIN_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# An id: digits only.
DIGITS = r"^[0-9]+\z"
# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def money(text: Column) -> Column:
    """decimal(19,2) from a plain amount; null when the text is not one."""
    return F.when(text.rlike(PLAIN_MONEY), _try_cast(text, "decimal(19,2)"))


def identifier(text: Column) -> Column:
    """bigint from a string of digits; null otherwise (including overflow)."""
    return F.when(text.rlike(DIGITS), _try_cast(text, "bigint"))


def iso_date(text: Column) -> Column:
    """A real calendar date from YYYY-MM-DD text; null for 2023-02-30, 2020, 30/04/1985."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)
