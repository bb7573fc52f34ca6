"""Chilean identity numbers (RUT): eight digits, a hyphen and a check digit.

The check digit weights the eight digits 3, 2, 7, 6, 5, 4, 3, 2 from the left; with r the
weighted sum modulo 11 it is 0 for r = 0, K for r = 1 and 11 - r otherwise. Customers'
numbers were historically written with ``10`` instead of ``K``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHTS = (3, 2, 7, 6, 5, 4, 3, 2)  # applied to the eight digits from the left

# Exactly eight digits, a hyphen, and a check part that is a digit, K or 10.
WELL_FORMED = r"^([0-9]{8})-([0-9]|K|10)\z"


def check_digit(digits: Column) -> Column:
    """Correct check digit ('0'-'9' or 'K') of an eight-digit string."""
    total = None
    for i, w in enumerate(WEIGHTS):
        term = F.substring(digits, i + 1, 1).cast("int") * w
        total = term if total is None else total + term
    r = total % 11
    return F.when(r == 0, F.lit("0")).when(r == 1, F.lit("K")).otherwise((11 - r).cast("string"))


def body(rut: Column) -> Column:
    """The eight digits of a well-formed number, null otherwise."""
    return F.when(rut.rlike(WELL_FORMED), F.regexp_extract(rut, WELL_FORMED, 1))


def with_check(digits: Column, ten_for_k: bool = False) -> Column:
    """Eight digits, a hyphen and the correct check digit (optionally '10' for 'K')."""
    d = check_digit(digits)
    if ten_for_k:
        d = F.when(d == "K", F.lit("10")).otherwise(d)
    return F.concat(digits, F.lit("-"), d)


def audit(rut: Column) -> tuple[Column, Column]:
    """(status, repaired) for a number: status is valid, ten_for_k, wrong_digit or malformed."""
    digits = F.regexp_extract(rut, WELL_FORMED, 1)
    given = F.regexp_extract(rut, WELL_FORMED, 2)
    correct = check_digit(digits)
    well = rut.isNotNull() & rut.rlike(WELL_FORMED)
    status = (
        F.when(~well | rut.isNull(), F.lit("malformed"))
        .when(given == correct, F.lit("valid"))
        .when((given == "10") & (correct == "K"), F.lit("ten_for_k"))
        .otherwise(F.lit("wrong_digit"))
    )
    repaired = F.when(well, F.concat(digits, F.lit("-"), correct))
    return status, repaired
