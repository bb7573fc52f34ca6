"""Times of day, stored as int seconds since midnight, and their text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSING_TIME = 17 * 3600  # 17:00:00, the latest end a generated booking may have

# H:MM, HH:MM or HH:MM:SS as typed in a form (hour 0-23, minutes and seconds 0-59).
FORM_TIME = r"^(?:([0-9]{1,2}):([0-5][0-9])|([0-9]{2}):([0-5][0-9]):([0-5][0-9]))\z"
# HH:MM:SS exactly, as written in SQL seed files.
DUMP_TIME = r"^([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"


def hms(seconds: Column) -> Column:
    """Seconds since midnight as HH:mm:ss text."""
    s = seconds.cast("int")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def parse_form_time(text: Column) -> Column:
    """Seconds since midnight from H:MM, HH:MM or HH:MM:SS; null when not a valid time."""
    short_h = F.regexp_extract(text, FORM_TIME, 1)
    short_m = F.regexp_extract(text, FORM_TIME, 2)
    long_h = F.regexp_extract(text, FORM_TIME, 3)
    long_m = F.regexp_extract(text, FORM_TIME, 4)
    long_s = F.regexp_extract(text, FORM_TIME, 5)
    is_short = short_h != F.lit("")
    h = F.when(is_short, short_h).otherwise(long_h).cast("int")
    m = F.when(is_short, short_m).otherwise(long_m).cast("int")
    s = F.when(is_short, F.lit(0)).otherwise(long_s.cast("int"))
    valid = text.isNotNull() & text.rlike(FORM_TIME) & (h <= 23)
    return F.when(valid, h * 3600 + m * 60 + s).cast("int")


def parse_dump_time(text: Column) -> Column:
    """Seconds since midnight from HH:MM:SS; null when not a valid time."""
    h = F.regexp_extract(text, DUMP_TIME, 1).cast("int")
    m = F.regexp_extract(text, DUMP_TIME, 2).cast("int")
    s = F.regexp_extract(text, DUMP_TIME, 3).cast("int")
    valid = text.isNotNull() & text.rlike(DUMP_TIME) & (h <= 23)
    return F.when(valid, h * 3600 + m * 60 + s).cast("int")
