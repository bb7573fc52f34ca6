"""Sets of time intervals per key: union, gaps and intersection, by sorting and joining.

An interval runs from its start up to, not including, its end. Keys should be narrow (a person and a day, say), as
the intervals of one key are sorted in one task; repeated ones are dropped before they get there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOREVER = 2**31 - 1


def merged(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The union of each key's intervals as disjoint ones; overlapping and touching ones become one."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached >= F.col(start), 0).otherwise(1)
    stretches = df.select(*keys, start, end).distinct().withColumn("_begins", begins)
    stretches = stretches.withColumn("_stretch", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy(*keys, "_stretch").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stretch")


def gaps(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """What each key's disjoint intervals leave of the time from 0 on. A first gap may have no length."""
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.struct(F.lag(end, 1, 0).over(order).alias(start), F.col(start).alias(end))
    after = F.when(F.lead(start).over(order).isNull(), F.struct(F.col(end).alias(start), F.lit(FOREVER).alias(end)))
    around = df.select(*keys, F.array_compact(F.array(before, after)).alias("_gaps"))
    return around.select(*keys, F.explode("_gaps").alias("_gap")).select(*keys, "_gap.*")


def intersected(df: DataFrame, other: DataFrame, keys: list[str], start: str, end: str, how: str = "inner") -> DataFrame:
    """Cut the intervals of `df` down to where they meet those of `other`, one row for each meeting.

    With `how="left"`, intervals whose key `other` does not have stay whole.
    """
    other = other.select(*keys, F.col(start).alias("_from"), F.col(end).alias("_to"))
    met = df.join(other, keys, how)
    met = met.withColumn(start, F.greatest(start, "_from")).withColumn(end, F.least(end, "_to"))
    return met.where(F.col(end) > F.col(start)).select(*df.columns)
