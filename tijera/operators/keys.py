"""Consecutive keys for a batch of new rows, without a single-partition window.

A global ``row_number()`` would pull the whole batch into one task. Instead the batch is
range-partitioned on the ordering columns and sorted inside each partition, then
checkpointed so that partition boundaries and order stay fixed when the plan is
evaluated again (after a lost executor, say). Each row's key is the start value, plus
the number of rows in earlier partitions (a broadcast of one count per partition), plus
its position inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijera.sources.tables import checkpoint_base

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_keys(df: DataFrame, order: Sequence[str], start: int, key: str, partitions: int | None = None) -> DataFrame:
    """Add `key`: start, start + 1, ... in `order`, with no gaps or repeats."""
    spark = df.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumn("_mid", mid).withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the batch: a bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = placed.join(F.broadcast(offsets), "_part")
    keyed = keyed.withColumn(key, (F.lit(int(start)) + F.col("_offset") + F.col("_pos")).cast("bigint"))
    return keyed.drop("_mid", "_part", "_pos", "_offset")


def next_key(*tables: DataFrame, key: str) -> int:
    """The largest `key` in the tables plus one, or 1 when they are empty (one scalar to the driver)."""
    best = 0
    for table in tables:
        value = table.agg(F.max(key)).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best + 1
