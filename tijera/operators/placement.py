"""Placing rows by key in tasks of a bounded size.

An aggregation that keeps nearly every row, such as the removal of a few repeated ones, gains nothing from being done
in part before the shuffle, and holds all rows of a task in memory. Rows are therefore placed by their key first, in
more tasks as the table grows, and each task has about the same share whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijera.operators.joins import deal, estimated_bytes, fits, lookup

# Stored bytes of a table for each task: about half a million appointments.
TASK_BYTES = 8 << 20
# The planner gives this size or more to tables that it knows nothing of.
UNKNOWN_BYTES = 1 << 60


def tasks_for(*tables: DataFrame) -> int | None:
    """How many tasks keep each one's share of stored `tables` small, or None where the session's number will do."""
    sizes = [estimated_bytes(t) for t in tables]
    if any(size is None or size >= UNKNOWN_BYTES for size in sizes):
        return None
    tasks = -(-sum(sizes) // TASK_BYTES)
    return tasks if tasks > tables[0].sparkSession.sparkContext.defaultParallelism else None


def placed(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """`df` with equal keys in one task each. Keys with a large share of the rows do not suit this."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def distinct_with_facts(df: DataFrame, once: str, dim: DataFrame, key: str, *cols: str, tasks: int | None = None) -> DataFrame:
    """One row of `df` for each value of `once`, with the columns `cols` of its row in `dim`; rows without one are dropped.

    Rows that are equal in `once` have to be copies, and `key` unique in `dim`. A `dim` too large to broadcast is met
    by `key`. Copies have the same key, so they meet there as well, and one shuffle does for both. Rows of a key with
    a large share of all rows are dealt out by `once`.
    """
    side = dim.select(key, *cols)
    if fits(side):
        return lookup(placed(df, once, tasks=tasks).dropDuplicates([once]), dim, key, *cols)
    rows, facts = deal(df, side, key, F.hash(once), df)
    rows = placed(rows, key, "_deal", tasks=tasks).dropDuplicates([key, "_deal", once])
    return rows.join(facts, [key, "_deal"]).select(*df.columns, *cols)
