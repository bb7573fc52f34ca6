"""Join helpers that decide on broadcasting from a checked size.

A side is broadcast only when the optimizer's size estimate for it is known and below a
bound; otherwise the join is left to Spark's planner (sort-merge, with adaptive execution
splitting skewed partitions and converting to broadcast when runtime sizes allow).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is ever broadcast explicitly.
BROADCAST_LIMIT = 32 * 1024 * 1024
# No more keys than this can each hold over one part in this many of all rows.
MOST_HEAVY_KEYS = 2000
# Parts that the rows of a heavy key are dealt out to.
SHARES = 256


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None when it cannot be read."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast for `df` if its estimated size is known and within `limit` (BROADCAST_LIMIT)."""
    limit = BROADCAST_LIMIT if limit is None else limit
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def keep_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of `df` whose `key` names a row of `parent` (an existence semi-join)."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return df.join(small(keys), on=key, how="left_semi")


def drop_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of `df` whose `key` names no row of `parent` (an anti-join)."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return df.join(small(keys), on=key, how="left_anti")


def lookup(df: DataFrame, dim: DataFrame, key: str, *cols: str, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """Attach columns of a dimension keyed uniquely by `key`.

    A dimension too large to broadcast is joined by a shuffle that never gathers the rows of a heavy key, such as a
    customer with a tenth of all appointments: heavy keys are found first, in one pass over `counted` (a cheaper
    frame with the same keys; default `df`).
    """
    side = dim.select(key, *cols)
    if fits(side):
        return df.join(F.broadcast(side), on=key, how=how)
    rows, facts = deal(df, side, key, F.monotonically_increasing_id(), df if counted is None else counted)
    return rows.join(facts, [key, "_deal"], how).select(key, *[c for c in df.columns if c != key], *cols)


def fits(side: DataFrame) -> bool:
    """Whether `side` is known to be small enough to broadcast."""
    size = estimated_bytes(side)
    return size is not None and size <= BROADCAST_LIMIT


def deal(df: DataFrame, side: DataFrame, key: str, by: Column, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by `key` with a second key `_deal`, which deals out the rows of heavy keys according to `by`.

    Heavy keys, of which there are a few thousand at most, have a copy of their facts for each share.
    """
    # Keys with at least this part of the rows, and perhaps some others.
    found = counted.select(key).freqItems([key], 1 / MOST_HEAVY_KEYS).first()[0]
    heavy = F.col(key).isin([k for k in found if k is not None])
    one = F.pmod(F.hash(key), F.lit(SHARES))
    dealt = F.when(heavy | F.col(key).isNull(), F.pmod(by, F.lit(SHARES)).cast("int")).otherwise(one)
    every = F.when(heavy, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(one))
    return df.withColumn("_deal", dealt), side.withColumn("_deal", F.explode(every))


def _join_dealt(df: DataFrame, heavy: DataFrame, facts: DataFrame, key: str, how: str) -> DataFrame:
    """Join `facts` by `key`: those in `heavy` by a broadcast, all others by a shuffle that deals out the heavy rows."""
    own, new = df.columns, [c for c in facts.columns if c != key]
    side = lambda rows, name: rows.select(key, F.struct(*new).alias(name))
    marked = df.join(F.broadcast(side(heavy, "_heavy")), key, "left")
    # The hash of the key is part of what rows meet by. Rows that have their facts already, or no key to find any by,
    # get a running number instead, which deals them out evenly. (A constant would be optimised out of the join.)
    light = F.col("_heavy").isNull() & F.col(key).isNotNull()
    dealt = F.when(light, F.xxhash64(key)).otherwise(F.monotonically_increasing_id())
    rest = side(facts, "_light").withColumn("_deal", F.xxhash64(key))
    joined = marked.withColumn("_deal", dealt).join(rest, [key, "_deal"], "left")
    joined = joined.select(*own, F.coalesce("_heavy", "_light").alias("_fact"))
    if how == "inner":
        joined = joined.where(F.col("_fact").isNotNull())
    return joined.select(*own, *[F.col("_fact")[c].alias(c) for c in new])


def attach_facts(df: DataFrame, facts: DataFrame, key: str, rows: str = "n", how: str = "inner") -> DataFrame:
    """Join per-key `facts` (one row a key) that say in the column `rows` how many rows of `df` hold the key.

    Keys with more than one part in MOST_HEAVY_KEYS of all counted rows are broadcast; there can be no more of them
    than that. All others join by a shuffle. `facts` is evaluated several times, so hand over a stored or a cheap
    one. With `how="left"`, rows without facts stay.
    """
    total, most = facts.agg(F.sum(rows), F.max(rows)).first()
    bound = int(total or 0) // MOST_HEAVY_KEYS
    if int(most or 0) <= bound:
        return df.join(facts, key, how).select(*df.columns, *[c for c in facts.columns if c != key])
    return _join_dealt(df, facts.where(F.col(rows) > bound), facts, key, how)
