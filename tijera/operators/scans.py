"""Ordered scans split so that no single group lands in one task.

A running aggregate "over all earlier rows of my group" is normally a window partitioned
by the group. When one group holds a large share of the rows (a busy salon), that window
puts the whole group in one task. Here the order column is cut into chunks at
approximate quantiles; the running value is computed inside each (group, chunk) and the
chunk totals are carried forward over the small (group, chunk) table, which is exact
whatever the chunk boundaries are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijera.operators.joins import small


def with_chunks(df: DataFrame, order: str, chunks: int, sample: DataFrame, out: str = "_chunk") -> DataFrame:
    """Add `out`: the chunk of each row, cut at approximate quantiles of `sample[order]`.

    The lookup is a binary search over the cut points (Spark ML's Bucketizer, in the JVM),
    so thousands of chunks cost O(log chunks) per row.
    """
    probs = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(sample.approxQuantile(order, probs, 1.0 / (4 * chunks)))) if chunks > 1 else []
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [-float("inf")] + [float(b) for b in bounds] + [float("inf")]
    keyed = df.withColumn("_order_d", F.col(order).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol=out).transform(keyed)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop("_order_d")


def default_chunks(df: DataFrame) -> int:
    """Enough chunks that a group holding a third of the rows still spreads over the cluster."""
    return max(64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def max_of_earlier(
    df: DataFrame, group: str, order: str, value: str, out: str, chunks: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add `out`: the largest `value` among rows of the same `group` with a smaller `order`.

    Chunk boundaries only balance the work (any boundaries give the exact answer), so they
    may come from a cheaper frame `sample` holding the same `order` column.
    """
    chunks = chunks or default_chunks(df)
    with_chunk = with_chunks(df, order, chunks, sample if sample is not None else df)
    inner = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = with_chunk.withColumn("_inner", F.max(value).over(inner))
    per_chunk = with_chunk.groupBy(group, "_chunk").agg(F.max(value).alias("_cmax"))
    carried = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_carry", F.max("_cmax").over(carried)).select(group, "_chunk", "_carry")
    joined = with_inner.join(small(per_chunk), [group, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_inner", "_carry")).drop("_chunk", "_inner", "_carry")
