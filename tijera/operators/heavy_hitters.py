"""Frequent items with a mergeable Misra-Gries summary.

Each partition keeps at most `counters` items: rows are counted a block at a time, and
after each block all counts are reduced by the (counters + 1)-th largest one. Each
reduction takes as much from at least counters + 1 items, so every item is under-counted
by at most rows / (counters + 1), and neither the time nor the memory for a block depends
on how many items came before. Summaries are tiny, so the
shuffle moves at most `counters` rows per partition; summing them gives estimates that
are never above the true count and at most total / (counters + 1) below it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijera.sources.tables import checkpoint_base


# Rows that are counted together.
BLOCK = 1 << 20


def misra_gries(df: DataFrame, item: str, error: float) -> DataFrame:
    """(item, estimate, total): summed partition summaries; `total` is the number of rows.

    Every estimate lies between the true count minus `error` x total and the true count.
    """
    counters = math.ceil(1.0 / error)

    def summarise(batches):
        items, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        block, waiting, rows = [], 0, 0

        def reduced():
            found, place = np.unique(np.concatenate([items, *block]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(waiting, np.int64)])
            sums = np.bincount(place, weights, len(found)).astype(np.int64)
            if len(found) > counters:
                sums -= np.partition(sums, -counters - 1)[-counters - 1]
            return found[sums > 0], sums[sums > 0]

        for batch in batches:
            rows += len(batch)
            block.append(batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
            waiting += len(block[-1])
            if waiting >= BLOCK:
                items, counts = reduced()
                block, waiting = [], 0
        items, counts = reduced()
        # One extra row without an item carries the partition's row count.
        yield pa.RecordBatch.from_pydict({
            item: pa.array([*items.tolist(), None], pa.int64()),
            "estimate": pa.array([*counts.tolist(), 0], pa.int64()),
            "rows": pa.array([*[0] * len(items), rows], pa.int64()),
        })

    # Summaries hold at most `counters` + 1 rows per partition; materialise them once so the
    # total and the merge read the same pass over the data.
    checkpoint_base(df.sparkSession)
    summaries = df.select(F.col(item).cast("bigint")).mapInArrow(summarise, f"{item} bigint, estimate bigint, rows bigint").checkpoint()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = summaries.where(F.col(item).isNotNull()).groupBy(item).agg(F.sum("estimate").alias("estimate"))
    return merged.withColumn("total", F.lit(int(total)).cast("bigint"))
