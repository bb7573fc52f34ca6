"""Divide records among output shards of nearly equal size, by sampled splitters.

Keys are sampled in proportion to the size of their records, and quantiles of the sample cut the keys into many
small ranges of about equal size. Ranges that turn out too full are divided further: a key that holds much gets a range
of its own. Whole ranges are then dealt out, largest first, each to the shard that holds least so far. Only a key too
large for a shard is spread over several.
"""

from __future__ import annotations

import heapq

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tijera.llm import text as tx
from tijera.sources.tables import scratch_root

# Ranges for each shard: the more, the more even the shards.
RANGES_PER_SHARD = 64
# Keys drawn for each range, on average; this bounds what the driver sorts.
SAMPLES_PER_RANGE = 16
SEED = 17
# A range is divided when it fills more than half a shard, into parts of an eighth each.
OVERFULL, PART = 2, 8


def split_points(keys: DataFrame, ranges: int) -> list[float]:
    """Boundaries that cut the keys (columns key, size) into ranges of about equal total size.

    About `ranges` * SAMPLES_PER_RANGE keys are drawn, larger records with higher chance, however many there are.
    """
    total = keys.agg(F.sum("size")).first()[0] or 1
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = keys.where(F.rand(SEED) * total < F.col("size") * wanted).select("key", F.greatest(F.lit(1.0), F.col("size") * wanted / total).alias("weight"))
    sample = sorted((r.key, r.weight) for r in drawn.collect())
    step, reached, points = sum(w for _, w in sample) / ranges, 0.0, []
    for key, weight in sample:
        reached += weight
        if reached >= step * (len(points) + 1) and (not points or key > points[-1]):
            points.append(key)
    return [float("-inf"), *(points or [0.0]), float("inf")]


def deal(sizes: list[tuple[int, int, int, int]], shards: int, whole: set[int] = frozenset()) -> list[tuple[int, int, int, int]]:
    """Deal parts of ranges (range, part, size, records) to the shard that is least full, largest first.

    Returns (range, part, shard, records before). All parts of the ranges in `whole` go to one shard.
    """
    units: dict[tuple, list[tuple[int, int, int, int]]] = {}
    for row in sorted(sizes):
        units.setdefault((row[0], 0 if row[0] in whole else row[1]), []).append(row)
    heap = [(0, shard, 0) for shard in range(shards)]
    dealt = []
    for unit in sorted(units.values(), key=lambda u: (-sum(row[2] for row in u), u[0])):
        full, shard, before = heapq.heappop(heap)
        for r, part, size, records in unit:
            dealt.append((r, part, shard, before))
            full, before = full + size, before + records
        heapq.heappush(heap, (full, shard, before))
    return dealt


def assign_shards(docs: DataFrame, shards: int, size: str, group: str, keep: list[str] | None = None) -> DataFrame:
    """Add `shard` and `slot` to every record, so that the sums of `size` are nearly equal among shards.

    Records of one `group` stay together, unless they are too many for one shard. Slots count from 0 in each shard
    without gaps. Null groups form one group; a null size is 0. Records are written once to the shared scratch
    folder with a number, so that later steps see the same ones in the same order.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("shard", "slot")]
    hashed = F.xxhash64(docs[group])
    rows = docs.select(
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep)], F.lit(0).alias("_")).alias("row"),
        F.coalesce(docs[size].cast("long"), F.lit(0)).alias("size"), (F.shiftright(hashed, 11)).cast("double").alias("key"),
        F.monotonically_increasing_id().alias("number"),
    )
    folder = scratch_root(spark, "shards")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)

    ranges = shards * RANGES_PER_SHARD
    points = split_points(rows.select("key", "size"), ranges)
    rows = Bucketizer(splits=points, inputCol="key", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))
    sizes = rows.groupBy("range").agg(F.sum("size").alias("held"))
    shard = max(1, (rows.agg(F.sum("size")).first()[0] or 0) // shards)
    full = {r["range"]: r.held for r in sizes.where(OVERFULL * F.col("held") > shard).collect()}  # fewer than OVERFULL * shards
    crowded = rows.where(F.col("range").isin(list(full))).groupBy("range", "key").agg(F.sum("size").alias("held"))
    heavy = crowded.where(PART * F.col("held") > shard).collect()  # fewer than PART * shards
    for r in heavy:
        full[r["range"]] -= r.held
    count = lambda held: max(1, -(-PART * held // shard))
    own = [(r.key, -1 - i, count(r.held)) for i, r in enumerate(heavy)]
    whole = {-1 - i for i, r in enumerate(heavy) if r.held <= shard}
    own = spark.createDataFrame(own, "key double, own int, own_parts long")
    parts = spark.createDataFrame([(r, count(held)) for r, held in full.items()], "range int, parts long")
    rows = rows.join(F.broadcast(parts), "range", "left").join(F.broadcast(own), "key", "left")
    part = F.coalesce(F.pmod(F.xxhash64("number"), "own_parts"), F.pmod(F.xxhash64("key"), "parts"), F.lit(0)).cast("int")
    rows = rows.select("row", "size", "key", "number", F.coalesce("own", "range").alias("range"), part.alias("part"))
    measured = rows.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    places = spark.createDataFrame(deal([tuple(r) for r in measured], shards, whole), "range int, part int, shard int, before long")
    placed = rows.join(F.broadcast(places), ["range", "part"])
    order = W.partitionBy("range", "part").orderBy("key", "number")
    slot = (F.col("before") + F.row_number().over(order) - 1).cast("long")
    return placed.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], "shard", slot.alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes; equal texts share a shard unless they exceed it."""
    docs = tx.read_documents(spark, root)
    body = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.md5(body.cast("binary")).alias("copy_of"))
    placed = assign_shards(docs, shards, "size", "copy_of", keep=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
