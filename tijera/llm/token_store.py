"""Token ids of a corpus in files of directly addressable codes.

Every id is split into chunks of eight bits. The first chunks of all ids stand in one row; a bitmap says which
ids go on, and only those have a chunk on the next level. A rank directory over each bitmap tells where, so any
token is read with a few lookups, without decoding what stands before it.

The files are Parquet, written and committed by Spark: one row holds a segment of whole documents, with their
keys, their numbers of tokens, and the levels. Segments follow the order of the document keys.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.llm import tokens
from tijera.llm.bits import RankedBits
from tijera.sources.tables import scratch_root

LEVEL = pa.struct([("chunks", pa.binary()), ("bits", pa.binary()), ("ranks", pa.binary())])
SEGMENT = (
    "shard int, segment int, before long, keys array<{key}>, sizes array<long>, "
    "levels array<struct<chunks: binary, bits: binary, ranks: binary>>"
)


class AddressableCodes:
    """A row of unsigned integers in chunk levels, with random access."""

    def __init__(self, levels: list[tuple[np.ndarray, RankedBits]]):
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> AddressableCodes:
        levels, values = [], values.astype(np.uint64)
        while not levels or len(values):
            more = values > 0xFF
            levels.append(((values & np.uint64(0xFF)).astype(np.uint8), RankedBits(more)))
            values = values[more] >> np.uint64(8)
        return cls(levels)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The integers at the given places."""
        at = np.asarray(at, np.int64)
        found, live = np.zeros(len(at), np.uint64), np.arange(len(at))
        for depth, (chunks, more) in enumerate(self.levels):
            found[live] |= chunks[at].astype(np.uint64) << np.uint64(8 * depth)
            on = more.get(at)
            live, at = live[on], more.ones(at[on])
            if not len(live):
                break
        return found

    def stored(self) -> list[dict[str, bytes]]:
        return [{"chunks": chunks.tobytes(), **more.stored()} for chunks, more in self.levels]

    @classmethod
    def restored(cls, levels: list[dict[str, bytes]]) -> AddressableCodes:
        return cls([(np.frombuffer(x["chunks"], np.uint8), RankedBits.restored(x["bits"], x["ranks"])) for x in levels])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the tokenizer file, append `end_id`, and write the ids to a new folder by ascending key.

    A null text is an empty one and a null key comes first; rows of equal key stand in the order of their texts.
    """
    kind = docs.schema[key].dataType
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie", "text")

    def run(batches):
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        encoder = tokens.encoder(tokenizer)
        for batch in batches:
            for begin, end in tx.blocks(batch.column(1), tokens.BLOCK_BYTES):
                ids, sizes = encoder.encode(batch.column(1).slice(begin, end - begin))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                one = np.array([end - begin])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([before], pa.int64()),
                        tx.list_of(batch.column(0).slice(begin, end - begin), one), tx.list_of(pa.array(sizes), one),
                        pa.array([AddressableCodes.of(ids).stored()], pa.list_(LEVEL)),
                    ],
                    ["shard", "segment", "before", "keys", "sizes", "levels"],
                )
                segment, before = segment + 1, before + len(ids)

    rows.select("key", "text").mapInArrow(run, SEGMENT.format(key=kind.simpleString())).write.option("compression", "zstd").parquet(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of a folder, each with `start`: the number of tokens before it in the whole corpus."""
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts, total = [], 0
    for row in sizes.orderBy("shard").toLocalIterator():  # one number for each file
        starts.append((row.shard, total))
        total += row.n
    starts = spark.createDataFrame(starts, "shard int, base long")
    return segments.join(F.broadcast(starts), "shard").withColumn("start", F.col("base") + F.col("before")).drop("base")


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ids back: each document's key, its place in the corpus, its number of tokens and their checksum."""
    segments = read_segments(spark, folder).select("start", "keys", "sizes", "levels")
    kind = segments.schema["keys"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                sizes = np.array(batch.column(2)[i].as_py())
                codes = AddressableCodes.restored(batch.column(3)[i].as_py())
                ends = np.cumsum(sizes)
                ids = codes.get(np.arange(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(ends - sizes + batch.column(0)[i].as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    return segments.mapInArrow(run, f"key {kind}, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to a new folder, read them back, and return each document's place and checksum."""
    folder = scratch_root(spark, "tokens")
    write_tokens(tx.read_documents(spark, root), folder, tokenizer or tokens.tokenizer_path("byte_bpe_50k.json"), end_id)
    return document_digests(spark, folder).withColumnRenamed("key", "doc_id")
