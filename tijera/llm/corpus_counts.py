"""Look up corpus-wide counts for the word sequences of every document, without gathering them in one place.

Documents are spread over parts. Each part sends the distinct hashes of its sequences, with its own counts, to
buckets by range of the hash; a bucket adds up what all parts sent and answers each part with the totals. A
frequent sequence is thus sent once for each part, so neither parts nor buckets have hot keys, and tables of
counts as large as the corpus never need to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijera.operators.joins import estimated_bytes

# Stored bytes of documents for each part, and parts for each bucket; small inputs still get the least numbers.
PART_BYTES = 2 << 20
PARTS_PER_BUCKET = 4
LEAST_PARTS, LEAST_BUCKETS = 64, 32
# The planner gives this size or more to tables that it knows nothing of.
UNKNOWN_BYTES = 1 << 60
# The part number of a row that holds a bucket's own sums.
SUMS = -1

ANSWER = "part int, round int, bucket int, totals binary, known long, total long"
QUESTION = "bucket int, part int, round int, keys binary, counts binary"

Keys = Callable[[pa.Table, list], tuple[np.ndarray, np.ndarray]]


def stored_bytes(docs: DataFrame) -> int:
    """The size of a table of texts by the planner's estimate, or by measure where the planner has none."""
    size = estimated_bytes(docs)
    if size is None or size >= UNKNOWN_BYTES:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size


def squeezed(data: bytes) -> bytes:
    """Bytes compressed with zstd, after their length: tighter than what shuffles do by themselves."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second ones and so on: small ones then compress well."""
    return squeezed(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(expanded(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def squeezed_texts(docs: DataFrame) -> DataFrame:
    """The rows with their `text` compressed, for jobs that shuffle texts and read them several times."""
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == "text" else f for f in docs.schema])

    def squeeze(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if x is None else squeezed(x) for x in batch.column(at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.binary()), *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(squeeze, schema)


def expanded_texts(texts: pa.ChunkedArray) -> pa.Array:
    return pa.array([None if x is None else expanded(x) for x in texts.to_pylist()], pa.large_binary()).view(pa.large_string())


def in_parts(docs: DataFrame) -> DataFrame:
    """Spread rows (which need a column `text`) over parts by a hash of their content."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(LEAST_PARTS, stored_bytes(docs) // PART_BYTES)
    number = F.pmod(F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]), F.lit(parts)).cast("int")
    return docs.withColumn("part", number).repartition(partitions, "part")


def distinct_counts(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs, or the sum of its `counts`."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


class Reply:
    """The corpus-wide totals of a part's keys, in the keys' order.

    `known` and `total` are, over all even keys of the corpus with a count, their number and the sum of counts,
    if they were asked for.
    """

    def __init__(self, answers: list[dict]):
        answers = sorted(answers, key=lambda a: a["bucket"])
        self.totals = np.concatenate([unpacked(a["totals"]) for a in answers]).astype(np.int64)
        self.known, self.total = answers[0]["known"], answers[0]["total"]


def replies(answers: pa.Table) -> list[Reply]:
    rows = answers.to_pylist()
    return [Reply([a for a in rows if a["round"] == k]) for k in range(1 + max(a["round"] for a in rows))] if rows else []


def ask(parts: DataFrame, keys: Keys, answers: DataFrame | None = None, turn: int = 0, sums: bool = False) -> DataFrame:
    """Corpus-wide totals of the keys that `keys` derives from each part's rows and the answers of earlier rounds.

    `keys` returns distinct ascending hashes and their counts in the part. It must not depend on the order of rows.
    With `sums`, each answer also carries the sums over the corpus (see Reply).
    """
    buckets = max(LEAST_BUCKETS, stored_bytes(parts) // (PART_BYTES * PARTS_PER_BUCKET))
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def question(rows: pa.Table, earlier: list) -> pa.Table:
        if not len(rows):
            return pa.table({"bucket": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "round": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
        found, counts = keys(rows, earlier)
        cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        steps = lambda sorted_keys: np.diff(sorted_keys, prepend=np.uint64(0))
        return pa.table({
            "bucket": pa.array([k for k, _, _ in spans], pa.int32()), "part": pa.array([rows["part"][0].as_py()] * len(spans), pa.int32()),
            "round": pa.array([turn] * len(spans), pa.int32()), "keys": pa.array([packed(steps(found[a:b])) for _, a, b in spans], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for _, a, b in spans], pa.binary()),
        })

    def add_up(rows: pa.Table) -> pa.Table:
        sent = [np.cumsum(unpacked(x), dtype=np.uint64) for x in rows["keys"].to_pylist()]
        counts = np.concatenate([unpacked(x) for x in rows["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(sent), return_inverse=True)
        counts = np.bincount(place, counts, len(distinct)).astype(np.int64)
        even = (distinct & np.uint64(1) == 0) & (counts > 0)
        totals, ends = counts[place], np.cumsum([len(x) for x in sent])
        bucket = rows["bucket"][0].as_py()
        return pa.table({
            "part": pa.array([*rows["part"].to_pylist(), SUMS], pa.int32()), "round": pa.array([turn] * (len(rows) + 1), pa.int32()),
            "bucket": pa.array([bucket] * (len(rows) + 1), pa.int32()),
            "totals": pa.array([*[packed(totals[b - len(x) : b]) for x, b in zip(sent, ends.tolist())], b""], pa.binary()),
            "known": pa.array([*[None] * len(rows), int(even.sum())], pa.int64()), "total": pa.array([*[None] * len(rows), int(counts[even].sum())], pa.int64()),
        })

    if answers is None:
        questions = parts.groupBy("part").applyInArrow(lambda rows: question(rows, []), QUESTION)
    else:
        questions = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda rows, known: question(rows, replies(known)), QUESTION)
    added = questions.groupBy("bucket").applyInArrow(add_up, ANSWER)
    own = added.where(F.col("part") != SUMS)
    if not sums:
        return own
    corpus = added.where(F.col("part") == SUMS).agg(F.sum("known").alias("known"), F.sum("total").alias("total"))
    return own.drop("known", "total").crossJoin(F.broadcast(corpus))


def answer(parts: DataFrame, answers: DataFrame, work: Callable[[pa.Table, list[Reply]], pa.Table], schema) -> DataFrame:
    """Run `work` on each part's rows and the answers to all its rounds of questions."""
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda rows, known: work(rows, replies(known)), schema)
