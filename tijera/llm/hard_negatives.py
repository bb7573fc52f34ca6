"""Hard negatives for contrastive training: vectors of other labels that score almost as high as a true match.

Scores are exact inner products of whole numbers. Several candidates share one wide integer: their components, made
positive by a bias, lie in separate fields of it, so one multiplication by an anchor's component serves them all, and
the sums are unpacked at the end. The wide integers are doubles, which hold whole numbers of 53 bits exactly and which
matrix products are fastest with. Where a field needs more bits than that, Python's own integers take over.

Anchors and candidates are cut into blocks, and every pair of blocks is a task. Each anchor first collects its best
matches from all blocks, and then, for the scores of those, its best negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijera.sources.tables import checkpoint_base

POSITIVES = 5
NEGATIVES = 3
# Negatives score between these percentages of the positive's score.
LOW, HIGH = 50, 95
# Components are multiplied by this and rounded down.
SCALE = 256
# Vectors in a block, and anchors scored at once.
BLOCK = 8192
STEP = 256
EXACT_BITS = 53
LARGEST = 2**63 - 1


def packed_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of whole numbers, exact."""
    if not anchors.size or not vectors.size:
        return np.zeros((len(anchors), len(vectors)), np.int64)
    low, high = int(vectors.min()), int(vectors.max())
    least, most = int(anchors.min()), int(anchors.max())
    width = int((high - low) * (most - least) * vectors.shape[1]).bit_length()
    width = max(width, 1)
    largest = max(abs(low), abs(high)) * max(abs(least), abs(most)) * vectors.shape[1]
    fields = EXACT_BITS // width if largest < 2**62 else 0
    kind = np.float64 if fields else object
    fields = max(fields, 1)
    shifted = (vectors.astype(object) - low if kind is object else vectors - low).astype(kind)
    factors = (anchors.astype(object) - least if kind is object else anchors - least).astype(kind)
    rows = -(-len(vectors) // fields)
    wide = np.zeros((rows, vectors.shape[1]), kind)
    for k in range(fields):
        part = shifted[k * rows : (k + 1) * rows]
        wide[: len(part)] += part * (1 << k * width)
    sums = factors @ wide.T
    if kind is not object:
        sums = sums.astype(np.int64)
    out = np.concatenate([sums >> k * width & (1 << width) - 1 for k in range(fields)], axis=1)[:, : len(vectors)]
    # Take back what the biases added: (a - least) * (b - low) sums to a*b - low*a - least*b + least*low.
    whole = (lambda x: x.astype(object).sum(axis=1)) if kind is object else (lambda x: x.sum(axis=1))
    out = out + low * whole(anchors)[:, None] + least * whole(vectors)[None, :] - least * low * vectors.shape[1]
    return out if kind is not object else np.clip(out, -LARGEST, LARGEST).astype(np.int64)


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest allowed scores of each row, ties to the smaller column."""
    rows, columns = np.nonzero(allowed)
    found = scores[rows, columns]
    if len(found) > 4 * count * len(scores):  # most are far from the top: drop what cannot be in it
        floor = np.where(allowed, scores, -LARGEST - 1)
        floor = np.partition(floor, max(scores.shape[1] - count, 0), axis=1)[:, max(scores.shape[1] - count, 0)]
        high = found >= floor[rows]
        rows, columns, found = rows[high], columns[high], found[high]
    order = np.lexsort((columns, -found, rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < count], columns[place < count]


def _sides(rows: pa.Table) -> tuple[pa.Table, pa.Table, int]:
    """The anchors and the candidates of a task, both ordered by id, and the length of the longest vector."""
    rows = rows.sort_by("id")
    anchor = rows["anchor"].to_numpy()
    width = int(rows["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0))
    return rows.filter(pa.array(anchor)), rows.filter(pa.array(~anchor)), width


def _positives(count: int):
    def work(rows: pa.Table) -> pa.Table:
        anchors, others, width = _sides(rows)
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        vectors, out = matrix(others["vector"], width), []
        for begin in range(0, len(anchors), STEP):
            part = anchors.slice(begin, STEP)
            own, label = part["id"].to_numpy(), part["label"].to_numpy()
            scores = packed_scores(matrix(part["vector"], width), vectors)
            a, b = best(scores, (label[:, None] == labels) & (own[:, None] != ids), count)
            out.append((own[a], ids[b], scores[a, b]))
        found = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(found, ["anchor_id", "positive_id", "positive_score"])

    return work


def _negatives(count: int, low: int, high: int):
    def work(rows: pa.Table) -> pa.Table:
        anchors, others, width = _sides(rows)
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        vectors, out = matrix(others["vector"], width), []
        for begin in range(0, len(anchors), STEP):
            part = anchors.slice(begin, STEP)
            own, label = part["id"].to_numpy(), part["label"].to_numpy()
            scores = packed_scores(matrix(part["vector"], width), vectors)
            differ = label[:, None] != labels
            limits = matrix(part["positive_scores"], int(part["positive_scores"].combine_chunks().value_lengths().to_numpy().max()))
            held = part["positive_scores"].combine_chunks().value_lengths().to_numpy()
            for k in range(limits.shape[1]):
                least = np.array([-(-low * int(s) // 100) for s in limits[:, k]], np.int64)[:, None]
                most = np.array([high * int(s) // 100 for s in limits[:, k]], np.int64)[:, None]
                a, b = best(scores, differ & (scores >= least) & (scores <= most) & (held > k)[:, None], count)
                out.append((own[a], np.full(len(a), k, np.int32), ids[b], scores[a, b]))
        found = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(found, ["anchor_id", "place", "negative_id", "negative_score"])

    return work


def _top(found: DataFrame, group: list[str], score: str, key: str, count: int) -> DataFrame:
    """Add `rank` and keep the `count` highest scores of each group; most rows are dropped before they are sent."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that `anchors` picks.

    Scores are inner products of the components times `scale`, rounded down. An anchor's positives are the
    `positives` other rows of its label with the highest scores; for each, its negatives are the `negatives` highest
    rows of other labels that score from `low` to `high` percent of it. Ties go to the smaller key, and an anchor
    with fewer such rows gets fewer. Rows without a key, label or vector, or with a component that is null, not a
    number or infinite, take no part. Of rows with the same key one counts, that with the smallest label. A shorter
    vector ends in zeros. Numbers beyond 64 bits are cut to that. Other columns play no part.
    """
    checkpoint_base(vectors.sparkSession)
    component = lambda x: F.floor(x.cast("double") * scale).cast("long")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, component).alias("vector"), anchors.alias("chosen"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row")).select("id", "row.*").checkpoint()
    count, chosen = rows.agg(F.count("*"), F.count(F.when(F.col("chosen"), 1))).first()
    across, down = max(1, -(-count // BLOCK)), max(1, -(-chosen // BLOCK))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    others = rows.select("id", "label", "vector", F.lit(False).alias("anchor"), deal(across).alias("x"), every(down).alias("y"))
    asking = rows.where("chosen").select("id", "label", "vector", F.lit(True).alias("anchor"), every(across).alias("x"), deal(down).alias("y"))

    matches = asking.unionByName(others).groupBy("x", "y").applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    matches = _top(matches, ["anchor_id"], "positive_score", "positive_id", positives).withColumn("place", F.col("rank") - 1).drop("rank").checkpoint()
    limits = matches.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    limits = limits.select("id", F.col("scores.positive_score").alias("positive_scores"))
    none = F.lit(None).cast("array<long>").alias("positive_scores")
    faced = asking.join(limits, "id").unionByName(others.select("*", none))
    found = faced.groupBy("x", "y").applyInArrow(_negatives(negatives, low, high), "anchor_id long, place int, negative_id long, negative_score long")
    found = _top(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return found.join(matches, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
