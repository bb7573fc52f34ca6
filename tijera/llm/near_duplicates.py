"""Join texts whose sets of five-word shingles are similar, by MinHash signatures and exact comparison.

Texts that share a run of MinHash values are candidates, and so is everything that such runs connect. Within each
connected group all texts of comparable size are compared on their whole sets of shingles, so that no link between
two of its texts is lost. Large groups are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.operators.components import connected_components
from tijera.sources.tables import scratch_root

SIMILARITY = 0.8
SHINGLE = 5
# Runs of MinHash values for each text, their greatest length, and the share of similar pairs that must share one.
TREES = 24
LONGEST_PREFIX = 8
RECALL = 0.995
# Texts, and shingles of all texts, in a block of a large group.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000
# Shingles that are compared at once.
COLUMNS = 2048

SIGNATURE = "copy binary, size long, prefixes array<long>"


def prefix_length(similarity: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which some tree joins two texts of this similarity with the wanted probability."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees cannot reach a recall of {recall}")


def shingle_sets(texts: pa.Array) -> tuple[list[bytes | None], np.ndarray, np.ndarray]:
    """A digest of each text's words, and the distinct shingles of each text as hashes with the text they are from."""
    words = tx.split_words(texts)
    hashes, counts = words.hashes(), words.counts
    digests = [hashlib.md5(hashes[a:b]).digest() if a < b else None for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
    # A text shorter than a shingle has one, of all its words.
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    windows, at = tx.window_hashes(hashes, words.first, SHINGLE)
    alone = np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64)
    shingles, owner = np.concatenate([windows, alone]), np.concatenate([words.text_of[at], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(order)]
    return digests, shingles[fresh], owner[fresh]


def signer(trees: int, length: int):
    """Gives each text a digest of its words, and for each tree a hash of a run of MinHash values."""
    draw = np.random.default_rng(11)
    factor, offset = (draw.integers(0, 1 << 63, (trees, length), np.uint64) for _ in range(2))

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        digests, shingles, owner = shingle_sets(texts)
        size = np.bincount(owner, minlength=len(texts))
        full = np.flatnonzero(size)
        shingles, first = tx.mix(shingles), np.searchsorted(owner, full)
        out = np.zeros((len(texts), trees), np.int64)
        if len(full):
            with np.errstate(over="ignore"):
                for tree in range(trees):
                    prefix = np.full(len(full), tree + 1, np.uint64)
                    for k in range(length):
                        least = np.minimum.reduceat((shingles * (factor[tree, k] | np.uint64(1)) + offset[tree, k]) >> np.uint64(24), first)
                        prefix = tx.mix(prefix * np.uint64(3) + least)
                    out[full, tree] = prefix.view(np.int64)
        return {"copy": pa.array(digests, pa.binary()), "size": pa.array(size), "prefixes": tx.list_of(pa.array(out.ravel()), np.full(len(texts), trees))}

    return work


def similar_pairs(texts: pa.Array, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a text in `left` and one in `right` whose sets of shingles are at least that similar."""
    _, shingles, owner = shingle_sets(texts)
    size = np.bincount(owner, minlength=len(texts))
    _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    several = held > 1  # a shingle of one text alone is in no intersection
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        holds = np.zeros((len(texts), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - begin] = 1
        shared += holds[left] @ holds[right].T
    shared = shared.astype(np.float64)
    i, j = np.nonzero(shared / (size[left][:, None] + size[right] - shared) >= least)
    return left[i], right[j]


def linker(least: float):
    """Compares the texts of one block with each other, or with those of a second block.

    Returns for each linked text the number of its links, and the first text that these links connect it to.
    """

    def work(rows: pa.Table) -> pa.Table:
        ids, second = rows["id"].to_numpy(), rows["second"].to_numpy()
        if rows["within"][0].as_py():
            i, j = similar_pairs(rows["text"].combine_chunks(), np.arange(len(ids)), np.arange(len(ids)), least)
            i, j = i[i < j], j[i < j]
        else:
            i, j = similar_pairs(rows["text"].combine_chunks(), np.flatnonzero(~second), np.flatnonzero(second), least)
        links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, low = label.copy(), np.minimum(label[i], label[j])
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            label = label[label]
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "other": ids[label[at]], "links": links[at]})

    return work


def _links(groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links between the texts of each group (columns id, size, label), as `linker` returns them."""
    parts = lambda: F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    whole = groups.groupBy("label").agg(F.count("*").alias("n"), parts().alias("parts")).where("n > 1")
    # Similar sets differ in size by a factor of at most 1 / least, so they are on the same level or on adjoining ones.
    level = F.when(F.col("parts") == 1, 0).otherwise(F.floor(F.log("size") / (1e-6 - math.log(least)))).cast("int")
    groups = groups.join(whole, "label").select("id", "size", "label", level.alias("level")).checkpoint()
    levels = groups.groupBy("label", "level").agg(parts().alias("parts"))
    above = levels.select("label", (F.col("level") - 1).alias("level"), F.col("parts").alias("above"))
    below = levels.select("label", (F.col("level") + 1).alias("level"), F.col("parts").alias("below"))
    levels = levels.join(above, ["label", "level"], "left").join(below, ["label", "level"], "left").fillna(0)
    placed = groups.join(levels, ["label", "level"]).withColumn("block", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("size").checkpoint()

    one, none = F.lit(1), F.expr("cast(array() as array<int>)")
    others = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - one)).otherwise(none)
    pair = lambda low, a, high, b, second: F.struct(low.alias("low"), a.alias("a"), high.alias("high"), b.alias("b"), second.alias("second"))
    own, up, down, block = F.col("level"), F.col("level") + one, F.col("level") - one, F.col("block")
    pairs = F.concat(
        F.transform(others("parts"), lambda o: pair(own, F.least(o, block), own, F.greatest(o, block), block > o)),
        F.transform(others("above"), lambda o: pair(own, block, up, o, F.lit(False))),
        F.transform(others("below"), lambda o: pair(down, o, own, block, F.lit(True))),
    )
    faced = tx.pick(texts, placed).select("id", "text", "label", F.explode(pairs).alias("pair")).select("id", "text", "label", "pair.*")
    faced = faced.withColumn("within", (F.col("low") == F.col("high")) & (F.col("a") == F.col("b")))
    return faced.groupBy("label", "low", "a", "high", "b").applyInArrow(linker(least), "id long, other long, links long").checkpoint()


def find_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None, least: float = SIMILARITY,
    trees: int = TREES, longest: int = LONGEST_PREFIX, recall: float = RECALL,
) -> DataFrame:
    """Add `class_id`, `n_links` and `first_of_class` to every document.

    Texts with at least `least` Jaccard similarity are linked; a class is all texts joined by links, directly or
    through others, and `class_id` is the key of its first document. `n_links` counts a document's copies and all
    different texts that are similar to its own. Texts without words, null ones included, stay alone. Repeated rows
    are copies, and null keys are allowed.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("class_id", "n_links", "first_of_class")]
    row, back, beside = tx.bundle(docs, keep, text, "text")
    rows = docs.select(
        row.alias("row"), docs[key].alias("key"), F.monotonically_increasing_id().alias("id"), docs[text].cast("string").alias("text"),
    )
    signed = tx.annotate(rows, signer(trees, prefix_length(least, trees, longest, recall)), SIGNATURE)
    folder = scratch_root(spark, "near-duplicates")
    signed.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.schema(signed.schema).parquet(folder)
    texts = rows.select("id", "text")

    copies = rows.where("copy is not null").groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by("key", "id").alias("key")).checkpoint()
    distinct = rows.select("id", "size", "prefixes").join(copies.select("id"), "id", "left_semi")
    leaves = distinct.select("id", F.explode("prefixes").alias("prefix"))
    first = leaves.groupBy("prefix").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(leaves.join(first, "prefix"), "id", "first").withColumnRenamed("node", "id")
    links = _links(distinct.select("id", "size").join(groups, "id"), texts, least)
    classes = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    ends = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = copies.join(classes, "id", "left").join(ends, "id", "left").withColumn("label", F.coalesce("label", "id"))
    first = copies.select(F.col("id").alias("label"), F.col("key").alias("class_id"))
    known = known.where("id <> label or links is not null or copies > 1").join(first, "label")
    known = known.select("copy", "label", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("row", "key", "id", "copy", *["text"] * beside).join(known, "copy", "left")
    lone = F.col("label").isNull()
    return found.select(
        *back, F.when(lone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), (lone | (F.col("id") == F.col("label"))).alias("first_of_class"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document the class of near-duplicates that it belongs to, and its number of links."""
    return find_near_duplicates(tx.read_documents(spark, root), keep=["doc_id"]).select("doc_id", "class_id", "n_links")
