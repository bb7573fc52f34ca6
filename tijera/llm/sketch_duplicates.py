"""Near-duplicate documents by bottom-k sketches, and one document to keep of each group.

One hash function orders all shingles, and a document's sketch is its k smallest ones. Documents that are similar
enough share a minimum of these values, so a document in which fewer values are shared with anybody has no partner.
Of the others, only the rarest shared values need an inverted list: enough of them that two partners must meet in
one. The lists connect candidates to groups. Within a group the overlap of sketches, then their estimate of the
similarity, and at last the whole sets decide. The search floods out from one document at a time and looks only at
documents that it has not reached, so a large group of near copies costs little more than one look at each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.operators.components import connected_components
from tijera.operators.joins import attach_facts
from tijera.sources.tables import scratch_root

SHINGLE = 4
PERCENT = 80
# Hashes in a sketch, and the chance that two documents of just that similarity share too few of them.
SKETCH = 48
MISSED = 1e-6
# Documents, and bytes of text, that one task compares.
BLOCK_TEXTS = 20_000
BLOCK_TEXT_BYTES = 16_000_000
# Documents of a large group that every block of it is compared with first.
SEEDS = 16


def least_overlap(size: int, percent: int = PERCENT, sketch: int = SKETCH, missed: float = MISSED) -> int:
    """How many sketch values a document shares at least with a similar one, given the size of its own sketch."""
    if size * 100 <= percent * sketch:  # both sets together fit into a sketch, so nothing is left to chance
        return -(-size * percent // 100)
    p, total = percent / 100, 0.0
    for common in range(sketch + 1):
        total += math.comb(sketch, common) * p**common * (1 - p) ** (sketch - common)
        if total > missed:
            return max(common, 1)
    return sketch


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ordered hashes, and where each text's begin; also its number of words."""
    words = tx.split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    windows, at = tx.window_hashes(hashes, words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    # A text with fewer words has one shingle of all its words, which no longer text can have.
    alone = [tx.rolling(hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
    shingles = tx.mix(np.concatenate([windows, np.array(alone, np.uint64)]))
    owner = np.concatenate([words.text_of[at], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[fresh], owner[fresh]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1)), counts


def sketcher(shingle: int, sketch: int):
    """Gives each text the size of its shingle set, a digest of the set, and its sketch."""

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        shingles, first, _ = shingle_sets(texts, shingle)
        sizes = np.diff(first)
        with np.errstate(over="ignore"):
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(shingles + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            low, high = (s[first[1:]] - s[first[:-1]] for s in sums)
        digests = np.column_stack([low, high, sizes.astype(np.uint64)]).astype("<u8").tobytes()
        kept = np.minimum(sizes, sketch)
        at = np.arange(kept.sum()) + np.repeat(first[:-1] - np.cumsum(kept) + kept, kept)
        return {
            "copy": pa.array([digests[24 * i : 24 * i + 24] if n else None for i, n in enumerate(sizes.tolist())], pa.binary()),
            "size": pa.array(sizes, pa.int64()),
            "sketch": tx.list_of(pa.array(shingles[at].view(np.int64)), kept),
        }

    return work


def flood(texts: pa.Array, shingle: int, sketch: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts that similar ones connect to an earlier text, and for each the first text of its component."""
    shingles, first, _ = shingle_sets(texts, shingle)
    distinct, codes = np.unique(shingles, return_inverse=True)
    codes = codes.astype(np.int32)  # in the order of the hashes
    sizes = np.diff(first)
    kept = np.minimum(sizes, sketch)
    begin = np.cumsum(kept) - kept
    owner = np.repeat(np.arange(len(texts)), kept)
    nth = np.arange(kept.sum()) - np.repeat(begin, kept)
    values = codes[np.repeat(first[:-1], kept) + nth]
    sketches = np.full((len(texts), sketch), len(distinct), np.int32)
    sketches[owner, nth] = values
    order = np.argsort(values, kind="stable")
    listed, holders = values[order], owner[order]  # the inverted lists, one after another
    left, right = np.searchsorted(listed, values), np.searchsorted(listed, values, "right")
    need = np.array([least_overlap(s, percent, sketch) for s in range(sketch + 1)])[kept]
    unseen = sizes > 0
    open_texts = int(unseen.sum())
    reached, source = [], []
    place = np.zeros(len(distinct) + 1, np.int16)  # where the hashes of one text stand in its sketch, from 1
    held = np.zeros(len(distinct), bool)  # the hashes of one text

    def similar(a: int, others: np.ndarray) -> np.ndarray:
        """Those of the `others` that are similar to text `a`, all of them compared at once."""
        others = others[100 * np.minimum(sizes[others], sizes[a]) >= percent * np.maximum(sizes[others], sizes[a])]
        own = sketches[a, : kept[a]]
        place[own] = np.arange(1, kept[a] + 1)
        at = place[sketches[others]]
        place[own] = 0
        # A common hash counts if it is among the first of both sketches together.
        common = at > 0
        rank = at + np.arange(1, sketch + 1, dtype=np.int16) - np.cumsum(common, axis=1, dtype=np.int16)
        others = others[np.count_nonzero(common & (rank <= sketch), axis=1) >= np.minimum(need[others], need[a])]
        if not len(others):
            return others
        ends = np.cumsum(sizes[others])
        own = codes[first[a] : first[a + 1]]
        held[own] = True
        theirs = codes[np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes[others], sizes[others])]
        shared = np.add.reduceat(held[theirs], ends - sizes[others], dtype=np.int64)
        held[own] = False
        return others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]

    for start in range(len(texts)):
        if not unseen[start]:
            continue
        unseen[start] = False
        queue = [start]
        while queue:
            a = queue.pop()
            if not unseen.any():
                return np.array(reached, np.int64), np.array(source, np.int64)
            if 2 * unseen.sum() < open_texts:  # texts that are reached need no place in the lists any more
                open_texts = int(unseen.sum())
                listed, holders = listed[unseen[holders]], holders[unseen[holders]]
                left, right = np.searchsorted(listed, values), np.searchsorted(listed, values, "right")
            own = range(begin[a], begin[a] + kept[a])
            met = np.concatenate([holders[left[i] : right[i]] for i in own])
            overlap = np.bincount(met, minlength=len(texts))
            near = similar(a, np.flatnonzero(unseen & (overlap >= np.minimum(need, need[a])))).tolist()
            unseen[near] = False
            queue += near
            reached += near
            source += [start] * len(near)
    return np.array(reached, np.int64), np.array(source, np.int64)


def _dealt(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """(id, text, label, block): each of the `chosen` texts once for every block it is compared in."""
    return tx.pick(texts, chosen).select("id", "text", "label", F.explode("blocks").alias("block"))


def _compare(faced: DataFrame, shingle: int, sketch: int, percent: int) -> DataFrame:
    """(id, label) for the texts of each block that similar ones connect to another text, `label`."""

    def work(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        a, b = flood(rows["text"].combine_chunks(), shingle, sketch, percent)
        return pa.table({"id": ids[a], "label": ids[b]})

    return faced.groupBy("label", "block").applyInArrow(work, "id long, label long").checkpoint()


def _components(texts: DataFrame, groups: DataFrame, shingle: int, sketch: int, percent: int) -> DataFrame:
    """(id, label) for texts that links connect, found within groups of candidates (id, label, bytes).

    `label` is one text of the component, which may be missing itself.
    """
    blocks = lambda: F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_TEXT_BYTES)).cast("int")
    draw = F.pmod(F.xxhash64("id", F.lit("seed")), F.lit(SEEDS))
    seeds = F.array_compact(F.array(*[F.min(F.when(draw == i, F.col("id"))) for i in range(SEEDS)]))
    sizes = groups.groupBy("label").agg(F.count("*").alias("n"), blocks().alias("parts"), seeds.alias("seeds")).where("n > 1").checkpoint()
    placed = attach_facts(groups, sizes, "label").checkpoint()
    block = F.pmod(F.xxhash64("id"), "parts").cast("int")
    # Every block of a large group meets the same seeds, which connect the near copies of all blocks.
    everywhere = F.array_contains("seeds", F.col("id")) & (F.col("parts") > 1)
    own = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(block))
    links = _compare(_dealt(texts, placed.select("id", "label", own.alias("blocks")).checkpoint()), shingle, sketch, percent)
    large = placed.where("parts > 1").select("id", "label", "bytes")
    if large.isEmpty():
        return links
    # What the seeds left apart from the largest component of its group still has to meet every text of the group.
    joined = connected_components(links, "id", "label").withColumnRenamed("label", "part").withColumnRenamed("node", "id")
    large = large.join(joined, "id", "left").withColumn("part", F.coalesce("part", "id")).checkpoint()
    parts = large.groupBy("label", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("label").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"))
    large = attach_facts(large, main, "label").withColumn("apart", F.col("part") != F.col("main"))
    count = large.groupBy("label").agg(
        F.count("*").alias("n"), blocks().alias("columns"),
        F.ceil(F.greatest(F.sum(F.col("apart").cast("int")) / BLOCK_TEXTS, F.sum(F.when(F.col("apart"), F.col("bytes"))) / BLOCK_TEXT_BYTES)).cast("int").alias("lines"))
    large = attach_facts(large.drop("n"), count.where("lines > 0"), "label")
    line, column = F.pmod(F.xxhash64("id"), "lines").cast("int"), F.pmod(F.xxhash64("id"), "columns").cast("int")
    cell = lambda i, j: i * F.col("columns") + j
    cells = F.transform(F.sequence(F.lit(0), F.col("lines") - 1), lambda i: cell(i, column))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: cell(line, j))
    cells = F.when(F.col("apart"), F.array_distinct(F.concat(cells, across))).otherwise(cells)
    faced = _dealt(texts, large.select("id", "label", cells.alias("blocks")).checkpoint())
    links = links.unionByName(_compare(faced, shingle, sketch, percent))
    return connected_components(links, "id", "label").withColumnRenamed("node", "id")


def _candidates(distinct: DataFrame, sketch: int, percent: int) -> DataFrame:
    """(id, label): documents that shared sketch values connect, named by the smallest of each group."""
    values = distinct.select("id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    shared = attach_facts(values, counts, "value")
    need = F.element_at(F.array(*[F.lit(least_overlap(s, percent, sketch)) for s in range(1, sketch + 1)]), F.col("kept"))
    # The order by frequency is the same for all documents, so partners meet in the first of the values they share.
    ranked = shared.groupBy("id", "kept").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
    spare = F.size("shared") - need + 1
    lists = ranked.where(spare > 0).select("id", F.explode(F.slice("shared", 1, spare)).alias("entry")).select("id", "entry.value").checkpoint()
    first = lists.groupBy("value").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    links = attach_facts(lists, first, "value").where("id <> first").select("id", "first").distinct()
    return connected_components(links, "id", "first").withColumnRenamed("node", "id")


def deduplicate(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
    shingle: int = SHINGLE, percent: int = PERCENT, sketch: int = SKETCH,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every document.

    Two documents are linked if their sets of `shingle` consecutive words (A-Z in lower case) have a Jaccard
    similarity of at least `percent` / 100. `component_id` is the smallest key that links reach, and `kept` tells
    whether it is the document's own. A text with fewer words is one shingle. A text without words, or a null one,
    has none and stays alone. Repeated rows are copies of each other and agree in all three values. A null key
    never names a component that has another one. The new columns replace columns of the same names.
    """
    spark = docs.sparkSession
    added = ("n_shingles", "component_id", "kept")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    row, back, beside = tx.bundle(docs, keep, text, "text")
    rows = docs.select(
        row.alias("row"), docs[key].alias("key"), F.monotonically_increasing_id().alias("id"), docs[text].cast("string").alias("text"),
    )
    signed = tx.annotate(rows, sketcher(shingle, sketch), "copy binary, size long, sketch array<long>")
    folder = scratch_root(spark, "sketches")
    signed.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.schema(signed.schema).parquet(folder)

    copies = rows.where("copy is not null").groupBy("copy").agg(F.min("id").alias("id"), F.min("key").alias("key"), F.count("*").alias("n")).checkpoint()
    distinct = rows.join(copies.select("id"), "id", "left_semi")
    groups = _candidates(distinct.select("id", "sketch"), sketch, percent)
    groups = distinct.select("id", F.octet_length("text").alias("bytes")).join(groups, "id")
    labels = _components(rows.select("id", "text"), groups, shingle, sketch, percent)
    classed = copies.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    classed = classed.checkpoint()
    least = classed.groupBy("label").agg(F.min("key").alias("component_id"), F.count("*").alias("n")).where("n > 1").checkpoint()
    # Only texts with copies or near copies have to be looked up; all others are components of their own.
    known = attach_facts(classed.select("copy", "key", "label", F.col("n").alias("copies")), least, "label", how="left").where("n > 1 or copies > 1")
    component = F.when(F.col("n") > 1, F.col("component_id")).otherwise(F.col("key"))
    known = known.select("copy", component.alias("component_id"), F.col("copies").alias("n"), F.lit(True).alias("grouped")).checkpoint()
    found = attach_facts(rows.select("row", "key", "copy", "size", *["text"] * beside), known, "copy", how="left")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("key"))
    return found.select(
        *back, F.col("size").alias("n_shingles"),
        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"),
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document its component of near copies, and whether it is the one to keep."""
    return deduplicate(tx.read_documents(spark, root), keep=["doc_id"])
