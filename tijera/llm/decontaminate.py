"""Find benchmark passages in training documents through an FM-index of each shard, and cut them out.

A shard is a block of texts inside a task. Its words are coded by the benchmark's vocabulary, and stretches of
known words that are shorter than the shortest phrase are left out, since no phrase fits into them. Over the
rest stands a suffix-sorted index: phrases are searched backward through the ranks of a wavelet matrix, their
occurrences are located from sampled suffix positions, and overlapping ones are merged into removal spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.llm.bits import RankedBits

# Words of a phrase that must occur together.
WINDOW = 13
# Every so-manieth suffix position is stored; others are reached by stepping back to one.
SAMPLE_RATE = 16
# Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 16 << 20
# A document counts as contaminated from one hit word in so many.
CONTAMINATED_PART = 20

OVERLAPS = "n_words long, overlaps array<struct<item: string, first: long, last: long, start: long, end: long>>"


class WaveletMatrix:
    """Symbols and their ranks over a sequence, one ranked bit sequence for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, RankedBits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the given position."""
        begin = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            at, begin = (np.where(up, zeros + ones.ones(x), x - ones.ones(x)) for x in (at, begin))
        return at - begin

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ones.get(at)
            found |= up.astype(np.int64) << bit
            at = np.where(up, zeros + ones.ones(at), at - ones.ones(at))
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in ascending order. Zeros are ends: each sorts before all words, and among ends by position."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class FMIndex:
    """Counts and locates phrases in a sequence of word codes, whose stretches each end in a zero."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.bits = max(1, int(symbols.max()).bit_length())
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.bits))])
        self.last = WaveletMatrix(symbols[order - 1], self.bits)
        starts = np.concatenate([[True], symbols[:-1] == 0])  # stepping back never has to cross an end
        sampled = (starts | (np.arange(self.size) % SAMPLE_RATE == 0))[order]
        self.sampled = RankedBits(sampled)
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, filled up at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < sizes) & (low < high))
            symbol = phrases[live, k]
            known = symbol < 1 << self.bits
            high[live[~known]] = low[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.last.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.last.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the sequence of each suffix."""
        found, steps, left = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            here = self.sampled.get(rows[left])
            done = left[here]
            found[done] = self.positions[self.sampled.ones(rows[done])] + steps[done]
            left = left[~here]
            symbol = self.last.symbol(rows[left])
            rows[left] = self.before[symbol] + self.last.rank(symbol, rows[left])
            steps[left] += 1
        return found


@dataclass
class Phrases:
    """Phrases to look for: rows of codes into the vocabulary (from 1), and the items that hold each."""

    vocabulary: list[bytes]
    codes: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray  # (phrase, item), by phrase
    items: list[str | None]


def phrases_of(rows: list, window: int) -> Phrases | None:
    """The distinct windows of benchmark items, given as (item_id, text) rows; a shorter item is one window."""
    words = tx.split_words(pa.array([r[1] for r in rows], pa.string()), tx.ALPHANUMERIC, lower=True)
    if not len(words):
        return None
    coded = words.array.dictionary_encode()
    codes, number, pairs = coded.indices.to_numpy() + 1, {}, set()
    items = sorted({r[0] for r in rows}, key=lambda x: (x is None, x))
    place = {x: i for i, x in enumerate(items)}
    for i, (item, _) in enumerate(rows):
        own = codes[words.first[i] : words.first[i + 1]].tolist()
        for k in range(max(1, len(own) - window + 1) if own else 0):
            pairs.add((number.setdefault(tuple(own[k : k + window]), len(number)), place[item]))
    table = np.zeros((len(number), window), np.int64)
    for phrase, i in number.items():
        table[i, : len(phrase)] = phrase
    return Phrases(coded.dictionary.to_pylist(), table, (table > 0).sum(1), np.array(sorted(pairs)), items)


def search_shard(texts: pa.Array, phrases: Phrases) -> dict[str, pa.Array]:
    """Each text's number of words and, for each item, the merged stretches where its phrases occur."""
    words = tx.split_words(texts, tx.ALPHANUMERIC, lower=True)
    codes = pc.index_in(words.array, pa.array(phrases.vocabulary, pa.large_binary())).fill_null(-1).to_numpy() + 1
    n, text_of = len(codes), words.text_of
    fresh = np.ones(n + 1, bool)  # where a stretch of known, or of unknown, words begins
    if n:
        fresh[1:-1] = ((codes[1:] > 0) != (codes[:-1] > 0)) | (text_of[1:] != text_of[:-1])
    begin = np.flatnonzero(fresh)
    size = np.diff(begin)
    begin = begin[:-1]
    fits = (codes[begin] > 0) & (size >= phrases.sizes.min()) if n else np.zeros(0, bool)
    begin, size = begin[fits], size[fits]
    found = []
    if len(begin):
        ends = np.cumsum(size + 1)
        place = np.arange(ends[-1]) + np.repeat(begin - (ends - size - 1), size + 1)  # word of each symbol
        symbols = codes[np.minimum(place, n - 1)].astype(np.int64)
        symbols[ends - 1] = 0
        index = FMIndex(symbols)
        low, high = index.search(phrases.codes, phrases.sizes)
        hits = high - low
        phrase = np.repeat(np.arange(len(hits)), hits)
        rows = np.arange(hits.sum()) + np.repeat(low - (np.cumsum(hits) - hits), hits)
        at = place[index.locate(rows)]
        owners = np.searchsorted(phrases.pairs[:, 0], np.arange(len(hits) + 1))
        many = np.diff(owners)[phrase]
        item = phrases.pairs[np.arange(many.sum()) + np.repeat(owners[phrase] - (np.cumsum(many) - many), many), 1]
        at, last = np.repeat(at, many), np.repeat(at + phrases.sizes[phrase], many)
        order = np.lexsort((at, item, text_of[at])) if len(at) else at
        for i, t, first, end in zip(item[order].tolist(), text_of[at[order]].tolist(), at[order].tolist(), last[order].tolist()):
            if found and found[-1][:2] == [t, i] and first <= found[-1][3]:
                found[-1][3] = max(found[-1][3], end)
            else:
                found.append([t, i, first, end])
    counts = np.bincount([x[0] for x in found], minlength=len(texts)).astype(np.int64) if found else np.zeros(len(texts), np.int64)
    spans = []
    for t, i, first, end in found:
        base = words.offsets[t]
        character = lambda byte: int(((words.data[base:byte] & 0xC0) != 0x80).sum())
        spans.append({
            "item": phrases.items[i], "first": first - int(words.first[t]), "last": end - int(words.first[t]),
            "start": character(words.start[first]), "end": character(words.end[end - 1]),
        })
    kind = pa.struct([("item", pa.string()), *[(x, pa.int64()) for x in ("first", "last", "start", "end")]])
    return {"n_words": pa.array(words.counts), "overlaps": tx.list_of(pa.array(spans, kind), counts)}


def _passes(benchmark: DataFrame, limit: int):
    """Benchmark rows in lists of at most `limit` bytes of text, drawn partition by partition."""
    rows, held = [], 0
    for row in benchmark.toLocalIterator():
        size = len(row[1].encode())
        if rows and held + size > limit:
            yield rows
            rows, held = [], 0
        rows.append((row[0], row[1]))
        held += size
    if rows:
        yield rows


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
    item: str = "item_id", item_text: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add `n_words`, `overlaps`, `n_hit`, `items`, `spans` and `contaminated` to every document.

    `overlaps` lists, per benchmark item, the stretches in which its phrases occur, by word and by code point;
    `spans` is their union, `n_hit` the words in it, and `items` the items found. Null and empty texts have no
    words and are clean. Repeated items count once; an item without an id is searched for but not listed.
    Benchmarks above `pass_bytes` are looked for in several passes, so that a task never holds more than that.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    new = ["n_words", "overlaps", "n_hit", "items", "spans", "contaminated"]
    held = [c for c in keep if c not in new]
    rows = docs.select(docs[text].alias("text"), F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(held)], F.lit(0).alias("_")).alias("held"))
    rows = rows.withColumn("found", F.expr("cast(array() as array<struct<item: string, first: bigint, last: bigint, start: bigint, end: bigint>>)"))
    items = benchmark.select(benchmark[item].cast("string"), benchmark[item_text].cast("string").alias("words")).where("words is not null").distinct()
    passes = 0
    for part in _passes(items, pass_bytes):
        phrases = phrases_of(part, window)
        if phrases is None:
            continue
        if passes:
            rows = rows.checkpoint()
        passes += 1
        shared = spark.sparkContext.broadcast(phrases)
        rows = tx.annotate(rows, lambda texts, shared=shared: search_shard(texts, shared.value), OVERLAPS)
        rows = rows.withColumn("found", F.concat("found", "overlaps")).drop("overlaps")
    if not passes:
        rows = tx.annotate(rows, lambda texts: {"n_words": pa.array(tx.split_words(texts, tx.ALPHANUMERIC, lower=True).counts)}, "n_words long")
    hits = F.aggregate(tx.merged(F.col("found"), "first", "last"), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    rows = rows.withColumns({
        "n_hit": hits, "spans": tx.merged(F.col("found"), "start", "end"),
        "items": F.array_sort(F.array_distinct(F.filter(F.transform("found", lambda s: s["item"]), lambda x: x.isNotNull()))),
    })
    contaminated = (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words"))
    return rows.select(*[F.col(f"held.c{i}").alias(c) for i, c in enumerate(held)], "n_words", F.col("found").alias("overlaps"), "n_hit", "items", "spans", contaminated.alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Drop contaminated documents, and cut the benchmark's passages out of the others.

    All other columns keep their values, whatever their names. Null and empty texts stay as they are.
    """

    def clean(held: DataFrame) -> DataFrame:
        found = find_overlaps(held, benchmark, text).where(~F.col("contaminated"))
        return found.withColumn(text, tx.replace_spans(F.col(text), F.col("spans"), ""))

    return tx.set_aside(docs, [text], clean)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many of its words repeat 13-word windows of which benchmark items."""
    docs, benchmark = tx.read_documents(spark, root), tx.read_documents(spark, root, "benchmark")
    found = find_overlaps(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
