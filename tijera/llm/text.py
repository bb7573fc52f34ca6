"""Bulk word handling on Arrow text columns, and helpers that run it over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes worked on at once inside a task; longer texts are taken one by one.
BLOCK_BYTES = 4 << 20
# Rows that may be broadcast to pick texts, at some 60 bytes each.
MOST_BROADCAST_ROWS = 500_000

_BYTES = np.arange(256)
# Words as runs of anything but ASCII white space.
SPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# Words as runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """The words of a block of texts, in order.

    `start` and `end` are byte offsets into `data`; `first[i]:first[i + 1]` are the words of text i.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    array: pa.Array

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word; equal words have equal hashes in every process."""
        if not len(self):
            return np.zeros(0, np.uint64)
        coded = self.array.dictionary_encode()
        values = coded.dictionary.to_pylist()
        distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
        return distinct[coded.indices.to_numpy()]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null as empty) and where each text begins in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split texts into runs of `word_bytes`, optionally with A-Z in lower case."""
    data, offsets = text_buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a text's first byte follows no word
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    at = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=at[1:])
    array = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(at), pa.py_buffer(data[inside])])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), array)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[:1] = down[:1] = 1
        return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The words to keep of each text, joined by single spaces."""
    at = np.flatnonzero(keep)
    size = words.end[at] - words.start[at]
    text = words.text_of[at]
    spaced = size + 1
    if len(at):
        spaced[np.append(text[1:] != text[:-1], True)] -= 1  # no space after a text's last word
    ends, total = np.cumsum(spaced), np.cumsum(size)
    joined = np.full(ends[-1] if len(at) else 0, 0x20, np.uint8)
    byte = np.arange(total[-1] if len(at) else 0)
    joined[byte + np.repeat(ends - spaced - total + size, size)] = words.data[byte + np.repeat(words.start[at] - total + size, size)]
    bounds = np.append(0, ends)[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.Array.from_buffers(pa.large_string(), len(words.first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(joined)]).cast(pa.string())


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each position on, also across the ends of texts."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        up, down = powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * up, out=total[1:])
        return (total[size:] - total[:-size]) * down[: n - size + 1]


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which `size` consecutive words of one text begin."""
    n = int(first[-1])
    if n < size:
        return np.zeros(0, np.int64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(left >= size)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` consecutive words within one text, and the position each begins at."""
    at = window_starts(first, size)
    return rolling(hashes, size)[at], at


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    with np.errstate(over="ignore"):
        values = values.astype(np.uint64)
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def covered(n: int, begin: np.ndarray, size) -> np.ndarray:
    """Which of n positions lie in any of the stretches that start at `begin` and are `size` long."""
    change = np.bincount(begin, minlength=n + 1) - np.bincount(np.minimum(begin + size, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of each text's words are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into row ranges of at most `limit` bytes, or of one longer text."""
    _, offsets = text_buffers(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, end
        begin = end


def annotate(
    docs: DataFrame,
    work: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that `work` derives from blocks of texts.

    `keep` names the columns to return beside the new ones (default: all). A new column replaces one of the
    same name. Nothing is shuffled, and each block is worked on by itself.
    """
    keep = docs.columns if keep is None else keep
    added = T.StructType.fromDDL(schema)
    row, back, beside = bundle(docs, [c for c in keep if c not in added.names], text, "_text")
    source = docs.select(row.alias("row"), docs[text].cast("string").alias("_text"))
    passed = ["row", "_text"] if beside else ["row"]
    out = T.StructType([*[source.schema[name] for name in passed], *added])

    def run(batches):
        for batch in batches:
            for begin, end in blocks(batch.column(1)):
                held = batch.slice(begin, end - begin)
                new = work(held.column(1))
                yield pa.RecordBatch.from_arrays([*held.columns[: len(passed)], *[new[name] for name in added.names]], [*passed, *added.names])

    return source.mapInArrow(run, out).select(*back, *added.names)


def bundle(docs: DataFrame, keep: list[str], text: str, name: str) -> tuple[Column, list[Column], bool]:
    """One column `row` that holds the `keep` columns of `docs`, and the columns that bring them back.

    A string column `text` is left out, as jobs on texts have it beside the others under the `name` given: it would
    be moved and stored twice. The last value says whether it is wanted from there.
    """
    beside = text in keep and docs.schema[text].dataType == T.StringType()
    row = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep) if not (beside and c == text)], F.lit(0).alias("_"))
    back = [F.col(name if beside and c == text else f"row.c{i}").alias(c) for i, c in enumerate(keep)]
    return row, back, beside


def set_aside(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run `work` on the `needed` columns and return its rows with the columns of `docs`.

    All other columns travel in one that `work` does not touch, so a column that it adds never takes the place of a
    caller's column of the same name.
    """
    others = [c for c in docs.columns if c not in needed]
    held = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(others)], F.lit(0).alias("_")).alias("_aside")
    found = work(docs.select(*[docs[c] for c in docs.columns if c in needed], held))
    return found.select(*[F.col(f"_aside.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns])


def pick(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join `texts` by `id` with the stored rows of those `chosen`. While these are few enough to be broadcast, no text is moved."""
    return texts.join(F.broadcast(chosen) if chosen.count() <= MOST_BROADCAST_ROWS else chosen, "id")


def list_of(values, counts: np.ndarray) -> pa.Array:
    """A list column from flat values and the number of them in each row."""
    at = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at), values)


def merged(spans, first: str, last: str):
    """Merge overlapping (first, last) stretches of an array of structs into ordered, disjoint ones."""
    pairs = F.array_sort(F.transform(spans, lambda s: F.struct(s[first].alias("start"), s[last].alias("end"))))
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")

    def add(done, s):
        top = F.element_at(done, -1)
        joined = F.struct(top["start"].alias("start"), F.greatest(top["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (s["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(s)))

    return F.when(F.size(pairs) > 0, F.aggregate(pairs, none, add)).otherwise(none)


def span_list(spans):
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def replace_each(text: Column, spans: Column) -> Column:
    """`text` with each span (start, end, word) replaced by its word. Offsets count code points and spans are in order;
    of two that overlap, the later one counts only from where the earlier one ends."""
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["out"], kept, span["word"]).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)


def replace_spans(text: Column, spans: Column, filler: str) -> Column:
    """`text` with each of its ordered, disjoint (start, end) spans replaced by `filler`."""
    return replace_each(text, F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(filler).alias("word"))))


def read_documents(spark, root: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
