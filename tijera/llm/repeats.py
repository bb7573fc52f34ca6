"""Remove long passages that occur more than once in a corpus, by level-wise doubling.

A passage can only repeat if the shorter windows in it repeat. The job starts with short windows and asks which
repeat anywhere in the corpus; only where they do, windows of twice the length are looked at, up to the length
that counts. For the first, shortest windows it is enough to ask for the one with the least hash in each window
of full length: equal full windows choose equal short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijera.llm import corpus_counts as cc
from tijera.llm import text as tx

# Words in a passage that may occur only once.
PASSAGE = 35
# Times that the length doubles before it reaches a passage.
DOUBLINGS = 2


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """For each position, where the least of the next `size` values stands; the first of equals."""
    at, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        other = at[step:]
        lower = values[other] < values[at[:-step]]
        at = np.where(lower, other, at[:-step])
        reach += step
    return at


class Levels:
    """Windows of full length that may still repeat, narrowed down level by level."""

    def __init__(self, texts: pa.Array, passage: int, doublings: int):
        self.words = tx.split_words(texts)
        self.passage = passage
        self.hashes = self.words.hashes()
        self.alive = tx.window_starts(self.words.first, passage)
        self.sizes = [-(-passage // 2**k) for k in range(doublings, -1, -1)]

    def places(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes at a level, and for each live window the positions that must all repeat, one per column."""
        size = self.sizes[level]
        hashes = tx.mix(tx.rolling(self.hashes, size))
        if not len(self.alive):
            return hashes, np.zeros((0, 1), np.int64)
        if level == 0 and size < self.passage:
            return hashes, sliding_least(hashes, self.passage - size + 1)[self.alive][:, None]
        return hashes, np.stack([self.alive, self.alive + self.passage - size], axis=1)

    def keys(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, places = self.places(level)
        return cc.distinct_counts(hashes[np.unique(places)])

    def narrow(self, level: int, reply: cc.Reply) -> None:
        hashes, places = self.places(level)
        keys, _ = cc.distinct_counts(hashes[np.unique(places)])
        if len(keys):
            repeated = reply.totals[np.searchsorted(keys, hashes[places])] > 1
            self.alive = self.alive[repeated.all(1)]


def find_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, passage: int = PASSAGE, doublings: int = DOUBLINGS) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text` to every document.

    A word is removed if it lies in a window of `passage` words that also starts elsewhere, in this or another
    document; all copies go. The words that stay are joined by single spaces. Null and empty texts have no words;
    a repeated row counts as another document.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_removed", "kept_text")]
    rows = docs.select(F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep)], F.lit(0).alias("_")).alias("row"), docs[text].cast("string").alias("text"))
    parts = cc.in_parts(rows)

    def live(table: pa.Table, earlier: list) -> Levels:
        levels = Levels(table["text"].combine_chunks(), passage, doublings)
        for level, reply in enumerate(earlier):
            levels.narrow(level, reply)
        return levels

    answers = None
    for level in range(doublings + 1):
        new = cc.ask(parts, lambda table, earlier, level=level: live(table, earlier).keys(level), answers, level)
        answers = new if answers is None else answers.unionAll(new)

    def remove(table: pa.Table, earlier: list) -> pa.Table:
        levels = live(table, earlier)
        words = levels.words
        gone = tx.covered(len(words), levels.alive, passage) if len(words) else np.zeros(0, bool)
        removed = tx.per_text(gone, words.first)
        return pa.table({"row": table["row"], "n_words": pa.array(words.counts), "n_removed": pa.array(removed), "kept_text": tx.join_words(words, ~gone)})

    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept_text string")])
    found = cc.answer(parts, answers, remove, schema)
    return found.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], "n_words", "n_removed", "kept_text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many words lie in repeated passages of 35 words, and a digest of the others."""
    found = find_repeats(tx.read_documents(spark, root), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
