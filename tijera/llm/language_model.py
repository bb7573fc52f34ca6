"""Score texts with an n-gram language model kept as a weighted backoff automaton.

The states are the contexts seen in training. A state has an arc for each word seen after it, weighted with the
smoothed log-probability, and a failure arc to the state of the shorter context, which is taken, at its own weight,
for any other word. Each part of the corpus gets the automaton of the word sequences that occur in it, with counts
from the whole corpus, and runs it over all its texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijera.llm import corpus_counts as cc
from tijera.llm import text as tx

# Words in the longest sequence that is counted.
ORDER = 3
# The weight of the longer context is SHARE * count / (count + HALF).
SHARE = 0.3
HALF = 10.0
# Added to each word's count; one further, unseen, word is allowed for.
ADDED = 0.5
# Added to a part's count of a sequence, so that totals also tell in how many parts it occurs.
ONE_PART = 1 << 32

# Hashes that stand for the beginning and the end of a text.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814E)

SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Sequences:
    """The words of texts with an end after each, and keys of all sequences that lead up to a word.

    `keys[k]` are the distinct keys of sequences of k + 1 words, in order, and `place[k]` says for each token which of
    them ends there. Keys of single words are even and all others odd, so that corpus totals can be taken over words
    alone. Sequences of more than `longest` words are left out.
    """

    def __init__(self, texts: pa.Array, order: int, longest: int):
        words = tx.split_words(texts, lower=True)
        n = len(texts)
        self.first = words.first + np.arange(n + 1)
        hashes = np.insert(words.hashes(), words.first[1:], END)
        self.text_of = np.repeat(np.arange(n), np.diff(self.first))
        place = np.arange(len(hashes)) - self.first[:-1][self.text_of]
        self.keys, self.place, key = [], [], np.zeros(len(hashes), np.uint64)
        with np.errstate(over="ignore"):
            for size in range(1, min(order, longest) + 1):
                word = np.full(len(hashes), BEGIN)
                inside = np.flatnonzero(place >= size - 1)
                word[inside] = hashes[inside - (size - 1)]
                key = tx.mix(key * np.uint64(3) + word)
                keys, at = distinct(key & ~np.uint64(1) if size == 1 else key | np.uint64(1))
                self.keys.append(keys)
                self.place.append(at)
            # What stands before a text's first word: the context of nothing but beginnings, by size.
            start, self.start = np.zeros(1, np.uint64), []
            for _ in range(1, order):
                start = tx.mix(start * np.uint64(3) + BEGIN)
                self.start.append(start[0] | np.uint64(1))

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """For each token the value at the token before it, or `start` at the beginning of a text."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first[:-1]] = start
        return out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return values[new], place


class Counts:
    """How often the training texts of the corpus hold each sequence that occurs in a part.

    The first question is for words, pairs and beginnings. Each further one is for sequences that are longer by a
    word, without those of which a shorter piece occurs in this part alone: their counts are known here.
    """

    def __init__(self, sequences: Sequences, train: np.ndarray, earlier: list[cc.Reply]):
        of = train[sequences.text_of].astype(np.int64)
        own = [np.bincount(at, of, len(keys)).astype(np.int64) for keys, at in zip(sequences.keys, sequences.place)]
        sizes = [len(keys) for keys in sequences.keys[:2]]
        keys = np.concatenate([*sequences.keys[:2], np.array(sequences.start, np.uint64)])
        counts = np.concatenate([*own[:2], np.full(len(sequences.start), train.sum(), np.int64)])
        # The parts are in order already, which a stable sort makes use of.
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        self.question = keys, counts + ONE_PART * (keys & np.uint64(1)).astype(np.int64)
        if not earlier:
            return
        self.words, self.tokens = earlier[0].known, earlier[0].total
        totals = np.empty(len(order), np.int64)
        totals[order] = earlier[0].totals
        *held, start = np.split(totals, np.cumsum(sizes))
        # By size, the corpus-wide count of each distinct sequence.
        self.by_size, self.start = [n % ONE_PART for n in held], start % ONE_PART
        elsewhere = held[-1][sequences.place[len(held) - 1]] >= 2 * ONE_PART
        for size in range(3, len(sequences.keys) + 1):
            elsewhere = elsewhere & sequences.before(elsewhere, start[size - 2] >= 2 * ONE_PART)
            place, counts = sequences.place[size - 1], own[size - 1] + ONE_PART
            asked = np.zeros(len(counts), bool)
            asked[place[elsewhere]] = True
            self.question = sequences.keys[size - 1][asked], counts[asked]
            if asked.any():
                if len(earlier) < size - 1:
                    return
                counts[asked] = earlier[size - 2].totals
            elsewhere = counts[place] >= 2 * ONE_PART
            self.by_size.append(counts % ONE_PART)


class BackoffAutomaton:
    """States, failure arcs and word arcs for a set of texts, with log10 weights.

    State 0 is the empty context. It has an arc for every word, also for those not seen in training. An arc is named
    by the sequence it completes.
    """

    def __init__(self, sequences: Sequences, counts: Counts, share: float, half: float):
        order = len(sequences.keys)
        held = [n[place] for n, place in zip(counts.by_size, sequences.place)]
        probability = (held[0] + ADDED) / (counts.tokens + ADDED * (counts.words + 1))
        first = np.cumsum([0, *[len(keys) for keys in sequences.keys]])
        # For each token the arcs that lead over it, by the size of the context they leave from.
        self.arc = np.stack([place + at for place, at in zip(sequences.place, first)])
        self.has, self.weights = np.zeros(first[-1], bool), np.zeros(first[-1])
        self.has[self.arc[0]], self.weights[self.arc[0]] = True, np.log10(probability)
        contexts = [np.append(counts.by_size[k], counts.start[k]) for k in range(order - 1)]
        states = 1 + sum(int((n > 0).sum()) for n in contexts)
        self.size, self.failure = np.zeros(states, np.int64), np.zeros(states, np.int64)
        self.failure_weight = np.zeros(states)
        # The state that the words before each token lead to: that of the longest context seen in training.
        self.state, number = np.zeros(len(probability), np.int64), 0
        for k, seen in enumerate(contexts):
            context = sequences.before(sequences.place[k], len(seen) - 1)
            n = seen[context]
            at = np.flatnonzero(n)
            state = (np.cumsum(seen > 0) + number)[context[at]]
            number += int((seen > 0).sum())
            stay = share * n / (n + half)
            self.size[state], self.failure[state], self.failure_weight[state] = k + 1, self.state[at], np.log10(1 - stay[at])
            self.state[at] = state
            probability = stay * held[k + 1] / np.maximum(n, 1) + (1 - stay) * probability
            arcs = self.arc[k + 1][held[k + 1] > 0]
            self.has[arcs], self.weights[arcs] = True, np.log10(probability[held[k + 1] > 0])

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token its log10 probability by itself, and that of its path from the state before it."""
        alone = self.weights[self.arc[0]]
        total, state, waiting = np.zeros(len(alone)), self.state.copy(), np.arange(len(alone))
        while len(waiting):
            at = state[waiting]
            arc = self.arc[self.size[at], waiting]
            has = self.has[arc]
            total[waiting] += np.where(has, self.weights[arc], self.failure_weight[at])
            state[waiting] = self.failure[at]
            waiting = waiting[~has]
        return alone, total


def score(
    docs: DataFrame, train: str, text: str = "text", keep: list[str] | None = None, order: int = ORDER, share: float = SHARE, half: float = HALF
) -> DataFrame:
    """Score every text with a model learned from the rows where the column `train` is true.

    Adds the number of tokens (words and one end), those known from training, the training tokens of the corpus,
    and two log10 probabilities: `base_score` from single words alone, and `score` from the automaton. Null and
    empty texts are an end alone. A null in `train` counts as false.
    """
    added = T.StructType.fromDDL(SCORES)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    rows = docs.select(
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep)], F.lit(0).alias("_")).alias("row"),
        docs[text].cast("string").alias("text"), F.coalesce(docs[train], F.lit(False)).alias("train"),
    )
    parts = cc.in_parts(cc.squeezed_texts(rows))

    def counted(table: pa.Table, earlier: list[cc.Reply]) -> tuple[Sequences, Counts]:
        # The first question is for words and pairs, and each further one for sequences that are longer by a word.
        sequences = Sequences(cc.expanded_texts(table["text"]), order, longest=2 + len(earlier))
        return sequences, Counts(sequences, table["train"].to_numpy(), earlier)

    def traverse(table: pa.Table, earlier: list[cc.Reply]) -> pa.Table:
        sequences, counts = counted(table, earlier)
        alone, path = BackoffAutomaton(sequences, counts, share, half).run()
        add = lambda values: np.add.reduceat(values, sequences.first[:-1])
        return pa.table({
            "row": table["row"], "n_tokens": np.diff(sequences.first), "n_known": add((counts.by_size[0][sequences.place[0]] > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), counts.tokens), "base_score": add(alone), "score": add(path),
        })

    question = lambda table, earlier: counted(table, earlier)[1].question
    answers = cc.ask(parts, question, sums=True)
    for turn in range(1, order - 1):
        answers = answers.unionByName(cc.ask(parts, question, answers, turn))
    scored = cc.answer(parts, answers, traverse, T.StructType([rows.schema["row"], *added]))
    return scored.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], *added.names)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them; the rest is held out."""
    docs = tx.read_documents(spark, root)
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5
    docs = docs.withColumn("held_out", fold == 1).withColumn("trains", fold != 1)
    scored = score(docs, "trains", keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
