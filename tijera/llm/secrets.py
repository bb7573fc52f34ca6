"""Find credentials in text: by fixed patterns, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained from labelled
samples. Any string that is long enough counts as a secret if the first model explains it better than the second by a
margin of log-likelihood for each character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx

# Log-likelihood ratio, in nats for each character, from which a string counts as random.
MARGIN = 1.0
# Shorter strings are too short to judge.
SHORTEST = 16
# Added to each count of a character, and on average to each of one after another.
SMOOTHING = 0.5

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# What keys are commonly drawn from.
KEY_ALPHABETS = [
    DIGITS + "abcdef", LOWER, UPPER, LOWER + DIGITS, UPPER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
]
_ALPHABET = UPPER + LOWER + DIGITS + "+/_-"
_EDGE = len(_ALPHABET)  # stands before and after a string, and for any other byte
_CODES = np.full(256, _EDGE)
_CODES[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(_EDGE)
_STATES = _EDGE + 1

# A name for a secret, an assignment, and a value. Letters of the name may be in either case.
ASSIGNED = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

FOUND = "secrets array<struct<kind: string, start: long, end: long>>"
COUNTS = "secret boolean, pair int, n long"


def pattern_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Secrets that the fixed patterns find, as (start, kind, end, value), in order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def count_pairs(values: list[bytes]) -> np.ndarray:
    """How often each character follows each other one, over whole strings with their edges."""
    codes = _CODES[np.frombuffer(b"\0" + b"\0".join(values) + b"\0", np.uint8)] if values else np.zeros(0, np.int64)
    return np.bincount(codes[:-1] * _STATES + codes[1:], minlength=_STATES**2)


def labelled_pairs(samples: DataFrame, value: str = "value", secret: str = "secret") -> DataFrame:
    """Character pairs counted over labelled strings. Rows that lack a value or a label are left out."""

    def run(frames):
        total = np.zeros((2, _STATES**2), np.int64)
        for frame in frames:
            for label in (0, 1):
                total[label] += count_pairs([v.encode() for v in frame.value[frame.secret == bool(label)]])
        for label, row in enumerate(total):
            at = np.flatnonzero(row)
            yield pd.DataFrame({"secret": bool(label), "pair": at, "n": row[at]})

    rows = samples.select(samples[value].cast("string").alias("value"), samples[secret].cast("boolean").alias("secret")).dropna()
    return rows.mapInPandas(run, COUNTS)


class Strings:
    """All runs of key characters in a column of texts, as places in its bytes, and each character with the one before."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = tx.text_buffers(texts)
        codes = _CODES[self.data]
        inside = np.append(codes != _EDGE, False)
        border = np.zeros(len(inside), bool)
        border[self.offsets] = True
        before = np.append(False, inside[:-1])
        self.begin = np.flatnonzero(inside & (border | ~before))
        self.end = np.flatnonzero(before & (border | ~inside))
        previous = np.append(_EDGE, codes)[: len(codes)]
        previous[self.begin] = _EDGE
        self.pairs = previous * _STATES + codes
        self.last = codes[self.end - 1] * _STATES + _EDGE

    def ordinary(self) -> np.ndarray:
        """Character pairs of all strings too short to judge."""
        short = self.end - self.begin < SHORTEST
        step = np.zeros(len(self.data) + 1, np.int8)
        step[self.begin[short]] += 1
        step[self.end[short]] -= 1
        within = self.pairs[np.cumsum(step, dtype=np.int8)[:-1] > 0]
        return np.bincount(within, minlength=_STATES**2) + np.bincount(self.last[short], minlength=_STATES**2)

    def random(self, ratio: np.ndarray, margin: float) -> dict[int, list[tuple[int, int]]]:
        """Start and end, by code point, of the strings that look random, for each text that has any."""
        long = np.flatnonzero(self.end - self.begin >= SHORTEST)
        if not len(long):
            return {}
        begin, end, flat = self.begin[long], self.end[long], ratio.ravel()
        total = np.append(0.0, np.cumsum(flat[self.pairs]))
        hit = (total[end] - total[begin] + flat[self.last[long]]) / (end - begin + 1) >= margin
        begin, end = begin[hit], end[hit]
        points = np.append(0, np.cumsum((self.data & 0xC0) != 0x80))
        text = np.searchsorted(self.offsets, begin, "right") - 1
        found: dict[int, list[tuple[int, int]]] = {}
        for t, a, b in zip(text.tolist(), (points[begin] - points[self.offsets[text]]).tolist(), (points[end] - points[self.offsets[text]]).tolist()):
            found.setdefault(t, []).append((a, b))
        return found


def corpus_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Character pairs of ordinary identifiers: all strings of a corpus that are too short to be judged."""

    def run(batches):
        total = np.zeros(_STATES**2, np.int64)
        for batch in batches:
            for begin, end in tx.blocks(batch.column(0)):
                total += Strings(batch.column(0).slice(begin, end - begin)).ordinary()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(at), bool)), pa.array(at, pa.int32()), pa.array(total[at])], ["secret", "pair", "n"])

    return docs.select(docs[text].cast("string").alias("text")).mapInArrow(run, COUNTS)


def random_keys(spark: SparkSession, each: int = 3000, length: int = 40, seed: int = 5) -> DataFrame:
    """Labelled samples of random strings, `each` of every common alphabet."""
    draw = np.random.default_rng(seed)
    keys = ["".join(draw.choice(list(letters), length)) for letters in KEY_ALPHABETS for _ in range(each)]
    return spark.createDataFrame(pd.DataFrame({"value": keys, "secret": True}))


def train(pairs: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of random against ordinary strings for each character pair.

    At most 2 x 67 x 67 sums reach the driver. Without samples of either kind its strings are taken as uniform.
    """
    counts = np.zeros((2, _STATES, _STATES))
    for r in pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():
        counts[int(r.secret)][divmod(r.pair, _STATES)] += r.n
    return likelihood_ratio(counts)


def likelihood_ratio(counts: np.ndarray) -> np.ndarray:
    """From counts of character pairs in ordinary and in random strings. Rare pairs lean on how common a character is."""
    common = counts.sum(1, keepdims=True) + SMOOTHING
    counts = counts + SMOOTHING * _STATES * common / common.sum(2, keepdims=True)
    likelihood = np.log(counts / counts.sum(2, keepdims=True))
    return likelihood[1] - likelihood[0]


def scanner(ratio: np.ndarray, margin: float = MARGIN) -> Callable[[pa.Array], dict[str, pa.Array]]:
    def work(texts: pa.Array) -> dict[str, pa.Array]:
        spans, counts = [], []
        random = Strings(texts).random(ratio, margin)
        for i, text in enumerate(texts.to_pylist()):
            found = pattern_secrets(text) if text else []
            starts, reached = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
            for start, end in random.get(i, []):
                before = bisect_left(starts, end)
                if not before or reached[before - 1] <= start:  # overlaps with none
                    found.append((start, 3, end, ""))
            found.sort()
            counts.append(len(found))
            spans += [{"kind": KINDS[k], "start": start, "end": end} for start, k, end, _ in found]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return {"secrets": tx.list_of(pa.array(spans, kind), np.array(counts, int))}

    return work


def find_secrets(
    docs: DataFrame, samples: DataFrame | None = None, text: str = "text", keep: list[str] | None = None, margin: float = MARGIN
) -> DataFrame:
    """Add `secrets`: the kind, start and end of every credential in a text, by code point, in order.

    The models learn from `samples` (columns value, secret), or else from random keys of common alphabets and from
    the shorter strings of all of `docs`. Null and empty texts hold none. Kinds may overlap where two patterns match.
    """
    if samples is not None:
        pairs = labelled_pairs(samples)
    else:
        pairs = labelled_pairs(random_keys(docs.sparkSession)).unionByName(corpus_pairs(docs, text))
    ratio = train(pairs)
    return tx.annotate(docs, scanner(ratio, margin), FOUND, text, keep)


def mask_secrets(docs: DataFrame, samples: DataFrame | None = None, text: str = "text", filler: str = "[secret]") -> DataFrame:
    """Replace every credential in the texts by `filler`; other columns stay."""
    held = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    body = f"c{docs.columns.index(text)}"
    found = find_secrets(held, samples, body)
    spans = tx.merged(F.col("secrets"), "start", "end")
    return found.select(*[
        (tx.replace_spans(F.col(f"c{i}"), spans, filler) if c == text else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)
    ])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """For every document the credentials in it: numbers by kind, a digest of those by pattern, and all spans."""
    found = find_secrets(tx.read_documents(spark, root), keep=["doc_id"])
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(tx.span_list(fixed), 256).alias("base_sha256"), tx.span_list("secrets").alias("spans")
    )
