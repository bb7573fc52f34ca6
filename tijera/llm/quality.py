"""Quality rules: fixed limits on repetition and length, then robust outliers per language and source.

Each text gets a vector of transformed statistics. For every language and source the job estimates centre and
covariance of the vectors by minimum covariance determinant: from a start at the medians it repeatedly keeps
the part of the documents closest to the centre and estimates anew from those. Documents that lie too far out
by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.sources.tables import scratch_root

# Share of a group's documents from which centre and covariance are estimated.
CORE_SHARE = 0.75
# Rounds of estimation; distances change little after the first few.
ROUNDS = 4
# Weight, in documents, of the overall covariance in a group's own: it steadies small groups.
PRIOR_DOCS = 50
# Least variance of a statistic: many are nearly constant over ordinary documents.
LEAST_VARIANCE = 0.05**2
# Squared distance beyond which a document is rejected: the 0.999 quantile of chi-square for six statistics.
LIMIT = 22.5
# Groups whose estimates are broadcast, at under 1 KB each.
MOST_BROADCAST_GROUPS = 10_000
# Statistics in the vector, see `_vector`.
FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "doubled_words"]

_SYMBOLS = b"#*$%&|<>"
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_NOT_CHARACTERS = _SPACES + bytes(range(0x80, 0xC0))
_BLANK = re.compile(r"[\x20\x09-\x0D]*")

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long, "
    "n_doubled long"
)


def text_statistics(texts: pa.Array) -> dict[str, pa.Array]:
    """Counts of words, characters, symbols, repeated lines and repeated five-word windows of each text."""
    words = tx.split_words(texts)
    hashes, text_of = words.hashes(), words.text_of
    windows, at = tx.window_hashes(hashes, words.first, 5)
    own = tx.mix(windows ^ tx.mix(text_of[at] + 1))  # windows count within their text only
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = tx.per_text(tx.covered(len(words), at[twice], 5), words.first)

    doubled = np.zeros(len(words), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])

    rows = []
    for value in texts.to_pylist():
        value = value or ""
        raw = value.encode()
        lines = [x for x in value.split("\n") if not _BLANK.fullmatch(x)]
        symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
        capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        rows.append((len(raw.translate(None, _NOT_CHARACTERS)), symbols, len(lines), len(lines) - len(set(lines)), capitals))
    chars, symbols, lines, dup, capitals = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5))
    return {
        "n_words": pa.array(words.counts), "word_chars": chars, "n_symbols": symbols, "n_lines": lines,
        "n_dup_lines": dup, "n_repeat_words": pa.array(repeated), "n_capitals": capitals,
        "n_doubled": pa.array(tx.per_text(doubled, words.first)),
    }


def _vector():
    """The statistics in comparable units; roots spread out small shares."""
    share = lambda part, whole, more: F.col(part) / (F.col(whole) + more)  # `more` steadies short texts
    return [
        F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)), F.sqrt(share("n_symbols", "word_chars", 50)),
        share("n_dup_lines", "n_lines", 10), share("n_repeat_words", "n_words", 50),
        F.sqrt(share("n_capitals", "word_chars", 50)), share("n_doubled", "n_words", 10),
    ]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number, sums and sums of products of the vectors of each group."""
    k = len(FEATURES)
    sums = [F.sum(F.col("x")[i]) for i in range(k)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(k) for j in range(i, k)]
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))


def _estimates(moments: DataFrame, overall: DataFrame) -> DataFrame:
    """Each group's centre and inverse covariance; the overall covariance counts as PRIOR_DOCS documents."""
    k = len(FEATURES)
    upper = np.triu_indices(k)

    def spread(n, sums, products):
        mean = np.asarray(sums) / n
        square = np.zeros((k, k))
        square[upper] = np.asarray(products) / n
        square = square + square.T - np.diag(np.diag(square))
        return mean, square - np.outer(mean, mean)

    def run(frames):
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                mean, own = spread(r.n, r.sums, r.products)
                _, prior = spread(r.all_n, r.all_sums, r.all_products)
                pooled = (r.n * own + PRIOR_DOCS * prior) / (r.n + PRIOR_DOCS)
                inverse = np.linalg.inv(pooled + np.eye(k) * LEAST_VARIANCE)
                rows.append((r.lang, r.source, mean.tolist(), inverse.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["lang", "source", "centre", "inverse"])

    both = moments.crossJoin(F.broadcast(overall.select(*[F.col(c).alias(f"all_{c}") for c in ("n", "sums", "products")])))
    return both.mapInPandas(run, "lang string, source string, centre array<double>, inverse array<double>")


def _beside(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Attach the estimates; they are broadcast while there are few groups, and else joined with skew splitting."""
    return rows.join(F.broadcast(fit) if fit.count() <= MOST_BROADCAST_GROUPS else fit, ["lang", "source"], "left")


def _distance():
    k = len(FEATURES)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(k)]
    return sum(off[i] * off[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Add text statistics, `base_failed`, `distance` (squared Mahalanobis) and `kept` to every document.

    A text fails the fixed rules if it has under 10 words or if over a fifth of them lie in five-word windows
    that the text repeats. A null text has no words. Null languages and sources form groups of their own. The
    vectors are written once to the shared scratch folder, as each round of estimation reads them.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    held = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep) if c != text], F.lit(0).alias("_"))
    texts = [docs[text].alias("body")] if text in keep else []
    source_rows = docs.select(held.alias("held"), docs[lang].cast("string").alias("lang"), docs[source].cast("string").alias("source"), docs[text].alias("text"))
    measured = tx.annotate(source_rows, text_statistics, STATISTICS, keep=["held", "lang", "source", *(["text"] if texts else [])])
    measured = measured.withColumns({
        "lang": F.coalesce("lang", F.lit("\0")), "source": F.coalesce("source", F.lit("\0")),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "x": F.array(*_vector()),
    })
    folder = scratch_root(spark, "quality")
    measured.write.parquet(folder)
    rows = spark.read.schema(measured.schema).parquet(folder)

    sound = rows.where(~F.col("base_failed")).select("lang", "source", "x")
    overall = _moments(sound, [])
    k = len(FEATURES)
    middle = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(k)]
    start = sound.groupBy("lang", "source").agg(F.array(*middle).alias("centre"))
    spread = sound.agg(*[F.greatest(F.var_pop(F.col("x")[i]), F.lit(LEAST_VARIANCE)).alias(f"v{i}") for i in range(k)])
    diagonal = F.array(*[1 / F.col(f"v{i // k}") if i // k == i % k else F.lit(0.0) for i in range(k * k)])
    fit = start.crossJoin(F.broadcast(spread)).select("lang", "source", "centre", diagonal.alias("inverse"))
    for _ in range(ROUNDS):
        fit = fit.checkpoint()
        far = _beside(sound, fit).select("lang", "source", "x", _distance().alias("d"))
        cut = far.groupBy("lang", "source").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("cut"))
        core = _beside(far, cut.checkpoint()).where("d <= cut")
        fit = _estimates(_moments(core, ["lang", "source"]), overall)
    fit = fit.checkpoint()
    judged = _beside(rows, fit).withColumn("distance", _distance())
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True)))
    names = [c for c in keep if c != text]
    own = {c: F.col(f"held.c{keep.index(c)}").alias(c) for c in names} | {text: F.col("text").alias(text)}
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    return judged.select(*[own[c] for c in keep if c not in new], *new)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """For every document its text statistics, whether it fails the fixed rules, and whether it is kept."""
    docs = tx.read_documents(spark, root)
    return judge(docs, keep=["doc_id"])
