"""Group spelling variants of words: each word points to the much more frequent one that is a single edit away.

Two words one edit apart agree either in the first half of the shorter one or in the rest of it, so only words that
agree there are compared. A task sorts its words by what they have to agree in, cuts them into tiles, and compares
each pair of tiles at once: from matrices of padded code points it counts the common prefix and the common suffix of
all pairs of words. If both together reach the length of the longer word less one, a single edit separates the two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.operators.joins import attach_facts
from tijera.sources.tables import checkpoint_base

SHORTEST = 7
LEAST_COUNT = 2
# A word is a variant of one that is at least this many times as frequent.
RATIO = 10
# Words to a tile, pairs of words compared at once, and letters that one task holds.
TILE = 32
PAIRS = 1 << 19
TASK_LETTERS = 1_000_000
# Words with a common half that are compared within one task; more are cut into blocks.
GROUP_WORDS = 5_000

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A)


def letter_runs(texts: pa.Array) -> tx.Words:
    """Split texts into runs of A-Z, a-z and the characters from U+00C0 to U+00FF, with A-Z in lower case."""
    data, offsets = tx.text_buffers(texts)
    inside = _LETTER[data]
    accented = np.flatnonzero(data == 0xC3)  # the first of the two bytes that each of those characters has
    inside[accented] = inside[accented + 1] = True
    spaced = np.where(inside, data, 0x20).astype(np.uint8)
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spaced)])
    return tx.split_words(spaced, lower=True)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for every distinct run of letters; each task adds up its own counts before any are sent."""

    def work(batches):
        for batch in batches:
            for begin, end in tx.blocks(batch.column(0)):
                runs = letter_runs(batch.column(0).slice(begin, end - begin)).array
                counts = runs.cast(pa.large_string()).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return docs.select(docs[text].cast("string").alias("text")).mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of `a` with every row of `b`, for stacks of padded matrices."""
    running = np.ones((a.shape[0], a.shape[1], b.shape[1]), bool)
    length = np.zeros(running.shape, np.int32)
    for k in range(a.shape[2]):
        running &= a[:, :, None, k] == b[:, None, :, k]
        if not running.any():
            break
        length += running
    return length


def near_pairs(words: np.ndarray, shared: np.ndarray, least: np.ndarray, front: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart within runs of equal `shared`, each once and in both orders.

    `least` is the length that the shorter word of a pair must have, `front` tells whether the run agrees in the
    first half of it or in the rest, and words of a run that was cut into blocks are compared only across its two
    sides (0 and 1; 2 for all).
    """
    change = (shared[1:] != shared[:-1]) | (least[1:] != least[:-1])
    run = np.append(0, np.cumsum(change))
    size = np.char.str_len(words)
    points = words.view(np.uint32).reshape(len(words), -1)
    back = np.zeros_like(points)
    column = np.arange(points.shape[1])
    inside = column < size[:, None]
    back[inside] = points[np.nonzero(inside)[0], (size[:, None] - 1 - column)[inside]]
    tiles = -(-len(words) // TILE)
    padded = np.arange(tiles * TILE).reshape(tiles, TILE).clip(max=len(words) - 1)
    real = np.arange(tiles * TILE).reshape(tiles, TILE) < len(words)
    last = np.searchsorted(run, run[padded[:, -1]], "right") - 1  # where the run that leaves a tile ends
    left, right = [], []
    step = PAIRS // (TILE * TILE)
    for apart in range(int((last // TILE - np.arange(tiles)).max()) + 1):
        first = np.flatnonzero(last // TILE - np.arange(tiles) >= apart)
        for begin in range(0, len(first), step):
            one = first[begin : begin + step]
            i, j = padded[one], padded[one + apart]
            width = int(max(size[i].max(), size[j].max()))
            a, b = i[:, :, None], j[:, None, :]
            prefix = common_length(points[i, :width], points[j, :width])
            suffix = common_length(back[i, :width], back[j, :width])
            longer, shorter = np.maximum(size[a], size[b]), np.minimum(size[a], size[b])
            # Padding agrees with padding, so equal lengths are cut back to the words themselves.
            prefix, suffix = np.minimum(prefix, shorter), np.minimum(suffix, shorter)
            near = (run[a] == run[b]) & (prefix + suffix >= longer - 1) & (words[a] != words[b]) & (a < b)
            near &= real[one][:, :, None] & real[one + apart][:, None, :]
            near &= (shorter == least[a]) & (longer <= shorter + 1) & ((prefix >= shorter // 2) == front[a])
            near &= (side[a] == 2) | (side[a] != side[b])
            t, x, y = np.nonzero(near)
            left += [i[t, x], j[t, y]]
            right += [j[t, y], i[t, x]]
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _compare(batch: pa.Table) -> pa.Table:
    """For each word of a task with near ones: their number, and the most frequent of them."""
    rows = batch.sort_by([("least", "ascending"), ("shared", "ascending")])
    least, n = rows["least"].to_numpy(), rows["n"].to_numpy()
    words, found = np.array(rows["word"].to_pylist(), dtype=object), []
    level = np.floor(np.log2(least))  # words of like length share a matrix, so one very long word widens no others
    for a, b in zip(*(np.searchsorted(level, np.unique(level), end).tolist() for end in ("left", "right"))):
        columns = [rows[name].slice(a, b - a).to_numpy() for name in ("shared", "least", "front", "side")]
        found.append(np.stack(near_pairs(words[a:b].astype(str), *columns)) + a)
    word, near = np.concatenate(found, axis=1)
    rank = np.argsort(np.argsort(words, kind="stable"), kind="stable")
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    return pa.table({
        "word": pa.array(words[word[first]].tolist(), pa.string()), "n_near": np.diff(np.append(first, len(word))),
        "near": pa.array(words[near[first]].tolist(), pa.string()), "near_n": n[near[first]],
    })


def _halves(word: Column) -> Column:
    """What a word has to agree in with others: it may be the shorter or equal one of a pair, or the longer one."""
    size = F.length(word)
    kinds = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        for front, part in ((True, F.substring(word, F.lit(1), half)), (False, F.substring(word, size - (shorter - half) + 1, shorter - half))):
            kinds.append(F.struct(F.xxhash64(shorter, F.lit(front), part).alias("shared"), shorter.alias("least"), F.lit(front).alias("front")))
    return F.array(*kinds)


def find_near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each of the distinct `words` (word, n) with others one edit away.

    `near` is the most frequent of them, and of equals the first in code-point order.
    """
    placed = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("part")).select("word", "n", "part.*")
    sizes = placed.groupBy("shared").agg(F.count("*").alias("held"), F.sum(F.length("word")).alias("letters")).where("held > 1").checkpoint()
    placed = attach_facts(placed, sizes, "shared", rows="held")
    # A large group is cut into blocks, and each pair of blocks is compared on its own.
    parts = F.ceil(F.col("held") / GROUP_WORDS).cast("int")
    block = F.pmod(F.xxhash64("word"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(
        F.xxhash64("shared", F.least(o, block), F.greatest(o, block)).alias("shared"),
        F.when(o == block, 2).when(o < block, 1).otherwise(0).alias("side")))
    faced = placed.select("word", "n", "least", "front", F.explode(pairs).alias("pair")).select("word", "n", "least", "front", "pair.*")
    tasks = 1 + int(sizes.agg(F.sum(F.col("letters") * F.ceil(F.col("held") / GROUP_WORDS))).first()[0] or 0) // TASK_LETTERS
    found = faced.withColumn("task", F.pmod("shared", F.lit(tasks))).groupBy("task").applyInArrow(
        _compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def group_variants(
    docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT, ratio: int = RATIO,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with `shortest` letters and `least` uses.

    Words are runs of Latin letters with A-Z in lower case. `n_near` counts the other words one edit away. `form` is
    the most frequent of them if it is at least `ratio` times as frequent, else null, and `root` is where the forms
    lead in the end. Null and empty texts have no words; repeated rows count again; other columns play no part.
    """
    checkpoint_base(docs.sparkSession)
    words = count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= least)).checkpoint()
    near = find_near_words(words)
    known = words.join(near, "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    # Each form is `ratio` times as frequent as the one before, so the way to the root is short, and halves each time.
    steps = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
