"""Components of near copies against brute force, on made-up texts."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest

from tijera.llm import sketch_duplicates as sd

SCHEMA = "doc_id long, text string, kept string, copy int"


def brute_force(rows):
    """(number of shingles, component) of each row, by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in set(label)}
    return [(len(s), least[x]) for s, x in zip(sets, label)]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(8)
    prose = lambda n: [f"w{x}" for x in draw.integers(0, 500, n)]
    shared, made = prose(60), []
    for size in (12, 40, 90, 400):  # near copies of several lengths, on both sides of the limit
        base = prose(size)
        for k in range(40):
            words = list(base)
            for at in draw.integers(0, size, k % 9 * size // 100 + k % 2):
                words[at] = f"changed{k}"
            made.append(" ".join(words))
    made += [" ".join(shared + prose(60)) for _ in range(20)]  # a passage in common is not enough
    drift = prose(100)
    for k in range(30):  # a chain whose ends have little in common
        drift[3 * k] = f"step{k}"
        made.append(" ".join(drift))
    made += [None, "", " \n\t ", "one", "ONE", "one two", "One  two", "two one", "Ä b c d", "ä b c d", " ".join(prose(30_000))]
    order = draw.permutation(len(made)).tolist()
    return [(5 * i + 2, made[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [sd.BLOCK_TEXTS, 13])
def test_components_equal_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(sd, "BLOCK_TEXTS", block)
    docs = spark.createDataFrame([(*r, "mine", 7) for r in rows], SCHEMA).repartition(4)
    found = sd.deduplicate(docs)
    assert found.columns == ["doc_id", "text", "copy", "n_shingles", "component_id", "kept"]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept, r.copy) for r in found.collect()}
    assert got == {key: (n, c, key == c, 7) for (key, _), (n, c) in zip(rows, brute_force(rows))}


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "a b c d e f g h"
    rows = [(4, text), (4, text), (None, text), (None, "x"), (9, None), (2, text + " i")]
    got = sorted(map(str, (tuple(r) for r in sd.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect())))
    assert got == sorted(map(str, [(4, 5, 2, False)] * 2 + [(None, 5, 2, False), (None, 1, None, True), (9, 0, 9, True), (2, 6, 2, True)]))
    assert sd.deduplicate(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_least_overlap():
    assert sd.least_overlap(10) == 8 and sd.least_overlap(1) == 1
    assert 15 < sd.least_overlap(sd.SKETCH) < 0.8 * sd.SKETCH


def test_texts_in_no_group_are_not_moved(spark, rows, monkeypatch):
    moved, compare = [], sd._compare
    monkeypatch.setattr(sd, "_compare", lambda faced, *a: moved.append(faced._jdf.queryExecution().executedPlan().toString()) or compare(faced, *a))
    sd.deduplicate(spark.createDataFrame(rows[:60], "doc_id long, text string"))
    assert moved and not any("Exchange hashpartitioning" in plan for plan in moved)


def test_many_copies_just_below_the_limit_are_compared_quickly():
    draw = np.random.default_rng(3)
    base, texts = [f"w{x}" for x in draw.integers(0, 500, 150)], []
    for k in range(2000):  # each alone is similar to the base, but hardly any two of them to each other
        words = list(base)
        for at in draw.choice(150, 5, replace=False):
            words[at] = f"changed{k}"
        texts.append(" ".join(words))
    began = time.process_time()
    reached, source = sd.flood(pa.array(texts), sd.SHINGLE, sd.SKETCH, sd.PERCENT)
    assert time.process_time() - began < 15
    assert len(reached) < 1000 and (source < reached).all()
