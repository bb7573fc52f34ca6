"""Spelling variants against brute force, on made-up words."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tijera.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, shortest=7, least=2, ratio=10):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {a: [b for b in known if one_edit(a, b)] for a in known}
    best = {a: min(bs, key=lambda b: (-known[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if known[b] >= ratio * known[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(4)
    letters = np.array(list("abeñÉß"))
    made = []
    for size in (6, 7, 8, 9, 17):  # few letters, so that many words are close to each other
        for _ in range(60):
            made += ["".join(draw.choice(letters, size))] * int(draw.choice([1, 2, 3, 30, 400]))
    made += ["chained"] * 4 + ["chainedd"] * 60 + ["chaineddd"] * 900 + ["chainedddd"] * 12000  # forms of forms
    made += ["aaaaaaa"] * 3 + ["aaaaaaaaa"] * 90 + ["x" * 5000] * 2 + ["x" * 5001] * 20
    draw.shuffle(made)
    joints = draw.choice([" ", ", ", "4", "×", "Ā", "\n"], len(made), p=[0.9, 0.04, 0.03, 0.01, 0.01, 0.01])
    whole = "".join(w + j for w, j in zip(made, joints))
    cuts = [0, 10, 10, 5000, len(whole)]
    return [whole[a:b] for a, b in zip(cuts, cuts[1:])] + [None, "", "Repeated REPEATED", "Repeated REPEATED"]


@pytest.mark.parametrize("group,tile", [(spelling.GROUP_WORDS, spelling.TILE), (5, 3)])
def test_variants_equal_brute_force(spark, monkeypatch, texts, group, tile):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "TILE", tile)
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string").repartition(3)
    rows = spelling.group_variants(docs).collect()
    assert len(rows) == len({r.word for r in rows})
    found = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert found == brute_force(texts)
    assert any(r.root != r.form and r.form for r in rows)


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(empty).count() == 0
    assert spelling.group_variants(spark.range(3).select(F.lit(None).cast("string").alias("text"))).count() == 0
