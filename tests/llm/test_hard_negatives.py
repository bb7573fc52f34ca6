"""Hard negatives against brute force, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tijera.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, every):
    known = {}
    for key, vector, label, _ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            entry = (label, [math.floor(256 * x) for x in vector])
            known[key] = min(known.get(key, entry), entry)
    out = set()
    for a, (label, vector) in known.items():
        if a % every:
            continue
        scores = {b: sum(x * y for x, y in zip(vector, other)) for b, (_, other) in known.items()}
        ranked = sorted(scores, key=lambda b: (-scores[b], b))
        for p in [b for b in ranked if b != a and known[b][0] == label][: hn.POSITIVES]:
            fit = [b for b in ranked if known[b][0] != label and 50 * scores[p] <= 100 * scores[b] <= 95 * scores[p]]
            out |= {(a, p, i + 1, b, scores[p], scores[b]) for i, b in enumerate(fit[: hn.NEGATIVES])}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 8))
    made = []
    for i in range(400):
        label = int(draw.choice(4, p=[0.7, 0.1, 0.1, 0.1]))
        vector = np.round(centres[label if i % 5 else 0] + draw.normal(size=8) / 2, 1 if i % 2 else 4)  # rounding makes ties
        made.append((3 * i, [float(np.float32(x)) for x in vector], label, "mine"))
    made += [made[30], (90, [9.0] * 8, 3, None), (None, [1.0] * 8, 1, None), (1500, None, 1, None), (1503, [1.0] * 8, None, None)]
    made += [(1510, [1.0, None], 1, None), (1520, [float("nan")] * 8, 1, None), (1530, [float("inf")] * 8, 1, None)]
    return made + [(1540, [], 1, None), (1550, [0.5, 0.5], 2, None), (1560, [0.0] * 8, 9, None)]


@pytest.mark.parametrize("block", [hn.BLOCK, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    expected = brute_force(rows, 10)
    assert len(got) == len(expected) > 100 and set(got) == expected


def test_empty_table(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 10**6, 10**9, 2**40])
def test_packed_scores_are_exact(largest):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-largest, largest + 1, (7, 20)), draw.integers(-largest, largest + 1, (33, 20))
    exact = a.astype(object) @ b.astype(object).T
    assert (hn.packed_scores(a, b) == np.clip(exact, -hn.LARGEST, hn.LARGEST)).all()
    assert (hn.packed_scores(a[:, :1] * 0 + largest, b[:, :1] * 0 + largest) == min(largest**2, hn.LARGEST)).all()
