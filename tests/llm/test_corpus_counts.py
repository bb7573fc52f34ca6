"""What parts and buckets send each other is compressed, and comes back as it was."""

import numpy as np

from tijera.llm import corpus_counts as cc


def test_packed_integers_are_small():
    counts = np.random.default_rng(1).integers(0, 2, 100_000).astype(np.int64)
    packed = cc.packed(counts)
    assert len(packed) < len(counts) / 4
    assert (cc.unpacked(packed) == counts.astype(np.uint64)).all()


def test_texts_are_squeezed_and_come_back(spark):
    texts = ["", None, "ñandú 🦤 " * 500, "a\x00b"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = cc.squeezed_texts(docs).orderBy("id").toArrow()
    assert cc.expanded_texts(rows["text"]).to_pylist() == texts
    assert len(rows["text"][2].as_py()) < 200
