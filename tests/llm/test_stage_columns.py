"""Pipeline stages leave a caller's own columns alone, also those named like the columns that the stages add."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["spans", "n_words", "kept", "class_id", "distance", "overlaps", "secrets", "first_of_class", "row"]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_own_columns_keep_their_values(spark, tmp_root, stage):
    draw = np.random.default_rng(3)
    prose = lambda: " ".join(f"word{x}" for x in draw.integers(0, 900, 80))  # made-up texts, alike in all statistics
    rows = [(i, prose(), "en", "s", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[(F.col("doc_id") * 10 + k).alias(name) for k, name in enumerate(NAMES)])
    spark.createDataFrame([("a", prose())], "item_id string, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    out = stage[1](spark, docs, tmp_root)
    assert out.columns == docs.columns
    found = out.select("doc_id", *NAMES).collect()
    assert len(found) > 30 and all(list(r)[1:] == [r.doc_id * 10 + k for k in range(len(NAMES))] for r in found)
