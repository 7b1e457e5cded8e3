"""The whole corpus pipeline on small tables made up for each test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _rows(labelled: bool) -> list[tuple]:
    """Forty texts in two made-up languages, an exact copy, a near-copy and two texts without a letter."""
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list(("abcde", "vwxyz")[k % 2]), 6)) for _ in range(120)) for k in range(40)]
    rows = [(k + 1, text, "pq"[k % 2] if labelled else None, "one", 0) for k, text in enumerate(texts)]
    rows += [(101, texts[3], None, "one", 0), (102, texts[4] + " abcabc", None, "one", 0), (103, "12 34", None, "one", 0), (104, None, None, "one", 0)]
    return [*rows, (None, " ".join(reversed(texts[5].split())), None, "one", 0)]


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_stay(spark, scratch, labelled):
    spark.createDataFrame(_rows(labelled), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_tokens", "bucket_tokens", "batch", "slot"]
    assert sorted((r["doc_id"] or 0 for r in found.collect())) == list(range(41))
