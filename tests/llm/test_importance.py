"""Selection by importance: which documents the models learn from."""

from __future__ import annotations

import random

from logweave.llm.importance import resample

DOCS, LABELS = "doc_id bigint, text string", "doc_id bigint, quality int, toxic int"


def invented_text(rng: random.Random, *more: str) -> str:
    """Made-up prose for the tests: a frequent opening, then words in random order."""
    words = [f"{a}{b}" for a in ("ba", "de", "ki", "lo", "mu") for b in ("ran", "sel", "tiv", "pon")]
    return " ".join(["once upon a time there was", *rng.choices(words, k=6), *more])


def weights(spark, docs, labels) -> dict[int, float]:
    result = resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    return {r["doc_id"]: r["log_weight"] for r in result.collect()}


def test_labelled_documents_with_a_shared_phrase_all_count(spark):
    rng = random.Random(1)
    docs = [(i, invented_text(rng, *["grumblewort"] * (i % 10 == 9))) for i in range(400)]
    found = weights(spark, docs, [(i, int(i % 10 != 9), 0) for i in range(400)])
    assert all((found[i] < 0) == (i % 10 == 9) for i in found)


def test_junk_that_no_label_covers_weighs_less(spark):
    rng = random.Random(2)
    docs = [(i, invented_text(rng, *["cheapwatches"] * (i >= 600))) for i in range(800)]
    docs += [(i, docs[0][1]) for i in range(800, 1000)]  # copies of a good document
    found = weights(spark, docs, [(i, int(i % 10 != 9), 0) for i in range(300)])
    assert all((found[i] < 0) == (600 <= i < 800) for i in found)
