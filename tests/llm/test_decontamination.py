"""Benchmark passages in documents, exact and edited."""

from __future__ import annotations

from logweave.llm.decontamination import match_phrases, phrases_of

ITEM = "alpha bravo charlie delta echo foxtrot golf hotel india juliett"


def test_edited_passages_are_near_matches(spark):
    docs = {
        "exact": f"so {ITEM} it goes",
        "rarest word replaced": "so " + ITEM.replace("echo", "other") + " it goes",
        "word unknown to the corpus": "so " + ITEM.replace("juliett", "other") + " it goes",
        "word inserted": "so " + ITEM.replace("echo", "echo also") + " it goes",
        "three words replaced": "so " + ITEM.replace("alpha", "x").replace("echo", "y").replace("india", "z") + " it goes",
    }
    more = " ".join(word for word in ITEM.split() if word != "echo")
    rows = [*docs.items(), ("scattered", " ".join(f"{word} a b c d" for word in more.split() * 3))]
    phrases = phrases_of(spark.createDataFrame([("one", ITEM)], "item_id string, text string"), "item_id", "text")
    found = {r["doc_id"]: r for r in match_phrases(spark.createDataFrame(rows, "doc_id string, text string"), phrases).collect()}
    assert {name for name, r in found.items() if r["near_items"]} == set(list(docs)[:4])
    assert {name: r["n_hit"] for name, r in found.items() if r["n_hit"]} == {"exact": 10}
