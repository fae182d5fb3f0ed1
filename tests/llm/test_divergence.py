"""The audit of source vocabularies against a plain recount."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from logweave.llm import divergence

DOCS = "doc_id int, lang string, source string, text string, term string, n int"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows: list[tuple]) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()

    def ranked(lang, source, part, items, top):
        items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
        found.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1))

    for lang, often in documents.items():
        kept = [t for t, n in often.items() if n >= 3]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            ranked(lang, s, "pair", [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in own if o != s], None)
            ranked(lang, s, "term", [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if own[s][t] and p[s][t] > q[t]], 200)
    return found


@pytest.mark.parametrize("chunk", [divergence.CHUNK, 20])
def test_audit(spark, monkeypatch, chunk):
    """Invented texts: a hot source, a source without terms, a lone one, odd letters and very long words."""
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 50)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "De", "KÜ", "é", "日", "x" * 300) for b in ("ran", "sel", "", "本", "tiv")]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(["hot", "hot", "a", "b", None]),
             rng.choice([" ", "-", "1", "\n"]).join(rng.choices(words, k=rng.randrange(40))), "t", 1) for i in range(300)]
    rows += [(400, "en", "silent", None, "t", 1), (401, "en", "blank", " 12 -- ", "t", 1), (402, "fr", "lone", "un deux", "t", 1),
             (403, "xx", "one", "a b", "t", 1), (404, "xx", "two", "", "t", 1), (405, "en", "long", "rare word " * 20000, "t", 1), *rows[:30]]
    got = [tuple(r) for r in divergence.audit(spark.createDataFrame(rows, DOCS).repartition(4)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], DOCS)).count() == 0
