"""Every training-data operator on small rows: exact results against plain Python, and odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from logweave.llm import (
    decontamination,
    importance,
    near_duplicates,
    packing,
    pii,
    quality_rules,
    sharding,
    stages,
    warc,
    wrappers,
)
from logweave.session import new_work_dir
from tests.llm import plain

DOCS = "doc_id bigint, text string, lang string, source string, note string"


def _words(rng, n):
    return [rng.choice(["river", "stone", "light", "Über", "café", "of", "the", "a", "seven", "x9", "日本"]) + rng.choice(["", "", ",", "s"]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, shared passages, personal data (made up), NULLs and empties."""
    rng = random.Random(7)
    passage = " ".join(_words(rng, 60))
    out = []
    for i in range(40):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(3, 200))]
        out.append((i, " ".join(words)))
    base = out[5][1].split()
    for i in range(40, 52):
        edited = list(base)
        edited[rng.randrange(len(edited))] = f"edit{i}"
        out.append((i, " ".join(edited)))
    out += [(60, out[7][1]), (61, out[7][1]), (62, "x " + passage + " y"), (63, passage), (64, "z\n" + passage),
            (70, None), (71, ""), (72, "  \n\t "), (73, "one two"), (74, "One TWO"), (75, "the the the the the the the the the the the the"),
            (76, "mail a.b@example.org, 10.0.0.255 or 300.1.1.1; card 4111 1111 1111 1111; call +1 (555) 010-9999 now"),
            (77, "a@b.c@d.e_f@g.hi 1.2.3.4.5.6.7.8 \U0001F600 x@y.z"), (78, "x\x00y\x1cz é"), (79, "line one\nline one\n\nline two\nline one"),
            (80, "word " * 9000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, ["en", "de", None][i % 3], f"s{i % 2}", "extra") for i, t in rows], DOCS).repartition(3)


def test_quality_measures(docs, rows):
    measured = quality_rules.text_measures(docs)
    judged = quality_rules.judge(measured, quality_rules.adaptive_limits(measured)).collect()
    want = {i: plain.quality(t) for i, t in rows}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged} == want
    assert not any(r.kept for r in judged if r.base_failed)


def test_contamination(spark, docs, rows):
    items = [(1, rows[3][1]), (2, "one TWO"), (3, None), (4, rows[56][1]), (5, "!!"), (6, "the")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.match_phrases(docs.select("doc_id", "text"), decontamination.phrases_of(bench, "item_id", "text"))
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), plain.sha256(",".join(r["items"])), r.n_hit > 0) for r in got.collect()} == {
        i: plain.contamination(t, items) for i, t in rows}


def test_personal_data(docs, rows):
    found = {r.id: r for r in pii.find_spans(docs).collect()}
    for i, text in rows:
        counts = [sum(s.kind == k for s in found[i].base) for k in pii.KINDS]
        assert (*counts, plain.sha256(",".join(f"{s.kind}:{s.b}:{s.e}" for s in found[i].base))) == plain.personal_data(text)
    redacted = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert redacted[76] == "mail <email>, <ip> or 300.1.1.1; card <card>; call <phone> now"
    assert redacted[70] is None and redacted[0] == rows[0][1]


def test_personal_data_in_odd_texts(spark):
    """Made-up runs of digits, dots, signs and letters, as long as the shortest and longest identifiers."""
    rng = random.Random(11)
    texts = ["".join(rng.choice(["4", "1", "0" * 5, "25", ".", "-", " ", "+", "@", "a", "Tokens", "é", "\U0001F600"]) for _ in range(60)) for _ in range(400)]
    texts += [sep.join("4" * n) for n in (13, 14, 16, 19, 20) for sep in ("", " ", "  ", "-")]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (0, None), (None, texts[1]), (None, "")], "doc_id int, text string")
    found = {(r.id, r.text_hash): r for r in pii.find_spans(docs).collect()}
    assert len(found) == len(texts) + 3
    for r in docs.selectExpr("doc_id", "coalesce(text, '') AS text", "xxhash64(coalesce(text, '')) AS h").collect():
        base = found[r.doc_id, r.h].base
        counts = [sum(s.kind == k for s in base) for k in pii.KINDS]
        assert (*counts, plain.sha256(",".join(f"{s.kind}:{s.b}:{s.e}" for s in base))) == plain.personal_data(r.text)
    for r in pii.scan(docs.selectExpr("text AS doc_id", "text")).collect():
        runs = [(m.start(), m.end(), m[0]) for m in re.finditer("[A-Za-z0-9_/+=-]{8,}", r.id or "") if re.search("[0-9]", m[0])]
        assert [(c.b, c.e, c.value) for c in r.candidates] == runs


def test_what_cannot_identify_is_passed_over(spark):
    """Years, prices and long words are in every text; they are no matches that are weighed later."""
    text = "'Subscriptions started on 12 May 2023 at 10:15, for 3.99 or 1 200 000'"
    for pattern in (pii.KINDS["card"], pii.CANDIDATE):
        assert spark.sql(f"SELECT {pii.matches(text, pattern)} AS found").first().found == []


def test_context_reveals_unseen_identifiers(spark):
    seen = [(i, f"the api secret = {'%040x' % (i * 7919 + 16 ** 39)} end") for i in range(8)]  # made-up keys
    docs = spark.createDataFrame([*seen, (9, "the api secret = QX-99-ZULU-77 end"), (10, "room QX-99-ZULU-78 end")], "doc_id int, text string")
    spans = {r.id: [s.kind for s in r.spans] for r in pii.find_spans(docs).collect()}
    assert spans[9] == ["key"] and spans[10] == []


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, rows, size):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == plain.near_groups(rows, size)


def test_edited_copies_near_the_limit(spark):
    """Copies of one text, each edited about as much as the limit allows, some sharing their edits."""
    draw = np.random.default_rng(5)
    original = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words, edits = list(original), np.random.default_rng(i // 3)  # three in a row share most edits
        for at in [*edits.integers(0, 120, 4), *draw.integers(0, 120, i % 3)]:
            words[at] = f"edit{i // 3}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == plain.near_groups(rows, 4)
    assert 10 < len({component for _, component in got.values()}) < 140


def test_shards_are_even_and_edits_move_little(docs, rows):
    sized = sharding.with_slot(docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 1L AS size"), ["doc_id"])
    sizes = {k: 100 for k in range(sharding.SLOTS)}
    first = sharding.first_map(sizes, 16)
    grown = sharding.edit_map(first, sizes, 17)
    moved = [k for k in first if first[k] != grown[k]]
    assert all(grown[k] == 16 for k in moved) and abs(len(moved) - sharding.SLOTS / 17) < 2
    assert len(sharding.slot_sizes(sized, "size")) <= len(rows)


def test_words_are_encoded_as_if_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(path)
    for words in (["it's", "it's,", "İx", "<|endoftext|>", "é", "e\u0301", "\u200b", "12a"], ["a", "\x01", "b\x01c"], ["one"], []):
        encoder.learn({word.encode() for word in words})
        for word in words:
            alone = encoder.tokenizer.encode(word, add_special_tokens=False).ids
            assert encoder.known[word.encode()] == np.array(alone, "<u4").tobytes()


def test_long_texts_are_encoded_a_few_at_a_time():
    texts = ["", "a" * 4, "b" * 3, "c" * 9, "", "d" * 6, "e"]
    groups = [texts[group] for group in packing.groups_of(texts, 7)]
    assert groups == [["", "a" * 4, "b" * 3], ["c" * 9], ["", "d" * 6, "e"]]
    assert list(packing.groups_of([], 7)) == []


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(packing.tokenize(docs, path, keep_ids=True)).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in p.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.CAPACITY


def test_column_generation_reaches_the_bound():
    demand = {100: 700, 90: 400, 60: 900, 37: 1500, 11: 2000}
    used = packing.solve_patterns(demand, 256)
    held = {s: sum(p.get(s, 0) * n for p, n in used) for s in demand}
    assert held == demand and all(sum(s * c for s, c in p.items()) <= 256 for p, _ in used)
    assert sum(n for _, n in used) <= sum(s * n for s, n in demand.items()) / 256 * 1.02 + 5


def test_archives_round_trip_and_repeat_exactly(spark, rows):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h.example/{i} ü", t) for i, t in rows] + [(None, "u", "p" * 2000)],
                                  "page_id bigint, url string, html string").repartition(4)
    sums = []
    for _ in range(2):
        folder = new_work_dir(spark, "warc-test")
        manifest = warc.write_archives(pages, folder, "page_id", "url", "html", file_bytes=4000)
        sums.append(sorted((r.name, r.sha1) for r in manifest.collect()))
        read = {r.key and int(r.key): r for r in warc.read_archives(manifest, folder, payloads=True).collect()}
    assert sums[0] == sums[1] and len(sums[0]) > 2
    long_copies = [i for i, t in rows if t == rows[7][1]]
    for i, text in rows:
        revisit = len((text or "").encode()) >= warc.REVISIT_BYTES and i in long_copies and i != max(long_copies)
        assert read[i].record_type == ("revisit" if revisit else "response")
        assert revisit or bytes(read[i].payload).decode() == (text or "")


def test_archives_keep_every_record_of_large_files(spark):
    pages = spark.range(2500).selectExpr("id AS page_id", "concat('u', id) AS url", "concat('p', id) AS html")
    folder = new_work_dir(spark, "warc-test")
    read = warc.read_archives(warc.write_archives(pages, folder, "page_id", "url", "html"), folder)
    assert sorted(int(r.key) for r in read.select("key").collect()) == list(range(2500))


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu {0}</nav><div class="top-banner">buy {0}</div><div>Same on all</div>'
            '<div class="story"><h1>Head {0}</h1><p>One &amp; <b>t</b>wo{0}<br>three<p>four  five</div>'
            '<div id="comments"><p>reader {0}</p></div><script>var a="</p>";</script><footer>f</footer>')
    pages = spark.createDataFrame([(i, "http://h.example/x", page.format(i)) for i in range(12)] + [(20, None, None), (21, "http://o.example", "")],
                                  "page_id int, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert got == {**{i: f"Head {i} One & two{i} three four five" for i in range(12)}, 20: "", 21: ""}


def test_resampling_drops_what_good_documents_lack(spark):
    rng = random.Random(3)
    clean = [(i, " ".join("".join(rng.choices("aeioulnrst", k=3)) for _ in range(40))) for i in range(600)]
    spoilt = [(i, t + " vileword") if i % 5 == 0 else (i, t) for i, t in clean]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id int, quality int, toxic int")
    result = importance.resample(spark.createDataFrame(spoilt, "doc_id int, text string"), labels).collect()
    assert sum(r.kept for r in result if r.doc_id % 5 == 0) == 0
    assert sum(r.kept for r in result if r.doc_id % 5) > 470


def test_stages_on_odd_and_empty_tables(spark, docs, tmp_dir):
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, "no such words here")], "item_id int, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    odd = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, None, None, None, None), (None, "nameless text of some words", None, None, None)], DOCS))
    for table in (odd, odd.limit(0)):
        for stage in (stages.keep_good, stages.keep_distinct, stages.keep_uncontaminated, stages.without_personal_data):
            assert stage(spark, table, tmp_dir).columns == table.columns
            stage(spark, table, tmp_dir).count()
        stages.packed(spark, table, tmp_dir).count()
    assert stages.keep_distinct(spark, odd, tmp_dir).where("doc_id = 7").count() == 1
