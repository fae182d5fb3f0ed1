"""Benchmark decontamination with a positional inverted index.

Every window of a benchmark item is looked up by its rarest terms, one more than may differ in a near
match, so at least one of them stands in every match. The corpus counts of all benchmark terms decide which
terms those are. Each of their postings (term, document, position, neighbours), shifted by the term's offset in the
window, proposes one place in one document if enough neighbours agree; there the window's other terms are
looked for. All in place are an exact phrase match, most of them within a few words of it a near match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import broadcast_if_stored_small, read_documents, store

WINDOW = 10
REACH = 3  # neighbours on either side that a posting carries
SLACK = 2  # words that a term may be off its place in a near match
_BESIDE = [k for k in range(-REACH, REACH + 1) if k]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text_col: str) -> str:
    """SQL for the words of a text: ASCII letters in lower case, digits and all non-ASCII characters."""
    return (f"filter(split(translate(coalesce({text_col}, ''), '{_UPPER}', '{_LOWER}'), "
            "'[\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]+'), w -> w != '')")


def phrases_of(items: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Distinct windows of consecutive words with the items that hold them; a short item is one window."""
    return (items.selectExpr(f"cast(`{id_col}` AS string) AS item_id", f"{words_of(f'`{text_col}`')} AS ws")
            .where("size(ws) > 0")
            .selectExpr("item_id", f"explode(transform(sequence(0, greatest(size(ws) - {window}, 0)), "
                                   f"i -> slice(ws, i + 1, {window}))) AS phrase")
            .groupBy("phrase").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def build_index(docs: DataFrame, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lookup, postings): each window's rarest terms with their offsets, and the postings of those terms.

    docs has doc_id and text. Terms that the corpus lacks count among the rarest but propose no place.
    """
    terms = store(phrases.selectExpr("explode(phrase) AS term").distinct(), "benchmark-terms")
    tokens = docs.selectExpr("doc_id", f"posexplode({words_of('text')}) AS (pos, term)")
    counts = store(tokens.join(broadcast_if_stored_small(terms), "term").groupBy("term").agg(F.count("*").alias("n")),
                   "term-counts")
    lookup = store(
        phrases.selectExpr("phrase", "items", "posexplode(phrase) AS (offset, term)")
        .join(counts, "term", "left")
        .groupBy("phrase").agg(
            F.first("items").alias("items"),
            F.array_sort(F.collect_list(F.expr("struct(coalesce(n, 0L) AS n, offset, term)"))).alias("terms"))
        .selectExpr("phrase", "items", "inline(slice(terms, 1, 1 + size(phrase) div 5))").where("n > 0")
        .selectExpr("term", "offset", "phrase", "items", *[f"get(phrase, offset + {k}) AS beside_{i}" for i, k in enumerate(_BESIDE)]), "phrase-lookup")
    rare = store(lookup.select("term").distinct(), "rare-terms")
    shifted = [f"slice(ws, {k + 1}, size(ws))" if k > 0 else f"concat(array_repeat(cast(NULL AS string), {-k}), ws)" for k in _BESIDE]
    postings = (docs.selectExpr("doc_id", f"{words_of('text')} AS ws")
                .selectExpr("doc_id", f"posexplode(arrays_zip(ws, {', '.join(shifted)})) AS (pos, held)")
                .selectExpr("doc_id", "pos", "held.ws AS term", *[f"held.`{i + 1}` AS found_{i}" for i in range(len(_BESIDE))])
                .join(broadcast_if_stored_small(rare), "term"))
    return lookup, postings


def match_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per document: its words, hit words, and the items whose windows occur in it, exactly or nearly.

    `near_items` are items one of whose windows has at least 8 in 10 of its words in one place of the document,
    each at most SLACK words off.
    """
    lookup, postings = build_index(docs, phrases)
    def count(condition: str) -> str:
        return " + ".join(f"int({condition.format(i=i)})" for i in range(len(_BESIDE)))

    # Two neighbours in place, or at the edge of a window as many as are left when all that may differ do.
    agree = f"{count('found_{i} <=> beside_{i} AND beside_{i} IS NOT NULL')} >= least(2, {count('beside_{i} IS NOT NULL')} - size(phrase) div 5)"
    places = (postings.join(broadcast_if_stored_small(lookup), "term").where(agree)
              .selectExpr("doc_id AS place_doc", "pos - offset AS start", "phrase", "items").where(f"start >= -{SLACK}")
              .groupBy("place_doc").agg(F.collect_set(F.struct("start", "phrase", "items")).alias("places")))
    found = f"""
      transform(array({words_of('text')}), ws -> struct(
        cast(size(ws) AS bigint) AS n_words,
        filter(places, p -> p.start >= 0 AND slice(ws, greatest(p.start, 0) + 1, size(p.phrase)) = p.phrase) AS exact,
        filter(places, p -> 10 * size(filter(p.phrase, (w, i) -> array_contains(
          slice(ws, greatest(p.start + i - {SLACK}, 0) + 1, greatest(p.start + i + {SLACK} + 1, 0) - greatest(p.start + i - {SLACK}, 0)), w)))
                            >= 8 * size(p.phrase)) AS near))[0]"""
    covered = """
      aggregate(array_sort(transform(exact, p -> struct(p.start AS s, p.start + size(p.phrase) AS e))),
        struct(0L AS n, 0 AS upto),
        (a, x) -> struct(a.n + greatest(0, x.e - greatest(a.upto, x.s)) AS n, greatest(a.upto, x.e) AS upto), a -> a.n)"""
    return (docs.join(places, F.expr("doc_id <=> place_doc"), "left")
            .selectExpr("doc_id", f"{found} AS f")
            .selectExpr("doc_id", "f.n_words", "coalesce(f.exact, array()) AS exact", "coalesce(f.near, array()) AS near")
            .selectExpr("doc_id", "n_words", f"{covered} AS n_hit",
                        "array_sort(array_distinct(flatten(transform(exact, p -> p.items)))) AS items",
                        "array_sort(array_distinct(flatten(transform(near, p -> p.items)))) AS near_items"))


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside a benchmark window, over all documents and items.

    NULL and empty texts have no words and no hits; repeated documents are judged one by one.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    bench = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    phrases = store(phrases_of(bench, "item_id", "text"), "phrases")
    return match_phrases(docs, phrases).selectExpr(
        "doc_id", "n_words", "n_hit", "cast(size(items) AS bigint) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256", "n_hit > 0 AS contaminated", "near_items")
