"""Which sources of a language differ in their vocabulary, and by which terms.

Every source of a language gives each kept term a smoothed probability, in billionths. Two sources are compared
over the whole vocabulary, which would take every pair of sources through every term. Most terms are rare,
though, and have equal counts in most sources. So the vocabulary is reordered until terms with equal counts are
neighbours, and each source becomes a column of a few runs. A pair intersects the borders of its runs and
counts each stretch once, times its length.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import broadcast_if_stored_small, read_documents, store
from logweave.llm.word_numbers import number_words

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
COUNTED_AT_ONCE = 2000  # documents whose words a task holds as numbers
CHUNK = 50_000  # distinct rows of counts compared in one task

# ASCII letters in lower case, all other ASCII characters a space; the bytes of other characters stay.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): partial counts of docs (lang, source, text), to be summed."""
    def counted(batches):
        for batch in batches:
            docs = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            for part in docs.to_batches(max_chunksize=COUNTED_AT_ONCE):
                yield from pa.Table.from_batches([_batch_counts(part)]).to_batches(max_chunksize=100_000)

    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")


def _batch_counts(docs: pa.RecordBatch) -> pa.RecordBatch:
    """The counts of documents that are sorted by language and source: all words are cut and numbered at once."""
    size = docs.num_rows
    words, numbers, doc = number_words(docs["text"].to_pylist(), _LETTERS)
    found, times = np.unique(numbers.astype("int64") * size + doc, return_counts=True)
    term, doc = found // size, found % size
    group = np.cumsum(np.r_[0, [a != b for a, b in pairwise(zip(docs["lang"].to_pylist(), docs["source"].to_pylist()))]])
    opens = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (group[doc[1:]] != group[doc[:-1]])][:len(term)])
    first = pa.array(doc[opens])
    return pa.RecordBatch.from_arrays(
        [docs["lang"].take(first), docs["source"].take(first),
         words.take(pa.array(term[opens])).cast("large_string").cast("string"), pa.array(np.add.reduceat(times, opens) if len(opens) else times),
         pa.array(np.diff(np.r_[opens, len(term)]))], ["lang", "source", "term", "n", "docs"])


def vocabulary(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, counts): terms in enough documents of their language, with their count by source."""
    return (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(f"docs >= {least_documents}").select("lang", "term", "counts"))


def probability(n: str, total: str) -> str:
    """SQL for a term's share in billionths, plus one; exact beyond 64 bits too."""
    return f"(1 + cast({UNIT} AS decimal(10, 0)) * cast({n} + 1 AS decimal(20, 0)) div cast({total} AS decimal(20, 0)))"


def runs(at: np.ndarray, n: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, probabilities) of a column whose rows `at` hold the counts n and all others zero."""
    starts = np.unique(np.concatenate([[0], at, at + 1]))
    counts = np.zeros(len(starts), object if n.max(initial=0) > 1 << 32 else "int64")
    counts[np.searchsorted(starts, at)] = n
    changes = np.r_[True, counts[1:] != counts[:-1]]
    return starts[changes], (1 + UNIT * (counts[changes] + 1) // total).astype("int64")


def divergence(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> tuple[int, int]:
    """Of two columns of runs, a measured by b and b by a. ends[i] is how many terms precede row i."""
    borders = np.union1d(a[0], b[0])
    borders = borders[borders < len(ends) - 1]
    p, q = (values[np.searchsorted(starts, borders, "right") - 1] for starts, values in (a, b))
    lengths = np.diff(np.r_[ends[borders], ends[-1]])
    squares = (p - q) ** 2
    return int((squares // q * lengths).sum()), int((squares // p * lengths).sum())


def compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source is from each other source of its language.

    groups has lang, source, and the totals n_terms and vocabulary.
    """
    alike = store(kept.groupBy("lang", "counts").agg(F.count("*").alias("length")), "equal-counts")
    chunks = alike.count() // CHUNK + 1
    rows = alike.withColumn("chunk", F.expr(f"int(pmod(xxhash64(counts), {chunks}))")).withColumn(
        "at", F.expr("row_number() OVER (PARTITION BY lang, chunk ORDER BY counts) - 1"))
    rows = rows.selectExpr("lang", "chunk", "at", "length", "inline(counts)")

    def compare(key, rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        lengths = rows.drop_duplicates("at").sort_values("at")["length"].to_numpy()
        ends, held = np.r_[0, np.cumsum(lengths)], dict(list(rows.sort_values("at").groupby("source")))
        columns, none = {}, rows.iloc[:0]
        for source, total in zip(totals["source"], totals["n_terms"] + totals["vocabulary"]):
            own = held.get(source, none)
            columns[source] = runs(own["at"].to_numpy("int64"), own["n"].to_numpy("int64"), total)
        out = []
        for a, b in combinations(columns, 2):
            there, back = divergence(columns[a], columns[b], ends)
            out += [(key[0], a, b, there), (key[0], b, a, back)]
        return pd.DataFrame(out, columns=["lang", "source", "item", "value"])

    everywhere = groups.where("vocabulary > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    parts = (rows.groupBy("lang", "chunk").cogroup(everywhere.groupBy("lang", "chunk"))
             .applyInPandas(compare, "lang string, source string, item string, value bigint"))
    # Languages without kept terms have pairs too, at distance zero.
    bare = groups.where("vocabulary = 0").select("lang", "source")
    zero = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("bigint"))
    return parts.unionByName(zero).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(kept: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): the terms that a source uses more than its language does."""
    counted = kept.selectExpr("lang", "term", "aggregate(counts, 0L, (a, c) -> a + c.n) AS n_lang", "inline(counts)")
    return (counted.join(broadcast_if_stored_small(groups), ["lang", "source"])
            .selectExpr("lang", "source", "term AS item", f"{probability('n', 'n_terms + vocabulary')} AS p",
                        f"{probability('n_lang', 'lang_terms + vocabulary')} AS q").where("p > q")
            .selectExpr("lang", "source", "item", "(p - q) * (p - q) div q AS value")
            .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")).where(f"rank <= {top}"))


def audit(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of docs (lang, source, text).

    Part `pair` ranks the other sources of the language by distance, part `term` the terms that tell the source
    from its language. NULL lang, source and text are empty; a source without terms is compared as well, and a
    language with one source has no pairs. Repeated rows count as often as they occur, equal values go by item.
    """
    docs = docs.selectExpr(*[f"coalesce({name}, '') AS {name}" for name in ("lang", "source", "text")])
    kept = store(vocabulary(docs), "vocabulary")
    totals = kept.selectExpr("lang", "term", "inline(counts)").groupBy("lang", "source").agg(F.sum("n").alias("n_terms"))
    groups = store(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                   .join(kept.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left")
                   .selectExpr("lang", "source", "coalesce(n_terms, 0L) AS n_terms", "coalesce(vocabulary, 0L) AS vocabulary",
                               "sum(coalesce(n_terms, 0L)) OVER (PARTITION BY lang) AS lang_terms"), "source-totals")
    pairs = compare_sources(kept, groups).withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"))
    return pairs.withColumn("part", F.lit("pair")).unionByName(telling_terms(kept, groups).withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabulary of every source with the other sources of its language and with the language."""
    return audit(read_documents(spark, data_dir))
