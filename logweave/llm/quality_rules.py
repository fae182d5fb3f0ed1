"""Quality rules whose thresholds follow the data: quantile sketches per language and source.

Fixed cut-offs suit one language or site and fail on the next. Here each rule's limit comes from a
mergeable quantile sketch of its own language and source; groups too small for one use the merged
sketch of their language, then that of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import read_documents, store

SPACE = r"[\\x20\\x09-\\x0D]"

# Shares in which higher is worse, and the least distance a limit keeps above its group's upper
# quartile, so that a group of perfectly even documents does not reject small deviations.
RULES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", 0.25),
    "shout_share": ("n_shouts / greatest(word_chars, 1)", 0.05),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.50),
}
FENCE = 3.0
MIN_GROUP = 200

# Words of 5-word windows that occur twice or more: windows are hashed, the repeated ones found by
# sorting, and the words they cover counted by walking the repeated positions in order.
_REPEATS = """
  transform(array(if(size(ws) < 5, cast(array() AS array<bigint>),
      transform(sequence(0, greatest(size(ws) - 5, 0)), i -> xxhash64(ws[i], ws[i+1], ws[i+2], ws[i+3], ws[i+4])))), hs ->
    if(size(array_distinct(hs)) = size(hs), 0L,
      transform(array(sort_array(transform(hs, (h, i) -> struct(h AS h, i AS i)))), s ->
        aggregate(
          sort_array(transform(filter(transform(s, (x, k) -> struct(x.i AS i,
              (k > 0 AND s[greatest(k-1, 0)].h = x.h) OR (k < size(s) - 1 AND s[least(k+1, size(s)-1)].h = x.h) AS twice)),
              x -> x.twice), x -> x.i)),
          struct(0L AS n, 0 AS upto),
          (a, i) -> struct(a.n + (i + 5 - greatest(a.upto, i)) AS n, i + 5 AS upto),
          a -> a.n))[0]))[0]
"""


def text_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of one text: words, their characters, symbols, repeated lines and words."""
    t = f"coalesce(`{text_col}`, '')"
    measures = f"""
      transform(array(filter(split({t}, '{SPACE}+'), w -> w != '')), ws -> struct(
        cast(size(ws) AS bigint) AS n_words,
        aggregate(ws, 0L, (a, w) -> a + char_length(w)) AS word_chars,
        {_REPEATS} AS n_repeat_words))[0]"""
    lines = f"""
      transform(array(filter(split({t}, '\\\\n'), l -> l RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')), ls -> struct(
        cast(size(ls) AS bigint) AS n_lines,
        cast(size(ls) - size(array_distinct(ls)) AS bigint) AS n_dup_lines))[0]"""
    return df.selectExpr(
        "*", f"{measures} AS words_of", f"{lines} AS lines_of",
        f"cast(regexp_count({t}, '[#*$%&|<>]') AS bigint) AS n_symbols",
        f"cast(regexp_count({t}, '\\\\p{{Lu}}') AS bigint) AS n_capitals",
        f"cast(char_length({t}) - char_length(replace({t}, '!', '')) AS bigint) AS n_shouts",
    ).selectExpr("* EXCEPT (words_of, lines_of)", "words_of.*", "lines_of.*")


def adaptive_limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One limit per rule, language and source: upper quartile plus a multiple of the quartile range.

    Sketches are built per language and source, stored, and merged for the language and then for everything.
    """
    sketches = [F.expr(f"kll_sketch_agg_double(cast({share} AS double))").alias(rule) for rule, (share, _) in RULES.items()]
    by_source = store(measured.groupBy(F.col(lang_col).alias("limit_lang"), F.col(source_col).alias("limit_source"))
                      .agg(F.count("*").alias("n"), *sketches), "quality-sketches")
    merged = [F.expr(f"kll_merge_agg_double({rule})").alias(rule) for rule in RULES]
    by_lang = store(by_source.groupBy("limit_lang").agg(F.sum("n").alias("n"), *merged), "language-sketches")
    overall = by_lang.agg(*merged)

    def limit(rule: str, least: float) -> str:
        sketch = f"if(s.n >= {MIN_GROUP}, s.{rule}, if(l.n >= {MIN_GROUP}, l.{rule}, o.{rule}))"
        low, high = (f"kll_sketch_get_quantile_double({sketch}, {q}D)" for q in (0.25, 0.75))
        return f"{high} + greatest({least}D, {FENCE}D * ({high} - {low})) AS {rule}_limit"

    return (by_source.alias("s").join(by_lang.alias("l"), F.expr("s.limit_lang <=> l.limit_lang")).crossJoin(F.broadcast(overall).alias("o"))
            .selectExpr("s.limit_lang", "s.limit_source", *[limit(rule, least) for rule, (_, least) in RULES.items()]))


def judge(measured: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add `base_failed` (too short or too repetitive) and `kept` (within every limit of its group)."""
    within = " AND ".join(f"{share} <= {rule}_limit" for rule, (share, _) in RULES.items())
    return (measured.join(limits, F.expr(f"`{lang_col}` <=> limit_lang AND `{source_col}` <=> limit_source"), "left")
            .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
            .withColumn("kept", F.expr(f"NOT base_failed AND {within}")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep those within the limits of their language and source.

    A NULL or empty text has no words, fails the base rule and is not kept. NULL languages and sources
    form groups of their own.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    measured = store(text_measures(docs).drop("text"), "quality-measures")
    return judge(measured, adaptive_limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "source", *[f"{rule}_limit" for rule in RULES])
