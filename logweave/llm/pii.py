"""Personal data and secrets: fixed patterns as seeds, then bootstrapped contextual extraction.

Addresses, card and phone numbers follow fixed shapes. Other identifiers (keys, account codes) do not,
but they stand in telling contexts. The seeds found by shape score the words in front of them; contexts
that mostly introduce known identifiers become trusted, and trusted contexts reveal identifiers of
unknown shape. Scores pass back and forth between contexts and identifiers a few times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import read_documents, sql_text, store

# Kinds in the order that breaks ties between spans with one start. Possessive quantifiers keep long
# runs linear; a run is entered at its beginning or where the previous match ended. Patterns pass over what
# can't count, such as years and prices, since every match costs far more than the search for it.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Characters that every match of a kind holds; texts without them are not searched for it.
HOLDS = {"email": "@", "phone": "+"}
KEY_SEED = r"^[0-9a-f]{32,}$"
# A candidate is a whole run of 8 or more identifier characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{8,}+"

ROUNDS = 3
MIN_SUPPORT = 3
TRUST = 0.6

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_DIGITS = "regexp_replace(s.m, '[^0-9]', '')"
_VALID = {
    "email": "true",
    "ip": f"s.m RLIKE {sql_text(f'^{_BYTE}(?:[.]{_BYTE}){{3}}$')}",
    "card": f"""char_length({_DIGITS}) BETWEEN 14 AND 19 AND aggregate(
        transform(split(reverse({_DIGITS}), ''), (c, i) -> coalesce(try_cast(c AS int), 0) * (1 + i % 2)),
        0, (a, x) -> a + if(x > 9, x - 9, x)) % 10 = 0""",
    "phone": f"char_length({_DIGITS}) BETWEEN 10 AND 15",
}


def matches(text: str, pattern: str, holds: str = "") -> str:
    """SQL for all leftmost, non-overlapping matches as array<struct<b, e, m>> (code points, end exclusive).

    The gaps between matches come from splitting at the same pattern, so positions are running sums.
    `holds` names characters that no match lacks.
    """
    p = sql_text(pattern)
    return f"""aggregate(
        transform(array(if(contains({text}, {sql_text(holds)}), regexp_extract_all({text}, {p}, 0), array())), ms ->
          zip_with(ms, if(size(ms) = 0, array(), slice(split({text}, {p}), 1, size(ms))),
                   (m, g) -> struct(m AS m, char_length(g) AS gap, char_length(m) AS len)))[0],
        struct(0 AS at, cast(array() AS array<struct<b: int, e: int, m: string>>) AS found),
        (a, x) -> struct(a.at + x.gap + x.len AS at,
                         concat(a.found, array(struct(a.at + x.gap AS b, a.at + x.gap + x.len AS e, x.m AS m))) AS found),
        a -> a.found)"""


def base_spans(text: str) -> str:
    """SQL for the spans of fixed shape: array<struct<b, k, kind, e>> by start, then kind."""
    parts = [f"transform(filter({matches(text, p, HOLDS.get(kind, ''))}, s -> {_VALID[kind]}), s -> struct(s.b AS b, {k} AS k, '{kind}' AS kind, s.e AS e))"
             for k, (kind, p) in enumerate(KINDS.items())]
    return f"array_sort(concat({', '.join(parts)}))"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its key, its base spans, and its candidates with the two words before each."""
    t = "t"
    context = "array_join(slice(reverse(split(trim(lower(substring(t, greatest(s.b - 40, 0) + 1, least(s.b, 40)))), '[^\\\\p{L}=:]+')), 1, 3), ' ')"
    return (docs.selectExpr(f"`{id_col}` AS id", f"coalesce(`{text_col}`, '') AS t")
            .selectExpr("id", "xxhash64(t) AS text_hash", f"{base_spans(t)} AS base",
                        f"transform({matches(t, CANDIDATE)}, "
                        f"s -> struct(s.b AS b, s.e AS e, s.m AS value, {context} AS context)) AS candidates"))


def trusted_contexts(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts whose identifiers are mostly known or themselves in trusted contexts.

    edges: distinct (context, value, seed). A context's score is the mean score of its values, zero below
    the least support; a value's score is 1 for seeds, else the best score among its contexts.
    """
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg(
            F.expr(f"if(count(*) >= {MIN_SUPPORT}, avg(score), 0D)").alias("context_score")).where("context_score > 0")
        values = (edges.join(contexts, "context").groupBy("value").agg(F.max("context_score").alias("value_score")))
        scored = store(edges.join(values, "value", "left").selectExpr(
            "context", "value", "seed", "if(seed, 1D, coalesce(value_score, 0D)) AS score"), "pii-scores")
    return (scored.groupBy("context").agg(F.avg("score").alias("confidence"), F.count("*").alias("support"))
            .where(f"support >= {MIN_SUPPORT} AND confidence >= {TRUST}"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, base, spans): spans are the base ones plus identifiers found by context (kind key).

    Repeated rows give one row; join on id and the text's hash.
    """
    scanned = store(scan(docs, id_col, text_col), "pii-scan")
    mentions = scanned.selectExpr("id", "text_hash", "base", "inline(candidates)").selectExpr(
        "id", "text_hash", "b", "e", "value", "context",
        f"value RLIKE {sql_text(KEY_SEED)} OR exists(base, s -> s.b < e AND b < s.e) AS seed",
        "exists(base, s -> s.b < e AND b < s.e) AS in_base")
    edges = store(mentions.where("context != ''").groupBy("context", "value").agg(F.max("seed").alias("seed")), "pii-edges")
    found = (mentions.where("NOT in_base")
             .join(trusted_contexts(edges).select("context", F.lit(True).alias("trusted")), "context", "left")
             .where(f"trusted OR value RLIKE {sql_text(KEY_SEED)}")
             .groupBy("id", "text_hash")
             .agg(F.collect_set(F.expr(f"struct(b, {len(KINDS)} AS k, 'key' AS kind, e)")).alias("more")))
    return (scanned.select("id", "text_hash", "base").distinct().alias("a")
            .join(found.alias("f"), F.expr("a.id <=> f.id AND a.text_hash = f.text_hash"), "left")
            .selectExpr("a.id", "a.text_hash", "base", "array_sort(concat(base, coalesce(more, array()))) AS spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; other columns and NULL texts stay as they are."""
    found = find_spans(docs, id_col, text_col).where("size(spans) > 0").select(
        F.col("id").alias("span_id"), F.col("text_hash").alias("span_hash"), F.col("spans").alias("span_list"))
    t = f"`{text_col}`"
    redacted = f"""if(span_list IS NULL, {t}, aggregate(span_list, struct('' AS out, 0 AS upto),
      (a, s) -> if(s.b < a.upto, struct(a.out AS out, greatest(a.upto, s.e) AS upto),
                   struct(concat(a.out, substring({t}, a.upto + 1, s.b - a.upto), '<', s.kind, '>') AS out, s.e AS upto)),
      a -> concat(a.out, substring({t}, a.upto + 1))))"""
    return (docs.join(found, F.expr(f"`{id_col}` <=> span_id AND xxhash64(coalesce({t}, '')) = span_hash"), "left")
            .withColumn(text_col, F.expr(redacted)).select(docs.columns))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document.

    Spans read kind:start:end in code points, end exclusive, ordered by start and then kind. A NULL text
    counts as empty. Rows that repeat both id and text come back as often as they occur.
    """
    docs = read_documents(spark, data_dir).selectExpr("doc_id", "xxhash64(coalesce(text, '')) AS h")
    found = find_spans(read_documents(spark, data_dir).select("doc_id", "text"))
    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.b, s.e)), ',')"
    return docs.join(found, F.expr("doc_id <=> id AND h = text_hash")).selectExpr(
        "doc_id", *[f"cast(size(filter(base, s -> s.kind = '{k}')) AS bigint) AS n_{k}" for k in KINDS],
        f"sha2({joined('base')}, 256) AS base_sha256", f"{joined('spans')} AS spans")
