"""The operators as stages of a corpus pipeline: documents in, the documents that remain out.

Each stage takes (spark, docs, data_dir), works on every row of docs (doc_id, text and any other columns)
and returns the same columns, but for the last, which returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontamination, importance, near_duplicates, packing, pii
from logweave.llm.common import drop_rows, store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return drop_rows(docs, importance.resample(docs.select("doc_id", "text"), labels).where("NOT kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    groups = store(near_duplicates.near_duplicates(docs.select("doc_id", "text")), "duplicate-groups")
    left = drop_rows(docs, groups.where("NOT kept"))
    # Rows that share the smallest id of their group are repeats of each other.
    repeated = store(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    return left.join(repeated, left.doc_id.eqNullSafe(repeated.doc_id), "left_anti").unionByName(
        left.join(repeated, left.doc_id.eqNullSafe(repeated.doc_id), "left_semi").dropDuplicates(["doc_id"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark window."""
    bench = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    phrases = store(decontamination.phrases_of(bench, "item_id", "text"), "phrases")
    keyed = docs.selectExpr("struct(doc_id, xxhash64(text) AS text_hash) AS doc_id", "text")
    return drop_rows(docs, decontamination.match_phrases(keyed, phrases).where("n_hit > 0").select("doc_id.*"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; each piece carries its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(store(packing.tokenize(docs, path, keep_ids=True), "pieces"))
