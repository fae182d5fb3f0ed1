"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    run(spark, "/data/corpus")

Stages run in order. Each one's result is written as Parquet under spark.checkpoint.dir and read again by
the next, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import stages
from logweave.llm.common import read_documents, store

STAGES = [
    ("quality classifier", stages.keep_good),
    ("near duplicates", stages.keep_distinct),
    ("benchmark decontamination", stages.keep_uncontaminated),
    ("personal data", stages.without_personal_data),
    ("packing", stages.packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to <data_dir>/documents.parquet and return the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
