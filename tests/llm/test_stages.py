"""The corpus pipeline's stages."""

from __future__ import annotations

from logweave.llm import packing, stages


def test_packed_pieces_carry_their_token_ids(spark, monkeypatch):
    def tokenize(docs, path, keep_ids=False):
        return docs.selectExpr("doc_id", "0 AS start", "2 AS length", "1L AS ids_crc32", "2 AS doc_tokens", *["array(7, 8) AS ids"] * keep_ids)

    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    monkeypatch.setattr(packing, "tokenize", tokenize)
    rows = stages.packed(spark, spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), "").collect()
    assert [r.asDict().get("ids") for r in rows] == [[7, 8]]
