"""Quality limits that follow the data."""

from __future__ import annotations

from logweave.llm.quality_rules import adaptive_limits, judge, text_measures


def test_lone_document_of_a_language_is_held_against_all_others(spark):
    calm = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, f"{calm} {i}", "en", "web") for i in range(300)] + [(300, calm.upper(), "xx", "web"), (301, calm, None, "web")]
    measured = text_measures(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in judge(measured, adaptive_limits(measured)).collect()}
    assert [i for i, k in kept.items() if not k] == [300]
