"""Visits, interest lists and word counts on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators.words import tokens, word_count


def test_page_views_per_visitor_and_day(spark):
    rows = ([("2018-09-04", "G301")] * 7 + [("2018-09-04", "G302")] * 2
            + [("2018-09-04", "G303")] * 2 + [("2018-09-04", "G311")] + [("2018-09-04", None)])
    visits = spark.createDataFrame(rows, "visit_date string, visitor string")
    pv = visits.groupBy("visit_date", "visitor").agg(F.count("visitor").alias("pv"))
    got = {r["visitor"]: r["pv"] for r in pv.collect()}
    assert got == {"G301": 7, "G302": 2, "G303": 2, "G311": 1, None: 0}


def test_word_count_keeps_case_and_empty_words(spark):
    lines = spark.createDataFrame([("Scala  scala",), ("",), ("   ",), ("c++ node.js",)], "line string")
    got = {r["word"]: r["count"] for r in word_count(lines, "line", " ").collect()}
    assert got == {"Scala": 1, "scala": 1, "": 2, "c++": 1, "node.js": 1}
    assert tokens(lines, "line", " ").count() == 6


def test_likes_num_is_callable_from_sql(spark):
    from logweave.plans.analytics import register_likes_sql

    likes = spark.createDataFrame(
        [("a", "a,b,c"), ("b", "a"), ("c", "a,,b"), ("d", "a,b,,"), ("e", ",,"), ("f", ""), ("g", None)],
        "name string, likes string",
    )
    register_likes_sql(spark, likes, view="likes_test")
    got = dict(spark.sql("SELECT name, likes_num(likes) FROM likes_test").collect())
    assert got == {"a": 3, "b": 1, "c": 3, "d": 2, "e": 0, "f": 1, "g": None}
