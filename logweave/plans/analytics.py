"""Small analytics: page views and unique visitors, interest lists, and word counts.

The likes report is written in SQL text against a registered view and a SQL function, the way an
analyst would query it; the others use the DataFrame API. Both produce the same Catalyst plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import approx_distinct
from logweave.operators.common import register_sql
from logweave.operators.ranking import order_by_metric, top_k
from logweave.operators.words import tokens, word_count as count_words
from logweave.sources.tables import read_table


# ---------------------------------------------------------------------------------------------
# Visits.

def pv_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per (visit date, visitor) as written; a NULL visitor group counts 0."""
    visits = read_table(spark, data_dir, "visits")
    pv = visits.groupBy("visit_date", "visitor").agg(F.count("visitor").alias("pv"))
    return order_by_metric(pv, "pv", ["visit_date", "visitor"])


PV_BY_USER_DAY_SQL = """
SELECT visit_date, visitor, count(visitor) AS pv FROM visits GROUP BY 1, 2 ORDER BY pv DESC
"""


def uv_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per visit date."""
    visits = read_table(spark, data_dir, "visits")
    return visits.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("visitor").alias("uv")
    )


UV_BY_DAY_SQL = """
SELECT visit_date, count(*) AS pv, count(DISTINCT visitor) AS uv FROM visits GROUP BY 1
"""


def approx_uv_by_day(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct visitors per day from mergeable HLL sketches (one pass, no shuffle of
    visitor lists; exact for small days)."""
    visits = read_table(spark, data_dir, "visits")
    return visits.groupBy("visit_date").agg(
        approx_distinct("visitor", lg_config_k).alias("approx_uv")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day.

    Only distinct (visitor, day) pairs are put in groups, so a visitor has at most one row a day.
    Rows without a visitor or a valid date are left out.
    """
    day = F.translate("visit_date", "/", "-")
    seen = read_table(spark, data_dir, "visits").select(
        "visitor", F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date")).alias("day")
    ).filter("visitor IS NOT NULL AND day IS NOT NULL").distinct()
    cohorts = seen.withColumn("cohort_day", F.min("day").over(Window.partitionBy("visitor")))
    back = cohorts.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return back.withColumn("retention", F.col("visitors") / size)


VISITOR_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT visitor, TRY_CAST(replace(visit_date, '/', '-') AS DATE) AS day FROM visits
  WHERE visitor IS NOT NULL AND regexp_full_match(replace(visit_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
cohorts AS (SELECT visitor, min(day) AS cohort_day FROM seen GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS size FROM cohorts GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS visitors, count(*) / any_value(size) AS retention
FROM seen JOIN cohorts USING (visitor) JOIN sizes USING (cohort_day) WHERE day IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Interest lists.

LIKES_NUM_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION likes_num(likes STRING) RETURNS INT
RETURN CASE
  WHEN likes IS NULL THEN NULL
  WHEN length(likes) > 0 AND length(regexp_replace(likes, ',+\\\\z', '')) = 0 THEN 0
  ELSE size(split(regexp_replace(likes, ',+\\\\z', ''), ',', -1))
END
"""


def register_likes_sql(spark: SparkSession, likes: DataFrame, view: str = "likes") -> None:
    """Expose the likes table as a SQL view and likes_num(list) as a SQL function.

    likes_num counts the items of a comma-separated list like the JVM's String.split: empty items
    inside count, trailing empty items do not, '' is one item and ',,' none.
    """
    register_sql(spark, [LIKES_NUM_FUNCTION_SQL], **{view: likes})


def likes_num_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, likes and likes_num(likes) for every likes row, through SQL text."""
    register_likes_sql(spark, read_table(spark, data_dir, "likes"))
    return spark.sql("SELECT name, likes, likes_num(likes) AS likes_num FROM likes")


_LIKES_ITEMS_DUCK = """
CASE WHEN likes IS NULL THEN NULL
     WHEN length(likes) > 0 AND length(regexp_replace(likes, ',+$', '')) = 0 THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(likes, ',+$', ''), ',') END
"""

LIKES_NUM_SQL = f"""
SELECT name, likes, CAST(len({_LIKES_ITEMS_DUCK}) AS INTEGER) AS likes_num FROM likes
"""


def likes_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each interest appears over all lists (empty item included)."""
    likes = read_table(spark, data_dir, "likes")
    return (
        tokens(likes, "likes", ",", out_col="item")
        .groupBy("item").agg(F.count(F.lit(1)).alias("occurrences"))
    )


LIKES_ITEM_COUNTS_SQL = f"""
SELECT item, count(*) AS occurrences
FROM (SELECT unnest({_LIKES_ITEMS_DUCK}) AS item FROM likes WHERE likes IS NOT NULL) GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Word counts over text files.

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all lines, most frequent first."""
    lines = read_table(spark, data_dir, "word_files").select("line")
    return order_by_metric(count_words(lines, "line", " "), "count", ["word"])


_WORDS_DUCK = """
CASE WHEN length(line) > 0 AND length(regexp_replace(line, ' +$', '')) = 0 THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS_DUCK}) AS word FROM word_files)
GROUP BY 1 ORDER BY count DESC
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, count descending then word ascending, rank 1..k."""
    lines = read_table(spark, data_dir, "word_files").select("line")
    counts = count_words(lines, "line", " ")
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select(
        "word", "count", F.col("rank").cast("int").alias("rank")
    )


TOP_WORDS_SQL = f"""
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20
"""
