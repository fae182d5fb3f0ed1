"""Reports over `visitor_clicks`, the page views of visitors recognised by a cookie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import visits
from logweave.sources.tables import read_table


def frequent_page_paths(spark: SparkSession, data_dir: str, least_visits: int = 3, least_share: float = 0.01) -> DataFrame:
    """Typical paths through each site: pages that many visits open one after the other."""
    return visits.frequent_paths(visits.visit_steps(read_table(spark, data_dir, "visitor_clicks")), least_visits, least_share)


def page_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each page of a site is in the moves that visitors make from page to page."""
    return visits.page_ranks(visits.visit_steps(read_table(spark, data_dir, "visitor_clicks")))


def site_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors each pair of sites has in common."""
    return visits.audience_overlap(read_table(spark, data_dir, "visitor_clicks"))


SITE_AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT domain, visitor FROM visitor_clicks WHERE domain IS NOT NULL AND visitor IS NOT NULL),
     n AS (SELECT domain, count(*) AS n FROM a GROUP BY 1)
SELECT site_a, site_b, common, na.n + nb.n - common AS either
FROM (SELECT x.domain AS site_a, y.domain AS site_b, count(*) AS common FROM a x JOIN a y ON x.visitor = y.visitor AND x.domain < y.domain GROUP BY 1, 2)
JOIN n na ON na.domain = site_a JOIN n nb ON nb.domain = site_b
"""
