"""Access-log reports over longer spans: client visits, blocked traffic by day, weekly traffic."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import access_ts, exact_sum, trim_ctl
from logweave.operators.weblog import flag_blocked
from logweave.plans.weblog_reports import (
    ACCESS_LOG_DAILY_INGEST_SQL,
    TRAFFIC_BY_DOMAIN_DAY_SQL,
    _access_ts_sql,
    _log,
    _trim_sql,
    ingest_access_log,
    read_ingested,
    traffic_by_domain_day,
)
from logweave.session import new_work_dir
from logweave.sources.tables import read_table


def client_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client over all sites; a longer pause than `gap_minutes` starts a new one.

    Two requests in one slot of `gap_minutes` always belong to the same visit, so only one row per
    client and slot is put in order, however busy the client. Rows without a readable time or
    address are left out.
    """
    gap = 60 * gap_minutes
    second = "86400L * datediff(ts, DATE'1970-01-01') + 3600 * hour(ts) + 60 * minute(ts) + int(second(ts))"
    requests = _log(spark, data_dir).select(
        trim_ctl("ip").alias("ip"), trim_ctl("domain").alias("domain"), access_ts("access_time").alias("ts")
    ).filter("length(ip) > 0 AND ts IS NOT NULL").withColumn("slot", F.expr(f"({second}) div {gap}"))
    client = Window.partitionBy("ip").orderBy("slot")
    slots = requests.groupBy("ip", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    pause = F.col("first") - F.lag("last").over(client)
    starts = F.when(pause <= F.expr(f"INTERVAL '{gap}' SECOND"), None).otherwise(F.col("first"))
    slots = slots.withColumn("starts", starts).select(
        "ip", "slot", "last", F.last("starts", ignorenulls=True).over(client).alias("session_start")
    )
    # Times come from the slots alone, so the rows per site, by far the most, carry only their number.
    visited = requests.groupBy("ip", "slot", "domain").agg(F.count(F.lit(1)).alias("pv"))
    return visited.join(slots, ["ip", "slot"]).groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("pv").alias("pv"), F.countDistinct("domain").alias("sites")
    )


CLIENT_SESSIONS_SQL = f"""
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pv, count(DISTINCT domain) AS sites
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ts) AS session
  FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
        FROM (SELECT {_trim_sql('ip')} AS ip, {_trim_sql('domain')} AS domain, {_access_ts_sql('access_time')} AS ts FROM access_log)
        WHERE length(ip) > 0 AND ts IS NOT NULL))
GROUP BY ip, session
"""


def blocked_traffic_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the blocklist removes: page views and traffic per day and blocked site, with their shares.

    Shares are of all rows of the day. Rows without a readable time form the day NULL; a day whose
    traffic sums to 0 has no traffic share.
    """
    sites = traffic_by_domain_day(spark, data_dir)
    days = sites.groupBy(F.col("day").alias("of_day")).agg(
        F.sum("rows").alias("day_rows"), exact_sum("total_traffic").alias("day_traffic")
    )
    blocked = flag_blocked(sites, read_table(spark, data_dir, "blocklist")).filter("blocked")
    return blocked.join(days, F.col("day").eqNullSafe(F.col("of_day"))).select(
        "day", "domain", F.col("rows").alias("pv"), "total_traffic",
        (F.col("rows") / F.col("day_rows")).alias("pv_share"),
        F.try_divide("total_traffic", "day_traffic").alias("traffic_share"),
    )


BLOCKED_TRAFFIC_SHARE_BY_DAY_SQL = f"""
SELECT day, domain, rows AS pv, total_traffic, rows / day_rows AS pv_share,
       CASE WHEN day_traffic <> 0 THEN total_traffic / day_traffic END AS traffic_share
FROM (SELECT *, sum(rows) OVER (PARTITION BY day) AS day_rows, sum(total_traffic) OVER (PARTITION BY day) AS day_traffic
      FROM ({TRAFFIC_BY_DOMAIN_DAY_SQL}))
WHERE domain IN (SELECT domain FROM blocklist WHERE blocked)
"""


def weekly_traffic(spark: SparkSession, root: str, first_week: datetime.date | None = None,
                   last_week: datetime.date | None = None) -> DataFrame:
    """Rows and traffic per site and week (Monday to Sunday) of a dataset that the daily ingest stored.

    first_week and last_week are Mondays, both included; only the day folders between them are read.
    """
    for week in (first_week, last_week):
        if week is not None and week.weekday() != 0:
            raise ValueError(f"a week is named by its Monday, not {week}")
    rows = read_ingested(spark, root)
    if first_week is not None:
        rows = rows.filter(F.col("day") >= F.lit(first_week))
    if last_week is not None:
        rows = rows.filter(F.col("day") < F.lit(last_week + datetime.timedelta(days=7)))
    return rows.groupBy("domain", F.trunc("day", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("traffic").alias("total_traffic")
    )


def traffic_by_domain_weekly_rollup(spark: SparkSession, data_dir: str, first_week: datetime.date | None = None,
                                    last_week: datetime.date | None = None) -> DataFrame:
    """Load the log into its daily dataset and sum that by site and week."""
    root = new_work_dir(spark, "weekly-rollup")
    ingest_access_log(_log(spark, data_dir), read_table(spark, data_dir, "ip_prefixes"), root)
    return weekly_traffic(spark, root, first_week, last_week)


TRAFFIC_BY_DOMAIN_WEEKLY_ROLLUP_SQL = f"""
SELECT domain, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS rows, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM ({ACCESS_LOG_DAILY_INGEST_SQL}) GROUP BY 1, 2
"""
