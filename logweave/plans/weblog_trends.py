"""Access-log reports across levels, ranges and time: all subtotals at once, nested networks, unusual
hours, and the most requested resources of any span of days from stored daily summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import access_ts, exact_sum, long_or_zero, trim_ctl, url_without_query
from logweave.operators.weblog import DEFAULT_PROVINCE, with_province
from logweave.plans.weblog_reports import (
    _EFFECTIVE_PREFIXES_SQL,
    _PROVINCE_SQL,
    HOURLY_PV_BY_DOMAIN_SQL,
    _access_ts_sql,
    _ip_prefix_sql,
    _log,
    _long0_sql,
    _trim_sql,
    _url_without_query_sql,
    hourly_pv_by_domain,
)
from logweave.session import broadcast_if_small, new_work_dir
from logweave.sources.tables import read_table

LEVELS = ["domain", "province", "day"]


def traffic_at_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and traffic for every combination of site, province and day, and in total.

    The by_ columns name the level, so a NULL that is a value (no site, no readable time) is told apart from
    a subtotal. The log is read and summed once; the levels are formed from its finest groups.
    """
    log = _log(spark, data_dir).select("ip", "domain", "traffic", "access_time")
    finest = with_province(log, read_table(spark, data_dir, "ip_prefixes")).groupBy(
        trim_ctl("domain").alias("domain"), "province", F.to_date(access_ts("access_time")).alias("day")
    ).agg(F.count("*").alias("pv"), exact_sum(long_or_zero("traffic")).alias("traffic"))
    return finest.cube(*LEVELS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in LEVELS], F.sum("pv").alias("pv"), exact_sum("traffic").alias("total_traffic")
    ).select(*[f"by_{c}" for c in LEVELS], *LEVELS, "pv", "total_traffic")


TRAFFIC_AT_ALL_LEVELS_SQL = f"""
SELECT grouping(domain) = 0 AS by_domain, grouping(province) = 0 AS by_province, grouping(day) = 0 AS by_day,
       domain, province, day, count(*) AS pv, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM (SELECT {_trim_sql('l.domain')} AS domain, {_PROVINCE_SQL} AS province, CAST({_access_ts_sql('l.access_time')} AS DATE) AS day,
             {_long0_sql('l.traffic')} AS traffic
      FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix)
GROUP BY CUBE (domain, province, day) HAVING count(*) > 0
"""


# ---------------------------------------------------------------------------------------------
# Nested networks.

def address_number(address: str) -> str:
    """SQL for the number of an IPv4 address, NULL for anything else."""
    parts = f"split({address}, '[.]')"
    number = " + ".join(f"{256 ** (3 - i)}L * int(get({parts}, {i}))" for i in range(4))
    return f"""if({address} RLIKE '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}\\\\z' AND NOT exists({parts}, x -> try_cast(x AS int) > 255), {number}, NULL)"""


def range_of_address(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """addresses (number) with entry_no and province of the smallest range that holds it, the latest if equal.

    A range lies in at most two bins of the next power of two above its size. Addresses look up their bin at each
    size that occurs, so ranges of any nesting are found by equality, without comparing every address with every range.
    """
    sized = ranges.selectExpr("entry_no", "province", f"{address_number('first_ip')} AS low", f"{address_number('last_ip')} AS high").where(
        "low <= high").withColumn("bits", F.expr("if(low = high, 0, length(bin(high - low)))"))
    binned = sized.withColumn("bin", F.expr("explode(sequence(shiftright(low, bits), shiftright(high, bits)))"))
    bits = [row.bits for row in sized.select("bits").distinct().collect()]  # at most 33
    keys = addresses.select("number", F.explode(F.array(*map(F.lit, bits)).cast("array<int>")).alias("bits")).withColumn(
        "bin", F.expr("shiftright(number, bits)"))
    lookup = broadcast_if_small(binned, bound=ranges.unionAll(ranges))
    return keys.join(lookup, ["bits", "bin"]).where("number BETWEEN low AND high").groupBy("number").agg(
        F.min_by(F.struct("entry_no", "province"), F.struct(F.expr("high - low"), -F.col("entry_no"))).alias("found")
    ).select("number", "found.*")


def traffic_by_ip_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and traffic per listed address range; rows outside all ranges form one group.

    Each distinct address is looked up once.
    """
    clients = _log(spark, data_dir).groupBy(trim_ctl("ip").alias("ip")).agg(
        F.count("*").alias("pv"), exact_sum(long_or_zero("traffic")).alias("traffic")
    ).groupBy(F.expr(address_number("ip")).alias("number")).agg(F.sum("pv").alias("pv"), exact_sum("traffic").alias("traffic"))
    found = range_of_address(clients.where("number IS NOT NULL"), read_table(spark, data_dir, "ip_ranges"))
    return clients.join(found, "number", "left").groupBy("entry_no").agg(
        F.coalesce(F.first("province"), F.lit(DEFAULT_PROVINCE)).alias("province"), F.sum("pv").alias("pv"),
        exact_sum("traffic").alias("total_traffic"))


def _address_number_sql(address: str) -> str:
    parts = f"string_split({address}, '.')"
    number = " + ".join(f"{256 ** (3 - i)} * TRY_CAST({parts}[{i + 1}] AS BIGINT)" for i in range(4))
    small = " AND ".join(f"TRY_CAST({parts}[{i}] AS BIGINT) <= 255" for i in range(1, 5))
    return f"CASE WHEN regexp_full_match({address}, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}') AND {small} THEN {number} END"


TRAFFIC_BY_IP_RANGE_SQL = f"""
WITH r AS (SELECT entry_no, province, {_address_number_sql('first_ip')} AS low, {_address_number_sql('last_ip')} AS high FROM ip_ranges),
     l AS (SELECT {_address_number_sql(_trim_sql('ip'))} AS number, {_long0_sql('traffic')} AS traffic FROM access_log),
     f AS (SELECT number, arg_min(entry_no, (high - low) * 1000000 - entry_no) AS entry_no
           FROM (SELECT DISTINCT number FROM l) JOIN r ON number BETWEEN low AND high GROUP BY 1)
SELECT f.entry_no, coalesce(any_value(r.province), '{DEFAULT_PROVINCE}') AS province, count(*) AS pv, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM l LEFT JOIN f ON l.number = f.number LEFT JOIN r ON f.entry_no = r.entry_no GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Unusual hours.

def median(values: str) -> str:
    """SQL for the median of a sorted array of numbers."""
    return f"(get({values}, (size({values}) - 1) div 2) + get({values}, size({values}) div 2)) / 2D"


def unusual_hours(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """Hours whose page views are more than `limit` spreads away from the site's median at that weekday and hour.

    The spread is the median distance from the median, at least 1. Hours without rows count as 0. They are
    filled in only where a site has rows at that weekday and hour; elsewhere all hours are alike.
    """
    pv = hourly_pv_by_domain(spark, data_dir).withColumn("slot", F.expr("weekday(hour) * 24 + hour(hour)"))
    span = pv.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    calendar = span.where("first IS NOT NULL").selectExpr("explode(sequence(first, last, INTERVAL 1 HOUR)) AS hour").groupBy(
        F.expr("weekday(hour) * 24 + hour(hour)").alias("slot")).agg(F.array_sort(F.collect_list("hour")).alias("hours"))
    slots = pv.groupBy("domain", "slot").agg(F.map_from_entries(F.collect_list(F.struct("hour", "pv"))).alias("seen"))
    # 168 slots at most, each with one hour a week.
    filled = slots.join(F.broadcast(calendar), "slot").withColumn("pvs", F.expr("transform(hours, h -> coalesce(seen[h], 0L))"))
    usual = filled.withColumn("sorted", F.array_sort("pvs")).withColumn("usual_pv", F.expr(median("sorted")))
    spread = usual.withColumn("apart", F.expr("array_sort(transform(pvs, x -> abs(x - usual_pv)))")).withColumn("spread", F.expr(median("apart")))
    return spread.selectExpr("domain", "usual_pv", "spread", "inline(arrays_zip(hours, pvs))").where(
        f"abs(pvs - usual_pv) > {limit}D * greatest(spread, 1D)").selectExpr("domain", "hours AS hour", "pvs AS pv", "usual_pv", "spread")


UNUSUAL_HOURS_SQL = f"""
WITH p AS ({HOURLY_PV_BY_DOMAIN_SQL}),
     grid AS (SELECT d.domain, h.hour FROM (SELECT DISTINCT domain FROM p) d,
              (SELECT unnest(generate_series((SELECT min(hour) FROM p), (SELECT max(hour) FROM p), INTERVAL 1 HOUR)) AS hour) h),
     g AS (SELECT grid.domain, grid.hour, coalesce(p.pv, 0) AS pv, dayofweek(grid.hour) * 24 + hour(grid.hour) AS slot
           FROM grid LEFT JOIN p ON grid.domain IS NOT DISTINCT FROM p.domain AND grid.hour = p.hour),
     m AS (SELECT *, median(pv) OVER (PARTITION BY domain, slot) AS usual_pv FROM g)
SELECT domain, hour, pv, usual_pv, spread FROM (
  SELECT *, median(abs(pv - usual_pv)) OVER (PARTITION BY domain, slot) AS spread FROM m)
WHERE abs(pv - usual_pv) > 5 * greatest(spread, 1)
"""


# ---------------------------------------------------------------------------------------------
# Resources of any span of days from daily summaries.

TRACKED = 20_000  # resources a summary keeps; its counts are off by less than 4 / TRACKED of its rows
SUMMARY = "day date, requests bigint, sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"


def store_daily_resources(log: DataFrame, folder: str) -> None:
    """Write one summary per day: its rows and a sketch of its most requested resources.

    A sketch has a fixed size, however many resources a day has, and sketches of several days merge into one.
    """
    rows = log.select(F.to_date(access_ts("access_time")).alias("day"), url_without_query("url").alias("resource"))
    rows.where("day IS NOT NULL AND resource IS NOT NULL").groupBy("day").agg(
        F.count("*").alias("requests"), F.expr(f"approx_top_k_accumulate(resource, {TRACKED})").alias("sketch")
    ).write.parquet(folder)


def most_requested_of_days(summaries: DataFrame, k: int = 3) -> DataFrame:
    """(span, rank, resource, hits, requests): the k leading resources of the summaries that share a `span`."""
    merged = summaries.groupBy("span").agg(F.sum("requests").alias("requests"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    # More than k are looked at, so that equal counts go by name.
    leading = merged.selectExpr("span", "requests", f"approx_top_k_estimate(sketch, {min(TRACKED, 100 * k)}) AS items")
    ordered = f"slice(array_sort(transform(items, x -> struct(-x.count AS n, x.item AS resource))), 1, {k})"
    return leading.selectExpr("span", "requests", f"posexplode({ordered}) AS (place, x)").selectExpr(
        "span", "place + 1 AS rank", "x.resource", "-x.n AS hits", "requests")


def resources_between(spark: SparkSession, folder: str, first: datetime.date, last: datetime.date, k: int = 3) -> DataFrame:
    """The k most requested resources from `first` to `last`, both included, without reading the log."""
    days = spark.read.schema(SUMMARY).parquet(folder).where(F.col("day").between(F.lit(first), F.lit(last)))
    return most_requested_of_days(days.withColumn("span", F.lit(1)), k).drop("span")


def top_resources_trailing_week(spark: SparkSession, data_dir: str, days: int = 7, k: int = 3) -> DataFrame:
    """The k most requested resources of the `days` days that end on each day with rows."""
    folder = f"{new_work_dir(spark, 'daily-resources')}/summaries"
    store_daily_resources(_log(spark, data_dir), folder)
    summaries = spark.read.schema(SUMMARY).parquet(folder)
    ends = summaries.select(F.col("day").alias("span"))
    spans = summaries.withColumn("span", F.explode(F.expr(f"sequence(day, date_add(day, {days - 1}))"))).join(ends, "span")
    return most_requested_of_days(spans, k).withColumnRenamed("span", "day")


TOP_RESOURCES_TRAILING_WEEK_SQL = f"""
WITH r AS (SELECT CAST({_access_ts_sql('access_time')} AS DATE) AS day, {_url_without_query_sql('url')} AS resource FROM access_log),
     c AS (SELECT day, resource, count(*) AS n FROM r WHERE day IS NOT NULL AND resource IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT d.day, c.resource, CAST(sum(c.n) AS BIGINT) AS hits FROM (SELECT DISTINCT day FROM c) d JOIN c ON c.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, resource) AS INTEGER) AS rank, resource, hits,
       CAST(sum(hits) OVER (PARTITION BY day) AS BIGINT) AS requests
FROM w QUALIFY rank <= 3
"""
