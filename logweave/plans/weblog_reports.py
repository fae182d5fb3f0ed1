"""Access-log reports: traffic, page views, provinces, top resources, quality and lookups.

Each report is a function of (spark, data_dir) that reads the `access_log` table (plus
`ip_prefixes` or `blocklist` where needed) from data_dir and returns a DataFrame. The raw log is a
headerless TSV with all-string fields, so the reports share one set of native parsing expressions
(logweave.functions) and never leave the JVM. Every SQL constant here states the same report in
DuckDB SQL over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import (
    access_ts,
    approx_distinct,
    exact_sum,
    float_literal_double,
    hour_of_file_name,
    is_valid_long,
    long_or_zero,
    normalize_access_time,
    strict_long,
    trim_ctl,
    url_path,
    url_without_query,
)
from logweave.operators.ranking import order_by_metric, top_k, top_n_per_group
from logweave.operators.weblog import (
    RAW_COLUMNS,
    distinct_log_rows,
    drop_blocked,
    effective_prefixes,
    flag_blocked,
    parse_access_log,
    resource_hits,
    traffic_totals,
    with_province,
)
from logweave.session import new_work_dir
from logweave.sinks.daily import load_files_by_day
from logweave.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


# DuckDB building blocks shared by the reference SQL below.
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_LONG0 = (
    "coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
    "THEN TRY_CAST({t} AS BIGINT) END, 0)"
)


def _trim_sql(c: str) -> str:
    return _TRIM.format(c)


def _long0_sql(c: str) -> str:
    return _LONG0.format(t=_trim_sql(c))


def _valid_long_sql(c: str) -> str:
    t = _trim_sql(c)
    return f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"


def _access_ts_sql(c: str) -> str:
    n = f"replace(replace(replace({c}, '/', '-'), '[', ''), ']', '')"
    return (
        f"CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST(try_strptime({n}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
    )


def _url_without_query_sql(c: str) -> str:
    t = _trim_sql(c)
    return f"split_part(regexp_replace({t}, 'https://', ''), '?', 1)"


def _url_path_sql(c: str) -> str:
    t = _trim_sql(c)
    no_scheme = f"regexp_replace({t}, '//', '')"
    return (
        f"CASE WHEN {t} IS NULL THEN NULL ELSE "
        f"coalesce(regexp_extract({no_scheme}, '^[^/?]*(/[^?]*)', 1), '') END"
    )


_PROVINCE_SQL = (
    "coalesce(p.province, '湖南')"
)
_EFFECTIVE_PREFIXES_SQL = (
    "(SELECT prefix, arg_max(province, entry_no) AS province, max(entry_no) AS entry_no "
    "FROM ip_prefixes GROUP BY prefix)"
)


def _ip_prefix_sql(c: str) -> str:
    t = _trim_sql(c)
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN strpos({t}, '.') = 0 THEN {t} "
        f"ELSE array_to_string(list_slice(string_split({t}, '.'), 1, 2), '.') END"
    )


# ---------------------------------------------------------------------------------------------
# Flagship: integer traffic per site.

def site_traffic(log: DataFrame) -> DataFrame:
    """Total integer traffic per trimmed site, largest first, site ascending on ties."""
    totals = log.groupBy(trim_ctl("domain").alias("domain")).agg(
        exact_sum(long_or_zero("traffic")).alias("total_traffic")
    )
    return order_by_metric(totals, "total_traffic", ["domain"])


def traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of every site in the data folder's log."""
    return site_traffic(_log(spark, data_dir))


TRAFFIC_BY_DOMAIN_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, CAST(sum({_long0_sql('traffic')}) AS BIGINT) AS total_traffic
FROM access_log GROUP BY 1 ORDER BY total_traffic DESC, domain ASC NULLS LAST
"""


def parse_access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with trimmed text fields and the integer traffic value."""
    return parse_access_log(_log(spark, data_dir))


PARSE_ACCESS_LOG_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, {_trim_sql('traffic')} AS traffic, {_trim_sql('url')} AS url,
       {_trim_sql('ip')} AS ip, {_trim_sql('access_time')} AS access_time, file_name,
       {_long0_sql('traffic')} AS traffic_long
FROM access_log
"""


def numeric_traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic summed as floating point: every value that reads as a JVM double counts."""
    log = _log(spark, data_dir)
    return log.groupBy(trim_ctl("domain").alias("domain")).agg(
        F.sum(float_literal_double("traffic")).alias("total_traffic")
    )


def _float_literal_sql(c: str) -> str:
    t = _trim_sql(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '(?i)[+-]?(nan|inf|infinity)') "
        f"THEN TRY_CAST(replace(lower({t}), 'infinity', 'inf') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?[df]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END"
    )


NUMERIC_TRAFFIC_BY_DOMAIN_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, sum({_float_literal_sql('traffic')}) AS total_traffic
FROM access_log GROUP BY 1
"""


def junk_traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per site and the share whose traffic is not a valid integer."""
    log = _log(spark, data_dir)
    junk = F.when(is_valid_long("traffic"), 0).otherwise(1)
    agg = log.groupBy(trim_ctl("domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(junk).cast("bigint").alias("junk_rows")
    )
    return agg.withColumn("junk_share", F.col("junk_rows") / F.col("rows"))


JUNK_TRAFFIC_BY_DOMAIN_SQL = f"""
SELECT domain, rows, junk_rows, junk_rows / rows AS junk_share FROM (
  SELECT {_trim_sql('domain')} AS domain, count(*) AS rows,
         CAST(sum(CASE WHEN {_valid_long_sql('traffic')} THEN 0 ELSE 1 END) AS BIGINT) AS junk_rows
  FROM access_log GROUP BY 1)
"""


# ---------------------------------------------------------------------------------------------
# Field-level lookups over distinct values.

def url_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of each distinct URL, as the core log report defines it."""
    urls = _log(spark, data_dir).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.withColumn("path", url_path("url"))


URL_PATH_SQL = f"""
SELECT url, {_url_path_sql('url')} AS path FROM (SELECT DISTINCT url FROM access_log WHERE url IS NOT NULL)
"""


def url_without_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and path of each distinct URL, without the https scheme and the query."""
    urls = _log(spark, data_dir).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.withColumn("resource", url_without_query("url"))


URL_WITHOUT_QUERY_SQL = f"""
SELECT url, {_url_without_query_sql('url')} AS resource
FROM (SELECT DISTINCT url FROM access_log WHERE url IS NOT NULL)
"""


def normalize_access_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct access time, normalized and read as a timestamp without zone."""
    times = (
        _log(spark, data_dir).select("access_time")
        .filter(F.col("access_time").isNotNull()).distinct()
    )
    return times.select(
        "access_time",
        normalize_access_time("access_time").alias("normalized"),
        access_ts("access_time").alias("access_ts"),
    )


NORMALIZE_ACCESS_TIME_SQL = f"""
SELECT access_time, replace(replace(replace(access_time, '/', '-'), '[', ''), ']', '') AS normalized,
       {_access_ts_sql('access_time')} AS access_ts
FROM (SELECT DISTINCT access_time FROM access_log WHERE access_time IS NOT NULL)
"""


def effective_ip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix-to-province lookup after later entries override earlier ones."""
    return effective_prefixes(read_table(spark, data_dir, "ip_prefixes")).select(
        "prefix", "province", "entry_no"
    )


EFFECTIVE_IP_PREFIXES_SQL = f"SELECT prefix, province, entry_no FROM {_EFFECTIVE_PREFIXES_SQL}"


def access_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct combination of the six log columns, NULL equal to NULL."""
    return distinct_log_rows(_log(spark, data_dir))


ACCESS_LOG_DEDUP_SQL = (
    "SELECT DISTINCT domain, traffic, url, ip, access_time, file_name FROM access_log"
)


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: rows, short rows, junk traffic, unreadable times, late rows and repeats.

    Row checks are sums. Rows are first counted per (file, day, hour of their own time) with
    partial aggregation, so the file's named hour is parsed once per group rather than once per
    row, and a row is late when its day and hour fall before that hour. Only the repeat count
    needs whole-row equality (NULL equal to NULL): the file's rows minus its distinct rows, from
    an exact distinct over the six columns that yields one count per file.
    """
    log = _log(spark, data_dir).select(*RAW_COLUMNS)
    ts = access_ts("access_time")
    short = F.greatest(*[F.col(c).isNull().cast("int") for c in RAW_COLUMNS[:5]])
    per_hour = log.select(
        "file_name", short.alias("short"), (~is_valid_long("traffic")).cast("int").alias("junk"),
        ts.alias("ts"),
    ).groupBy("file_name", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("short").alias("short"), F.sum("junk").alias("junk"),
    )
    row_hour = F.try_make_timestamp_ntz(
        F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)
    )
    late = F.coalesce(row_hour < hour_of_file_name("file_name"), F.lit(False))
    checks = per_hour.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        F.sum("short").cast("bigint").alias("short_rows"),
        F.sum("junk").cast("bigint").alias("junk_traffic"),
        F.sum(F.when(F.col("day").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("bad_time"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("bigint").alias("late_rows"),
    )
    distinct_rows = distinct_log_rows(log).groupBy(F.col("file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_distinct"))
    return checks.join(distinct_rows, F.col("file_name").eqNullSafe(F.col("_file"))).select(
        "file_name", "rows", "short_rows", "junk_traffic", "bad_time", "late_rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
    )


LOG_QUALITY_BY_FILE_SQL = f"""
WITH t AS (
  SELECT *, {_access_ts_sql('access_time')} AS ts,
         TRY_CAST(try_strptime(regexp_extract(file_name, '^access-([0-9]{{10}})-', 1), '%Y%m%d%H') AS TIMESTAMP) AS fh
  FROM access_log)
SELECT file_name, count(*) AS rows,
  CAST(sum(CASE WHEN domain IS NULL OR traffic IS NULL OR url IS NULL OR ip IS NULL OR access_time IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS short_rows,
  CAST(sum(CASE WHEN {_valid_long_sql('traffic')} THEN 0 ELSE 1 END) AS BIGINT) AS junk_traffic,
  CAST(sum(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_time,
  CAST(sum(CASE WHEN ts < fh THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT domain, traffic, url, ip, access_time, file_name FROM access_log) d WHERE d.file_name IS NOT DISTINCT FROM t.file_name) AS BIGINT) AS repeated_rows
FROM t GROUP BY file_name
"""


# ---------------------------------------------------------------------------------------------
# Blocklist.

def blocklist_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row, unchanged, plus whether its site is blocked."""
    return flag_blocked(_log(spark, data_dir).select(*RAW_COLUMNS),
                        read_table(spark, data_dir, "blocklist"))


_BLOCKED_SQL = "(SELECT DISTINCT domain FROM blocklist WHERE blocked AND domain IS NOT NULL)"

BLOCKLIST_FLAG_SQL = f"""
SELECT l.domain, l.traffic, l.url, l.ip, l.access_time, l.file_name, (b.domain IS NOT NULL) AS blocked
FROM access_log l LEFT JOIN {_BLOCKED_SQL} b ON {_trim_sql('l.domain')} = b.domain
"""


def blocklist_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose site is not blocked, unchanged, repeats kept."""
    return drop_blocked(_log(spark, data_dir).select(*RAW_COLUMNS),
                        read_table(spark, data_dir, "blocklist"))


BLOCKLIST_DROP_SQL = f"""
SELECT domain, traffic, url, ip, access_time, file_name FROM access_log l
WHERE NOT EXISTS (SELECT 1 FROM {_BLOCKED_SQL} b WHERE b.domain = {_trim_sql('l.domain')})
"""


def unblocked_traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer traffic per site after blocked sites are removed."""
    log = _log(spark, data_dir).select("domain", "traffic")
    kept = drop_blocked(log, read_table(spark, data_dir, "blocklist"))
    return kept.groupBy(trim_ctl("domain").alias("domain")).agg(
        exact_sum(long_or_zero("traffic")).alias("total_traffic")
    )


UNBLOCKED_TRAFFIC_BY_DOMAIN_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, CAST(sum({_long0_sql('traffic')}) AS BIGINT) AS total_traffic
FROM access_log l
WHERE NOT EXISTS (SELECT 1 FROM {_BLOCKED_SQL} b WHERE b.domain = {_trim_sql('l.domain')})
GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Provinces.

def access_log_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row, unchanged, plus the province of its client address."""
    return with_province(_log(spark, data_dir).select(*RAW_COLUMNS),
                         read_table(spark, data_dir, "ip_prefixes"))


ACCESS_LOG_WITH_PROVINCE_SQL = f"""
SELECT l.domain, l.traffic, l.url, l.ip, l.access_time, l.file_name, {_PROVINCE_SQL} AS province
FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
"""


def _province_log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return with_province(_log(spark, data_dir).select("ip", *cols),
                         read_table(spark, data_dir, "ip_prefixes"))


def pv_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per province, most first, province ascending on ties."""
    pv = _province_log(spark, data_dir).groupBy("province").agg(F.count(F.lit(1)).alias("pv"))
    return order_by_metric(pv, "pv", ["province"])


PV_BY_PROVINCE_SQL = f"""
SELECT {_PROVINCE_SQL} AS province, count(*) AS pv
FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
GROUP BY 1 ORDER BY pv DESC, province
"""


def most_viewed_provinces(log: DataFrame, prefixes: DataFrame, k: int = 40) -> DataFrame:
    """The k provinces with the most page views, with rank 1..k."""
    pv = with_province(log.select("ip"), prefixes).groupBy("province").agg(F.count(F.lit(1)).alias("pv"))
    return top_k(pv, [F.col("pv").desc(), F.col("province").asc()], k).select(
        "province", "pv", F.col("rank").cast("int").alias("rank")
    )


def top_provinces(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The most viewed provinces of the data folder's log."""
    return most_viewed_provinces(_log(spark, data_dir), read_table(spark, data_dir, "ip_prefixes"), k)


TOP_PROVINCES_SQL = f"""
SELECT province, pv, CAST(row_number() OVER (ORDER BY pv DESC, province) AS INTEGER) AS rank FROM (
  SELECT {_PROVINCE_SQL} AS province, count(*) AS pv
  FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
  GROUP BY 1) ORDER BY pv DESC, province LIMIT 40
"""


def traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and integer traffic per province."""
    logp = _province_log(spark, data_dir, "traffic").withColumn(
        "traffic_long", long_or_zero("traffic")
    )
    out = traffic_totals(logp, ["province"])
    return out.select("province", F.col("rows").alias("pv"), "total_traffic")


TRAFFIC_BY_PROVINCE_SQL = f"""
SELECT {_PROVINCE_SQL} AS province, count(*) AS pv, CAST(sum({_long0_sql('l.traffic')}) AS BIGINT) AS total_traffic
FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
GROUP BY 1
"""


def pv_by_province_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per province and trimmed site."""
    logp = _province_log(spark, data_dir, "domain")
    return logp.groupBy("province", trim_ctl("domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("pv")
    )


PV_BY_PROVINCE_DOMAIN_SQL = f"""
SELECT {_PROVINCE_SQL} AS province, {_trim_sql('l.domain')} AS domain, count(*) AS pv
FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Resources and rankings.

def resource_hits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (site, host-and-path resource)."""
    return resource_hits(_log(spark, data_dir), "host_path")


RESOURCE_HITS_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, {_url_without_query_sql('url')} AS resource, count(*) AS hits
FROM access_log GROUP BY 1, 2
"""


def top_resources_by_domain(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most requested host-and-path resources of each site, rank 1..n."""
    hits = resource_hits(_log(spark, data_dir), "host_path")
    ranked = top_n_per_group(
        hits, ["domain"], [F.col("hits").desc(), F.col("resource").asc_nulls_last()], n
    )
    return ranked.select("domain", F.col("rank").cast("int").alias("rank"), "resource", "hits")


TOP_RESOURCES_BY_DOMAIN_SQL = f"""
SELECT domain, rank, resource, hits FROM (
  SELECT domain, resource, hits,
         CAST(row_number() OVER (PARTITION BY domain ORDER BY hits DESC, resource ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT {_trim_sql('domain')} AS domain, {_url_without_query_sql('url')} AS resource, count(*) AS hits
        FROM access_log GROUP BY 1, 2))
WHERE rank <= 3
"""


def favourite_paths(log: DataFrame) -> DataFrame:
    """The single most requested path of each site (host and query ignored)."""
    hits = resource_hits(log, "path")
    ranked = top_n_per_group(
        hits, ["domain"], [F.col("hits").desc(), F.col("resource").asc_nulls_last()], 1
    )
    return ranked.select("domain", "resource", "hits")


def top_path_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requested path of every site in the data folder's log."""
    return favourite_paths(_log(spark, data_dir))


TOP_PATH_BY_DOMAIN_SQL = f"""
SELECT domain, resource, hits FROM (
  SELECT domain, resource, hits,
         row_number() OVER (PARTITION BY domain ORDER BY hits DESC, resource ASC NULLS LAST) AS rn
  FROM (SELECT {_trim_sql('domain')} AS domain, {_url_path_sql('url')} AS resource, count(*) AS hits
        FROM access_log GROUP BY 1, 2))
WHERE rn = 1
"""


def most_requested(log: DataFrame, k: int = 1) -> DataFrame:
    """The k most requested host-and-path resources over all sites."""
    hits = (
        log.select(url_without_query("url").alias("resource"))
        .groupBy("resource").agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_k(hits, [F.col("hits").desc(), F.col("resource").asc_nulls_last()], k)
    return ranked.select("resource", "hits", F.col("rank").cast("int").alias("rank"))


def top_urls(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The most requested resources of the data folder's log."""
    return most_requested(_log(spark, data_dir), k)


TOP_URLS_SQL = f"""
SELECT resource, hits, CAST(row_number() OVER (ORDER BY hits DESC, resource ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {_url_without_query_sql('url')} AS resource, count(*) AS hits FROM access_log GROUP BY 1)
ORDER BY hits DESC, resource ASC NULLS LAST LIMIT 1
"""


# ---------------------------------------------------------------------------------------------
# Time-based and distinct-count reports.

def traffic_by_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and integer traffic per site and day of the row's own access time."""
    log = _log(spark, data_dir)
    return log.groupBy(
        trim_ctl("domain").alias("domain"), F.to_date(access_ts("access_time")).alias("day")
    ).agg(F.count(F.lit(1)).alias("rows"), exact_sum(long_or_zero("traffic")).alias("total_traffic"))


TRAFFIC_BY_DOMAIN_DAY_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, CAST({_access_ts_sql('access_time')} AS DATE) AS day,
       count(*) AS rows, CAST(sum({_long0_sql('traffic')}) AS BIGINT) AS total_traffic
FROM access_log GROUP BY 1, 2
"""


def hourly_pv_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per site and clock hour; rows without a readable time are left out.

    Rows are counted per (site, day, hour) from plain field extraction, and the hour timestamp
    (without zone) is built once per group instead of once per row.
    """
    log = _log(spark, data_dir).select(trim_ctl("domain").alias("domain"),
                                       access_ts("access_time").alias("_ts"))
    counts = (
        log.filter(F.col("_ts").isNotNull())
        .groupBy("domain", F.to_date("_ts").alias("_day"), F.hour("_ts").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    hour = F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                                F.col("_hour"), F.lit(0), F.lit(0))
    return counts.select("domain", hour.alias("hour"), "pv")


HOURLY_PV_BY_DOMAIN_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, date_trunc('hour', ts) AS hour, count(*) AS pv
FROM (SELECT *, {_access_ts_sql('access_time')} AS ts FROM access_log) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def distinct_ips_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct client addresses per site (NULL and empty addresses ignored)."""
    log = _log(spark, data_dir).select(
        trim_ctl("domain").alias("domain"), trim_ctl("ip").alias("ip")
    )
    ip = F.when(F.length("ip") > 0, F.col("ip"))
    return log.groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(ip).alias("distinct_ips")
    )


DISTINCT_IPS_BY_DOMAIN_SQL = f"""
SELECT {_trim_sql('domain')} AS domain, count(*) AS rows,
       count(DISTINCT CASE WHEN length({_trim_sql('ip')}) > 0 THEN {_trim_sql('ip')} END) AS distinct_ips
FROM access_log GROUP BY 1
"""


def approx_distinct_ips_by_domain(spark: SparkSession, data_dir: str,
                                  lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct client addresses per site from mergeable HLL sketches.

    Each task builds one sketch per site and sketches are merged after the shuffle, so a hot site
    costs a few kilobytes instead of its address list. Small sets stay in the sketch's exact
    coupon-list mode (a site with one address gives exactly 1); large ones have a relative
    standard error of about 1.04 / sqrt(2 ** lg_config_k), 1.6% by default.
    """
    log = _log(spark, data_dir).select(
        trim_ctl("domain").alias("domain"), trim_ctl("ip").alias("ip")
    )
    return log.groupBy("domain").agg(
        approx_distinct(F.when(F.length("ip") > 0, F.col("ip")), lg_config_k).alias("approx_ips")
    )


def approx_traffic_quantiles_by_domain(spark: SparkSession, data_dir: str,
                                       accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of valid integer traffic per site.

    percentile_approx keeps a bounded quantile summary per group and merges partial summaries,
    so a hot site never needs its values in one place. Its rank error is at most n / accuracy
    (0.1% by default); the summary size, and so the memory per site, grows with accuracy.
    """
    log = _log(spark, data_dir).select(
        trim_ctl("domain").alias("domain"), strict_long("traffic").alias("t")
    ).filter(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.95], accuracy)
    return (
        log.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("domain", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


# ---------------------------------------------------------------------------------------------
# Daily ingest and the report runner.

INGEST_COLUMNS = ["file_name", "domain", "traffic", "traffic_valid", "url", "resource", "ip",
                  "province", "access_ts", "day"]


def classify_log_rows(log: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Typed log rows with a quarantine reason (NULL for good rows); repeated rows load once.

    A row is good when its trimmed domain is non-empty and its access time reads as a timestamp.
    """
    typed = with_province(distinct_log_rows(log), prefixes).select(
        "file_name",
        trim_ctl("domain").alias("domain"),
        long_or_zero("traffic").alias("traffic"),
        is_valid_long("traffic").alias("traffic_valid"),
        trim_ctl("url").alias("url"),
        url_without_query("url").alias("resource"),
        trim_ctl("ip").alias("ip"),
        "province",
        access_ts("access_time").alias("access_ts"),
        F.col("domain").alias("raw_domain"), F.col("traffic").alias("raw_traffic"),
        F.col("url").alias("raw_url"), F.col("ip").alias("raw_ip"),
        F.col("access_time").alias("raw_access_time"),
    )
    reason = (
        F.when(F.coalesce(F.length("domain"), F.lit(0)) == 0, F.lit("missing_domain"))
        .when(F.col("access_ts").isNull(), F.lit("bad_access_time"))
    )
    return typed.withColumn("day", F.to_date("access_ts")).withColumn("reason", reason)


GOOD_SCHEMA = (
    "file_name string, domain string, traffic bigint, traffic_valid boolean, url string, "
    "resource string, ip string, province string, access_ts timestamp_ntz, day date"
)
QUARANTINE_SCHEMA = (
    "domain string, traffic string, url string, ip string, access_time string, "
    "file_name string, reason string"
)


def ingest_access_log(log: DataFrame, prefixes: DataFrame, root: str) -> None:
    """Load raw log rows into <root>/good (by day) and <root>/quarantine, rerunnably.

    The load replaces every row earlier loaded from the same source files and keeps the rest,
    so reloading the same files leaves both outputs unchanged. Late rows land in the day of
    their own time. See logweave.sinks.daily for the stage-and-swap protocol.
    """
    # The classified rows feed several small planning queries and three writes; keep them
    # (spilling to disk as needed) for the length of the load. A lost block is recomputed.
    rows = classify_log_rows(log, prefixes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = rows.filter(F.col("reason").isNull()).select(*INGEST_COLUMNS)
        bad = rows.filter(F.col("reason").isNotNull()).select(
            F.col("raw_domain").alias("domain"), F.col("raw_traffic").alias("traffic"),
            F.col("raw_url").alias("url"), F.col("raw_ip").alias("ip"),
            F.col("raw_access_time").alias("access_time"), "file_name", "reason",
        )
        load_files_by_day(log.sparkSession, good, bad, root, GOOD_SCHEMA, QUARANTINE_SCHEMA)
    finally:
        rows.unpersist()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The good rows of an ingest, in the load's column order."""
    return spark.read.schema(GOOD_SCHEMA).parquet(f"{root}/good").select(*INGEST_COLUMNS)


def access_log_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, day-partitioned load of the raw log with unusable rows quarantined."""
    root = new_work_dir(spark, "log-ingest")
    ingest_access_log(_log(spark, data_dir), read_table(spark, data_dir, "ip_prefixes"), root)
    return read_ingested(spark, root)


ACCESS_LOG_DAILY_INGEST_SQL = f"""
SELECT file_name, {_trim_sql('l.domain')} AS domain, {_long0_sql('l.traffic')} AS traffic,
       coalesce({_valid_long_sql('l.traffic')}, false) AS traffic_valid, {_trim_sql('l.url')} AS url,
       {_url_without_query_sql('l.url')} AS resource, {_trim_sql('l.ip')} AS ip, {_PROVINCE_SQL} AS province,
       {_access_ts_sql('l.access_time')} AS access_ts, CAST({_access_ts_sql('l.access_time')} AS DATE) AS day
FROM (SELECT DISTINCT domain, traffic, url, ip, access_time, file_name FROM access_log) l
LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
WHERE length(coalesce({_trim_sql('l.domain')}, '')) > 0 AND {_access_ts_sql('l.access_time')} IS NOT NULL
"""


def run_log_reports(log: DataFrame, prefixes: DataFrame, out_root: str,
                    top_provinces_k: int = 40, top_urls_k: int = 1) -> dict[str, DataFrame]:
    """Run the four core reports on one log, stored as a table or as raw files, and write each as Parquet.

    out_root/<report> must not exist yet; each run writes to a new folder. Each report reads only the
    columns it needs, so a columnar log is scanned four times rather than cached. Returns the stored reports.
    """
    reports = {
        "traffic_by_domain": site_traffic(log),
        "top_provinces": most_viewed_provinces(log, prefixes, top_provinces_k),
        "top_path_by_domain": favourite_paths(log),
        "top_urls": most_requested(log, top_urls_k),
    }
    for name, df in reports.items():
        df.write.parquet(f"{out_root}/{name}")
        reports[name] = log.sparkSession.read.schema(df.schema).parquet(f"{out_root}/{name}")
    return reports


def log_reports_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core reports over the data folder's log: name, output path and row count of each."""
    out_root = new_work_dir(spark, "log-reports")
    reports = run_log_reports(_log(spark, data_dir), read_table(spark, data_dir, "ip_prefixes"), out_root)
    summary = [(name, f"{out_root}/{name}", df.count()) for name, df in reports.items()]
    return spark.createDataFrame(summary, "report string, path string, rows bigint")


def combined_log_reports(log: DataFrame, prefixes: DataFrame, out_root: str) -> DataFrame:
    """Write the four core reports and return all their rows as (report, domain, item, value)."""
    reports = run_log_reports(log, prefixes, out_root)
    layout = {
        "traffic_by_domain": ("domain", "NULL", "total_traffic"),
        "top_provinces": ("NULL", "province", "pv"),
        "top_path_by_domain": ("domain", "resource", "hits"),
        "top_urls": ("NULL", "resource", "hits"),
    }
    rows = [reports[name].selectExpr(f"'{name}' AS report", f"string({domain}) AS domain", f"string({item}) AS item", f"{value} AS value")
            for name, (domain, item, value) in layout.items()]
    return reduce(DataFrame.unionAll, rows)


def pv_uv_by_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors (distinct trimmed client addresses) per site and day.

    Rows without a readable access time are left out; NULL and empty addresses are not visitors.
    The distinct count is planned as a (site, day, address) pre-aggregation, so a hot site never
    gathers its raw rows in one task.
    """
    log = _log(spark, data_dir).select(
        trim_ctl("domain").alias("domain"),
        F.to_date(access_ts("access_time")).alias("day"),
        trim_ctl("ip").alias("ip"),
    ).filter(F.col("day").isNotNull())
    visitor = F.when(F.length("ip") > 0, F.col("ip"))
    return log.groupBy("domain", "day").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct(visitor).alias("uv")
    )


PV_UV_BY_DOMAIN_DAY_SQL = f"""
SELECT domain, day, count(*) AS pv, count(DISTINCT CASE WHEN length(ip) > 0 THEN ip END) AS uv
FROM (SELECT {_trim_sql('domain')} AS domain, CAST({_access_ts_sql('access_time')} AS DATE) AS day,
             {_trim_sql('ip')} AS ip FROM access_log)
WHERE day IS NOT NULL GROUP BY 1, 2
"""


def late_rows_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late late rows are: rows per edge server and whole hours behind their file's hour.

    An hourly file access-<yyyyMMddHH>-<edge>.log should hold rows of that hour; a row whose own
    time is earlier is late by lag_hours = ceil(seconds behind / 3600). The distribution tells
    how much lateness a streaming watermark must allow. Rows without a readable time, or from
    files without an hour in their name, are left out.
    """
    log = _log(spark, data_dir).select(
        F.regexp_extract("file_name", r"-([^-]+)\.log$", 1).alias("edge"),
        access_ts("access_time").alias("ts"),
        hour_of_file_name("file_name").alias("file_hour"),
    )
    late = log.filter(F.col("ts") < F.col("file_hour")).withColumn(
        "lag_hours", F.ceil(F.timestamp_diff("SECOND", "ts", "file_hour") / 3600).cast("int")
    )
    return late.groupBy("edge", "lag_hours").agg(F.count(F.lit(1)).alias("rows"))


LATE_ROWS_BY_EDGE_SQL = f"""
SELECT edge, CAST(ceil(date_diff('second', ts, fh) / 3600.0) AS INTEGER) AS lag_hours, count(*) AS rows
FROM (SELECT regexp_extract(file_name, '-([^-]+)\\.log$', 1) AS edge, {_access_ts_sql('access_time')} AS ts,
             TRY_CAST(try_strptime(regexp_extract(file_name, '^access-([0-9]{{10}})-', 1), '%Y%m%d%H') AS TIMESTAMP) AS fh
      FROM access_log)
WHERE ts < fh GROUP BY 1, 2
"""


def top_resources_by_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most requested host-and-path resources of each province, rank 1..n.

    Ties go to the smaller resource in code-point order, NULL last; repeats count each time.
    """
    logp = _province_log(spark, data_dir, "url").withColumn("resource", url_without_query("url"))
    hits = logp.groupBy("province", "resource").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(
        hits, ["province"], [F.col("hits").desc(), F.col("resource").asc_nulls_last()], n
    )
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "resource", "hits")


TOP_RESOURCES_BY_PROVINCE_SQL = f"""
SELECT province, rank, resource, hits FROM (
  SELECT province, resource, hits,
         CAST(row_number() OVER (PARTITION BY province ORDER BY hits DESC, resource ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT {_PROVINCE_SQL} AS province, {_url_without_query_sql('l.url')} AS resource, count(*) AS hits
        FROM access_log l LEFT JOIN {_EFFECTIVE_PREFIXES_SQL} p ON {_ip_prefix_sql('l.ip')} = p.prefix
        GROUP BY 1, 2))
WHERE rank <= 3
"""
