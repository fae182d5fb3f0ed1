"""Access-log operators: parsing, province lookup, blocklist joins and the per-site aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import (
    exact_sum,
    ip_prefix,
    long_or_zero,
    trim_ctl,
    url_path,
    url_without_query,
)
from logweave.session import broadcast_if_small
from logweave.sources.text import ACCESS_LOG_FIELDS

# Province given to an address whose prefix is not in the lookup (or has no province there).
DEFAULT_PROVINCE = "湖南"

RAW_COLUMNS = ACCESS_LOG_FIELDS + ["file_name"]

# About as many log rows as one task holds to find repeats (some 250 bytes each, held twice).
ROWS_COMPARED_BY_TASK = 500_000


def parse_access_log(log: DataFrame) -> DataFrame:
    """Trim the five text fields and add traffic_long (integer traffic, junk as 0).

    Nothing is dropped: NULL fields stay NULL and the raw traffic text is kept for reports that
    read it differently.
    """
    return log.select(
        *[trim_ctl(c).alias(c) for c in ACCESS_LOG_FIELDS],
        F.col("file_name"),
        long_or_zero("traffic").alias("traffic_long"),
    )


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per distinct combination of the six log columns, NULL equal to NULL.

    Repeats are few, so rows are dealt out before they are compared. Comparing them where they are
    read as well would keep nearly every row of an input split in memory, for little less to send.
    A log too large for the session's shuffle partitions is dealt out to more tasks, so that the
    memory of each stays the same however long the log is. For this its rows are counted first.
    """
    rows = log.select(*RAW_COLUMNS)
    tasks = -(-rows.count() // ROWS_COMPARED_BY_TASK)
    if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *RAW_COLUMNS).distinct()
    return rows.repartition(*RAW_COLUMNS).distinct()


def effective_prefixes(prefixes: DataFrame) -> DataFrame:
    """The prefix lookup after later entries (larger entry_no) override earlier ones."""
    return prefixes.groupBy("prefix").agg(
        F.max_by("province", "entry_no").alias("province"),
        F.max("entry_no").alias("entry_no"),
    )


def with_province(df: DataFrame, prefixes: DataFrame, ip_col: str = "ip",
                  default: str = DEFAULT_PROVINCE, out_col: str = "province") -> DataFrame:
    """Add the province of the client address.

    The address is trimmed and cut before its second '.', then matched exactly against the
    deduplicated lookup, which is broadcast after a size check, so duplicate prefix entries never
    multiply rows and a hot address prefix causes no skew. A miss, a NULL address or a NULL
    province gives the default.
    """
    lookup = broadcast_if_small(
        effective_prefixes(prefixes).select(
            F.col("prefix").alias("_lw_prefix"), F.col("province").alias("_lw_province")
        ),
        bound=prefixes,
    )
    keyed = df.withColumn("_lw_prefix", ip_prefix(ip_col))
    joined = keyed.join(lookup, on="_lw_prefix", how="left")
    return joined.withColumn(
        out_col, F.coalesce(F.col("_lw_province"), F.lit(default))
    ).drop("_lw_prefix", "_lw_province")


def blocked_domains(blocklist: DataFrame) -> DataFrame:
    """Distinct sites with at least one true flag, exactly as listed (not trimmed)."""
    return (
        blocklist.filter(F.col("blocked") & F.col("domain").isNotNull())
        .select(F.col("domain").alias("_lw_blocked_domain"))
        .distinct()
    )


def _domain_key(df: DataFrame, domain_col: str, trim: bool) -> DataFrame:
    key = trim_ctl(domain_col) if trim else F.col(domain_col)
    return df.withColumn("_lw_blocked_domain", key)


def flag_blocked(df: DataFrame, blocklist: DataFrame, domain_col: str = "domain",
                 trim: bool = True) -> DataFrame:
    """Add `blocked` (never NULL): whether the row's site carries a true flag in the list."""
    blocked = broadcast_if_small(blocked_domains(blocklist).withColumn("_lw_hit", F.lit(True)),
                                 bound=blocklist)
    joined = _domain_key(df, domain_col, trim).join(blocked, on="_lw_blocked_domain", how="left")
    return joined.withColumn("blocked", F.coalesce(F.col("_lw_hit"), F.lit(False))).drop(
        "_lw_blocked_domain", "_lw_hit"
    )


def drop_blocked(df: DataFrame, blocklist: DataFrame, domain_col: str = "domain",
                 trim: bool = True) -> DataFrame:
    """Keep rows whose site has no true flag; other rows pass unchanged, repeats included."""
    blocked = broadcast_if_small(blocked_domains(blocklist), bound=blocklist)
    return (
        _domain_key(df, domain_col, trim)
        .join(blocked, on="_lw_blocked_domain", how="left_anti")
        .drop("_lw_blocked_domain")
    )


def traffic_totals(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """rows and integer traffic per key over a parsed log (partial aggregation before the shuffle)."""
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("traffic_long").alias("total_traffic")
    )


def with_resource(df: DataFrame, kind: str = "host_path", url_col: str = "url",
                  out_col: str = "resource") -> DataFrame:
    """Add the requested resource: 'host_path' (no https scheme, no query) or 'path'."""
    if kind == "host_path":
        expr = url_without_query(url_col)
    elif kind == "path":
        expr = url_path(url_col)
    else:
        raise ValueError(f"unknown resource kind: {kind}")
    return df.withColumn(out_col, expr)


def resource_hits(log: DataFrame, kind: str = "host_path") -> DataFrame:
    """Request count per (trimmed domain, resource), NULL resource included."""
    return (
        with_resource(log.select(trim_ctl("domain").alias("domain"), "url"), kind)
        .groupBy("domain", "resource")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
