"""Column expressions over access-log fields: URLs, client address prefixes and access times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions._cols import as_col
from logweave.functions.text import trim_ctl

ACCESS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly yyyy-MM-dd HH:mm:ss with two-digit fields; the calendar check is left to the cast.
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# A substring length that always reaches the end of the value.
_TO_END = 2**31 - 1


def remove_first(c, text: str) -> Column:
    """The value with the first occurrence of `text` taken out (unchanged when absent)."""
    col = as_col(c)
    i = F.instr(col, text)
    return F.when(
        i > 0, F.concat(F.substring(col, F.lit(1), i - 1), F.substring(col, i + len(text), F.lit(_TO_END)))
    ).otherwise(col)


def url_path(c) -> Column:
    """Path of a request URL as the core log report defines it.

    Trim, remove the first '//', then take from the first '/' up to the next '?'. No '/' at all, or a
    '?' before the first '/', gives ''. Fragments and inner spaces stay. NULL stays NULL.
    Plain position arithmetic, no regular expression.
    """
    s = remove_first(trim_ctl(c), "//")
    slash, question = F.instr(s, "/"), F.instr(s, "?")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when((slash == 0) | ((question > 0) & (question < slash)), F.lit(""))
        .otherwise(F.substring_index(F.substring(s, slash, F.lit(_TO_END)), "?", 1))
    )


def url_without_query(c) -> Column:
    """Host and path of a request URL: trim, drop the first 'https://' anywhere, cut at the first '?'."""
    return F.substring_index(remove_first(trim_ctl(c), "https://"), "?", 1)


def ip_prefix(c) -> Column:
    """The trimmed address up to, not including, its second '.' (all of it with fewer dots)."""
    return F.substring_index(trim_ctl(c), ".", 2)


# The usual raw form, [yyyy-MM-dd HH:mm:ss], whose normalized text is simply the inner 19
# characters. translate() is slow per row, so that form takes a substring instead.
_BRACKETED_SHAPE = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\]\z"


def normalize_access_time(c) -> Column:
    """Turn every '/' into '-' and remove every '[' and ']'."""
    col = as_col(c)
    simple = (
        (F.instr(col, "[") == 1) & (F.locate("[", col, 2) == 0)
        & (F.instr(col, "]") == F.length(col)) & (F.instr(col, "/") == 0)
    )
    return F.when(simple, F.substring(col, F.lit(2), F.length(col) - 2)).otherwise(
        F.translate(col, "/[]", "-")
    )


def access_ts(c) -> Column:
    """The access time as a timestamp without zone.

    The normalized text must read as yyyy-MM-dd HH:mm:ss with two-digit fields and a valid calendar
    date and time; anything else is NULL.
    """
    col = as_col(c)
    n = F.translate(col, "/[]", "-")
    return (
        F.when(col.rlike(_BRACKETED_SHAPE), F.substring(col, 2, 19).try_cast("timestamp_ntz"))
        .when(n.rlike(_TIMESTAMP_SHAPE), n.try_cast("timestamp_ntz"))
    )


def hour_of_file_name(c) -> Column:
    """The hour named by an hourly log file access-<yyyyMMddHH>-..., as a timestamp without zone."""
    col = as_col(c)
    digits = F.substring(col, 8, 10)
    named = (
        col.startswith("access-") & (F.substring(col, 18, 1) == "-")
        & digits.rlike(r"^[0-9]{10}\z")
    )

    def part(pos: int, n: int) -> Column:
        return F.substring(digits, pos, n).cast("int")

    return F.when(named, F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0)
    ))
