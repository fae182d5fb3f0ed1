"""Column expressions over employee file names and hire dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions._cols import as_col

# A batch file name: <dataset>-<digits>.txt, case-sensitive.
BATCH_FILE_PATTERN = r"^([A-Za-z0-9_]+)-([0-9]+)\.txt\z"
# A hire date shaped dddd-dd-dd (no calendar check).
HIRE_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def batch_file_valid(c) -> Column:
    """Whether a file name has the form <dataset>-<digits>.txt (NULL names are invalid)."""
    return F.coalesce(as_col(c).rlike(BATCH_FILE_PATTERN), F.lit(False))


def batch_of_file(c) -> Column:
    """struct(dataset, batch) of a batch file name; both NULL when the name is invalid."""
    col = as_col(c)
    valid = batch_file_valid(col)
    return F.struct(
        F.when(valid, F.regexp_extract(col, BATCH_FILE_PATTERN, 1)).alias("dataset"),
        F.when(valid, F.regexp_extract(col, BATCH_FILE_PATTERN, 2)).alias("batch"),
    )


def hire_year(c, mode: str = "prefix") -> Column:
    """Partition key of a hire date.

    mode 'prefix' takes the first four characters (all of a shorter value); mode 'before_dash'
    takes the text before the first '-' (all of it without one). NULL stays NULL.
    """
    col = as_col(c)
    if mode == "prefix":
        return F.substring(col, 1, 4)
    if mode == "before_dash":
        return F.substring_index(col, "-", 1)
    raise ValueError(f"unknown hire year mode: {mode}")


def date_parts(c) -> Column:
    """struct(year, month, day) text of a dddd-dd-dd value; all NULL for any other shape."""
    col = as_col(c)
    ok = F.coalesce(col.rlike(HIRE_DATE_PATTERN), F.lit(False))
    return F.struct(
        F.when(ok, F.regexp_extract(col, HIRE_DATE_PATTERN, 1)).alias("year"),
        F.when(ok, F.regexp_extract(col, HIRE_DATE_PATTERN, 2)).alias("month"),
        F.when(ok, F.regexp_extract(col, HIRE_DATE_PATTERN, 3)).alias("day"),
    )
