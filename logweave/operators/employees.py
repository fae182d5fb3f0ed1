"""Employee-file operators: permissive and strict parsers, hire-year keys and the current snapshot.

Employee files are tab-separated lines `emp_no, ename, job, mgr, hiredate, sal, comm, deptno`.
Two parsers with different answers are both kept on purpose:

* the permissive scan keeps every non-empty line and turns an unreadable field into NULL, as a
  schema-driven TSV reader does;
* the strict parse accepts only well-formed lines, gives blank or bad optional numbers a default
  of 0, and reports the first failed check for every rejected line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from logweave.functions import (
    batch_of_file,
    decimal_double,
    double_or_default,
    field,
    hire_year,
    int_or_default,
    jvm_split,
    plain_split,
    strict_int,
)

EMP_FIELDS = ["emp_no", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
EMP_SCHEMA = StructType([
    StructField("emp_no", IntegerType()),
    StructField("ename", StringType()),
    StructField("job", StringType()),
    StructField("mgr", IntegerType()),
    StructField("hiredate", StringType()),
    StructField("sal", DoubleType()),
    StructField("comm", DoubleType()),
    StructField("deptno", IntegerType()),
])
EMP_WITH_YEAR_SCHEMA = StructType(EMP_SCHEMA.fields + [StructField("y", StringType())])
_INT_FIELDS = {"emp_no", "mgr", "deptno"}
_DOUBLE_FIELDS = {"sal", "comm"}


def _empty_as_null(c):
    return F.when(F.length(c) > 0, c)


def permissive_fields(line_col: str = "line") -> list:
    """The eight typed fields of a line read by position, unreadable values as NULL."""
    parts = plain_split(line_col, "\t")
    out = []
    for i, name in enumerate(EMP_FIELDS, start=1):
        raw = _empty_as_null(field(parts, i))
        if name in _INT_FIELDS:
            expr = strict_int(raw)
        elif name in _DOUBLE_FIELDS:
            expr = decimal_double(raw)
        else:
            expr = raw
        out.append(expr.alias(name))
    return out


def permissive_scan(lines: DataFrame, keep: tuple[str, ...] = (), year_mode: str = "prefix",
                    line_col: str = "line") -> DataFrame:
    """Every non-empty line as the eight fields plus the hire-year key y.

    Missing or empty fields are NULL, extra fields are ignored, text is not trimmed.
    """
    return (
        lines.filter(F.length(line_col) > 0)
        .select(*keep, *permissive_fields(line_col))
        .withColumn("y", hire_year("hiredate", year_mode))
    )


def strict_parse(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                 line_col: str = "line") -> DataFrame:
    """Strict parse of every line with an `error` column (NULL when accepted).

    A line is accepted only with exactly eight fields (trailing empty fields dropped) and integer
    emp_no and deptno, untrimmed. Blank or unreadable mgr, sal and comm become 0. The error is
    the first failed check among 'field_count', 'emp_no' and 'deptno'; rejected lines have all
    parsed fields NULL.
    """
    split = lines.select(*keep, line_col, jvm_split(line_col, "\t").alias("_parts"))
    parts = F.col("_parts")
    typed = {
        "emp_no": strict_int(field(parts, 1)),
        "ename": field(parts, 2),
        "job": field(parts, 3),
        "mgr": int_or_default(field(parts, 4)),
        "hiredate": field(parts, 5),
        "sal": double_or_default(field(parts, 6)),
        "comm": double_or_default(field(parts, 7)),
        "deptno": strict_int(field(parts, 8)),
    }
    error = (
        F.when(F.size(parts) != 8, F.lit("field_count"))
        .when(typed["emp_no"].isNull(), F.lit("emp_no"))
        .when(typed["deptno"].isNull(), F.lit("deptno"))
    )
    accepted = error.isNull()
    return split.select(
        *keep, line_col, error.alias("error"),
        *[F.when(accepted, typed[name]).alias(name) for name in EMP_FIELDS],
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a strict parse; nothing is silently lost."""
    return parsed.filter(F.col("error").isNull()), parsed.filter(F.col("error").isNotNull())


def year_of_line(line_col: str = "line") -> F.Column:
    """Routing key of a raw line: its fifth field up to the first '-' (NULL with fewer fields)."""
    return hire_year(field(plain_split(line_col, "\t"), 5), "before_dash")


def with_batch(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add dataset and batch (text) from the file name; invalid names give NULLs."""
    b = batch_of_file(file_col)
    return df.withColumn("dataset", b["dataset"]).withColumn("batch", b["batch"])


SNAPSHOT_ORDER = ["_batch_no", "line_no", "batch"]


def snapshot_candidates(scanned: DataFrame) -> DataFrame:
    """Rows eligible for the current snapshot, with the ordering key of their version.

    Batch numbers may have any length, so they are compared by length, then by digits.
    """
    number = F.regexp_replace("batch", "^0+", "")
    return scanned.filter(F.col("emp_no").isNotNull()).withColumn("_batch_no", F.struct(F.length(number).alias("digits"), number.alias("number")))


_VERSION_COLS = ["batch", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno",
                 "_batch_no", "line_no"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per emp_no, the version from the largest batch number, then the largest line_no.

    One aggregation with a partial step, so a frequently re-sent employee never gathers its versions in one place.
    """
    latest = versions.groupBy("emp_no").agg(
        F.max_by(F.struct(*_VERSION_COLS), F.struct(*[F.col(c) for c in SNAPSHOT_ORDER])).alias("v")
    )
    return latest.select("emp_no", *[F.col(f"v.{c}").alias(c) for c in _VERSION_COLS])


def current_snapshot(scanned: DataFrame) -> DataFrame:
    """The snapshot built from scratch out of every loaded version (needs batch and line_no)."""
    return latest_versions(snapshot_candidates(scanned))


def change_history(scanned: DataFrame) -> DataFrame:
    """Every version of each employee record: from_batch began it, until_batch replaced it (NULL: current).

    A batch sets a record to its line with the largest line_no. Batches follow each other by number,
    of any length, then by text. A batch that repeats the record as it was begins no version.
    """
    fields = [c for c in EMP_FIELDS if c != "emp_no"]
    per_batch = scanned.filter(F.col("emp_no").isNotNull()).groupBy("emp_no", "batch").agg(
        F.max_by(F.struct(*fields), "line_no").alias("record")
    )
    number = F.regexp_replace("batch", "^0+", "")
    in_order = Window.partitionBy("emp_no").orderBy(F.length(number), number, "batch")
    changed = per_batch.withColumn("_earlier", F.lag("record").over(in_order)).filter(
        "_earlier IS NULL OR NOT record <=> _earlier"
    )
    return changed.select(
        "emp_no", F.col("batch").alias("from_batch"), F.lead("batch").over(in_order).alias("until_batch"), "record.*"
    )
