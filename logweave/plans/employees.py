"""Employee ETL jobs: parse, store by hire year, compact, reload batches and report.

The `emp_lines` table holds employee files as (file_name, line_no, line). Jobs that write data
do so under a fresh folder below the session's checkpoint root and return what they wrote, read
back with a declared schema, so the returned rows are exactly what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import batch_file_valid, batch_of_file, date_parts, field, plain_split, to_double, to_int
from logweave.operators.employees import (
    EMP_FIELDS,
    EMP_SCHEMA,
    EMP_WITH_YEAR_SCHEMA,
    change_history,
    current_snapshot,
    permissive_scan,
    snapshot_candidates,
    split_rejects,
    strict_parse,
    with_batch,
    year_of_line,
)
from logweave.operators.hierarchy import chain_depths
from logweave.session import new_work_dir
from logweave.sinks.batches import parse_batch_file_name, read_batches, replace_batches
from logweave.sinks.fs import ClusterFs
from logweave.sinks.partitioned import (
    compact_partitions as compact_partitioned_tsv,
)
from logweave.sinks.partitioned import (
    read_tsv_partitioned,
    replace_folder,
    write_lines_by_key,
    write_tsv_partitioned,
)
from logweave.sinks.snapshots import merge_snapshot, store_snapshot
from logweave.sources.tables import read_table
from logweave.sources.text import read_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_lines")


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return permissive_scan(_lines(spark, data_dir))


# DuckDB building blocks for the reference SQL below.
_TAB = "chr(9)"
_CTL_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int_sql(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"


def _dbl_sql(f: str) -> str:
    t = _CTL_TRIM.format(f)
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END"


_PERMISSIVE_SQL = f"""
SELECT file_name, line_no,
  {_int_sql("nullif(p[1], '')")} AS emp_no, nullif(p[2], '') AS ename, nullif(p[3], '') AS job,
  {_int_sql("nullif(p[4], '')")} AS mgr, nullif(p[5], '') AS hiredate,
  {_dbl_sql("nullif(p[6], '')")} AS sal, {_dbl_sql("nullif(p[7], '')")} AS comm,
  {_int_sql("nullif(p[8], '')")} AS deptno, substring(nullif(p[5], ''), 1, 4) AS y
FROM (SELECT *, string_split(line, {_TAB}) AS p FROM emp_lines WHERE length(line) > 0)
"""

_STRICT_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, line,
    CASE WHEN length(line) > 0 AND length(regexp_replace(line, '\\t+$', '')) = 0 THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '\\t+$', ''), {_TAB}) END AS p
  FROM emp_lines),
c AS (
  SELECT *, CASE WHEN len(p) <> 8 THEN 'field_count'
                 WHEN ({_int_sql('p[1]')}) IS NULL THEN 'emp_no'
                 WHEN ({_int_sql('p[8]')}) IS NULL THEN 'deptno' END AS error
  FROM s)
SELECT file_name, line_no, line, error,
  CASE WHEN error IS NULL THEN {_int_sql('p[1]')} END AS emp_no,
  CASE WHEN error IS NULL THEN p[2] END AS ename,
  CASE WHEN error IS NULL THEN p[3] END AS job,
  CASE WHEN error IS NULL THEN coalesce({_int_sql(_CTL_TRIM.format('p[4]'))}, 0) END AS mgr,
  CASE WHEN error IS NULL THEN p[5] END AS hiredate,
  CASE WHEN error IS NULL THEN coalesce({_dbl_sql('p[6]')}, 0.0) END AS sal,
  CASE WHEN error IS NULL THEN coalesce({_dbl_sql('p[7]')}, 0.0) END AS comm,
  CASE WHEN error IS NULL THEN {_int_sql('p[8]')} END AS deptno
FROM c
"""

_VALID_FILE_SQL = "regexp_full_match(file_name, '[A-Za-z0-9_]+-[0-9]+\\.txt')"


# ---------------------------------------------------------------------------------------------
# Parsing reports.

def parse_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of every employee line with the reason for each rejection."""
    parsed = strict_parse(_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "error", *EMP_FIELDS)


PARSE_EMPLOYEES_SQL = f"""
SELECT file_name, line_no, error, emp_no, ename, job, mgr, hiredate, sal, comm, deptno
FROM ({_STRICT_SQL})
"""


def emp_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: lines that fail the strict parse, unchanged, with the first failed check."""
    _, rejected = split_rejects(strict_parse(_lines(spark, data_dir)))
    return rejected.select("file_name", "line_no", "line", "error")


EMP_REJECTS_SQL = f"""
SELECT file_name, line_no, line, error FROM ({_STRICT_SQL}) WHERE error IS NOT NULL
"""


def hire_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day text of each hire date shaped dddd-dd-dd (no calendar check)."""
    lines = _lines(spark, data_dir)
    hired = lines.select("file_name", "line_no",
                         field(plain_split("line", "\t"), 5).alias("hiredate"))
    parts = date_parts("hiredate")
    return hired.select(
        "file_name", "line_no", "hiredate",
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
    )


HIRE_DATE_PARTS_SQL = f"""
SELECT file_name, line_no, h AS hiredate,
  CASE WHEN regexp_full_match(h, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substring(h, 1, 4) END AS year,
  CASE WHEN regexp_full_match(h, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substring(h, 6, 2) END AS month,
  CASE WHEN regexp_full_match(h, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substring(h, 9, 2) END AS day
FROM (SELECT file_name, line_no, string_split(line, {_TAB})[5] AS h FROM emp_lines)
"""


def batch_of_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset name and batch number of each distinct employee file name."""
    names = _lines(spark, data_dir).select("file_name").distinct()
    b = batch_of_file("file_name")
    return names.select(
        "file_name", batch_file_valid("file_name").alias("valid"),
        b["dataset"].alias("dataset"), b["batch"].alias("batch"),
    )


BATCH_OF_FILE_SQL = f"""
SELECT file_name, {_VALID_FILE_SQL} AS valid,
  CASE WHEN {_VALID_FILE_SQL} THEN split_part(file_name, '-', 1) END AS dataset,
  CASE WHEN {_VALID_FILE_SQL} THEN regexp_extract(file_name, '-([0-9]+)\\.txt$', 1) END AS batch
FROM (SELECT DISTINCT file_name FROM emp_lines)
"""


def emp_salary_by_year_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, salary and commission totals per hire year and department."""
    return _scanned(spark, data_dir).groupBy("y", "deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").alias("total_sal"),
        F.sum("comm").alias("total_comm"),
    )


EMP_SALARY_BY_YEAR_DEPT_SQL = f"""
SELECT y, deptno, count(*) AS headcount, sum(sal) AS total_sal, sum(comm) AS total_comm
FROM ({_PERMISSIVE_SQL}) GROUP BY y, deptno
"""


# ---------------------------------------------------------------------------------------------
# Year-partitioned storage.

def store_by_year(spark: SparkSession, rows: DataFrame, out: str,
                  compression: str | None = None) -> None:
    """Store rows as TSV under <out>/y=<year>/, one file per year, replacing the previous output.

    The rows are written once, already grouped one file per year, into a staging folder owned by
    this run; the result then replaces the whole previous output by rename (the previous output
    is kept under a hidden _superseded folder) and the staging folder is removed. Datasets that
    already exist in many small files are merged with compact_partitions instead.
    """
    staging = new_work_dir(spark, "year-staging")
    write_tsv_partitioned(rows, f"{staging}/merged", "y", compression=compression,
                          one_file_per_partition=True)
    replace_folder(spark, f"{staging}/merged", out)
    ClusterFs(spark).remove_own_tree(staging)


def emp_partition_by_year(spark: SparkSession, data_dir: str,
                          compression: str | None = None) -> DataFrame:
    """Permissive load of every employee line, stored as text partitioned by hire year."""
    out = new_work_dir(spark, "emp-by-year")
    store_by_year(spark, _scanned(spark, data_dir).select(*EMP_FIELDS, "y"), out, compression)
    return read_tsv_partitioned(spark, out, EMP_WITH_YEAR_SCHEMA)


EMP_PARTITION_BY_YEAR_SQL = f"""
SELECT emp_no, ename, job, mgr, hiredate, sal, comm, deptno, y FROM ({_PERMISSIVE_SQL})
"""


def emp_strict_partition_by_year(spark: SparkSession, data_dir: str,
                                 compression: str | None = None) -> DataFrame:
    """Strict load: accepted rows stored by hire year, rejected lines kept in a quarantine."""
    out = new_work_dir(spark, "emp-strict")
    accepted, rejected = split_rejects(strict_parse(_lines(spark, data_dir)))
    rejected.select("file_name", "line_no", "line", "error").write.parquet(f"{out}/rejects")
    rows = accepted.select(*EMP_FIELDS).withColumn("y", F.substring("hiredate", 1, 4))
    store_by_year(spark, rows, f"{out}/accepted", compression)
    # Returned as computed: an empty hire date has year '' here, while the stored copy puts it
    # in the default partition, which text storage cannot tell apart from NULL.
    return rows


EMP_STRICT_PARTITION_BY_YEAR_SQL = f"""
SELECT emp_no, ename, job, mgr, hiredate, sal, comm, deptno, substring(hiredate, 1, 4) AS y
FROM ({_STRICT_SQL}) WHERE error IS NULL
"""


def emp_lines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the original lines, unchanged, to one file per hire year (text before the first '-')."""
    out = new_work_dir(spark, "emp-lines-by-year")
    lines = _lines(spark, data_dir).select(year_of_line("line").alias("y"), "line")
    write_lines_by_key(lines, out, "y")
    # Returned as computed: the stored copy keeps the lines byte for byte, but an empty year
    # lands in the default partition folder.
    return lines


EMP_LINES_BY_YEAR_SQL = f"""
SELECT split_part(string_split(line, {_TAB})[5], '-', 1) AS y, line FROM emp_lines
"""


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a year-partitioned dataset written in many small files into one file per year."""
    work = new_work_dir(spark, "compact")
    fragmented = f"{work}/fragmented"
    rows = _scanned(spark, data_dir).select(*EMP_FIELDS, "y").repartition(16)
    write_tsv_partitioned(rows, fragmented, "y")
    compact_partitioned_tsv(spark, fragmented, f"{work}/compacted", "y", EMP_WITH_YEAR_SCHEMA)
    ClusterFs(spark).remove_own_tree(fragmented)
    return read_tsv_partitioned(spark, f"{work}/compacted", EMP_WITH_YEAR_SCHEMA)


COMPACT_PARTITIONS_SQL = EMP_PARTITION_BY_YEAR_SQL


# ---------------------------------------------------------------------------------------------
# Rerunnable batch loads and the current snapshot.

def load_employee_batches(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Load every validly named file in `lines` (file_name, line) as its own batch under root.

    Files with invalid names are not loaded. Each (dataset, batch) is replaced whole.
    """
    named = with_batch(lines).filter(F.col("dataset").isNotNull())
    # One small row per file: the list of batches that this load replaces.
    batches = [(r["dataset"], r["batch"]) for r in named.select("dataset", "batch").distinct().collect()]
    rows = permissive_scan(named, keep=("dataset", "batch")).select(
        "dataset", "batch", *EMP_FIELDS, "y"
    )
    replace_batches(spark, rows, root, batches)


def load_employee_file(spark: SparkSession, path: str, root: str) -> tuple[str, str]:
    """Load one employee file as batch <dataset>-<batch>.txt, replacing that batch whole.

    The name is checked before anything is read: an invalid name raises and writes nothing.
    A failed load leaves the previous version of the batch in place.
    """
    dataset, batch = parse_batch_file_name(path)
    lines = read_lines(spark, path)
    rows = permissive_scan(lines).select(
        F.lit(dataset).alias("dataset"), F.lit(batch).alias("batch"), *EMP_FIELDS, "y"
    )
    replace_batches(spark, rows, root, [(dataset, batch)])
    return dataset, batch


def read_employee_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything a batch root holds: dataset, batch, y and the eight fields."""
    return read_batches(spark, root, EMP_SCHEMA).select("dataset", "batch", "y", *EMP_FIELDS)


def emp_rerun_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every employee file as a replaceable batch and return what the store holds."""
    root = new_work_dir(spark, "emp-batches")
    load_employee_batches(spark, _lines(spark, data_dir), root)
    return read_employee_batches(spark, root)


EMP_RERUN_LOAD_SQL = f"""
SELECT split_part(file_name, '-', 1) AS dataset, regexp_extract(file_name, '-([0-9]+)\\.txt$', 1) AS batch,
  y, emp_no, ename, job, mgr, hiredate, sal, comm, deptno
FROM ({_PERMISSIVE_SQL}) WHERE {_VALID_FILE_SQL}
"""


def emp_batch_year_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per (dataset, batch, year) partition held by the rerunnable load."""
    return emp_rerun_load(spark, data_dir).groupBy("dataset", "batch", "y").agg(
        F.count(F.lit(1)).alias("rows")
    )


EMP_BATCH_YEAR_INVENTORY_SQL = f"""
SELECT dataset, batch, y, count(*) AS rows FROM ({EMP_RERUN_LOAD_SQL}) GROUP BY 1, 2, 3
"""


def _emp_versions(spark: SparkSession, data_dir: str, dataset: str = "emp") -> DataFrame:
    named = with_batch(_lines(spark, data_dir)).filter(F.col("dataset") == dataset)
    return permissive_scan(named, keep=("batch", "line_no"))


def emp_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of each employee: the version from the latest batch, then latest line."""
    snap = current_snapshot(_emp_versions(spark, data_dir))
    return snap.select("emp_no", "batch", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")


EMP_CURRENT_SNAPSHOT_SQL = f"""
SELECT emp_no, v.batch AS batch, v.ename AS ename, v.job AS job, v.mgr AS mgr, v.hiredate AS hiredate,
       v.sal AS sal, v.comm AS comm, v.deptno AS deptno
FROM (
  SELECT emp_no, arg_max({{'batch': batch, 'ename': ename, 'job': job, 'mgr': mgr, 'hiredate': hiredate,
                          'sal': sal, 'comm': comm, 'deptno': deptno}},
                         {{'b': CAST(batch AS DECIMAL(38,0)), 'l': line_no, 't': batch}}) AS v
  FROM (SELECT *, regexp_extract(file_name, '-([0-9]+)\\.txt$', 1) AS batch FROM ({_PERMISSIVE_SQL})
        WHERE {_VALID_FILE_SQL} AND split_part(file_name, '-', 1) = 'emp')
  WHERE emp_no IS NOT NULL GROUP BY emp_no)
"""


def emp_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into the stored snapshot of all earlier ones, without moving the stored rows."""
    versions = snapshot_candidates(_emp_versions(spark, data_dir))
    latest = versions.agg(F.max("_batch_no")).first()[0]
    is_new = F.lit(False) if latest is None else F.col("_batch_no.number") == latest["number"]
    snapshot = store_snapshot(merge_snapshot(None, versions.filter(~is_new)))
    merged = store_snapshot(merge_snapshot(spark.table(snapshot), versions.filter(is_new)))
    return spark.table(merged).select("emp_no", "batch", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")


EMP_SNAPSHOT_MERGE_SQL = EMP_CURRENT_SNAPSHOT_SQL


def emp_cost_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and yearly cost per department as written, with numbers read leniently.

    Blank numbers are 0 and so is junk, in the department too, so every non-empty line counts somewhere.
    """
    parts = plain_split("line", "\t")
    lines = _lines(spark, data_dir).filter(F.length("line") > 0)
    return lines.groupBy(to_int(field(parts, 8)).alias("deptno")).agg(
        F.count("*").alias("lines"), F.sum(12 * to_double(field(parts, 6)) + to_double(field(parts, 7))).alias("cost"))


def _lenient_sql(position: int, kind: str, shape: str) -> str:
    text = _CTL_TRIM.format(f"string_split(line, {_TAB})[{position}]")
    return f"coalesce(CASE WHEN regexp_full_match({text}, {shape}) THEN TRY_CAST({text} AS {kind}) END, 0)"


EMP_COST_BY_DEPT_SQL = f"""
SELECT CAST({_lenient_sql(8, 'INTEGER', "'[+-]?[0-9]+'")} AS INTEGER) AS deptno, count(*) AS lines,
       sum(12 * {_lenient_sql(6, 'DOUBLE', _DEC)} + {_lenient_sql(7, 'DOUBLE', _DEC)}) AS cost
FROM emp_lines WHERE length(line) > 0 GROUP BY 1
"""


def emp_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of every employee record across the loaded batches."""
    return change_history(_emp_versions(spark, data_dir))


EMP_CHANGE_HISTORY_SQL = f"""
WITH lines AS (
  SELECT *, regexp_extract(file_name, '-([0-9]+)\\.txt$', 1) AS batch FROM ({_PERMISSIVE_SQL})
  WHERE {_VALID_FILE_SQL} AND split_part(file_name, '-', 1) = 'emp' AND emp_no IS NOT NULL),
records AS (
  SELECT emp_no, batch, CAST(batch AS DECIMAL(38,0)) AS number,
         arg_max({{'ename': ename, 'job': job, 'mgr': mgr, 'hiredate': hiredate, 'sal': sal, 'comm': comm, 'deptno': deptno}}, line_no) AS r
  FROM lines GROUP BY emp_no, batch),
versions AS (
  SELECT * FROM (SELECT *, lag(r) OVER (PARTITION BY emp_no ORDER BY number, batch) AS earlier FROM records)
  WHERE earlier IS NULL OR r IS DISTINCT FROM earlier)
SELECT emp_no, batch AS from_batch, lead(batch) OVER (PARTITION BY emp_no ORDER BY number, batch) AS until_batch,
       r.ename, r.job, r.mgr, r.hiredate, r.sal, r.comm, r.deptno
FROM versions
"""


def emp_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management chain depth and top manager of every employee in the current snapshot."""
    snap = current_snapshot(_emp_versions(spark, data_dir)).select("emp_no", "mgr")
    depths = chain_depths(snap, "emp_no", "mgr")
    return depths.select(
        F.col("node").alias("emp_no"), "depth", F.col("top").alias("top_emp_no")
    )


EMP_REPORTING_DEPTH_SQL = f"""
WITH RECURSIVE snap AS (SELECT emp_no, mgr FROM ({EMP_CURRENT_SNAPSHOT_SQL})),
nodes AS (
  SELECT s.emp_no, CASE WHEN m.emp_no IS NOT NULL THEN s.mgr END AS nxt
  FROM snap s LEFT JOIN snap m ON s.mgr = m.emp_no),
walk(start, cur, steps) AS (
  SELECT emp_no, emp_no, 0 FROM nodes
  UNION ALL
  SELECT w.start, n.nxt, w.steps + 1 FROM walk w JOIN nodes n ON n.emp_no = w.cur
  WHERE n.nxt IS NOT NULL AND w.steps <= (SELECT count(*) FROM nodes))
SELECT n.emp_no, CAST(t.depth AS INTEGER) AS depth, t.top AS top_emp_no FROM nodes n LEFT JOIN (
  SELECT w.start, w.steps AS depth, w.cur AS top FROM walk w JOIN nodes n2 ON n2.emp_no = w.cur
  WHERE n2.nxt IS NULL) t ON t.start = n.emp_no
"""
