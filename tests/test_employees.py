"""Employee parsing, year-partitioned storage, compaction and rerunnable batch loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.employees import (
    EMP_WITH_YEAR_SCHEMA,
    permissive_scan,
    strict_parse,
)
from logweave.operators.hierarchy import chain_depths
from logweave.plans.employees import (
    load_employee_file,
    read_employee_batches,
    store_by_year,
)
from logweave.sinks.fs import ClusterFs
from logweave.sinks.partitioned import (
    COMPRESSION_CODECS,
    compact_partitions,
    data_files,
    read_tsv_partitioned,
    write_lines_by_key,
    write_tsv_partitioned,
)

SAMPLE = "512\tOKSANA\tSURVEYOR\t77\t2024-11-3\t4100.00\t\t30"


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("emp-1.txt", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )


def test_strict_and_permissive_parsers_differ_as_documented(spark):
    lines = [SAMPLE, SAMPLE.replace("77", "zz"), SAMPLE.replace("512", "x"), "1\t2", "",
             SAMPLE + "\textra", "\t\t"]
    df = lines_df(spark, lines)
    strict = {r["line_no"]: r for r in strict_parse(df).collect()}
    assert strict[1]["comm"] == 0.0 and strict[1]["sal"] == 4100.0 and strict[1]["error"] is None
    assert strict[2]["mgr"] == 0
    assert strict[3]["error"] == "emp_no" and strict[3]["ename"] is None
    assert strict[4]["error"] == "field_count"
    assert strict[5]["error"] == "field_count"
    assert strict[6]["error"] == "field_count"
    assert strict[7]["error"] == "field_count"
    loose = {r["line_no"]: r for r in permissive_scan(df, keep=("line_no",)).collect()}
    assert 5 not in loose
    assert loose[1]["comm"] is None and loose[1]["y"] == "2024"
    assert loose[2]["mgr"] is None
    assert loose[3]["emp_no"] is None and loose[3]["ename"] == "OKSANA"
    assert loose[4]["ename"] == "2" and loose[4]["hiredate"] is None and loose[4]["y"] is None
    assert loose[6]["deptno"] == 30


def test_year_store_writes_one_file_per_year_and_default_partition(spark, tmp_dir):
    df = permissive_scan(lines_df(spark, [SAMPLE, SAMPLE.replace("2024", "2031"), "1\t2"]))
    out = os.path.join(tmp_dir, "by_year")
    store_by_year(spark, df.drop("line_no") if "line_no" in df.columns else df, out)
    dirs = sorted(ClusterFs(spark).list_dirs(out))
    assert dirs == ["y=2024", "y=2031", "y=__HIVE_DEFAULT_PARTITION__"]
    assert all(len(data_files(spark, f"{out}/{d}")) == 1 for d in dirs)
    with open(os.path.join(out, "y=2024", data_files(spark, f"{out}/y=2024")[0])) as f:
        text = f.read()
    assert text == "512\tOKSANA\tSURVEYOR\t77\t2024-11-3\t4100.0\t\t30\n"
    back = read_tsv_partitioned(spark, out, EMP_WITH_YEAR_SCHEMA)
    assert sorted(r["y"] or "" for r in back.collect()) == ["", "2024", "2031"]
    assert not [d for d in os.listdir(tmp_dir) if d != "by_year"]
    store_by_year(spark, df, out)
    assert sorted(ClusterFs(spark).list_dirs(out)) == dirs
    assert len(os.listdir(os.path.join(tmp_dir, "_superseded"))) == 1


@pytest.mark.parametrize("codec", COMPRESSION_CODECS)
def test_compression_codecs_round_trip(spark, tmp_dir, codec):
    df = permissive_scan(lines_df(spark, [SAMPLE, SAMPLE.replace("2024", "2031")]))
    out = f"{tmp_dir}/{codec}"
    write_tsv_partitioned(df, out, "y", compression=codec)
    back = read_tsv_partitioned(spark, out, EMP_WITH_YEAR_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_compaction_never_overwrites_its_input(spark, tmp_dir):
    with pytest.raises(ValueError):
        compact_partitions(spark, tmp_dir, tmp_dir, "y", EMP_WITH_YEAR_SCHEMA)
    with pytest.raises(ValueError):
        compact_partitions(spark, tmp_dir, f"{tmp_dir}/inner", "y", EMP_WITH_YEAR_SCHEMA)


def test_lines_by_year_keep_text_unchanged(spark, tmp_dir):
    lines = spark.createDataFrame([("2024", SAMPLE), ("2024", SAMPLE), ("2031", "x\t2031")],
                                  "y string, line string")
    out = f"{tmp_dir}/lines"
    write_lines_by_key(lines.repartition(3), out, "y")
    files = data_files(spark, f"{out}/y=2024")
    assert len(files) == 1
    with open(os.path.join(out, "y=2024", files[0])) as f:
        assert f.read() == f"{SAMPLE}\n{SAMPLE}\n"


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_batch_reload_sequence(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    root = os.path.join(tmp_dir, "store")
    os.makedirs(src)
    e1 = os.path.join(src, "emp-1.txt")
    e2 = os.path.join(src, "emp-2.txt")
    row80 = "1\tA\tX\t\t1980-01-01\t1.0\t\t10"
    row81 = "2\tB\tX\t\t2031-01-01\t1.0\t\t10"

    def pairs():
        df = read_employee_batches(spark, root)
        return sorted({(r["batch"], r["y"]) for r in df.collect()})

    _write(e1, [row80, row81])
    load_employee_file(spark, e1, root)
    assert pairs() == [("1", "1980"), ("1", "2031")]
    _write(e2, [row80])
    load_employee_file(spark, e2, root)
    assert pairs() == [("1", "1980"), ("1", "2031"), ("2", "1980")]
    before = sorted(tuple(r) for r in read_employee_batches(spark, root).collect())
    load_employee_file(spark, e1, root)
    assert sorted(tuple(r) for r in read_employee_batches(spark, root).collect()) == before
    _write(e1, [row80])
    load_employee_file(spark, e1, root)
    assert pairs() == [("1", "1980"), ("2", "1980")]
    bad = os.path.join(src, "emp.txt")
    _write(bad, [row80])
    with pytest.raises(ValueError):
        load_employee_file(spark, bad, root)
    assert pairs() == [("1", "1980"), ("2", "1980")]
    assert not [d for d in os.listdir(os.path.join(root)) if d.startswith("_staging")]


def test_chain_depths_handle_chains_missing_managers_and_cycles(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]
    df = spark.createDataFrame(edges, "emp_no int, mgr int")
    got = {r["node"]: (r["depth"], r["top"]) for r in chain_depths(df).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (0, 5), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None)}


def test_long_chain_finishes_in_logarithmic_rounds(spark):
    n = 300
    edges = [(i, i - 1 if i > 0 else None) for i in range(n)]
    df = spark.createDataFrame(edges, "emp_no int, mgr int")
    got = chain_depths(df).filter(F.col("node") == n - 1).first()
    assert (got["depth"], got["top"]) == (n - 1, 0)
