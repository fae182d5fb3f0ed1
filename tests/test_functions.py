"""Column expressions on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from logweave.functions import (
    access_ts,
    batch_of_file,
    date_parts,
    decimal_double,
    float_literal_double,
    hire_year,
    ip_prefix,
    jvm_split,
    long_or_zero,
    normalize_access_time,
    strict_int,
    trim_ctl,
    url_path,
    url_without_query,
)
from logweave.operators.words import list_size


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def apply(spark, values, expr, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(expr).collect()]


URL_CASES = [
    # url, path, host-and-path
    # Scheme and host only, a bare slash, nested folders, a query after the path.
    ("https://news.example", "", "news.example"),
    ("https://news.example/", "/", "news.example/"),
    ("https://cdn.example/img/2026/a-1.png", "/img/2026/a-1.png", "cdn.example/img/2026/a-1.png"),
    ("https://shop.example/cart?item=7&n=2#pay", "/cart", "shop.example/cart"),
    ("http://h/a?x=1", "/a", "http://h/a"),
    ("https://h/a#top", "/a#top", "h/a#top"),
    ("https://h/a b", "/a b", "h/a b"),
    ("h/a//b", "/ab", "h/a//b"),
    ("https://h?x=/y", "", "h"),
    ("  https://h/a \t", "/a", "h/a"),
    (None, None, None),
]


def test_url_path_and_url_without_query(spark):
    urls = [u for u, _, _ in URL_CASES]
    assert apply(spark, urls, url_path("c")) == [p for _, p, _ in URL_CASES]
    assert apply(spark, urls, url_without_query("c")) == [r for _, _, r in URL_CASES]


def test_trim_removes_control_characters_but_keeps_inner_text(spark):
    values = [" a ", "\t\x01a b\r\n", "　a", "", None]
    assert apply(spark, values, trim_ctl("c")) == ["a", "a b", "　a", "", None]


def test_integer_traffic_rules(spark):
    values = ["100", " 20 ", "1.5", "1d", "AAA", "1BB", "-40", "+5", "１２", "1e3",
              "12345678901234567890", "", None, "n/a", "NaN", "inf"]
    want = [100, 20, 0, 0, 0, 0, -40, 5, 0, 0, 0, 0, 0, 0, 0, 0]
    assert apply(spark, values, long_or_zero("c")) == want


def test_floating_point_traffic_reads_jvm_literals(spark):
    values = ["100", " 20 ", "1.5", "1d", "AAA", "1e3", "2.5F", "inf", "-Infinity", "NaN",
              "0x1p3", "１２", "", None]
    got = apply(spark, values, float_literal_double("c"))
    assert got[:7] == [100.0, 20.0, 1.5, 1.0, None, 1000.0, 2.5]
    assert got[7] == float("inf") and got[8] == float("-inf") and got[9] != got[9]
    assert got[10:] == [None, None, None, None]


def test_domain_sums_follow_both_readings(spark):
    """Integer traffic treats junk as 0; floating traffic sums what parses, NULL if nothing."""
    rows = [("a", "100"), ("a", " 20 "), ("a", "1.5"), ("a", "1d"), ("a", "AAA"), ("b", "1BB")]
    df = spark.createDataFrame(rows, "domain string, traffic string")
    out = {
        r["domain"]: (r["i"], r["d"])
        for r in df.groupBy("domain").agg(
            F.sum(long_or_zero("traffic")).alias("i"),
            F.sum(float_literal_double("traffic")).alias("d"),
        ).collect()
    }
    assert out == {"a": (120, 122.5), "b": (0, None)}


def test_access_time_normalization_and_parsing(spark):
    values = ["[2017/01/01 00:00:00]", "[2026-03-01 10:00:00]", "[-]", "01/03/2026:10:00:00",
              "[2026-02-30 10:00:00]", "[2026-3-1 10:00:00]", None]
    assert apply(spark, values, normalize_access_time("c"))[:3] == [
        "2017-01-01 00:00:00", "2026-03-01 10:00:00", "-"]
    assert apply(spark, values, access_ts("c")) == [
        datetime.datetime(2017, 1, 1), datetime.datetime(2026, 3, 1, 10), None, None, None, None,
        None]


def test_ip_prefix(spark):
    values = ["192.168.1.1", " 10.0.1.1 ", "10", "fe80::1", "", None]
    assert apply(spark, values, ip_prefix("c")) == ["192.168", "10.0", "10", "fe80::1", "", None]


@pytest.mark.parametrize("sep", [",", " ", "\t"])
def test_jvm_split_drops_only_trailing_empty_items(spark, sep):
    values = [f"a{sep}b{sep}c", "a", f"a{sep}{sep}b", f"a{sep}b{sep}{sep}", f"{sep}{sep}", "",
              f"{sep}a", None]
    want = [["a", "b", "c"], ["a"], ["a", "", "b"], ["a", "b"], [], [""], ["", "a"], None]
    assert apply(spark, values, jvm_split("c", sep)) == want


def test_list_size_counts_items(spark):
    values = ["a,b,c", "a", "a,,b", "a,b,,", ",,", "", None]
    assert apply(spark, values, list_size("c")) == [3, 1, 3, 2, 0, 1, None]


def test_hire_year_and_date_parts(spark):
    values = ["1910-12-17", "1915-5-1", "81-1-1", "2020-13-45", "", None]
    assert apply(spark, values, hire_year("c", "prefix")) == ["1910", "1915", "81-1", "2020", "", None]
    assert apply(spark, values, hire_year("c", "before_dash")) == ["1910", "1915", "81", "2020", "", None]
    parts = [tuple(p) if p else p for p in apply(spark, values, date_parts("c"))]
    assert parts == [("1910", "12", "17"), (None, None, None), (None, None, None),
                     ("2020", "13", "45"), (None, None, None), (None, None, None)]


def test_batch_of_file(spark):
    values = ["emp-1.txt", "emp-020.txt", "emp.txt", "EMP-7.TXT", "staff-3.txt", "emp7.txt"]
    got = [tuple(r) for r in apply(spark, values, batch_of_file("c"))]
    assert got == [("emp", "1"), ("emp", "020"), (None, None), (None, None), ("staff", "3"),
                   (None, None)]


def test_strict_numbers(spark):
    assert apply(spark, ["123", " 123", "123a", "x", "-7", "99999999999"], strict_int("c")) == [
        123, None, None, None, -7, None]
    assert apply(spark, ["2850.00", " 1234.5 ", "n/a", "", "1e2", ".5", "NaN"],
                 decimal_double("c")) == [2850.0, 1234.5, None, None, 100.0, 0.5, None]


def test_lenient_numbers_give_default_only_for_blank(spark):
    from logweave.functions import to_double, to_int, to_long

    values = ["", "  ", None, "7", " 8 ", "x", "99999999999", "1.5"]
    assert apply(spark, values, to_int("c", 5)) == [5, 5, 5, 7, 8, 0, 0, 0]
    assert apply(spark, values, to_long("c", 5)) == [5, 5, 5, 7, 8, 0, 99999999999, 0]
    assert apply(spark, values, to_double("c", 2.5)) == [2.5, 2.5, 2.5, 7.0, 8.0, 0.0, 99999999999.0, 1.5]


def test_split_fields_find_and_count(spark):
    from logweave.operators.common import count_rows, find_rows, split_fields

    lines = spark.createDataFrame([("2018-09-04,G301",), ("2018-09-04",), ("a,b,c",)], "line string")
    got = [tuple(r) for r in split_fields(lines, ",", ["date", "user"]).collect()]
    assert got == [("2018-09-04", "G301"), ("2018-09-04", None), ("a", "b")]
    people = spark.createDataFrame([(3, 20), (1, 70), (2, None)], "id int, age int")
    assert [r["id"] for r in find_rows(people, F.col("age") >= 18).collect()] == [1, 3]
    assert count_rows(people).first()["count"] == 3
    assert count_rows(people, F.col("age") > 60).first()["count"] == 1
