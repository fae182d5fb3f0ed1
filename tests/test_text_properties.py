"""Split and URL expressions agree with plain-Python models on random texts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.functions import jvm_split


def jvm_split_model(text: str, sep: str) -> list[str]:
    """String.split with a one-character separator: trailing empty items are dropped, and an
    empty text gives one empty item."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = st.lists(st.text(alphabet="ab, \t", max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(texts=TEXTS, sep=st.sampled_from([",", " ", "\t"]))
def test_jvm_split_matches_the_model(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(jvm_split("c", sep)).collect()]
    assert got == [jvm_split_model(t, sep) for t in texts]


CTL = "".join(chr(i) for i in range(0x21))


def url_path_model(url):
    if url is None:
        return None
    t = url.strip(CTL)
    i = t.find("//")
    if i >= 0:
        t = t[:i] + t[i + 2:]
    slash, question = t.find("/"), t.find("?")
    if slash < 0 or (0 <= question < slash):
        return ""
    return t[slash:].split("?")[0]


def url_without_query_model(url):
    if url is None:
        return None
    t = url.strip(CTL)
    i = t.find("https://")
    if i >= 0:
        t = t[:i] + t[i + 8:]
    return t.split("?")[0]


URLS = st.lists(
    st.one_of(
        st.none(),
        st.builds(lambda a, b: a + b,
                  st.sampled_from(["", "https://", "http://", " https://", "//", "h?x"]),
                  st.text(alphabet="h/?#a. \t", max_size=10)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(urls=URLS)
def test_url_parts_match_the_model(spark, urls):
    from logweave.functions import url_path, url_without_query

    df = spark.createDataFrame([(u,) for u in urls], "c string")
    got = [tuple(r) for r in df.select(url_path("c"), url_without_query("c")).collect()]
    assert got == [(url_path_model(u), url_without_query_model(u)) for u in urls]


def access_ts_model(raw):
    """Normalize ('/' to '-', brackets removed), then read yyyy-MM-dd HH:mm:ss strictly."""
    import datetime
    import re

    if raw is None:
        return None
    n = raw.replace("/", "-").replace("[", "").replace("]", "")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", n):
        return None
    try:
        return datetime.datetime.strptime(n, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


TIMES = st.lists(
    st.one_of(
        st.none(),
        st.builds(
            lambda open_, y, mo, d, h, mi, s, sep, close: (
                f"{open_}{y:04d}{sep}{mo:02d}{sep}{d:02d} {h:02d}:{mi:02d}:{s:02d}{close}"),
            st.sampled_from(["[", "", "[["]), st.integers(1, 9999), st.integers(0, 13),
            st.integers(0, 32), st.integers(0, 25), st.integers(0, 60), st.integers(0, 60),
            st.sampled_from(["-", "/"]), st.sampled_from(["]", "", "]x"]),
        ),
        st.text(alphabet="[]/-: 0123", max_size=22),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(times=TIMES)
def test_access_ts_matches_the_model(spark, times):
    from logweave.functions import access_ts

    df = spark.createDataFrame([(t,) for t in times], "c string")
    got = [r[0] for r in df.select(access_ts("c")).collect()]
    assert got == [access_ts_model(t) for t in times]
