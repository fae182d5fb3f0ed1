"""Visits, frequent paths, central pages and shared audiences against plain Python."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter, defaultdict

import pytest

from logweave.operators import visits
from logweave.sources.tables import read_table
from tests.conftest import DATA_ROOT, data_dir

CLICKS = "click_id bigint, visitor string, domain string, page string, clicked_at timestamp_ntz"
START = datetime.datetime(2026, 3, 1)


def plain_visits(clicks) -> dict[str, list[list[str]]]:
    found, last = defaultdict(list), {}
    for click_id, visitor, domain, page, at in sorted({tuple(c) for c in clicks if None not in tuple(c)}, key=lambda c: (c[4], c[0])):
        before = last.get((visitor, domain))
        if before is None or at - before[0] > datetime.timedelta(minutes=30):
            found[domain].append(steps := [page])
        else:
            steps = before[1]
            if steps[-1] != page:
                steps.append(page)
        last[visitor, domain] = (at, steps)
    return found


def plain_paths(sites: dict[str, list[list[str]]]) -> set[tuple]:
    found = set()
    for domain, walks in sites.items():
        counts, length = {}, 2
        while True:
            seen = Counter(p for w in walks for p in {tuple(w[i:i + length]) for i in range(len(w) - length + 1)})
            seen = {p: n for p, n in seen.items() if n >= 3 and 100 * n >= len(walks)}
            if not seen:
                break
            counts |= seen
            length += 1
        covered = {part for p, n in counts.items() for part in (p[1:], p[:-1]) if counts.get(part) == n}
        found |= {(domain, p, n) for p, n in counts.items() if p not in covered}
    return found


def plain_ranks(walks: list[list[str]]) -> dict[str, tuple[float, int]]:
    pages, moves = sorted({p for w in walks for p in w}), Counter(m for w in walks for m in zip(w, w[1:]))
    out, into = Counter(), Counter()
    for (a, b), n in moves.items():
        out[a] += n
        into[b] += n
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(200):
        stuck = sum(rank[p] for p in pages if not out[p])
        new = {p: 0.15 / len(pages) + 0.85 * stuck / len(pages) for p in pages}
        for (a, b), n in moves.items():
            new[b] += 0.85 * rank[a] * n / out[a]
        rank = new
    return {p: (rank[p], into[p]) for p in pages}


def invented_clicks(seed: int) -> list[tuple]:
    """Made-up clicks: a long walk that three visitors share, short random ones, reloads, repeats and NULLs."""
    rng, clicks = random.Random(seed), []
    long_walk = [f"/{rng.randrange(60)}" for _ in range(70)]
    for v in range(40):
        at = START + datetime.timedelta(minutes=rng.randrange(600))
        for page in long_walk if v < 3 else [f"/{rng.randrange(5)}" for _ in range(rng.randrange(1, 12))]:
            clicks.append((len(clicks), f"v{v}", "a.test" if v < 30 else "b.test", page, at))
            at += datetime.timedelta(minutes=rng.choice([0, 1, 30, 30, 31]) if v >= 3 else 1)
    clicks += [(len(clicks), "v1", "c.test", "/only", START), (len(clicks) + 1, None, "a.test", "/", START), (len(clicks) + 2, "v1", "a.test", None, START)]
    return clicks + clicks[:50]


@pytest.fixture(scope="module", params=["invented", "odd", "sf0.01"])
def clicks(request, spark):
    if request.param == "invented":
        return spark.createDataFrame(invented_clicks(4), CLICKS).repartition(3)
    folder = data_dir() if request.param == "sf0.01" else os.path.join(DATA_ROOT, "odd")
    return read_table(spark, folder, "visitor_clicks").select("click_id", "visitor", "domain", "page", "clicked_at")


def test_frequent_paths(clicks):
    got = [(r.domain, tuple(r.path), r.visits) for r in visits.frequent_paths(visits.visit_steps(clicks)).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == plain_paths(plain_visits(clicks.collect()))


def test_page_ranks(clicks):
    want = {(d, p): r for d, walks in plain_visits(clicks.collect()).items() for p, r in plain_ranks(walks).items()}
    got = visits.page_ranks(visits.visit_steps(clicks)).collect()
    assert len(got) == len(want)
    assert all(abs(r["rank"] - want[r.domain, r.page][0]) < 1e-10 and r.moves_in == want[r.domain, r.page][1] for r in got)


def test_ranks_of_large_sites_come_from_joins(spark):
    clicks = spark.createDataFrame(invented_clicks(5), CLICKS)
    steps = visits.visit_steps(clicks)
    want = {(r.domain, r.page): (r["rank"], r.moves_in) for r in visits.page_ranks(steps).collect()}
    got = visits.page_ranks(steps, tolerance=1e-4, moves_in_task=30).collect()
    assert len(got) == len(want)
    assert all(abs(r["rank"] - want[r.domain, r.page][0]) < 1e-3 and r.moves_in == want[r.domain, r.page][1] for r in got)


def test_overlap_of_large_audiences(spark):
    """Estimates from small samples stay near the exact numbers."""
    clicks = spark.range(60_000).selectExpr("explode(filter(array(if(id < 40000, 'a', NULL), if(id >= 30000, 'b', NULL), if(id % 10 = 0, 'c', NULL)), "
                                            "x -> x IS NOT NULL)) AS domain", "concat('v', id) AS visitor")
    got = {(r.site_a, r.site_b): (r.common, r.either) for r in visits.audience_overlap(clicks, sample=1024).collect()}
    for pair, (common, either) in {("a", "b"): (10_000, 60_000), ("a", "c"): (4000, 42_000), ("b", "c"): (3000, 33_000)}.items():
        assert abs(got[pair][0] - common) < 0.05 * either and abs(got[pair][1] - either) < 0.05 * either


def test_no_clicks(spark):
    none = spark.createDataFrame([], CLICKS)
    assert visits.frequent_paths(visits.visit_steps(none)).count() == 0
    assert visits.page_ranks(visits.visit_steps(none)).count() == 0
    assert visits.audience_overlap(none).count() == 0
