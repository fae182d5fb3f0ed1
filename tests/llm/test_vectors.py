"""Hard negatives and nearest neighbours against plain comparisons of all rows, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logweave.llm import hard_negatives, neighbours, vector_blocks

ROWS = "vec_id bigint, embedding array<float>, label int, score double, n string"
NAN, INF = float("nan"), float("inf")


def clustered(seed: int, n: int, width: int = 12) -> list[tuple]:
    """Invented vectors around a few centres, with ties, copies and odd rows; `score` and `n` only share names."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(size=width) * 0.4).astype("f4").tolist(), int(rng.integers(0, 3)), 1.0, "x") for i in range(n)]
    rows += [(n + i, rows[10][1], i % 3, None, None) for i in range(60)]  # copies of one vector
    rows += [(n + 100, None, 1, None, None), (n + 101, [1.0, None, 2.0], 1, None, None), (n + 102, [NAN] * width, 1, None, None),
             (n + 103, [INF] + [0.0] * (width - 1), 0, None, None), (n + 104, [0.0] * width, 2, None, None), (n + 105, [1.0, 2.0], 0, None, None),
             (n + 106, rows[3][1], None, None, None), (n + 107, [], 1, None, None), rows[20]]
    return rows


def usable(rows: list[tuple]) -> dict[int, tuple[np.ndarray, int | None]]:
    found = {}
    for vec_id, vector, label, *_ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found[vec_id] = (np.pad(np.array(vector, "f8"), (0, 12 - len(vector))), label)
    return found


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    known = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in usable(rows).items() if label is not None}
    found = set()
    for anchor, (vector, label) in known.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, other_label) for i, (other, other_label) in known.items() if i != anchor)
        for positive, p_id, _ in [x for x in scored if x[2] == label][:5]:
            window = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            found |= {(anchor, p_id, rank, x[1], -positive, -x[0]) for rank, x in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e3, 3e5])
def test_hard_negatives(spark, scale):
    """Also with scores beyond what floating-point numbers hold exactly."""
    rows = [(i, v and [x and x * scale for x in v], *rest) for i, v, *rest in clustered(1, 500)]
    rows = [(i, v and np.array(v, "f4").tolist() if None not in (v or []) else v, *rest) for i, v, *rest in rows]
    got = hard_negatives.mine(spark.createDataFrame(rows, ROWS).repartition(5), "vec_id % 10 = 0").collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 10)
    assert len(got) == len(set(got)) > 100


def test_neighbours_are_the_nearest(spark):
    rows = clustered(2, 1500)
    got = {}
    for r in neighbours.find_neighbours(spark.createDataFrame(rows, ROWS).repartition(5), "vec_id % 10 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    known = {i: v for i, (v, _) in usable(rows).items() if v.any()}
    ids, vectors = np.array(list(known)), np.stack(list(known.values()))
    assert set(got) == {i for i in known if i % 10 == 0}
    met = []
    for query, found in got.items():
        distance = np.sqrt(((vectors - known[query]) ** 2).sum(1))
        nearest = [int(ids[i]) for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        assert [r.rank for r in found] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in found] == sorted((r.score, r.vec_id) for r in found)
        assert all(math.isclose(r.score, distance[ids == r.vec_id][0], abs_tol=1e-12) for r in found)
        met.append(len({r.vec_id for r in found} & set(nearest)) / 10)
    assert np.mean(met) > 0.93


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 900.0], 1), (2, [-5000.0, 0.0], 2)], "vec_id int, embedding array<double>, label int")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours.find_neighbours(few, "vec_id = 0").collect()]
    assert sorted(got) == [(0, 1, 1), (0, 2, 2)]
    assert neighbours.find_neighbours(few.limit(0), "true").count() == 0
    assert neighbours.find_neighbours(few.limit(1), "true").count() == 0
    assert hard_negatives.mine(few.limit(0), "true").count() == 0


def test_many_queries_are_dealt_to_groups_of_rows(spark, monkeypatch):
    """Queries too large to broadcast meet every row as well."""
    monkeypatch.setattr(vector_blocks, "GROUP_BYTES", 2000)
    monkeypatch.setattr(vector_blocks.meet, "__defaults__", (0,))
    rows = clustered(3, 300)
    got = hard_negatives.mine(spark.createDataFrame(rows, ROWS).repartition(5), "vec_id % 10 = 0").collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 10)
