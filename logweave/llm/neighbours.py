"""Approximate nearest neighbours by multiprobe hashing with Gaussian (2-stable) projections.

A table cuts several random projections of a vector into cells; together the cell numbers name a bucket. A
query looks up its own bucket and those beside it, in the order in which they are likely to hold a vector at
the usual neighbour distance, until a near neighbour has been met with the wanted probability. The
candidates of all tables are merged and ranked by their exact distance.

Rows are indexed where they lie: each block of rows carries its buckets, and every query visits every block. So
a bucket that holds a third of all rows is spread over the cluster like the rows themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import store
from logweave.llm.vector_blocks import meet, number_type, same_width, slices, stored_blocks, unpack, usable_vectors

TABLES, PROJECTIONS = 8, 14
CELL = 3.0  # cell width in neighbour distances
PROBES = 512  # buckets a table may offer; a query that needs more compares all rows
CHANCE = 0.96  # wanted probability of meeting a neighbour
SAMPLE = 2048  # vectors from which the neighbour distance is estimated


class Buckets:
    """The hash functions of all tables. `distance` is how far a neighbour usually lies."""

    def __init__(self, dimensions: int, distance: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.distance, self.width = distance, CELL * distance
        self.directions = rng.normal(size=(dimensions, TABLES * PROJECTIONS))
        self.shift = rng.uniform(0, self.width, TABLES * PROJECTIONS)
        self.factors = rng.integers(1 << 62, size=(TABLES, PROJECTIONS)) * 2 + 1

    def _cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers and the positions inside the cells, per vector, table and projection."""
        at = ((vectors @ self.directions[:vectors.shape[1]] + self.shift) / self.width).reshape(-1, TABLES, PROJECTIONS)
        cells = np.floor(at)
        return np.clip(cells, -2.0 ** 62, 2.0 ** 62).astype("int64"), at - cells

    def of_rows(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {"buckets": (self._cells(vectors)[0] * self.factors).sum(-1)}

    def of_queries(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """`buckets` to visit, most promising first in every table, and whether they are `enough`."""
        parts = [self._probe(vectors[part]) for part in slices(len(vectors))]
        return {"buckets": np.concatenate([p[0] for p in parts]), "enough": np.concatenate([p[1] for p in parts])}

    def _probe(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, inside = self._cells(vectors)
        # A neighbour's projection is normal around the query's: the chances of the cell below, the same and the next.
        edges = _below(CELL * (np.arange(-1, 3) - inside[..., None]))
        chances = np.log(np.maximum(np.diff(edges), 1e-30))
        # The best PROBES combinations grow projection by projection, as the beginning of a best one is a best one.
        buckets, total = np.zeros((*cells.shape[:2], 1), "int64"), np.zeros((*cells.shape[:2], 1))
        for i in range(PROJECTIONS):
            steps = (cells[..., i, None] + np.arange(-1, 2)) * self.factors[:, i, None]
            buckets = (buckets[..., None] + steps[:, :, None]).reshape(*cells.shape[:2], -1)
            total = (total[..., None] + chances[:, :, None, i]).reshape(buckets.shape)
            best = np.argsort(-total, axis=-1)[..., :PROBES] if total.shape[-1] > PROBES else np.argsort(-total, axis=-1)
            buckets, total = np.take_along_axis(buckets, best, -1), np.take_along_axis(total, best, -1)
        met = 1 - np.prod(1 - np.minimum(np.cumsum(np.exp(total), -1), 1), axis=1)
        needed = (met < CHANCE).sum(-1) + 1
        visited = np.arange(total.shape[-1])[None, None] < needed[:, None, None]
        return np.where(visited, buckets, buckets[..., :1]).reshape(len(vectors), -1), met[:, -1] >= CHANCE


def _below(z: np.ndarray) -> np.ndarray:
    """Share of a standard normal distribution below z, within 1e-7 (a rational approximation of erf)."""
    x = np.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * np.exp(-x * x)
    return np.where(z < 0, tail / 2, 1 - tail / 2)


def fit_buckets(known: DataFrame, k: int) -> tuple[Buckets, int]:
    """Hash functions for stored vectors, and the number of these.

    The neighbour distance comes from SAMPLE vectors, drawn by a hash of their id: their neighbours within
    the sample stand for the k-th neighbours among all.
    """
    n, dimensions = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    sample = np.zeros((len(rows), dimensions or 1))
    for row, found in zip(sample, rows):
        row[:len(found.vector)] = found.vector
    if len(rows) < 2:
        return Buckets(sample.shape[1], 1.0), n
    place = min(len(rows) - 1, math.ceil(k * len(rows) / n))
    squares = (sample ** 2).sum(1)
    apart = np.partition(squares[:, None] + squares - 2 * sample @ sample.T, place, axis=1)[:, place]
    return Buckets(sample.shape[1], float(np.sqrt(max(np.quantile(apart, 0.9), 0))) or 1.0), n


def nearest(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the k nearest vectors but the query's own, nearest first, ties by id."""
    other = ids != own_id
    ids, vectors = ids[other], vectors[other]
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    if len(ids) > k:
        close = distance <= np.partition(distance, k - 1)[k - 1]
        ids, distance = ids[close], distance[close]
    order = np.lexsort((ids, distance))[:k]
    return ids[order], distance[order]


def _search(queries: DataFrame, rows: DataFrame, query_types: dict, row_types: dict, k: int) -> DataFrame:
    """(query_id, vec_id, score): per query its k nearest candidates among all blocks."""
    def compare(frames):
        for frame in frames:
            for pair in frame.itertuples(index=False):
                q_id, q, probes, enough = unpack(pair, query_types, "query_")
                r_id, r, buckets = unpack(pair, row_types, "row_")
                q, r = same_width(q.astype("f8"), r.astype("f8"))
                known, at = np.unique(buckets, return_inverse=True)
                at, out = at.reshape(buckets.shape), []
                for own_id, query, visit, sure in zip(q_id, q, probes, enough):
                    visited = np.zeros(len(known), bool)
                    place = np.minimum(np.searchsorted(known, visit), len(known) - 1)
                    visited[place[known[place] == visit]] = True
                    candidates = np.flatnonzero(visited[at].any(1)) if sure else slice(None)
                    ids, distances = nearest(query, own_id, r_id[candidates], r[candidates], k)
                    out.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": distances}))
                yield pd.concat(out)

    found = meet(queries, rows).mapInPandas(compare, "query_id bigint, vec_id bigint, score double")
    return found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)")).where(f"rank <= {k}")


def find_neighbours(rows: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query, by Euclidean distance.

    rows has vec_id and embedding; is_query is an SQL condition on vec_id. Vectors that are NULL, zero, or hold
    a component that is NULL or not finite take no part. Rows that repeat an id count once, shorter vectors are
    filled up with zeros, and ties go by id. A query that met fewer than k rows is compared with all.
    """
    vectors = usable_vectors(rows, "vec_id", "embedding").where("exists(embedding, x -> x != 0)")
    known = store(vectors.selectExpr("cast(vec_id AS bigint) AS vec_id", "embedding AS vector"), "vectors")
    buckets, n = fit_buckets(known, k)
    row_types = {"vec_id": "<i8", "vector": number_type(known, "vector"), "buckets": "<i8"}
    query_types = {**row_types, "enough": "?"}
    index = stored_blocks(known, row_types, "row_", buckets.of_rows)
    found = store(_search(stored_blocks(known.where(is_query), query_types, "query_", buckets.of_queries), index, query_types, row_types, k), "neighbours")
    short = store(known.where(is_query).join(found.where(f"rank = {min(k, n - 1)}"), F.col("query_id") == known.vec_id, "left_anti"), "short-queries")
    if n > 1 and not short.isEmpty():
        def anywhere(vectors: np.ndarray) -> dict[str, np.ndarray]:
            return {"buckets": np.zeros((len(vectors), 2)), "enough": np.zeros(len(vectors), bool)}

        more = _search(stored_blocks(short, query_types, "query_", anywhere), index, query_types, row_types, k)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest rows of one embedding in a hundred, among all embeddings."""
    return find_neighbours(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), "vec_id % 100 = 0")
