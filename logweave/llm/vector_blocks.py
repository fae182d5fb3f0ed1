"""Blocks of vectors: many rows packed into one, so that whole blocks meet in a task and NumPy compares them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import BROADCAST_BYTES, store, stored_bytes

GROUP_BYTES = 64 << 20  # rows compared in one task where the queries are too many to broadcast
SLICE = 128  # queries scored at once, which bounds the memory of a comparison


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id_col, vector_col, others) of rows whose vector holds only finite numbers; one row per id.

    Rows that repeat an id are taken for one item: the least of them counts.
    """
    v = f"`{vector_col}`"
    finite = f"{v} IS NOT NULL AND NOT exists({v}, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    names = [vector_col, *others]
    return (rows.where(finite).where(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.min(F.struct(*names)).alias("least")).select(id_col, *[f"least.{name}" for name in names]))


def number_type(rows: DataFrame, vector_col: str) -> str:
    """The NumPy type that holds a vector column's numbers exactly."""
    return "<f4" if dict(rows.dtypes)[vector_col] == "array<float>" else "<f8"


def as_matrix(values: pd.Series, dtype: str) -> np.ndarray:
    """A row per value; arrays that are shorter than the longest are filled up with zeros."""
    if not len(values) or np.isscalar(values.iloc[0]):
        return values.to_numpy(dtype).reshape(-1, 1)
    lengths = {len(value) for value in values}
    if len(lengths) == 1:
        return np.stack(values.to_list()).astype(dtype)
    matrix = np.zeros((len(values), max(lengths)), dtype)
    for row, value in zip(matrix, values):
        row[:len(value)] = value
    return matrix


def stored_blocks(rows: DataFrame, types: dict[str, str], prefix: str,
                  derive: Callable[[np.ndarray], dict[str, np.ndarray]] | None = None) -> DataFrame:
    """Blocks of up to one Arrow batch of rows, sorted by the first column, and stored.

    Each column of `types` (name to NumPy type) becomes a binary column, prefixed; `<prefix>n` counts the rows.
    Columns that `rows` lacks come from `derive`, which makes them from the matrix of vectors.
    """
    first = next(iter(types))
    given = [name for name in types if name in rows.columns]

    def blocks(frames):
        for frame in frames:
            if len(frame):
                frame = frame.sort_values(first)
                found = {name: as_matrix(frame[name], types[name]) for name in given}
                if derive:
                    found |= derive(found["vector"])
                yield pd.DataFrame({f"{prefix}n": [len(frame)], **{
                    prefix + name: [found[name].astype(dtype).tobytes()] for name, dtype in types.items()}})

    schema = ", ".join([f"{prefix}n int", *[f"{prefix}{name} binary" for name in types]])
    return store(rows.select(*given).mapInPandas(blocks, schema), f"{prefix.strip('_')}-blocks")


def meet(queries: DataFrame, rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Every block of queries beside every block of rows (both stored).

    Few queries are broadcast and the rows stay where they are. More are copied to groups of rows, so a task
    holds a bounded share of both.
    """
    small = stored_bytes(queries) <= broadcast_bytes
    groups = 1 if small else math.ceil(stored_bytes(rows) / GROUP_BYTES)
    copies = queries.withColumn("row_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    grouped = rows.withColumn("row_group", F.expr(f"int(pmod(xxhash64(*), {groups}))"))
    return grouped.join(F.broadcast(copies) if small else copies, "row_group")


def unpack(row, types: dict[str, str], prefix: str) -> list[np.ndarray]:
    """The matrices of a block; columns of one number come as vectors."""
    found = []
    for name, dtype in types.items():
        matrix = np.frombuffer(getattr(row, prefix + name), dtype).reshape(getattr(row, f"{prefix}n"), -1)
        found.append(matrix[:, 0] if matrix.shape[1] == 1 and name != "vector" else matrix)
    return found


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where every sum fits, else as 64-bit integers."""
    largest = max((np.linalg.norm(m.astype("f8"), axis=1).max(initial=0) for m in (a, b)), default=0) ** 2
    if largest < 1 << 24:
        return a.astype("f4") @ b.astype("f4").T
    if largest < 1 << 53:
        return a.astype("f8") @ b.astype("f8").T
    return a.astype("i8") @ b.astype("i8").T


def first_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k highest allowed scores; equal scores go to earlier columns."""
    if k < scores.shape[1]:
        least = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
        cut = np.partition(np.where(allowed, scores, least), -k, axis=1)[:, -k, None]
        allowed = allowed & (scores >= cut)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def slices(n: int) -> Iterator[slice]:
    return (slice(at, at + SLICE) for at in range(0, n, SLICE))

