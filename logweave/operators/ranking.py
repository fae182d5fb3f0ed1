"""Global and per-group top-k with deterministic tie-breaks.

Per-group top-k is a row_number window filtered to n, which Spark plans as a partial
WindowGroupLimit before the shuffle, so each map task sends at most n rows per group. A global
top-k becomes TakeOrderedAndProject: no range shuffle, each task keeps only k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_metric(df: DataFrame, metric: str, keys: Sequence[str] = ()) -> DataFrame:
    """Global sort: metric descending, then keys ascending (NULL last) as the tie-break."""
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first n rows of each group under `order`; rank is 1..n without gaps."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under `order`, with rank 1..k; ties never add rows.

    The limit runs first (TakeOrderedAndProject), so the unpartitioned window that numbers the
    rows only ever sees k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
