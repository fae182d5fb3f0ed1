"""Hard negatives for contrastive training: unlike rows that score almost as high as an anchor's positives.

Each positive opens a window of scores, from a share of its own score up to it. The windows of an anchor
overlap, so they are not searched one by one. The positives' scores, their upper limits, cut the score range
into disjoint slots, and every block of rows keeps only the best few of each slot. Merged from the highest
slot down, the kept rows form one list, in which the answer to a window is the beginning of the part that
starts with its slot. Work and memory per anchor do not depend on how many rows a window holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import store
from logweave.llm.vector_blocks import (
    first_columns,
    inner_products,
    meet,
    number_type,
    same_width,
    slices,
    stored_blocks,
    unpack,
    usable_vectors,
)

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_SHARE = 80  # per cent of the positive's score
NO_LIMIT = -(1 << 63)


def whole_numbers(rows: DataFrame, vector_col: str) -> DataFrame:
    """Components times SCALE, rounded down; beyond 62 bits they are cut off."""
    inside = f"greatest(-4.6e18D, least(4.6e18D, floor(double(x) * {SCALE}D)))"
    kind = dict(rows.dtypes)[vector_col]
    return rows.withColumn(vector_col, F.expr(f"cast(transform(`{vector_col}`, x -> {inside}) AS {kind})"))


def best_positives(anchors: DataFrame, rows: DataFrame, types: dict[str, str], k: int) -> DataFrame:
    """(anchor_id, positives): for each anchor its k best other rows of the same label, best first."""
    def compare(frames):
        for frame in frames:
            for pair in frame.itertuples(index=False):
                (a_id, a_label, a), (r_id, r_label, r) = unpack(pair, types, "anchor_"), unpack(pair, types, "row_")
                a, r = same_width(a, r)
                for part in slices(len(a)):
                    scores = inner_products(a[part], r)
                    allowed = (a_label[part, None] == r_label) & (a_id[part, None] != r_id)
                    at, column = first_columns(scores, allowed, k)
                    yield pd.DataFrame({"anchor_id": a_id[part][at], "vec_id": r_id[column], "score": scores[at, column].astype("int64")})

    found = meet(anchors, rows).mapInPandas(compare, "anchor_id bigint, vec_id bigint, score bigint")
    return (found.withColumn("place", F.expr("row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id)")).where(f"place <= {k}")
            .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("positives")))


def best_by_slot(anchors: DataFrame, rows: DataFrame, types: dict[str, str], k: int) -> DataFrame:
    """(anchor_id, negatives): the k best rows of other labels in each slot between the anchor's `limits`.

    The slots follow each other from the highest down, so the list is in order as a whole.
    """
    def compare(frames):
        for frame in frames:
            for pair in frame.itertuples(index=False):
                a_id, a_label, a, limits = unpack(pair, {**types, "limits": "<i8"}, "anchor_")
                r_id, r_label, r = unpack(pair, types, "row_")
                a, r = same_width(a, r)
                limits = np.hstack([limits.reshape(len(a), -1), np.full((len(a), 1), NO_LIMIT)])
                for part in slices(len(a)):
                    scores = inner_products(a[part], r)
                    unlike = a_label[part, None] != r_label
                    for slot, (upper, lower) in enumerate(zip(limits[part].T, limits[part, 1:].T)):
                        at, column = first_columns(scores, unlike & (scores <= upper[:, None]) & (scores > lower[:, None]), k)
                        yield pd.DataFrame({"anchor_id": a_id[part][at], "slot": slot, "vec_id": r_id[column],
                                            "score": scores[at, column].astype("int64")})

    found = meet(anchors, rows).mapInPandas(compare, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    return (found.withColumn("place", F.expr("row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, vec_id)")).where(f"place <= {k}")
            .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("negatives")))


def mine(rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, least_share: int = LEAST_SHARE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    rows has vec_id, embedding and label (a whole number); is_anchor is an SQL condition on them. Scores are
    inner products of the components' whole numbers, exact as long as they fit in 64 bits. Rows with a NULL in any of the three, or with a component
    that is NULL or not finite, take no part. Rows that repeat an id count once, shorter vectors are filled up
    with zeros, and equal scores go by id. Anchors without positives, and positives without negatives in
    their window, have no row.
    """
    known = whole_numbers(usable_vectors(rows.where("label IS NOT NULL"), "vec_id", "embedding", "label"), "embedding")
    known = known.selectExpr("vec_id", "label", "embedding AS vector")
    types = {"vec_id": "<i8", "label": "<i8", "vector": number_type(known, "vector")}
    blocks = stored_blocks(known, types, "row_")
    anchors = store(known.where(is_anchor), "anchors")
    found = store(best_positives(stored_blocks(anchors, types, "anchor_"), blocks, types, positives), "positives")
    limits = anchors.join(found.select(F.col("anchor_id").alias("vec_id"), F.transform(
        F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("positives", i)["score"], F.lit(NO_LIMIT))).alias("limits")), "vec_id")
    unlike = best_by_slot(stored_blocks(limits, {**types, "limits": "<i8"}, "anchor_"), blocks, types, negatives)
    window = f"""slice(filter(negatives, n -> n.score <= p.score AND
        100 * cast(n.score AS decimal(20, 0)) >= {least_share} * cast(p.score AS decimal(20, 0))), 1, {negatives})"""
    return (found.selectExpr("anchor_id", "explode(positives) AS p").join(unlike, "anchor_id")
            .selectExpr("anchor_id", "p", f"posexplode({window}) AS (place, n)")
            .selectExpr("anchor_id", "p.vec_id AS positive_id", "place + 1 AS rank", "n.vec_id AS negative_id",
                        "p.score AS positive_score", "n.score AS negative_score"))

