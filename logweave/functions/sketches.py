"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions._cols import as_col


def approx_distinct(c, lg_config_k: int = 12) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, from an HLL sketch.

    Unlike approx_count_distinct, the sketch counts small sets exactly (coupon-list mode), so
    groups with a handful of values do not suffer register collisions; large sets have a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k). Partial sketches are merged
    after the shuffle, and hll_sketch_agg can also be stored and unioned later (hll_union).
    """
    # The sketch skips empty strings, so every value enters it behind a fixed character.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), as_col(c).cast("string")), lg_config_k))
