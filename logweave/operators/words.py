"""Token counting over text columns with JVM split semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import jvm_split


def tokens(df: DataFrame, text_col: str, sep: str, keep: tuple[str, ...] = (),
           out_col: str = "word") -> DataFrame:
    """One row per token of each text value (NULL text gives none).

    Splitting keeps empty tokens inside the text, drops trailing ones, gives one empty token for
    an empty text and none for a text made only of separators. Case and spaces are kept.
    """
    return df.select(*keep, F.explode(jvm_split(text_col, sep)).alias(out_col))


def word_count(df: DataFrame, text_col: str, sep: str = " ", keys: tuple[str, ...] = (),
               count_col: str = "count") -> DataFrame:
    """Occurrences of each token (per extra key columns), aggregated map-side before the shuffle."""
    return (
        tokens(df, text_col, sep, keep=keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def list_size(c, sep: str = ",") -> F.Column:
    """Number of items in a separated list (NULL for NULL), with JVM split semantics."""
    return F.size(jvm_split(c, sep))
