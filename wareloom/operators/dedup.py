"""Deterministic per-key ranking: winners (``keep_best``) and losers.

A ranking partitions by the key and orders by the caller's columns followed by
every remaining column ascending with NULLs last, so only rows identical in
all columns can tie and the result does not depend on row order or
partitioning.  Rank once and split when both winners and losers are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.functions.columns import rank_order


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rank_rows(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    tie_columns: Sequence[str] | None = None,
    rn: str = "rn",
) -> DataFrame:
    """Rows with a non-NULL key, numbered 1.. within each key.

    ``tie_columns`` defaults to the frame's columns in schema order; they
    follow ``order`` ascending with NULLs last.
    """
    keys = _keys(key)
    ties = list(df.columns) if tie_columns is None else list(tie_columns)
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    window = Window.partitionBy(*keys).orderBy(*rank_order(order, ties, skip=keys))
    return nonnull.withColumn(rn, F.row_number().over(window))


def rank_all_rows(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    tie_columns: Sequence[str] | None = None,
    rn: str = "rn",
) -> DataFrame:
    """Every row, numbered within its key as :func:`rank_rows` numbers it;
    rows with a NULL key keep ``rn`` NULL.

    NULL-key rows are spread over partitions by a hash of the whole row, so
    they never gather in one group however many there are.
    """
    ties = list(df.columns) if tie_columns is None else list(tie_columns)
    spread = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*df.columns).cast("string")))
    window = Window.partitionBy(spread).orderBy(*rank_order(order, ties, skip=[key]))
    return df.withColumn(rn, F.when(F.col(key).isNotNull(), F.row_number().over(window)))


def keep_best(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """The first row per non-NULL key under the ranking of :func:`rank_rows`."""
    return rank_rows(df, key, order, tie_columns).where(F.col("rn") == 1).drop("rn")


def losers(ranked: DataFrame, rn: str = "rn") -> DataFrame:
    """Rows of a ranked frame beyond the first per key (``rn`` kept)."""
    return ranked.where(F.col(rn) > 1)


def winners(ranked: DataFrame, rn: str = "rn") -> DataFrame:
    """Rows of a ranked frame that are first per key (``rn`` dropped)."""
    return ranked.where(F.col(rn) == 1).drop(rn)
