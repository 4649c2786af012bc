"""Deterministic deduplication by key, independent of input order.

Uses aggregations rather than windows, so duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.ordering import nulls_last


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    highest: Column | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first row per key, ordered by ``columns`` ascending with nulls last.

    ``columns`` defaults to all non-key columns. If the numeric expression ``highest`` is given,
    rows are ordered by it first, descending with nulls last. ``measures`` are aggregated over all
    rows of the key and appended as extra columns.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    priority_cols = [] if highest is None else [highest.isNull(), -highest]
    first_row = F.min(F.struct(*priority_cols, *nulls_last(columns))).alias("_winner")
    aggregated_df = df.groupBy(*keys).agg(first_row, *measures)
    measure_cols = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(
        *keys, *[f"_winner.{name}" for name in columns], *measure_cols
    )


def deduplicate_daily(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key and ``feed_date``."""
    return deduplicate_by_key(df.dropna(subset=[key]), [key, "feed_date"])


def get_latest_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row by ``feed_date`` per non-null key, breaking ties by lowest values."""
    return deduplicate_by_key(
        df.dropna(subset=[key]), [key], highest=F.unix_date("feed_date")
    )
