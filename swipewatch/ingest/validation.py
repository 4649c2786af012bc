"""Validation of decoded rows against their feed's schema. Null values always pass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.ordering import values_where
from swipewatch.functions.text import parse_amount, parse_time
from swipewatch.operators.joins import union_all
from swipewatch.schemas import MONEY, TIME, Feed
from swipewatch.sources.inbox import classify_feed_files

# Maps each non-string type to its parser and the reason reported when parsing fails.
_CONVERSIONS = {TIME: (parse_time, "bad_date"), MONEY: (parse_amount, "bad_amount")}


class _Check(NamedTuple):
    reason: str
    column: str | None
    fails: Column


def cast_column(feed: Feed, name: str) -> Column:
    """Cast a decoded column to its declared type."""
    if feed.types[name] not in _CONVERSIONS:
        return F.col(name)
    parse, _ = _CONVERSIONS[feed.types[name]]
    return parse(F.col(name)).alias(name)


def _build_checks(feed: Feed) -> list[_Check]:
    checks = [
        _Check("too_long", name, F.length(name) > max_len)
        for name, max_len in feed.widths.items()
    ]
    for name, data_type in feed.types.items():
        if data_type in _CONVERSIONS:
            parse, reason = _CONVERSIONS[data_type]
            checks.append(
                _Check(reason, name, F.isnotnull(name) & parse(F.col(name)).isNull())
            )
    if feed.is_workbook:
        return [*checks, _Check("unreadable", None, ~F.col("readable"))]
    return [*checks, _Check("extra_fields", None, F.col("extra_fields"))]


def is_invalid(feed: Feed) -> Column:
    """Return whether a decoded row fails any check. The result is never null."""
    return reduce(or_, [check.fails for check in _build_checks(feed)]).eqNullSafe(True)


def faults(feed: Feed) -> Column:
    """Return a row's validation errors as (``column_name``, ``raw_value``, ``reason``) structs."""
    return values_where(
        (
            check.fails,
            F.struct(
                F.lit(check.column).cast("string").alias("column_name"),
                (F.col(check.column) if check.column else F.lit(None)).alias(
                    "raw_value"
                ),
                F.lit(check.reason).alias("reason"),
            ),
        )
        for check in _build_checks(feed)
    )


def get_valid_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows, cast to the feed's schema, with their ``feed_date``."""
    columns = [cast_column(feed, name) for name in feed.columns]
    return decoded.filter(~is_invalid(feed)).select(*columns, "feed_date")


def get_invalid_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows as raw strings, with their source file and a ``faults`` column."""
    invalid_rows = decoded.filter(is_invalid(feed))
    return invalid_rows.select(
        "file_name", "feed_date", *feed.columns, faults(feed).alias("faults")
    )


def get_rejected_values(decoded: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per validation error across all feeds, with its source file name."""
    return union_all(
        df.select("file_name", F.inline(F.when(is_invalid(feed), faults(feed))))
        for feed, df in decoded.items()
    )


def validate_files(files: DataFrame, decoded: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each feed file's readability, total and invalid row counts, and pass/fail result."""
    file_key = ["file_name", "feed", "feed_date"]
    flagged_dfs = [
        df.select(
            "file_name",
            F.lit(feed.name).alias("feed"),
            "feed_date",
            (F.col("readable") if feed.is_workbook else F.lit(True)).alias("is_row"),
            is_invalid(feed).alias("is_bad"),
        )
        for feed, df in decoded.items()
    ]
    is_row = F.col("is_row")
    # Union in the file listing so that files with no data rows also get a result.
    return (
        union_all([classify_feed_files(files).select(file_key), *flagged_dfs])
        .groupBy(file_key)
        .agg(
            (F.count_if(~is_row) == 0).alias("readable"),
            F.count_if(is_row).alias("n_rows"),
            F.count_if(is_row & F.col("is_bad")).alias("n_bad"),
        )
        .withColumn("passes", F.col("readable") & (F.col("n_bad") == 0))
    )
