"""Per-key time interval operators: interval merging and trailing window sums."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import epoch_micros
from swipewatch.operators.joins import lookup
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.session import materialize

TrailingSums = Mapping[str, tuple[Column, timedelta]]


def merge_intervals(
    df: DataFrame,
    spec: SequenceSpec,
    joins: Callable[[Column, Column], Column],
    measures: Sequence[Column],
) -> DataFrame:
    """Merge connected intervals per key and aggregate ``measures`` over each merged interval.

    ``spec`` must order by the start and end columns, and ``df`` must be unique on key, start
    and end. ``joins(start, max_end)`` returns whether an interval belongs to the merged interval
    that currently ends at ``max_end``.
    """
    start, end = spec.order
    with_max_end = spec.with_earlier_max(df, "_reach", F.col(end))
    new_interval_flag = F.when(joins(F.col(start), F.col("_reach")), 0).otherwise(1)
    return (
        spec.with_running_sums(with_max_end, {"_stretch": new_interval_flag})
        .groupBy(*spec.keys, "_stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *measures)
        .drop("_stretch")
    )


def with_trailing_sums(
    df: DataFrame, spec: SequenceSpec, sums: TrailingSums
) -> DataFrame:
    """Add per-key sums over the trailing window ``(time - duration, time]``.

    ``spec`` must order by the time column only, and ``sums`` maps each output column to a value
    and a window duration. Keys, timestamps and values must not be null. The cost per row is
    independent of the number of rows in the window.
    """
    if spec.slice_number is None:
        return _sum_by_running_totals(df, spec, sums)
    df = materialize(df, "trailing-sums")
    regular_key_sums = _sum_by_running_totals(df.filter(~spec.is_cut), spec, sums)
    hot_key_sums = _sum_by_deltas(df.filter(spec.is_cut), spec, sums)
    return regular_key_sums.unionByName(hot_key_sums)


def _sum_by_running_totals(
    df: DataFrame, spec: SequenceSpec, sums: TrailingSums
) -> DataFrame:
    """Compute trailing sums by subtracting running totals, to avoid re-summing sliding frames."""
    (time_col,) = spec.order
    window = Window.partitionBy(*spec.keys).orderBy("_micros")

    def running_total(value: Column, offset: timedelta) -> Column:
        frame = window.rangeBetween(
            Window.unboundedPreceding, -(offset // timedelta.resolution)
        )
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    sum_cols = {
        name: running_total(value, timedelta(0)) - running_total(value, duration)
        for name, (value, duration) in sums.items()
    }
    with_micros = df.withColumn("_micros", epoch_micros(F.col(time_col)))
    return with_micros.withColumns(sum_cols).drop("_micros")


def _sum_by_deltas(df: DataFrame, spec: SequenceSpec, sums: TrailingSums) -> DataFrame:
    """Compute trailing sums by adding each value on window entry and subtracting it on exit.

    Deltas are pre-aggregated per timestamp before the shuffle, so only a key's distinct
    timestamps are sorted rather than all of its rows.
    """
    (time_col,) = spec.order
    group_cols = [*spec.keys, time_col]

    def build_exit_event(duration: timedelta) -> Column:
        delta_cols = [
            (-value if sum_duration == duration else F.lit(0)).alias(name)
            for name, (value, sum_duration) in sums.items()
        ]
        return F.struct((F.col(time_col) + duration).alias(time_col), *delta_cols)

    entry_event = F.struct(
        time_col, *[value.alias(name) for name, (value, _) in sums.items()]
    )
    exit_events = [
        build_exit_event(d) for d in sorted({duration for _, duration in sums.values()})
    ]
    deltas = (
        df.select(*spec.keys, F.inline(F.array(entry_event, *exit_events)))
        .groupBy(group_cols)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    running_sums = spec.with_running_sums(deltas, {name: F.col(name) for name in sums})
    return lookup(df, running_sums, group_cols)
