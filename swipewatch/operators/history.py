"""SCD Type 2 history tables, which store every row version with an inclusive validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import (
    OPEN_END,
    TICK,
    count_days_up_to,
    timestamp_literal,
    timestamp_array_literal,
    run_time_of,
)
from swipewatch.functions.ordering import nulls_last, values_where
from swipewatch.operators.changes import fields_differ
from swipewatch.operators.dedup import deduplicate_daily
from swipewatch.operators.joins import lookup, union_all
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.operators.spans import merge_intervals
from swipewatch.schemas import TIME, Feed


@dataclass(frozen=True)
class MergePolicy:
    """Options for merging deliveries into a history table.

    ``close_missing`` treats a delivery as a full snapshot and closes missing keys; otherwise the
    delivery is incremental. ``null_is_change`` also creates versions for changes to and from null.
    ``tombstones`` records each period of absence as a version with ``deleted_flg`` set to 1.
    """

    close_missing: bool = True
    null_is_change: bool = False
    tombstones: bool = False


SNAPSHOT_POLICY = MergePolicy()
INCREMENTAL_POLICY = MergePolicy(close_missing=False, null_is_change=True)


def is_open() -> Column:
    """Return a predicate that matches open-ended versions."""
    return F.col("effective_to") == timestamp_literal(OPEN_END)


def _is_inverted() -> Column:
    return F.col("effective_to") < F.col("effective_from")


def _is_current(as_of: datetime) -> Column:
    is_effective = timestamp_literal(as_of).between(
        F.col("effective_from"), F.col("effective_to")
    )
    return is_effective & (F.col("deleted_flg") == 0)


def get_rows_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the non-deleted versions effective at ``as_of``, without the SCD columns."""
    return history.filter(_is_current(as_of)).drop(
        "deleted_flg", "effective_from", "effective_to"
    )


def get_change_events(history: DataFrame, feed: Feed) -> DataFrame:
    """Convert a valid history to full-row change events with ``feed_date`` and ``change_type``.

    A version is ``changed`` if it directly follows another and ``new`` otherwise. A version that
    ends without a successor also emits ``deleted``, dated to the day whose run closed it.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    # A key has at most one version per run, so the number of days bounds the window size.
    window = Window.partitionBy(feed.key).orderBy(start)
    flagged = history.withColumns(
        {
            "follows": (F.lag(end).over(window) + TICK).eqNullSafe(start),
            "is_followed": (F.lead(start).over(window) - TICK).eqNullSafe(end),
        }
    )

    def build_event(change_type: Column, last_instant: Column) -> Column:
        day = last_instant.cast("date").alias("feed_date")
        return F.struct(change_type.alias("change_type"), day)

    upsert = build_event(
        F.when(F.col("follows"), "changed").otherwise("new"), start - TICK
    )
    is_deleted = ~is_open() & ~F.col("is_followed")
    events = values_where(
        [(F.lit(True), upsert), (is_deleted, build_event(F.lit("deleted"), end))]
    )
    return flagged.select(F.inline(events), *feed.columns)


def merge_snapshot(
    history: DataFrame, snapshot: DataFrame, feed: Feed, run_time: datetime
) -> DataFrame:
    """Merge one full snapshot into a history table, effective at ``run_time``.

    The history may have integrity violations. A key with multiple current versions counts as
    changed if any of them differs. Rows unaffected by the snapshot are left unchanged.
    """
    snapshot = snapshot.dropna(subset=[feed.key])
    keys = history.select(feed.key).union(snapshot.select(feed.key))
    spec = SequenceSpec.plan(keys, [feed.key], order=[])
    if spec.slice_number is None:
        return _merge_unskewed_keys(history, snapshot, feed, run_time)
    is_skewed = spec.is_cut
    unskewed = _merge_unskewed_keys(
        history.filter(~is_skewed), snapshot.filter(~is_skewed), feed, run_time
    )
    skewed = _merge_skewed_keys(
        history.filter(is_skewed), snapshot.filter(is_skewed), feed, run_time
    )
    return unskewed.unionByName(skewed)


def _new_version_columns(run_time: datetime) -> list[Column]:
    """Return the SCD columns for a version opened at ``run_time``."""
    return [
        F.lit(0).alias("deleted_flg"),
        timestamp_literal(run_time).alias("effective_from"),
        timestamp_literal(OPEN_END).alias("effective_to"),
    ]


def _merge_unskewed_keys(
    history: DataFrame, snapshot: DataFrame, feed: Feed, run_time: datetime
) -> DataFrame:
    """Merge with a single shuffle, which sends all rows for a key to one task."""
    is_new = F.col("is_new")
    new = F.col("new")
    row = F.struct(*feed.values)
    incoming = snapshot.select(
        *feed.columns, *_new_version_columns(run_time), F.lit(True).alias("is_new")
    )
    tiebreakers = map(F.asc_nulls_last, feed.values)
    window = Window.partitionBy(feed.key).orderBy(is_new.desc(), *tiebreakers)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_cols = {
        "new": F.first(F.when(is_new, row)).over(full_window),
        "is_least": F.row_number().over(window) == 1,
    }
    is_current = ~is_new & _is_current(run_time)
    key_flags = {
        "known": F.count_if(is_current).over(full_window) > 0,
        "changed": F.count_if(is_current & fields_differ(row, new, feed.values)).over(
            full_window
        )
        > 0,
    }
    key_exists, changed = map(F.col, key_flags)
    should_close = (
        ~is_new & F.isnotnull(feed.key) & key_exists & (new.isNull() | changed)
    )
    end = F.when(
        should_close & is_open(), timestamp_literal(run_time - TICK)
    ).otherwise(F.col("effective_to"))
    return (
        history.withColumn("is_new", F.lit(False))
        .unionByName(incoming)
        .withColumns(dedup_cols)
        .withColumns(key_flags)
        .filter(~is_new | (F.col("is_least") & (~key_exists | changed)))
        .withColumn("effective_to", end)
        .select(history.columns)
    )


def _merge_skewed_keys(
    history: DataFrame, snapshot: DataFrame, feed: Feed, run_time: datetime
) -> DataFrame:
    """Merge with an aggregation and a join, which spread a key's rows across tasks."""
    incoming = snapshot.select(
        feed.key, F.struct(*nulls_last(feed.values)).alias("new")
    )
    current = get_rows_as_of(history, run_time).withColumn("known", F.lit(True))
    # Some current value differs from the new one if and only if the minimum or maximum does.
    key_stats = (
        union_all([incoming, current])
        .dropna(subset=[feed.key])
        .groupBy(feed.key)
        .agg(
            F.min("new").alias("new"),
            (F.count("known") > 0).alias("known"),
            F.struct(*[F.min(name).alias(name) for name in feed.values]).alias(
                "lowest"
            ),
            F.struct(*[F.max(name).alias(name) for name in feed.values]).alias(
                "highest"
            ),
        )
    )
    new, key_exists = F.col("new"), F.col("known")
    changed = fields_differ(F.col("lowest"), new, feed.values)
    changed |= fields_differ(F.col("highest"), new, feed.values)

    keys_to_close = key_stats.filter(key_exists & (new.isNull() | changed))
    keys_to_close = keys_to_close.select(feed.key, F.lit(True).alias("closes"))
    end = F.when(
        F.col("closes") & is_open(), timestamp_literal(run_time - TICK)
    ).otherwise(F.col("effective_to"))
    updated = lookup(history, keys_to_close, feed.key, "left").withColumn(
        "effective_to", end
    )
    new_versions = key_stats.filter(~key_exists | changed).select(
        feed.key,
        *[f"new.{name}" for name in feed.values],
        *_new_version_columns(run_time),
    )
    return updated.select(history.columns).unionByName(new_versions)


def build_versions(
    deliveries: DataFrame,
    feed: Feed,
    days: Sequence[date],
    policy: MergePolicy = SNAPSHOT_POLICY,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build the versions for all ``days``, given in ascending order, in a single pass.

    Each day takes effect at the following midnight. ``open_versions`` (at most one per key) carry
    over from an existing history and are included in the result. In addition to the SCD columns,
    ``replaced`` is true for versions closed by a change, and false if closed by absence or open.
    """
    # Deduplicate only skewed keys up front; the window deduplicates the rest as part of its sort.
    keyed = deliveries.dropna(subset=[feed.key])
    is_skewed = SequenceSpec.plan(keyed, [feed.key], order=[]).is_cut
    reduced = keyed.filter(~is_skewed).unionByName(
        deduplicate_daily(keyed.filter(is_skewed), feed.key)
    )
    records = reduced.withColumns(
        {
            "run": count_days_up_to(days, F.col("feed_date")),
            "deleted_flg": F.lit(0),
            "effective_from": F.date_add("feed_date", 1).cast(TIME),
        }
    )
    if open_versions is not None:
        records = union_all([records, open_versions.withColumn("run", F.lit(0))])

    tiebreakers = map(F.asc_nulls_last, deliveries.drop(feed.key, "feed_date").columns)
    window = Window.partitionBy(feed.key).orderBy("run", "feed_date", *tiebreakers)
    is_duplicate = (F.lag("feed_date").over(window) == F.col("feed_date")).eqNullSafe(
        True
    )
    records = records.withColumn("repeats", is_duplicate).filter("NOT repeats")
    # A key now has at most one record per day, so the number of days bounds the collected list.
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_cols = ["run", "last_seen", "next_run"]
    record = F.struct(*run_cols, *feed.values, "deleted_flg", "effective_from")
    versions = (
        records.withColumns(
            {"last_seen": F.col("run"), "next_run": F.lit(None).cast("int")}
        )
        .select(
            feed.key,
            F.collect_list(record).over(full_window).alias("listings"),
            F.lag("run").over(window).isNull().alias("is_first"),
        )
        .filter("is_first")
        .select(
            feed.key, F.inline(_fold_version_starts(F.col("listings"), feed, policy))
        )
    )
    return versions.select(*feed.columns, F.inline(_validity_periods(days, policy)))


def _validity_periods(days: Sequence[date], policy: MergePolicy) -> Column:
    """Return the flags and validity bounds of a version and of its tombstone, if any."""
    run_times = timestamp_array_literal(run_time_of(day) for day in days)
    next_run = F.col("next_run")
    first_missing_run = F.col("last_seen") + 1
    can_delete = F.lit(policy.close_missing) & (F.col("deleted_flg") == 0)
    is_deleted = can_delete & (
        first_missing_run < F.coalesce(next_run, F.lit(len(days) + 1))
    )

    def build_period(
        flag: Column, start: Column, end_run: Column, replaced: Column
    ) -> Column:
        end = F.coalesce(
            F.try_element_at(run_times, end_run) - TICK, timestamp_literal(OPEN_END)
        )
        return F.struct(
            flag.alias("deleted_flg"),
            start.alias("effective_from"),
            end.alias("effective_to"),
            replaced.alias("replaced"),
        )

    version_period = build_period(
        F.col("deleted_flg"),
        F.col("effective_from"),
        F.when(is_deleted, first_missing_run).otherwise(next_run),
        ~is_deleted & next_run.isNotNull(),
    )
    if not policy.tombstones:
        return F.array(version_period)
    deleted_at = F.try_element_at(run_times, first_missing_run)
    tombstone_period = build_period(
        F.lit(1), deleted_at, next_run, next_run.isNotNull()
    )
    return values_where([(F.lit(True), version_period), (is_deleted, tombstone_period)])


def _fold_version_starts(records: Column, feed: Feed, policy: MergePolicy) -> Column:
    """Reduce a key's records to those that start a new version.

    Each result has the version's ``last_seen`` run and the ``next_run`` that starts another.
    This needs a fold rather than a lag, because records are compared with the version's initial
    values. These can differ from the previous day's when changes to and from null are ignored.
    """

    def merge_record(versions: Column, record: Column) -> Column:
        last = F.element_at(versions, -1)
        run = record["run"]
        changed = fields_differ(
            last, record, feed.values, null_is_change=policy.null_is_change
        )
        is_same_version = (last["deleted_flg"] == 0) & ~changed
        if policy.close_missing:
            is_same_version &= last["last_seen"] + 1 == run
        extended = F.array(last.withField("last_seen", run))
        superseded = F.array(last.withField("next_run", run), record)
        earlier = F.slice(versions, 1, F.size(versions) - 1)
        return F.concat(
            earlier, F.when(is_same_version, extended).otherwise(superseded)
        )

    return F.aggregate(
        F.slice(records, 2, F.size(records)), F.slice(records, 1, 1), merge_record
    )


def roll_back(history: DataFrame, restore_point: datetime) -> DataFrame:
    """Roll back to ``restore_point`` by dropping later versions and reopening ones closed since."""
    cutoff = timestamp_literal(restore_point)
    end = F.col("effective_to")
    reopened = F.when(end >= cutoff, timestamp_literal(OPEN_END)).otherwise(end)
    return history.filter(F.col("effective_from") <= cutoff).withColumn(
        "effective_to", reopened
    )


def compact_history(history: DataFrame, feed: Feed) -> DataFrame:
    """Merge overlapping or adjacent versions with equal values, counting them in ``n_merged``.

    Versions with a null key or an inverted validity interval are dropped.
    """
    group_cols = [*feed.columns, "deleted_flg"]
    bounds = ["effective_from", "effective_to"]
    valid_versions = history.filter(F.isnotnull(feed.key) & ~_is_inverted())
    return merge_intervals(
        valid_versions.groupBy(*group_cols, *bounds).count(),
        SequenceSpec.plan(valid_versions, group_cols, bounds),
        joins=lambda start, max_end: start <= max_end + TICK,
        measures=[F.sum("count").alias("n_merged")],
    )


def find_integrity_violations(history: DataFrame, feed: Feed) -> DataFrame:
    """Count open, inverted, overlapping and duplicate versions for each key with a violation."""
    bounds = ["effective_from", "effective_to"]
    row_count = F.col("count")
    version_counts = history.groupBy(history.columns).count()
    metrics = version_counts.select(
        feed.key,
        row_count.alias("n_versions"),
        F.when(is_open(), row_count).alias("n_open"),
        F.when(_is_inverted(), row_count).alias("n_inverted"),
        (row_count - 1).alias("n_repeats"),
    )

    # A version overlaps another if and only if its merged interval contains multiple versions.
    valid_versions = history.filter(~_is_inverted())
    merged_intervals = merge_intervals(
        valid_versions.groupBy(feed.key, *bounds).count(),
        SequenceSpec.plan(valid_versions, [feed.key], bounds),
        joins=lambda start, max_end: start <= max_end,
        measures=[F.sum(row_count).alias("n_overlapping")],
    )
    overlaps = merged_intervals.filter(F.col("n_overlapping") > 1).drop(*bounds)

    count_cols = ["n_versions", "n_open", "n_inverted", "n_overlapping", "n_repeats"]
    n_violations = F.col("n_inverted") + F.col("n_overlapping") + F.col("n_repeats")
    return (
        union_all([metrics, overlaps])
        .groupBy(feed.key)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols])
        .filter(F.isnull(feed.key) | (F.col("n_open") > 1) | (n_violations > 0))
    )
