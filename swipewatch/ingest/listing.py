"""Inbox checks that use only file names and arrival times, without reading file contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import day_of
from swipewatch.operators.sequences import SequenceSpec
from swipewatch.schemas import FEEDS
from swipewatch.session import materialize
from swipewatch.sources.inbox import classify_feed_files


def manifest(files: DataFrame) -> DataFrame:
    """Group the i-th file of each feed, ordered by name, into batch i.

    A missing file misaligns all later batches, which the ``same_day`` column exposes.
    """
    names = classify_feed_files(files).select("feed", "file_name", "feed_date")
    numbered = SequenceSpec.plan(names, ["feed"], ["file_name"]).with_position(
        names, "batch"
    )
    file_columns = [
        F.max(F.when(F.col("feed") == feed.name, F.col("file_name"))).alias(
            f"{feed.name}_file"
        )
        for feed in FEEDS
    ]
    same_day = (F.count("*") == len(FEEDS)) & (F.min("feed_date") == F.max("feed_date"))
    return numbered.groupBy("batch").agg(*file_columns, same_day.alias("same_day"))


def drop_tag() -> Column:
    """Extract the part of ``file_name`` between the feed prefix and the first dot.

    Files with the same day and tag form a drop: one office's delivery.
    """
    prefixes = "|".join(feed.prefix for feed in FEEDS)
    return F.regexp_extract("file_name", rf"\A(?:{prefixes})([^.]*)", 1)


def exclude_late_drops(files: DataFrame) -> DataFrame:
    """Filter out the files that belong to late-arriving drops."""
    late_drops = find_incomplete_drops(files).filter("late")
    tagged = classify_feed_files(files).withColumn("tag", drop_tag())
    # Materialize the names so Spark knows this side is small and avoids shuffling file contents.
    late_names = materialize(
        tagged.join(late_drops, ["feed_date", "tag"]).select("file_name"), "late-names"
    )
    return files.join(late_names, "file_name", "left_anti")


def find_incomplete_drops(files: DataFrame) -> DataFrame:
    """Return the drops that arrived late or do not have exactly one file per feed."""
    counts = {
        f"n_{feed.name}": F.count_if(F.col("feed") == feed.name) for feed in FEEDS
    }
    return (
        classify_feed_files(files)
        .groupBy("feed_date", drop_tag().alias("tag"))
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("late", F.datediff(day_of("last_arrived_at"), "feed_date") > 1)
        .filter(F.col("late") | (F.least(*counts) != 1) | (F.greatest(*counts) != 1))
    )
