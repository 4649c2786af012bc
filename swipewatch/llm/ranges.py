"""Parallel global ordering of a table using range partitioning."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.corpus import unique_column_name, get_shuffle_partitions

RANGES_PER_PARTITION = 16


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    size = F.size(sorted_array)
    top_bit = F.floor(F.log2(F.greatest(size, F.lit(1)) + 0.5)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def sample_range_boundaries(df: DataFrame, key: str) -> list:
    """Return sorted, hash-sampled values of ``key`` that split it into ranges of similar size.

    The sample size is bounded by a multiple of the shuffle partition count. The boundaries only
    affect how work is distributed, never the results.
    """
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    keys_df = df.select(key).dropna()
    stride = max(keys_df.count() // target_ranges, RANGES_PER_PARTITION)
    sample_df = (
        keys_df.filter(F.pmod(F.xxhash64(key), stride) == 0)
        .distinct()
        .limit(2 * target_ranges)
    )
    return sorted(row[0] for row in sample_df.collect())


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_rank(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a zero-based global rank ordered by ``key``, which must be unique. Nulls sort last."""
    boundaries = sample_range_boundaries(df, key)
    range_id = count_below(
        literal_array(boundaries, df.schema[key].dataType.simpleString()), F.col(key)
    )
    range_col = unique_column_name(df, "range")
    bucketed_df = df.withColumn(
        range_col, F.when(F.isnull(key), len(boundaries)).otherwise(range_id)
    )
    range_sizes = dict(bucketed_df.groupBy(range_col).count().collect())
    range_offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(len(boundaries))), initial=0
    )
    local_rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(F.asc_nulls_last(key))
    )
    global_rank = (
        literal_array(range_offsets, "long")[F.col(range_col)] + local_rank - 1
    )
    return bucketed_df.withColumn(output_col, global_rank).drop(range_col)
