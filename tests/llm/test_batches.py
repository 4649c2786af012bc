"""Test that Python workers receive every text untruncated, in size-limited Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    materialize_by_slice,
)


def collect_batch_sizes(texts_df):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    sizes_df = materialize_by_slice(
        texts_df.mapInArrow(measure_batches, "size long"), "sizes"
    )
    return [row["size"] for row in sizes_df.collect()]


def make_fixed_size_texts(spark, n_texts, size):
    ids_df = spark.range(n_texts, numPartitions=1)
    return ids_df.select(F.rpad(F.col("id").cast("string"), size, "x").alias("text"))


def test_limits_batches_to_slice_size_and_restores_config(spark):
    original_setting = spark.conf.get(BATCH_BYTES_SETTING)
    sizes = collect_batch_sizes(make_fixed_size_texts(spark, 1000, 10_000))
    assert sum(sizes) == 1000 * 10_000
    assert max(sizes) <= SLICE_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_setting


def test_text_larger_than_slice_is_not_split(spark):
    assert (
        collect_batch_sizes(make_fixed_size_texts(spark, 2, 2 * SLICE_BYTES))
        == [2 * SLICE_BYTES] * 2
    )
