"""Salted joins for raw data with skewed keys or heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.sequences import SequenceSpec

COPIES_PER_BUNDLE = 1000
SALTS_PER_PARTITION = 8


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys to spread their rows across all tasks.

    Spark detects skew by compressed size, so it misses large numbers of identical rows. Rows of
    skewed keys are therefore counted, split into batches of duplicates, salted by hash, and only
    expanded again after the join. Their matching rows in ``table`` are replicated once per salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_skewed = SequenceSpec.plan(rows, keys, order=[]).is_cut
    n_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    row_counts = (
        rows.filter(is_skewed).groupBy(rows.columns).agg(F.count("*").alias("_left"))
    )
    remaining_counts = F.sequence("_left", F.lit(1), F.lit(-COPIES_PER_BUNDLE))
    salted_batches = row_counts.withColumn("_left", F.explode(remaining_counts)).select(
        *rows.columns,
        F.pmod(F.hash(*rows.columns, "_left"), n_salts).alias("_salt"),
        F.least("_left", F.lit(COPIES_PER_BUNDLE)).cast("int").alias("_copies"),
    )
    unskewed = rows.filter(~is_skewed).withColumns(
        {"_salt": F.lit(0), "_copies": F.lit(1)}
    )
    salts = F.explode(F.sequence(F.lit(0), F.when(is_skewed, n_salts - 1).otherwise(0)))
    return (
        unskewed.unionByName(salted_batches)
        .join(table.withColumn("_salt", salts), [*keys, "_salt"], how)
        .withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
        .drop("_salt", "_copies")
    )
