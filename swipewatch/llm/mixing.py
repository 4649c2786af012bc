"""Mix sources by target weight with exact per-source budgets. Uses only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.corpus import (
    SPACE,
    WORD,
    unique_column_name,
    get_shuffle_partitions,
    flatten_struct,
    sanitized_text,
    word_count,
)
from swipewatch.llm.ranges import RANGES_PER_PARTITION, with_rank
from swipewatch.session import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def round_robin_weights(cycle: Sequence[float] = (1, 2, 3)) -> WeightFunction:
    """Return a round-robin weight function over sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(value) for value in cycle])[F.col("weight") % len(cycle)]
        return with_rank(sources, "source", "weight").withColumn("weight", weight)

    return assign_weights


def with_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's word count, ``size``, and its pseudorandom sort key, ``mix_key``."""
    mix_key = F.xxhash64(F.lit(seed), "doc_id", sanitized_text())
    return docs.withColumns({"size": word_count(sanitized_text()), "mix_key": mix_key})


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of words ``taken`` per document.

    ``docs`` must have ``source`` and the columns from ``with_sizes``. A budget of ``share`` of all
    words is allocated to sources by weight, capped at ``max_epochs`` times each source's size. A
    source's documents are ordered by key, repeated as needed and truncated at the rounded target,
    mid-document if necessary.

    Keys are uniformly distributed, so their leading bits split even the largest source into equal
    ranges. A document's offset is the total of the preceding ranges plus a running sum in its own.

    Null is treated as a regular source. No words are taken from empty documents or zero-weight
    sources. Duplicate rows count as separate documents and sort next to each other.
    """
    range_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    key_range = F.struct(
        F.col("source").cast("string").alias("source"),
        F.shiftright("mix_key", 64 - range_bits).alias("number"),
    )
    ranges = docs.groupBy(key_range.alias("range")).agg(F.sum("size").alias("size"))
    ranges = materialize(ranges.select("range.*", "size"), "key-ranges")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        materialize(weight_fn(sources), "sources"), share, max_epochs
    )

    range_col = unique_column_name(docs, "range")
    plan_col = unique_column_name(docs, "plan")
    range_offsets = ranges.withColumn("before", _sum_before("source", "number"))
    range_plans = range_offsets.join(
        targets, range_offsets.source.eqNullSafe(targets.source)
    ).select(
        F.struct(range_offsets.source, "number").alias(range_col),
        F.struct("source_size", "target", "before").alias(plan_col),
    )
    source_size = F.col(f"{plan_col}.source_size")
    target = F.col(f"{plan_col}.target")
    budget = F.round(target).cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    remaining_budget = (
        budget % epoch_size
        - F.col(f"{plan_col}.before")
        - _sum_before(range_col, "mix_key", "size")
    )
    partial_epoch_words = F.greatest(F.least(remaining_budget, F.col("size")), F.lit(0))
    taken = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    result = F.struct(source_size, target, taken.alias("taken"))
    joined = docs.withColumn(range_col, key_range).join(range_plans, range_col)
    return flatten_struct(joined.withColumn(plan_col, result).drop(range_col), plan_col)


def apply_mix(planned_docs: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one row per document and zero-based ``epoch`` that samples it.

    If a source's budget ends mid-document, the last copy is truncated after the last word taken.
    """
    size, taken = F.col("size"), F.col("taken")
    epochs = F.sequence(F.lit(0), F.call_function("div", taken - 1, size))
    replicated = planned_docs.withColumn("epoch", F.explode(F.when(taken > 0, epochs)))
    remaining_words = taken - F.col("epoch") * size
    words_with_spaces = F.regexp_extract_all(
        sanitized_text(), F.lit(rf"\G{SPACE}*+{WORD}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_spaces, 1, remaining_words.cast("int")), ""
    )
    return replicated.withColumn(
        "text", F.when(remaining_words < size, truncated_text).otherwise(F.col("text"))
    )


def _sum_before(partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, redistributing excess budget from capped to uncapped sources.

    Each iteration increases the words per unit of weight and collects one row of totals.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped & (weight > 0), weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            target = F.greatest(F.least(weight * scale, cap), F.lit(0.0))
            return sources.withColumn("target", target)
        scale = next_scale
