"""Fuzzy matching of strings at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.joins import lookup


def find_one_edit_pairs(
    rows: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the string pairs (``lesser``, ``greater``) at edit distance 1 within each block.

    Each string is indexed by every pattern formed by substituting or inserting one wildcard.
    Distinct strings share a pattern if and only if they are one edit apart, so the join yields
    only true pairs, regardless of block size. Patterns are hashed, so a final Levenshtein check
    guards against hash collisions.
    """
    texts = rows.select(*blocking_keys, text_col).distinct()
    candidate_blocks = (
        texts.groupBy(*blocking_keys).count().filter(F.col("count") > 1).drop("count")
    )
    indexed = lookup(texts, candidate_blocks, blocking_keys, "left_semi").withColumn(
        "pattern", F.explode(_wildcard_patterns(F.col(text_col)))
    )
    lesser = F.col("lesser")
    greater = F.col("greater")
    return (
        indexed.withColumnRenamed(text_col, "lesser")
        .join(
            indexed.withColumnRenamed(text_col, "greater"), [*blocking_keys, "pattern"]
        )
        .filter((lesser < greater) & (F.levenshtein(lesser, greater, 1) == 1))
        .select(*blocking_keys, lesser, greater)
        .distinct()
    )


def _wildcard_patterns(text: Column) -> Column:
    def hash_patterns_at(position: Column) -> Column:
        prefix = F.left(text, position)
        return F.array(
            *[F.xxhash64(prefix, F.substr(text, position + skip)) for skip in (1, 2)]
        )

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), F.length(text)), hash_patterns_at))
    )
