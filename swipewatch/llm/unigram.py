"""An exact word unigram model with additive smoothing, used as a baseline for other models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Annotator,
    WordIndex,
    annotate,
    merge_counts,
    to_list_array,
    materialize_by_slice,
    lookup_indices,
    slice_batches,
)
from swipewatch.llm.corpus import unique_column_name, flatten_struct, sanitized_text
from swipewatch.operators.joins import lookup

# End-of-text token. It cannot collide with a word, since words are never empty.
END_TOKEN = ""
SMOOTHING = 0.1

MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """Token counts for ASCII-lowercased words and the end-of-text token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    is_common: Column
    """Filter for the rows of ``counts`` to broadcast. Bounds the row count and word length."""

    @classmethod
    def fit(cls, docs: DataFrame, max_common: int = MAX_COMMON_WORDS) -> UnigramModel:
        """Count the tokens of all documents."""
        texts = docs.select(sanitized_text().alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word string, n long")
        counts = materialize_by_slice(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
        )
        freq_bucket = F.floor(4 * F.log2("n")).alias("magnitude")
        histogram = counts.groupBy(freq_bucket).agg(F.count("*"), F.sum("n")).collect()
        n_tokens = 0
        n_distinct = 0
        min_common_bucket = math.inf
        for bucket, n_words, n_occurrences in sorted(histogram, reverse=True):
            n_tokens = n_tokens + n_occurrences
            n_distinct = n_distinct + n_words
            if n_distinct <= max_common:
                min_common_bucket = bucket
        is_common = (freq_bucket >= min_common_bucket) & (
            F.octet_length("word") <= MAX_COMMON_WORD_BYTES
        )
        return cls(
            counts, n_tokens, n_distinct, is_common | (F.col("word") == END_TOKEN)
        )

    def score(
        self, docs: DataFrame, annotate_fn: Callable[..., DataFrame] = annotate
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

        Common words use a broadcast lookup, so only the remaining words are joined to the counts.
        ``annotate_fn`` applies an annotator to the texts and may do extra work in the same pass.
        An empty text has only the end token. A model fitted on no documents scores every text 0.
        """
        key_col = unique_column_name(docs, "row_key")
        rare_col = unique_column_name(docs, "rare")
        common_col = unique_column_name(docs, "common")
        annotated_df = annotate_fn(docs, self._common_words(common_col)).drop("text")
        keyed_df = annotated_df.withColumn(key_col, F.monotonically_increasing_id())
        scores_df = materialize_by_slice(keyed_df, "scores")
        rare_words_df = scores_df.select(
            key_col, F.explode(f"{common_col}.others").alias("word")
        )
        gain = F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("gain")
        totals = F.struct(F.count("*").alias("n"), gain)
        matched_df = lookup(rare_words_df, self.counts.filter(~self.is_common), "word")
        joined_df = scores_df.join(
            matched_df.groupBy(key_col).agg(totals.alias(rare_col)), key_col, "left"
        )

        def sum_common_and_rare(field: str) -> Column:
            return F.col(common_col)[field] + F.coalesce(
                F.col(rare_col)[field], F.lit(0)
            )

        n_tokens = F.col(common_col)["n_tokens"]
        unseen_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        result = F.struct(
            n_tokens.alias("n_tokens"),
            sum_common_and_rare("n").alias("n_known"),
            (n_tokens * unseen_log_prob + sum_common_and_rare("gain")).alias(
                "base_score"
            ),
        )
        return flatten_struct(
            joined_df.withColumn(common_col, result).drop(key_col, rare_col), common_col
        )

    def _common_words(self, output_col: str) -> Annotator:
        """Build an annotator that looks up each text's tokens in the broadcast counts.

        It outputs the total and common token counts, the common tokens' log-probability gain over
        unseen tokens, and the unmatched words.
        """
        table = self.counts.filter(self.is_common).toArrow()
        broadcast_counts = self.counts.sparkSession.sparkContext.broadcast(table)
        n_end_tokens = pc.sum(
            table.filter(pc.equal(table["word"], END_TOKEN))["n"], min_count=0
        ).as_py()
        end_gain = math.log10(1 + n_end_tokens / SMOOTHING)

        def lookup_common_words(texts: pa.Array) -> dict[str, pa.Array]:
            words = WordIndex.of(pc.ascii_lower(texts))
            indices = lookup_indices(broadcast_counts.value["word"], words.distinct)
            counts = np.append(broadcast_counts.value["n"].to_numpy(), 0)[indices]
            n_common = words.total(counts > 0).astype(np.int64)
            unmatched_words = words.distinct.take(words.ids[counts[words.ids] == 0])
            fields = {
                "n_tokens": words.counts + 1,
                "n": n_common + (n_end_tokens > 0),
                "gain": words.total(np.log10(1 + counts / SMOOTHING)) + end_gain,
                "others": to_list_array(unmatched_words, words.counts - n_common),
            }
            return {output_col: pa.record_batch(fields).to_struct_array()}

        schema = f"{output_col} struct<n_tokens: long, n: long, gain: double, others: array<string>>"
        return Annotator(schema, lambda: lookup_common_words)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordIndex.of(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        )
        return pa.record_batch(
            {"word": tokens, "n": np.append(words.frequencies(), len(batch))}
        )

    return merge_counts(map(count_batch, slice_batches(batches)))
