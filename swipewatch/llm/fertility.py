"""Tokenizer fertility quality rules: flag text that tokenizes unlike prose in its language."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.batches import Annotator, MetricFunction, BatchCache, WordIndex
from swipewatch.llm.corpus import unique_column_name, flatten_struct
from swipewatch.llm.vocabularies import MULTILINGUAL_BYTE_BPE, PIECE_BPE, Vocabulary
from swipewatch.operators.joins import lookup
from swipewatch.session import materialize

# Unicode scripts, most common first.
SCRIPTS = (
    "Latin Cyrillic Han Arabic Hiragana Katakana Hangul Devanagari Greek Hebrew Thai Bengali Tamil"
).split()
OTHER_SCRIPT, NO_SCRIPT = "Other", "None"

# Entropy is computed over blocks of this many tokens so that it does not grow with text length.
BLOCK_TOKENS = 128

IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class Band:
    """Accepted range for one metric, centered on the median of a language or script."""

    measure: str
    min_reach: float
    """Minimum half-width around the median, regardless of how low the group's variance is."""
    least: float | None
    """Hard lower bound for all groups. None disables the check for low values."""
    most: float | None
    """Hard upper bound for all groups. None disables the check for high values."""
    deviations: float = 4.0


BANDS = (
    Band("chars_per_token", min_reach=0.3, least=0.3, most=12.0),
    Band("fallback_share", min_reach=0.05, least=None, most=1.0),
    Band("token_evenness", min_reach=0.06, least=0.4, most=None),
)


def build_fertility_annotator(
    spark: SparkSession, vocab_paths: Sequence[str] = (PIECE_BPE, MULTILINGUAL_BYTE_BPE)
) -> Annotator:
    """Build an annotator for per-text tokenization metrics, averaged over the vocabularies.

    ``chars_per_token`` excludes whitespace. ``fallback_share`` is the fraction of byte-fallback
    tokens. ``token_entropy`` is measured in bits within token blocks, and ``token_evenness`` is
    that entropy normalized by its maximum for those blocks. ``script`` is the text's dominant
    script. A text with no words has the script ``"None"``, evenness 1 and 0 for the other metrics.
    """
    vocabularies = [Vocabulary.open(spark, path) for path in vocab_paths]
    names = ["chars_per_token", "fallback_share", "token_entropy", "token_evenness"]

    def start_task() -> MetricFunction:
        encoders = [vocabulary.encoder() for vocabulary in vocabularies]
        caches = [(BatchCache(encoder), encoder.fallback_ids) for encoder in encoders]

        def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
            words = WordIndex.of(texts)
            metrics = [
                _compute_token_metrics(words, cache(words.distinct), fallback_ids)
                for cache, fallback_ids in caches
            ]
            return dict(
                zip(names, np.mean(metrics, axis=0), strict=True),
                script=_detect_dominant_scripts(words),
            )

        return compute_metrics

    return Annotator(
        ", ".join(["script string", *(f"{n} double" for n in names)]), start_task
    )


def fit_bands(
    metrics_df: DataFrame, bands: Sequence[Band] = BANDS, min_documents: int = 30
) -> DataFrame:
    """Fit ``limits`` for each (script, language) ``group``, where a null language means any.

    Limits are derived from quartiles over all documents. These are computed from histograms, so
    a large group costs no more than a small one. Groups smaller than ``min_documents`` are dropped.
    """
    groups = F.explode(
        F.array_distinct(F.array(_group_key(F.col("lang")), _group_key(F.lit(None))))
    )
    exploded_df = metrics_df.select(
        groups.alias("group"), *[band.measure for band in bands]
    )

    def compute_limits(band: Band) -> Column:
        binned = F.round(F.least(band.measure, F.lit(band.most)), 3)
        quartiles = F.percentile(binned, [0.25, 0.5, 0.75])
        robust_stddev = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
        margin = F.greatest(band.deviations * robust_stddev, F.lit(band.min_reach))
        low = (quartiles[1] - margin).alias("low")
        high = (quartiles[1] + margin).alias("high")
        return F.struct(low, high).alias(band.measure)

    all_limits = F.struct(*map(compute_limits, bands)).alias("limits")
    limits_df = exploded_df.groupBy("group").agg(F.count("*").alias("n"), all_limits)
    return materialize(limits_df.filter(F.col("n") >= min_documents), "bands")


def with_band_violations(
    metrics_df: DataFrame, limits_df: DataFrame, bands: Sequence[Band] = BANDS
) -> DataFrame:
    """Add a ``faults`` column listing the metrics that fall outside their bands.

    Each document is checked against the bands for its language and script. If ``lang`` is null or
    has no bands, fall back to the script-level bands, and then to the hard bounds alone.
    """
    join_key, limits_col, fallback_col = (
        unique_column_name(metrics_df, name) for name in ("group", "own", "wider")
    )
    joined_df = metrics_df
    for name, lang in ((limits_col, F.col("lang")), (fallback_col, F.lit(None))):
        lookup_df = limits_df.select(
            F.col("group").alias(join_key), F.col("limits").alias(name)
        )
        joined_df = lookup(
            joined_df.withColumn(join_key, _group_key(lang)),
            lookup_df,
            join_key,
            "left",
        ).drop(join_key)

    def check_band(band: Band) -> Column:
        value = F.col(band.measure)
        limits = F.coalesce(limits_col, fallback_col)[band.measure]
        too_low = band.least is not None and value < F.greatest(
            limits.low, F.lit(band.least)
        )
        too_high = band.most is not None and value > F.least(
            limits.high, F.lit(band.most)
        )
        return F.when(F.lit(too_low) | F.lit(too_high), band.measure)

    violations = F.array_compact(F.array(*map(check_band, bands))).alias("faults")
    return flatten_struct(
        joined_df.withColumn(limits_col, F.struct(violations)).drop(fallback_col),
        limits_col,
    )


def _group_key(lang: Column) -> Column:
    return F.struct("script", lang.cast("string").alias("lang"))


def _compute_token_metrics(
    words: WordIndex, token_ids: pa.ListArray, fallback_ids: Sequence[int]
) -> list[np.ndarray]:
    n_texts = len(words.counts)
    tokens, rows = words.expand(token_ids)
    n_tokens = np.bincount(rows, minlength=n_texts)
    n_blocks = -(-n_tokens // BLOCK_TOKENS)
    block_to_text = np.repeat(np.arange(n_texts), n_blocks)
    # Blocks are numbered consecutively across texts. The last block of each text may be partial.
    padding = n_blocks * BLOCK_TOKENS - n_tokens
    block_ids = (
        np.arange(len(tokens)) + (np.cumsum(padding) - padding)[rows]
    ) // BLOCK_TOKENS
    packed_keys, counts = np.unique(block_ids << 32 | tokens, return_counts=True)
    block_sizes = np.bincount(block_ids)
    max_bits = np.bincount(block_to_text, block_sizes * np.log2(block_sizes), n_texts)
    saved_bits = np.bincount(
        block_to_text[packed_keys >> 32], counts * np.log2(counts), n_texts
    )

    per_token = 1 / np.maximum(n_tokens, 1)
    return [
        words.total(pc.utf8_length(words.distinct).to_numpy()) * per_token,
        np.bincount(rows[np.isin(tokens, fallback_ids)], minlength=n_texts) * per_token,
        (max_bits - saved_bits) * per_token,
        1 - saved_bits / np.maximum(max_bits, 1),
    ]


def _detect_dominant_scripts(words: WordIndex) -> np.ndarray:
    """Return the script whose words account for the most characters in each text."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    patterns = {**{name: rf"\p{{{name}}}" for name in SCRIPTS}, OTHER_SCRIPT: r"\pL"}
    dominant = np.full(len(words.counts), NO_SCRIPT, object)
    max_chars = np.zeros(len(words.counts))
    unmatched = np.arange(len(lengths))
    for name, pattern in patterns.items():
        is_match = pc.match_substring_regex(
            words.distinct.take(unmatched), pattern
        ).to_numpy(False)
        if is_match.any():
            n_chars = words.total(
                np.bincount(unmatched[is_match], minlength=len(lengths)) * lengths
            )
            dominant[n_chars > max_chars], max_chars = name, np.maximum(
                n_chars, max_chars
            )
            unmatched = unmatched[~is_match]
    return dominant
