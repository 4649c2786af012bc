"""Count-based quality metrics for detecting short, symbol-heavy or repetitive texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.llm.batches import Annotator, WordIndex, splitmix64, hash_windows
from swipewatch.llm.corpus import WORD

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8


def build_text_count_annotator() -> Annotator:
    """Build an annotator that computes per-text counts, all of which are 0 for an empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window that
    occurs more than once in the text.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return Annotator(
        ", ".join(f"{name} long" for name in columns), lambda: _compute_text_counts
    )


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Flag short or repetitive texts using the columns from ``build_text_count_annotator``."""
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordIndex.of(texts)
    symbol_counts = pc.count_substring_regex(words.distinct, SYMBOL)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.total(symbol_counts.to_numpy()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {
            "row": pc.list_parent_indices(lines_per_text),
            "line": lines_per_text.flatten(),
        }
    )
    lines = lines.filter(pc.match_substring_regex(lines["line"], WORD))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    n_lines = np.bincount(lines["row"].to_numpy(), minlength=len(texts))
    return n_lines - np.bincount(distinct_lines["row"].to_numpy(), minlength=len(texts))


def _count_words_in_repeated_windows(words: WordIndex) -> np.ndarray:
    word_hashes = splitmix64(
        (words.rows.astype(np.int64) << 32 | words.ids).view(np.uint64) + np.uint64(1)
    )
    starts, window_hashes = hash_windows(word_hashes, words.rows, WINDOW_WORDS)
    repeated_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))
