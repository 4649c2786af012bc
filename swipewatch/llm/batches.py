"""Utilities for processing Arrow text batches within a task, a few megabytes at a time."""

from __future__ import annotations

import ctypes
import sys
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.corpus import sanitized_text, with_fields
from swipewatch.session import materialize, with_setting

SLICE_BYTES = 2 << 20
MAX_CACHE_ENTRIES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

MetricFunction = Callable[[pa.Array], dict[str, Any]]
BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def text_slices(texts: pa.Array, weight: int = 1) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES / weight`` bytes without splitting any text."""
    ends = weight * np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
        # Arrow's pool would otherwise retain the freed memory, making it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def materialize_by_slice(rows: DataFrame, label: str) -> DataFrame:
    """Run ``materialize`` with Arrow batches limited to about one slice.

    Default batches are tens of megabytes, and both the JVM and the Python worker hold copies.
    """
    # A batch includes the text that exceeds the limit, so leave headroom for it.
    with with_setting(
        rows.sparkSession, BATCH_BYTES_SETTING, str(SLICE_BYTES * 7 // 8)
    ):
        return materialize(rows, label)


def release_memory() -> None:
    """Return unused memory held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(rows: DataFrame, func: BatchMap, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow``, releasing each task's memory so it is not held into later stages."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class Annotator:
    """Computes columns that depend only on a row's text."""

    columns: str
    """Output schema as a DDL string."""
    start_task: Callable[[], MetricFunction]
    """Called once per task. Returns a function that maps texts to the output columns."""


def annotate(docs: DataFrame, *annotators: Annotator) -> DataFrame:
    """Add the columns of all annotators in one pass over the texts, without a shuffle."""
    schema = StructType.fromDDL(
        ", ".join(annotator.columns for annotator in annotators)
    )
    fields = list(to_arrow_schema(schema))

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metric_fns = [annotator.start_task() for annotator in annotators]
        for texts in batches:
            for chunk in text_slices(texts):
                result = ChainMap(
                    *[metric_fn(texts[chunk]) for metric_fn in metric_fns]
                )
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        metric_fns.clear()
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    metrics_udf = F.arrow_udf(measure_texts, schema).asNondeterministic()
    return with_fields(docs, metrics_udf(sanitized_text()))


@dataclass(frozen=True)
class WordIndex:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    distinct: pa.Array
    ids: np.ndarray
    """Index into ``distinct`` for each word occurrence."""
    rows: np.ndarray
    """Index of the source text for each word occurrence."""
    counts: np.ndarray
    """Word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> WordIndex:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        rows = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        encoded = words.filter(non_empty).dictionary_encode()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def split_at(self, pattern: str) -> WordIndex:
        """Return a new index with each word split on a regex pattern."""
        return self.rewritten(pc.replace_substring_regex(self.distinct, pattern, " "))

    def rewritten(self, replacements: pa.Array) -> WordIndex:
        """Substitute a replacement text for each distinct word and index the resulting words."""
        parts = WordIndex.of(replacements)
        ids, rows = self.expand(to_list_array(parts.ids, parts.counts))
        return WordIndex(
            parts.distinct, ids, rows, np.bincount(rows, minlength=len(self.counts))
        )

    def expand(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Explode one list per distinct word over all occurrences into items and text indices."""
        lengths = pc.list_value_length(lists).to_numpy()
        return lists.take(self.ids).flatten().to_numpy(), np.repeat(
            self.rows, lengths[self.ids]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct word, sum the values over the words of each text."""
        return np.bincount(self.rows, values[self.ids], len(self.counts)).astype(
            np.float64
        )

    def frequencies(self) -> np.ndarray:
        """Return the occurrence count of each distinct word."""
        return np.bincount(self.ids, minlength=len(self.distinct))


def lookup_indices(known: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in ``known``, or -1. Neither array may contain duplicates."""
    # Building the hash table from the smaller side (``keys``) is cheaper.
    key_indices = pc.index_in(known, keys).fill_null(-1).to_numpy()
    indices = np.full(len(keys), -1)
    indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return indices


class BatchCache:
    """Memoizes a vectorized function over arrays of distinct keys. Resets when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], size: int = MAX_CACHE_ENTRIES
    ) -> None:
        self._compute, self._size = compute, size
        self._keys = self._values = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys is None or len(self._keys) > self._size:
            self._keys, self._values = keys, self._compute(keys)
            return self._values
        indices = lookup_indices(self._keys, keys)
        new_keys = keys.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(new_keys))
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        return self._values.take(indices)


def merge_counts(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial sums of ``n`` grouped by all other columns, using bounded memory."""

    def sum_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = [name for name in table.column_names if name != "n"]
        sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return (
            sums.rename_columns({"n_sum": "n"}).select(table.column_names).to_batches()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in parts:
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * MAX_CACHE_ENTRIES:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per ``bucket``, which is far cheaper to shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, lengths = np.unique(buckets, return_counts=True)
    lists = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), **lists})


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of packed rows per bucket. The input must be sorted by ``bucket``."""

    def split_by_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
        return (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in split_by_bucket(batch))
    for _, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0].as_py()):
        yield pa.Table.from_batches(bucket_chunks)


def flatten_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each text."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )
    return (
        np.frombuffer(joined[0].as_buffer(), np.uint8),
        pc.binary_length(texts).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(strings))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def hash_windows(
    items: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of ``width`` items within a row."""
    n_windows = max(len(items) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + items[offset : offset + n_windows])
    starts = np.flatnonzero(rows[:n_windows] == rows[width - 1 :])
    return starts, hashes[starts]
