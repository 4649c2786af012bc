"""Build word shingle sets and find the shingles shared between sets."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    MAX_CACHE_ENTRIES,
    Annotator,
    WordIndex,
    annotate,
    map_batches,
    pack_buckets,
    slice_batches,
    hash_strings,
    text_slices,
    flatten_column,
    iter_buckets,
    hash_windows,
)
from swipewatch.llm.corpus import (
    unique_column_name,
    get_shuffle_partitions,
    sanitized_text,
)

NO_SET = 0
POSTINGS_PER_BUCKET = 1 << 20
POSTINGS_PER_DELIVERY = 1 << 20
TASKS_PER_PARTITION = 4

# Shingling uses about 25 times the memory of its input texts, and a bucket's hash tables several
# times that of its postings, so both are processed in chunks.
STEPS_PER_SLICE, STEPS_PER_BUCKET = 4, 16


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch, as 64-bit hashes."""

    shingles: np.ndarray
    rows: np.ndarray
    """Row index of the source text for each shingle."""
    sizes: np.ndarray
    set_ids: np.ndarray
    """Hash of each text's shingle set, or ``NO_SET`` if the set is empty."""

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A text of fewer than ``width`` words forms one shingle."""
        chunks = []
        for text_slice in text_slices(texts, STEPS_PER_SLICE):
            chunk = cls._at_once(texts[text_slice], width)
            chunks.append(chunk._replace(rows=chunk.rows + text_slice.start))
        return cls(
            *map(
                np.concatenate,
                zip(*chunks or [cls._at_once(texts, width)], strict=True),
            )
        )

    @classmethod
    def _at_once(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = WordIndex.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.ids]
        pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        word_hashes = np.insert(
            word_hashes, np.repeat(np.cumsum(words.counts), pad_counts), 1
        )
        rows = np.repeat(np.arange(len(texts)), words.counts + pad_counts)
        starts, shingles = hash_windows(word_hashes, rows, width)
        is_first = ~pd.Index(shingles + rows[starts].astype(np.uint64)).duplicated()
        shingles = shingles[is_first].view(np.int64)
        rows = rows[starts[is_first]]
        set_ids = np.zeros(len(texts), np.int64)
        np.add.at(set_ids, rows, shingles)
        return cls(shingles, rows, np.bincount(rows, minlength=len(texts)), set_ids)


def with_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` and ``set_id``. Documents with identical shingle sets share a ``set_id``."""

    def compute_set_columns(texts: pa.Array) -> dict[str, np.ndarray]:
        sets = ShingleSets.of(texts, width)
        return {"set_id": sets.set_ids, "n_shingles": sets.sizes}

    return annotate(
        docs, Annotator("set_id long, n_shingles long", lambda: compute_set_columns)
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add each text's distinct ``shingles`` using only built-in Spark functions.

    The shingles match ``ShingleSets`` apart from the 64-bit hash used, so sizes and overlaps agree.
    """
    temp_col = unique_column_name(docs, "shingle_work")
    normalized = F.translate(
        sanitized_text(), ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5
    )
    word_hashes = F.transform(
        F.array_remove(F.split(normalized, " "), ""), lambda word: F.xxhash64(word)
    )
    # The hashes are in a column that is referenced several times, so Spark computes them once per row.
    starts = F.sequence(F.lit(1), F.greatest(F.size(temp_col) - width + 1, F.lit(1)))
    window_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(temp_col, start, width))
    )
    shingles = F.when(F.size(temp_col) > 0, F.array_distinct(window_hashes)).otherwise(
        F.array()
    )
    return (
        docs.withColumn(temp_col, word_hashes)
        .withColumn("shingles", shingles)
        .drop(temp_col)
    )


def shared_shingles(docs: DataFrame, width: int, n_postings: int) -> DataFrame:
    """Return ``(set_id, shingle)`` pairs for every shingle found in two or more distinct sets.

    This is the only shuffle over all shingles (about ``n_postings``). A pair may be returned
    twice. Identical sets are deduplicated within each task. A shingle that occurs in several sets
    within one flush is already known to be shared: its postings are salted across buckets, and its
    unsalted bucket gets a single marker. This prevents skew from duplicate sets and hot shingles.

    The bucket count grows with the corpus, while the task count is bounded by the session's
    shuffle partitions. A task holds only one bucket in memory at a time.
    """
    n_buckets = n_postings // POSTINGS_PER_BUCKET + 1
    n_tasks = min(
        n_buckets, TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    schema = "bucket long, owners array<long>, shingles array<long>, is_shared array<boolean>"
    texts_df = docs.select(sanitized_text().alias("text"))
    postings_df = map_batches(
        texts_df,
        lambda batches: _emit_posting_batches(batches, width, n_buckets),
        schema,
    )
    partitioned_df = postings_df.repartitionById(
        n_tasks, (F.col("bucket") % n_tasks).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("bucket")
    return map_batches(sorted_df, _filter_shared_shingles, "set_id long, shingle long")


def _filter_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_buckets(batches):
        columns = [
            pc.list_flatten(bucket[name])
            for name in ("owners", "shingles", "is_shared")
        ]
        chunk_ids = (flatten_column(bucket, "shingles") >> 56).astype(
            np.uint8
        ) % STEPS_PER_BUCKET
        for chunk_id in range(STEPS_PER_BUCKET):
            mask = pa.array(chunk_ids == chunk_id)
            postings = [column.filter(mask).to_numpy() for column in columns]
            yield from _find_shared_postings(*postings).to_batches()


def _find_shared_postings(
    owners: np.ndarray, shingles: np.ndarray, is_shared: np.ndarray
) -> pa.Table:
    """Return distinct postings of shared shingles, given all of a bucket's postings for each shingle."""
    codes, distinct_shingles = pd.factorize(shingles)
    any_owner = np.empty(len(distinct_shingles), np.int64)
    any_owner[codes] = owners
    has_multiple_owners = (
        np.bincount(codes[owners != any_owner[codes]], minlength=len(distinct_shingles))
        > 0
    )
    mask = (has_multiple_owners[codes] | is_shared) & (owners != NO_SET)
    pairs = pa.table({"set_id": owners[mask], "shingle": shingles[mask]})
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _emit_posting_batches(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield bucketed batches of (set id, shingle) postings, flushing whenever the buffer fills."""
    seen: set[int] = set()
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in slice_batches(batches):
        buffer.append(_collect_new_postings(ShingleSets.of(batch["text"], width), seen))
        if sum(len(owners) for owners, _ in buffer) >= POSTINGS_PER_DELIVERY:
            yield _flush_postings(buffer, n_buckets)
            if len(seen) > MAX_CACHE_ENTRIES:
                seen.clear()
    if buffer:
        yield _flush_postings(buffer, n_buckets)


def _collect_new_postings(
    sets: ShingleSets, seen: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings of sets not yet in ``seen``, and add their ids to ``seen``."""
    set_ids = sets.set_ids.tolist()
    is_new = ~pd.Index(set_ids).duplicated() & [
        set_id not in seen for set_id in set_ids
    ]
    seen.update(set_ids)
    return (
        np.repeat(sets.set_ids[is_new], sets.sizes[is_new]),
        sets.shingles[is_new[sets.rows]],
    )


def _flush_postings(
    buffer: list[tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> pa.RecordBatch:
    """Drain the buffered postings into a bucketed batch, adding a marker for each repeated shingle."""
    owners, shingles = map(np.concatenate, zip(*buffer, strict=True))
    buffer.clear()
    markers = _find_duplicates(shingles)
    is_shared = np.append(
        pd.Index(shingles).isin(markers), np.zeros(len(markers), bool)
    )
    owners = np.append(owners, np.full(len(markers), NO_SET))
    shingles = np.append(shingles, markers)
    buckets = (((owners * is_shared) ^ shingles) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    return pack_buckets(buckets, owners=owners, shingles=shingles, is_shared=is_shared)


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return values that occur more than once. Sorting uses far less memory than a hash table."""
    sorted_values = np.sort(values)
    return pd.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
