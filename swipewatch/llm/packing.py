"""Online, bounded-memory packing of tokenised documents into training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.llm.batches import (
    MAX_CACHE_ENTRIES,
    BatchCache,
    WordIndex,
    map_batches,
    materialize_by_slice,
    slice_batches,
)
from swipewatch.llm.corpus import sanitized_text
from swipewatch.llm.vocabularies import PLAIN_LETTERS, WORD_BPE, Encoder, Vocabulary

ID_TYPE = np.dtype("<u4")
PARTITIONS_PER_MERGE = 16
WINDOWS_PER_BATCH = 256
PLAIN_WORD = f"^[A-Z{PLAIN_LETTERS}]+[.,]?$"

PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing."""

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 8
    """If a window has more free slots than this, a document is split to fill it before output."""
    end_id: int = 2

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"cannot pack with {self}")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass
class Window:
    """A training sequence being filled, with its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open windows."""

    def __init__(self, config: PackingConfig, limit: int) -> None:
        self.packing, self.limit = config, limit
        self.fullest_first: list[Window] = []

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces of any length, yielding each window as it is closed."""
        capacity = self.packing.capacity
        for piece in pieces:
            for start in range(0, piece.length, capacity):
                yield from self._place(piece.part(start, start + capacity))

    def close(self) -> Iterator[Window]:
        """Flush open windows, repacking the emptiest into the rest until at most one is underfilled."""
        windows = self.fullest_first
        while len(windows) > 1 and windows[-2].room > self.packing.max_padding:
            emptiest = windows.pop()
            self.limit = len(windows)
            yield from self.place_all(emptiest.pieces)
        yield from windows

    def _place(self, piece: Piece) -> Iterator[Window]:
        windows = self.fullest_first
        get_free_slots = attrgetter("room")
        best_idx = bisect_left(windows, piece.length, key=get_free_slots)
        if (
            best_idx == len(windows) >= self.limit
            and piece.length < self.packing.capacity
        ):
            fullest = windows.pop(0)
            if (free_slots := fullest.room) > self.packing.max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
            yield fullest
            best_idx = bisect_left(windows, piece.length, key=get_free_slots)
        window = (
            windows.pop(best_idx)
            if best_idx < len(windows)
            else Window(self.packing.capacity)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=get_free_slots)
        else:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer: str = WORD_BPE, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with its position.

    Each partition is tokenised and packed locally: a document goes into the best-fitting open
    window, and if none fits, the fullest window is emitted. Only the windows still open at the
    end are shuffled, and they are merged in groups of partitions. Each merge group may leave one
    underfilled sequence; all others are within ``max_padding`` tokens of capacity.

    The output columns are ``doc_id``, ``doc_tokens``, ``start`` (in the document), ``ids``
    (unsigned 32-bit, little-endian), ``length``, ``sequence_id`` (unique, not consecutive) and
    ``offset`` (in the sequence). Other input columns are ignored. Each input row is a separate
    document, even with a null or duplicate id, and is terminated with ``end_id``. An empty text
    produces only ``end_id``.
    """
    vocabulary = Vocabulary.open(docs.sparkSession, tokenizer)
    schema = from_arrow_schema(PACKED_PIECE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config, config.open_windows)
        closed_windows = packer.place_all(
            _tokenize_documents(batches, vocabulary.encoder(), config.end_id)
        )
        partition_id = TaskContext.get().partitionId()
        yield from _to_record_batches(closed_windows, series=2 * partition_id)
        yield from _to_record_batches(
            packer.fullest_first, series=partition_id, is_leftover=True
        )

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in Piece._fields),
        ]
        columns = (
            leftovers.sort_by(sort_keys).select(Piece._fields).to_pydict().values()
        )
        packer = BestFitPacker(config, config.open_windows * PARTITIONS_PER_MERGE)
        closed_windows = chain(packer.place_all(map(Piece, *columns)), packer.close())
        return pa.Table.from_batches(
            _to_record_batches(closed_windows, 2 * key[0].as_py() + 1),
            PACKED_PIECE_SCHEMA,
        )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    packed_df = materialize_by_slice(
        map_batches(texts_df, pack_partition, schema), "packed"
    )
    merge_key = F.floor(F.shiftright("sequence_id", 32) / PARTITIONS_PER_MERGE)
    leftovers_df = packed_df.where("is_leftover").withColumn("merge", merge_key)
    merged_df = leftovers_df.groupBy("merge").applyInArrow(merge_leftovers, schema)
    return (
        packed_df.where(~F.col("is_leftover"))
        .unionByName(merged_df)
        .drop("is_leftover")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length`` and piece ``offsets``.

    The ids are padded to ``capacity``, unless the sequence length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), "length", offsets
    )


def _build_text_encoder(
    encoder: Encoder,
) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
    """Build a function that encodes texts into flattened token ids and per-text token counts.

    A tokenizer that ignores whitespace and case gives a word the same ids in any context. If a
    probe text confirms this, each distinct word is encoded only once.
    """
    cached_encoder = BatchCache(encoder, 2 * MAX_CACHE_ENTRIES)

    def encode_by_word(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = WordIndex.of(texts)
        is_plain = pc.match_substring_regex(words.distinct, PLAIN_WORD)
        normalized = pc.replace_substring(pc.ascii_lower(words.distinct), ".", " .")
        normalized = pc.replace_substring(normalized, ",", " ,")
        words = words.rewritten(pc.if_else(is_plain, normalized, words.distinct))
        ids = cached_encoder(words.distinct)
        return ids.take(words.ids).flatten(), words.total(
            pc.list_value_length(ids).to_numpy()
        )

    def encode_by_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids = encoder(texts)
        return ids.flatten(), pc.list_value_length(ids).to_numpy()

    probe = pa.array([" It's in the\tend,  1 2\r\n\x0b\x0cin TO Été. . "])
    return (
        encode_by_word
        if encode_by_word(probe)[0].equals(encode_by_text(probe)[0])
        else encode_by_text
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    encode = _build_text_encoder(encoder)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in slice_batches(batches):
        ids, lengths = encode(batch["text"])
        ids_per_text = np.split(
            ids.to_numpy().astype(ID_TYPE), np.cumsum(lengths[:-1]).astype(int)
        )
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), ids_per_text, strict=True
        ):
            yield Piece(doc_id, len(token_ids) + 1, 0, token_ids.tobytes() + eos_bytes)


def _to_record_batches(
    windows: Iterable[Window], series: int, is_leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    """Convert windows to record batches, with ``series`` as the upper 32 bits of each sequence id."""
    indexed_windows = enumerate(windows, start=series << 32)
    while chunk := list(islice(indexed_windows, WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in chunk:
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, piece.length, sequence_id, offset, is_leftover))
                offset += piece.length
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=PACKED_PIECE_SCHEMA
        )
