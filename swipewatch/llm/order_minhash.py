"""Order MinHash fingerprints (Marçais et al., 2019). Uses only DataFrame functions.

Standard MinHash treats a text as a set. These fingerprints also capture k-mer frequency and
relative order, so their similarity tracks edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.corpus import unique_column_name, sanitized_text
from swipewatch.llm.ranges import count_below, literal_array

# A token is a word or one of these characters: tabs, line breaks, and characters from scripts
# written without spaces (Thai, Lao, kana and Chinese).
SINGLE_CHAR_TOKEN_PATTERN = r"[\t-\r\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}]"

SLOT_DIGITS = 4

# Each entry packs a hash (high 32 bits) and a position (low 32 bits) into a sortable long.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


@dataclass(frozen=True)
class SketchConfig:
    """Fingerprint parameters. Fingerprints are comparable only if built with the same config."""

    kmer_units: int = 2
    tuple_size: int = 2
    slots: int = 32


def with_fingerprint(
    docs: DataFrame,
    text: Column | None = None,
    output_col: str = "fingerprint",
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Add a hexadecimal fingerprint of each full text, without a shuffle.

    Each k-mer is tagged with its occurrence number and hashed onto a ring. Each slot reads the ring
    from its own starting point, takes the first ``tuple_size`` k-mers, restores their text order
    and hashes the tuple. This lets all slots share a single sort.

    Trailing k-mers are shorter, so even a single word has a fingerprint. Null or empty text gets an
    all-zero fingerprint. The number of spaces between tokens is ignored.
    """
    temp_col = unique_column_name(docs, f"{output_col}_work")
    padded_text = F.regexp_replace(
        sanitized_text() if text is None else text, SINGLE_CHAR_TOKEN_PATTERN, " $0 "
    )
    tokens = F.array_remove(F.split(padded_text, " "), "")
    # Each step references the previous column twice, so Spark evaluates it once per row instead
    # of inlining it into the per-element lambda.
    return (
        docs.withColumn(temp_col, F.coalesce(tokens, F.array()))
        .withColumn(
            temp_col, F.sort_array(_kmer_entries(F.col(temp_col), sketch.kmer_units))
        )
        .withColumn(temp_col, F.sort_array(_rehash_repeated_kmers(F.col(temp_col))))
        .withColumn(output_col, _signature(F.col(temp_col), sketch))
        .drop(temp_col)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either fingerprint is null."""
    slots = [
        F.regexp_extract_all(fingerprint, F.lit("." * SLOT_DIGITS), 0)
        for fingerprint in (left, right)
    ]
    matches = F.filter(
        F.zip_with(*slots, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) * SLOT_DIGITS / F.length(left)


def _pack_entry(hash_value: Column, position: Column) -> Column:
    """Pack a hash and a position into a non-null long, so Spark can sort entries as primitives."""
    return F.coalesce(
        F.shiftleft(hash_value, POSITION_BITS).bitwiseOR(position), F.lit(0)
    )


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(POSITION_MASK)


def _kmer_entries(tokens: Column, kmer_size: int) -> Column:
    """Return the packed hash and text position of the k-mer starting at each token."""

    def build_entry(token: Column, position: Column) -> Column:
        next_tokens = [
            F.get(tokens, position + offset) for offset in range(1, kmer_size)
        ]
        return _pack_entry(F.xxhash64(token, *next_tokens), position)

    return F.transform(tokens, build_entry)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Make repeated k-mers in the sorted entries distinct by hashing in their occurrence number."""

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(~POSITION_MASK)
        occurrence = index - count_below(kmers, kmer)
        rehashed = _pack_entry(F.xxhash64(kmer, occurrence), _unpack_position(entry))
        return F.when(F.get(kmers, index - 1) >= kmer, rehashed).otherwise(entry)

    return F.transform(kmers, rehash_if_repeated)


def _signature(hash_ring: Column, sketch: SketchConfig) -> Column:
    spacing = (1 << 2 * POSITION_BITS) // sketch.slots
    origins = [
        slot * spacing - (1 << 2 * POSITION_BITS - 1) for slot in range(sketch.slots)
    ]

    def hash_slot(start_index: Column, slot: Column) -> Column:
        min_entries = [
            hash_ring[(start_index + offset) % F.size(hash_ring)]
            for offset in range(sketch.tuple_size)
        ]
        by_position = F.transform(
            F.array(*min_entries),
            lambda entry: _pack_entry(
                entry, F.shiftrightunsigned(entry, POSITION_BITS)
            ),
        )
        in_text_order = F.transform(
            F.sort_array(by_position), lambda entry: F.shiftleft(entry, POSITION_BITS)
        )
        return F.right(F.hex(F.xxhash64(slot, in_text_order)), F.lit(SLOT_DIGITS))

    start_indices = F.transform(
        literal_array(origins, "long"), lambda origin: count_below(hash_ring, origin)
    )
    signature = F.lower(F.array_join(F.transform(start_indices, hash_slot), ""))
    return F.when(F.size(hash_ring) > 0, signature).otherwise(
        "0" * SLOT_DIGITS * sketch.slots
    )
