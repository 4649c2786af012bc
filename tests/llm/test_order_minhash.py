"""Test that fingerprints match a reference over numbered k-mers and track edit distance."""

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from swipewatch.llm.order_minhash import (
    SketchConfig,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import create_df

HASH_MODULUS = 1 << 64


def spark_hash(*parts):
    """Compute Spark's xxhash64 over byte-encoded values."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state


def to_little_endian(value, n_bytes):
    return value.to_bytes(n_bytes, "little")


def compute_reference_fingerprint(text, sketch):
    tokens = text.encode().split()
    seen = Counter()
    entries = []
    for position in range(len(tokens)):
        kmer = (
            spark_hash(*tokens[position : position + sketch.kmer_units]) << 32
        ) % HASH_MODULUS
        occurrence_hash = (
            spark_hash(to_little_endian(kmer, 8), to_little_endian(seen[kmer], 4)) << 32
        ) % HASH_MODULUS
        entries.append((position, occurrence_hash if seen[kmer] else kmer))
        seen[kmer] += 1
    fingerprint = ""
    for slot in range(sketch.slots):
        origin = HASH_MODULUS // 2 + slot * (HASH_MODULUS // sketch.slots)
        sorted_by_hash = sorted(
            entries, key=lambda entry: (entry[1] - origin) % HASH_MODULUS
        )
        bottom_k = sorted((sorted_by_hash * sketch.tuple_size)[: sketch.tuple_size])
        slot_hash = spark_hash(
            to_little_endian(slot, 4),
            *[to_little_endian(kmer, 8) for _, kmer in bottom_k],
        )
        fingerprint += f"{slot_hash % 0x10000:04x}"
    return fingerprint


def compute_similarities(spark, pairs, sketch):
    pairs_df = create_df(spark, pairs, "a string, b string")
    for column in ("a", "b"):
        pairs_df = with_fingerprint(pairs_df, F.col(column), column, sketch)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        "one",
        "a a",
        "a b " * 50,
        generate_text(1, 400),
        "é " + generate_text(2, 9) * 5,
    ]
    for sketch in (SketchConfig(), SketchConfig(kmer_units=1, tuple_size=3, slots=10)):
        for row in with_fingerprint(
            create_documents_df(spark, make_document_rows(texts)), sketch=sketch
        ).collect():
            assert row.fingerprint == compute_reference_fingerprint(row.text, sketch)


def test_similarity_decreases_with_edit_count(spark):
    original = generate_text(1, 1000).split()

    def apply_edits(n_edits):
        positions = set(random.Random(0).sample(range(1000), n_edits))
        return " ".join(
            "new" if n in positions else word for n, word in enumerate(original)
        )

    pairs = [
        (apply_edits(0), apply_edits(n_edits)) for n_edits in (0, 20, 80, 200, 1000)
    ]
    similarities = compute_similarities(spark, pairs, SketchConfig(slots=256))
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_order_and_repetition_affect_similarity_of_equal_token_sets(spark):
    tokens = [f"w{n}" for n in range(300)]
    text = " ".join(tokens)
    han = "".join(chr(0x4E00 + n) for n in range(300))
    pairs = [
        (text, " ".join(reversed(tokens))),
        (text, f"{text} {text}"),
        (han, "一" + han),
    ]
    reversed_score, doubled_score, shifted_score = compute_similarities(
        spark, pairs, SketchConfig(kmer_units=1, slots=128)
    )
    assert reversed_score == 0
    assert 0.1 < doubled_score < 0.45
    assert shifted_score > 0.9


def test_handles_edge_case_rows(awkward, nothing):
    rows = with_fingerprint(
        with_conflicting_columns(awkward, "fingerprint", "fingerprint_work")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(len(row.fingerprint), row.fingerprint_work) for row in rows} == {
        (128, "mine")
    }
    assert {row.fingerprint for row in rows if not row.text} == {"0" * 128}
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert with_fingerprint(nothing).isEmpty()
