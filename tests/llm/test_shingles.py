"""Both shingling implementations match the reference sets, and per-task memory stays bounded."""

import tracemalloc
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import shingles
from swipewatch.llm.batches import SLICE_BYTES, pack_buckets, flatten_column
from swipewatch.llm.shingles import ShingleSets, with_shingles
from tests.llm.test_jaccard_join import shingle_set
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)

POSTING_BYTES = 17


def compute_intersection_sizes(sets):
    return [len(set(a) & set(b)) for a, b in combinations_with_replacement(sets, 2)]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("width", [1, 5])
def test_set_and_intersection_sizes_match_reference(spark, small_slices, width):
    case_variants = [
        "one",
        "A b",
        "a\x0bB",
        "b a",
        "É A",
        "É a",
        "é A",
        "é a",
        "Ⅷ",
        "ⅷ",
        "ǅ",
        "ǆ",
        "k",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *case_variants,
        "\N{KELVIN SIGN}",
        f"{generate_text(2).upper()}\r\nand more",
    ]
    expected = [shingle_set(text, width) for text in texts]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(texts)),
        "shingle_work",
        "shingles",
    )
    rows = with_shingles(docs_df, width).orderBy("doc_id").collect()
    assert {row.shingle_work for row in rows} == {"mine"}
    shingle_sets = ShingleSets.of(pa.array([text or "" for text in texts]), width)
    arrow_shingles = [
        shingle_sets.shingles[shingle_sets.rows == n] for n in range(len(texts))
    ]
    for actual in ([row.shingles for row in rows], arrow_shingles):
        assert list(map(len, actual)) == list(map(len, expected))
        assert compute_intersection_sizes(actual) == compute_intersection_sizes(
            expected
        )


def test_shingling_peak_memory_is_proportional_to_output_size():
    texts = pa.array([generate_text(seed, 300) for seed in range(SLICE_BYTES // 2000)])
    shingle_sets, peak_bytes = measure_peak_memory(lambda: ShingleSets.of(texts, 5))
    assert peak_bytes < 3 * (shingle_sets.shingles.nbytes + shingle_sets.rows.nbytes)


def test_emit_posting_batches_has_bounded_peak_memory():
    batch = pa.record_batch(
        {"text": [generate_text(seed, 304) for seed in range(3000)]}
    )
    posting_batches, peak_bytes = measure_peak_memory(
        lambda: list(shingles._emit_posting_batches(iter([batch]), 5, 7))
    )
    set_ids = flatten_column(pa.Table.from_batches(posting_batches), "owners")
    assert np.count_nonzero(set_ids != shingles.NO_SET) == 3000 * 300
    assert peak_bytes < 3 * POSTING_BYTES * len(set_ids)


def test_filter_shared_shingles_peak_memory_is_below_bucket_size():
    num_postings = shingles.POSTINGS_PER_BUCKET
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, num_postings)
    hashes[-100:] = hashes[:100]
    set_ids = np.arange(1, num_postings + 1)
    is_shared = np.zeros(num_postings, bool)
    bucket = pack_buckets(
        np.zeros(num_postings, int),
        owners=set_ids,
        shingles=hashes,
        is_shared=is_shared,
    )
    shared_batches, peak_bytes = measure_peak_memory(
        lambda: list(shingles._filter_shared_shingles(iter([bucket])))
    )
    matched_set_ids = pa.Table.from_batches(shared_batches)["set_id"].to_pylist()
    assert sorted(matched_set_ids) == [*set_ids[:100], *set_ids[-100:]]
    assert peak_bytes < POSTING_BYTES * num_postings
