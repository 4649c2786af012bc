"""Test that the Jaccard join finds the same connected components as an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import jaccard_join, shingles
from swipewatch.llm.jaccard_join import (
    SimilarityConfig,
    find_optimal_boundary,
    drop_near_duplicates,
    find_jaccard_components,
    find_similar_pairs,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, settings


def shingle_set(text, width):
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def cluster_by_brute_force(texts, similarity):
    sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if left and overlap >= similarity.ratio * (len(left) + len(right) - overlap):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def make_near_duplicate_texts():
    """Generate texts by successive small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([2, 3, 6, 9, 12, 20, 35, 50, 80, 130]):
        variants = [generate_text(seed, length).split()]
        for _ in range(35):
            variant = list(rng.choice(variants))
            position = rng.choice([0, length, None])
            position = rng.randrange(length) if position is None else position
            inserted = rng.sample("aBbc", rng.randint(0, 2))
            variant[position : position + rng.randint(0, 2)] = inserted
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(4, 0.85), None),
        (SimilarityConfig(), 30),
        (SimilarityConfig(2, 0.7), 0),
        (SimilarityConfig(1, 0.45), math.inf),
    ],
)
def test_components_match_brute_force(
    spark, monkeypatch, small_slices, similarity, boundary
):
    monkeypatch.setattr(shingles, "POSTINGS_PER_DELIVERY", 500)
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 10_000)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_TILE", 3)
    texts = make_near_duplicate_texts()
    components_df = find_jaccard_components(
        create_documents_df(spark, make_document_rows(texts)), similarity, boundary
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(
        components_df.select(columns), cluster_by_brute_force(texts, similarity)
    )


@pytest.mark.parametrize("boundary", [0, 19, math.inf])
def test_finds_all_similar_pairs_for_any_boundary(spark, boundary):
    texts = make_near_duplicate_texts()
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, make_document_rows(texts)),
        SimilarityConfig(2, 0.75),
        boundary,
    )
    sets = {
        row.set_id: shingle_set(texts[row.doc_id], 2) for row in members_df.collect()
    }
    assert len(sets) == len({shingle_set(text, 2) for text in texts})
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    similarities = [
        (a, b, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps
    ]
    assert_same_rows(pairs_df, [pair for pair in similarities if pair[2] >= 0.75])


def test_finds_shared_shingles_with_more_buckets_than_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 200)
    texts = make_near_duplicate_texts()
    sets = {shingle_set(text, 3) for text in texts}
    shingle_counts = Counter(
        shingle for doc_shingles in sets for shingle in doc_shingles
    )
    docs_df = create_documents_df(spark, make_document_rows(texts)).repartition(3)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        shared_df = shingles.shared_shingles(docs_df, 3, shingle_counts.total())
        rows = shared_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) == shingles.TASKS_PER_PARTITION
    actual_counts = Counter(shingle for _, shingle in {row[:2] for row in rows})
    assert sorted(actual_counts.values()) == sorted(
        n for n in shingle_counts.values() if n > 1
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_confirm = jaccard_join._confirmed_links
    candidate_counts = []

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("set_id", "other.set_id").distinct().count()
        )
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_confirmed_links", confirm_spy)
    base = generate_text(0, 200).split()
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(1500)
    ]
    components_df = find_jaccard_components(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert components_df.groupBy("component_id").count().collect() == [(0, 1500)]
    assert sum(candidate_counts) < 4 * len(texts)


def test_small_sets_enumerate_subsets_only_when_scan_cost_is_high(spark):
    def find_boundary(small_set_cost):
        rows = [(20, list(range(20)), small_set_cost), (900, list(range(900)), 1e6)]
        sets_df = create_df(
            spark, rows, "size long, shingles array<long>, scan_cost double"
        )
        return find_optimal_boundary(sets_df, SimilarityConfig())

    assert (find_boundary(10.0), find_boundary(1e6)) == (0, 21)


def test_keeps_one_row_per_component(awkward):
    docs_df = with_conflicting_columns(
        awkward, "document", "copy", "set_id", "text_hash"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [*range(11), None, None, 50, 50]
    assert_same_rows(
        deduped_df.select("doc_id", "copy"), [(doc_id, "mine") for doc_id in expected]
    )
