"""Test that the mix matches sequentially sampling shuffled documents up to each source's budget."""

from collections import Counter
from itertools import cycle

import pytest

from swipewatch.llm import mixing
from swipewatch.llm.ranges import with_rank
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, settings


def corpus(spark):
    """Build a corpus with sources of 6,000, 100, 2,000, 0 and 900 words."""
    rows = [
        *make_document_rows(
            [generate_text(n, 10 + n % 2 * 20) for n in range(300)], source="B"
        ),
        *make_document_rows(
            [generate_text(n, 25) for n in range(4)], source="a", first_id=300
        ),
        *make_document_rows(
            [generate_text(n, 40) for n in range(50)], source="b", first_id=400
        ),
        *make_document_rows([None, " "], source="é", first_id=500),
        *make_document_rows(
            [generate_text(n, 30) for n in range(30)], source=None, first_id=600
        ),
    ]
    return mixing.with_sizes(create_documents_df(spark, rows))


def test_caps_targets_and_samples_documents_in_key_order(spark):
    rows = (
        mixing.plan_mix(corpus(spark), mixing.round_robin_weights())
        .orderBy("mix_key")
        .collect()
    )
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"B": 1500, "a": 300, "b": 4500, "é": 0, None: 2700}
    )
    sampled_words = Counter()
    for source, target in targets.items():
        remaining = round(target)
        source_rows = cycle([row for row in rows if row.source == source])
        while remaining:
            row = next(source_rows)
            sampled_words[row.doc_id] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
    assert {row.doc_id: row.taken for row in rows if row.taken} == sampled_words


def test_mixed_word_counts_match_budget_exactly(spark):
    weights = mixing.fixed_weights({"B": 1, None: 2})
    mixed_rows = mixing.apply_mix(
        mixing.plan_mix(corpus(spark), weights, share=0.301)
    ).collect()
    word_counts = Counter()
    original_texts = dict(corpus(spark).select("doc_id", "text").collect())
    for row in mixed_rows:
        word_counts[row.source] += len(words(row.text))
        assert original_texts[row.doc_id].startswith(row.text)
    assert word_counts == {"B": 903, None: 1806}
    assert Counter(row.epoch for row in mixed_rows if row.source is None) == {
        0: 30,
        1: 30,
        2: 1,
    }


def test_mix_plan_is_independent_of_partitioning(spark):
    expected = mixing.plan_mix(corpus(spark), mixing.round_robin_weights()).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual_df = mixing.plan_mix(
            corpus(spark).repartition(5), mixing.round_robin_weights()
        )
        assert_same_rows(actual_df, expected)


def test_many_sources_are_ranked_by_code_point(spark):
    names = [f"{prefix}{n}" for prefix in 'aB"é￿😀' for n in range(200)]
    ranked_df = with_rank(
        create_df(spark, [(n,) for n in [None, *names]], "source string"), "source", "n"
    )
    assert_same_rows(
        ranked_df, [(name, n) for n, name in enumerate([*sorted(names), None])]
    )


def test_handles_edge_case_rows(awkward):
    sized_df = mixing.with_sizes(
        with_conflicting_columns(awkward, "size", "range", "plan", "target", "before")
    )
    rows = mixing.plan_mix(sized_df, mixing.round_robin_weights()).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sum(row.taken for row in rows) == sum(len(words(row.text)) for row in rows)
    assert all(
        row.taken <= 3 * row.size and row.range == row.plan == "mine" for row in rows
    )
