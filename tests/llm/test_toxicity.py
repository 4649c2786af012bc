"""The factorization machine learns pairwise term interactions that a linear model cannot."""

from itertools import combinations

import numpy as np
import pytest

from swipewatch.llm import toxicity
from swipewatch.llm.toxicity import FactorizationMachine, ToxicityModel, TrainingConfig
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    LABELS_SCHEMA,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.ones(1), rng.normal(size=9), rng.normal(size=(9, 3))
    )
    features = rng.integers(0, 2, (20, 9))
    for row, logit in zip(features, model.logits(features), strict=True):
        term_indices = np.flatnonzero(row)
        interaction_sum = sum(
            model.factors[a] @ model.factors[b]
            for a, b in combinations(term_indices, 2)
        )
        assert logit == pytest.approx(
            1 + model.weights[term_indices].sum() + interaction_sum
        )


def test_learns_interaction_between_insult_and_target_group(spark):
    # The insults and groups are fictional. No single word predicts the label.
    insults = ["rusty", "soggy"]
    groups = ["robots", "mermaids"]
    cases = [(n % 2, n // 2 % 2) for n in range(1000)]
    texts = [
        f"{insults[a]} {generate_text(n, 20)} {groups[b]}!"
        for n, (a, b) in enumerate(cases)
    ]
    labels_df = create_df(
        spark,
        [(n, 1, int(a == b)) for n, (a, b) in enumerate(cases[:800])],
        LABELS_SCHEMA,
    )
    docs_df = create_documents_df(spark, make_document_rows(texts))

    def compute_accuracy(config):
        held_out_df = ToxicityModel.fit(docs_df, labels_df, config).score(
            docs_df.filter("doc_id >= 800")
        )
        rows = held_out_df.collect()
        return np.mean(
            [(row.score >= 0.5) == (len(set(cases[row.doc_id])) == 1) for row in rows]
        )

    assert compute_accuracy(TrainingConfig()) > 0.97
    assert compute_accuracy(TrainingConfig(rank=0)) < 0.8


def test_training_sample_is_capped_and_handles_conflicting_or_null_labels(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(["a", "b", "c", "d", "d"]) * 2
    )
    label_rows = [
        (0, 1, 0),
        (0, 1, 1),
        (1, 1, None),
        (None, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
    ]
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    examples_df = toxicity._sample_training_examples(
        docs_df, labels_df, TrainingConfig()
    )
    assert sorted(examples_df.collect()) == [("a", 1), ("c", 0), ("d", 0)]
    assert (
        toxicity._sample_training_examples(
            docs_df, labels_df, TrainingConfig(max_examples=1)
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "labels", [[], [(10, 1, 1)], [(n, None, n % 2) for n in range(60)]]
)
def test_scores_edge_case_rows(spark, awkward, labels):
    docs_df = with_conflicting_columns(awkward, "toxic", "score", "bits")
    rows = (
        ToxicityModel.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.toxic == "mine" for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
