"""Test approximate aggregates against exact results and ML models against held-out labels."""

import numpy as np
import pandas as pd
import pytest

from swipewatch.analytics.estimates import find_heavy_hitter_cards
from swipewatch.models import habits, segments
from swipewatch.plans import estimates, learning
from swipewatch.sources.tables import SCHEMAS, SourceTables
from tests import by_hand
from tests.support import assert_same_rows, at, fetch_sql_rows, write_tables


@pytest.fixture(params=["medium_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (
        (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


def test_approx_distinct_cards_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT terminal, feed_date, count(*), count(DISTINCT card_num) FROM card_transactions
           WHERE terminal IS NOT NULL AND card_num IS NOT NULL GROUP BY CUBE (1, 2)""",
    )
    approx = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_cards(spark, data_dir).collect()
    }
    assert set(approx) == {row[:3] for row in exact}
    assert all(abs(approx[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact)


def test_approx_distinct_cards_returns_grand_total_for_empty_input(spark, empty_dir):
    assert_same_rows(
        estimates.approx_distinct_cards(spark, empty_dir), [(None, None, 0, 0)]
    )


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    statement = """SELECT oper_type, oper_result, list(amount) FROM card_transactions
                   WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: np.array(row[2]) for row in fetch_sql_rows(data_dir, statement)}
    approx = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in approx} == {
        key: len(values) for key, values in groups.items()
    }
    for row in approx:
        amounts = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in amounts
            assert (amounts < estimate).mean() <= quantile + 0.002
            assert (amounts <= estimate).mean() >= quantile - 0.002


def test_heavy_hitters_with_more_cards_than_counters(spark):
    card_expr = "CASE WHEN id % 190 = 0 THEN 'heavy' WHEN id % 410 = 1 THEN 'light' ELSE string(id) END"
    rejections_df = spark.range(200_000).selectExpr(
        f"{card_expr} AS card_num",
        "'REJECT' AS oper_result",
        "DATE '2024-03-01' AS feed_date",
    )
    (heavy_hitter,) = find_heavy_hitter_cards(rejections_df).collect()
    assert (heavy_hitter.card_num, heavy_hitter.n_day_rejects) == ("heavy", 200_000)
    assert heavy_hitter.approx_rejects == pytest.approx(
        200_000 / 190, abs=0.0025 * 200_000
    )


def test_heavy_hitters_per_day(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT feed_date, card_num, count(*), sum(count(*)) OVER (PARTITION BY feed_date)
           FROM card_transactions WHERE oper_result = 'REJECT' AND card_num IS NOT NULL
           GROUP BY 1, 2""",
    )
    approx = {
        tuple(row) for row in estimates.approx_heavy_cards(spark, data_dir).collect()
    }
    assert {row for row in exact if row[2] > 0.005 * row[3]} <= approx
    assert approx <= {row for row in exact if row[2] >= 0.0025 * row[3]}


def test_blacklist_screen_error_rates(spark, data_dir):
    blacklisted = {row[1] for row in by_hand.table(data_dir, "blacklist_snapshots")}
    screened_df = estimates.approx_blacklist_screen(spark, data_dir)
    counts_sql = "SELECT passport_num, count(*) FROM bank_clients WHERE passport_num NOT NULL GROUP BY 1"
    assert_same_rows(
        screened_df.drop("maybe_listed"), fetch_sql_rows(data_dir, counts_sql)
    )
    flags = {row.passport: row.maybe_listed for row in screened_df.collect()}
    assert all(flags[passport] for passport in blacklisted & set(flags))
    unlisted_flags = [flags[passport] for passport in set(flags) - blacklisted]
    assert sum(unlisted_flags) <= 0.01 * len(unlisted_flags) + 1


def test_anomaly_scores_detect_confirmed_fraud(spark, medium_dir):
    scores = dict(
        learning.transaction_anomaly_scores(spark, medium_dir)
        .drop("card_num")
        .collect()
    )
    scores_and_labels = [
        (scores[case.transaction_id], case.is_fraud)
        for case in by_hand.table(medium_dir, "dispute_cases")
        if case.transaction_id in scores and case.is_fraud in (0, 1)
    ]
    assert area_under_roc(*zip(*scores_and_labels, strict=True)) >= 0.85


def test_saved_profiles_score_edge_case_rows_for_unseen_cards(
    spark, small_dir, tangled_dir, warehouse
):
    learning.transaction_anomaly_scores(spark, small_dir, warehouse.root)
    new_tables = SourceTables(spark, tangled_dir)
    profiles = habits.BehaviourProfiles.load(warehouse.snapshot())
    scores_df = profiles.score(
        habits.build_observations(new_tables.transactions, new_tables.terminals)
    )
    ids_sql = "SELECT DISTINCT transaction_id FROM card_transactions WHERE transaction_id NOT NULL"
    assert_same_rows(
        scores_df.select("transaction_id"), fetch_sql_rows(tangled_dir, ids_sql)
    )
    assert np.isfinite([row.score for row in scores_df.collect()]).all()


def test_every_new_case_is_scored_once(spark, data_dir):
    scores_df = learning.fraud_score_model(spark, data_dir)
    new_cases_sql = (
        "SELECT case_id, is_fraud FROM dispute_cases WHERE opened_at >= '2024-03-12'"
    )
    assert_same_rows(scores_df.drop("score"), fetch_sql_rows(data_dir, new_cases_sql))
    assert all(0 <= row.score <= 1 for row in scores_df.collect())


def test_dispute_model_on_held_out_cases(spark, medium_dir, warehouse):
    scores_df = learning.fraud_score_model(spark, medium_dir, warehouse.root)
    scores_and_labels = [
        (row.score, row.is_fraud)
        for row in scores_df.collect()
        if row.is_fraud in (0, 1)
    ]
    auc = area_under_roc(*zip(*scores_and_labels, strict=True))
    assert auc >= 0.85
    assert warehouse.read(
        "dispute_model_quality"
    ).first().area_under_roc == pytest.approx(auc)


def copy_with_verdicts(source_dir, target_dir, label_fn):
    """Copy a data directory, setting each dispute's label to ``label_fn(opened_at, is_fraud)``."""
    tables = {name: by_hand.table(source_dir, name) for name in SCHEMAS}
    cases = [(*case[:4], label_fn(*case[3:])) for case in tables["dispute_cases"]]
    return write_tables(target_dir, **tables | {"dispute_cases": cases})


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    cutoff = at("2024-03-12")
    altered_dir = copy_with_verdicts(
        small_dir, tmp_path, lambda ts, label: label if ts < cutoff else 1
    )
    assert_same_rows(
        learning.fraud_score_model(spark, altered_dir).drop("is_fraud"),
        learning.fraud_score_model(spark, small_dir).drop("is_fraud"),
    )


def test_single_class_training_gives_constant_scores(spark, tangled_dir, tmp_path):
    no_fraud_dir = copy_with_verdicts(tangled_dir, tmp_path, lambda *_: 0)
    assert (
        learning.fraud_score_model(spark, no_fraud_dir)
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    cards_df = learning.card_behaviour_segments(spark, data_dir)
    features_sql = """
        SELECT card_num, ln(count(*)), avg(ln(1 + amount)),
               count(*) FILTER (oper_result = 'REJECT') / count(*),
               count(*) FILTER (hour(transaction_date) < 6) / count(*)
        FROM card_transactions
        WHERE card_num NOT NULL AND transaction_date NOT NULL AND amount > 0 GROUP BY 1"""
    assert_same_rows(cards_df.drop("segment"), fetch_sql_rows(data_dir, features_sql))

    cards_pdf = cards_df.toPandas()
    points = cards_pdf[segments.FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cards_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[cards_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cards_pdf)), cards_pdf.segment].sum()
        <= 0.6 * (points**2).sum()
    )


def test_single_card_is_assigned_to_segment_zero(spark, small_dir, tmp_path):
    row = next(row for row in by_hand.table(small_dir, "card_transactions") if all(row))
    cards_df = learning.card_behaviour_segments(
        spark, write_tables(tmp_path, card_transactions=[row])
    )
    assert_same_rows(cards_df.select("segment"), [(0,)])


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_amount_quantiles,
        estimates.approx_heavy_cards,
        estimates.approx_blacklist_screen,
        learning.transaction_anomaly_scores,
        learning.fraud_score_model,
        learning.card_behaviour_segments,
    ],
)
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
