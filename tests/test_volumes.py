"""Test how many rows the high-volume steps replicate, shuffle and write, using synthetic data."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swipewatch.analytics.terminals import reject_bursts, aggregate_reject_panes
from swipewatch.fraud.city_hop import find_city_hop_hits
from swipewatch.fraud.probing import find_probing_hits
from swipewatch.functions.clock import OPEN_END, run_time_of
from swipewatch.ingest.listing import exclude_late_drops
from swipewatch.models import habits
from swipewatch.operators import history
from swipewatch.operators.growing import find_matches_by_run
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.schemas import TERMINALS, TRANSACTIONS
from swipewatch.session import materialize
from tests.support import assert_same_rows, create_df, settings

DAY = date(2024, 3, 1)
N_ROWS = 2000


@pytest.fixture(scope="module")
def uses(spark):
    """Return transactions for one card at one terminal, five minutes apart.

    Includes three consecutive rejections with decreasing amounts.
    """
    df = spark.range(N_ROWS).selectExpr(
        "string(10000 + id) AS transaction_id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + id * INTERVAL 5 MINUTES AS transaction_date",
        "CAST(10000 - id AS DECIMAL(10, 2)) AS amount",
        "'card' AS card_num",
        "'PAYMENT' AS oper_type",
        "if(id IN (100, 101, 102), 'REJECT', 'SUCCESS') AS oper_result",
        "'T1' AS terminal",
    )
    return materialize(df.withColumn("feed_date", F.lit(DAY)), "uses")


def count_shuffled_rows(df, broadcast_bytes=-1):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return n_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
    with settings(df.sparkSession, static_plan_conf):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_panes_without_rejections_are_not_replicated_across_windows(uses):
    bursts = reject_bursts(materialize(aggregate_reject_panes(uses), "panes"))
    assert count_shuffled_rows(bursts) < 1.1 * N_ROWS
    assert_same_rows(bursts.select("n_rows", "n_rejects"), [(4, 3), (4, 3)])
    sparse_panes = materialize(
        aggregate_reject_panes(uses.filter("amount % 4 = 0")), "panes"
    )
    assert count_shuffled_rows(reject_bursts(sparse_panes)) < 1.1 * N_ROWS / 4


def test_building_versions_shuffles_each_row_once(uses):
    assert (
        count_shuffled_rows(history.build_versions(uses, TRANSACTIONS, [DAY])) == N_ROWS
    )


def test_merging_a_snapshot_shuffles_each_row_once(spark, uses):
    versions = [(*row[:-1], 0, run_time_of(DAY), OPEN_END) for row in uses.collect()]
    history_df = create_df(spark, versions, TRANSACTIONS.history_schema)
    merged = history.merge_snapshot(
        history_df, uses, TRANSACTIONS, run_time_of(date(2024, 3, 2))
    )
    assert count_shuffled_rows(merged) == 2 * N_ROWS
    assert_same_rows(merged, versions)


@pytest.fixture
def n_stored(spark, monkeypatch):
    """Capture the row count of every Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def test_in_order_rows_are_not_replicated_across_runs(spark, n_stored):
    df = spark.range(N_ROWS).selectExpr(
        "id DIV 100 AS key", "id", "int(id % 100) AS first_run"
    )
    with_late_row = df.withColumn("first_run", F.expr("if(id = 70, 73, first_run)"))
    spec = SequenceSpec.plan(df, ["key"], ["id"])
    has_gap = F.col("id") > previous("id") + 1
    periods = find_matches_by_run(with_late_row, spec, ["id"], 1, has_gap, n_runs=100)
    assert_same_rows(
        periods.select("id", "first_run", "last_run"), [(71, 71, 71), (71, 72, 72)]
    )
    is_sliced = F.col("key") == 0
    sliced_spec = SequenceSpec(
        ("key",), ("id",), is_sliced, F.when(is_sliced, F.expr("id DIV 71"))
    )
    assert_same_rows(
        find_matches_by_run(with_late_row, sliced_spec, ["id"], 1, has_gap, n_runs=100),
        periods,
    )
    assert sum(n_stored) < N_ROWS / 4


def test_scoring_shuffles_each_observation_once(spark, uses, warehouse):
    terminals = create_df(
        spark, [("T1", "POS", "Omsk", "a", DAY)], TERMINALS.fact_schema
    )
    observations = habits.build_observations(uses, terminals)
    with warehouse.change() as change:
        habits.fit_profiles(change, observations)
    scores = habits.BehaviourProfiles.load(warehouse.snapshot()).score(observations)
    assert count_shuffled_rows(scores) < 1.1 * N_ROWS
    assert scores.dropna().count() == N_ROWS


def test_excluding_late_drops_does_not_shuffle_file_contents(spark):
    files = spark.range(100).selectExpr(
        "concat('transactions_', id) AS file_name",
        "DATE '2024-03-01' AS feed_date",
        "TIMESTAMP_NTZ '2024-03-02 00:00:00' + int(id = 0) * INTERVAL 1 DAY AS arrived_at",
        "binary(array_join(transform(sequence(1, 99), n -> md5(concat(id, n))), '')) AS content",
    )
    on_time_files = exclude_late_drops(materialize(files, "files"))
    assert count_shuffled_rows(on_time_files, broadcast_bytes=10_000) == 0
    assert on_time_files.count() == 99


def test_rules_materialize_little_beyond_slice_boundary_rows(spark, uses, n_stored):
    terminals = create_df(
        spark, [("T1", "POS", "Omsk", "a", DAY)], TERMINALS.fact_schema
    )
    with settings(spark, {"spark.swipewatch.minSliceRows": "200"}):
        assert find_city_hop_hits(uses, terminals).count() == 0
        assert find_probing_hits(uses, "feed_date").count() == 1
    assert 1 < sum(n_stored) < N_ROWS / 10
