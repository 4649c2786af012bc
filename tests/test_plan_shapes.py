"""Test physical plan properties that only matter at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swipewatch.cli import get_jobs
from swipewatch.operators.joins import lookup
from swipewatch.operators.skew import salted_lookup
from swipewatch.plans import activity, fraud, history, inbox
from tests.support import settings

JOBS_USING_PYTHON = {"feed_file_validation"}
PLAIN_QUERIES = {
    name: job
    for name, job in get_jobs().items()
    if "root" not in inspect.signature(job).parameters and not name.startswith("stream")
}


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **full_metadata_conf}
    ):
        yield capture_plan


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_cartesian_product_or_forced_broadcast(spark, small_dir, plan_of, name):
    plan = plan_of(PLAIN_QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert name in JOBS_USING_PYTHON or not re.search("ArrowEvalPython|MapIn", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_two_aggregations(spark, plan_of, how):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(4000).groupBy(F.col("id").alias("key")).count()
    small_scale_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_scale_conf):
        joined = lookup(skewed_df, lookup_df, "key", how)
        result = joined.groupBy("key").agg(F.max(F.hash(*joined.columns)))
        result.collect()
        assert "skew=true" in plan_of(result)


@pytest.mark.parametrize("piled_key", ["0", "NULL"])
@pytest.mark.parametrize("n_matches", [1, 3])
def test_salted_lookup_spreads_identical_rows_across_tasks(
    spark, plan_of, piled_key, n_matches
):
    range_df = spark.range(0, 300_000, numPartitions=8)
    skewed_df = range_df.selectExpr(f"if(id % 3 = 0, {piled_key}, id) AS key")
    lookup_df = range_df.selectExpr(
        "id AS key", f"explode(sequence(1, {n_matches})) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = salted_lookup(skewed_df, lookup_df, "key", "left")
        by_partition = joined.groupBy(F.spark_partition_id())
        row_counts = [
            row[1] for row in by_partition.agg(F.count("*"), F.max("value")).collect()
        ]
    assert sum(row_counts) == 200_000 * n_matches + 100_000 * (
        n_matches if piled_key == "0" else 1
    )
    assert max(row_counts) < sum(row_counts) / 6
    assert "Broadcast" not in plan_of(joined)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write to the warehouse or scratch space."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.usefixtures("thin_slices", "plan_of")
@pytest.mark.parametrize(
    ("job", "table", "max_scans", "max_exchanges"),
    [
        (fraud.fraud_bad_passport, "card_transactions", 1, 10),
        (fraud.fraud_report_full, "card_transactions", 3, 28),
        (fraud.fraud_report_backfill, "transactions_history", 3, 58),
        (activity.card_velocity, "card_transactions", 1, 9),
        (inbox.stage_transaction_files, "inbox_files", 1, 1),
    ],
)
def test_each_rule_scans_its_input_once_when_keys_are_sliced(
    spark, small_dir, tmp_path, written_plans, job, table, max_scans, max_exchanges
):
    job(spark, small_dir).write.parquet(str(tmp_path / "result"))
    plans = "\n".join(written_plans)
    assert 0 < len(re.findall(f"FileScan.*/{table}", plans)) <= max_scans
    assert plans.count("Exchange ") <= max_exchanges
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plans)


@pytest.mark.usefixtures("thin_slices")
def test_rank_limits_apply_before_the_shuffle(spark, small_dir, plan_of):
    for job in (fraud.fraud_amount_probing, activity.terminal_reject_ranking):
        assert re.search("WindowGroupLimit .* Partial", plan_of(job(spark, small_dir)))


def test_listings_do_not_read_file_contents(spark, small_dir, plan_of):
    for job in (inbox.feed_manifest, inbox.incomplete_drops):
        assert "content" not in plan_of(job(spark, small_dir))


def test_as_of_filter_is_pushed_down_to_the_history_scan(spark, small_dir, plan_of):
    plan = plan_of(history.terminals_as_of(spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(effective_from", plan)
