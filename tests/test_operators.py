"""Compare the generic operators with brute-force results on random data with edge cases."""

import random
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from swipewatch.operators import distances, graph
from swipewatch.operators.bloom import BloomFilter
from swipewatch.operators.dedup import deduplicate_by_key
from swipewatch.operators.distances import find_nearest_sources
from swipewatch.operators.graph import connected_components
from swipewatch.operators.growing import find_matches_by_run
from swipewatch.operators.sequences import SequenceSpec, previous
from swipewatch.operators.similarity import find_one_edit_pairs
from swipewatch.operators.spans import with_trailing_sums
from tests.by_hand import nulls_last
from tests.support import assert_same_rows, at, create_df, settings

SCHEMA = "key string, time timestamp_ntz, id int, first_run int"
KEYS = ["busy"] * 6 + [None] * 3 + ["quiet"]
N_RUNS = 5
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"


def generate_random_rows(seed, count=150):
    rng = random.Random(seed)
    times = [at("2024-03-10 01:50") + timedelta(minutes=5 * step) for step in range(20)]
    times += [None, times[3] + timedelta(microseconds=1)]
    rows = [
        (rng.choice(KEYS), rng.choice(times), row_id, rng.randrange(N_RUNS))
        for row_id in range(count)
    ]
    return [*rows, ("alone", times[0], count, 2)]


def with_preceding_ids(rows):
    """Yield each row with the ids of the preceding rows for its key, nearest first."""
    for key in {row[0] for row in rows}:
        key_rows = sorted((row for row in rows if row[0] == key), key=nulls_last)
        for index, row in enumerate(key_rows):
            yield row, [preceding[2] for preceding in reversed(key_rows[:index])]


def take_three_padded(ids):
    return (*ids, None, None, None)[:3]


@pytest.fixture(params=["uncut", "cut", "cut by other rows"])
def plan(request, spark):
    """Return a SequenceSpec factory. Boundaries from other data produce short or empty slices."""
    if request.param != "uncut":
        request.getfixturevalue("thin_slices")

    def build_spec(df, order_cols):
        other_df = create_df(spark, generate_random_rows(seed=99, count=400), SCHEMA)
        planning_df = other_df if request.param == "cut by other rows" else df
        spec = SequenceSpec.plan(planning_df, ["key"], order_cols)
        assert (spec.slice_number is None) == (request.param == "uncut")
        return spec

    return build_spec


def test_lag_row_number_and_running_max(spark, plan):
    rows = generate_random_rows(seed=1)
    df = create_df(spark, rows, SCHEMA)
    spec = plan(df, ["time", "id"])
    assert_same_rows(
        spec.with_previous(df, ["id"], 3).select([previous("id", n) for n in range(4)]),
        [(row[2], *take_three_padded(ids)) for row, ids in with_preceding_ids(rows)],
    )
    running_df = spec.with_earlier_max(spec.with_position(df, "n"), "most", F.col("id"))
    assert_same_rows(
        running_df.select("id", "n", "most"),
        [
            (row[2], len(ids) + 1, max(ids, default=None))
            for row, ids in with_preceding_ids(rows)
        ],
    )


def test_lead_values(spark, plan):
    rows = generate_random_rows(seed=5)
    df = create_df(spark, rows, SCHEMA)
    lead_df = plan(df, ["time", "id"]).look_around(
        df, lambda window: {"later": F.lead("id", 2).over(window)}, back=1, ahead=2
    )
    expected = [
        (ids[1], row[2]) for row, ids in with_preceding_ids(rows) if len(ids) > 1
    ]
    assert_same_rows(lead_df.select("id", "later").dropna(), expected)


@pytest.mark.parametrize("remainder", [0, 1, 2])
def test_finds_matches_for_every_run(spark, plan, remainder):
    rows = generate_random_rows(seed=2)
    df = create_df(spark, rows, SCHEMA)
    checksum = sum(F.coalesce(previous("id", offset), F.lit(0)) for offset in (1, 2, 3))
    spec = plan(df, ["time", "id"])
    periods = find_matches_by_run(
        df, spec, ["id"], 3, checksum % 3 == remainder, N_RUNS
    )
    assert_same_rows(
        periods.select(F.explode(F.sequence("first_run", "last_run")), "id"),
        [
            (run, row[2])
            for run in range(N_RUNS)
            for row, ids in with_preceding_ids([row for row in rows if row[3] <= run])
            if sum(ids[:3]) % 3 == remainder
        ],
    )


def test_trailing_sums(spark, plan):
    rows = [row for row in generate_random_rows(seed=3) if None not in row]
    df = create_df(spark, rows, SCHEMA)
    durations = {"short": timedelta(minutes=5), "long": timedelta(minutes=45)}
    sums = {name: (F.col("id"), duration) for name, duration in durations.items()}

    def sum_window(key, time, duration):
        return sum(
            row[2] for row in rows if row[0] == key and time - duration < row[1] <= time
        )

    assert_same_rows(
        with_trailing_sums(df, plan(df, ["time"]), sums).select("id", *durations),
        [
            (
                row[2],
                *[sum_window(*row[:2], duration) for duration in durations.values()],
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    "value",
    [
        "id",
        "concat('Ё\"', id)",
        "CAST(id / 100 AS DECIMAL(10, 2))",
        "date_add(DATE '2000-01-01', int(id % 9000))",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' + id * INTERVAL 1 MICROSECOND",
    ],
)
def test_only_hot_key_is_split_into_even_slices(spark, value):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{value} value"
    )
    spec = SequenceSpec.plan(df, ["key"], ["value"])
    slices = df.groupBy("key", spec.slice_number).count().collect()
    assert max(row["count"] for row in slices) < 60_000
    assert {row.key for row in slices if row[1] is not None} == {-1}
    assert not spec.has_pile


def test_heavily_duplicated_rows_are_counted_before_sorting(spark):
    df = spark.range(300_000).selectExpr("0 AS key", "if(id % 3 = 0, 0, id) AS value")
    counts_df = SequenceSpec.plan(df, ["key"], ["value"]).with_copies(df)
    assert_same_rows(counts_df.filter("copies > 1"), [(0, 0, 100_000)])


def test_deduplication_orders_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "\U0001f3d9", 1),
        (1, FULLWIDTH_A, None),
        (1, FULLWIDTH_A, 2),
        (2, None, 3),
    ]
    df = create_df(spark, rows, "key int, text string, number int")
    assert_same_rows(
        deduplicate_by_key(df, ["key"]), [(1, FULLWIDTH_A, 2), (2, None, 3)]
    )


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Keep small inputs spread across partitions to simulate a large dataset."""
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"c{i}" for i in range(3000)]
    random.Random(0).shuffle(chain)
    leaves = [f"s{i}" for i in range(500)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[("z", leaf) for leaf in leaves * 2],
    ]
    degenerate_edges = [("loop", "loop"), ("half", None)]
    assert_same_rows(
        connected_components(
            create_df(spark, edges + degenerate_edges, "a string, b string")
        ),
        [(node, "c0") for node in chain] + [(node, "s0") for node in [*leaves, "z"]],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_nearest_sources(spark, links_per_task):
    rng = random.Random(4)
    nodes = [f"n{i}" for i in range(90)]
    groups = {f"g{i}": rng.sample(nodes, rng.choice([1, 2, 2, 3])) for i in range(55)}
    sources = rng.sample(nodes, 12)
    nearest = {source: (0, source) for source in sources}
    for _, members in product(nodes, groups.values()):
        if reached := [nearest[node] for node in members if node in nearest]:
            candidate = (min(reached)[0] + 1, min(reached)[1])
            nearest |= {
                node: min(nearest.get(node, candidate), candidate) for node in members
            }

    memberships = [
        (node, group) for group, members in groups.items() for node in members
    ]
    result = find_nearest_sources(
        create_df(spark, memberships, "node string, group string"),
        create_df(spark, [(source,) for source in sources], "node string"),
        links_per_task,
    )
    assert_same_rows(result, [(node, *label) for node, label in nearest.items()])


def test_long_chain_converges_in_far_fewer_iterations_than_edges(spark, monkeypatch):
    merge, calls = distances._merge_regions, []
    monkeypatch.setattr(
        distances, "_merge_regions", lambda *args: calls.append(1) or merge(*args)
    )
    memberships = [(str(i + offset), str(i)) for i in range(150) for offset in (0, 1)]
    result = find_nearest_sources(
        create_df(spark, memberships, "node string, group string"),
        create_df(spark, [("0",)], "node string"),
        links_per_task=200,
    )
    assert_same_rows(result, [(str(i), i, "0") for i in range(151)])
    assert len(calls) < 25


def test_finds_all_pairs_at_edit_distance_one(spark):
    words = [
        "".join(word)
        for size in range(5)
        for word in product("aя\U0001f3e7", repeat=size)
    ]
    pairs = create_df(
        spark, combinations(sorted(words), 2), "lesser string, greater string"
    )
    df = create_df(
        spark, [(1, word) for word in words * 2] + [(2, "aa")], "block int, word string"
    )
    assert_same_rows(
        find_one_edit_pairs(df, ["block"], "word").drop("block"),
        pairs.filter(F.levenshtein("lesser", "greater") == 1),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("string(id) AS value", "id % 2 = 0 AS member")
    bloom = BloomFilter.of(df.filter("member"), "value")
    positives = (
        bloom.test(df, "value", "passes").groupBy("member").agg(F.count_if("passes"))
    )
    positives = dict(positives.collect())
    assert positives[True] == 100_000
    assert positives[False] < 300
