"""Test the generic operators against brute-force results on small random inputs."""

from __future__ import annotations

import datetime
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from leadlake.operators import skew
from leadlake.operators.components import find_connected_components
from leadlake.operators.dedupe import deduplicate_within_batches
from leadlake.operators.lookup import lookup_join
from leadlake.operators.markov import solve_chain
from leadlake.operators.medians import histogram_median
from leadlake.operators.numbering import with_global_row_number
from leadlake.operators.overlap import compute_set_overlaps
from leadlake.operators.timeline import range_join, running, with_totals_as_of
from tests.comparison import assert_rows, count_rows_by_value
from tests.made_up import START_TIME, create_df
from tests.thresholds import disable_partition_coalescing

SKEWED_KEYS = ("hot", "hot", None, "a", "b", "c")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(1)


def test_find_hot_keys_detects_key_with_a_third_of_rows(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert skew.find_hot_keys(df, "key") == [-1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, dice, how):
    df = create_df(
        spark,
        [(dice.choice(SKEWED_KEYS), i % 5) for i in range(100)],
        "key string, no int",
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, value int"
    )
    salted_df = lookup_join(df, lookup_df, "key", how, hot=["hot", "b", None])
    assert count_rows_by_value(salted_df) == count_rows_by_value(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(8_000).selectExpr("id", "0L AS key")
    lookup_df = spark.range(10).toDF("key").hint("shuffle_merge")
    with disable_partition_coalescing(spark):
        partition_sizes = count_rows_by_value(
            lookup_join(df, lookup_df, "key", hot=[0]).select(spark_partition_id())
        )
    assert max(partition_sizes.values()) < 8_000 / 3


@pytest.mark.parametrize("hot", [[], ["hot", None]])
@pytest.mark.parametrize("descending, inclusive", [(False, True), (True, False)])
def test_running_totals(spark, dice, hot, descending, inclusive):
    rows = [
        (dice.choice(SKEWED_KEYS), index, dice.choice((None, 1, 5)))
        for index in range(120)
    ]

    def expected_total(key: str | None, index: int) -> int | None:
        preceding = range(index + 1, len(rows)) if descending else range(index)
        window_rows = [rows[i] for i in [*preceding, *[index] * inclusive]]
        values = [
            value
            for row_key, _, value in window_rows
            if row_key == key and value is not None
        ]
        return sum(values) if values else None

    input_df = create_df(spark, rows, "key string, no int, value int")
    slice_id = floor(col("no") / 7)
    result_df = running(
        input_df, "key", ["no"], slice_id, {"value": F.sum}, hot, descending, inclusive
    )
    assert_rows(
        result_df, [(key, index, expected_total(key, index)) for key, index, _ in rows]
    )


@pytest.mark.parametrize("hot", [[], ["hot", None]])
@pytest.mark.parametrize("forward", [False, True])
def test_totals_as_of(spark, dice, hot, forward):
    def generate_rows() -> list[tuple]:
        offsets = [datetime.timedelta(hours=6 * dice.randrange(20)) for _ in range(60)]
        return [
            (dice.choice(SKEWED_KEYS), START_TIME + offset, dice.choice((None, 1, 5)))
            for offset in offsets
        ]

    def expected_total(key: str | None, as_of: datetime.datetime) -> int | None:
        key_events = [
            (ts, value)
            for event_key, ts, value in events
            if key and event_key == key and value
        ]
        return (
            sum(
                value
                for ts, value in key_events
                if (ts >= as_of if forward else ts <= as_of)
            )
            or None
        )

    probes, events = generate_rows(), generate_rows()
    probes_df = create_df(spark, probes, "key string, at timestamp, label int")
    events_df = create_df(spark, events, "key string, at timestamp, value int")
    result_df = with_totals_as_of(
        probes_df, events_df, "key", {"value": F.sum}, hot, forward
    )
    assert_rows(
        result_df,
        [
            (key, as_of, label, expected_total(key, as_of))
            for key, as_of, label in probes
        ],
    )


def test_range_join(spark, dice):
    def generate_events() -> list[tuple]:
        offsets = [datetime.timedelta(hours=6 * dice.randrange(30)) for _ in range(40)]
        return [(dice.choice(SKEWED_KEYS), START_TIME + offset) for offset in offsets]

    left_rows = generate_events()
    right_rows = generate_events()
    bounds = (-86_400, 2 * 86_400)
    expected = [
        (key, start, end)
        for key, start in left_rows
        for right_key, end in right_rows
        if key is not None and key == right_key
        if bounds[0] <= (end - start).total_seconds() <= bounds[1]
    ]
    left_df = create_df(spark, left_rows, "key string, start timestamp")
    right_df = create_df(spark, right_rows, "key string, end timestamp")
    for hot_keys in ([], ["hot", "a"]):
        assert_rows(
            range_join(left_df, right_df, "key", "start", "end", bounds, hot_keys),
            expected,
        )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_set_overlaps_with_member_in_every_set(
    spark, dice, small_keys_are_hot, min_shared
):
    memberships = [(dice.randrange(25), dice.randrange(14)) for _ in range(90)]
    memberships += [(99, set_id) for set_id in range(14)]
    sets = defaultdict(set)
    for member, set_id in memberships:
        sets[set_id].add(member)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    input_df = create_df(spark, memberships, "person int, group int")
    assert_rows(
        compute_set_overlaps(input_df, "person", "group", min_shared, block_size=3),
        expected,
    )


def test_connected_components_of_path_and_star_graphs(spark, dice, small_keys_are_hot):
    path_nodes = dice.sample(range(200), 200)
    star_edges = [(1_050, leaf) for leaf in range(1_000, 1_100)]
    edges_df = create_df(
        spark,
        [*zip(path_nodes, path_nodes[1:]), *star_edges, (500, 500)],
        "one int, other int",
    )
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 1_000) for node in range(1_001, 1_100)]
    assert_rows(find_connected_components(edges_df, "one", "other"), expected)


def test_global_row_number_follows_code_point_order(spark, dice):
    names = {"".join(dice.choices("aZ é～😀", k=4)) for _ in range(400)}
    input_df = create_df(spark, [[name] for name in names], "name string").repartition(
        5
    )
    with disable_partition_coalescing(spark):
        numbered_df = with_global_row_number(input_df, ["name"], "no", after=10)
    assert_rows(
        numbered_df,
        [(name, row_number) for row_number, name in enumerate(sorted(names), start=11)],
    )


def test_histogram_median(spark, dice, small_keys_are_hot):
    values = [
        (dice.choice("aaabc"), 50_000 * dice.randrange(30)) for _ in range(101)
    ] + [("d", 7)]
    histogram = [(*pair, count) for pair, count in Counter(values).items()]
    expected = [
        (key, statistics.median(v for k, v in values if k == key)) for key in "abcd"
    ]
    input_df = create_df(spark, histogram, "key string, value bigint, n bigint")
    assert_rows(histogram_median(input_df, "key", "value", "n"), expected)


def test_deduplicate_within_batches_keeps_latest_row_per_key(spark):
    rows = [("a", 1), (None, 2), ("a", 3), (None, 1), ("b", 0)]
    input_df = create_df(spark, rows, "key string, no int").coalesce(1)
    assert_rows(
        deduplicate_within_batches(input_df, "key", "no"),
        [("a", 3), (None, 2), ("b", 0)],
    )


@pytest.mark.parametrize("with_visits", [True, False], ids=["doubled", "swept"])
def test_markov_chain_values_and_visits_match_fundamental_matrix(
    spark, dice, with_visits
):
    size = 12
    transition_counts = np.zeros((size, size))
    for _ in range(30):
        transition_counts[dice.randrange(size - 1), dice.randrange(size)] += 1
    exit_counts = np.array([dice.randrange(20, 40) for _ in range(size)])
    conversions = np.array([dice.randrange(10) for _ in range(size - 1)] + [0])
    totals = transition_counts.sum(axis=1) + exit_counts
    fundamental = np.linalg.inv(np.eye(size) - transition_counts / totals[:, None])

    transitions = [
        (src, dst, int(transition_counts[src, dst]), 0)
        for src, dst in zip(*transition_counts.nonzero())
    ]
    transitions += [
        (state, None, exit_counts[state], conversions[state]) for state in range(size)
    ]
    input_df = create_df(
        spark, transitions, "state int, target int, steps bigint, wins bigint"
    )
    result_df = solve_chain(input_df, with_visits)
    solution = result_df.toArrow().sort_by("state")
    assert solution["value"].to_pylist() == pytest.approx(
        fundamental @ (conversions / totals), abs=1e-10
    )
    assert solution["value"].to_pylist()[-1] == 0
    if with_visits:
        assert solution["visits"].to_pylist() == pytest.approx(
            fundamental.diagonal(), abs=1e-10
        )


@pytest.mark.parametrize(
    "size, onward, with_visits", [(400, 99, False), (2, 999, True)]
)
def test_cyclic_markov_chain_with_low_exit_probability(
    spark, size, onward, with_visits
):
    transitions = [(state, (state + 1) % size, onward, 0) for state in range(size)]
    transitions += [(state, None, 1, int(state == 0)) for state in range(size)]
    input_df = create_df(
        spark, transitions, "state int, target int, steps bigint, wins bigint"
    )
    continue_prob = onward / (onward + 1)
    visits = 1 / (1 - continue_prob**size)
    expected = [
        (1 - continue_prob) * continue_prob ** (-state % size) * visits
        for state in range(size)
    ]
    solution = solve_chain(input_df, with_visits).toArrow().sort_by("state")
    assert solution["value"].to_pylist() == pytest.approx(expected, rel=1e-9)
    if with_visits:
        assert solution["visits"].to_pylist() == pytest.approx(
            [visits] * size, rel=1e-9
        )
