"""Jobs without reference SQL: sketches vs. exact counts, Markov attribution vs. brute force."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from leadlake.jobs import customers, marketing, upkeep
from tests.comparison import fetch_rows, count_rows_by_value


@pytest.fixture(params=["odd_archive", "large_archive"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_leads_are_within_five_percent(spark, folder):
    exact = fetch_rows(
        "SELECT grain, date_trunc(grain, msg_ts)::date, count(DISTINCT lead_id), count(*)"
        " FROM t_messages, (VALUES ('day'), ('week'), ('month')) grains (grain)"
        " WHERE lead_id IS NOT NULL AND msg_ts IS NOT NULL GROUP BY ALL",
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in count_rows_by_value(customers.approx_active_leads(spark, folder))
    }
    assert actual == {
        (grain, start): (pytest.approx(lead_count, rel=0.05, abs=2), row_count)
        for grain, start, lead_count, row_count in exact
    }


def test_delay_quantiles_are_within_one_percent_rank_error(spark, folder):
    delays = defaultdict(list)
    for source, delay in fetch_rows(
        "SELECT coalesce(any_value(source), 'Unknown'), min(epoch(booked_ts) - epoch(created_at))"
        " FROM first_touches JOIN t_appointments USING (lead_id)"
        " WHERE booked_ts >= created_at GROUP BY lead_id",
        folder,
    ):
        delays[source].append(delay)
    actual = count_rows_by_value(
        customers.approx_booking_delay_quantiles(spark, folder)
    )
    assert {row[:2] for row in actual} == {
        (source, len(values)) for source, values in delays.items()
    }
    for source, count, *quantiles in actual:
        sorted_delays = sorted(delays[source])
        tolerance = 0.01 * count + 1
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    exact = fetch_rows(
        "SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)::bigint FROM ("
        " UNPIVOT (SELECT lead_id, channel, from_side FROM t_messages)"
        " ON * INTO NAME name VALUE value"
        " UNION ALL SELECT 'campaign', campaign FROM t_leads WHERE campaign IS NOT NULL"
        ") GROUP BY name, value",
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in count_rows_by_value(customers.approx_heavy_keys(spark, folder))
    }
    for name, value, row_count, total in exact:
        if (name, value) in actual:
            assert row_count >= 0.001 * total
            assert actual.pop((name, value)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.002 * total
    assert not actual


def test_compaction_leaves_one_file_per_daily_partition(spark, odd_archive):
    actual = count_rows_by_value(upkeep.compact_source_days(spark, odd_archive))
    expected = fetch_rows(
        "SELECT msg_ts::date, count(*), count(DISTINCT msg_id) FROM messages"
        " WHERE msg_ts IS NOT NULL GROUP BY ALL",
        odd_archive,
    )
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in actual
    )


def count_transitions(folder: str, state_expr: str) -> Counter:
    """Count state transitions in all journeys, from ``<start>`` to ``<booked>`` or ``<lost>``."""
    journeys = fetch_rows(
        "SELECT list(state ORDER BY created_at, state),"
        " lead_id IN (SELECT lead_id FROM t_appointments WHERE lead_id IS NOT NULL)"
        f" FROM (SELECT DISTINCT lead_id, created_at, {state_expr} AS state FROM t_leads)"
        " WHERE lead_id IS NOT NULL AND created_at IS NOT NULL AND state IS NOT NULL"
        " GROUP BY lead_id",
        folder,
    )
    paths = (
        ["<start>", *states, "<booked>" if booked else "<lost>"]
        for states, booked in journeys
    )
    return Counter(transition for path in paths for transition in zip(path, path[1:]))


def compute_booking_probabilities(
    transitions: Counter, without: str | None = None
) -> dict[str, float]:
    """Compute each state's booking probability by fixed-point iteration over its transitions."""
    outgoing_counts = Counter(origin for origin, _ in transitions.elements())
    probabilities = dict.fromkeys(outgoing_counts, 0.0)
    while True:
        state_values = probabilities | {"<booked>": 1.0, "<lost>": 0.0, without: 0.0}
        previous = probabilities
        probabilities = dict.fromkeys(outgoing_counts, 0.0)
        for (origin, target), count in transitions.items():
            probabilities[origin] += (
                state_values[target] * count / outgoing_counts[origin]
            )
        if probabilities == previous:
            return probabilities


def test_campaign_conversion_matches_markov_chain_solution(
    spark, folder, small_keys_are_hot
):
    transitions = count_transitions(folder, "campaign")
    outgoing_counts = Counter(origin for origin, _ in transitions.elements())
    actual = {
        row[0]: row[1:]
        for row in count_rows_by_value(
            marketing.campaign_path_conversion(spark, folder)
        )
    }
    assert actual == {
        state: pytest.approx(
            (
                outgoing_counts[state],
                transitions[state, "<booked>"] / outgoing_counts[state],
                probability,
            )
        )
        for state, probability in compute_booking_probabilities(transitions).items()
        if state != "<start>"
    }


def test_removal_effects_match_brute_force_channel_removal(spark, folder):
    transitions = count_transitions(folder, "lower(channel)")
    probabilities = compute_booking_probabilities(transitions)
    effects = {
        channel: 1
        - compute_booking_probabilities(transitions, without=channel)["<start>"]
        / probabilities["<start>"]
        for channel in set(probabilities) - {"<start>"}
    }
    actual = {
        row[0]: row[1:]
        for row in count_rows_by_value(marketing.channel_removal_effects(spark, folder))
    }
    assert actual == {
        channel: pytest.approx((effect, effect / sum(effects.values())), abs=1e-9)
        for channel, effect in effects.items()
    }
