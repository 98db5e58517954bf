"""Compare operators that split each key's rows into slices with plain Python results over the full dataset."""

from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest

from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    utc_datetime,
)
from spokehouse.operators import quantiles, sequences, temporal_joins
from spokehouse.session import create_small_dataframe
from tests.support.compare import collect_sorted_rows

KEYS = ["hot", "hot", "b", "c"]


def time_at(step: int):
    return utc_datetime(1969, 12, 30) + timedelta(minutes=20 * step)


def random_rows(seed: int, count: int) -> list[tuple]:
    """Generate sorted (key, timestamp, value) rows that are unique by key and timestamp."""
    rng = Random(seed)
    key_time_pairs = {
        (rng.choice(KEYS), time_at(rng.randrange(300))) for _ in range(count)
    }
    return [(*pair, rng.choice([0, 0, 0, 1, 7])) for pair in sorted(key_time_pairs)]


STATES = random_rows(1, 200)
EVENTS = [
    *random_rows(2, 300),
    ("unknown", time_at(5), 0),
    (None, time_at(5), 0),
    ("hot", None, 0),
]


@pytest.fixture
def states(spark):
    return create_small_dataframe(
        spark, STATES, "key string, ts timestamp, value int"
    ).repartition(3)


@pytest.fixture
def events(spark):
    rows = [
        (event_no, key, event_time)
        for event_no, (key, event_time, _) in enumerate(EVENTS)
    ]
    return create_small_dataframe(
        spark, rows, "event_no int, key string, happened timestamp"
    ).repartition(3)


def get_states_as_of(key, event_time):
    return [
        (ts, value)
        for state_key, ts, value in STATES
        if event_time and state_key == key and ts <= event_time
    ]


@pytest.mark.parametrize(
    "slice_seconds", [SECONDS_PER_MINUTE, 3 * SECONDS_PER_HOUR, 30 * SECONDS_PER_DAY]
)
def test_lag_lead_row_number_and_runs_are_independent_of_slice_size(
    states, slice_seconds
):
    lag_lead_df = sequences.with_previous(
        states, ["key"], ["ts"], ["value"], slice_seconds
    )
    lag_lead_df = sequences.with_following(
        lag_lead_df, ["key"], ["ts"], ["value"], slice_seconds
    )
    numbered_df = sequences.with_row_number(
        states, ["key"], "ts", "number", slice_seconds
    )
    flagged_df = states.selectExpr("*", "IF(value > 0, true, NULL) AS is_stocked")
    runs_df = sequences.collapse_runs(
        flagged_df, ["key"], "ts", ["is_stocked"], ["value"], slice_seconds
    )

    expected_lag_lead = []
    expected_row_numbers = []
    expected_runs = []
    for key in sorted(set(KEYS)):
        key_rows = [row for row in STATES if row[0] == key]
        padded = [None, *({"value": value} for _, _, value in key_rows), None]
        expected_lag_lead += [
            (*row, padded[index], padded[index + 2])
            for index, row in enumerate(key_rows)
        ]
        expected_row_numbers += [
            (*row, row_number) for row_number, row in enumerate(key_rows, 1)
        ]
        for is_stocked, run_rows in groupby(key_rows, lambda row: row[2] > 0 or None):
            _, timestamps, values = zip(*run_rows)
            next_ts = next((ts for _, ts, _ in key_rows if ts > timestamps[-1]), None)
            expected_runs.append(
                (
                    key,
                    timestamps[0],
                    timestamps[-1],
                    next_ts,
                    is_stocked,
                    len(timestamps),
                    sum(values),
                )
            )

    assert collect_sorted_rows(lag_lead_df) == expected_lag_lead
    assert collect_sorted_rows(numbered_df) == expected_row_numbers
    assert (
        collect_sorted_rows(
            runs_df,
            "key",
            "first_ts",
            "last_ts",
            "next_ts",
            "is_stocked",
            "n_rows",
            "value",
        )
        == expected_runs
    )


@pytest.mark.parametrize(
    ("slice_seconds", "max_lane_events"),
    [(SECONDS_PER_HOUR, 1000), (SECONDS_PER_DAY, 4)],
)
def test_as_of_join_finds_latest_state_with_and_without_skew_splitting(
    events, states, slice_seconds, max_lane_events
):
    joined_df = temporal_joins.as_of_join(
        events, states, "key", "happened", "ts", slice_seconds, max_lane_events
    )
    expected = [
        max(get_states_as_of(key, event_time), default=(None, None))
        for key, event_time, _ in EVENTS
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(joined_df, "event_no", "state.ts", "state.value")
    ] == expected


@pytest.mark.parametrize(("span_hours", "max_lane_events"), [(1, 1000), (6, 3)])
def test_trailing_summary_bounds_are_inclusive_with_and_without_skew_splitting(
    events, states, span_hours, max_lane_events
):
    summary_df = temporal_joins.trailing_summary(
        events,
        states,
        "key",
        "happened",
        "ts",
        "value",
        span_hours * SECONDS_PER_HOUR,
        max_lane_events,
    )
    window_values = [
        [
            value
            for ts, value in get_states_as_of(key, event_time)
            if event_time - ts <= timedelta(hours=span_hours)
        ]
        for key, event_time, _ in EVENTS
    ]
    expected = [
        (event_no, len(values), min(values, default=None))
        for event_no, values in enumerate(window_values)
    ]
    assert (
        collect_sorted_rows(summary_df, "event_no", "n_samples", "lowest") == expected
    )


def test_period_join_includes_start_and_excludes_end(spark):
    changed_at = utc_datetime(2024, 3, 1)
    periods_df = create_small_dataframe(
        spark,
        [
            ("a", utc_datetime(2024, 1, 1), changed_at, "old"),
            ("a", changed_at, None, "new"),
        ],
        "key string, valid_from timestamp, valid_to timestamp, name string",
    )
    expected = {
        utc_datetime(2023, 1, 1): None,
        utc_datetime(2024, 2, 9): "old",
        changed_at: "new",
        utc_datetime(2030, 1, 1): "new",
        None: None,
    }
    events_df = create_small_dataframe(
        spark,
        [("a", event_time) for event_time in expected],
        "code string, happened timestamp",
    )
    joined_df = temporal_joins.period_join(
        events_df, periods_df, "key", {"period": ("code", "happened")}
    )
    assert collect_sorted_rows(joined_df, "happened", "period.name") == list(
        expected.items()
    )


@pytest.mark.parametrize("bin_width", [0.01, 3.0, 1e9])
def test_percentiles_are_exact_for_any_bin_width(spark, bin_width):
    rng = Random(3)
    groups = {
        "one": [4.5],
        "equal": [2.0] * 9,
        "many": [round(rng.gauss(0, 30), 1) for _ in range(500)],
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    percentiles = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    actual = {
        key: stats
        for key, *stats in collect_sorted_rows(
            quantiles.exact_percentiles(df, ["key"], "x", percentiles, bin_width)
        )
    }
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            [len(values), *np.quantile(values, list(percentiles.values()))]
        )


def test_lower_median_does_not_interpolate(spark):
    groups = {"even": [9, 1, 4, 6], "odd": [5, 5, 1, 8, 8]}
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x int",
    )
    assert collect_sorted_rows(quantiles.lower_median(df, ["key"], "x")) == [
        ("even", 4, 4),
        ("odd", 5, 5),
    ]
