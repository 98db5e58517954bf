"""Test sketches against exact results, and reports with no exact result against synthetic ground truth."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from spokehouse.analytics import queries, sketches
from spokehouse.analytics.anomalies import detect_status_anomalies
from spokehouse.analytics.count_faults import detect_count_faults
from spokehouse.functions.times import utc_datetime
from spokehouse.prediction.outages import estimate_lost_demand
from spokehouse.session import create_small_dataframe
from tests.support.compare import collect_sorted_rows, select
from tests.support.inputs import make_trip, make_trips_df

MONDAY = utc_datetime(2024, 1, 1)


def minutes_after_start(minutes: float):
    return MONDAY + timedelta(minutes=minutes)


def assert_busy_routes_within_bounds(estimates_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates_by_route = {
        (start, end): rest for start, end, *rest in collect_sorted_rows(estimates_df)
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates_by_route)
    for route, (estimate, reported_total) in estimates_by_route.items():
        assert exact_counts[route] >= 0.0005 * total and reported_total == total
        assert abs(estimate - exact_counts[route]) <= 0.0005 * total


def test_approx_distinct_routes_are_within_five_percent(spark, city):
    exact_sql = """
        WITH routed AS (
            SELECT started_utc::DATE AS day, [start_code, end_code] AS route, min(day) OVER () AS first_day
            FROM coded_trips WHERE day IS NOT NULL AND start_code IS NOT NULL AND end_code IS NOT NULL
        )
        SELECT grain, period, count(*), count(DISTINCT route)
        FROM (
            SELECT unnest(['day', 'week', 'all']) AS grain, route,
                   unnest([day, date_trunc('week', day)::DATE, first_day]) AS period
            FROM routed
        )
        GROUP BY ALL"""
    expected = [
        (*exact_fields, pytest.approx(n_routes, rel=0.05, abs=2))
        for *exact_fields, n_routes in collect_sorted_rows(select(city, exact_sql))
    ]
    assert collect_sorted_rows(queries.approx_distinct_routes(spark, city)) == expected


def test_duration_quantiles_are_within_rank_error_bounds(spark, city):
    exact_sql = "SELECT start_code, list(ride_seconds) FROM coded_trips WHERE ride_seconds > 0 GROUP BY ALL"
    durations = {
        code: np.array(seconds)
        for code, seconds in collect_sorted_rows(select(city, exact_sql))
        if code is not None
    }
    estimates = collect_sorted_rows(queries.approx_duration_quantiles(spark, city))
    assert {code: n_trips for code, n_trips, *_ in estimates} == {
        code: len(seconds) for code, seconds in durations.items()
    }
    for code, n_trips, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (durations[code] < value).sum() <= (quantile + 0.005) * n_trips + 1
            assert (durations[code] <= value).sum() >= (quantile - 0.005) * n_trips - 1


def test_busy_routes_are_within_error_bounds(spark, city):
    route_counts = Counter(
        collect_sorted_rows(
            select(city, "SELECT start_code, end_code FROM coded_trips").drop_null()
        )
    )
    assert_busy_routes_within_bounds(
        queries.approx_busy_routes(spark, city), route_counts
    )


def test_finds_busy_routes_when_cardinality_exceeds_sketch_size(spark):
    start_station_expr = "CASE WHEN id < 600 THEN 'early' WHEN id % 5 = 0 THEN 'hot' WHEN id % 2100 = 1 THEN 'rare' END"
    trips_df = spark.range(600_000).selectExpr(
        f"coalesce({start_station_expr}, string(id)) AS start_station_id",
        "'1:' AS end_station_id",
    )
    route_counts = Counter(
        (start.upper(), end) for start, end in collect_sorted_rows(trips_df)
    )
    assert_busy_routes_within_bounds(
        sketches.find_frequent_routes(trips_df), route_counts
    )


def test_flags_injected_anomalies_without_false_positives(spark):
    bike_count_fns = {
        **{f"SOUND {i}": lambda poll: 10 + poll // 2 % 2 for i in range(4)},
        "IDLE": lambda poll: 7,
        "STUCK": lambda poll: 7,
        "JUMPING": lambda poll: 25 if poll == 40 else 5 + poll // 9 % 2,
        "OFF_TRIPS": lambda poll: 10 + 6 * (poll % 2),
        "IMPOSSIBLE": lambda poll: -2 + poll // 2 % 2,
        "STALE": lambda poll: 10 + poll // 2 % 2,
        "CROWDED": lambda poll: 25 if poll < 40 else 5,
    }
    status_rows = [
        (
            code,
            minutes_after_start(30 * poll),
            count_fn(poll),
            (
                utc_datetime(1970, 1, 1)
                if code == "STALE"
                else minutes_after_start(30 * poll)
            ),
        )
        for code, count_fn in bike_count_fns.items()
        for poll in range(96)
    ]
    trips = [
        make_trip(start_station_id="stuck", started_at=minutes_after_start(200 * i + 1))
        for i in range(9)
    ]
    trips += [
        make_trip(
            start_station_id="crowded", started_at=minutes_after_start(30 * 39 + i + 1)
        )
        for i in range(20)
    ]
    schema = "station_code string, ts timestamp, num_bikes_available int, last_reported timestamp"
    anomalies_df = detect_status_anomalies(
        make_trips_df(spark, *trips, make_trip()),
        create_small_dataframe(
            spark,
            [
                *status_rows,
                *status_rows[:50],
                ("SOUND 0", minutes_after_start(5), None, None),
            ],
            schema,
        ),
        create_small_dataframe(
            spark,
            [(code, 30) for code in bike_count_fns],
            "station_code string, capacity int",
        ),
    )
    anomalous_codes = ("STUCK", "JUMPING", "OFF_TRIPS", "IMPOSSIBLE", "STALE")
    expected = {
        code: [code.lower()] if code in anomalous_codes else []
        for code in bike_count_fns
    }
    assert (
        dict(collect_sorted_rows(anomalies_df, "station_code", "anomalies")) == expected
    )


def test_anomaly_rate_is_low_on_sample_dataset(spark, sample_city):
    flags = [
        flag
        for (flag,) in collect_sorted_rows(
            queries.station_status_anomalies(spark, sample_city), "is_anomalous"
        )
    ]
    assert 0 < sum(flags) < len(flags) / 5


def test_lost_demand_matches_trips_removed_by_outage(spark):
    outages = {
        "STEADY": range(0),
        "EMPTY": range(600, 840),
        "CLOSED": range(2040, 2160),
    }
    minutes = range(0, 28 * 24 * 60, 10)
    trips = [
        make_trip(start_station_id=code, started_at=minutes_after_start(minute))
        for code, outage in outages.items()
        for minute in minutes
        if minute not in outage
    ]

    def make_status_row(code, minute):
        outage_type = code if minute in outages[code] else None
        return (
            code,
            minutes_after_start(minute),
            0 if outage_type == "EMPTY" else 5,
            None,
            outage_type != "CLOSED",
        )

    schema = "station_code string, ts timestamp, num_bikes_available int, is_installed boolean, is_renting boolean"
    status_df = create_small_dataframe(
        spark,
        [make_status_row(code, minute) for code in outages for minute in minutes[::3]],
        schema,
    )
    empty_weather_df = create_small_dataframe(
        spark, [], "date_key date, tavg_c double, prcp_mm double, wind_kph double"
    )
    lost_demand_df = estimate_lost_demand(
        make_trips_df(spark, *trips, make_trip()), status_df, empty_weather_df
    )
    assert collect_sorted_rows(
        lost_demand_df, "station_code", "empty_hours", "closed_hours", "lost_trips"
    ) == [
        ("CLOSED", 0, 2, pytest.approx(12, rel=0.1)),
        ("EMPTY", 4, 0, pytest.approx(24, rel=0.1)),
        ("STEADY", 0, 0, 0),
    ]


def test_lost_demand_is_extrapolated_over_polling_gaps(spark):
    """The station is empty for the first six hours of every other day, and polling covers half of the period."""
    minutes = range(0, 16 * 1440, 10)
    trips = [
        make_trip(start_station_id="A", started_at=minutes_after_start(minute))
        for minute in minutes
        if minute % 2880 >= 360
    ]
    poll_minutes = [minute for minute in minutes[::3] if not 4 <= minute // 1440 < 12]
    schema = "station_code string, ts timestamp, num_bikes_available int, is_installed boolean, is_renting boolean"
    status_df = create_small_dataframe(
        spark,
        [
            ("A", minutes_after_start(m), int(m % 2880 >= 360), True, True)
            for m in poll_minutes
        ],
        schema,
    )
    empty_weather_df = create_small_dataframe(
        spark, [], "date_key date, tavg_c double, prcp_mm double, wind_kph double"
    )
    result = estimate_lost_demand(
        make_trips_df(spark, *trips), status_df, empty_weather_df
    ).first()
    assert result.observed_share == pytest.approx(0.5) and result.lost_trips > 0
    assert result.total_lost_trips == pytest.approx(2 * result.lost_trips, rel=0.01)


def test_jump_tolerance_increases_with_polling_gap(spark):
    gap_minutes = {"SHORT GAP": 2 * 60, "LONG GAP": 48 * 60}
    status_rows = [
        (code, ts, 5 if poll < 40 else 25, ts)
        for code, gap in gap_minutes.items()
        for poll in range(80)
        for ts in [minutes_after_start(30 * poll + (gap - 30) * (poll >= 40))]
    ]
    schema = "station_code string, ts timestamp, num_bikes_available int, last_reported timestamp"
    anomalies_df = detect_status_anomalies(
        make_trips_df(spark),
        create_small_dataframe(spark, status_rows, schema),
        create_small_dataframe(
            spark,
            [(code, 30) for code in gap_minutes],
            "station_code string, capacity int",
        ),
    )
    expected = [("LONG GAP", [], 39 / 87), ("SHORT GAP", ["jumping"], 39 / 41)]
    assert (
        collect_sorted_rows(
            anomalies_df, "station_code", "anomalies", "closely_polled_share"
        )
        == expected
    )


def test_distinguishes_count_faults_from_rebalancing(spark):
    """One bike departs after every poll, and rebalancing adds 20 bikes at poll 10."""
    counts = [100 - poll + 20 * (poll >= 10) for poll in range(90)]
    counts[21:27] = [counts[20]] * 6
    counts[40] = -5
    counts[60:75] = [
        count + 2 * (-1) ** poll for poll, count in enumerate(counts[60:75])
    ]
    readings = [
        ("A", minutes_after_start(10 * poll), count)
        for poll, count in enumerate(counts)
    ]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(
                start_station_id="A", started_at=minutes_after_start(10 * poll + 5)
            )
            for poll in range(90)
        ),
    )
    faults_df = detect_count_faults(
        trips_df,
        create_small_dataframe(
            spark, readings, "station_code string, ts timestamp, bikes int"
        ),
    )
    assert collect_sorted_rows(faults_df) == [
        ("A", "frozen", minutes_after_start(210), minutes_after_start(260), 6),
        ("A", "noisy", minutes_after_start(600), minutes_after_start(740), 16),
        ("A", "spike", minutes_after_start(400), minutes_after_start(400), 2),
    ]
