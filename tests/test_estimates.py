"""Compare approximate aggregates with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from spokehouse.analytics.estimates import rider_rollup, store_rider_sketches
from spokehouse.model.operational import RENTALS
from spokehouse.queries import predictions
from spokehouse.queries.expected import load_expected_sql
from tests.building import make_df, make_rental, collect_sorted
from tests.comparing import connect_duckdb


@pytest.fixture(params=["large_exports", "odd_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rides(folder):
    with connect_duckdb(folder) as connection:
        return (
            connection.sql(load_expected_sql("rides"))
            .select("date, station_name, user_phone, minutes")
            .fetchall()
        )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_riders_rollup_is_within_tolerance(spark, folder, rides):
    phones_by_group = defaultdict(list)
    for day, station, phone, _ in rides:
        quarter = (day.month + 2) // 3
        groups = (
            ("quarter_station", quarter, station),
            ("quarter", quarter, None),
            ("station", None, station),
        )
        for group in (*groups, ("year", None, None)) if day.year == 2024 else ():
            phones_by_group[group].append(phone)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted(predictions.approx_riders_rollup(spark, folder))
    }
    assert actual.keys() == phones_by_group.keys()
    assert all(
        rental_count == len(phones_by_group[group])
        for group, (rental_count, _) in actual.items()
    )
    assert all(
        is_within_tolerance(estimate, len(set(phones_by_group[group])))
        for group, (_, estimate) in actual.items()
    )


def test_rollup_filters_by_station_after_sketch_overwrite(spark, store):
    rentals = [
        make_rental(1, station="A"),
        make_rental(2, station="B"),
        make_rental(3, station="C", phone="2"),
    ]
    for _ in range(2):
        store_rider_sketches(store, make_df(spark, RENTALS, *rentals), 2024)
    assert ("year", None, None, 2, 1) in collect_sorted(
        rider_rollup(store, 2024, stations=["A", "B"])
    )


def test_approx_rolling_riders_is_within_tolerance(spark, folder, rides):
    phones_by_day = defaultdict(list)
    for day, _, phone, _ in rides:
        phones_by_day[day].append(phone)
    dates = [
        min(phones_by_day) + timedelta(days=n)
        for n in range((max(phones_by_day) - min(phones_by_day)).days + 1)
    ]
    actual = collect_sorted(predictions.approx_rolling_riders(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(phones_by_day[day])) for day in dates
    ]
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            assert is_within_tolerance(
                estimate,
                len(
                    set().union(
                        *(
                            phones_by_day[day - timedelta(days=offset)]
                            for offset in range(window_days)
                        )
                    )
                ),
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder, rides):
    durations_by_station = defaultdict(list)
    for _, station, _, minutes in rides:
        if minutes is not None:
            durations_by_station[station].append(minutes)
    actual = collect_sorted(predictions.approx_duration_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (station, len(values)) for station, values in durations_by_station.items()
    )
    for station, count, *quantiles in actual:
        sorted_durations = sorted(durations_by_station[station])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
