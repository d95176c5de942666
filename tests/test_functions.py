from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from spokehouse.functions.dates import (
    FRIDAY_SATURDAY,
    SATURDAY_SUNDAY,
    day_name,
    hour_start,
    in_years,
    is_weekend,
)
from spokehouse.functions.durations import ride_minutes, ride_seconds
from spokehouse.functions.text import normalize_text
from spokehouse.model.operational import RENTALS
from spokehouse.sources.frames import create_small_df
from tests.building import make_df, make_rental, collect_sorted


def test_ride_minutes_rounds_half_away_from_zero(spark):
    expected = {
        149: 2,
        149.999999: 2,
        150: 3,
        90: 2,
        -150: -3,
        -149.999999: -2,
        29.5: 0,
        None: None,
    }
    rentals_df = make_df(
        spark, RENTALS, *(make_rental(n, seconds) for n, seconds in enumerate(expected))
    )
    assert collect_sorted(rentals_df.select("rental_id", ride_minutes())) == list(
        enumerate(expected.values())
    )


def test_wall_clock_arithmetic_ignores_dst_gap(spark):
    rentals_df = make_df(
        spark, RENTALS, make_rental(1, 3600.25, start=datetime(2024, 3, 10, 2, 30))
    )
    assert collect_sorted(
        rentals_df.select(ride_seconds(), hour_start("start_time"))
    ) == [(Decimal("3600.25"), datetime(2024, 3, 10, 2))]


def test_day_names_and_weekend_definitions(spark):
    days_df = create_small_df(
        spark, [(date(2024, 4, 5) + timedelta(days=n),) for n in range(3)], "day date"
    )
    result_df = days_df.select(
        day_name("day", padded=True),
        is_weekend("day", FRIDAY_SATURDAY),
        is_weekend("day", SATURDAY_SUNDAY),
    )
    assert collect_sorted(result_df) == [
        ("Friday   ", True, False),
        ("Saturday ", True, True),
        ("Sunday   ", False, True),
    ]


def test_is_weekend_rejects_invalid_day_names(spark):
    with pytest.raises(ValueError, match="Sat"):
        is_weekend("day", ["Sat"])


@pytest.mark.parametrize(
    ("years", "kept"),
    [([2024], [1, 2]), ([2023, 2025], [0, 3]), ([], []), (None, [0, 1, 2, 3])],
)
def test_year_filter_is_exact_at_boundaries(spark, years, kept):
    boundaries = [
        datetime(year, 1, 1) - timedelta(microseconds=offset)
        for year in (2024, 2025)
        for offset in (1, 0)
    ]
    timestamps_df = create_small_df(
        spark, enumerate(boundaries), "n int, at timestamp_ntz"
    )
    assert [
        n for (n,) in collect_sorted(timestamps_df.where(in_years("at", years)), "n")
    ] == kept


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    assert collect_sorted(
        spark.range(1).select(normalize_text(lit("  É Card\t ")))
    ) == [("É card\t",)]
