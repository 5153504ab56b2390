"""Test cleaning, rankings and the dashboard against hand-computed results for sixteen rows."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import make_fact_df, make_df, sample
from voltmere.dashboard import tiles
from voltmere.dashboard.views import CHARGER_VIEW, LEVEL_VIEW
from voltmere.fleet import brands
from voltmere.functions.text import normalize_spelling
from voltmere.operators.cleaning import clean_samples

FIELDS = (
    "id",
    "device_id",
    "timestamp",
    "battery_state",
    "charger",
    "battery_level",
    "up_time",
)
ON_BATTERY = ("Discharging", "unplugged")
ROWS = [
    (1, 1, datetime(2024, 1, 1, 17, 59, 59), *ON_BATTERY, 15, 86400),
    (2, 1, datetime(2024, 1, 1, 9), *ON_BATTERY, 10, 90000),
    (3, 2, datetime(2024, 1, 1, 18), *ON_BATTERY, 5, 180000),
    (4, 3, datetime(2024, 1, 1, 8), *ON_BATTERY, 16, 86401),
    (5, 3, datetime(2024, 1, 2), *ON_BATTERY, 0, None),
    (6, 4, datetime(2024, 1, 2, 7), *ON_BATTERY, 1, 3600),
    (7, 7, datetime(2024, 1, 2, 7), *ON_BATTERY, 2, 3600),
    (8, 5, datetime(2024, 1, 2, 7), *ON_BATTERY, 3, 90000),
    (9, 6, datetime(2024, 1, 2, 7), *ON_BATTERY, 4, 90000),
    (10, 99, datetime(2024, 1, 2, 7), *ON_BATTERY, 5, 90000),
    (11, 1, datetime(2024, 1, 1, 20), "Charging", "ac", None, 7200),
    (12, 2, datetime(2024, 1, 1, 21), "Full", None, 100, 7200),
    (13, 2, datetime(2024, 1, 1, 22), None, "usb", 50, 7200),
    (14, 1, datetime(1970, 1, 3, 19), "Not charging", "ac", 80, 0),
    (15, None, datetime(2024, 1, 1, 10), *ON_BATTERY, 1, 90000),
    (16, 2, None, *ON_BATTERY, 1, 90000),
]
BRANDS = {1: "acme", 2: "acme", 3: "bolt", 4: "Bolt", 5: "", 6: None, 7: "zen"}


@pytest.fixture
def samples(spark):
    return make_fact_df(spark, [dict(zip(FIELDS, row)) for row in ROWS])


@pytest.fixture
def devices(spark):
    return make_df(
        spark, "devices", [{"id": n, "brand": brand} for n, brand in BRANDS.items()]
    )


def test_cleaning_drops_only_rows_with_null_keys(samples):
    assert sorted(row.id for row in samples.collect()) == list(range(1, 15))
    assert len(samples.columns) == 42
    assert samples.columns[2:7] == ["timestamp", "date", "year", "month", "hour"]


@pytest.mark.parametrize(
    "clock", ["2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30, tzinfo=UTC)]
)
def test_cleaning_parses_string_and_tz_aware_timestamps_as_utc(spark, clock):
    raw_df = make_df(spark, "samples_raw", [sample(1)]).withColumn(
        "timestamp", F.lit(clock)
    )
    row = clean_samples(raw_df).first()
    assert (row.timestamp, row.hour) == (datetime(2024, 3, 10, 2, 30), 2)


def test_low_battery_ranking_breaks_ties_by_brand(samples, devices):
    ranking = brands.get_top_low_battery_brands(samples, devices).collect()
    assert ranking == [("Bolt", 1), ("acme", 1), ("bolt", 1)]


def test_uptime_ranking_requires_strictly_more_than_one_day(samples, devices):
    assert brands.get_top_uptime_brands(samples, devices).collect() == [
        ("acme", 2, 37.5),
        ("bolt", 1, 24.0),
    ]


def test_charger_view_keeps_rows_with_null_battery_level(samples):
    expected = [
        (date(1970, 1, 3), "ac", "Not charging", 1, 1, 80.0),
        (date(2024, 1, 1), "ac", "Charging", 1, 1, None),
        (date(2024, 1, 1), "unplugged", "Discharging", 4, 3, 11.5),
        (date(2024, 1, 2), "unplugged", "Discharging", 6, 6, 2.5),
    ]
    assert_same_rows(CHARGER_VIEW.over(samples).collect(), expected)


def test_level_view_keeps_rows_with_null_charger(samples):
    expected = [
        (date(1970, 1, 3), "Not charging", 80.0, 0.0, 1, 1),
        (date(2024, 1, 1), "Discharging", 11.5, 30.8, 4, 3),
        (date(2024, 1, 1), "Full", 100.0, 2.0, 1, 1),
        (date(2024, 1, 2), "Discharging", 2.5, 15.4, 6, 6),
    ]
    assert_same_rows(LEVEL_VIEW.over(samples).collect(), expected)


def test_state_by_charger_includes_unbounded_range_and_excludes_reversed_range(
    spark, samples
):
    reversed_range = {
        "filter_id": 2,
        "start_date": date(2024, 1, 2),
        "end_date": date(2024, 1, 1),
    }
    filters_df = make_df(spark, "dashboard_filters", [{"filter_id": 1}, reversed_range])
    expected = [
        (1, "ac", "Charging", 1, 50.0),
        (1, "ac", "Not charging", 1, 50.0),
        (1, "unplugged", "Discharging", 10, 100.0),
    ]
    assert_same_rows(
        tiles.state_by_charger(CHARGER_VIEW.over(samples), filters_df).collect(),
        expected,
    )


def test_level_trend_returns_sorted_points(spark, samples):
    filters_df = make_df(
        spark, "dashboard_filters", [{"filter_id": 2}, {"filter_id": 1}]
    )
    points = tiles.level_trend(LEVEL_VIEW.over(samples), filters_df).collect()
    assert len(points) == 8 and points == sorted(points)


def test_normalize_spelling_ignores_case_padding_and_unicode_form(spark):
    spellings = ["A\u00e7me", " AC\u0327ME ", "ac\u0327me", None]
    devices_df = make_df(
        spark, "devices", [{"id": 1, "brand": brand} for brand in spellings]
    )
    keys = [
        key
        for (key,) in devices_df.select(normalize_spelling(F.col("brand"))).collect()
    ]
    assert keys == ["a\u00e7me"] * 3 + [None]
