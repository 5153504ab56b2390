"""Test that sketches and sampling stay within their stated error bounds of the exact results."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.brute_force import group_by, is_not_null_or_nan, drop_null_keys
from tests.made_up import (
    TABLE_SCHEMAS,
    timestamp_at,
    make_fact_df,
    sample,
    write_tables,
)
from voltmere.dashboard.queries import approx_range_devices
from voltmere.profiling import distribution, queries


@pytest.fixture(scope="module")
def tables(odd):
    """Extend the edge-case tables with more devices on one day than a sketch can count exactly."""
    rng = random.Random(2)
    null_row = dict.fromkeys(TABLE_SCHEMAS["samples_raw"])
    device_ids = [-5] * 1100 + [-4] * 750 + list(range(100, 18_000))
    extra_samples = [
        null_row
        | sample(
            10**7 + n,
            device_id=device_id,
            timestamp=timestamp_at(n),
            usage=rng.gauss(30, 9),
        )
        for n, device_id in enumerate(rng.sample(device_ids, len(device_ids)))
    ]
    return odd | {"samples_raw": odd["samples_raw"] + extra_samples}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("crowd"), **tables)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_range_devices_is_within_tolerance(spark, tables, data_dir):
    samples = drop_null_keys(tables["samples_raw"])
    expected = {}
    for date_filter in tables["dashboard_filters"]:
        start, end = (
            date_filter["start_date"] or date.min,
            date_filter["end_date"] or date.max,
        )
        rows_in_range = (
            row for row in samples if start <= row["timestamp"].date() <= end
        )
        for state, rows in group_by(
            rows_in_range, lambda row: row["battery_state"]
        ).items():
            if state is not None:
                device_ids = {row["device_id"] for row in rows}
                expected[date_filter["filter_id"], state] = (
                    len(rows),
                    approx_estimate(len(device_ids)),
                )
    assert {
        row[:2]: row[2:] for row in approx_range_devices(spark, data_dir).collect()
    } == expected


def test_approx_column_cardinality_is_within_tolerance(spark, tables, data_dir):
    expected = {}
    for table in queries.RAW_TABLES:
        for column in TABLE_SCHEMAS[table]:
            values = [
                row[column] for row in tables[table] if is_not_null_or_nan(row[column])
            ]
            expected[table, column] = (len(values), approx_estimate(len(set(values))))
    estimates = queries.approx_column_cardinality(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_empty_column_has_zero_cardinality(spark, empty_dir):
    estimates = queries.approx_column_cardinality(spark, empty_dir).collect()
    assert {row[2:] for row in estimates} == {(0, 0)}


def test_quantile_rank_error_is_at_most_one_percent(spark, tables, data_dir):
    rows_by_state = group_by(
        drop_null_keys(tables["samples_raw"]), lambda row: row["battery_state"]
    )
    quantiles = queries.approx_sensor_quantiles(spark, data_dir).collect()
    quantiles_per_state = len(distribution.SENSOR_COLUMNS) * len(
        distribution.PERCENTILES
    )
    assert len(quantiles) == len(rows_by_state.keys() - {None}) * quantiles_per_state
    for state, sensor, percentile, count, estimate in quantiles:
        values = [
            row[sensor]
            for row in rows_by_state[state]
            if is_not_null_or_nan(row[sensor])
        ]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= count * (percentile + 1) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= count * (percentile - 1) / 100 - 1
        )


def test_approx_heavy_devices_finds_all_heavy_hitters_and_no_infrequent_devices(
    spark, tables, data_dir
):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_devices(spark, data_dir).collect()
    }
    assert (timestamp_at().date(), -5) in heavy_hitters
    rows_by_day = group_by(
        drop_null_keys(tables["samples_raw"]), lambda row: row["timestamp"].date()
    )
    for day, rows in rows_by_day.items():
        for device_id, count in Counter(row["device_id"] for row in rows).items():
            if (day, device_id) in heavy_hitters:
                assert count >= 0.04 * len(rows)
                assert heavy_hitters[day, device_id] == (
                    len(rows),
                    pytest.approx(count, abs=len(rows) / 100),
                )
            else:
                assert count < 0.05 * len(rows)


def test_stratified_sample_selects_ten_percent_of_each_state(spark, tables, data_dir):
    stratum_sizes = Counter(
        row["battery_state"] for row in brute_force.distinct(tables["samples_raw"])
    )
    sampled_rows = queries.stratified_profile_sample(spark, data_dir).collect()
    assert len({row.id for row in sampled_rows}) == len(sampled_rows)
    assert {
        row.battery_state: row.stratum_rows for row in sampled_rows
    } == stratum_sizes
    for state, count in Counter(row.battery_state for row in sampled_rows).items():
        assert (
            abs(count - stratum_sizes[state] / 10)
            <= 1.5 * math.sqrt(stratum_sizes[state]) + 1
        )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    rows = [sample(n) for n in range(300)] + [sample(300, battery_state=None)]

    def get_sampled_ids(input_rows: list[dict], seed: int) -> set[int]:
        readings_df = make_fact_df(spark, input_rows).select("id", "battery_state")
        return {
            row.id
            for row in distribution.stratified_sample(readings_df, seed=seed).collect()
        }

    baseline_ids = get_sampled_ids(rows, 1)
    assert 300 in baseline_ids
    assert (
        baseline_ids
        == get_sampled_ids(rows[::-1] + rows[:50], 1)
        != get_sampled_ids(rows, 2)
    )


def test_stratified_sample_covers_all_strata_when_too_many_to_broadcast(spark):
    df = spark.range(40_000).selectExpr("id", "nullif(id % 20000, 0) AS site")
    sampled_df = distribution.stratified_sample(df, "site").select(
        "site", "stratum_rows"
    )
    assert sampled_df.filter("stratum_rows = 2").distinct().count() == 20_000
