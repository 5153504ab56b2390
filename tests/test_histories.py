"""Test that slicing long device histories mitigates skew without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import timestamp_at, make_fact_df, sample
from voltmere.battery import queries, steps, strain, thinning
from voltmere.operators.aggregates import count_by
from voltmere.operators.history import SLICE_COLUMN, Histories
from voltmere.operators.skew import HOT_KEY_ROWS_CONF
from voltmere.quality.queries import repair_reset_clocks
from voltmere.sources.tables import read_samples
from voltmere.specs import spec_sql

ORDERED_QUERIES = [
    queries.battery_sessions,
    queries.low_battery_wait_for_charger,
    queries.reboots_and_cycles,
    queries.resample_hourly,
    queries.state_transitions,
    repair_reset_clocks,
]


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_small_slices_do_not_change_results(spark, setting, odd_dir, query):
    setting(HOT_KEY_ROWS_CONF, 4)
    assert_matches_sql(query(spark, odd_dir), spec_sql(query), odd_dir)


def test_history_with_identical_timestamps_is_sliced(spark, setting):
    setting(HOT_KEY_ROWS_CONF, 100)
    histories = Histories.of(make_fact_df(spark, [sample(n) for n in range(3000)]))
    assert (
        max(row.records for row in count_by(histories.sliced, [SLICE_COLUMN]).collect())
        < 300
    )


@pytest.mark.parametrize("size", [64, 80_000])
def test_slice_size_is_bounded_regardless_of_slice_count(spark, setting, size):
    setting(HOT_KEY_ROWS_CONF, 2)
    df = spark.range(size).selectExpr("id", "1L AS device_id")
    histories = Histories.of(df, order=["id"]).with_count_before("earlier", F.lit(True))
    assert (
        count_by(histories.sliced, [SLICE_COLUMN]).agg(F.max("records")).first()[0] == 2
    )
    assert histories.rows.filter("earlier = id").count() == size


def test_reboot_is_detected_even_when_uptime_increases(spark):
    before_reboot = sample(1, battery_level=2.0, up_time=600)
    after_reboot = sample(
        2, timestamp=timestamp_at(36_000), battery_level=3.0, up_time=900
    )
    still_running = sample(3, timestamp=timestamp_at(36_060), up_time=960)
    shutdowns_df = strain.find_flat_battery_shutdowns(
        make_fact_df(spark, [before_reboot, after_reboot, still_running])
    )
    assert shutdowns_df.select("id", "off_seconds").collect() == [(1, 35_100.0)]


def test_duplicates_spanning_multiple_slices_are_counted_once(spark, setting):
    setting(HOT_KEY_ROWS_CONF, 20)
    rows = [
        sample(1),
        *[sample(2, timestamp=timestamp_at(60))] * 500,
        sample(3, timestamp=timestamp_at(90)),
    ]
    intervals_df = steps.neighbours(make_fact_df(spark, rows)).select("id", "seconds")
    assert_same_rows(intervals_df.collect(), [(1, 60.0), (2, 30.0), (3, None)])


def test_downsampling_matches_brute_force_reference(spark, odd, odd_dir):
    downsampled_rows = queries.thin_samples(spark, odd_dir).collect()
    assert_same_rows(downsampled_rows, brute_force.downsample(odd["samples_raw"]))


@pytest.mark.parametrize("chained_rows", [thinning.MAX_CHAINED_ROWS, 100])
def test_downsampling_preserves_state_across_slices_and_batches(
    spark, setting, odd, chained_rows
):
    setting(HOT_KEY_ROWS_CONF, 10)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    hot_key_rows = [
        sample(10**7 + n, timestamp=timestamp_at(rng.randrange(20_000)))
        for n in range(1000)
    ]
    rows = odd["samples_raw"] + hot_key_rows + hot_key_rows[:200]
    downsampled_df = thinning.thin(make_fact_df(spark, rows), chained_rows=chained_rows)
    assert_same_rows(downsampled_df.collect(), brute_force.downsample(rows))


def test_downsampling_rejects_zero_min_gap(spark, odd_dir):
    with pytest.raises(ValueError, match="positive"):
        thinning.thin(read_samples(spark, odd_dir), min_gap_seconds=0)
