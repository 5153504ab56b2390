"""Test view freshness, partition pruning in dashboard tiles, and report persistence."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import timestamp_at, make_fact_df, sample, write_file, write_tables
from voltmere.dashboard import queries, stored
from voltmere.operators.queries import sort_by
from voltmere.profiling.queries import null_profile, profile_raw_zone
from voltmere.sources.parquet import write_by_day

WEEK_SAMPLES = [
    sample(n, timestamp=timestamp_at(days=n), battery_level=10.0 * n) for n in range(7)
]
START, END = date(2024, 3, 11), date(2024, 3, 12)
TILES = [queries.tile_state_by_charger, queries.tile_level_trend]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    write_by_day(make_fact_df(spark, WEEK_SAMPLES), str(tmp_path / "samples"))
    ranges = [(START, START), (START, END), (date(2030, 1, 1), date(2020, 1, 1))]
    filters = [
        {"filter_id": n, "start_date": start, "end_date": end}
        for n, (start, end) in enumerate(ranges)
    ]
    write_file(tmp_path / "dashboard_filters.parquet", "dashboard_filters", filters)
    return str(tmp_path)


def count_view_records(spark, query) -> int:
    return spark.sql(f"SELECT sum(records) FROM v_{query.__name__}").first()[0]


@pytest.mark.parametrize(
    "query", [queries.battery_by_charger_daily, queries.battery_level_daily]
)
def test_view_reflects_table_append_and_overwrite(spark, tables, query):
    query(spark, tables)
    assert count_view_records(spark, query) == 7
    make_fact_df(spark, WEEK_SAMPLES[:2]).write.parquet(
        f"{tables}/samples", "append", partitionBy="date"
    )
    assert count_view_records(spark, query) == 9
    write_by_day(
        make_fact_df(spark, [sample(1, timestamp=timestamp_at(days=50))]),
        f"{tables}/samples",
    )
    assert count_view_records(spark, query) == 1


def test_raw_view_reads_new_files_and_ignores_non_parquet_files(spark, tmp_path):
    write_file(tmp_path / "samples/a.parquet", "samples_raw", WEEK_SAMPLES)
    queries.battery_level_daily(spark, str(tmp_path))
    write_file(
        tmp_path / "samples/b.parquet",
        "samples_raw",
        [WEEK_SAMPLES[0], sample(9, device_id=None)],
    )
    (tmp_path / "samples/notes.txt").write_text("not a table")
    assert count_view_records(spark, queries.battery_level_daily) == 8


@pytest.mark.parametrize("tile", TILES)
@pytest.mark.parametrize("dates", [(START, END), ()])
def test_tile_prunes_date_partitions(spark, tables, tile, dates):
    plan = get_physical_plan(tile(spark, tables, *dates))
    (partition_filters,) = (
        line for line in plan.splitlines() if "PartitionFilters" in line
    )
    assert f">= {START}" in partition_filters and f"<= {END}" in partition_filters


@pytest.mark.parametrize("tile", TILES)
def test_tile_reads_stored_aggregates_instead_of_sample_files(spark, tables, tile):
    expected = tile(spark, tables, START, END).collect()
    stored.store_aggregates(
        make_fact_df(spark, WEEK_SAMPLES), stored.get_aggregates_folder(tables)
    )
    tile_df = tile(spark, tables, START, END)
    assert ["/aggregates/" in file for file in tile_df.inputFiles()] == [True, True]
    assert_same_rows(tile_df.collect(), expected)


def test_serve_tiles_reflects_refreshed_aggregates(spark, tmp_path):
    stored.store_aggregates(make_fact_df(spark, WEEK_SAMPLES), str(tmp_path))
    assert stored.serve_tiles(spark, str(tmp_path), end=START).count() == 3
    late_sample = sample(
        9, timestamp=timestamp_at(days=1), device_id=2, battery_level=30.0
    )
    stored.refresh_aggregates(
        make_fact_df(spark, [*WEEK_SAMPLES, late_sample]), [START], str(tmp_path)
    )
    assert sorted(stored.serve_tiles(spark, str(tmp_path), START, START).collect()) == [
        ("level_trend", START, None, "Discharging", None, None, 20.0, 2),
        ("state_by_charger", None, "unplugged", "Discharging", 2, 100.0, None, None),
    ]
    assert stored.serve_tiles(spark, str(tmp_path), END, START).isEmpty()


@pytest.mark.parametrize("report", [queries.dashboard_cube, profile_raw_zone])
def test_report_rerun_overwrites_previous_output(spark, tmp_path, report):
    destination = str(tmp_path / "report")
    initial_rows = report(
        spark, write_tables(tmp_path / "a", samples_raw=WEEK_SAMPLES), destination
    ).collect()
    rerun_dir = write_tables(tmp_path / "b", samples_raw=WEEK_SAMPLES[:1])
    report(spark, rerun_dir, destination)
    saved_rows = spark.read.parquet(destination).collect()
    assert_same_rows(saved_rows, report(spark, rerun_dir).collect())
    assert set(saved_rows) != set(initial_rows)


def test_sorted_queries_return_rows_in_order(spark, odd_dir):
    sample_keys = [
        (row.device_id, row.timestamp) for row in sort_by(spark, odd_dir).collect()
    ]
    profile_keys = [
        (-row.missing_pct, row.column_name)
        for row in null_profile(spark, odd_dir).collect()
    ]
    trend_keys = [row[:3] for row in queries.tile_level_trend(spark, odd_dir).collect()]
    for sort_keys in (sample_keys, profile_keys, trend_keys):
        assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)
