"""Test that streaming queries resume correctly when restarted after each input file."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.made_up import NAN, timestamp_at, make_fact_df, make_df, sample, write_file
from voltmere.dashboard.views import CHARGER_VIEW
from voltmere.sources.parquet import read_with_schema
from voltmere.sources.tables import create_metadata_df
from voltmere.streaming import dashboard, devices, ingest, runtime, sessions
from voltmere.streaming.keyed_table import TOMBSTONE_COLUMN, KeyedTable

FAR_FUTURE = datetime(2037, 1, 1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def feed(spark, tmp_path, folder):
    """Return a helper that writes each batch as one input file and restarts the stream for it."""
    input_dir = tmp_path / "inbox"

    def run(start_stream, *batches: list[dict]) -> None:
        for rows in batches:
            if rows:
                write_file(
                    input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                    "samples_raw",
                    rows,
                )
            start_stream(
                runtime.read_sample_stream(spark, str(input_dir)), folder
            ).awaitTermination()

    return run


def test_cleaning_appends_each_file_once(spark, feed, folder):
    first_batch = [
        sample(1),
        sample(1),
        sample(2, timestamp=FAR_FUTURE),
        sample(3, device_id=None),
    ]
    late_batch = [sample(4, timestamp=timestamp_at(days=-30))]
    feed(ingest.start_cleaning, first_batch, late_batch, [])
    expected_df = make_fact_df(spark, first_batch + late_batch)
    actual_df = read_with_schema(
        spark, runtime.table_folder(folder), expected_df.schema
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_deduplication_drops_duplicates_and_keeps_corrections(spark, feed, folder):
    original = sample(1, usage=NAN, voltage=0.0)
    duplicate = original | {"source_file": "again.parquet", "voltage": -0.0}
    corrections = [
        original | {"health": ""},
        original | {"timestamp": timestamp_at(1e-6)},
    ]
    feed(ingest.start_deduplication, [original, original], [duplicate, *corrections])
    deduped_df = spark.read.parquet(runtime.table_folder(folder))
    assert (deduped_df.count(), len(deduped_df.columns)) == (3, 38)


def test_replaying_uncommitted_batch_is_idempotent(spark, feed, folder, monkeypatch):
    first_batch = [sample(1), sample(2, timestamp=FAR_FUTURE)]
    second_batch = [
        sample(3, battery_level=None),
        sample(4, device_id=2, battery_level=11.0),
    ]
    feed(dashboard.start_charger_daily, first_batch)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        feed(dashboard.start_charger_daily, second_batch)
    feed(dashboard.start_charger_daily, [])
    expected = CHARGER_VIEW.over(
        make_fact_df(spark, first_batch + second_batch)
    ).collect()
    assert_same_rows(
        dashboard.charger_daily_table(folder).read(spark).collect(), expected
    )


def test_late_sample_updates_all_six_sliding_windows(spark, feed, folder):
    late_batch = [
        sample(2, timestamp=timestamp_at(-3600), battery_level=10.0),
        sample(3, battery_level=101.0),
    ]
    feed(
        dashboard.start_sliding_level,
        [sample(1, timestamp=timestamp_at(9000))],
        late_batch,
    )
    windows = sorted(dashboard.sliding_level_table(folder).read(spark).collect())
    assert [row.window_start for row in windows] == [
        timestamp_at(3600 * hour) for hour in range(-6, 3)
    ]
    assert [row.avg_battery_level for row in windows] == [10.0] * 3 + [30.0] * 3 + [
        50.0
    ] * 3


def test_late_and_implausible_timestamps_do_not_overwrite_latest_state(
    spark, feed, folder
):
    second_batch = [
        sample(2, timestamp=timestamp_at(-60)),
        sample(3, timestamp=FAR_FUTURE),
    ]
    feed(devices.start_latest_state, [sample(1, charger=None)], second_batch)
    (state,) = devices.latest_state_table(folder).read(spark).collect()
    assert state == (
        1,
        1,
        timestamp_at(),
        "Discharging",
        None,
        50.0,
        None,
        timestamp_at(-60),
        2,
    )


def test_out_of_order_sample_updates_alert(spark, feed, folder):
    devices_df = make_df(
        spark, "devices", [{"id": 1, "brand": brand} for brand in ("b", "", "a")]
    )

    def start_stream(raw_df, output_dir):
        return devices.start_low_battery_alerts(raw_df, devices_df, output_dir)

    first_batch = [sample(1, timestamp=timestamp_at(600), battery_level=5.0)]
    late_batch = [
        sample(2, battery_level=15.0),
        sample(3, device_id=9, battery_level=0.0),
    ]
    feed(start_stream, first_batch, late_batch)
    assert sorted(devices.alert_table(folder).read(spark).collect()) == [
        (1, date(2024, 3, 10), 2, timestamp_at(), 15.0, "a"),
        (9, date(2024, 3, 10), 3, timestamp_at(), 0.0, None),
    ]


def test_late_samples_merge_and_extend_stored_sessions(spark, feed, folder):
    first_batch = [sample(n, timestamp=timestamp_at(7200 * n)) for n in range(3)]
    gap_row = sample(4, timestamp=timestamp_at(3600), battery_level=1.0)
    earliest_row = sample(5, timestamp=timestamp_at(-60))
    feed(sessions.start_sessions, first_batch, [gap_row], [earliest_row])
    assert sorted(sessions.session_table(folder).read(spark).collect()) == [
        (1, timestamp_at(-60), timestamp_at(7200), 4, 1.0, 50.0),
        (1, timestamp_at(14400), timestamp_at(14400), 1, 50.0, 50.0),
    ]


def test_charger_stream_reads_each_batch_once(spark, tmp_path, folder):
    for number in range(2):
        write_file(tmp_path / f"inbox/{number}.parquet", "samples_raw", [sample(1)] * 5)
    stream_df = runtime.read_sample_stream(
        spark, str(tmp_path / "inbox"), files_per_batch=1
    )
    query = dashboard.start_charger_daily(stream_df, folder)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [5, 5]


def test_compaction_supersedes_earlier_batch_folders(spark, folder):
    table = KeyedTable(folder, ["key"], merge_every=2)
    batches = [
        [(1, "old", False), (2, "doomed", False), (3, "kept", False)],
        [(4, "doomed", False)],
        [(1, "new", False)],
        [(2, None, True)],
        [(4, None, True)],
        [(5, "added", False)],
    ]
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        schema = f"key int, value string, {TOMBSTONE_COLUMN} boolean"
        table.upsert(create_metadata_df(spark, batches[batch_id], schema), batch_id)
    snapshot_df = table.read(spark)
    assert sorted(snapshot_df.collect()) == [(1, "new"), (3, "kept"), (5, "added")]
    assert len({file.rpartition("/")[0] for file in snapshot_df.inputFiles()}) == 2
