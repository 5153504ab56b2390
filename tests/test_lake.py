"""Test that data lake maintenance rewrites only changed data and is safe to retry after a failure."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.fs
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_parquet_mtimes
from tests.made_up import (
    NAN,
    timestamp_at,
    make_fact_df,
    make_df,
    sample,
    write_file,
    write_tables,
)
from voltmere.dashboard import stored
from voltmere.dashboard.views import DAILY_VIEWS
from voltmere.lake import compaction, deliveries, erasure, retention, rewrite
from voltmere.lake.publish import copy_atomically, publish
from voltmere.lake.queries import upsert_samples
from voltmere.operators.skew import ROWS_PER_TASK_CONF
from voltmere.quality import audits, validation
from voltmere.quality.queries import days_changed_by_deliveries
from voltmere.sources.parquet import read_with_schema, write_parquet
from voltmere.sources.tables import read_samples, read_table

THREE_DAY_SAMPLES = [sample(n, timestamp=timestamp_at(days=n)) for n in range(3)]


def make_updates_df(spark, delivery_day: int, *rows: dict):
    return make_df(
        spark,
        "sample_updates",
        [row | {"delivered_at": timestamp_at(days=delivery_day)} for row in rows],
    )


def assert_aggregates_equal(fact_df, aggregates_dir: str) -> None:
    for view in DAILY_VIEWS:
        expected = view.over(fact_df)
        actual = read_with_schema(
            fact_df.sparkSession,
            stored.get_table_folder(aggregates_dir, view),
            expected.schema,
        )
        assert_same_rows(actual.collect(), expected.collect())


def inject_overwrite_failure(monkeypatch) -> None:
    """Make the next overwrite write only one row per date partition, then raise OSError."""
    overwrite_days = rewrite.overwrite_days

    def fail_mid_overwrite(df, table_dir):
        monkeypatch.undo()
        overwrite_days(df.dropDuplicates(["date"]), table_dir)
        raise OSError("made-up stop")

    monkeypatch.setattr(rewrite, "overwrite_days", fail_mid_overwrite)


def test_publish_copies_missing_files_intact_and_skips_existing_files(spark, tmp_path):
    processed_dir = tmp_path / "processed"
    lake_dir = tmp_path / "lake"
    for name in ("devices/a", "samples/a", "samples/b", "samples/c"):
        write_file(processed_dir / f"{name}.parquet", "samples_raw", THREE_DAY_SAMPLES)
    write_file(lake_dir / "samples/a.parquet", "samples_raw", [])
    mtimes_before = get_parquet_mtimes(lake_dir)
    inventory_df = make_df(
        spark, "lake_objects", [{"object_name": "samples/b.parquet"}]
    )
    results = publish(spark, str(processed_dir), str(lake_dir), inventory_df).collect()
    assert {row.object_name: (row.action, bool(row.stored_at)) for row in results} == {
        "devices/a.parquet": ("uploaded", True),
        "samples/a.parquet": ("skipped", False),
        "samples/b.parquet": ("skipped", False),
        "samples/c.parquet": ("uploaded", True),
    }
    assert mtimes_before.items() <= get_parquet_mtimes(lake_dir).items()
    assert sorted(path.name for path in lake_dir.glob("samples/*")) == [
        "a.parquet",
        "c.parquet",
    ]
    source_file, target_file = (
        root / "samples/c.parquet" for root in (processed_dir, lake_dir)
    )
    assert target_file.read_bytes() == source_file.read_bytes()


def test_failed_copy_leaves_no_partial_file(tmp_path, monkeypatch):
    def fail_mid_copy(source, target, *file_systems):
        Path(target).write_bytes(b"half")
        raise OSError("made-up stop")

    monkeypatch.setattr(pyarrow.fs, "copy_files", fail_mid_copy)
    local_fs = pyarrow.fs.LocalFileSystem()
    with pytest.raises(OSError, match="made-up"):
        copy_atomically(local_fs, "a.parquet", local_fs, f"{tmp_path}/a.parquet")
    assert not list(tmp_path.iterdir())


def test_publish_requires_both_tables(spark, tmp_path):
    write_file(tmp_path / "processed/devices/a.parquet", "devices", [])
    with pytest.raises(FileNotFoundError, match="samples"):
        publish(spark, str(tmp_path / "processed"), str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


def test_redelivery_with_different_file_name_appends_no_rows(spark, tmp_path):
    write_parquet(make_fact_df(spark, THREE_DAY_SAMPLES), str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    rows = [
        sample(2, battery_level=1.0),
        sample(7),
        sample(7),
        sample(8, device_id=None),
    ]
    redelivered_rows = [row | {"source_file": "again.parquet"} for row in rows]
    first_report_df = deliveries.append_new_samples(
        make_updates_df(spark, 9, *rows), str(tmp_path)
    )
    assert first_report_df.first()[1:] == (4, 1, 1, 2, 4)
    second_report_df = deliveries.append_new_samples(
        make_updates_df(spark, 10, *redelivered_rows), str(tmp_path)
    )
    assert second_report_df.first()[1:] == (4, 1, 0, 3, 4)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_merge_moves_corrected_row_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table_dir = tmp_path / "samples"
    table = deliveries.create_fact_table(
        make_fact_df(spark, THREE_DAY_SAMPLES * 2), str(table_dir)
    )
    mtimes_before = get_parquet_mtimes(table_dir / "date=2024-03-10")
    updates_df = make_updates_df(
        spark, 9, sample(1, timestamp=timestamp_at(days=5)), sample(2, timestamp=None)
    )
    merged_df = deliveries.merge_samples(table, updates_df).select("id", "date")
    assert sorted(merged_df.collect()) == [
        (0, date(2024, 3, 10)),
        (1, date(2024, 3, 15)),
    ]
    assert get_parquet_mtimes(table_dir / "date=2024-03-10") == mtimes_before
    mtimes_after_merge = get_parquet_mtimes(table_dir)
    assert len(mtimes_after_merge) == 2
    deliveries.merge_samples(table, updates_df)
    assert get_parquet_mtimes(table_dir) == mtimes_after_merge


def test_interrupted_merge_completes_on_retry(spark, tmp_path, monkeypatch):
    single_day_df = make_fact_df(spark, [sample(n) for n in range(4)])
    table = deliveries.create_fact_table(single_day_df, str(tmp_path / "samples"))
    updates_df = make_updates_df(spark, 9, sample(3, battery_level=1.0), sample(4))
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        deliveries.merge_samples(table, updates_df)
    with pytest.raises(RuntimeError, match="unfinished"):
        read_samples(spark, str(tmp_path))
    merged_df = deliveries.merge_samples(table, updates_df).select(
        "id", "battery_level"
    )
    assert sorted(merged_df.collect()) == [
        (0, 50.0),
        (1, 50.0),
        (2, 50.0),
        (3, 1.0),
        (4, 50.0),
    ]


def test_interrupted_merge_does_not_corrupt_recreated_table(
    spark, tmp_path, monkeypatch
):
    table_dir = str(tmp_path / "samples")
    table = deliveries.create_fact_table(make_fact_df(spark, [sample(1)]), table_dir)
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        deliveries.merge_samples(table, make_updates_df(spark, 9, sample(2)))
    recreated_table = deliveries.create_fact_table(
        make_fact_df(spark, [sample(3)]), table_dir
    )
    assert [row.id for row in recreated_table.read().collect()] == [3]


def test_incremental_merges_match_single_batch_upsert(spark, odd_dir, tmp_path):
    table = deliveries.create_fact_table(
        read_samples(spark, odd_dir), str(tmp_path / "samples")
    )
    updates_df = read_table(spark, odd_dir, "sample_updates")
    for day in rewrite.collect_distinct_dates(
        updates_df.selectExpr("date(delivered_at) AS date")
    ):
        merged_df = deliveries.merge_samples(
            table, updates_df.filter(f"date(delivered_at) = '{day}'")
        )
    batch_df = upsert_samples(spark, odd_dir)
    assert_same_rows(merged_df.select(*batch_df.columns).collect(), batch_df.collect())


def test_stale_update_does_not_restore_deleted_sample(spark, tmp_path):
    table_dir = str(tmp_path / "samples")
    snapshot_df = make_fact_df(spark, THREE_DAY_SAMPLES[:2])
    table = deliveries.create_fact_table(snapshot_df, table_dir)

    def merge_and_get_ids(delivery_day: int, update: dict) -> list[int]:
        merged_df = deliveries.merge_samples(
            table, make_updates_df(spark, delivery_day, update)
        )
        return sorted(row.id for row in merged_df.collect())

    assert merge_and_get_ids(9, sample(1, timestamp=None)) == [0]
    assert merge_and_get_ids(8, sample(1)) == [0]
    assert merge_and_get_ids(10, sample(1)) == [0, 1]
    deliveries.create_fact_table(snapshot_df.filter("id = 0"), table_dir)
    assert merge_and_get_ids(8, sample(1)) == [0, 1]


def test_identical_redelivery_of_duplicate_row_changes_no_partition(spark, tmp_path):
    redelivered_rows = [sample(1, delivered_at=timestamp_at(days=1))]
    data_dir = write_tables(
        tmp_path, samples_raw=[sample(1)] * 2, sample_updates=redelivered_rows
    )
    assert days_changed_by_deliveries(spark, data_dir).collect() == [
        (timestamp_at().date(), 1, 1, True)
    ]


def test_interrupted_erasure_completes_on_retry_and_purges_rows_from_disk(
    spark, tmp_path, monkeypatch
):
    withdrawn_rows = [
        sample(n, device_id=7, timestamp=timestamp_at(days=n - 5)) for n in (6, 9)
    ]
    table = deliveries.get_fact_table(spark, str(tmp_path / "samples"))
    table.create(
        make_fact_df(
            spark,
            [
                *THREE_DAY_SAMPLES,
                THREE_DAY_SAMPLES[1],
                *withdrawn_rows,
                withdrawn_rows[0],
            ],
        )
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "samples/date=2024-03-10")
    requests_df = make_df(
        spark, "device_withdrawals", [{"device_id": 7}, {"device_id": 8}]
    )
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        erasure.erase_devices(table, requests_df, timestamp_at().date())
    assert erasure.erase_devices(table, requests_df, timestamp_at().date())[1] == []
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 1, 2]
    assert get_parquet_mtimes(tmp_path / "samples/date=2024-03-10") == mtimes_before
    for file in tmp_path.rglob("*.parquet"):
        assert 7 not in pq.ParquetFile(file).read()["device_id"].to_pylist()


def test_erasure_reports_every_withdrawn_device(spark, tmp_path):
    table = deliveries.create_fact_table(
        make_fact_df(spark, THREE_DAY_SAMPLES), str(tmp_path / "samples")
    )
    requests_df = make_df(
        spark, "device_withdrawals", [{"device_id": 1}, {"device_id": 8}]
    )
    report_df, dates = erasure.erase_devices(table, requests_df, timestamp_at().date())
    assert (sorted(report_df.collect()), len(dates), get_parquet_mtimes(tmp_path)) == (
        [(1, 3), (8, 0)],
        3,
        {},
    )


def test_stale_device_update_does_not_overwrite_newer_record(spark, tmp_path):
    snapshot_df = make_df(
        spark, "devices", [{"id": 1, "brand": "first"}, {"id": 2, "brand": "kept"}]
    )
    table = deliveries.create_device_table(snapshot_df, str(tmp_path / "devices"))
    for delivery_day, brand in [(2, None), (1, "older")]:
        update = {
            "id": 1,
            "brand": brand,
            "delivered_at": timestamp_at(days=delivery_day),
        }
        merged_df = deliveries.merge_devices(
            table, make_df(spark, "device_updates", [update])
        )
    assert sorted(merged_df.select("id", "brand").collect()) == [(1, None), (2, "kept")]


@pytest.fixture
def fragmented(spark, tmp_path):
    """Write a table with four files (two identical) in its first date partition and one in its second."""
    table_dir = tmp_path / "samples"
    mixed_rows = [
        sample(3, battery_state="Full"),
        sample(4, battery_state="", battery_level=NAN),
    ]
    for rows in (
        THREE_DAY_SAMPLES[:2],
        mixed_rows,
        mixed_rows,
        [sample(n, charger="ac") for n in range(5, 99)],
    ):
        make_fact_df(spark, rows).coalesce(1).write.parquet(
            str(table_dir), "append", partitionBy="date"
        )
    return table_dir


def test_compaction_writes_one_sorted_file_and_skips_compact_partitions(
    spark, fragmented
):
    rows_before = spark.read.parquet(str(fragmented)).collect()
    mtimes_before = get_parquet_mtimes(fragmented / "date=2024-03-11")
    report = compaction.compact_and_count(spark, str(fragmented)).collect()
    assert sorted(report) == [
        (date(2024, 3, 10), 4, 1, 99, 97),
        (date(2024, 3, 11), 1, 1, 1, 1),
    ]
    assert_same_rows(spark.read.parquet(str(fragmented)).collect(), rows_before)
    assert get_parquet_mtimes(fragmented / "date=2024-03-11") == mtimes_before
    (file,) = fragmented.glob("date=2024-03-10/*.parquet")
    sort_keys = [
        (row["battery_state"], row["charger"])
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_compaction_splits_partition_exceeding_target_file_size(spark, fragmented):
    partition_bytes = sum(
        file.stat().st_size for file in fragmented.glob("date=2024-03-10/*.parquet")
    )
    report_df = compaction.compact_and_count(
        spark, str(fragmented), partition_bytes * 2 // 3
    )
    assert min(report_df.collect()) == (date(2024, 3, 10), 4, 2, 99, 97)


def test_compaction_retry_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch
):
    rows_before = spark.read.parquet(str(fragmented)).collect()
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        compaction.compact(spark, str(fragmented))
    compaction.compact(spark, str(fragmented))
    assert_same_rows(spark.read.parquet(str(fragmented)).collect(), rows_before)


def test_filter_by_dates_handles_extreme_dates(spark):
    extreme_rows = [sample(year, timestamp=datetime(year, 6, 1)) for year in (1, 9999)]
    dates = rewrite.collect_distinct_dates(make_fact_df(spark, extreme_rows))
    assert (
        rewrite.filter_by_dates(
            make_fact_df(spark, extreme_rows + THREE_DAY_SAMPLES), dates
        ).count()
        == 2
    )


def test_refresh_rewrites_only_requested_partitions_and_matches_full_recompute(
    spark, tmp_path
):
    stored.store_aggregates(make_fact_df(spark, THREE_DAY_SAMPLES), str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    fact_df = make_fact_df(
        spark, [*THREE_DAY_SAMPLES, sample(7, device_id=2, battery_level=10.0)]
    )
    for _ in range(2):
        stored.refresh_aggregates(fact_df, [date(2024, 3, 10)], str(tmp_path))
    replaced_files = mtimes_before.items() - get_parquet_mtimes(tmp_path).items()
    assert [path.split("/")[1] for path, _ in replaced_files] == ["date=2024-03-10"] * 2
    assert_aggregates_equal(fact_df, str(tmp_path))


def test_interrupted_aggregate_refresh_applies_merged_changes_on_retry(
    spark, tmp_path, monkeypatch
):
    table = deliveries.create_fact_table(
        make_fact_df(spark, THREE_DAY_SAMPLES), str(tmp_path / "samples")
    )
    aggregates_dir = str(tmp_path / "aggregates")
    assert len(stored.refresh_changed_partitions(table, aggregates_dir)) == 3
    fact_df = deliveries.merge_samples(
        table, make_updates_df(spark, 9, sample(1, timestamp=timestamp_at(days=5)))
    )
    inject_overwrite_failure(monkeypatch)
    with pytest.raises(OSError, match="made-up"):
        stored.refresh_changed_partitions(table, aggregates_dir)
    assert stored.refresh_changed_partitions(table, aggregates_dir) == [
        date(2024, 3, 11),
        date(2024, 3, 15),
    ]
    assert stored.refresh_changed_partitions(table, aggregates_dir) == []
    assert_aggregates_equal(fact_df, aggregates_dir)


def test_table_comparison_detects_duplicate_row_swapped_null_and_missing_day(spark):
    left = [
        *THREE_DAY_SAMPLES,
        sample(3, usage=NAN),
        sample(4, timestamp=timestamp_at(days=3), voltage=1.0),
    ]
    swapped_null_row = sample(4, timestamp=timestamp_at(days=3), temperature=1.0)
    right = [swapped_null_row, left[3], left[1], left[1], left[0]]
    report = sorted(
        audits.compare_tables_by_day(
            make_fact_df(spark, left), make_fact_df(spark, right)
        ).collect()
    )
    assert [row[1:] for row in report] == [
        (2, 2, True),
        (1, 2, False),
        (1, 0, False),
        (1, 1, False),
    ]


def test_retention_expires_objects_at_ninety_days(spark, tmp_path):
    age_days = {"young": 89, "samples/part-0000.parquet": 90, "future": -1}
    rows = [
        {"object_name": name, "stored_at": timestamp_at(86399, -age)}
        for name, age in age_days.items()
    ]
    objects_df = make_df(spark, "lake_objects", rows)
    samples_df = make_df(spark, "samples_raw", THREE_DAY_SAMPLES)
    retained_df = retention.apply_retention(objects_df, timestamp_at().date())
    assert {row.object_name for row in retained_df.collect()} == {"young", "future"}
    retention.plan_retention(
        objects_df, samples_df, str(tmp_path), timestamp_at().date()
    )
    expired_df = spark.read.parquet(f"{tmp_path}/fate=delete").select(
        "object_name", "sample_rows"
    )
    assert expired_df.collect() == [("samples/part-0000.parquet", 3)]
    assert spark.read.parquet(f"{tmp_path}/fate=keep").count() == 2


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd, tmp_path):
    raw_df = make_df(spark, "samples_raw", odd["samples_raw"])
    failure_counts = validation.validate(
        raw_df, make_df(spark, "devices", odd["devices"]), str(tmp_path)
    )
    accepted, quarantined = (
        validation.read_validated_rows(
            spark, str(tmp_path), raw_df.schema, status
        ).collect()
        for status in (validation.ACCEPTED, validation.QUARANTINED)
    )
    assert_same_rows([row[:-1] for row in accepted + quarantined], raw_df.collect())
    for rule, count in failure_counts.items():
        assert 0 < count == sum(rule in row.reasons.split(",") for row in quarantined)


def test_merge_without_broadcast_keeps_partition_sizes_bounded(
    spark, tmp_path, setting, monkeypatch
):
    setting(ROWS_PER_TASK_CONF, 20)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    samples_df = make_fact_df(spark, [sample(n) for n in range(300)])
    table = deliveries.create_fact_table(samples_df, str(tmp_path / "facts"))
    rewritten_dfs = []
    monkeypatch.setattr(
        rewrite.StoredTable, "rewrite", lambda _, df, __: rewritten_dfs.append(df)
    )
    deliveries.merge_samples(table, make_updates_df(spark, 5, sample(1, charger="ac")))
    partition_sizes = [
        size
        for _, size in rewritten_dfs[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 40
