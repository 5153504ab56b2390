"""Test scans, listings, Parquet footers and CSV I/O, including non-data, empty and corrupt files."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_TEXTS, make_arrow_table, make_df, sample, write_file
from voltmere.profiling import files, scans
from voltmere.sources import csv_files, parquet


@pytest.fixture
def zone(tmp_path):
    root = tmp_path / "raw zone+é"
    write_file(
        root / "samples/b.parquet", "samples_raw", [sample(3), sample(3), sample(4)]
    )
    write_file(
        root / "samples/B 1+é.parquet", "samples_raw", [sample(1, device_id=None)]
    )
    write_file(root / "samples/c.parquet", "samples_raw", [])
    write_file(root / "samples/later/a.parquet", "samples_raw", [sample(9)])
    write_file(root / "devices/b.parquet", "devices", [{"id": 1}])
    (root / "samples/notes.txt").write_text("not a table")
    (root / "samples/_SUCCESS").touch()
    (root / "blank.txt").touch()
    (root / "empty").mkdir()
    return root


def test_single_top_level_and_recursive_scans_read_expected_files(spark, zone):
    first = ("B 1+é.parquet", 1, 1, 1)
    second = ("b.parquet", 3, 3, 4)
    expected = [
        ("single", *first),
        *(("top_level", *file) for file in (first, second)),
        *(
            ("recursive", *file)
            for file in (first, second, ("later/a.parquet", 1, 9, 9))
        ),
    ]
    assert_same_rows(scans.compare_scans(spark, f"{zone}/samples").collect(), expected)


def test_partial_load_does_not_open_files_beyond_limit(spark, zone):
    (zone / "samples/z.parquet").write_text("made up: this file is damaged on purpose")
    expected = [("B 1+é.parquet", 1, 1, 0, 1, 1), ("b.parquet", 2, 3, 1, 3, 4)]
    assert_same_rows(
        scans.partial_load(spark, f"{zone}/samples", 2).collect(), expected
    )


@pytest.mark.parametrize("scan", [parquet.scan_parquet_dir, parquet.scan_first_files])
@pytest.mark.parametrize("folder", ["empty", "absent"])
def test_scan_raises_when_no_parquet_files_exist(spark, zone, scan, folder):
    with pytest.raises(FileNotFoundError):
        scan(spark, f"{zone}/{folder}")


def test_file_inventory_limits_listing_but_counts_all_files(spark, zone):
    expected_paths = ["blank.txt", "devices/b.parquet", "samples/B 1+é.parquet"]
    expected = [
        (path, position, 7, (zone / path).stat().st_size / 2**20)
        for position, path in enumerate(expected_paths, start=1)
    ]
    assert_same_rows(
        files.file_inventory(spark, str(zone), limit=3).collect(), expected
    )


def test_file_summary_isolates_corrupt_file_errors(spark, zone):
    valid_bytes = (zone / "devices/b.parquet").read_bytes()
    (zone / "empty/half.parquet").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (zone / "empty/nothing.parquet").touch()
    summary = {row.path: row for row in files.file_summary(spark, str(zone)).collect()}
    for path in ("empty/half.parquet", "empty/nothing.parquet"):
        error_row = summary.pop(path)
        assert error_row[1:5] == (False, None, None, None) and error_row.error
    assert len(summary) == 5
    for path, row in summary.items():
        table = pq.read_table(zone / path)
        size_bytes = (zone / path).stat().st_size
        metadata = (table.num_columns, ",".join(table.column_names), table.num_rows)
        assert row[1:] == (True, *metadata, round(size_bytes / 2**20, 2), None)


def test_file_row_counts_accumulate_over_top_level_files_in_name_order(spark, zone):
    expected = [
        ("B 1+é.parquet", 1, 3, 1, 1, 4),
        ("b.parquet", 2, 3, 3, 4, 4),
        ("c.parquet", 3, 3, 0, 4, 4),
    ]
    assert_same_rows(
        files.file_row_counts(spark, f"{zone}/samples").collect(), expected
    )


def test_dataset_summary_raises_on_corrupt_file(spark, zone):
    (zone / "devices/z.parquet").write_text("made up: this file is damaged on purpose")
    with pytest.raises(PySparkException, match="z.parquet"):
        files.dataset_summary(spark, str(zone)).collect()


def test_dataset_summary_discovers_table_directories(spark, zone):
    expected = [
        ("devices", 1, "b.parquet", 8, 1),
        ("samples", 3, "B 1+é.parquet", 39, 4),
    ]
    assert_same_rows(files.dataset_summary(spark, str(zone)).collect(), expected)


def test_columns_are_resolved_by_name_under_schema_drift(spark, tmp_path, caplog):
    table = make_arrow_table("samples_raw", [sample(1, nfc_enabled=True)])
    pq.write_table(table.drop_columns("nfc_enabled"), tmp_path / "a.parquet")
    for name in ("b", "c"):
        pq.write_table(
            table.select(table.column_names[::-1]), tmp_path / f"{name}.parquet"
        )
    assert files.schema_drift(spark, str(tmp_path)).collect() == [("nfc_enabled", 2, 1)]
    profile_df = scans.profile_schema_drift(
        spark, str(tmp_path), {"nfc_values": "nfc_enabled"}
    )
    assert profile_df.collect() == [("part-0000.parquet", 3, 2, 1)]
    assert "nfc_enabled is missing from 1 files" in caplog.text


def test_csv_export_overwrites_previous_output_and_round_trips(spark, odd, tmp_path):
    devices_df = make_df(spark, "devices", odd["devices"])
    for _ in range(2):
        csv_files.export_csv(devices_df, str(tmp_path))
    headers = {
        path.read_text("utf-8").partition("\n")[0] for path in tmp_path.glob("*.csv")
    }
    assert headers == {",".join(devices_df.columns)}
    imported_df = csv_files.import_csv(spark, str(tmp_path), devices_df.schema)
    assert_same_rows(imported_df.collect(), devices_df.collect())


def test_csv_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    rows = [{"id": 1, "brand": text} for text in EDGE_CASE_TEXTS]
    csv_files.export_csv(make_df(spark, "devices", rows).coalesce(1), str(tmp_path))
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [row["brand"] for row in csv.DictReader(file)] == EDGE_CASE_TEXTS
