"""End-to-end CLI tests, from raw files to exported query results."""

import os
from datetime import UTC

import pytest

from tests.made_up import timestamp_at, sample, write_file, write_tables
from voltmere.cli import main
from voltmere.named_queries import named_queries


@pytest.fixture
def raw(spark, tmp_path):
    return write_tables(
        tmp_path / "raw",
        samples_raw=[sample(1, battery_level=3.0), sample(2, device_id=2)],
        devices=[{"id": 1, "brand": "Acme"}, {"id": 2, "brand": "Acme"}],
        sample_updates=[
            sample(2, device_id=2, battery_level=4.0, delivered_at=timestamp_at(days=1))
        ],
        device_updates=[
            {"id": 1, "brand": "Bolt", "delivered_at": timestamp_at(days=1)}
        ],
    )


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()


def test_processed_zone_is_queryable_and_matches_source(raw, tmp_path, capsys):
    main(["transform", raw, f"{tmp_path}/processed"])
    main(["sql", "SELECT sum(battery_level) FROM samples", f"{tmp_path}/processed"])
    assert "53.0" in capsys.readouterr().out
    main(["compare", raw, f"{tmp_path}/processed"])
    assert "2024" not in capsys.readouterr().out


def test_exported_ranking_reflects_upserts(raw, tmp_path):
    tables_dir = f"{tmp_path}/tables"
    output_dir = tmp_path / "answer"
    for command in ("create-tables", "apply-delivery"):
        main([command, raw, tables_dir])
    main(
        [
            "query",
            "brands_low_battery",
            tables_dir,
            "--output",
            str(output_dir),
            "--format",
            "csv",
        ]
    )
    (csv_path,) = output_dir.glob("*.csv")
    assert csv_path.read_text().split() == [
        "brand,low_battery_devices",
        "Acme,1",
        "Bolt,1",
    ]


def test_full_publish_completes_partial_upload(spark, tmp_path):
    for name in ("devices/a", "samples/a", "samples/b"):
        write_file(tmp_path / f"processed/{name}.parquet", "samples_raw", [sample(1)])
    for options, expected_file_count in [(["--first-files", "1"], 1), ([], 2)]:
        main(["publish", f"{tmp_path}/processed", f"{tmp_path}/lake", *options])
        assert len(list(tmp_path.glob("lake/samples/*"))) == expected_file_count


def test_stream_processes_available_files_and_terminates(spark, tmp_path):
    write_file(
        tmp_path / "inbox/a.parquet",
        "samples_raw",
        [sample(1), sample(2, timestamp=None)],
    )
    main(["stream", "clean", f"{tmp_path}/inbox", f"{tmp_path}/facts"])
    assert spark.read.parquet(f"{tmp_path}/facts/table").count() == 1


def test_query_accepts_date_parameters(raw, capsys):
    main(
        [
            "query",
            "filter_date_range",
            raw,
            "--parameters",
            "start=2024-03-10,end=2024-03-10",
        ]
    )
    assert "2024-03-10" in capsys.readouterr().out


def test_files_expire_by_modification_time(spark, tmp_path, capsys):
    for name, age_days in {"old": 90, "young": 89}.items():
        write_file(tmp_path / f"samples/{name}.parquet", "samples_raw", [sample(1)])
        stored_at = timestamp_at(days=-age_days).replace(tzinfo=UTC).timestamp()
        os.utime(tmp_path / f"samples/{name}.parquet", (stored_at, stored_at))
    main(["list-expired", str(tmp_path), "2024-03-10"])
    stdout = capsys.readouterr().out
    assert "samples/old.parquet" in stdout and "young" not in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "x"],
        ["query", "top_k", "x", "--parameters", "k=1"],
        ["load-database", "x"],
    ],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code


def test_existing_output_directory_is_not_overwritten_by_default(raw):
    with pytest.raises(SystemExit):
        main(["query", "top_k", raw, "--output", raw])
