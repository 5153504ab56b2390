"""Test batch job outputs after an initial run, a rerun and a failure."""

import pyarrow.parquet as pq
import pytest
from tests.made_up import NAN, timestamp_at, make_fact_df, make_df, sample, write_file
from voltmere import workspace
from voltmere.lake import publish
from voltmere.operators.cleaning import project_rename
from voltmere.plans import warehouse
from voltmere.sources import catalog, jdbc

SAMPLES = [
    sample(1, battery_state="Full", charger="usb"),
    sample(2, battery_state="Charging", charger="usb", battery_level=NAN),
    sample(3, battery_state="Charging", charger="ac"),
    sample(4, timestamp=timestamp_at(days=1), battery_state=None),
    sample(5, timestamp=None),
]


@pytest.fixture
def raw(tmp_path):
    write_file(tmp_path / "raw/samples/a.parquet", "samples_raw", SAMPLES[:2])
    write_file(tmp_path / "raw/samples/b.parquet", "samples_raw", SAMPLES[2:])
    write_file(
        tmp_path / "raw/devices/a.parquet", "devices", [{"id": 1, "brand": "Acme"}] * 2
    )
    (tmp_path / "raw/samples/notes.txt").write_text("not a table")
    return tmp_path / "raw"


def fail_after(monkeypatch, module, func_name: str, num_failures: int) -> None:
    """Patch a function so its first `num_failures` calls run to completion, then raise OSError."""
    original_func = getattr(module, func_name)
    remaining_failures = iter(range(num_failures, 0, -1))

    def flaky_wrapper(*args, **kwargs):
        result = original_func(*args, **kwargs)
        if next(remaining_failures, 0):
            raise OSError("made-up failure")
        return result

    monkeypatch.setattr(module, func_name, flaky_wrapper)


def test_jdbc_database_loads_from_config_and_omits_password_from_repr(spark, setting):
    assert jdbc.Database.configured(spark) is None
    # The URL and password are dummy values for this test.
    for name, value in {
        "url": "jdbc:example",
        "password": "made-up",
        "connections": 3,
    }.items():
        setting(jdbc.SETTINGS_PREFIX + name, value)
    database = jdbc.Database.configured(spark)
    assert database == jdbc.Database("jdbc:example", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)


def test_replaced_table_is_sorted_and_has_no_stale_partitions(spark, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    database = workspace.create_work_database(spark, "test")
    table_name = f"{database}.samples"
    catalog.ctas_partitioned(
        make_fact_df(spark, [sample(9, timestamp=timestamp_at(days=5))]), table_name
    )
    warehouse.build_views(spark, database)
    catalog.ctas_partitioned(make_fact_df(spark, SAMPLES[:3]), table_name)
    (file,) = spark.table(table_name).inputFiles()
    assert [row.id for row in spark.read.parquet(file).collect()] == [3, 2, 1]
    assert spark.table(f"{database}.v_battery_by_charger_daily").count() == 3


def test_range_partitioned_write_rejects_null_keys_and_leaves_table_unchanged(spark):
    table_name = f"{workspace.create_work_database(spark, 'test')}.narrow"
    catalog.write_range_partitioned_table(make_fact_df(spark, SAMPLES), table_name)
    with pytest.raises(ValueError, match="required"):
        catalog.write_range_partitioned_table(
            project_rename(make_df(spark, "samples_raw", SAMPLES)), table_name
        )
    assert spark.table(table_name).count() == 4


def test_ad_hoc_sql_preserves_existing_view_with_same_name(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    result_df = catalog.run_sql_with_views(
        spark, "SELECT count(*) FROM numbers", numbers=spark.range(5)
    )
    assert (result_df.first()[0], spark.table("numbers").count()) == (5, 1)
