"""Test the query plan properties that determine scalability."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.made_up import timestamp_at, make_fact_df, make_df, sample
from voltmere import workspace
from voltmere.fleet.queries import brands_low_battery
from voltmere.named_queries import named_queries
from voltmere.operators import joins, ordering, skew
from voltmere.operators.aggregates import count_by
from voltmere.operators.queries import clean_samples
from voltmere.operators.skew import HOT_KEY_ROWS_CONF, join_salted
from voltmere.quality.repair import dedupe_readings
from voltmere.sources.parquet import cluster_by_keys, write_by_day
from voltmere.sources.queries import state_time_lookup
from voltmere.specs import spec_sql


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows belong to device 0."""
    device_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 60_000, 1, 12).select("id", device_id.alias("device_id"))


def filter_plan_lines(plan: str, label: str) -> str:
    return "\n".join(line for line in plan.splitlines() if label in line)


def largest_share(df) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_cleaning_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(clean_samples(spark, small_dir))


def test_ranking_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(brands_low_battery(spark, small_dir))
    for predicate in (
        "EqualTo(battery_state,Discharging)",
        "LessThanOrEqual(battery_level,15.0)",
    ):
        assert predicate in filter_plan_lines(plan, "PushedFilters")
    assert "voltage" not in filter_plan_lines(plan, "ReadSchema")
    assert "TakeOrderedAndProject" in plan


def test_lookup_pushes_down_state_and_time_filters(spark, small_dir):
    pushed_filters = filter_plan_lines(
        get_physical_plan(state_time_lookup(spark, small_dir)), "PushedFilters"
    )
    assert "EqualTo(battery_state,Charging)" in pushed_filters
    assert (
        "GreaterThanOrEqual(timestamp" in pushed_filters
        and "LessThan(timestamp" in pushed_filters
    )


def test_clustering_spreads_hot_key_across_partitions(setting, skewed):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)
    assert largest_share(cluster_by_keys(skewed, ["device_id"])) < 0.15


def test_summary_join_splits_hot_key_when_broadcast_is_disabled(setting, skewed):
    setting(HOT_KEY_ROWS_CONF, 5000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 32)
    joined_df = joins.join_summary(
        skewed, count_by(skewed, ["device_id"]), ["device_id"]
    )
    assert largest_share(joined_df) < 0.15


def test_salts_all_hot_keys_regardless_of_count(spark, setting):
    setting(HOT_KEY_ROWS_CONF, 10)
    setting("spark.sql.shuffle.partitions", 450)
    salt_counts = skew._allocate_salts(
        spark.range(3000).selectExpr("id % 150 AS key"), "key"
    )
    assert sorted(salt_counts.collect()) == [(key, 3) for key in range(150)]


def test_filters_are_pushed_down_through_salted_join(spark, setting, tmp_path):
    setting(HOT_KEY_ROWS_CONF, 10)
    rows = [sample(n, timestamp=timestamp_at(days=n % 3)) for n in range(90)]
    write_by_day(make_fact_df(spark, rows), str(tmp_path))
    devices_df = make_df(spark, "devices", [{"id": 1}])
    joined_df = joins.join_devices(spark.read.parquet(str(tmp_path)), devices_df)
    filtered_df = joined_df.where(
        "date = '2024-03-11' AND battery_state = 'Discharging'"
    ).select("brand")
    plan = get_physical_plan(filtered_df)
    assert "_salt" in plan and "voltage" not in filter_plan_lines(plan, "ReadSchema")
    assert "2024-03-11" in filter_plan_lines(plan, "PartitionFilters")
    assert "EqualTo(battery_state,Discharging)" in filter_plan_lines(
        plan, "PushedFilters"
    )
    assert filtered_df.count() == 30


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, setting, how):
    setting(HOT_KEY_ROWS_CONF, 50)
    left_df = spark.range(0, 600, 1, 6).selectExpr(
        "if(id < 500, nullif(id % 3, 2), id) AS key"
    )
    right_df = spark.range(30).selectExpr(
        "array(0, NULL, 550, id + 560)[id % 4] AS key", "id"
    )
    salted_df = join_salted(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_samples",
        "join_devices_as_of",
        "validate_and_quarantine",
        "resource_use_by_model",
    ],
)
def test_low_hot_key_threshold_does_not_change_results(spark, setting, odd_dir, name):
    setting(HOT_KEY_ROWS_CONF, 2)
    query = named_queries()[name]
    assert_matches_sql(query(spark, odd_dir), spec_sql(query), odd_dir)


@pytest.mark.parametrize("resends", [3, 100_000])
def test_duplicate_readings_are_aggregated_before_shuffle(spark, resends):
    ids = F.explode(
        F.concat(F.array(F.lit(1)), F.sequence(F.lit(1), F.col("id").cast("int")))
    )
    raw_df = make_df(spark, "samples_raw", [sample(resends)]).withColumn("id", ids)
    readings = dedupe_readings(raw_df).select("id", "copies", "distinct_ids")
    assert get_physical_plan(readings).count(
        "hashpartitioning("
    ) == 2 and "Window" not in get_physical_plan(readings)
    assert readings.collect() == [(1, resends + 1, resends)]


def test_head_rows_is_exact_on_large_table(spark):
    keys_df = spark.range(20_000).select((2**60 - F.floor(F.col("id") / 2)).alias("id"))
    actual = ordering.head_rows(keys_df, 5).collect()
    assert actual == [(i + 1, 2**60 - 9999 + i // 2) for i in range(5)]


def test_head_rows_handles_heavily_duplicated_rows(spark):
    keys_df = spark.range(20_000).selectExpr("if(id < 9000, least(id, 2), id) AS id")
    actual = ordering.head_rows(keys_df, 4).collect()
    assert actual == [(1, 0), (2, 1), (3, 2), (4, 2)]


def test_shared_folder_config_is_required_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(mock_spark)


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3), "x").inputFiles()
    )


@pytest.mark.parametrize("hot_rows", [1000, 1_000_000])
def test_distinct_rows_bounds_partition_size(spark, setting, hot_rows):
    setting(skew.ROWS_PER_TASK_CONF, 2000)
    setting(HOT_KEY_ROWS_CONF, hot_rows)
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 20_000)
    df = spark.range(0, 30_000, 1, 2).select(
        key.alias("id"), F.expr("id % 7 > 0 AS flag")
    )
    distinct_df = skew.distinct_rows(df, "id")
    assert sorted(map(str, distinct_df.collect())) == sorted(
        map(str, df.distinct().collect())
    )
    assert largest_share(distinct_df) < 0.1
