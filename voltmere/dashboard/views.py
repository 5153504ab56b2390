"""Definitions of the two daily aggregate views that feed the dashboard."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voltmere.sources.catalog import create_view


class Measure(NamedTuple):
    """A view column and the SQL aggregate expression that computes it."""

    name: str
    data_type: str
    sql: str


@dataclass(frozen=True)
class DailyView:
    """An aggregate of the fact table by ``date``, defined in SQL so that a catalog can store it.

    Samples with a null in any ``keys`` or ``required`` column are excluded.
    """

    table_name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    required: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the view."""
        return f"v_{self.table_name}"

    @property
    def schema(self) -> str:
        """The view's schema as a DDL string."""
        key_fields = (f"{key} string" for key in self.keys)
        measure_fields = (
            f"{measure.name} {measure.data_type}" for measure in self.measures
        )
        return ", ".join(("date date", *key_fields, *measure_fields))

    def sql(self, fact_table: str) -> str:
        """Build the SQL query that defines the view over ``fact_table``."""
        keys = ("date", *self.keys)
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in (*keys, *self.required)
        )
        columns = ", ".join(
            (*keys, *(f"{measure.sql} AS {measure.name}" for measure in self.measures))
        )
        return f"SELECT {columns} FROM {fact_table} WHERE {not_null_filter} GROUP BY {', '.join(keys)}"

    def over(self, samples: DataFrame) -> DataFrame:
        """Compute the aggregate over ``samples``."""
        return samples.sparkSession.sql(self.sql("{samples}"), samples=samples)

    def register(self, spark: SparkSession, fact_table: str) -> DataFrame:
        """Create or replace the temporary view and return its current contents.

        The view is stored as SQL text, so later queries against it see the table's latest data.
        """
        create_view(spark, self.name, self.sql(fact_table), temporary=True)
        return spark.sql(self.sql(fact_table))


_RECORD_COUNT = Measure("records", "bigint", "count(*)")
_UNIQUE_DEVICES = Measure("unique_devices", "bigint", "count(DISTINCT device_id)")
_AVG_BATTERY_LEVEL = Measure(
    "avg_battery_level", "double", "round(avg(battery_level), 2)"
)
_AVG_UPTIME_HOURS = Measure(
    "avg_uptime_hours", "double", "round(avg(up_time) / 3600, 1)"
)

CHARGER_VIEW = DailyView(
    "battery_by_charger_daily",
    keys=("charger", "battery_state"),
    measures=(_RECORD_COUNT, _UNIQUE_DEVICES, _AVG_BATTERY_LEVEL),
)
LEVEL_VIEW = DailyView(
    "battery_level_daily",
    keys=("battery_state",),
    measures=(_AVG_BATTERY_LEVEL, _AVG_UPTIME_HOURS, _RECORD_COUNT, _UNIQUE_DEVICES),
    required=("battery_level",),
)
DAILY_VIEWS = (CHARGER_VIEW, LEVEL_VIEW)
