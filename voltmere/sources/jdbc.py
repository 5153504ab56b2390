"""Parallel JDBC reads and writes for relational tables."""

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from voltmere import workspace
from voltmere.functions.numbers import BYTES_PER_MIB, FLOATING_TYPES, nan_to_null
from voltmere.session import is_local_mode

SETTINGS_PREFIX = "spark.voltmere.jdbc."
DEFAULT_CONNECTIONS = 16
DIMENSION_BATCH_SIZE = 1000
FACT_BATCH_SIZE = 5000

_CONNECTION_PROPERTIES = ("user", "password", "driver")
_DERBY_MAX_VARCHAR_LENGTH = 32672
# With the default sizes, Derby spends much of a bulk load on log switches and checkpoints.
_DERBY_BULK_LOAD_SETTINGS = {
    "derby.storage.logBufferSize": BYTES_PER_MIB,
    "derby.storage.logSwitchInterval": 16 * BYTES_PER_MIB,
    "derby.storage.checkpointInterval": 128 * BYTES_PER_MIB,
}
# Derby doesn't support infinities, so they are stored as the largest-magnitude finite doubles.
_DERBY_INFINITY_REPLACEMENTS = {
    math.inf: sys.float_info.max,
    -math.inf: -sys.float_info.max,
}


@dataclass(frozen=True)
class Database:
    """JDBC configuration: URL, connection properties and maximum number of connections."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.voltmere.jdbc.*``, or None if no URL is set."""
        names = ("url", "connections", *_CONNECTION_PROPERTIES)
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None) for name in names
        }
        if not settings["url"]:
            return None
        properties = {
            name: settings[name] for name in _CONNECTION_PROPERTIES if settings[name]
        }
        return cls(
            settings["url"],
            properties,
            int(settings["connections"] or DEFAULT_CONNECTIONS),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new embedded Derby database for running jobs locally without a server."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors can't reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        folder = workspace.create_local_work_folder(spark, "database")
        properties = _DERBY_BULK_LOAD_SETTINGS | {
            "derby.stream.error.file": f"{folder}/derby.log"
        }
        for name, value in properties.items():
            spark._jvm.java.lang.System.setProperty(name, str(value))
        return cls(f"jdbc:derby:{folder}/telemetry;create=true", connections=2)

    @property
    def is_derby(self) -> bool:
        """Whether this is a Derby database, which can't index CLOBs or store infinities."""
        return self.url.startswith("jdbc:derby:")


def jdbc_replace(
    df: DataFrame,
    database: Database,
    table: str,
    batch_size: int = DIMENSION_BATCH_SIZE,
) -> None:
    """Drop and recreate ``table``, then load ``df``. NaN is stored as null."""
    _build_writer(df, database, table, batch_size).mode("overwrite").save()


def jdbc_create_empty(
    df: DataFrame,
    database: Database,
    table: str,
    indexed_text_column: str | None = None,
) -> None:
    """Replace ``table`` with an empty table that has the schema of ``df``.

    ``indexed_text_column`` names a string column that will be indexed. Derby stores strings as
    CLOB, which it can't index, so on Derby that column is declared VARCHAR.
    """
    writer = _build_writer(df.limit(0), database, table, FACT_BATCH_SIZE).mode(
        "overwrite"
    )
    if indexed_text_column and database.is_derby:
        column_ddl = f"{indexed_text_column} VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
        writer = writer.option("createTableColumnTypes", column_ddl)
    writer.save()


def jdbc_append(
    df: DataFrame,
    database: Database,
    table: str,
    indexed_text_column: str | None = None,
    batch_size: int = FACT_BATCH_SIZE,
) -> None:
    """Append ``df`` to a table created by :func:`jdbc_create_empty`. NaN is stored as null.

    Each task inserts its rows in batches within one transaction, so a failed task is rolled back.
    """
    split_dfs = [df]
    if indexed_text_column and database.is_derby:
        # Derby rejects Spark's null for a VARCHAR column, but defaults an omitted column to null.
        is_null = F.col(indexed_text_column).isNull()
        split_dfs = [df.filter(~is_null), df.filter(is_null).drop(indexed_text_column)]
    for split_df in split_dfs:
        _build_writer(split_df, database, table, batch_size).mode("append").save()


def jdbc_read(
    spark: SparkSession, database: Database, table: str, partition_column: str = "id"
) -> DataFrame:
    """Read a table in parallel, range-partitioned on the integer ``partition_column``."""
    reader = spark.read.format("jdbc").options(
        url=database.url,
        dbtable=table,
        fetchsize=FACT_BATCH_SIZE,
        preferTimestampNTZ=True,
        # Filter in Spark, since databases differ in how they compare case and trailing spaces.
        pushDownPredicate=False,
        **database.properties,
    )
    lower_bound, upper_bound = _fetch_first_row(
        spark,
        database,
        f'SELECT MIN("{partition_column}"), MAX("{partition_column}") FROM {table}',
    )
    if lower_bound is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=database.connections,
        )
    df = reader.load()
    if database.is_derby:
        sentinel_to_infinity = {
            sentinel: value for value, sentinel in _DERBY_INFINITY_REPLACEMENTS.items()
        }
        df = df.replace(sentinel_to_infinity, subset=_get_float_columns(df))
    return df


def jdbc_row_count(spark: SparkSession, database: Database, table: str) -> int:
    """Return the row count of ``table``, computed in the database."""
    return int(_fetch_first_row(spark, database, f"SELECT COUNT(*) FROM {table}")[0])


def jdbc_indexes(
    spark: SparkSession, database: Database, table: str
) -> list[tuple[str, ...]]:
    """Return the columns of each index on ``table``."""
    indexes: dict[str, tuple[str, ...]] = {}
    with _open_statement(spark, database) as statement:
        metadata = statement.getConnection().getMetaData()
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        result_set = metadata.getIndexInfo(None, None, stored_name, False, True)
        while result_set.next():
            name = result_set.getString("INDEX_NAME")
            indexes[name] = (
                *indexes.get(name, ()),
                result_set.getString("COLUMN_NAME"),
            )
    return list(indexes.values())


def jdbc_ensure_index(
    spark: SparkSession, database: Database, table: str, columns: Sequence[str]
) -> None:
    """Create an index on ``columns`` of ``table`` if one doesn't already exist."""
    if tuple(columns) in jdbc_indexes(spark, database, table):
        return
    quoted_columns = ", ".join(f'"{name}"' for name in columns)
    with _open_statement(spark, database) as statement:
        statement.execute(
            f"CREATE INDEX {table}_by_{'_'.join(columns)} ON {table} ({quoted_columns})"
        )


def _build_writer(
    df: DataFrame, database: Database, table: str, batch_size: int
) -> DataFrameWriter:
    sanitized_df = df.withColumns(
        {name: nan_to_null(F.col(name)) for name in _get_float_columns(df)}
    )
    if database.is_derby:
        sanitized_df = sanitized_df.replace(
            _DERBY_INFINITY_REPLACEMENTS, subset=_get_float_columns(df)
        )
    return sanitized_df.write.format("jdbc").options(
        url=database.url,
        dbtable=table,
        batchsize=batch_size,
        numPartitions=database.connections,
        **database.properties,
    )


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in FLOATING_TYPES]


def _fetch_first_row(
    spark: SparkSession, database: Database, query: str
) -> list[str | None]:
    with _open_statement(spark, database) as statement:
        result_set = statement.executeQuery(query)
        result_set.next()
        return [
            result_set.getString(i + 1)
            for i in range(result_set.getMetaData().getColumnCount())
        ]


@contextmanager
def _open_statement(spark: SparkSession, database: Database) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    with closing(connection), closing(connection.createStatement()) as statement:
        yield statement
