"""Reference SQL that specifies the expected results of the named queries.

Each statement is named after its query and stored in the ``sql`` folder next to the query's
module. It targets DuckDB, favors clarity over scalability, and may use the tables defined in
``common.sql``. The tests validate each Spark job against its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

COMMON_TABLES = Path(__file__).with_name("common.sql")


def spec_sql(query: Callable) -> str | None:
    """Return runnable reference SQL for ``query``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    return f"{COMMON_TABLES.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
