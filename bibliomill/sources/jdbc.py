"""JDBC export of tables to a relational database, for BI tools that do not read files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def copy_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    schema: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Create and load the tables, in the given order, in a database schema where they do not exist yet.

    JDBC writes are not transactional across tables. Load a fresh schema and then point the BI tool at it; an existing
    table raises an error and is never dropped. The JDBC driver jar must be on Spark's classpath.
    """
    jdbc_properties = {
        "batchsize": "10000",
        "numPartitions": str(max_connections),
        **(properties or {}),
    }
    for name, df in tables.items():
        df.write.jdbc(
            url, f"{schema}.{name}", mode="errorifexists", properties=jdbc_properties
        )
