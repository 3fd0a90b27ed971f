"""A catalog database of Parquet tables and SQL views."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gridledger.primitives.concurrency import map_concurrently
from gridledger.storage import files
from gridledger.storage.tables import Table


class Database:
    """Tables stored under one directory and queryable as ``<name>.<table>``.

    The tables are external, so their data is independent of the catalog. A later session can
    re-register them with :meth:`attach`, with or without a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(
                f"a database name may hold only letters, digits and '_': {name!r}"
            )
        self.spark = spark
        self.name = name
        self.folder = folder

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{table}`"

    def holds(self, tables: Iterable[str]) -> bool:
        """Return whether all the given tables have been committed to storage."""
        return all(self._stored(table).exists() for table in tables)

    def read(self, table: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualified(table))

    def attach(self, table: str) -> DataFrame:
        """Register a stored table in the session catalog and return it as a DataFrame.

        Fails if a managed table has the same name, since dropping it would delete its data.
        """
        spark = self.spark
        name = self.qualified(table)
        folder = self._stored(table).folder
        columns_ddl = files.read_committed_schema(spark, folder).toNullable().toDDL()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {{folder}}",
            folder=self.folder,
        )
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"will not replace {name}, which the catalog itself manages"
                )
            spark.sql(f"DROP TABLE {name}")

        partition_by = ", ".join(files.read_partition_columns(spark, folder))
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        create_sql = f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {{folder}}"
        spark.sql(create_sql, folder=folder)
        if partition_by:
            spark.catalog.recoverPartitions(name)
        return self.read(table)

    def attach_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Register multiple stored tables and return their DataFrames by name."""
        return {table: self.attach(table) for table in tables}

    def replace(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Create or replace a table and read it back, with partition columns last."""
        self._stored(table, *partition_by).replace(df)
        return self.attach(table)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace multiple independent tables concurrently."""
        return map_concurrently(
            self.spark, dfs, lambda table: self.replace(table, dfs[table])
        )

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)

    def _stored(self, table: str, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.folder}/{table}", partition_by, compact=True)
