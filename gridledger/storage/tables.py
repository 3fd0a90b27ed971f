"""Parquet tables with overwrite and append operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from gridledger.storage import files
from gridledger.storage.scratch import COMPACT_CODEC


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a sidecar schema file, so it can be read even when empty.

    Every write returns the updated table. Setting ``compact`` reduces disk usage at the cost of
    slightly slower writes.
    """

    spark: SparkSession
    folder: str
    partition_by: tuple[str, ...] = ()
    compact: bool = False

    def exists(self) -> bool:
        """Return whether the initial write has been committed."""
        return files.is_committed(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        schema = files.read_committed_schema(self.spark, self.folder)
        df = self.spark.read.schema(schema).parquet(self.folder)
        return df if df.columns == schema.names else df.select(*schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, discarding any partial output from an uncommitted initial write."""
        return self._write(df, "append") if self.exists() else self.replace(df)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Append only rows whose key is not already in the table, making the load idempotent.

        ``among`` filters the existing rows checked for those keys, enabling partition pruning.
        """
        if self.exists():
            existing_df = self.read() if among is None else self.read().filter(among)
            df = df.join(existing_df, list(keys), "anti").select(*df.columns)
        return self.append(df)

    def _write(self, df: DataFrame, mode: str, **options: str) -> DataFrame:
        files.require_replaceable(self.spark, self.folder)
        writer = df.write.mode(mode).options(**options)
        codec = COMPACT_CODEC if self.compact else None
        writer.parquet(
            self.folder, partitionBy=list(self.partition_by) or None, compression=codec
        )
        if not self.exists():
            files.seal(self.spark, self.folder, df.schema, self.partition_by)
        return self.read()
