"""Output directory layout."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from gridledger.storage import files
from gridledger.storage.csv_export import CsvExport
from gridledger.storage.database import Database
from gridledger.storage.scratch import register_cleanup, new_scratch_path
from gridledger.storage.tables import Table
from gridledger.storage.versioned import VersionedTable

DEFAULT_DATABASE = "gridledger"


class Workspace:
    """The root directory for all job output.

    ``processed/``
        CSV exports that pass data between the main jobs. The files are gzipped if
        ``compress_exports`` is set.
    ``databases/``
        The tables of ``<database>``, ``<database>_geocoded`` and ``<database>_warehouse``.
    ``tables/``
        Reports, work lists, quarantine tables, merge targets and streaming sinks.
    ``progress/``
        Checkpoints for full runs and streaming queries.
    ``editions/``
        One nested workspace per refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = DEFAULT_DATABASE,
        compress_exports: bool = False,
    ) -> None:
        # Qualify the path, since the catalog resolves relative paths against its warehouse dir.
        fs, path = files.resolve_path(spark, folder)
        self.spark = spark
        self.compress_exports = compress_exports
        self.folder = fs.makeQualified(path).toString()
        databases_dir = f"{self.folder}/databases"
        self.integrated = Database(spark, database, f"{databases_dir}/integrated")
        self.geocoded = Database(
            spark, f"{database}_geocoded", f"{databases_dir}/geocoded"
        )
        self.warehouse = Database(
            spark, f"{database}_warehouse", f"{databases_dir}/warehouse"
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, compress_exports: bool = False
    ) -> "Workspace":
        """An empty workspace in shared scratch space, with database names of its own.

        Within a ``scratch_scope``, its databases leave the catalog when its files are removed.
        """
        database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
        workspace = cls(
            spark, new_scratch_path(spark, "workspace"), database, compress_exports
        )
        for db in (workspace.integrated, workspace.geocoded, workspace.warehouse):
            register_cleanup(
                partial(spark.sql, f"DROP DATABASE IF EXISTS `{db.name}` CASCADE")
            )
        return workspace

    def export(self, name: str) -> CsvExport:
        """Return the named CSV export."""
        return CsvExport(
            self.spark, f"{self.folder}/processed/{name}", self.compress_exports
        )

    def table(self, name: str, *partition_by: str) -> Table:
        """Return the named Parquet table."""
        return Table(self.spark, f"{self.folder}/tables/{name}", partition_by)

    def versioned_table(self, name: str, *key_cols: str) -> VersionedTable:
        """Return the named merge target. Key columns are only required for writes."""
        return VersionedTable(self.spark, f"{self.folder}/tables/{name}", key_cols)

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location for the named run or streaming query."""
        return f"{self.folder}/progress/{name}"
