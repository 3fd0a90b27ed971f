"""Streaming ingestion of facility files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.columns import EMISSIONS
from gridledger.functions.numbers import sum_columns
from gridledger.operators.cleaning import clean_facilities
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.primitives.concurrency import map_concurrently
from gridledger.primitives.joins import union_by_name
from gridledger.sources.datasets import FACILITIES
from gridledger.sources.delivery import OK, Delivery, select_files_to_load
from gridledger.storage.workspace import Workspace
from gridledger.streaming.arrivals import append_batch, for_each_batch, read_appended

FACILITIES_TABLE = "streamed_facilities"
LOADED_FILES_TABLE = "streamed_files"
QUARANTINE_TABLE = "streamed_refused_files"


def load_facility_files(
    workspace: Workspace, files: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataStreamWriter:
    """Validate incoming files, append the rows of valid files and quarantine the rest."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.parse(batch_df, years)
        dfs_by_table = {
            FACILITIES_TABLE: clean_facilities(delivery.facility_lines()),
            LOADED_FILES_TABLE: delivery.verdicts().filter(F.col("status") == OK),
            QUARANTINE_TABLE: delivery.refused(),
        }
        map_concurrently(
            workspace.spark,
            dfs_by_table,
            lambda table: append_batch(workspace, table, dfs_by_table[table], batch_id),
        )

    return for_each_batch(
        workspace,
        FACILITIES_TABLE,
        select_files_to_load(files, years, FACILITIES),
        load_batch,
    )


def load_summary(workspace: Workspace) -> DataFrame:
    """Return the status, loaded row count and total emissions for each file processed so far."""
    files_df = union_by_name(
        read_appended(workspace, table)
        for table in (LOADED_FILES_TABLE, QUARANTINE_TABLE)
    )
    totals_df = (
        read_appended(workspace, FACILITIES_TABLE)
        .groupBy("file_id")
        .agg(F.count("*").alias("row_count"), *sum_columns(EMISSIONS))
    )
    summary_df = files_df.select("file_id", "status").join(totals_df, "file_id", "left")
    return summary_df.fillna(0, ["row_count", EMISSIONS])
