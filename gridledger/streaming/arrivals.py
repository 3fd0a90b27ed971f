"""Stream files from a landing directory and write micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.session import for_streaming
from gridledger.sources.tables import SCHEMAS
from gridledger.storage.scratch import scratch_scope
from gridledger.storage.workspace import Workspace

BATCH_ID = "batch_id"


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from a landing directory using the input table's declared schema."""
    reader = for_streaming(spark).readStream.schema(SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(folder)


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, checkpointing in the workspace under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", workspace.progress_path(name)
    )
    return writer.foreachBatch(process_batch)


def append_batch(
    workspace: Workspace, table: str, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently append a micro-batch to a table and return its stored rows.

    Each batch is written to its own partition. After a failure, Spark retries the batch with the
    same ID, overwriting any partial output from the previous attempt.
    """
    batch_df = rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    table_df = workspace.table(table, BATCH_ID).replace_partitions(batch_df)
    return table_df.filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)


def read_appended(workspace: Workspace, table: str) -> DataFrame:
    """Read all rows written to a table by :func:`append_batch`."""
    return workspace.table(table, BATCH_ID).read().drop(BATCH_ID)


def write_snapshots(
    workspace: Workspace, table: str, agg_df: DataFrame
) -> DataStreamWriter:
    """Commit a small streaming aggregate in full as a new table version after each micro-batch."""
    target = workspace.versioned_table(table)
    writer = for_each_batch(
        workspace, table, agg_df, lambda rows, _: target.commit(rows)
    )
    return writer.outputMode("complete")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
