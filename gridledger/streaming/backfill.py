"""Backfill a streaming job's state by replaying a historical table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.sources.tables import read_table
from gridledger.storage.scratch import new_scratch_path
from gridledger.storage.workspace import Workspace
from gridledger.streaming.arrivals import run_available_now, read_landing_stream

Job = Callable[[Workspace, DataFrame], DataStreamWriter]


def backfill(
    workspace: Workspace,
    job: Job,
    data_dir: str,
    table: str,
    arrival_col: str,
    num_chunks: int = 3,
) -> None:
    """Replay an input table through ``job`` in roughly equal chunks, ordered by ``arrival_col``.

    The job restarts from its checkpoint for each chunk, as it would on a scheduled run.
    """
    spark = workspace.spark
    history_df = read_table(spark, data_dir, table)
    arrival_time = F.col(arrival_col).cast("double")
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        history_df.select(F.percentile_approx(arrival_time, quantiles)).first()[0] or []
    )
    chunk_index = sum(
        ((arrival_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )

    landing_dir = new_scratch_path(spark, "landing")
    for i in range(len(boundaries) + 1):
        history_df.filter(chunk_index == i).write.mode("append").parquet(landing_dir)
        run_available_now(
            job(workspace, read_landing_stream(spark, landing_dir, table))
        )
