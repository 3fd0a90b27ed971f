"""Streaming health metrics for geocoding providers, computed from their response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.operators.gazetteer import parse_responses
from gridledger.storage.workspace import Workspace
from gridledger.streaming.arrivals import write_snapshots

HOURLY_HEALTH_TABLE = "provider_hourly_health"


def monitor_providers(workspace: Workspace, responses: DataFrame) -> DataStreamWriter:
    """Maintain a table of call, failure and hit counts per provider and UTC hour.

    Responses are deduplicated by ``response_id``. There is no watermark, so late data is always
    counted in its event-time window.
    """
    calls = parse_responses(responses).select(
        "response_id",
        "provider",
        "requested_at",
        (~F.col("http_status").eqNullSafe(200)).alias("failed"),
        F.isnotnull("latitude").alias("hit"),
    )
    hourly_groups = calls.dropDuplicates(["response_id"]).groupBy(
        "provider", F.window("requested_at", "1 hour")["start"].alias("hour_start")
    )
    health_metrics = hourly_groups.agg(
        F.count("*").alias("call_count"),
        F.count_if("failed").alias("failed_count"),
        F.count_if("hit").alias("hit_count"),
        (F.count_if("hit") / F.count("*")).alias("hit_rate"),
    )
    return write_snapshots(workspace, HOURLY_HEALTH_TABLE, health_metrics)
