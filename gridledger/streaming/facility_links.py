"""Streaming record linkage of facility reports to the station register."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridledger.operators import cleaning, matching
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.storage.workspace import Workspace
from gridledger.streaming.arrivals import append_batch, for_each_batch

LINKS_TABLE = "streamed_links"
REVIEW_QUEUE_TABLE = "streamed_review_queue"


def store_index(workspace: Workspace, stations: DataFrame) -> DataFrame:
    """Materialize the index of cleaned stations so micro-batches do not have to rebuild it."""
    return workspace.table("station_index").replace(matching.station_index(stations))


def link_arrivals(
    workspace: Workspace,
    reports: DataFrame,
    index: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataStreamWriter:
    """Append incoming rows' links to the links table and rejected candidates to the review queue.

    ``index`` is the station index returned by :func:`store_index`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links = append_batch(
            workspace, LINKS_TABLE, matching.link_facilities(batch_df, index), batch_id
        )
        append_batch(
            workspace, REVIEW_QUEUE_TABLE, matching.build_review_queue(links), batch_id
        )

    facilities = cleaning.clean_facilities(cleaning.facility_lines(reports, years))
    return for_each_batch(
        workspace,
        LINKS_TABLE,
        facilities.select("report_id", *matching.LINK_INPUT_COLUMNS),
        process_batch,
    )
