"""Acquisition job: build the list of files to download from crawled pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.plans.reports import write_report
from gridledger.sources import discovery
from gridledger.storage.workspace import Workspace


def run_acquisition(
    workspace: Workspace,
    portals: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    states: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Write the source manifest, fetch list and missing sources report. Return the manifest.

    Nothing is downloaded. A missing page or link does not prevent other sources from being listed.
    """
    manifest = workspace.table("source_manifest").replace(
        discovery.build_source_manifest(portals, pages, files, states, years)
    )
    status = F.col("status")
    to_fetch = manifest.filter(status == discovery.TO_FETCH)
    workspace.table("fetch_list").replace(to_fetch.drop("status"))
    missing_sources = manifest.filter(
        status.isin(discovery.NO_PERIOD_PAGE, discovery.NO_DOCUMENT_LINK)
    )
    write_report(
        workspace,
        "missing_sources",
        missing_sources.select("portal_id", "item", "status"),
    )
    return manifest
