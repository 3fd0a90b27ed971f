"""Discovery of a run's source files and their download URLs from crawled pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.periods import DEFAULT_YEARS, YearRange, period_label
from gridledger.primitives.grouping import last_per_key
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.tasks import ensure_min_partitions
from gridledger.sources import datasets
from gridledger.sources.anchors import extract_anchors
from gridledger.storage.scratch import materialize

NO_PERIOD_PAGE = "no_period_page"
NO_DOCUMENT_LINK = "no_document_link"
PRESENT = "present"
TO_FETCH = "to_fetch"

# Matches the anchor text of a period page link, capturing the start year and the next two digits.
_PERIOD_LINK_PATTERN = (
    r"(?i)Electricity sector emissions and generation(?: data)? (\d{4})\D+(\d{2})"
)
_DOCUMENT_FOLDER = "/document/"


def filter_fetched_pages(pages: DataFrame) -> DataFrame:
    """Return the successfully fetched pages, partitioned for parallel parsing."""
    return ensure_min_partitions(pages.filter(F.col("http_status") == 200), "page_id")


def find_period_links(anchors: DataFrame) -> DataFrame:
    """Return the last link to each reporting period on each page."""
    start, end = (
        F.regexp_extract("anchor_text", _PERIOD_LINK_PATTERN, group) for group in (1, 2)
    )
    links = anchors.filter((F.col("href") != "") & (start != "")).select(
        "page_id", F.concat_ws("-", start, end).alias("reporting_period"), "link", "pos"
    )
    return last_per_key(links, ["page_id", "reporting_period"], ["pos"]).drop("pos")


def find_document_links(anchors: DataFrame) -> DataFrame:
    """Return each page's last CSV document link, falling back to its last workbook link.

    The format is inferred from the anchor text because document URLs have no file extension.
    """
    text = F.lower("anchor_text")
    extension = F.when(text.contains("csv"), ".csv").when(text.contains("xls"), ".xlsx")
    candidates = anchors.filter(
        F.col("href").contains(_DOCUMENT_FOLDER) & extension.isNotNull()
    )
    candidates = candidates.select(
        "page_id", "link", extension.alias("extension"), "pos"
    )
    return last_per_key(
        candidates, ["page_id"], [F.col("extension") == ".csv", "pos"]
    ).drop("pos")


def build_source_manifest(
    portals: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    states: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """List every file expected from each portal, with its URL, name and ``status``.

    A portal supplies one facility file per period, one register and one indicator file per state.
    """
    expected = union_by_name(
        [
            _list_facility_files(portals, pages, years),
            _list_register_files(portals),
            _list_measure_files(portals, states),
        ]
    )
    landed = (
        files.filter(F.length("file_bytes") > 0)
        .select("portal_id", "file_name")
        .distinct()
    )
    landed = landed.withColumn("presence", F.lit(PRESENT))
    status = F.coalesce("problem", "presence", F.lit(TO_FETCH)).alias("status")
    return lookup_join(expected, landed, ["portal_id", "file_name"]).select(
        "portal_id", "dataset", "item", "url", "file_name", status
    )


def _list_facility_files(
    portals: DataFrame, pages: DataFrame, years: YearRange
) -> DataFrame:
    """List facility files by following links from each portal's index through its period pages."""
    fetched_pages = filter_fetched_pages(pages)
    fetches = fetched_pages.select("url", "page_id", "fetched_at")
    latest_fetches = last_per_key(fetches, ["url"], ["fetched_at", "page_id"]).select(
        F.col("url").alias("link"), "page_id"
    )
    anchors = materialize(
        extract_anchors(fetched_pages.join(latest_fetches, "page_id", "semi"))
    )

    def follow_link(df: DataFrame) -> DataFrame:
        return lookup_join(df.drop("page_id"), latest_fetches, ["link"]).drop("link")

    labels = F.transform(F.lit(list(years.start_years)), period_label)
    periods = portals.select(
        "portal_id",
        F.col("index_url").alias("link"),
        F.explode(labels).alias("reporting_period"),
    )
    period_links = lookup_join(
        follow_link(periods),
        find_period_links(anchors),
        ["page_id", "reporting_period"],
    )
    document_links = lookup_join(
        follow_link(period_links), find_document_links(anchors), ["page_id"]
    )

    file_name = F.concat(
        F.lit(datasets.FACILITY_FILE_PREFIX), "reporting_period", "extension"
    )
    error_status = F.when(F.isnull("page_id"), NO_PERIOD_PAGE).when(
        F.isnull("link"), NO_DOCUMENT_LINK
    )
    return document_links.select(
        *_manifest_entry_columns(
            datasets.FACILITIES, F.col("reporting_period"), F.col("link"), file_name
        ),
        error_status.alias("problem"),
    )


def _list_register_files(portals: DataFrame) -> DataFrame:
    file_name = F.lit(datasets.REGISTER_FILE_NAME)
    return portals.select(
        *_manifest_entry_columns(
            datasets.STATIONS, F.lit("register"), F.col("register_url"), file_name
        )
    )


def _list_measure_files(portals: DataFrame, states: DataFrame) -> DataFrame:
    state = F.struct("state", F.col("state_number").cast("string").alias("number"))
    with_states = portals.withColumn(
        "states", states.agg(F.collect_list(state)).scalar()
    )

    url = F.format_string("%s/STE_%s.csv", "measures_base_url", "number")
    file_name = F.format_string(
        f"{datasets.MEASURE_FILE_PREFIX}%s_%s.csv", "number", F.lower("state")
    )
    return with_states.select(
        "portal_id", "measures_base_url", F.inline("states")
    ).select(
        *_manifest_entry_columns(datasets.MEASURES, F.col("state"), url, file_name)
    )


def _manifest_entry_columns(
    dataset: str, item: Column, url: Column, file_name: Column
) -> list[Column]:
    return [
        F.col("portal_id"),
        F.lit(dataset).alias("dataset"),
        item.alias("item"),
        url.alias("url"),
        file_name.alias("file_name"),
    ]
