"""Source file discovery, parsing, validation and ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.periods import selected_years
from gridledger.plans import integration
from gridledger.plans.acquisition import run_acquisition
from gridledger.plans.reports import write_report
from gridledger.sources import anchors, datasets, discovery, layouts, records
from gridledger.sources.delivery import OTHER_CELLS, Delivery
from gridledger.sources.tables import read_table
from gridledger.storage.workspace import Workspace


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link on the fetched pages, in order, with its absolute URL and anchor text."""
    pages_df = read_table(spark, data_dir, "portal_pages")
    return anchors.extract_anchors(discovery.filter_fetched_pages(pages_df))


def period_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link from each fetched page to each reporting period's page."""
    return discovery.find_period_links(page_anchors(spark, data_dir))


def document_link_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the data file link on each fetched page, if any, preferring CSV to a workbook."""
    pages_df = discovery.filter_fetched_pages(
        read_table(spark, data_dir, "portal_pages")
    )
    document_links_df = discovery.find_document_links(anchors.extract_anchors(pages_df))
    page_links_df = pages_df.select("page_id", "url").join(
        document_links_df, "page_id", "left"
    )
    return page_links_df.withColumn("found", F.isnotnull("link"))


def acquire_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a run requires, their URLs, and which still need to be fetched."""
    table_names = ("portals", "portal_pages", "source_files", "state_codes")
    input_dfs = [read_table(spark, data_dir, name) for name in table_names]
    return run_acquisition(Workspace.temporary(spark), *input_dfs, selected_years())


def _read_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "source_files")
    return files_df.select("file_id", "dataset", "file_name", "file_bytes")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all CSV files, decoding each file with its detected encoding."""
    return records.explode_cells(
        records.scan_csv_files(_read_file_contents(spark, data_dir)), "encoding"
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells on each workbook's first sheet, and report workbooks that yield no cells."""
    files_df = _read_file_contents(spark, data_dir)
    workspace = Workspace.temporary(spark)
    cells_df = workspace.table("workbook_cells").replace(
        records.explode_cells(records.scan_workbooks(files_df))
    )
    workbooks_df = files_df.filter(records.is_workbook()).select("file_id", "file_name")
    readable_ids_df = cells_df.select("file_id").distinct()
    write_report(
        workspace,
        "unreadable_workbooks",
        workbooks_df.join(readable_ids_df, "file_id", "anti"),
    )
    return cells_df


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header cells and the column names they map to."""
    scanned_df = records.scan_files(_read_file_contents(spark, data_dir))
    return layouts.explode_headers(layouts.detect_file_layouts(scanned_df))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation result, and quarantine files that cannot be loaded."""
    files_df = read_table(spark, data_dir, "source_files")
    delivery = integration.validate_files(
        Workspace.temporary(spark), files_df, selected_years()
    )
    return delivery.verdicts()


def file_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each dataset's file layouts, with their renamed and unknown columns."""
    delivery = Delivery.parse(
        read_table(spark, data_dir, "source_files"), selected_years()
    )
    return layouts.summarize_schema_drift(delivery.files)


def _ingest(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "source_files")
    dfs_by_dataset = integration.ingest(
        Workspace.temporary(spark), files_df, dataset, years=selected_years()
    )
    return dfs_by_dataset[dataset].drop(OTHER_CELLS)


def ingest_facility_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yearly facility files of any format and layout into one clean table with row IDs."""
    return _ingest(spark, data_dir, datasets.FACILITIES)


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register files into one clean station table."""
    return _ingest(spark, data_dir, datasets.STATIONS)


def ingest_measure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state indicator files covering any range of years into one long-format table."""
    return _ingest(spark, data_dir, datasets.MEASURES)
