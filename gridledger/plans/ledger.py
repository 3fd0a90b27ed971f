"""Lazy access to every dataset derived from a directory of input tables."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridledger.columns import RAW_FACILITY_KEY
from gridledger.operators import (
    cleaning,
    gazetteer,
    geocoding,
    indicators,
    matching,
    panel,
    reviews,
)
from gridledger.periods import YearRange, selected_years
from gridledger.sources.tables import read_table


@dataclass(frozen=True)
class Ledger:
    """The derived datasets as DataFrames, with each query plan built on first access.

    Only the input tables that a dataset needs are read.
    """

    spark: SparkSession
    data_dir: str
    years: YearRange = field(default_factory=selected_years)

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, table_name)

    @cached_property
    def facility_lines(self) -> DataFrame:
        """Raw facility-level report rows within the year range."""
        return cleaning.facility_lines(self.raw("facility_reports"), self.years)

    @cached_property
    def facilities(self) -> DataFrame:
        """Cleaned facility rows with ``landed_at``. Row ids are not assigned, avoiding a shuffle."""
        return cleaning.clean_facilities(self.facility_lines)

    @cached_property
    def numbered_facilities(self) -> DataFrame:
        """Cleaned facility rows in the published schema, with ``nger_row_id``."""
        lines = self.facility_lines.drop("landed_at")
        return cleaning.clean_facilities(cleaning.add_facility_row_ids(lines))

    @cached_property
    def stations(self) -> DataFrame:
        """Cleaned station register rows."""
        return cleaning.clean_stations(self.raw("station_register"))

    @cached_property
    def measures(self) -> DataFrame:
        """Headline indicators, one row per source line and year."""
        return cleaning.clean_measures(self.raw("state_measures"), self.years)

    @cached_property
    def coverage(self) -> DataFrame:
        """Coverage of the year range for each headline indicator."""
        return indicators.compute_measure_coverage(self.measures, self.years)

    @cached_property
    def state_years(self) -> DataFrame:
        """The state-year panel."""
        return panel.integrated_state_year(
            self.facilities, self.stations, self.measures, self.years
        )

    @cached_property
    def station_index(self) -> DataFrame:
        """The preferred station for each match key."""
        return matching.station_index(self.stations)

    @cached_property
    def links(self) -> DataFrame:
        """Cleaned facility rows with their station match."""
        return matching.link_facilities(self.facilities, self.station_index)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The latest manual review verdict for each facility-station pair."""
        return reviews.get_latest_verdicts(self.raw("match_reviews"))

    @cached_property
    def consolidated(self) -> DataFrame:
        """Facility rows with row ids, station matches and state indicators."""
        return panel.consolidated_facility_year(
            self.numbered_facilities, self.stations, self.measures
        )

    @cached_property
    def address_queries(self) -> DataFrame:
        """Ranked address queries for each distinct facility."""
        return geocoding.address_queries(self.facilities, self.raw("state_codes"))

    @cached_property
    def gazetteer(self) -> DataFrame:
        """The geocode cache merged with the logged geocoder responses."""
        return gazetteer.merge_cache(
            self.raw("geocode_cache"), self.raw("geocode_responses")
        )

    @cached_property
    def locations(self) -> DataFrame:
        """Coordinates for each distinct facility."""
        return geocoding.resolve_locations(self.address_queries, self.gazetteer)

    @cached_property
    def locations_within_state(self) -> DataFrame:
        """Coordinates for each distinct facility, excluding geocoder results outside its state."""
        states = self.raw("state_codes")
        return geocoding.resolve_within_state(
            self.address_queries, self.gazetteer, states
        )

    @cached_property
    def located_links(self) -> DataFrame:
        """Cleaned facility rows with their station match and coordinates."""
        return self.with_coordinates(self.links)

    @cached_property
    def geocoded(self) -> DataFrame:
        """The consolidated rows with their coordinates."""
        return panel.consolidated_facility_year(
            self.numbered_facilities,
            self.stations,
            self.measures,
            lambda names: geocoding.attach_coordinates(
                names, self.locations, salted=False
            ),
        )

    def with_coordinates(self, facility_years: DataFrame) -> DataFrame:
        """Add coordinates to any dataset that has one row per cleaned facility row."""
        raw_facility_keys = self.facilities.select(*RAW_FACILITY_KEY)
        return geocoding.attach_coordinates(
            facility_years, self.locations, raw_facility_keys
        )
