"""End-to-end tests for the main jobs, through the Python API and the CLI."""

import csv
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from gridledger import cli
from gridledger.operators import facts, geocoding, panel, views
from gridledger.periods import DEFAULT_YEARS, YearRange, select_years, selected_years
from gridledger.plans import full_run, outputs, staging, warehouse
from gridledger.plans.full_run import Progress, RunInputs, run_all
from gridledger.plans.refresh import publish_edition
from gridledger.plans.reports import DataCheckError
from gridledger.queries import incremental, jobs
from gridledger.queries.catalog import all_queries
from gridledger.sources.tables import default_state_codes
from gridledger.storage import files
from gridledger.storage.workspace import Workspace
from tests.builders import make_df, raw
from tests.support import assert_same_table, expected_rows, collect_sorted_rows


def modification_times(*folders: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in folder.rglob("*")
    }


def test_integration_builds_expected_panel_from_source_files(
    spark, data_dir, file_lines
):
    expected = expected_rows(file_lines.data_dir, "integrated_state_year")
    assert_same_table(jobs.integrate_sources(spark, data_dir).toArrow(), expected)


def test_full_run_builds_expected_emissions_map_from_source_files(
    spark, data_dir, file_lines
):
    expected = expected_rows(file_lines.data_dir, views.FACILITY_EMISSIONS_MAP)
    assert_same_table(jobs.raw_files_to_warehouse(spark, data_dir).toArrow(), expected)


def test_incremental_refresh_matches_full_run_except_for_ids(
    spark, data_dir, file_lines
):
    refreshed = incremental.refresh_warehouse(spark, data_dir).toArrow()
    expected = expected_rows(file_lines.data_dir, views.FACILITY_EMISSIONS_MAP).drop(
        "nger_row_id"
    )
    assert_same_table(refreshed.select(expected.column_names), expected)
    assert len(refreshed["nger_row_id"].unique()) == len(refreshed)
    assert set(refreshed["is_new"].to_pylist()) == {False, True}


def test_resume_after_crash_skips_completed_stages(
    spark, data_dir, file_lines, tmp_path, monkeypatch
):
    original_seal = files.seal

    def fail_on_geocoded_export(session, folder, *args):
        if folder.endswith(outputs.GEOCODED_EXPORT):
            raise OSError("the job died")
        original_seal(session, folder, *args)

    command = ["run", "--resume", "--data-dir", data_dir, "--output-dir", str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(files, "seal", fail_on_geocoded_export)
        cli.main([*command, "--database", "crashed"])
    assert list((tmp_path / "processed" / outputs.GEOCODED_EXPORT).glob("*.csv"))
    completed_dirs = (
        tmp_path / "databases/integrated",
        tmp_path / "processed" / outputs.STATIONS.export,
    )
    mtimes_before = modification_times(*completed_dirs)

    assert cli.main([*command, "--database", "resumed"]) == 0
    assert modification_times(*completed_dirs) == mtimes_before
    assert spark.catalog.tableExists("resumed.nger_facilities")
    assert_same_table(
        spark.table(f"resumed_warehouse.{views.FACILITY_EMISSIONS_MAP}").toArrow(),
        expected_rows(file_lines.data_dir, views.FACILITY_EMISSIONS_MAP),
    )


def test_cli_runs_jobs_individually_from_raw_dir(spark, data_dir, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    raw_dir.mkdir()
    header = (
        "Reporting entity,Facility name,State,Primary fuel,Total emissions (t CO2-e)\n"
    )
    (raw_dir / "nger_electricity_2030-31.csv").write_text(
        f"{header}B,Mill,WA,Gas,5\nA,Dam,SA,,2"
    )
    (raw_dir / "nger_electricity_2020-21.csv").write_text(f"{header}A,Dam,SA,Hydro,9")

    common_args = ["--output-dir", str(output_dir), "--database", "downloads"]
    integrate_args = [
        "--raw-dir",
        str(raw_dir),
        "--start-year",
        "2030",
        "--end-year",
        "2031",
    ]
    for command in (
        ["integrate", *integrate_args],
        ["integrate", *integrate_args],
        ["geocode", "--data-dir", data_dir],
        ["build-warehouse"],
    ):
        assert cli.main([*command, *common_args]) == 0

    (part_file,) = (output_dir / "processed" / outputs.FACILITIES.export).glob("*.csv")
    assert [
        row["state"] for row in csv.DictReader(part_file.read_text().splitlines())
    ] == ["SA", "WA"]
    dashboard = spark.table(f"downloads_warehouse.{views.STATE_YEAR_DASHBOARD}")
    assert collect_sorted_rows(
        dashboard, "state", "reporting_period", "total_emissions_t_co2_e"
    ) == [
        ("SA", "2030-31", 2.0),
        ("WA", "2030-31", 5.0),
    ]

    statement = (
        f"SELECT facility_name FROM {views.FACILITY_EMISSIONS_MAP} WHERE state = 'WA'"
    )
    assert (
        cli.main(
            ["sql", statement, "--output-dir", str(output_dir), "--database", "later"]
        )
        == 0
    )
    assert "Mill" in capsys.readouterr().out


def test_pipeline_runs_with_known_locations_from_raw_or_plain_csv(
    spark, tmp_path, monkeypatch
):
    attach_spy = Mock(wraps=geocoding.attach_coordinates)
    monkeypatch.setattr(geocoding, "attach_coordinates", attach_spy)
    raw_dir = tmp_path / "raw"
    locations_path = tmp_path / "known.csv"
    raw_dir.mkdir()
    (raw_dir / "nger_electricity_2020-21.csv").write_text(
        'Reporting entity,Facility name,State,Primary fuel\nA,"Mill, East",WA,Gas\nA,Dam,SA,Hydro'
    )
    locations_path.write_text(
        "year,state,facility_name,longitude,latitude\n"
        '2019,wa,"Mill, East",116.5,-32\n2020,WA,"Mill, East",116.5,-32\n2020,SA,Dam,,\n'
    )
    input_args = ["--raw-dir", str(raw_dir), "--known-locations", str(locations_path)]
    common_args = ["--output-dir", str(tmp_path / "out"), "--database", "bare"]
    assert cli.main(["run", *input_args, *common_args]) == 0
    emissions_map = spark.table(f"bare_warehouse.{views.FACILITY_EMISSIONS_MAP}")
    assert collect_sorted_rows(
        emissions_map, "facility_name", "latitude", "longitude"
    ) == [
        ("Dam", None, None),
        ("Mill, East", -32.0, 116.5),
    ]
    (attach_call,) = attach_spy.call_args_list
    assert all(path.endswith(".parquet") for path in attach_call.args[0].inputFiles())
    output_workspace = Workspace(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(output_workspace.table("geocode_failures").read()) == [
        ("Dam", "SA")
    ]
    latitude_columns = (
        output_workspace.table("snapshot_columns")
        .read()
        .filter("column_name = 'latitude'")
    )
    assert collect_sorted_rows(latitude_columns, "table_name") == [
        (outputs.CONSOLIDATED.table,)
    ]

    csv_dir = tmp_path / "plain"
    csv_dir.mkdir()
    for output in outputs.INTEGRATION_OUTPUTS.values():
        (part_file,) = (tmp_path / "out/processed" / output.export).glob("*.csv")
        (csv_dir / f"{output.export}.csv").write_bytes(part_file.read_bytes())
    common_args = [
        "--csv-dir",
        str(csv_dir),
        "--output-dir",
        str(tmp_path / "next"),
        "--database",
        "next",
    ]
    assert (
        cli.main(["geocode", "--known-locations", str(locations_path), *common_args])
        == 0
    )
    assert cli.main(["build-warehouse", *common_args]) == 0
    map_from_csv = spark.table(f"next_warehouse.{views.FACILITY_EMISSIONS_MAP}")
    assert collect_sorted_rows(map_from_csv) == collect_sorted_rows(emissions_map)


@pytest.mark.parametrize(
    ("recorded", "whole", "options", "expected"),
    [
        (3, 3, {"resume": True}, []),
        (1, 3, {"resume": True}, ["geocoding", "warehouse"]),
        (3, 1, {"resume": True}, ["geocoding", "warehouse"]),
        (3, 3, {"resume": True, "years": YearRange(2015, 2016)}, list(full_run.STAGES)),
        (3, 3, {"resume": True, "changed": "source_files"}, list(full_run.STAGES)),
        (
            3,
            3,
            {"resume": True, "changed": "geocode_responses"},
            ["geocoding", "warehouse"],
        ),
        (3, 3, {}, list(full_run.STAGES)),
        (3, 3, {"until": "integration"}, ["integration"]),
    ],
)
def test_resume_skips_only_recorded_and_published_stages(
    workspace, data_dir, monkeypatch, recorded, whole, options, expected
):
    for position, (name, job) in enumerate(full_run.STAGES.items()):
        monkeypatch.setattr(job, f"run_{name}", lambda *_: None)
        monkeypatch.setattr(job, "attach", lambda _: None)
        monkeypatch.setattr(
            job, "is_published", lambda _, published=position < whole: published
        )
    inputs = RunInputs.read(workspace.spark, data_dir)
    options = dict(options)
    Progress.of(workspace, inputs, DEFAULT_YEARS).save(list(full_run.STAGES)[:recorded])
    if changed_input := options.pop("changed", None):
        inputs = replace(
            inputs, **{changed_input: getattr(inputs, changed_input).limit(1)}
        )
    assert run_all(workspace, inputs, **options) == expected


def test_refresh_keeps_ids_stable_and_retains_last_edition_on_failure(
    spark, workspace, monkeypatch
):
    def make_inputs(*contents):
        header = "Reporting entity,Facility name,State,Primary fuel\n"
        source_files = [
            {"reporting_year_start": year, "file_bytes": (header + lines).encode()}
            for year, lines in contents
        ]
        empty_geocode_inputs = (
            raw(spark, name) for name in ("geocode_cache", "geocode_responses")
        )
        states = default_state_codes(spark)
        return RunInputs(
            raw(spark, "source_files", *source_files), *empty_geocode_inputs, states
        )

    def read_published_rows():
        fact, dim_facility = map(
            workspace.warehouse.read, (warehouse.FACILITY_FACT, "dim_facility")
        )
        id_columns = ("nger_row_id", "facility_id", "reporting_entity_id")
        return collect_sorted_rows(
            fact.join(dim_facility, "facility_id"), *id_columns, "facility_name"
        )

    initial_file = (2020, "M,Mill,WA,Gas")
    updated_inputs = make_inputs(
        initial_file,
        (2022, "M,MILL,WA,Gas"),
        (2015, "A,Dam,SA,Hydro"),
        (2016, '"cut short'),
    )
    publish_edition(workspace, make_inputs(initial_file))
    with monkeypatch.context() as patch, pytest.raises(
        DataCheckError, match="3 rows into 0"
    ):
        patch.setattr(panel, "consolidated_facility_year", lambda df, *_: df.limit(0))
        publish_edition(workspace, updated_inputs)
    assert read_published_rows() == [(1, 1, 1, "Mill")]

    edition = publish_edition(workspace, updated_inputs)
    assert read_published_rows() == [
        (1, 1, 1, "MILL"),
        (2, 2, 2, "Dam"),
        (3, 1, 1, "MILL"),
    ]
    assert collect_sorted_rows(edition.table("refused_files").read(), "file_id") == [
        (4,)
    ]
    assert publish_edition(workspace, updated_inputs).folder == edition.folder


def test_warehouse_error_lists_all_missing_inputs(spark, workspace):
    present, *missing = staging.EXPORTS.values()
    workspace.export(present).write(spark.range(1))
    with pytest.raises(FileNotFoundError) as exc_info:
        warehouse.run_warehouse(workspace)
    assert [
        line.rsplit("/", 1)[1] for line in str(exc_info.value).splitlines()[1:]
    ] == missing


def test_finds_orphaned_foreign_keys(spark):
    fact = make_df(spark, "state_id bigint, facility_id bigint", [(1, 2), (2, 1)])
    dim_state, dim_facility = (
        make_df(spark, f"{name} bigint", [(1,)]) for name in fact.columns
    )
    assert collect_sorted_rows(facts.dangling_ids(fact, dim_state, dim_facility)) == [
        ("facility_id", 2),
        ("state_id", 2),
    ]


def test_query_command_writes_result_and_logs_row_count(
    spark, data_dir, tmp_path, caplog
):
    command = [
        "query",
        "fuel_family",
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path),
    ]
    assert cli.main(command) == 0
    stored = Workspace(spark, str(tmp_path)).table("fuel_family").read()
    assert_same_table(stored.toArrow(), expected_rows(data_dir, "fuel_family"))
    assert "row_count=" in caplog.text


def test_query_command_accepts_year_range(spark, data_dir, tmp_path):
    name = "state_year_totals"
    dir_args = ["--data-dir", data_dir, "--output-dir", str(tmp_path)]
    assert (
        cli.main(
            ["query", name, *dir_args, "--start-year", "2022", "--end-year", "2025"]
        )
        == 0
    )
    periods = (
        Workspace(spark, str(tmp_path)).table(name).read().select("reporting_period")
    )
    assert collect_sorted_rows(periods.distinct()) == [
        ("2022-23",),
        ("2023-24",),
        ("2024-25",),
    ]
    assert selected_years() == DEFAULT_YEARS


@pytest.mark.parametrize(
    "name",
    [
        "cumulative_capacity",
        "indicator_gap_fill",
        "indicator_revisions",
        "ingest_measure_files",
    ],
)
def test_queries_cover_selected_years(spark, data_dir, name):
    with select_years(YearRange(2018, 2020)):
        result = all_queries()[name](spark, data_dir)
    assert collect_sorted_rows(result.select("abs_reference_year").distinct()) == [
        (2019,),
        (2020,),
    ]


def test_years_without_indicator_columns_report_no_indicator_parse_failures(
    spark, data_dir
):
    with select_years(YearRange(2040, 2042)):
        failures = all_queries()["unreadable_cells"](spark, data_dir)
    assert {row.table_name for row in failures.collect()} == {
        "facility_reports",
        "station_register",
    }


def test_cli_fails_cleanly_on_missing_inputs_or_invalid_args(spark, tmp_path, capsys):
    query_without_tables = ["query", "fuel_family", "--data-dir", str(tmp_path)]
    for command in (
        ["build-warehouse"],
        ["integrate"],
        ["sql", "SELECT 1"],
        query_without_tables,
    ):
        assert cli.main([*command, "--output-dir", str(tmp_path)]) == 1
    with pytest.raises(SystemExit):
        cli.main(["acquire", "--output-dir", str(tmp_path), "--end-year", "2014"])
    assert "must be after the start year" in capsys.readouterr().err
