"""Incremental refresh of all published outputs when new raw files land.

Each refresh builds a new *edition* (a versioned set of outputs) alongside the current one, which
stays active until the new one is complete and validated. Only new files are parsed. All derived
tables are rebuilt, because a new file can change the name, station match or location of any
existing row. An edition has no other writers, so each stage reads the upstream stage's tables
while their CSV exports are still being written.
"""

from dataclasses import asdict
from functools import partial

from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.plans import geocoding, integration, warehouse
from gridledger.plans.full_run import STAGES, RunInputs
from gridledger.plans.reports import DataCheckError, log
from gridledger.primitives.concurrency import run_concurrently
from gridledger.storage import files
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace

PROCESSED_FILES_TABLE = "taken_files"

_COMPLETION_MARKER = "edition.json"


def publish_edition(
    workspace: Workspace, inputs: RunInputs, years: YearRange = DEFAULT_YEARS
) -> Workspace:
    """Publish a new edition that includes any unprocessed files, and return the active edition.

    Files are identified by ``file_id``. Existing row, facility, company and station ids are
    preserved, and new ids continue each sequence. Nothing changes if there are no new files. A
    failed refresh can be rerun.
    """
    current = get_current_edition(workspace)
    file_ids = inputs.source_files.select("file_id")
    edition_number = max(_list_edition_numbers(workspace), default=0) + 1
    edition = _get_edition_workspace(
        workspace,
        edition_number,
        f"{workspace.integrated.name}_edition_{edition_number}",
    )
    run_downstream = partial(_geocode_and_build_warehouse, edition, inputs, current)
    if current is None:
        integration.run_integration(edition, inputs.source_files, years, run_downstream)
    else:
        if files.read_json(
            workspace.spark, current.progress_path(_COMPLETION_MARKER)
        ) != asdict(years):
            raise DataCheckError(
                f"the editions in {workspace.folder} are for other years"
            )
        _attach_edition(current)
        processed_ids = current.table(PROCESSED_FILES_TABLE).read()
        new_ids = materialize(file_ids.join(processed_ids, "file_id", "anti"))
        if new_ids.isEmpty():
            log.info("no new files have landed")
            return current
        cache = current.versioned_table(geocoding.CACHE_TABLE).read()
        new_files, _ = run_concurrently(
            workspace.spark,
            lambda: materialize(inputs.source_files.join(new_ids, "file_id", "semi")),
            lambda: edition.versioned_table(geocoding.CACHE_TABLE).commit(cache),
        )
        integration.extend_integration(
            edition, current.integrated, new_files, years, run_downstream
        )
        file_ids = processed_ids.union(new_ids)

    edition.table(PROCESSED_FILES_TABLE).replace(file_ids)
    files.write_json(
        workspace.spark, edition.progress_path(_COMPLETION_MARKER), asdict(years)
    )
    return _attach_edition(
        _get_edition_workspace(workspace, edition_number, workspace.integrated.name)
    )


def get_current_edition(workspace: Workspace) -> Workspace | None:
    """The newest complete edition, under the workspace's own database names."""
    for edition_number in reversed(_list_edition_numbers(workspace)):
        edition = _get_edition_workspace(
            workspace, edition_number, workspace.integrated.name
        )
        if files.read_json(workspace.spark, edition.progress_path(_COMPLETION_MARKER)):
            return edition
    return None


def _geocode_and_build_warehouse(
    edition: Workspace, inputs: RunInputs, last: Workspace | None
) -> None:
    """Geocode an edition's integration tables, then build and validate its warehouse."""

    def build_and_validate_warehouse() -> None:
        warehouse.run_warehouse(
            edition, earlier=last.warehouse if last else None, from_tables=True
        )
        tables = {name: edition.warehouse.read(name) for name in warehouse.TABLES}
        warehouse.check_referential_integrity(edition, tables)

    geocoding_inputs = (
        inputs.geocode_cache,
        inputs.geocode_responses,
        inputs.state_codes,
    )
    geocoding.run_geocoding(
        edition,
        *geocoding_inputs,
        from_tables=True,
        meanwhile=build_and_validate_warehouse,
    )


def _list_edition_numbers(workspace: Workspace) -> list[int]:
    names = files.list_dir(workspace.spark, f"{workspace.folder}/editions")
    return [int(name) for name in names if name.isdigit()]


def _get_edition_workspace(
    workspace: Workspace, edition_number: int, database: str
) -> Workspace:
    edition_dir = f"{workspace.folder}/editions/{edition_number:08d}"
    return Workspace(workspace.spark, edition_dir, database, workspace.compress_exports)


def _attach_edition(edition: Workspace) -> Workspace:
    for stage in STAGES.values():
        stage.attach(edition)
    return edition
