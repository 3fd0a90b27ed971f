"""End-to-end run of the integration, geocoding and warehouse stages, resumable after a failure."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.plans import geocoding, integration, warehouse
from gridledger.plans.reports import log
from gridledger.sources.tables import read_table
from gridledger.storage import files
from gridledger.storage.workspace import Workspace

STAGES = {"integration": integration, "geocoding": geocoding, "warehouse": warehouse}


@dataclass(frozen=True)
class RunInputs:
    """Input tables for a full run."""

    source_files: DataFrame
    geocode_cache: DataFrame
    geocode_responses: DataFrame
    state_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RunInputs":
        """Read the input tables from ``data_dir``."""
        return cls(*[read_table(spark, data_dir, field.name) for field in fields(cls)])


def _fingerprint(table: DataFrame) -> str:
    """Compute an order-independent checksum of a table's rows, excluding ingestion timestamps."""
    row_hash = F.xxhash64(*table.drop("landed_at", "cached_at").columns).cast(
        "decimal(20, 0)"
    )
    return str(table.agg(F.sum(row_hash)).first()[0])


@dataclass(frozen=True)
class Progress:
    """Checkpoint of a run's completed stages. ``basis`` maps each stage to its input fingerprint."""

    workspace: Workspace
    basis: dict[str, str]

    @classmethod
    def of(
        cls, workspace: Workspace, inputs: RunInputs, years: YearRange
    ) -> "Progress":
        """Create a progress tracker for the given inputs and year range."""
        geocoding_inputs = (
            inputs.geocode_cache,
            inputs.geocode_responses,
            inputs.state_codes,
        )
        return cls(
            workspace,
            {
                "integration": f"{years} {_fingerprint(inputs.source_files)}",
                "geocoding": " ".join(map(_fingerprint, geocoding_inputs)),
                "warehouse": "",
            },
        )

    def completed(self) -> list[str]:
        """Return the completed stages, excluding any that ran with different inputs or years."""
        checkpoint = files.read_json(self.workspace.spark, self._path) or {}
        return [
            stage
            for stage, fingerprint in self.basis.items()
            if checkpoint.get(stage) == fingerprint
        ]

    def save(self, completed_stages: list[str]) -> None:
        """Overwrite the checkpoint, marking only the given stages as complete."""
        checkpoint = {stage: self.basis[stage] for stage in completed_stages}
        files.write_json(self.workspace.spark, self._path, checkpoint)

    @property
    def _path(self) -> str:
        return self.workspace.progress_path("full_run.json")


def run_all(
    workspace: Workspace,
    inputs: RunInputs,
    years: YearRange = DEFAULT_YEARS,
    resume: bool = False,
    until: str = "warehouse",
) -> list[str]:
    """Run the stages in order, up to and including ``until``. Return the names of those executed.

    With ``resume``, leading stages are skipped if they completed with the same inputs and all
    their outputs are intact. Once a stage runs, every downstream stage runs too.
    """
    stage_runners = {
        "integration": lambda: integration.run_integration(
            workspace, inputs.source_files, years
        ),
        "geocoding": lambda: geocoding.run_geocoding(
            workspace,
            inputs.geocode_cache,
            inputs.geocode_responses,
            inputs.state_codes,
        ),
        "warehouse": lambda: warehouse.run_warehouse(workspace),
    }
    stage_names = list(STAGES)[: list(STAGES).index(until) + 1]
    progress = Progress.of(workspace, inputs, years)
    completed_stages = progress.completed() if resume else []

    executed_stages = []
    for index, name in enumerate(stage_names):
        if (
            not executed_stages
            and name in completed_stages
            and STAGES[name].is_published(workspace)
        ):
            log.info("%s is already complete", name)
            STAGES[name].attach(workspace)
            continue
        log.info("running %s", name)
        progress.save(stage_names[:index])
        stage_runners[name]()
        progress.save(stage_names[: index + 1])
        executed_stages.append(name)
    return executed_stages


def register_published_tables(workspace: Workspace) -> list[str]:
    """Register all previously published tables in this session's catalog and return their names.

    Each table is registered in its database and as a temp view under its unqualified name. If two
    stages publish the same name, the temp view refers to the later stage's table.
    """
    tables: dict[str, DataFrame] = {}
    for stage in STAGES.values():
        if stage.is_published(workspace):
            tables |= stage.attach(workspace)
    if not tables:
        raise FileNotFoundError(f"nothing has been published in {workspace.folder}")
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return list(tables)
