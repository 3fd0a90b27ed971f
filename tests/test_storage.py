"""Tests for tables, CSV exports, databases and scratch storage."""

import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridledger.primitives.concurrency import run_concurrently
from gridledger.storage import csv_export, scratch
from gridledger.storage.csv_export import CsvExport
from gridledger.storage.database import Database
from gridledger.storage.tables import Table
from gridledger.storage.versioned import VersionedTable
from gridledger.storage.workspace import Workspace
from tests.awkward_tables import NAMES, NOTES
from tests.builders import make_df
from tests.support import collect_sorted_rows


def session_without_checkpoints(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (
            text,
            index,
            0.1 + index * 1e21,
            date(1999, 4, 3),
            index > 3,
            {"a,b": text},
            text,
        )
        for index, text in enumerate(NOTES + NAMES)
    ] + [(None,) * 7]
    schema = "a string, n bigint, x double, d date, b boolean, m map<string, string>, z string"
    source_df = make_df(spark, schema, rows)
    export = CsvExport(spark, str(tmp_path))
    export.write(source_df)
    assert export.read().dtypes == source_df.dtypes
    assert export.read().orderBy("n").collect() == source_df.orderBy("n").collect()


def test_sorted_export_overwrites_previous_and_writes_standard_csv(
    spark, tmp_path, many_partitions
):
    export = CsvExport(spark, str(tmp_path))
    export.write(spark.range(1000).repartition(12))
    texts = sorted({text for text in NOTES + NAMES if text})
    export.write(
        make_df(spark, "text string, n int", [(t, 1) for t in [None, *texts]]), ["text"]
    )

    part_files = sorted(tmp_path.glob("*.csv"))
    exported_texts = []
    for path in part_files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["text", "n"]
        exported_texts += [text for text, _ in rows]
    assert len(part_files) > 1
    assert exported_texts == [*texts, ""]
    numbered_rows = collect_sorted_rows(export.read_in_order("place"), "place", "text")
    assert numbered_rows == list(enumerate([*texts, None], start=1))


def test_incomplete_export_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("id\n1\n")
    (tmp_path / "_schema.json").write_text('{"type": "str')
    export = CsvExport(spark, str(tmp_path))
    assert not export.exists()
    with pytest.raises(FileNotFoundError, match="no complete dataset"):
        export.read()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for overwrite in (
        CsvExport(spark, str(tmp_path)).write,
        Table(spark, str(tmp_path)).replace,
    ):
        with pytest.raises(FileExistsError, match="notes.txt"):
            overwrite(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_partitioned_table_supports_append_and_overwrite(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "part string, id int", rows)

    table = Table(spark, str(tmp_path / "table"), ("part",))
    assert collect_sorted_rows(table.replace_partitions(make_batch())) == []
    table.append(make_batch(("01", 1), ("02", 2)))
    assert collect_sorted_rows(table.replace_partitions(make_batch(("02", 3)))) == [
        ("01", 1),
        ("02", 3),
    ]
    assert table.append_new(make_batch(("02", 3), ("02", 4)), ["id"]).count() == 3
    assert collect_sorted_rows(table.replace(make_batch(("03", 5)))) == [("03", 5)]


def test_failed_commit_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="lost executor"):
        table.commit(
            table.read().selectExpr("cast(raise_error('lost executor') AS long) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(
        table.commit(table.read().selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]


def test_folders_expire_only_when_unreferenced_by_retained_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ("id",))
    table.commit(spark.range(5))
    table.commit(spark.range(100))
    (bucket,) = affected_buckets = table.buckets_of(spark.range(1))
    table.commit(
        table.read(affected_buckets).filter("id > 0"), replacing=affected_buckets
    )
    assert collect_sorted_rows(table.append(spark.range(100, 102))) == [
        (n,) for n in range(1, 102)
    ]

    assert table.expired_folders(keep=4) == []
    assert table.expired_folders(keep=3) == [f"{tmp_path}/00000001"]
    expired = table.expired_folders(keep=1)
    assert expired == [
        f"{tmp_path}/00000001",
        f"{tmp_path}/00000002/key_bucket={bucket}",
    ]
    assert not any(
        f"{folder}/" in path for folder in expired for path in table.read().inputFiles()
    )


def test_export_limits_records_per_file_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "RECORDS_PER_FILE", 10)
    export = CsvExport(spark, str(tmp_path))
    export.write(spark.range(125).repartition(3), ["id"])
    assert (
        max(len(path.read_text().splitlines()) for path in tmp_path.glob("*.csv"))
        == 1 + 10
    )
    assert collect_sorted_rows(export.read_in_order("place")) == [
        (n + 1, n) for n in range(125)
    ]


def test_stored_table_can_be_attached_to_another_database(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    Database(spark, "first_catalog", location).replace("numbers", spark.range(3))
    Database(spark, "second_catalog", location).attach("numbers")
    assert spark.sql("SELECT sum(id) FROM second_catalog.numbers").first()[0] == 3


def test_attach_recovers_table_partitions(spark, tmp_path):
    df = spark.range(6).selectExpr("id % 2 AS part", "id")
    location = str(tmp_path)
    Database(spark, "writing_catalog", location).replace("numbers", df, "part")
    even_df = (
        Database(spark, "reading_catalog", location)
        .attach("numbers")
        .filter("part = 0")
    )
    assert collect_sorted_rows(even_df, "id") == [(0,), (2,), (4,)]
    assert all("/part=0/" in path for path in even_df.inputFiles())


def test_replace_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.range(2).write.saveAsTable("default.managed_numbers")
    with pytest.raises(FileExistsError, match="managed_numbers"):
        Database(spark, "default", str(tmp_path)).replace(
            "managed_numbers", spark.range(9)
        )
    assert spark.table("default.managed_numbers").count() == 2


def test_database_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="database name"):
        Database(spark, "a`; DROP", "unused")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, write_scratch_file)
        assert scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_scratch_scope_drops_only_its_own_temporary_databases(spark, tmp_path):
    preexisting = Workspace.temporary(spark)
    with scratch.scratch_scope(spark):
        persistent = Workspace(spark, str(tmp_path), "lasting")
        scoped = Workspace.temporary(spark)
        for workspace in (preexisting, persistent, scoped):
            workspace.warehouse.replace("numbers", spark.range(3))
    assert not spark.catalog.databaseExists(scoped.warehouse.name)
    assert [
        ws.warehouse.read("numbers").count() for ws in (preexisting, persistent)
    ] == [3, 3]


def test_scratch_falls_back_to_local_dir_only_in_local_mode():
    assert scratch.new_scratch_path(session_without_checkpoints("local[2]"), "step")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.new_scratch_path(session_without_checkpoints(master), "step")


def test_compressed_export_is_gzipped_csv_with_same_rows(spark, tmp_path):
    df = make_df(
        spark, "id int, note string", enumerate([*NAMES, *NOTES] * 50)
    ).coalesce(1)
    exports = [
        Workspace(spark, str(tmp_path / name), compress_exports=name == "small").export(
            "notes"
        )
        for name in ("plain", "small")
    ]
    for export in exports:
        export.write(df)
    (plain_file,), (gzip_file,) = tmp_path.rglob("part-*.csv"), tmp_path.rglob(
        "part-*.csv.gz"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 3
    assert collect_sorted_rows(exports[1].read()) == collect_sorted_rows(df)


def test_compact_materialization_reduces_file_size_and_preserves_rows(spark):
    source_df = spark.range(5000, numPartitions=1).selectExpr("md5(string(id)) AS name")
    default_df = scratch.materialize(source_df)
    compact_df = scratch.materialize(source_df, compact=True)
    default_size_df, compact_size_df = (
        df.select("_metadata.file_size") for df in (default_df, compact_df)
    )
    assert compact_size_df.first()[0] < 0.8 * default_size_df.first()[0]
    assert collect_sorted_rows(compact_df) == collect_sorted_rows(default_df)
