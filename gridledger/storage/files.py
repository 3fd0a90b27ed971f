"""Read and write small metadata files through Spark's Hadoop FileSystem API."""

import json
import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's readers ignore files whose names start with an underscore.
_SCHEMA_FILE = "_schema.json"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|\w+=|_SUCCESS|_temporary|_schema|\.spark-staging|\..*\.crc$"
)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if missing or malformed (e.g. truncated by a crash)."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def seal(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Write schema and partition metadata. Call this last: the file is also the commit marker."""
    metadata = {**schema.jsonValue(), "partition_by": list(partition_by)}
    write_json(spark, f"{folder}/{_SCHEMA_FILE}", metadata)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains a fully written dataset."""
    return read_json(spark, f"{folder}/{_SCHEMA_FILE}") is not None


def read_committed_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the schema of a committed dataset."""
    return StructType.fromJson(_read_committed_metadata(spark, folder))


def read_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return the partition columns of a committed dataset."""
    return _read_committed_metadata(spark, folder).get("partition_by", [])


def _read_committed_metadata(spark: SparkSession, folder: str) -> dict:
    metadata = read_json(spark, f"{folder}/{_SCHEMA_FILE}")
    if metadata is None:
        raise FileNotFoundError(f"no complete dataset in {folder}")
    return metadata


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if a directory has no committed dataset and contains anything but Spark output."""
    if is_committed(spark, folder):
        return
    if unexpected := [
        name
        for name in list_dir(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]:
        raise FileExistsError(f"will not replace {folder}, which holds {unexpected[0]}")
