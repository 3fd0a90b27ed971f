"""Versioned Parquet tables that support incremental, bucket-level merges."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.storage import files

_MANIFEST = "_manifest.json"
_BUCKET = "key_bucket"


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table whose next version is computed from the current one.

    Rows are hash-bucketed by ``key``. The bucket count is the shuffle partition count of the
    session that last wrote the full table. A commit writes only the changed buckets to a new
    directory, followed by a manifest of all active bucket directories. As a result, a merge never
    overwrites its own input, readers always see a consistent snapshot, and a failed commit leaves
    the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._manifests())

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given buckets."""
        manifest = self._newest()
        schema = StructType.fromJson(manifest["schema"])
        parts = [
            part for part in manifest["parts"] if buckets is None or part[1] in buckets
        ]
        return self.spark.read.schema(schema).parquet(
            *[self._path(*part) for part in parts]
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        bucket_col = self._bucket(self._newest()["buckets"])
        return {
            bucket_id for (bucket_id,) in df.select(bucket_col).distinct().collect()
        }

    def commit(
        self, df: DataFrame, replacing: Collection[int] | None = None
    ) -> DataFrame:
        """Replace the full table, or just the ``replacing`` buckets, and return the new version."""
        if replacing is None:
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            retained_parts = []
        else:
            current_manifest = self._newest()
            num_buckets = current_manifest["buckets"]
            retained_parts = [
                part for part in current_manifest["parts"] if part[1] not in replacing
            ]

        version = max(self._versions(), default=0) + 1
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets))
        bucketed_df = (
            bucketed_df.hint("rebalance", _BUCKET) if self.key else bucketed_df
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(self._path(version))
        parts = [*retained_parts, *self._parts(version)]
        manifest = {
            "schema": df.schema.jsonValue(),
            "buckets": num_buckets,
            "parts": parts,
        }
        files.write_json(self.spark, f"{self._path(version)}/{_MANIFEST}", manifest)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data and return the updated table."""
        return self.commit(df, replacing=())

    def expired_folders(self, keep: int = 2) -> list[str]:
        """List directories that are safe to delete while retaining the latest ``keep`` versions."""
        retained_manifests = list(islice(self._manifests(), max(keep, 1)))
        referenced_parts = {
            tuple(part) for manifest in retained_manifests for part in manifest["parts"]
        }
        referenced_versions = {version for version, _ in referenced_parts}
        expired_paths = []
        for version in self._versions():
            if not retained_manifests or version >= retained_manifests[-1]["version"]:
                break
            if version in referenced_versions:
                expired_paths += [
                    self._path(*part)
                    for part in set(self._parts(version)) - referenced_parts
                ]
            else:
                expired_paths.append(self._path(version))
        return sorted(expired_paths)

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(*self.key), F.lit(num_buckets)) if self.key else F.lit(0)
        )

    def _path(self, version: int, bucket: int | None = None) -> str:
        version_dir = f"{self.folder}/{version:08d}"
        return version_dir if bucket is None else f"{version_dir}/{_BUCKET}={bucket}"

    def _versions(self) -> list[int]:
        return [
            int(name)
            for name in files.list_dir(self.spark, self.folder)
            if name.isdigit()
        ]

    def _parts(self, version: int) -> list[tuple[int, int]]:
        names = files.list_dir(self.spark, self._path(version))
        return [
            (version, int(name.partition("=")[2])) for name in names if _BUCKET in name
        ]

    def _manifests(self) -> Iterator[dict]:
        """Yield the manifests of committed versions, newest first."""
        for version in reversed(self._versions()):
            if manifest := files.read_json(
                self.spark, f"{self._path(version)}/{_MANIFEST}"
            ):
                yield manifest | {"version": version}

    def _newest(self) -> dict:
        if manifest := next(self._manifests(), None):
            return manifest
        raise FileNotFoundError(f"no committed version in {self.folder}")
