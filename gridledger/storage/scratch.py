"""Shared scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import is_local
from gridledger.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compresses name and ID columns much better than Snappy, Spark's default.
COMPACT_CODEC = "zstd"


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


_scope = ContextVar("scratch_scope", default=_unique_name("gridledger"))
_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)
_fallback_lock = threading.Lock()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="gridledger-", ignore_cleanup_errors=True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    with _fallback_lock:
        return _local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{_get_checkpoint_dir(spark)}/{_scope.get()}/{_unique_name(prefix)}"


def materialize(frame: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of ``checkpoint()`` so that downstream steps can prune columns and the
    planner sees the actual size rather than an estimate that compounds with each loop iteration.
    Setting ``compact`` reduces disk usage at the cost of a slightly slower write.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path, compression=COMPACT_CODEC if compact else None)
    return spark.read.schema(frame.schema).parquet(path)


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run a callback when the enclosing :func:`scratch_scope` exits. No-op outside a scope."""
    if exit_stack := _cleanups.get():
        exit_stack.callback(callback)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a dedicated scratch directory for a ``with`` block and delete it on exit.

    DataFrames backed by it become invalid on exit, so write any lasting results elsewhere first.
    """
    scope_name = _unique_name("gridledger")
    fs, scope_path = files.resolve_path(
        spark, f"{_get_checkpoint_dir(spark)}/{scope_name}"
    )
    fs.mkdirs(scope_path)
    with ExitStack() as exit_stack:
        exit_stack.callback(fs.delete, scope_path, True)
        exit_stack.callback(_scope.reset, _scope.set(scope_name))
        exit_stack.callback(_cleanups.reset, _cleanups.set(exit_stack))
        yield
