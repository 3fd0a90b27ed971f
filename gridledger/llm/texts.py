"""Helpers for processing Arrow text columns in size-limited batches within Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.corpus import text_or_empty
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

# Bounds task memory, since intermediate arrays are several times the size of the input text.
SLICE_BYTES = 4 << 20

# Spark includes the row that exceeds the limit in the batch, so leave headroom for that row.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = SLICE_BYTES - (64 << 10)


def map_text_batches(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to slices of the text column as an Arrow UDF, treating nulls as empty."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        text_or_empty()
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of one slice, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and by default each can take up to 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``SLICE_BYTES``. An oversized text gets its own slice."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop_within_limit = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words, in order, with their parent row indices."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_parts(parts, pc.not_equal(parts.flatten(), ""))


def filter_parts(
    parts: pa.ListArray, mask: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Flatten ``parts`` and return the values selected by ``mask`` with their parent row indices."""
    doc_indices = pc.list_parent_indices(parts).filter(mask).to_numpy()
    return parts.flatten().filter(mask).dictionary_encode(), doc_indices


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts [5, 20] and lengths [3, 2] give [5, 6, 7, 20, 21]."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
