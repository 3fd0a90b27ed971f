"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Texts are split into consecutive windows, each starting from a fresh hidden state, so thousands of
windows can be processed in one batch regardless of text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.recurrent import Network, train_with_adam
from gridledger.llm.sampling import TrainingExample, sample_examples
from gridledger.llm.texts import map_text_batches, concat_ranges, utf8_bytes
from gridledger.primitives.joins import unique_column_name
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

SAMPLE_ROWS = 8000
EXCERPT_BYTES = 1024
STATE_WIDTH = 8
TRAINING_STEPS = 200

_TRAINING_WINDOW, _TRAINING_BATCH = 48, 96
_READING_WINDOW, _READING_BATCH = 128, 2048
_CODE_SWITCH_FRACTION = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        data, offsets = utf8_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, probs, mask in self._read(data, offsets):
            np.add.at(totals, text_indices, (probs * mask[:, None, :]).sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def best_guesses(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` of each text and its ``probability``."""
        pooled = self.probabilities(texts)
        predictions = [
            pa.array(self.languages).take(pooled.argmax(axis=1)),
            pooled.max(axis=1),
        ]
        return pa.StructArray.from_arrays(
            predictions, names=["language", "probability"]
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into single-language spans, labeling characters by their first byte."""
        data, offsets = utf8_bytes(texts)
        byte_classes = [
            probs.argmax(1).T[mask.T] for _, probs, mask in self._read(data, offsets)
        ]
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        classes = np.concatenate([np.empty(0, np.int64), *byte_classes])[char_starts]
        offsets = np.searchsorted(char_starts, offsets)
        boundaries = np.union1d(offsets, np.flatnonzero(np.diff(classes)) + 1)
        span_offsets = np.searchsorted(boundaries, offsets).astype(np.int32)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        starts, ends = boundaries[:-1], boundaries[1:]
        fields = [
            starts - text_starts,
            ends - text_starts,
            pa.array(self.languages).take(classes[starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, names=["start", "end", "language"])
        return pa.ListArray.from_arrays(span_offsets, spans)

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, probabilities and a valid-byte mask per window batch, in order."""
        window_counts = -(-np.diff(offsets) // _READING_WINDOW)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts)
            * _READING_WINDOW
        )
        for batch_start in range(0, len(text_indices), _READING_BATCH):
            batch = slice(batch_start, batch_start + _READING_BATCH)
            ends = offsets[text_indices[batch] + 1]
            windows, mask = _extract_padded_windows(
                data, starts[batch], ends, _READING_WINDOW
            )
            yield text_indices[batch], self.network.label(windows), mask


def train_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_bytes: int = EXCERPT_BYTES,
    state_width: int = STATE_WIDTH,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``.

    Returns None if no row has an id, a language and a text. Training uses at most ``excerpt_bytes``
    from each of at most ``sample_rows`` documents, with class-balanced sampling. The default
    ``state_width`` suits a handful of languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    examples = sample_examples(docs, labels, sample_rows, excerpt_bytes)
    if not examples:
        return None
    languages = tuple(sorted({example.label for example in examples}))
    rng = np.random.default_rng(seed)
    network = Network.untrained(state_width, len(languages), rng)
    return LanguageModel(
        languages,
        train_with_adam(network, _generate_training_batches(examples, rng), steps),
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its pooled probability ``score``, based only on the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``model`` is None.
    Ties go to the language that sorts first. Rows, including duplicates, are scored independently,
    and existing columns with these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    temp_column = unique_column_name("guess", docs)
    prediction = F.when(F.col("text").rlike(r"\p{L}"), F.col(temp_column))
    raw_prediction = map_text_batches(
        model.best_guesses, "language string, probability double"
    )
    return (
        docs.withColumn(temp_column, raw_prediction)
        .withColumns(
            {
                "lang_pred": F.coalesce(prediction["language"], F.lit(UNDETERMINED)),
                "score": F.coalesce(F.round(prediction["probability"], 4), F.lit(0.0)),
            }
        )
        .drop(temp_column)
    )


def add_language_spans(
    docs: DataFrame, model: LanguageModel, name: str = "lang_spans"
) -> DataFrame:
    """Add language spans built from the unpooled predictions, for mixed-language texts.

    Each span has a ``start`` and an exclusive ``end`` in code points, and a ``language``. Spans are
    ordered and cover the entire text; null and empty texts have none. Ties go to the language that
    sorts first. Rows, including duplicates, are processed independently, and an existing column
    with the same name is replaced.
    """
    spans = map_text_batches(
        model.spans, "array<struct<start: bigint, end: bigint, language: string>>"
    )
    return docs.withColumn(name, spans)


def _generate_training_batches(
    examples: Sequence[TrainingExample], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random windows, valid-byte masks and class labels indefinitely.

    Some windows switch to another text midway; otherwise the network would learn never to predict
    a language change.
    """
    data, offsets = utf8_bytes(pa.array([example.excerpt for example in examples]))
    _, classes = np.unique([example.label for example in examples], return_inverse=True)
    sample_weights = 1 / np.bincount(classes)[classes]
    max_starts = np.maximum(np.diff(offsets) - _TRAINING_WINDOW, 0)
    while True:
        indices = rng.choice(
            len(examples), _TRAINING_BATCH, p=sample_weights / sample_weights.sum()
        )
        starts = offsets[indices] + rng.integers(max_starts[indices] + 1)
        batch = (
            *_extract_padded_windows(
                data, starts, offsets[indices + 1], _TRAINING_WINDOW
            ),
            classes[indices],
        )
        switch_points = rng.integers(
            _TRAINING_WINDOW / _CODE_SWITCH_FRACTION, size=_TRAINING_BATCH
        )
        switch_mask = np.arange(_TRAINING_WINDOW)[:, None] >= switch_points
        yield tuple(
            np.where(switch_mask, np.roll(array, 1, axis=-1), array) for array in batch
        )


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows right-padded with spaces, and a mask of the non-padding bytes."""
    positions = starts + np.arange(length)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), ord(" ")), mask
