"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The bytes saved by the good one
relative to the bad one, per input byte, are mapped to a probability by Platt scaling (Platt, 1999).
Calibration is cross-validated: each dictionary pair is trained with one fold held out and evaluated
on that fold, so the logistic curve is fitted on out-of-fold margins. Scoring averages the margins
across pairs.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.sampling import TrainingExample, sample_examples
from gridledger.llm.texts import map_text_batches
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

DEFAULT_SCORE_THRESHOLD = 0.7

SAMPLE_ROWS = 4000
EXCERPT_BYTES = 4096
DICTIONARY_BYTES = 112 << 10

_GOOD, _BAD = 1, 0
_NUM_FOLDS = 3
_COMPRESSION_LEVEL = 3

# Compress in chunks. Otherwise a long text would effectively act as its own dictionary.
_CHUNK_BYTES = 512

# Smooth each margin with a prior of this many bytes of typical good text, as short texts are noisy.
_PRIOR_BYTES = 256


@dataclass(frozen=True)
class DictionaryPair:
    """Dictionaries trained on good and bad text, with the median per-byte saving on good text."""

    good: bytes
    bad: bytes
    typical_saving: float = 0.0

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved on each text by the good dictionary relative to the bad one."""
        return _compressed_sizes(texts, self.bad) - _compressed_sizes(texts, self.good)

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's smoothed per-byte saving, minus that of typical good text."""
        lengths = _byte_lengths(texts)
        return (self.savings(texts) - self.typical_saving * lengths) / (
            lengths + _PRIOR_BYTES
        )


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and the coefficients mapping their mean margin to log odds of good text."""

    pairs: tuple[DictionaryPair, ...]
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        margins = sum(pair.margins(encoded) / len(self.pairs) for pair in self.pairs)
        probabilities = _sigmoid(self.slope * margins + self.intercept)
        return pa.array(np.where(_byte_lengths(encoded) > 0, probabilities, 0.0))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_bytes: int = EXCERPT_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Train a model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses up to ``excerpt_bytes`` from each of up to ``sample_rows`` documents. If there are
    too few to both train and evaluate dictionaries, the model predicts a constant: the fraction of
    good examples, or 1 if there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    valid_labels = valid_labels.filter(F.col("label").isin(_GOOD, _BAD)).join(
        docs, "doc_id", "semi"
    )
    examples = sample_examples(docs, valid_labels, sample_rows, excerpt_bytes)

    pairs, calibration_examples, margins = [], [], []
    for fold in range(_NUM_FOLDS):
        # Assign folds by content hash so duplicates cannot leak from training into validation.
        train_examples = [
            ex for ex in examples if zlib.crc32(ex.excerpt) % _NUM_FOLDS != fold
        ]
        val_examples = [
            ex for ex in examples if zlib.crc32(ex.excerpt) % _NUM_FOLDS == fold
        ]
        if pair := _build_pair(train_examples, val_examples, dictionary_bytes):
            pairs.append(pair)
            calibration_examples.extend(val_examples)
            margins.extend(pair.margins([ex.excerpt for ex in val_examples]))
    if not pairs:
        n_good, n_bad = (
            len(_get_excerpts_by_label(examples, label)) for label in (_GOOD, _BAD)
        )
        log_odds = (
            np.log(n_good / n_bad) if n_good and n_bad else -np.inf if n_bad else np.inf
        )
        return QualityModel((), 0.0, float(log_odds))
    return QualityModel(
        tuple(pairs), *_calibrate(np.array(margins), calibration_examples)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is good) and ``predicted`` columns.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null and empty texts
    score 0. Rows are scored independently, including duplicates. Existing columns with these names
    are overwritten.
    """
    scored_df = docs.withColumn("score", map_text_batches(model.scores, "double"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Keep the documents that :func:`score_quality` predicts to be good, preserving the schema."""
    return docs.filter(map_text_batches(model.scores, "double") >= threshold)


def _build_pair(
    train_examples: Sequence[TrainingExample],
    val_examples: Sequence[TrainingExample],
    dictionary_bytes: int,
) -> DictionaryPair | None:
    train_good = _get_excerpts_by_label(train_examples, _GOOD)
    train_bad = _get_excerpts_by_label(train_examples, _BAD)
    val_good = _get_excerpts_by_label(val_examples, _GOOD)
    if not (train_good and train_bad and val_good):
        return None
    pair = DictionaryPair(
        _build_dictionary(train_good, dictionary_bytes),
        _build_dictionary(train_bad, dictionary_bytes),
    )
    return replace(
        pair,
        typical_saving=float(
            np.median(pair.savings(val_good) / _byte_lengths(val_good))
        ),
    )


def _build_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a zstandard dictionary, or concatenate the texts if they fit within the size limit."""
    if sum(map(len, texts)) <= dictionary_bytes:
        return b"".join(texts)
    chunks = [chunk for text in texts for chunk in _chunks(text)]
    return zstandard.train_dictionary(
        dictionary_bytes, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(
    margins: np.ndarray, examples: Sequence[TrainingExample]
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve by Newton's method.

    Sample weights restore the corpus's label distribution. Label smoothing prevents probabilities
    of 0 or 1 when the sample is perfectly separable.
    """
    sample_counts = Counter(ex.label for ex in examples)
    weights = np.array([ex.label_rows / sample_counts[ex.label] for ex in examples])
    weights /= weights.sum()
    label_smoothing = {label: 1 / (count + 2) for label, count in sample_counts.items()}
    targets = np.array([abs(ex.label - label_smoothing[ex.label]) for ex in examples])

    scale = margins.std() or 1.0
    features = np.stack([margins / scale, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(coefficients @ features)
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (weights * (targets - probs))
        )
    return float(coefficients[0] / scale), float(coefficients[1])


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _chunks(text)))) for text in texts], np.int64
    )


def _chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _get_excerpts_by_label(
    examples: Sequence[TrainingExample], label: int
) -> list[bytes]:
    return [ex.excerpt for ex in examples if ex.label == label]


def _byte_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
