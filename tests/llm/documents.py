"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "n_tokens",
    "score",
    "predicted",
    "lang_pred",
    "shard",
    "slot",
    "anchors",
    "secrets",
    "kept",
    "size",
    "key",
    "count",
    "label",
    "row",
    "rank",
    "block",
    "start",
    "length",
    "set_id",
    "blob_id",
    "_place",
    "_part",
    "_blob",
    "_found",
    "_secrets",
    "_guess",
    "_salt",
    "_entry_doc_id",
    "a.b",
)


def prose(
    words: int, seed: int, syllables: str = "ka lo mi ne su ta vo ri pe du"
) -> str:
    """Generate reproducible text of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 ... 678",
    "\ufeffİstanbul ΟΔΟΣ e\u0301te\u0301 no\u00a0break\u2003em \x1c\x85 next\u2028line",
    "東京は日本の首都です。大阪は大きい都市です。 😀😀 👩\u200d👩\u200d👧",
    "again " * 500,
    "z" * 30_000,
    prose(40_000, seed=1),
    "It's what they'd said,  isn't it?\n\nYes; it is.\nYes; it is.\n",
)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    langs: Iterable[str | None] = ("en",),
    sources: Iterable[str | None] = ("web",),
) -> DataFrame:
    """Create documents with IDs from 0 in up to three partitions, cycling languages and sources."""
    rows = [
        dict(
            zip(
                SCHEMA.names,
                (doc_id, text, lang, source, None if text is None else len(text)),
            )
        )
        for doc_id, (text, lang, source) in enumerate(
            zip(texts, cycle(langs), cycle(sources))
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and conflicting columns are intact unless overwritten."""
    assert len(set(result.columns)) == len(result.columns)
    preserved = result.select(
        *[f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten]
    )
    assert {value for row in preserved.collect() for value in row} == {"mine"}


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
