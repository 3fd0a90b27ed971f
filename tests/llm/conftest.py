"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from gridledger.llm.corpus import read_documents
from tests.llm.documents import EDGE_CASE_TEXTS, make_documents
from tests.support import shared_data_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, corpus_dir: str) -> list:
    """Collect the shared document corpus as a list of rows."""
    return read_documents(spark, corpus_dir).collect()


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents followed by a duplicate row, a null-ID row and an all-null row."""
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    extra_rows = [
        docs.collect()[-1],
        (None, "no id here", "en", "web", 10),
        (None,) * 5,
    ]
    return docs.union(spark.createDataFrame(extra_rows, docs.schema))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])
