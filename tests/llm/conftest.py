import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus_df, with_conflicting_columns


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls, empty and very long texts, duplicate IDs and rows, conflicting columns."""
    return with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_corpus_df(spark, [])
