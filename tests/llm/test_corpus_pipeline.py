import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.storage.scratch import materialize
from tests.builders import row_multiset, get_physical_plan
from tests.llm.corpora import Doc, make_corpus_df, with_conflicting_columns

JUNK, COPY, NEAR_COPY, LEAK = range(10_000, 10_004)


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    """Collect each stage's output, asserting that every stage but the last preserves the schema."""
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_removes_expected_injected_docs(spark, small_dir, tmp_path):
    source_docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    high_quality = source_docs.join(labels.filter("quality = 1"), "doc_id")
    longest, other = (
        high_quality.dropDuplicates(["lang"]).orderBy(F.desc("n_chars")).take(2)
    )
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    # Inject synthetic junk, exact and near duplicates, and a benchmark leak.
    injected_docs = [
        Doc(JUNK, "buy### now$$$ " * 200),
        Doc(COPY, longest.text),
        Doc(NEAR_COPY, longest.text.replace(" ", "  ", 3)),
        Doc(LEAK, f"{other.text[:200]} {benchmark_text}"),
    ]
    source_docs.union(make_corpus_df(spark, injected_docs)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{small_dir}/{name}")

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *filtered, mixed, encoded = run_pipeline_stages(spark, docs, str(tmp_path))
    remaining_ids = [
        {row.doc_id for row in rows if row.doc_id >= JUNK} for rows in filtered
    ]
    assert remaining_ids == [{COPY, NEAR_COPY, LEAK}, {LEAK}, set()]
    assert {row.doc_id for row in high_quality.collect()} <= {
        row.doc_id for row in filtered[0]
    }
    assert {row.doc_id for row in mixed} <= {row.doc_id for row in filtered[-1]}
    assert max(Counter(row.doc_id for row in mixed).values()) in (2, 3)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert row_multiset(corpus_pipeline.run(spark, str(tmp_path))) == row_multiset(
        encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, small_dir, odd_docs, name, stage):
    result = stage(spark, odd_docs, small_dir)
    assert name == "token_output" or result.dtypes == odd_docs.dtypes
    assert {row.doc_id for row in result.collect()} <= {
        row.doc_id for row in odd_docs.collect()
    }


@pytest.mark.parametrize(("number", "shuffles"), [(0, 0), (1, 1), (2, 0), (3, 1)])
def test_stages_shuffle_text_at_most_once(
    spark, small_dir, no_broadcast, number, shuffles
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(corpus_pipeline.STAGES[number][1](spark, docs, small_dir))
    assert len(re.findall(r"Exchange\nInput.*text#", plan)) == shuffles
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 - shuffles


def test_stages_handle_empty_input(spark, small_dir, no_docs):
    assert (
        run_pipeline_stages(spark, with_conflicting_columns(no_docs), small_dir)
        == [[]] * 5
    )
