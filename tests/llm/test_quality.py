import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.factorisation import FactorisationMachine
from starmart.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

LABEL_COLUMNS = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(5)
    machine = FactorisationMachine(
        0.3, rng.normal(size=50), rng.normal(0, 0.2, (50, 4))
    )
    features = rng.permutation(50)[:12]
    values = rng.normal(0, 0.5, 12)
    logit = 0.3 + machine.weights[features] @ values
    for (a, x), (b, y) in combinations(zip(features, values), 2):
        logit += machine.factors[a] @ machine.factors[b] * x * y
    assert machine.probability(features, values) == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_model_learns_feature_interactions(spark, table):
    """Uppercase text is labelled high quality in one synthetic source and low in the other."""
    docs, labels = [], []
    for n in range(400):
        is_upper = n % 2
        source = ["web", "telegrams"][n // 2 % 2]
        docs.append(
            Doc(
                n,
                generate_text(n, 30).upper() if is_upper else generate_text(n, 30),
                "en",
                source,
            )
        )
        labels.append((n, int(is_upper == (source == "telegrams"))))
    model = train_quality_model(
        make_corpus_df(spark, docs), table(LABEL_COLUMNS, *labels), ["source"]
    )
    text = generate_text(999, 30)
    assert min(model.score(text, "web"), model.score(text.upper(), "telegrams")) > 0.8
    assert max(model.score(text.upper(), "web"), model.score(text, "telegrams")) < 0.2


def test_model_learns_word_features_from_bounded_sample_regardless_of_row_order(
    spark, table
):
    docs = [
        Doc(n, f"{generate_text(n, 6)} {['jackpot', 'theorem'][n % 2]}")
        for n in range(600)
    ]
    labels = table(LABEL_COLUMNS, *((n, n % 2) for n in range(600)))
    model, reversed_model = (
        train_quality_model(make_corpus_df(spark, rows), labels, sample_size=200)
        for rows in (docs, docs[::-1])
    )
    assert (
        model.score(f"{generate_text(999, 6)} theorem")
        > 0.5
        > model.score(f"{generate_text(999, 6)} jackpot")
    )
    assert (model.machine.factors == reversed_model.machine.factors).all()
    assert np.count_nonzero(model.machine.weights) <= 200 * 7


def test_handles_edge_case_docs_and_labels(odd_docs, table):
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 9),
        (6, 1),
        (7, 1),
        (7, 1),
        (7, 0),
        (None, 1),
    ]
    model = train_quality_model(
        odd_docs, table(LABEL_COLUMNS, *labels, (99, 1)), ["lang"]
    )
    scored = score_quality(odd_docs, model).collect()
    assert row_multiset([row[:4] for row in scored]) == row_multiset(EDGE_CASE_DOCS)
    assert all(
        row.score == pytest.approx(model.score(row.text, row.lang)) for row in scored
    )
    assert 0 <= model.score(None, None) == model.score("", None) < 0.5

    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert row_multiset(filtered_df.select(*Doc._fields)) == row_multiset(
        [row[:4] for row in scored if row.score >= 0.5]
    )


def test_model_trained_without_labels_keeps_all_docs(odd_docs, no_docs, table):
    model = train_quality_model(no_docs, table(LABEL_COLUMNS), ["n_chars"])
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert drop_low_quality(odd_docs, model).count() == len(EDGE_CASE_DOCS)
    assert drop_low_quality(no_docs, model).collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    true_labels = dict(labels.select("doc_id", "quality").collect())
    predictions = queries.quality_scores(spark, data_dir).collect()
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        test_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in test_rows]) >= min_recall

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert row_multiset(queries.quality_scores(spark, str(tmp_path))) == row_multiset(
        predictions
    )
