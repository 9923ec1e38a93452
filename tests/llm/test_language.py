import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language import identify_language, train_language_model
from tests.builders import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

# Synthetic languages. The first is written in two scripts.
ALPHABETS = [("two", "abcdefg"), ("two", "абвгдеж"), ("one", "efghijk")]
TRAINING_DOCS = [
    Doc(n, generate_text(n, 20 + n % 40, alphabet), lang)
    for n, (lang, alphabet) in enumerate(ALPHABETS * 80)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_corpus_df(spark, TRAINING_DOCS), sample_per_language=60
    )


def test_learns_centroids_for_each_script(model):
    for lang, alphabet in ALPHABETS:
        prediction = model.verdict(generate_text(999, 50, alphabet).upper())
        assert prediction[:2] == (lang, lang)
        assert prediction[2] > 0.7
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_dissimilar_text_but_reports_nearest_language(model):
    assert model.verdict(generate_text(1, 50, "ijkstuvwxyz"))[:2] == ("und", "one")
    assert model.verdict("ω") == ("und", "one", 0.0)


def test_texts_without_letters_are_undetermined(model):
    for text in (None, "", " \n", "12 + 3 ™ Ⅳ 😀 \u0301"):
        assert model.verdict(text) == ("und", "und", 0.0)


def test_training_is_order_independent_and_idf_uses_all_rows(spark, model):
    reversed_docs = make_corpus_df(spark, TRAINING_DOCS[::-1], partitions=5)
    retrained = train_language_model(reversed_docs, sample_per_language=60)
    assert (retrained.centroids == model.centroids).all()
    assert (
        train_language_model(reversed_docs, sample_per_language=5).rarity
        == model.rarity
    ).all()


def test_trains_and_predicts_on_edge_case_rows(odd_docs):
    trained_model = train_language_model(odd_docs, max_languages=3)
    assert set(trained_model.langs) == {"de", "en", "fr"}
    predictions = identify_language(odd_docs, trained_model)
    assert predictions.columns == odd_docs.columns
    expected = [
        (doc.doc_id, trained_model.verdict(doc.text)[1]) for doc in EDGE_CASE_DOCS
    ]
    assert row_multiset(
        predictions.select("doc_id", "language.nearest")
    ) == row_multiset(expected)


def test_raises_when_max_languages_exceeded(odd_docs):
    with pytest.raises(ValueError, match="lang has more than 2 values"):
        train_language_model(odd_docs, max_languages=2)


def test_model_trained_on_empty_input_predicts_undetermined(no_docs):
    trained_model = train_language_model(no_docs)
    assert trained_model.verdict("some words") == ("und", "und", 0.0)
    assert identify_language(no_docs, trained_model).collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = dict(docs.select("doc_id", "lang").collect())
    predictions = queries.document_languages(spark, data_dir).collect()
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert np.mean([row.rejected for row in predictions]) < 0.05

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert row_multiset(
        queries.document_languages(spark, str(tmp_path))
    ) == row_multiset(predictions)
