"""Test language identification: held-out accuracy, the classifier hierarchy and edge cases."""

import zlib

import pytest
from pyspark.sql import functions as F

from playmart.llm.language import fit_language_model, identify_languages
from playmart.llm.queries import language_id, read_table
from playmart.llm.sampling import sample_balanced, collect_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    stored_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, tiny_data):
    return fit_language_model(read_table(spark, tiny_data))


def test_predicts_language_of_held_out_documents(spark, small_data):
    true_labels = dict(stored_rows(small_data, "doc_id", "lang"))
    rows = language_id(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_languages_are_compared_only_within_their_family(model):
    assert model.families.names == ["germanic", "romance"]
    assert [classifier.names for classifier in model.languages.values()] == [
        ["de", "en"],
        ["es", "fr"],
    ]


def test_prediction_uses_full_text(spark, tiny_data, model):
    text_by_lang = {
        lang: text
        for text, lang in sorted(stored_rows(tiny_data, "text", "lang"), key=str)
    }
    mostly_french_text = f"{text_by_lang['en']} {' '.join([text_by_lang['fr']] * 200)}"
    docs_df = documents(spark, [(1, mostly_french_text)])
    assert identify_languages(docs_df, model).first().lang_pred == "fr"


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = identify_languages(
        with_conflicting_columns(docs_df, "score", "label"), model
    ).collect()
    assert [row.lang_pred == "und" for row in rows[:7]] == [1, 1, 1, 0, 1, 0, 0]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.label == "mine"
        for row in rows
    )
    assert rows[:7] == rows[7:]
    assert identify_languages(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ["und"] * 3),
        ([(1, "aaa", None), (2, None, "en"), (3, "42", "de")], ["und"] * 3),
        ([(None, "aaa", "xx"), (None, "aaa", "xx")], ["xx"] * 3),
        (
            [(1, "aaa", "da"), (2, "bbb", "no"), (3, "ccc", "sv"), (4, "ddd", "xx")],
            ["da", "sv", "xx"],
        ),
    ],
)
def test_handles_minimal_training_data(spark, rows, expected):
    minimal_model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(
        documents(spark, enumerate(["aaa", "ccc", "ddd"])), minimal_model
    )
    assert [row.lang_pred for row in predictions_df.collect()] == expected


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    labelled_df = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        (F.col("id") < 10).alias("label"),
        F.repeat(F.lit("x"), F.when(F.col("id") == 0, 100_000).otherwise(36)).alias(
            "text"
        ),
    )
    texts, labels = collect_texts(sample_balanced(labelled_df, 1000), 10_000)
    assert (labels.sum(), len(texts)) == (9, 59)
