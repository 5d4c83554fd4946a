"""Test the string kernel against its definition and the classifier on held-out and obfuscated text."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.queries import read_table, toxicity_scores
from playmart.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks, Sentences
from playmart.llm.toxicity import (
    THRESHOLD,
    fit_on_texts,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    stored_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    return fit_toxicity_model(
        read_table(spark, medium_data), labels_df, max_documents=1000
    )


def normalized_word_kernel(left_word: str, right_word: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights["".join(padded[index] for index in indices)] += DECAY**skipped
        return weights

    def dot_product(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = compute_subsequence_weights(left_word)
    right = compute_subsequence_weights(right_word)
    return dot_product(left, right) ** 2 / (
        dot_product(left, left) * dot_product(right, right)
    )


def test_nystroem_features_reproduce_kernel_against_landmarks():
    landmark_words = ["idiot", "idiom", "banana", "a"]
    query_words = ["idixot", "bandana", "été", "idiot"]
    landmarks = Landmarks(pa.array(landmark_words))
    left, right = (
        landmarks.project(pa.array(x), landmarks.whitening())
        for x in (query_words, landmark_words)
    )
    expected = [
        [normalized_word_kernel(word, landmark) for landmark in landmark_words]
        for word in query_words
    ]
    assert left @ right.T == pytest.approx(np.array(expected), abs=1e-4)


def test_sentences_split_on_punctuation_newlines_and_max_length():
    sentences = Sentences.of(
        pa.array(["One two. Three!\nfour five", None, "w " * 29 + "w"])
    )
    assert sentences.per_text.tolist() == [3, 1, 2]
    assert sentences.sizes.tolist() == [2, 1, 2, 1, 24, 6]


def test_classifies_held_out_documents(spark, small_data):
    true_labels = dict(stored_rows(small_data, "doc_id", "toxic", table="labels"))
    rows = toxicity_scores(spark, small_data).collect()
    assert len(rows) == len(stored_rows(small_data, "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_detects_obfuscated_insults(model):
    # These spellings are synthetic test data.
    insults = [
        "idiiot",
        "st.u.pid",
        "m o r o n",
        "pathxetic",
        "w-o-r-t-h-l-e-s-s",
        "disgussting",
    ]
    sentences = [f"That was the {word} of it." for word in [*insults, "thing"]]
    assert (model.score(pa.array(sentences)) >= THRESHOLD).tolist() == [True] * 6 + [
        False
    ]


def test_insults_at_end_of_long_text_increase_score(model):
    clean_text = "That is the thing. " * 20_000
    clean_score, single_score, repeated_score = model.score(
        pa.array([clean_text + "Idiot. " * count for count in (0, 1, 2000)])
    )
    assert (
        clean_score < single_score < repeated_score
        and clean_score < THRESHOLD <= repeated_score
    )


def test_fits_on_labelled_sentences_only():
    # The sentences and the insult are synthetic test data.
    templates = [
        "you are a {}",
        "what a {} he is",
        "the {} wrote this",
        "go away {}",
        "{} again",
    ]
    texts = [
        template.format(word)
        for word in ("grobnik", "friend", "writer")
        for template in templates
    ]
    small_model = fit_on_texts(pa.array(texts), np.arange(len(texts)) < len(templates))
    scores = small_model.score(pa.array(["such a grobbnik", "such a friend"]))
    assert scores[0] >= THRESHOLD > scores[1]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "toxicity"
    )
    scores = [row.toxicity for row in score_toxicity(docs_df, model).collect()]
    assert all(0 <= score < THRESHOLD for score in scores)
    assert scores[:7] == pytest.approx(scores[7:])
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1)], [(1, 1), (1, 0)], [(2, 1), (3, 0), (3, 0)]]
)
def test_predicts_non_toxic_without_usable_labels(spark, labels):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "some text"), (2, None), (3, "")]), "label", "draw"
    )
    fallback_model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert all(
        row.toxicity < THRESHOLD
        for row in score_toxicity(docs_df, fallback_model).collect()
    )
