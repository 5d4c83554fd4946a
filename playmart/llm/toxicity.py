"""Toxicity scoring using a string-kernel SVM with Nyström landmarks.

The SVM classifies sentences, but a label may apply to a sentence or a whole document. Every
sentence in a clean text is treated as clean. In a toxic text, a sentence is treated as toxic if it
contains a cue word: one significantly associated with toxic texts or, as a fallback, the text's
highest-scoring word.

A text's score combines its highest sentence margins and the number of suspect sentences relative
to its length. These weights are also learned from the labels, since some words are harmless on
their own. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.sampling import sample_balanced, collect_texts
from playmart.llm.string_kernel import Landmarks, Sentences
from playmart.llm.svm import margin_to_confidence, fit_svm
from playmart.llm.words import text_chunk_slices

THRESHOLD = 0.5

# Sentence classifier hyperparameters and per-pass sample sizes.
_SENTENCE_SVM_COST = 2.0
_CUE_LANDMARKS = 256
_CLEAN_LANDMARKS_PER_PASS = 80
_TOXIC_SENTENCES = 2000
_CLEAN_SENTENCES_PER_PASS = 1500
_PASSES = 3

# A cue word, or its stem, must be this many times as frequent in toxic texts as in clean ones.
_CUE_ODDS = 10
_STEM_LETTERS = 5

# Text-level features. Sentence margins in excess of _SUSPECT_MARGIN are summed, and the density
# is that sum per _DENSITY_WORDS words.
_EVIDENCE = 3
_SUSPECT_MARGIN = -0.5
_DENSITY_WORDS = 25
_TEXT_SVM_COST = 0.5

# Bytes of text per scoring batch. Each distinct word is compared with the landmarks once per batch.
_SCORING_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class SentenceClassifier:
    """Sentence-level SVM. The margin is the bias plus a weighted sum of landmark kernel values."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_margins(self, sentences: Sentences) -> np.ndarray:
        """Return each vocabulary word's contribution to a sentence's margin."""
        return self.landmarks.project(sentences.vocabulary, self.weights)

    def evidence(self, sentences: Sentences) -> np.ndarray:
        """Return per-text features: second-highest margin, total excess margin and its density."""
        margins = sentences.sums(self.word_margins(sentences)) + self.bias
        text_ids = arrays.parent_indices(sentences.per_text)
        sorted_margins = np.append(margins[np.lexsort((-margins, text_ids))], 0)
        text_starts = arrays.sizes_to_offsets(sentences.per_text)[:-1]
        second_highest = np.where(
            sentences.per_text > 1, sorted_margins[text_starts + 1], self.bias
        )
        excess = np.bincount(text_ids, np.maximum(margins - _SUSPECT_MARGIN, 0))
        length_norm = np.bincount(text_ids, sentences.sizes) / _DENSITY_WORDS + 1
        return np.column_stack(
            [
                np.tanh(second_highest / 2),
                np.log1p(excess),
                np.sqrt(excess / length_norm),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and a linear SVM that maps its features to a text-level margin."""

    machine: SentenceClassifier
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity score, from 0 to 1."""
        batches = text_chunk_slices(texts, _SCORING_BATCH_BYTES)
        features = np.vstack(
            [self.machine.evidence(Sentences.of(texts[batch])) for batch in batches]
        )
        return margin_to_confidence(features @ self.weights + self.bias)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train on the ``text`` of a sample of documents with a 0/1 ``toxic`` value in ``labels``.

    The sample is class-balanced, contains about ``max_documents`` full texts and never exceeds
    ``max_bytes``. Null labels are skipped, and the toxic label takes precedence if a ``doc_id``
    has conflicting labels. If either class has no words, the model classifies nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("label")
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sample_balanced(doc_labels, max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts, is_toxic = collect_texts(sample, max_bytes)
    model = fit_on_texts(texts, is_toxic.astype(bool))
    # Arrow would otherwise hold the memory used for training until the application exits.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``toxicity`` column that scores each full ``text`` from 0 to 1.

    A score of at least ``THRESHOLD`` is toxic. Only the text is read, so equal texts get equal
    scores. A null or empty text gets the same low score as a sentence without words. Tokenization
    splits on whitespace, so scripts written without it must be segmented first.
    """
    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a filter on the column.
    score_udf = F.arrow_udf(
        lambda texts: pa.array(model.score(texts)), "double"
    ).asNondeterministic()
    return docs.withColumn("toxicity", score_udf(F.col("text").cast("string")))


def fit_on_texts(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit a toxicity model on in-memory texts."""
    sentences = Sentences.of(texts)
    classifier = _fit_sentence_classifier(sentences, is_toxic)
    if not len(classifier.weights):
        return ToxicityModel(classifier, np.zeros(_EVIDENCE), classifier.bias)
    examples = [(slice(None), features) for features in classifier.evidence(sentences)]
    return ToxicityModel(
        classifier, *fit_svm(examples, is_toxic, _EVIDENCE, _TEXT_SVM_COST)
    )


def _fit_sentence_classifier(
    sentences: Sentences, is_toxic: np.ndarray
) -> SentenceClassifier:
    """Fit the sentence SVM with hard negative mining.

    Each pass adds the clean words and sentences that the previous pass scored as most toxic.
    """
    model = SentenceClassifier(
        Landmarks(pa.array([], pa.string())), np.zeros(0, np.float32), -1.0
    )
    sentence_ids = arrays.parent_indices(sentences.sizes)
    text_ids = arrays.parent_indices(sentences.per_text)[sentence_ids]
    has_letters = (pc.binary_length(sentences.vocabulary).to_numpy() > 0)[
        sentences.words
    ]
    in_toxic = has_letters & is_toxic[text_ids]
    in_clean = has_letters & ~is_toxic[text_ids]
    if not (in_toxic.any() and in_clean.any()):
        return model

    rng = np.random.default_rng(0)
    cue_ids, cue_positions = _find_cue_words(sentences, text_ids, in_toxic, in_clean)
    cue_positions = rng.permutation(cue_positions)[:_TOXIC_SENTENCES]
    cue_words = sentences.vocabulary.take(sentences.words[cue_positions])
    obfuscated = pa.array(
        [_obfuscate_word(word, rng) for word in cue_words.to_pylist()], pa.string()
    )

    clean_sentences = np.flatnonzero(~np.repeat(is_toxic, sentences.per_text))
    clean_words = np.unique(sentences.words[in_clean])
    scores = rng.random(len(sentences.vocabulary))
    landmark_ids = cue_ids[:_CUE_LANDMARKS]
    negatives = clean_sentences[:0]
    for pass_index in range(_PASSES):
        if pass_index:
            scores = model.word_margins(sentences)
        landmark_ids = _extend_with_top_k(
            landmark_ids, clean_words, scores, _CLEAN_LANDMARKS_PER_PASS
        )
        negatives = _extend_with_top_k(
            negatives,
            clean_sentences,
            sentences.sums(scores),
            _CLEAN_SENTENCES_PER_PASS,
        )
        landmarks = Landmarks(sentences.vocabulary.take(landmark_ids))
        whitening = landmarks.whitening()

        toxic_features = _nystrom_features(
            sentences, sentence_ids[cue_positions], landmarks, whitening
        )
        delta = landmarks.project(obfuscated, whitening) - landmarks.project(
            cue_words, whitening
        )
        features = [
            *toxic_features,
            *(toxic_features + delta),
            *_nystrom_features(sentences, negatives, landmarks, whitening),
        ]
        weights, bias = fit_svm(
            [(slice(None), vector) for vector in features],
            np.arange(len(features)) < 2 * len(toxic_features),
            whitening.shape[1],
            _SENTENCE_SVM_COST,
        )
        model = SentenceClassifier(landmarks, whitening @ weights, bias)
    return model


def _find_cue_words(
    sentences: Sentences,
    text_ids: np.ndarray,
    in_toxic: np.ndarray,
    in_clean: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue word ids, most significant first, and their positions in toxic texts."""
    words = sentences.words.astype(np.int64)
    vocab_size = len(sentences.vocabulary)

    def count_distinct_contexts(mask: np.ndarray) -> np.ndarray:
        # Repeats within a text and duplicate texts shouldn't inflate the counts, so count a word's
        # distinct texts or its distinct preceding words, whichever are fewer.
        counts = []
        for context in (text_ids, np.roll(words, 1)):
            pairs = np.sort(words[mask] << 32 | context[mask])
            counts.append(
                np.bincount(
                    pairs[arrays.find_runs(pairs)[0]] >> 32, minlength=vocab_size
                )
            )
        return np.minimum(*counts) + 1e-9

    toxic_counts = count_distinct_contexts(in_toxic)
    clean_counts = count_distinct_contexts(in_clean)
    stems = pc.utf8_slice_codeunits(
        sentences.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    stem_ids = stems.indices.to_numpy()
    # Individual word forms are rare, so a form that skews toxic may use its stem's pooled score.
    stem_scores = _cue_significance(
        np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, clean_counts)
    )[stem_ids]
    scores = np.maximum(
        _cue_significance(toxic_counts, clean_counts),
        np.where(toxic_counts > clean_counts, stem_scores, -np.inf),
    )

    positions = np.flatnonzero(in_toxic)
    token_scores = scores[words[positions]]
    ranked_positions = positions[np.lexsort((-token_scores, text_ids[positions]))]
    top_per_text = ranked_positions[arrays.find_runs(text_ids[ranked_positions])[0]]
    positions = np.union1d(top_per_text, positions[token_scores > np.log(vocab_size)])
    cue_ids = np.unique(words[positions])
    return cue_ids[np.argsort(-scores[cue_ids], kind="stable")], positions


def _cue_significance(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio in nats for strongly toxic counts, else a negative score."""
    prior = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    toxic_lift = toxic_counts / (toxic_counts + clean_counts) / prior
    clean_lift = clean_counts / (toxic_counts + clean_counts) / (1 - prior)
    log_likelihood_ratio = toxic_counts * np.log(toxic_lift) + clean_counts * np.log(
        clean_lift
    )
    return np.where(
        toxic_lift > _CUE_ODDS * clean_lift, log_likelihood_ratio, -clean_lift
    )


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Insert a random letter into the word to simulate filter evasion."""
    position = rng.integers(len(word) + 1)
    return word[:position] + chr(rng.integers(ord("a"), ord("z") + 1)) + word[position:]


def _extend_with_top_k(
    selected: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Append the ``k`` highest-scoring candidates that aren't already selected."""
    candidates = np.setdiff1d(candidates, selected, assume_unique=True)
    return np.concatenate(
        [selected, candidates[np.argsort(-scores[candidates], kind="stable")[:k]]]
    )


def _nystrom_features(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    landmarks: Landmarks,
    whitening: np.ndarray,
) -> np.ndarray:
    """Compute the Nyström feature vectors of the given sentences."""
    features = np.zeros((len(sentence_ids), whitening.shape[1]), np.float32)
    for chunk in arrays.chunk_slices(sentences.sizes[sentence_ids], 1 << 13):
        words, sizes = sentences.distinct_words(sentence_ids[chunk])
        unique_words, inverse = np.unique(words, return_inverse=True)
        word_features = landmarks.project(
            sentences.vocabulary.take(unique_words), whitening
        )
        features[chunk] = arrays.row_sums(word_features[inverse], sizes)
    return features
