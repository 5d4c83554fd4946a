"""Language identification using hierarchical classification.

A first level of linear support vector machines (SVMs) predicts the language family. Within that
family, one SVM per language pair separates closely related languages. Both levels use hashed
character n-grams of the full text. Prediction requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.sampling import sample_balanced, collect_texts
from playmart.llm.svm import TrainingExample, margin_to_confidence, fit_svm
from playmart.llm.words import text_chunk_slices

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_SVM_COST = 1.0
_EXCERPT_WORDS = 6
_PREDICTION_SCHEMA = "lang_pred string, family string, score double"


@dataclass(frozen=True)
class _Features:
    """Sparse unit vectors holding the square roots of each text's relative n-gram frequencies."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        """Extract features for one ``text_chunk_slices`` chunk. Texts without letters have none."""
        codepoints, rows = _extract_letter_codepoints(texts)
        row_bits = rows.astype(np.uint32) << _FEATURE_BITS
        hashes = np.zeros(len(codepoints) + 1, np.uint32)
        keys = []
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codepoints[shift:]) * np.uint32(
                0x9E3779B1
            )
            is_valid = (
                row_bits[shift:] == row_bits[: len(hashes)] if shift else codepoints > 1
            )
            keys.append((row_bits[shift:] | hashes >> (32 - _FEATURE_BITS))[is_valid])
        keys = np.sort(np.concatenate(keys))
        starts, counts = arrays.find_runs(keys)
        keys = keys[starts]
        counts = counts.astype(np.float32)
        sizes = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
        values = np.sqrt(counts / np.repeat(arrays.row_sums(counts, sizes), sizes))
        return cls(keys.astype(np.int64) & (2**_FEATURE_BITS - 1), values, sizes)

    def select(self, row_mask: np.ndarray) -> "_Features":
        value_mask = np.repeat(row_mask, self.sizes)
        return _Features(
            self.slots[value_mask], self.values[value_mask], self.sizes[row_mask]
        )

    def examples(self) -> list[TrainingExample]:
        offsets = arrays.sizes_to_offsets(self.sizes)[1:-1]
        return list(zip(np.split(self.slots, offsets), np.split(self.values, offsets)))


@dataclass(frozen=True)
class _Duels:
    """A one-vs-one classifier with a linear SVM for each pair of classes in ``names``."""

    names: list[str]
    machines: dict[tuple[int, int], tuple[np.ndarray, float]]

    @classmethod
    def fit(
        cls, examples: list[TrainingExample], labels: np.ndarray, classes: list[str]
    ) -> "_Duels":
        svms = {}
        for positive, negative in combinations(range(len(classes)), 2):
            rows = np.flatnonzero(
                (labels == classes[positive]) | (labels == classes[negative])
            )
            svms[positive, negative] = fit_svm(
                [examples[row] for row in rows],
                labels[rows] == classes[positive],
                2**_FEATURE_BITS,
                _SVM_COST,
            )
        return cls(classes, svms)

    def winners(self, features: _Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its lowest pairwise confidence."""
        votes = np.zeros((len(self.names), len(features.sizes)))
        min_confidence = np.ones_like(votes)
        for pair, (weights, bias) in self.machines.items():
            products = weights[features.slots] * features.values
            confidence = margin_to_confidence(
                arrays.row_sums(products, features.sizes) + bias
            )
            for class_idx, class_confidence in zip(pair, (confidence, 1 - confidence)):
                votes[class_idx] += class_confidence > 0.5
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], class_confidence
                )
        best = (votes + min_confidence).argmax(axis=0)
        return (
            np.array(self.names, object)[best],
            min_confidence[best, np.arange(len(best))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier plus one language classifier per family."""

    families: _Duels
    languages: dict[str, _Duels]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred``, ``family`` and ``score`` of each text."""
        return pa.concat_arrays(
            [self._predict(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        features = _Features.of(texts)
        language, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            has_features = features.sizes > 0
            family[has_features], score[has_features] = self.families.winners(
                features.select(has_features)
            )
            for family_name, classifier in self.languages.items():
                in_family = has_features & (family == family_name)
                language[in_family], confidence = classifier.winners(
                    features.select(in_family)
                )
                score[in_family] *= confidence
        columns = [
            pa.array(language, pa.string()),
            pa.array(family, pa.string()),
            score,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "family", "score"])


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_documents: int = 3000,
    max_bytes: int = 12 << 20,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of documents sampled by ``doc_id``.

    The sample has about ``max_documents`` full texts, balanced across languages and capped at
    ``max_bytes``. Rows with a null ``lang`` or no letters are ignored. A short excerpt of each
    text is added as a training example so that the model also handles very short texts.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label"))
    texts, labels = collect_texts(sample_balanced(labelled, max_documents), max_bytes)
    texts, labels = pa.concat_arrays([texts, _extract_excerpts(texts)]), np.tile(
        labels, 2
    )
    feature_chunks = (_Features.of(texts[chunk]) for chunk in text_chunk_slices(texts))
    examples = [
        example for features in feature_chunks for example in features.examples()
    ]
    valid_rows = [row for row, (slots, _) in enumerate(examples) if len(slots)]
    examples, labels = [examples[row] for row in valid_rows], labels[valid_rows]

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [family_by_lang.get(label, label) for label in labels], object
    )
    langs_by_family = {
        family: sorted(set(labels[family_labels == family]))
        for family in sorted(set(family_labels))
    }
    lang_classifiers = {
        family: _Duels.fit(examples, labels, codes)
        for family, codes in langs_by_family.items()
    }
    return LanguageModel(
        _Duels.fit(examples, family_labels, list(langs_by_family)), lang_classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family`` and ``score`` (0 to 1), predicted from the full ``text``.

    Only the text is used, so identical texts get identical predictions. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model had no training data.
    Ties are broken alphabetically. Existing columns with the output names are replaced.
    """
    predict_udf = F.arrow_udf(lambda texts: model.predict(texts), _PREDICTION_SCHEMA)
    prediction = predict_udf(F.col("text").cast("string"))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "family", "score")}
    )


def _extract_letter_codepoints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with 1 marking word boundaries, and their row indices."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = arrays.parent_indices(np.array([len(text) for text in padded]))
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    follows_letter = np.roll(is_letter, 1)
    leading_boundaries = np.flatnonzero(~is_letter & np.roll(is_letter, -1))
    keep_mask = is_letter | follows_letter
    keep_mask[leading_boundaries[arrays.find_runs(rows[leading_boundaries])[0]]] = True
    return np.where(is_letter, codepoints, np.uint32(1))[keep_mask], rows[keep_mask]


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    rng = np.random.default_rng(0)
    excerpts = []
    for text in texts.to_pylist():
        words = text.split()
        start = rng.integers(max(len(words), 1))
        excerpts.append(
            " ".join(words[start : start + rng.integers(_EXCERPT_WORDS) + 1])
        )
    return pa.array(excerpts, texts.type)
