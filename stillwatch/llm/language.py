"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share. It is normalized so that a text's similarity with itself is 1. The Nystrom
method approximates the full training kernel from a small set of landmark texts, and a one-vs-rest
regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    block_udf,
    cache_per_worker,
)
from stillwatch.llm.training_sample import sample_doc_ids
from stillwatch.runtime import materialize

UNDETERMINED = "und"

# A sort key packs an n-gram hash in its high bits and the text's index in the block in its low bits.
_TEXT_INDEX_BITS = 7
_BLOCK_LIMITS = {"size": 2**17, "rows": 2**_TEXT_INDEX_BITS}
_SLICE_CHARS = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_PATTERN = r"\p{L}"


class NgramSpectra(NamedTuple):
    """Sorted n-gram hashes (``grams``) and their presence matrix (``present``) for a block of texts."""

    grams: np.ndarray
    present: np.ndarray

    def times(self, grams: np.ndarray, get_rows) -> np.ndarray:
        """Multiply the L2-normalized presence vectors by a matrix indexed by sorted ``grams``."""
        indices = np.minimum(np.searchsorted(grams, self.grams), len(grams) - 1)
        is_known = grams[indices] == self.grams
        products = self.present[is_known].astype(np.float32).T @ get_rows(
            indices[is_known]
        )
        return (
            products
            / np.sqrt(np.maximum(np.count_nonzero(self.present, axis=0), 1))[:, None]
        )


def compute_ngram_spectra(texts: list[str], max_gram: int) -> NgramSpectra:
    """Compute the 57-bit n-gram hashes of each text, lowercased and padded with a space at each end."""
    keys = [
        _hash_ngrams(f" {text.lower()} ", max_gram) | i for i, text in enumerate(texts)
    ]
    keys = np.sort(np.concatenate(keys))
    hashes = keys >> _TEXT_INDEX_BITS
    is_run_start = _run_start_mask(hashes)
    present = np.zeros((is_run_start.sum(), len(texts)), bool)
    present[is_run_start.cumsum() - 1, keys & (2**_TEXT_INDEX_BITS - 1)] = True
    return NgramSpectra(hashes[is_run_start], present)


def _hash_ngrams(text: str, max_gram: int) -> np.ndarray:
    """Return the distinct n-gram hashes, reading long text in overlapping chunks to bound memory."""
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(text), _SLICE_CHARS):
        chunk = text[start : start + _SLICE_CHARS + max_gram - 1]
        code_points = (
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        )
        grams = [code_points * _HASH_MULTIPLIER]
        for length in range(1, max_gram):
            grams.append((grams[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
        hashes = np.sort(
            np.concatenate([hashes, *grams]) >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS
        )
        hashes = hashes[_run_start_mask(hashes)]
    return hashes


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])


@dataclass(frozen=True)
class Landmarks:
    """Nystrom landmark texts. ``present`` is a bit-packed n-gram by landmark presence matrix."""

    max_gram: int
    grams: np.ndarray
    present: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: list[str], max_gram: int) -> Landmarks:
        grams_per_text = [
            compute_ngram_spectra([text], max_gram).grams for text in texts
        ]
        grams = np.unique(np.concatenate(grams_per_text))
        present = np.zeros((len(grams), (len(texts) + 7) // 8), np.uint8)
        for i, text_grams in enumerate(grams_per_text):
            present[np.searchsorted(grams, text_grams), i // 8] |= 128 >> i % 8
        return cls(
            max_gram,
            grams,
            present,
            np.sqrt([len(text_grams) for text_grams in grams_per_text]),
        )

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Compute the kernel matrix between a block of texts and the landmarks."""
        return (
            compute_ngram_spectra(texts, self.max_gram).times(self.grams, self._rows)
            / self.norms
        )

    def own_kernel(self) -> np.ndarray:
        overlap_counts = sum(rows.T @ rows for rows in self._all_rows())
        return overlap_counts / np.outer(self.norms, self.norms)

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert kernel coefficients to n-gram weights, so scoring takes one matrix product."""
        scaled = coefficients / self.norms[:, None]
        return np.concatenate([rows @ scaled for rows in self._all_rows()])

    def _rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.present[indices], axis=1, count=len(self.norms)
        ).astype(np.float32)

    def _all_rows(self, batch_size: int = 4096):
        return (
            self._rows(slice(start, start + batch_size))
            for start in range(0, len(self.grams), batch_size)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier fitted by `train_language_model`, with one weight per n-gram and language."""

    languages: tuple[str, ...]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def responses(self, texts: list[str]) -> np.ndarray:
        """Return the raw regression score of each language for each text in a block."""
        return compute_ngram_spectra(texts, self.max_gram).times(
            self.grams, self.weights.__getitem__
        )

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-scoring language and its share of the total positive score."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = self.responses(texts)
        clipped_scores = np.maximum(scores, 1e-9)
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.where(
            has_letters, np.array(self.languages)[scores.argmax(1)], UNDETERMINED
        )
        return predictions, has_letters * (
            clipped_scores.max(1) / clipped_scores.sum(1)
        ).round(9)


def train_language_model(
    labelled_df: DataFrame,
    max_training_rows: int = 8192,
    num_landmarks: int = 256,
    max_gram: int = 3,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_training_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, roughly balanced across languages, and the first
    ``num_landmarks`` become the landmarks. Rows with a null id, a null language or no letters are
    ignored. The kernel is computed on the executors; only the landmarks and the bounded-size kernel
    matrix are collected to the driver.
    """
    sample_df = _balanced_sample(labelled_df, max_training_rows)
    landmarks_df = (
        sample_df.orderBy("priority", "text").limit(num_landmarks).select("text")
    )
    texts = [row.text for row in landmarks_df.collect()]
    if not texts:
        return LanguageModel((), max_gram, np.empty(0, np.uint64), np.empty((0, 0)))
    landmarks = Landmarks.of(texts, max_gram)
    get_landmarks = cache_per_worker(
        labelled_df.sparkSession, Landmarks, *astuple(landmarks)
    )

    def landmark_kernel(block: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            get_landmarks().kernel(block.to_pylist()).astype(np.float32)
        )

    kernel = block_udf(landmark_kernel, "array<float>", **_BLOCK_LIMITS)("text")
    table = (
        sample_df.select("lang", "priority", kernel.alias("kernel"))
        .toArrow()
        .sort_by("priority")
    )
    languages, label_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    kernel = list_array_to_matrix(table["kernel"], len(texts))
    targets = np.eye(len(languages))[label_idx]
    coefficients = fit_nystrom_ridge(kernel, landmarks.own_kernel(), targets, ridge)
    return LanguageModel(
        tuple(languages),
        max_gram,
        landmarks.grams,
        landmarks.gram_weights(coefficients),
    )


def fit_nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit one ridge coefficient per landmark and target. Duplicate landmarks are tolerated."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    regularized = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularized, features.T @ targets)


def _balanced_sample(labelled_df: DataFrame, size: int) -> DataFrame:
    """Draw a language-balanced sample, selecting ids first so only sampled texts are shuffled."""
    valid_df = labelled_df.select("doc_id", "lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    sample_df = materialize(
        valid_df.join(sample_doc_ids(valid_df, size, "lang"), "doc_id")
    )
    sample_df = sample_df.filter(F.col("text").rlike(_LETTER_PATTERN))
    first_row = F.min(F.struct("priority", "lang", "text")).alias("row")
    return sample_df.groupBy("doc_id").agg(first_row).select("row.*")


def predict_language(
    spark: SparkSession, text: Column | str, model: LanguageModel
) -> Column:
    """Return a struct of ``lang_pred`` and a ``score`` in [0, 1], based only on the full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model is
    empty. Ties are broken alphabetically by language.
    """
    get_model = cache_per_worker(spark, LanguageModel, *astuple(model))

    def identify(block: pa.Array) -> pa.Array:
        predictions = get_model().predict(block.to_pylist())
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return block_udf(identify, "lang_pred string, score double", **_BLOCK_LIMITS)(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the `predict_language` fields for every row, including duplicates."""
    predictions_df = docs.select(
        "doc_id", predict_language(docs.sparkSession, "text", model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Rows are returned unmodified, and ``languages`` defaults to all of the model's languages. An
    empty model cannot classify text, so it keeps every row that contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = predict_language(docs.sparkSession, "text", model)
    is_target_language = F.col("found.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return (
        docs.select(F.struct("*").alias("document"), prediction.alias("found"))
        .filter(is_target_language & (F.col("found.score") >= min_score))
        .select("document.*")
    )
