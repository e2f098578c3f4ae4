"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed byte n-grams. Spherical k-means fits several centroids
per language to cover different scripts or registers. A text is rejected as an outlier if it is further from its
nearest centroid than that language's training texts of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import broadcast_model, collect_bounded, materialize_bounded
from shoplens.llm.frames import quoted_col, apply_text_udf, uniform, sanitize_text
from shoplens.llm.words import (
    ALPHABETIC_TABLE,
    SPACE,
    iter_chunk_slices,
    concat_utf8,
    list_array,
    struct_array,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_BYTES = 4
DIMENSION_BITS = 13
DIMENSIONS = 2**DIMENSION_BITS
MAX_KMEANS_STEPS = 25
# Clusters below this fraction of a language's sample are noise and would only match noise from other languages.
MIN_CLUSTER_SHARE = 0.05
# The rejection radius is the expected log distance plus this many robust standard deviations (at least MIN_MARGIN).
REJECTION_DEVIATIONS = 4.0
MIN_MARGIN = 0.45

_LANGUAGE_MODEL_SCHEMA = "lang string, centroids array<float>, log_lengths array<double>, radii array<double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model of unit `centroids`, their language indices (`owners`) and per-language rejection `radii` by length."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    owners: np.ndarray
    radii: list[tuple[list[float], list[float]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        centroids_per_language: int = 4,
        rows_per_language: int = 1000,
    ) -> LanguageIdentifier:
        """Fit the model on rows that have a language label and contain at least one letter.

        Document frequencies are computed over all such rows. Centroids and radii are fitted on the executors, using
        a hash-based sample of at most `rows_per_language` distinct texts per language.
        """
        labeled = docs.select(
            quoted_col(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        labeled = labeled.where(
            F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
        ).withColumn("draw", uniform("text"))
        idf = _compute_idf(labeled)

        def vectorize(texts: pa.Array) -> pa.Array:
            vectors, log_lengths = _compute_tfidf_vectors(texts, idf)
            return struct_array(
                vector=[vector.tobytes() for vector in vectors], log_length=log_lengths
            )

        def fit_language(sample: pa.Table) -> pa.Table:
            indices = pc.sort_indices(sample["draw"]).to_pylist()[:rows_per_language]
            vectors = np.array(
                [
                    np.frombuffer(sample["vector"][row].as_buffer(), np.float32)
                    for row in indices
                ]
            )
            centroids, cosines = spherical_kmeans(vectors, centroids_per_language)
            endpoints, radii = _fit_rejection_radii(
                sample["log_length"].to_numpy()[indices], cosines
            )
            flat_centroids = list_array([centroids.size], centroids.ravel())
            return pa.table(
                {
                    "lang": sample["lang"][:1],
                    "centroids": flat_centroids,
                    "log_lengths": [endpoints],
                    "radii": [radii],
                }
            )

        text_counts = materialize_bounded(
            labeled.groupBy("lang").agg(F.count_distinct("draw").alias("n")),
            MAX_LANGUAGES,
            "languages",
        )
        sampled = labeled.join(F.broadcast(text_counts), "lang").where(
            F.col("draw") * F.col("n") < rows_per_language + 20
        )
        features = apply_text_udf(vectorize, "vector binary, log_length double", "text")
        vectorized = (
            sampled.dropDuplicates(["lang", "draw"])
            .withColumn("text", features)
            .select("lang", "draw", "text.*")
        )
        fitted = (
            vectorized.groupBy("lang")
            .applyInArrow(fit_language, _LANGUAGE_MODEL_SCHEMA)
            .toArrow()
            .sort_by("lang")
        )
        centroids = (
            pc.list_flatten(fitted["centroids"]).to_numpy().reshape(-1, DIMENSIONS)
        )
        language_indices = np.repeat(
            np.arange(len(fitted)),
            pc.list_value_length(fitted["centroids"]).to_numpy() // DIMENSIONS,
        )
        radii = list(
            zip(
                fitted["log_lengths"].to_pylist(),
                fitted["radii"].to_pylist(),
                strict=True,
            )
        )
        return cls(idf, fitted["lang"].to_pylist(), centroids, language_indices, radii)

    def identify(
        self, docs: DataFrame, text_col: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add a struct column with the following fields, without a shuffle:

        - `nearest`: the nearest centroid's language, with ties broken by name; `score`: the cosine similarity to it.
        - `rejected`: whether the text is outside that language's rejection radius.
        - `lang`: `und` if rejected, otherwise `nearest`.

        Both languages are `und` and the score is 0 if the text is null or has no letters, or if the model is empty.
        """
        get_model = broadcast_model(self)
        result_schema = "nearest string, score double, rejected boolean, lang string"
        return docs.withColumn(
            output,
            apply_text_udf(
                lambda texts: get_model().classify(texts), result_schema, text_col
            ),
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Classify one chunk of texts, returning the struct described in `identify`."""
        nearest = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            vectors, log_lengths = _compute_tfidf_vectors(texts, self.idf)
            cosines = vectors @ self.centroids.T
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            predictions = self.owners[cosines.argmax(axis=1)]
            scores = np.where(
                has_letter, cosines.max(axis=1).astype(float).clip(0, 1).round(4), 0.0
            )
            for language_index in np.unique(predictions):
                mask = has_letter & (predictions == language_index)
                nearest[mask] = self.languages[language_index]
                rejected[mask] = _log_distance(scores[mask]) > np.interp(
                    log_lengths[mask], *self.radii[language_index]
                )
        lang = np.where(rejected, UNDETERMINED, nearest)
        return struct_array(nearest=nearest, score=scores, rejected=rejected, lang=lang)


def spherical_kmeans(
    vectors: np.ndarray, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to `max_clusters` unit centroids to randomly ordered unit vectors, using round-robin initialization.

    Also returns each vector's leave-one-out cosine similarity to the nearest centroid, to estimate unseen scores.
    """
    labels = np.arange(len(vectors)) % max_clusters
    for _ in range(MAX_KMEANS_STEPS):
        cluster_sizes = np.bincount(labels)
        membership = labels[:, None] == np.flatnonzero(
            cluster_sizes >= min(MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max())
        )
        cluster_sums = membership.T.astype(np.float32) @ vectors
        previous_labels = labels
        labels = (vectors @ _l2_normalise(cluster_sums).T).argmax(axis=1)
        if np.array_equal(labels, previous_labels):
            break
    dot_products = vectors @ cluster_sums.T
    squared_norms = (cluster_sums**2).sum(axis=1) - membership * (2 * dot_products - 1)
    return _l2_normalise(cluster_sums), (
        (dot_products - membership) / np.sqrt(np.maximum(squared_norms, 1))
    ).max(axis=1)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count each text's hashed n-grams of two or more bytes, after normalizing case, punctuation and whitespace."""
    raw_bytes, offsets = concat_utf8(pc.utf8_lower(texts))
    letters = np.frombuffer(b" " + raw_bytes.translate(ALPHABETIC_TABLE), np.uint8)
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row in range(len(texts)):
        padded = letters[offsets[row] : offsets[row + 1] + 1]
        is_letter = padded != SPACE
        ngrams = [padded[is_letter | np.append(True, is_letter[:-1])].astype(np.uint32)]
        for byte_offset in range(1, MAX_NGRAM_BYTES):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][byte_offset:])
        feature_indices = np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> (
            32 - DIMENSION_BITS
        )
        counts[row] = np.bincount(feature_indices, minlength=DIMENSIONS)
    return counts


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit TF-IDF vectors using square-root term frequencies, and the log1p of each text's n-gram count."""
    counts = _count_ngrams(texts)
    return _l2_normalise(np.sqrt(counts) * idf), np.log1p(
        counts.sum(axis=1, dtype=float)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per dimension. Each task emits its document frequencies, then its text count last."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for chunk_slice in iter_chunk_slices(batch["text"]):
                doc_freqs[:-1] += (_count_ngrams(batch["text"][chunk_slice]) > 0).sum(
                    axis=0, dtype=np.int16
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "cell long, holders long"
    )
    totals = collect_bounded(
        partial_counts.groupBy("cell").agg(F.sum("holders").alias("n")),
        DIMENSIONS + 1,
        "dimensions",
    )
    doc_freqs = np.zeros(DIMENSIONS + 1)
    doc_freqs[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _log_distance(cosines: np.ndarray) -> np.ndarray:
    """Return log(tan(angle)), a distance that decreases roughly linearly with log text length."""
    return np.log(np.tan(np.arccos(np.clip(cosines, 1e-6, 1 - 1e-3))))


def _fit_rejection_radii(
    log_lengths: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a language's maximum accepted log distance as a line over log length, and return its two endpoints."""
    distances = _log_distance(cosines.astype(float))
    design_matrix = np.column_stack(
        [np.ones(len(distances)), log_lengths - log_lengths.mean()]
    )
    is_inlier = np.ones(len(distances), bool)
    for _ in range(3):
        coefficients = np.linalg.lstsq(design_matrix[is_inlier], distances[is_inlier])[
            0
        ]
        residuals = np.abs(distances - design_matrix @ coefficients)
        margin = max(REJECTION_DEVIATIONS * 1.4826 * np.median(residuals), MIN_MARGIN)
        is_inlier = residuals <= margin
    endpoints = np.array([0.0, np.quantile(log_lengths, 0.9)])
    return (
        endpoints,
        coefficients[0] + coefficients[1] * (endpoints - log_lengths.mean()) + margin,
    )
