"""Nearest-centroid language identification on TF-IDF character n-gram vectors.

Each text is vectorised by counting the hashed 1-, 2- and 3-grams of its lower-cased words, then applying
sublinear TF scaling, IDF weighting and L2 normalisation. Spherical k-means fits a few centroids per
language to cover its scripts and registers. Texts too far from their nearest centroid are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from factorloom.functions.values import deterministic_uniform
from factorloom.llm.documents import map_text_blocks, to_struct_array, text_column
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets
from factorloom.llm.words import fold_characters
from factorloom.operators.blocks import per_group
from factorloom.operators.skew import sample_per_group
from factorloom.session import materialize

UNDETERMINED = "und"
BLOCK_BYTES = 2**18
BLOCK_CELLS = 2**20
# An odd constant close to 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CENTROID_BATCH_SIZE = 64
MIN_CLUSTER_SIZE = 10


def _count_ngrams(texts: pa.StringArray, bits: int) -> np.ndarray:
    """Return one row of ``2**bits`` hashed n-gram counts per text. N-grams may start or end with a word boundary."""
    characters = fold_characters(texts, "LM")
    prev_chars = characters.values[:-2]
    curr_chars = characters.values[1:-1]
    next_chars = characters.values[2:]
    unigrams = curr_chars * HASH_MULTIPLIER
    bigrams = (unigrams ^ unigrams >> 15) + (next_chars + 1) * HASH_MULTIPLIER
    bigrams = (bigrams ^ bigrams >> 13) * HASH_MULTIPLIER
    trigrams = ((bigrams ^ bigrams >> 15) + prev_chars + 1) * HASH_MULTIPLIER
    # N-grams centred on a non-letter are counted in an extra row, which is then dropped.
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), characters.lengths)[1:-1]
    rows[curr_chars == 0] = len(texts)
    flat_indices = np.stack([unigrams, bigrams, trigrams]) >> (32 - bits) | rows << bits
    return np.bincount(
        flat_indices.ravel(), minlength=(len(texts) + 1) << bits
    ).reshape(-1, 2**bits)[:-1]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.divide(vectors, np.where(norms > 0, norms, 1)[:, None], out=vectors)


def _tfidf_vectors(texts: pa.StringArray, idf: np.ndarray) -> np.ndarray:
    sublinear_tf = np.sqrt(_count_ngrams(texts, len(idf).bit_length() - 1))
    return _l2_normalise(np.multiply(sublinear_tf, idf, out=sublinear_tf))


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _compute_idf(labelled_df: DataFrame, bits: int) -> np.ndarray:
    def count_doc_freqs(blocks):
        # The last element holds the total document count.
        doc_freqs = np.zeros(2**bits + 1, np.int64)
        for block in blocks:
            doc_freqs += np.append(
                np.count_nonzero(_count_ngrams(block["text"], bits), axis=0),
                block.num_rows,
            )
        ngram_ids = np.flatnonzero(doc_freqs)
        yield {"gram": ngram_ids, "n_documents": doc_freqs[ngram_ids]}

    counts_df = map_text_blocks(
        labelled_df,
        [],
        count_doc_freqs,
        "gram long, n_documents long",
        BLOCK_BYTES,
        BLOCK_CELLS >> bits,
    )
    ngram_ids, totals = counts_df.groupBy("gram").sum("n_documents").toArrow().columns
    doc_freqs = np.zeros(2**bits + 1)
    doc_freqs[ngram_ids.to_numpy()] = totals.to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm on the unit sphere until an assignment repeats, dropping undersized clusters."""
    n_clusters = max(1, min(n_clusters, len(vectors) // MIN_CLUSTER_SIZE))
    assignments = np.arange(len(vectors)) % n_clusters
    seen = set()
    while assignments.tobytes() not in seen:
        seen.add(assignments.tobytes())
        membership = assignments == np.arange(n_clusters)[:, None]
        membership = membership[
            membership.sum(axis=1) >= min(MIN_CLUSTER_SIZE, len(vectors))
        ]
        centroids = _l2_normalise(membership.astype(vectors.dtype) @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _to_sparse(vectors: np.ndarray) -> dict:
    """Return the indices (``grams``) and ``values`` of each vector's non-zero entries."""
    rows, ngram_ids = np.nonzero(vectors)
    ngram_ids = RaggedArray(
        ngram_ids.astype(np.int32),
        lengths_to_offsets(np.count_nonzero(vectors, axis=1)),
    )
    return {
        "grams": ngram_ids.to_lists(),
        "values": ngram_ids.with_values(vectors[rows, ngram_ids.values]).to_lists(),
    }


def to_dense(sparse: pa.Table, n_features: int, dtype=np.float64) -> np.ndarray:
    ngram_ids = RaggedArray.from_lists(sparse["grams"])
    vectors = np.zeros((sparse.num_rows, n_features), dtype)
    vectors[ngram_ids.owners(), ngram_ids.values] = RaggedArray.from_lists(
        sparse["values"]
    ).values
    return vectors


@dataclass(frozen=True)
class LanguageModel:
    """Sparse unit-norm ``centroids``, each with a language and a cosine-distance rejection radius."""

    idf: np.ndarray
    centroids: pa.Table
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_centroids: int = 4,
        samples_per_language: int = 1000,
        bits: int = 14,
        coverage: float = 0.995,
        max_bytes: int = 2**27,
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Document frequencies are computed over all labelled rows. Centroids are fitted on at most
        ``samples_per_language`` rows, sampled by a hash of id and text. A language's radius is the ``coverage``
        quantile of its sample's distances. Vectors have ``2**bits`` dimensions. The model is shipped to every
        task, so centroids larger than ``max_bytes`` raise ``ValueError`` before they are collected. The
        defaults allow at least 256 languages.
        """
        labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).where(
            "lang IS NOT NULL"
        )
        idf = _compute_idf(labelled_df, bits)

        def vectorise_blocks(blocks):
            for block in blocks:
                block = block.filter(_has_letter(block["text"]))
                vectors = _tfidf_vectors(block["text"], idf).astype(np.float32)
                yield {"lang": block["lang"], "rank": block["rank"]} | _to_sparse(
                    vectors
                )

        def fit_centroids(group):
            vectors = to_dense(group.sort_by("rank"), len(idf), np.float32)
            centroids = _spherical_kmeans(vectors, n_centroids)
            radius = np.quantile(
                1 - (vectors @ centroids.T).max(axis=1), coverage, method="higher"
            )
            return {
                "number": range(len(centroids)),
                "radius": [radius] * len(centroids),
            } | _to_sparse(centroids)

        sparse_schema = "grams array<int>, values array<float>"
        sample_df = sample_per_group(
            labelled_df,
            ["lang"],
            deterministic_uniform(0, "doc_id", "text"),
            samples_per_language,
        )
        schema = f"lang string, rank int, {sparse_schema}"
        vectors_df = map_text_blocks(
            sample_df,
            ["lang", "rank"],
            vectorise_blocks,
            schema,
            BLOCK_BYTES,
            BLOCK_CELLS >> bits,
        )
        fitted = materialize(
            per_group(
                vectors_df,
                ["lang"],
                fit_centroids,
                f"number int, radius float, {sparse_schema}",
            )
        )
        if (
            n_bytes := 8 * (fitted.agg(F.sum(size("grams"))).first()[0] or 0)
        ) > max_bytes:
            raise ValueError(
                f"The centroids take {n_bytes} bytes; merge languages, or use fewer centroids or bits"
            )
        fitted = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("number", "ascending")]
        )
        return cls(
            idf,
            fitted.select(["grams", "values"]),
            fitted["lang"].to_pylist(),
            fitted["radius"].to_numpy(),
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``language``.

    ``language`` is ``nearest``, or ``und`` if the text falls outside that language's radius. Null texts and
    texts without letters get ``und`` in both columns and a score of 0, as do all texts if the model is
    empty. Ties are broken by language name. Each row is classified independently on its full text,
    regardless of its id. Existing columns with these names are overwritten.
    """

    def classify_batch(texts):
        # Column 0 represents ``und`` and is selected only when there is nothing to compare.
        similarities = np.full((len(texts), 1 + len(model.languages)), -1.0)
        vectors = _tfidf_vectors(texts, model.idf)
        for start in range(0, len(model.languages), CENTROID_BATCH_SIZE):
            centroids = to_dense(
                model.centroids.slice(start, CENTROID_BATCH_SIZE), len(model.idf)
            )
            similarities[:, 1 + start : 1 + start + len(centroids)] = (
                vectors @ centroids.T
            ).round(9)
        similarities[~_has_letter(texts)] = -1
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1)
        within_radius = 1 - score <= np.append(0, model.radii)[nearest] + 1e-6
        labels = pa.array([UNDETERMINED, *model.languages])
        return to_struct_array(
            nearest=labels.take(nearest),
            score=score,
            language=labels.take(nearest * within_radius),
        )

    schema = "nearest string, score double, language string"
    prediction = text_column(
        lambda: classify_batch, schema, BLOCK_BYTES, BLOCK_CELLS // len(model.idf)
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("nearest", "score", "language")}
    )
