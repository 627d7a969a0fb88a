"""Language identification with a nearest-centroid classifier.

Texts are L2-normalized TF-IDF vectors of character n-grams. Spherical k-means fits several
centroids per language, to cover different registers and lengths, and each text is assigned the
language of the centroid with the highest cosine similarity. A text that is too far from its nearest
centroid is rejected as an unknown language.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.ngrams import SparseCounts, CharacterNGrams, document_frequencies
from martwright.llm.tasks import (
    sizes_to_offsets,
    map_groups,
    map_texts,
    make_struct_array,
    segment_sums,
    with_fields,
)
from martwright.operators.joins import lookup_join, materialize_sized

UNDETERMINED = "und"

_KMEANS_PASSES = 6

# Added to relative document frequencies, so that one address or key cannot dominate a short text.
_IDF_SMOOTHING = 0.03

# Short texts are far from every centroid, so thresholds are calibrated per length class.
# A text's length class is the bit length of its n-gram count.
_LENGTH_CLASSES = 14
_MIN_TEXTS_PER_CLASS = 5

# Fraction of a language's texts that can be junk or mislabelled without lowering its threshold.
_LOW_QUANTILE = 0.1

# Noise floor: a centroid overfits a small sample, so its fit does not extrapolate to shorter texts.
_MIN_NOISE = 0.1

_CENTROIDS = "lang string, buckets array<int>, weights array<float>, low array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model with a language, weight column and baseline row per centroid."""

    grams: CharacterNGrams
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    # Baseline per length class: a low quantile of the language's training cosine similarities.
    low_cosines: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 2000,
    ngrams: CharacterNGrams = CharacterNGrams(1, 3, bits=16),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on rows with a language label and at least one letter, without deduplicating them.

    Document frequencies use all these rows. Each language's centroids are fitted on at most
    ``max_texts_per_language`` untruncated texts, sampled by hash. If no rows qualify, the model
    has no languages. ``docs`` is scanned three times.
    """
    labelled = docs.select(F.col(language_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    labelled = labelled.filter("lang IS NOT NULL")
    examples = labelled.filter(F.col("text").rlike(r"\p{L}"))
    [doc_freqs] = document_frequencies(
        examples.withColumn("label", F.lit(0)), ngrams, 1
    )
    relative_freqs = doc_freqs / max(doc_freqs[0], 1)
    idf = (1 + np.log((1 + _IDF_SMOOTHING) / (relative_freqs + _IDF_SMOOTHING))).astype(
        np.float32
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        bags = ngrams.bags(texts)
        weights, length_classes = _normalized_tfidf(bags, idf)
        return make_struct_array(
            buckets=bags.lists(bags.buckets),
            weights=bags.lists(weights),
            size=length_classes,
        )

    schema = "buckets array<int>, weights array<float>, size bigint"
    vectors = (
        _sample_per_language(
            examples, labelled.groupBy("lang").count(), max_texts_per_language
        )
        .select(
            "lang", "draw", map_texts(F.col("text"), vectorize, schema).alias("vector")
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= max_texts_per_language)
        .select("lang", "rank", "vector.*")
    )
    fit = partial(_fit_language_centroids, clusters=centroids_per_language)
    fitted = map_groups(vectors, "lang", fit, _CENTROIDS).toArrow().sort_by("lang")
    centroids = np.zeros((ngrams.size, len(fitted)), np.float32)
    for column, (buckets, weights) in enumerate(
        zip(fitted["buckets"], fitted["weights"])
    ):
        centroids[buckets.values.to_numpy(), column] = weights.values.to_numpy()
    low_cosines = np.array(fitted["low"].to_pylist()).reshape(-1, _LENGTH_CLASSES)
    return LanguageModel(
        ngrams, idf, fitted["lang"].to_pylist(), centroids, low_cosines
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_ratio: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, replacing any columns with those names.

    ``score`` is the whole text's cosine similarity to the nearest centroid, and ``lang_pred`` is
    that centroid's language. A text is ``rejected`` if its score is below ``min_score_ratio`` times
    the 10th-percentile training score for its language and length. The default tolerates a text
    that is half names or code, which scales its similarity by about sqrt(0.5).

    A null text, or one without letters, is labelled 'und' with score 0 and is rejected. A model
    with no languages also predicts 'und', but never rejects a text that has letters. Ties between
    languages go to the first by name.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def classify(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bags = model.grams.bags(texts)
        weights, length_classes = _normalized_tfidf(bags, model.idf)
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = 0.0
        rejected = ~has_letter
        if model.languages:
            cosines = _cosine_similarities(
                bags.buckets, weights, bags.bounds, model.centroids
            )
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).clip(0, 1)
            rejected |= (
                scores < min_score_ratio * model.low_cosines[nearest, length_classes]
            )
            label_ids[has_letter] = nearest[has_letter]
        return make_struct_array(
            lang_pred=labels.take(label_ids),
            score=scores * has_letter,
            rejected=rejected,
        )

    schema = "lang_pred string, score double, rejected boolean"
    prediction = map_texts(F.col(text_column), classify, schema)
    return with_fields(docs, prediction, "lang_pred", "score", "rejected")


def _sample_per_language(
    examples: DataFrame, counts: DataFrame, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` examples per language (all if fewer), without a shuffle."""
    hash_range = 1 << 52
    hashed = examples.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(hash_range)) / hash_range
    )
    with_counts = lookup_join(hashed, materialize_sized(counts), ["lang"], "inner")
    return with_counts.filter(F.col("draw") * F.col("count") < sample_size)


def _normalized_tfidf(
    bags: SparseCounts, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized TF-IDF weights and the length class of each bag of n-grams."""
    weights = bags.counts.astype(np.float32) * idf[bags.buckets]
    norms = np.sqrt(segment_sums(weights * weights, bags.bounds)).astype(np.float32)
    n_bits = np.frexp(segment_sums(bags.counts, bags.bounds))[1].astype(np.int64)
    return weights / np.repeat(norms, np.diff(bags.bounds)), n_bits.clip(
        max=_LENGTH_CLASSES - 1
    )


def _cosine_similarities(
    buckets: np.ndarray, weights: np.ndarray, offsets: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    ranges = pairwise(offsets.tolist())
    return np.array(
        [weights[a:b] @ centroids.take(buckets[a:b], 0) for a, b in ranges], np.float64
    )


def _fit_language_centroids(texts: pa.Table, clusters: int) -> pa.Table:
    """Run spherical k-means on one language's vectors, initializing clusters by text length."""
    texts = texts.sort_by([("size", "ascending"), ("rank", "ascending")])
    sizes = pc.list_value_length(texts["buckets"]).to_numpy()
    encoded = pc.list_flatten(texts["buckets"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    weights = pc.list_flatten(texts["weights"]).to_numpy()
    clusters = max(min(clusters, len(texts) // _MIN_TEXTS_PER_CLASS), 1)
    assignments = np.arange(len(texts)) * clusters // len(texts)
    for _ in range(_KMEANS_PASSES):
        flat_indices = codes * clusters + np.repeat(assignments, sizes)
        sums = np.bincount(flat_indices, weights, len(encoded.dictionary) * clusters)
        sums = sums.reshape(-1, clusters)[:, np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=0).clip(min=1e-30)).astype(
            np.float32
        )
        cosines = _cosine_similarities(
            codes, weights, sizes_to_offsets(sizes), centroids
        )
        assignments = cosines.argmax(axis=1)
    low_cosines = _low_cosine_quantiles(cosines.max(axis=1), texts["size"].to_numpy())
    n_centroids = centroids.shape[1]
    return pa.table(
        {
            "lang": pa.repeat(texts["lang"][0], n_centroids),
            "buckets": [encoded.dictionary.to_numpy()] * n_centroids,
            "weights": list(centroids.T.copy()),
            "low": [low_cosines] * n_centroids,
        }
    )


def _low_cosine_quantiles(
    cosines: np.ndarray, length_classes: np.ndarray
) -> np.ndarray:
    """Compute the low quantile per length class, interpolating for classes with too few texts.

    Below the shortest known class, extrapolate as for sampling noise: halving the length doubles
    the noise, defined as the squared tangent of the angle to the centroid.
    """
    counts = np.bincount(length_classes)
    all_classes = np.arange(_LENGTH_CLASSES)
    known = np.flatnonzero(counts >= min(_MIN_TEXTS_PER_CLASS, counts.max()))
    quantiles = [
        np.quantile(cosines[length_classes == c], _LOW_QUANTILE) for c in known
    ]
    noise = max(np.tan(np.arccos(min(quantiles[0], 1))) ** 2, _MIN_NOISE) * 2.0 ** (
        known[0] - all_classes
    )
    return np.where(
        all_classes < known[0],
        1 / np.sqrt(1 + noise),
        np.interp(all_classes, known, quantiles),
    )
