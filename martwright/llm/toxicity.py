"""Toxicity scoring with a bag-of-subwords classifier.

A text's character n-gram embeddings are averaged and passed through a linear softmax layer. Both
are trained jointly (Joulin et al., "Bag of tricks for efficient text classification", 2017).
A misspelt insult shares n-grams with the correct spelling, so it affects the score even if unseen.

A few insults barely change the mean of a long text, so the embeddings need large magnitudes.
Allowing that for every n-gram would overfit the training data. Only n-grams with a significantly
higher relative frequency in toxic texts get an embedding; all others map to the zero vector.
Relative frequency is more informative than presence, since a long non-toxic text contains almost
any n-gram.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.ngrams import SparseCounts, CharacterNGrams, document_frequencies
from martwright.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_texts,
    make_struct_array,
    segment_sums,
)

# G-test threshold for associating an n-gram with a label (p = 1/130,000 under independence).
_MIN_G_STATISTIC = 20

# Cap on occurrences counted per text. An n-gram must exceed it, so no single text can qualify it.
_MAX_REPEATS = 4

_EPOCHS = 300
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the n-grams in ``buckets``, and the softmax layer applied to their mean."""

    grams: CharacterNGrams
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 20_000,
    min_ratio: float = 10,
    dimensions: int = 16,
    ngrams: CharacterNGrams = CharacterNGrams(
        4, 6, bits=21, categories="LMN", whole_words=True
    ),
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on rows with a label of 0 or 1 and non-null text, without deduplicating them.

    Feature selection uses all such rows, keeping up to ``max_subwords`` n-grams whose relative
    frequency in toxic texts is at least ``min_ratio`` times that in the rest. A single task then
    fits the model on up to ``max_examples`` whole texts, sampled by hash. A model trained on one
    class always predicts that class; with no training data, every text scores just below 0.5.
    ``labelled_df`` is scanned twice.
    """
    examples = labelled_df.select(F.col(label_column).cast("int"), text_column).toDF(
        "label", "text"
    )
    examples = examples.filter("label IN (0, 1) AND text IS NOT NULL")
    frequencies = document_frequencies(examples, ngrams, 2, _MAX_REPEATS)
    buckets = _select_discriminative_buckets(frequencies, min_ratio, max_subwords)

    def extract_features(texts: pa.Array) -> pa.Array:
        """Return each text's embedding row indices and their relative n-gram frequencies."""
        bags = ngrams.bags(texts)
        totals = np.repeat(segment_sums(bags.counts, bags.bounds), np.diff(bags.bounds))
        is_selected = np.isin(bags.buckets, buckets, kind="table")
        embedding_idx = np.searchsorted(buckets, bags.buckets[is_selected]).astype(
            np.int32
        )
        features = SparseCounts(
            embedding_idx,
            (bags.counts / totals)[is_selected],
            sizes_to_offsets(is_selected)[bags.bounds],
        )
        return make_struct_array(
            rows=features.lists(features.buckets),
            shares=features.lists(features.counts),
        )

    def fit_partition(batches: Batches) -> Batches:
        if sample_batches := list(batches):
            table = pa.Table.from_batches(sample_batches).sort_by(
                [("draw", "ascending")]
            )
            weights = _fit(table, len(buckets), dimensions)
            yield pa.record_batch(
                {"weights": np.concatenate([param.ravel() for param in weights])}
            )

    hash_range = 1 << 52
    feature_schema = "rows array<int>, shares array<double>"
    sample_df = (
        examples.withColumn(
            "draw", F.pmod(F.xxhash64("text", "label"), F.lit(hash_range)) / hash_range
        )
        .filter(F.col("draw") * int(frequencies[:, 0].sum()) < max_examples)
        .withColumn("bag", map_texts(F.col("text"), extract_features, feature_schema))
        .select("draw", "label", "bag.*")
        .repartition(1)
        .sortWithinPartitions("draw")
        .limit(max_examples)
    )
    weights = (
        map_batches(sample_df, fit_partition, "weights double")
        .toArrow()["weights"]
        .to_numpy()
    )
    if not len(weights):
        weights = np.append(np.zeros((len(buckets) + 2) * dimensions), [1e-6, 0])
    embeddings, output, bias = np.split(weights, [len(buckets) * dimensions, -2])
    return ToxicityModel(
        ngrams,
        buckets,
        embeddings.reshape(-1, dimensions),
        output.reshape(dimensions, 2),
        bias,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, replacing any existing columns with those names.

    ``score`` is the probability that the whole text is toxic. ``predicted`` is 1 if the score is at
    least ``threshold``, else 0. Null texts and texts without words are scored as the zero vector.
    """
    # The output layer is linear, so it can be applied to each embedding before averaging.
    margins = (model.embeddings @ (model.output[:, 1] - model.output[:, 0])).astype(
        np.float32
    )

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        bucket_margins = np.zeros(model.grams.size, np.float32)
        bucket_margins[model.buckets] = margins
        buckets, offsets = model.grams.at_each_character(texts)
        totals = sum(segment_sums(bucket_margins.take(row), offsets) for row in buckets)
        counts = sum(segment_sums(row > 0, offsets) for row in buckets)
        return pa.array(
            _softmax(totals / counts.clip(min=1) + model.bias[1] - model.bias[0])
        )

    scored_df = docs.withColumn(
        "score", map_texts(F.col(text_column), predict_probabilities, "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_discriminative_buckets(
    frequencies: np.ndarray, min_ratio: float, max_buckets: int
) -> np.ndarray:
    """Return the buckets most significantly overrepresented in toxic texts, sorted by bucket id."""
    totals = frequencies[:, 1:].sum(axis=1, keepdims=True)
    buckets = 1 + np.flatnonzero((frequencies[1, 1:] > _MAX_REPEATS) & totals.all())
    non_toxic_freqs, toxic_freqs = frequencies[:, buckets] / totals.clip(min=1)
    buckets = buckets[toxic_freqs >= min_ratio * non_toxic_freqs]
    observed = frequencies[:, buckets]
    expected = observed.sum(axis=0) * (totals / max(totals.sum(), 1))
    g_stats = 2 * (observed * np.log(observed.clip(min=1e-9) / expected)).sum(axis=0)
    significant = np.flatnonzero(g_stats >= _MIN_G_STATISTIC)
    return np.sort(
        buckets[
            significant[np.argsort(-g_stats[significant], kind="stable")[:max_buckets]]
        ]
    )


def _fit(sample: pa.Table, num_subwords: int, dimensions: int) -> list[np.ndarray]:
    """Fit embeddings, output layer and bias by minimising cross-entropy with full-batch Adam."""
    labels = sample["label"].to_numpy()
    text_idx = np.repeat(
        np.arange(len(labels)), pc.list_value_length(sample["rows"]).to_numpy()
    )
    embedding_idx, freqs = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("rows", "shares")
    )

    output = np.random.default_rng(0).standard_normal((dimensions, 2))
    embeddings = np.zeros((num_subwords, dimensions))
    bias = np.log(np.bincount(labels, None, 2) + 0.5)
    weights = [embeddings, output, bias]
    signs = np.array([-1, 1])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _EPOCHS + 1):
        # With two classes, the softmax and its gradient depend only on the logit difference.
        direction = output @ signs
        margins = np.bincount(
            text_idx, freqs * (embeddings @ direction)[embedding_idx], len(labels)
        )
        errors = (_softmax(margins + bias @ signs) - labels) / len(labels)
        subword_grads = np.bincount(
            embedding_idx, freqs * errors[text_idx], num_subwords
        )
        grads = (
            np.outer(subword_grads, direction),
            np.outer(subword_grads @ embeddings, signs),
            errors.sum() * signs,
        )
        for param, m, v, grad in zip(weights, first_moments, second_moments, grads):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-12
            param -= _LEARNING_RATE * m / (1 - 0.9**step) / denominator
    return weights


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the probability of class 1, given its logit minus that of class 0 (the sigmoid)."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
