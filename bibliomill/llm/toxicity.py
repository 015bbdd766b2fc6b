"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", ICDM 2010).

A text is represented as the set of its lowercase words and their stems, each hashed to 32 bits. Its toxicity logit is

    bias + sum of weight[i] + sum over pairs i < j of <factors[i], factors[j]> / n + phrase_logit - log(1 + n / 32)

for its n in-vocabulary terms. Pairwise interactions capture terms that are only toxic in combination, such as an insult
and the name of a group. Dividing by n dilutes a single pair in a long text, so interactions are also summed without
normalization within short overlapping phrases. ``phrase_logit`` is the log-mean-exp of those sums, which is dominated
by the highest-scoring phrase.

Linear weights are non-negative and not divided by n, so harmless text cannot cancel out a slur. The length penalty only
offsets the weak evidence that long texts accumulate by chance. This holds only for lengths seen in training, so texts
longer than the longest training example are split into overlapping passages and take the maximum passage score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    sum_by_row,
    find_run_offsets,
    to_list_array,
)
from bibliomill.llm.corpus import fit_on_sample, apply_text_udf, stage_and_free_shuffle
from bibliomill.llm.learning import FTRLProximal, iter_mini_batches, sum_by_feature
from bibliomill.llm.words import EncodedWords, hash_strings, split_terms

DEFAULT_TOXICITY_THRESHOLD = 0.7

_STEM_LENGTH = 5
_SHORT_TEXT_LENGTH = 32

# Phrase window size. Words at most half a window apart always share a phrase.
_PHRASE_WORDS = 16


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training a toxicity model.

    ``max_examples`` caps the number of labelled documents, which are sampled by a hash of their IDs. ``max_terms``
    caps the vocabulary, which holds the terms with the highest document frequency (at least two). Each step drops
    a ``dropout`` fraction of an example's terms, so that each discriminative term becomes predictive on its own.
    """

    max_examples: int = 20_000
    max_terms: int = 2**18
    rank: int = 4
    steps: int = 900
    batch_size: int = 32
    rate: float = 3.0
    l1: float = 0.3
    l2: float = 0.01
    factor_rate: float = 0.05
    factor_decay: float = 0.01
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``terms`` holds the sorted vocabulary hashes, each with a weight and a column of ``factors``."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float
    passage_words: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text has no terms and is scored by the bias alone."""

        def toxicity(texts: pa.StringArray) -> pa.Array:
            words = split_terms(texts)
            word_indices, word_offsets, text_offsets = _split_overlapping_windows(
                words.bounds, self.passage_words
            )
            word_terms = _places(_hash_terms(words), self.terms).take(
                words.codes[word_indices], axis=0
            )
            features, offsets = _build_term_sets(word_terms, word_offsets)
            phrase_features, phrase_offsets, passage_offsets = _build_phrase_term_sets(
                word_terms, word_offsets
            )
            phrase_logits, *_ = _pool_phrase_interactions(
                self.factors.take(phrase_features, axis=1),
                phrase_offsets,
                passage_offsets,
            )
            probs, _ = _predict_proba(
                self.bias + phrase_logits,
                self.weights[features],
                self.factors.take(features, axis=1),
                offsets,
            )
            return pa.array(np.maximum.reduceat(probs, text_offsets[:-1]))

        return apply_text_udf(toxicity, "double", text)


def _places(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``terms``, or -1 if it is not found."""
    indices = np.searchsorted(terms, hashes, side="right") - 1
    return np.where(terms[indices] == hashes, indices, -1) if len(terms) else indices


def _hash_terms(words: EncodedWords) -> np.ndarray:
    """Return one (word hash, stem hash) row per vocabulary entry."""
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH)
    return (
        np.stack([hash_strings(words.vocabulary), hash_strings(stems)], axis=1) >> 32
    ).astype(np.int64)


def _split_overlapping_windows(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Split texts into windows with 50% overlap.

    Return the word indices, the window offsets into those indices, and the text offsets into the windows.
    """
    stride = window_size // 2
    window_counts = np.maximum(-(-(np.diff(offsets) - window_size) // stride), 0) + 1
    starts = (
        offsets[:-1].repeat(window_counts) + concat_ranges(0, window_counts) * stride
    )
    lengths = np.minimum(offsets[1:].repeat(window_counts) - starts, window_size)
    return (
        concat_ranges(starts, lengths),
        lengths_to_offsets(lengths),
        lengths_to_offsets(window_counts),
    )


def _build_term_sets(
    word_terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the terms of each text, given one row of term indices per word. Negative indices are dropped."""
    keys = (offsets_to_row_indices(offsets)[:, None] << 32 | word_terms).ravel()
    keys = np.sort(keys[keys >= 0])
    keys = keys[find_run_offsets(keys)[:-1]]
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(offsets)) << 32)


def _build_phrase_term_sets(
    word_terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each phrase's distinct terms, the phrase offsets, and the text offsets into the phrases."""
    word_indices, word_offsets, text_offsets = _split_overlapping_windows(
        offsets, _PHRASE_WORDS
    )
    return (
        *_build_term_sets(word_terms.take(word_indices, axis=0), word_offsets),
        text_offsets,
    )


def _compute_pairwise_interactions(
    factors: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term set's total interaction, (square of sums - sum of squares) / 2, and its factor sums."""
    factor_sums = sum_by_row(factors, offsets)
    return (
        (factor_sums**2).sum(axis=0) - sum_by_row((factors**2).sum(axis=0), offsets)
    ) / 2, factor_sums


def _pool_phrase_interactions(
    factors: np.ndarray, phrase_offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's log-mean-exp of phrase interactions, and each phrase's softmax weight and factor sums."""
    interactions, factor_sums = _compute_pairwise_interactions(factors, phrase_offsets)
    phrase_counts = np.diff(text_offsets)
    max_scores = np.maximum.reduceat(interactions, text_offsets[:-1])
    exp_scores = np.exp(interactions - max_scores.repeat(phrase_counts))
    exp_sums = sum_by_row(exp_scores, text_offsets)
    return (
        max_scores + np.log(exp_sums / phrase_counts),
        exp_scores / exp_sums.repeat(phrase_counts),
        factor_sums,
    )


def _predict_proba(
    base_logits: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Add the term contributions to ``base_logits`` and return each text's probability and factor sums."""
    sizes, (interactions, factor_sums) = np.diff(
        offsets
    ), _compute_pairwise_interactions(factors, offsets)
    logits = (
        base_logits
        + sum_by_row(weights, offsets)
        + interactions / np.maximum(sizes, 1)
        - np.log1p(sizes / _SHORT_TEXT_LENGTH)
    )
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35))), factor_sums


def _select_frequent_terms(term_sets: pa.ChunkedArray, max_terms: int) -> np.ndarray:
    hashes = np.concatenate(
        [from_list_array(chunk)[0] for chunk in term_sets.chunks]
    ).view(np.uint32)
    hashes.sort()
    run_offsets = find_run_offsets(hashes)
    doc_freqs = np.diff(run_offsets)
    top_indices = np.argsort(-doc_freqs, kind="stable")[
        : min(max_terms, np.count_nonzero(doc_freqs > 1))
    ]
    return np.sort(hashes[run_offsets[top_indices]])


def _compute_term_scales(
    features: pa.ListArray, labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return a scale between 0 and 1 per term, reflecting the confidence that it is more frequent in toxic examples.

    It scales the term's input to the linear model, so the few discriminative terms are learned before the many that
    merely co-occur with them (Wang and Manning, "Baselines and bigrams", ACL 2012).
    """
    counts = np.zeros((2, num_terms))
    for label in (0, 1):
        np.add.at(
            counts[label], from_list_array(features.filter(labels == label))[0], 1.0
        )
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    smoothed = counts + class_priors
    log_ratio = np.log(smoothed[1] / class_priors[1]) - np.log(
        smoothed[0] / class_priors[0]
    )
    # Correct for multiple comparisons: with more terms, some deviate by more standard errors purely by chance.
    error_margin = np.sqrt(np.log(num_terms + 1) / smoothed[1])
    return np.clip((log_ratio - error_margin) / 4, 0.15, 1) ** 2


def _examples(texts: pa.StringArray) -> pa.StructArray:
    """Return each text's distinct hashed ``terms`` and, as ``in_order``, each word's and stem's index into them."""
    words = split_terms(texts)
    keys = (
        offsets_to_row_indices(words.bounds)[:, None] << 32
        | _hash_terms(words).take(words.codes, axis=0)
    ).ravel()
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    offsets = np.searchsorted(unique_keys, np.arange(len(words.bounds)) << 32)
    term_sequences = to_list_array(
        (inverse - offsets[keys >> 32]).astype(np.int32), 2 * words.bounds
    )
    return pa.StructArray.from_arrays(
        [to_list_array(unique_keys.astype(np.int32), offsets), term_sequences],
        ["terms", "in_order"],
    )


def _fit_model(
    sample: pa.Table, config: ToxicityTrainingConfig
) -> dict[str, np.ndarray]:
    labels = sample["toxic"].to_numpy()
    terms = _select_frequent_terms(sample["terms"], config.max_terms)
    indices = pc.index_in(
        pc.list_flatten(sample["terms"]), pa.array(terms.view(np.int32))
    )
    oov_positions = (
        pc.indices_nonzero(indices.is_null()).to_numpy().astype(np.int64)
        if len(indices)
        else []
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["terms"]).to_numpy())
    term_scales = _compute_term_scales(
        to_list_array(
            indices.drop_null().to_numpy(),
            offsets - np.searchsorted(oov_positions, offsets),
        ),
        labels,
        len(terms),
    )
    features = indices.fill_null(-1).to_numpy()
    term_sequences = [row.values.to_numpy() for row in sample["in_order"]]

    linear = FTRLProximal((len(terms),), config.rate, config.l1, config.l2)
    rng = np.random.default_rng(config.seed)
    factors = rng.normal(0, 0.02, (config.rank, len(terms))).astype(np.float32)
    factor_sq_grads = np.full(len(terms), 1e-3, np.float32)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    bias_sq_grads = 1.0
    for rows in iter_mini_batches(
        len(labels), config.batch_size, config.steps, config.seed
    ):
        term_counts = offsets[rows + 1] - offsets[rows]
        batch_features = features[concat_ranges(offsets[rows], term_counts)]
        in_vocab_positions = np.flatnonzero(batch_features >= 0)
        sampled_positions = in_vocab_positions[
            rng.random(len(in_vocab_positions)) >= config.dropout
        ]
        batch_offsets = np.searchsorted(
            sampled_positions, lengths_to_offsets(term_counts)
        )
        sizes = np.diff(batch_offsets)
        active, indices = np.unique(
            batch_features[sampled_positions], return_inverse=True
        )
        active_lookup = np.full(len(batch_features), -1)
        active_lookup[sampled_positions] = indices
        word_terms = [
            active_lookup[start:].take(term_sequences[row]).reshape(-1, 2)
            for row, start in zip(rows, lengths_to_offsets(term_counts))
        ]
        word_offsets = lengths_to_offsets(
            [len(text_terms) for text_terms in word_terms]
        )
        phrase_features, phrase_offsets, text_offsets = _build_phrase_term_sets(
            np.concatenate(word_terms), word_offsets
        )

        weights = linear.weights(active).clip(0)
        active_factors = factors.take(active, axis=1)
        batch_factors = active_factors.take(indices, axis=1)
        phrase_logits, phrase_weights, phrase_sums = _pool_phrase_interactions(
            active_factors.take(phrase_features, axis=1), phrase_offsets, text_offsets
        )
        probs, factor_sums = _predict_proba(
            bias + phrase_logits,
            (weights * term_scales[active])[indices],
            batch_factors,
            batch_offsets,
        )
        errors = probs - labels[rows]

        linear.update(
            active,
            weights,
            np.bincount(indices, errors.repeat(sizes), len(active))
            * term_scales[active],
        )
        interaction_grads = (factor_sums.repeat(sizes, axis=1) - batch_factors) * (
            errors / np.maximum(sizes, 1)
        ).repeat(sizes)
        gradient = (
            sum_by_feature(indices, interaction_grads, len(active))
            + config.factor_decay * active_factors
        )
        phrase_errors = phrase_weights * errors.repeat(np.diff(text_offsets))
        phrase_sizes = np.diff(phrase_offsets)
        gradient += sum_by_feature(
            phrase_features,
            (phrase_sums * phrase_errors).repeat(phrase_sizes, axis=1),
            len(active),
        )
        gradient -= active_factors * np.bincount(
            phrase_features, phrase_errors.repeat(phrase_sizes), len(active)
        )
        factor_sq_grads[active] += (gradient**2).mean(axis=0)
        factors[:, active] = active_factors - config.factor_rate * gradient / np.sqrt(
            factor_sq_grads[active]
        )
        bias_sq_grads += errors.sum() ** 2
        bias -= config.rate * errors.sum() / np.sqrt(bias_sq_grads)
    return {
        "terms": terms.astype(np.int64),
        "weights": (linear.weights().clip(0) * term_scales).astype(np.float32),
        "factors": factors.ravel(),
        "bias": np.array([bias]),
        "longest": np.diff(offsets).max(initial=_SHORT_TEXT_LENGTH, keepdims=True),
    }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that have a label in ``labels`` (doc_id, toxic).

    Labels with a null in either column or no matching document are ignored. A document with multiple labels is toxic
    if any of them is positive. With no training examples, the model scores every text 0.5.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic)) > 0) AS toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
    )
    # Prefilter to about twice the sample size, so the sort stays small regardless of the number of labels.
    staged_labels = stage_and_free_shuffle(doc_labels, "labels")
    candidates = staged_labels.df.filter(
        (col("draw") / 2.0**64 + 0.5) * staged_labels.rows
        <= 2 * config.max_examples + 100
    )
    sampled_labels = broadcast(candidates.orderBy("draw").limit(config.max_examples))

    features_col = apply_text_udf(
        _examples, "struct<terms: array<int>, in_order: array<int>>", "text"
    ).alias("hashed")
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    params = fit_on_sample(
        examples.select("draw", "toxic", features_col).select(
            "draw", "toxic", "hashed.*"
        ),
        config.max_examples,
        lambda sample: _fit_model(sample, config),
        "terms array<bigint>, weights array<float>, factors array<float>, bias array<double>, longest array<bigint>",
    )
    staged_labels.discard()
    if params is None:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            np.empty((config.rank, 0)),
            0.0,
            _SHORT_TEXT_LENGTH,
        )
    factors = params["factors"].reshape(config.rank, len(params["terms"]))
    return ToxicityModel(
        params["terms"],
        params["weights"],
        factors,
        params["bias"].item(),
        params["longest"].item(),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score() < threshold)
