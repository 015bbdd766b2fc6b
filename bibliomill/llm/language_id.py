"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Text is lowercased and each run of non-letters is collapsed to one space. Its 1-, 2- and 3-grams are hashed into
buckets, weighted by (1 + log count) * IDF and L2-normalised. Document frequencies are computed over all labelled
documents. Weights are fitted on a bounded sample using follow-the-regularised-leader (FTRL) with elastic-net penalties.
A held-out split of that sample is then used to calibrate the softmax temperature (Guo et al., "On calibration of
modern neural networks", ICML 2017).
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, col, expr, get, lit, xxhash64

from bibliomill.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    sum_by_row,
    find_run_offsets,
)
from bibliomill.llm.corpus import (
    fit_on_sample,
    apply_text_udf,
    slice_batches,
    text_or_empty,
)
from bibliomill.llm.learning import FTRLProximal, iter_mini_batches, sum_by_feature

UNDETERMINED_LANGUAGE = "und"

# A model holds one weight per bucket and language, so this limits the model size sent to the executors.
MAX_LANGUAGES = 256

# A slice has at most 4,096 texts, so a row index and a bucket can be packed into one 32-bit key.
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling settings and hyperparameters for training.

    ``max_examples`` caps the number of labelled documents sampled, and ``max_bytes`` approximately caps their text
    size. Sampling is hash-based and stratified, with an equal quota per language. Every ``calibrate_every``-th example
    is held out for temperature calibration.
    """

    max_examples: int = 8_000
    max_bytes: int = 64 * 2**20
    calibrate_every: int = 5
    steps: int = 300
    batch_size: int = 32
    rate: float = 2.0
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier. ``idf`` covers all buckets; ``weights`` has a column for each of the non-zero ``buckets``."""

    languages: list[str]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and its probability, ``score``. Ties go to the first language by name.

        Returns 'und' with score 0 if the text is null or has no letters, or if the model has no trained languages.
        """

        def predict_language(texts: pa.StringArray) -> pa.Array:
            columns = np.full(_NUM_BUCKETS, -1, np.int32)
            columns[self.buckets] = np.arange(len(self.buckets))
            buckets, values, offsets = _compute_tf_idf(texts, self.idf)
            weights = np.pad(self.weights, ((0, 0), (0, 1)))
            probs = np.exp(
                _log_softmax(
                    _compute_logits(weights, columns[buckets], values, offsets)
                    / self.temperature
                )
            )
            predictions = pa.array(self.languages).take(probs.argmax(axis=0))
            is_valid = pc.and_(
                pc.match_substring_regex(texts, r"\pL"),
                self.languages != [UNDETERMINED_LANGUAGE],
            )
            fields = [
                pc.if_else(is_valid, predictions, UNDETERMINED_LANGUAGE),
                pc.if_else(is_valid, probs.max(axis=0), 0.0),
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return apply_text_udf(
            predict_language, "struct<lang_pred: string, score: double>", text
        )


def _extract_letter_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return code points of lowercased letters and marks, with a space around each word, and their row indices."""
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    code_points = np.frombuffer(
        str(from_binary_array(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ).astype(np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, unique_code_points))
    normalised = pc.if_else(
        pc.match_substring_regex(characters, r"[\pL\pM]"),
        pc.utf8_lower(characters),
        " ",
    )
    lookup = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup[unique_code_points] = [
        ord(character) for character in normalised.to_pylist()
    ]
    code_points = lookup[code_points]
    keep_mask = code_points != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[0] = True
    return code_points[keep_mask], rows[keep_mask]


def _count_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram buckets, their counts and the row offsets."""
    code_points, rows = _extract_letter_code_points(texts)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]) * np.uint32(
            0x9E3779B1
        )
        within_text = rows[: len(hashes)] == rows[shift:]
        keys.append(
            (rows[shift:] << _BUCKET_BITS | hashes >> 32 - _BUCKET_BITS)[within_text]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        keys & _NUM_BUCKETS - 1,
        np.diff(run_offsets),
        np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(texts) + 1)),
    )


def _compute_tf_idf(
    texts: pa.StringArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buckets, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return (
        buckets,
        values / np.sqrt(sum_by_row(values**2, offsets)).repeat(np.diff(offsets)),
        offsets,
    )


def _compute_logits(
    weights: np.ndarray, columns: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            sum_by_row(lang_weights[columns] * values, offsets)
            for lang_weights in weights
        ]
    ).astype(np.float64)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy. ``logits`` has one column per example.

    As in Platt scaling, labels are smoothed as if one additional example had been misclassified. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        log_probs = _log_softmax(logits / temperature)
        return (
            -(1 - smoothing) * log_probs[labels, np.arange(len(labels))].mean()
            - smoothing * log_probs.mean()
        )

    return float(min(np.geomspace(0.02, 50, 200), key=loss)) if len(labels) else 1.0


def _fit_model(
    sample: pa.Table,
    idf: np.ndarray,
    num_languages: int,
    config: LanguageTrainingConfig,
) -> dict[str, np.ndarray]:
    labels = sample["label"].to_numpy()
    buckets, values, batch_offsets = zip(
        *(
            _compute_tf_idf(batch["text"], idf)
            for batch in slice_batches(sample.to_batches())
        )
    )
    buckets = np.concatenate(buckets)
    values = np.concatenate(values)
    lengths = np.concatenate([np.diff(offsets) for offsets in batch_offsets])
    starts = lengths_to_offsets(lengths)
    # Stratify the split by language so that even the rarest language has a training example.
    ranks = np.empty(len(labels), np.int64)
    ranks[np.argsort(labels, kind="stable")] = concat_ranges(0, np.bincount(labels))
    is_holdout = ranks % config.calibrate_every == config.calibrate_every - 1
    train_rows = np.flatnonzero(~is_holdout)
    holdout_rows = np.flatnonzero(is_holdout)

    optimiser = FTRLProximal(
        (num_languages, _NUM_BUCKETS), config.rate, config.l1, config.l2
    )
    for batch in iter_mini_batches(
        len(train_rows), config.batch_size, config.steps, config.seed
    ):
        rows = train_rows[batch]
        entries = concat_ranges(starts[rows], lengths[rows])
        active_buckets, columns = np.unique(buckets[entries], return_inverse=True)
        weights = optimiser.weights(active_buckets)
        errors = np.exp(
            _log_softmax(
                _compute_logits(
                    weights, columns, values[entries], lengths_to_offsets(lengths[rows])
                )
            )
        )
        errors[labels[rows], np.arange(len(rows))] -= 1
        gradients = errors.repeat(lengths[rows], axis=1) * values[entries]
        optimiser.update(
            active_buckets,
            weights,
            sum_by_feature(columns, gradients, len(active_buckets)),
        )

    weights = optimiser.weights()
    entries = concat_ranges(starts[holdout_rows], lengths[holdout_rows])
    logits = _compute_logits(
        weights,
        buckets[entries],
        values[entries],
        lengths_to_offsets(lengths[holdout_rows]),
    )
    nonzero_buckets = np.flatnonzero(weights.any(axis=0))
    temperature = fit_temperature(logits, labels[holdout_rows])
    return {
        "buckets": nonzero_buckets,
        "weights": weights[:, nonzero_buckets].ravel(),
        "temperature": np.array([temperature]),
    }


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _count_ngrams(batch["text"])[0], minlength=_NUM_BUCKETS
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bucket_counts = (
        texts.mapInArrow(count_buckets, "bucket bigint, count bigint")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    doc_frequencies = np.zeros(_NUM_BUCKETS)
    doc_frequencies[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _compute_language_quota(
    lang_stats: list[Row], config: LanguageTrainingConfig
) -> int:
    """Return the per-language sample quota, redistributing the unused quota of rare languages to the others."""

    def reaches_limit(quota: int) -> bool:
        counts = np.minimum([stats.rows for stats in lang_stats], quota)
        return (
            counts.sum() >= config.max_examples
            or counts @ [stats.mean_bytes for stats in lang_stats] >= config.max_bytes
        )

    return bisect_left(range(config.max_examples), True, key=reaches_limit)


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters."""
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        "lang",
        text_or_empty().alias("text"),
    )
    agg_exprs = expr("count(*) AS rows"), expr("avg(octet_length(text)) AS mean_bytes")
    lang_stats = (
        labelled_df.groupBy("lang")
        .agg(*agg_exprs)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    if not lang_stats:
        return LanguageModel(
            [UNDETERMINED_LANGUAGE],
            np.ones(_NUM_BUCKETS, np.float32),
            np.empty(0, int),
            np.empty((1, 0)),
            1.0,
        )
    languages = [stats.lang for stats in lang_stats]
    idf = _compute_idf(
        labelled_df.select("text"), sum(stats.rows for stats in lang_stats)
    )

    # Approximate each row's rank within its language: scale the hash to [0, 1] and multiply by the language's row count.
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    rank = (col("draw") / 2.0**64 + 0.5) * get(
        lit([float(stats.rows) for stats in lang_stats]), label
    )
    examples_df = labelled_df.select(rank.alias("draw"), label.alias("label"), "text")
    model_schema = (
        "buckets array<bigint>, weights array<float>, temperature array<double>"
    )

    def fit(df: DataFrame) -> dict | None:
        return fit_on_sample(
            df,
            config.max_examples,
            lambda sample: _fit_model(sample, idf, len(languages), config),
            model_schema,
        )

    # Duplicate rows share a hash, so a corpus with few distinct rows may have none within the quota.
    params = fit(
        examples_df.filter(col("draw") <= _compute_language_quota(lang_stats, config))
    ) or fit(examples_df)
    weights = params["weights"].reshape(len(languages), len(params["buckets"]))
    return LanguageModel(
        languages, idf, params["buckets"], weights, float(params["temperature"][0])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see ``LanguageModel.predict``."""
    return docs.select("doc_id", model.predict().alias("language")).select(
        "doc_id", "language.*"
    )
