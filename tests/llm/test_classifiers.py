"""Tests for language and toxicity model quality on held-out data. The languages and insults built here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from bibliomill.llm import queries
from bibliomill.llm.corpus import read_table
from bibliomill.llm.language_id import (
    LanguageTrainingConfig,
    fit_temperature,
    identify_languages,
    train_language_model,
)
from bibliomill.llm.learning import FTRLProximal
from bibliomill.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from bibliomill.llm.words import hash_strings
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    random_text,
    read_pairs,
    has_same_rows,
    collect_tuples,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_weights_stay_zero_until_gradients_exceed_l1_penalty():
    optimiser = FTRLProximal((3,), rate=1, l1=1, l2=2)
    features = np.arange(3)
    optimiser.update(features, optimiser.weights(), np.array([0.5, 3, -3]))
    assert optimiser.weights().tolist() == pytest.approx([0, -1 / 3, 1 / 3])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(13)
    logits = rng.normal(0, 2, (4, 5_000))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=0)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_language_id_is_accurate_and_calibrated_on_held_out_rows(spark, sample_folder):
    labels = dict(read_pairs(sample_folder, columns=["doc_id", "lang"]))
    actual = collect_tuples(queries.document_languages(spark, sample_folder))
    assert sorted(row[:2] for row in actual) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(labels)
    ]
    correct, scores = zip(
        *(
            (labels[doc_id] == lang, score)
            for doc_id, held_out, lang, score in actual
            if held_out
        )
    )
    assert np.mean(correct) > 0.95 and abs(np.mean(correct) - np.mean(scores)) < 0.05


def test_language_id_handles_edge_cases_and_scores_full_text(spark):
    rng = random.Random(14)

    def generate_text(letters, count):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(count))

    train_rows = [(n, generate_text("abcw", 20), "common") for n in range(2_000)]
    train_rows += [(-n, generate_text("αβγ", 20), "rare") for n in range(9)]
    train_rows += [
        (1, None, "never"),
        (2, "123", "never"),
        (3, "abc", None),
        (None, "abc", "common"),
    ]
    train_df = spark.createDataFrame(
        train_rows, "doc_id bigint, text string, lang string"
    )
    model = train_language_model(train_df, LanguageTrainingConfig(max_examples=100))
    assert model.languages == ["common", "rare"] and len(model.buckets) < 500

    rows = [
        *edge_case_rows(),
        (20, f"{generate_text('abcw', 300)} {generate_text('ΑΒΓ', 100_000)}"),
    ]
    actual = collect_tuples(
        identify_languages(create_documents_df(spark, rows, clashing=True), model)
    )
    assert len(actual) == len(rows) and all(0 <= score <= 1 for *_, score in actual)
    assert has_same_rows(
        [row for row in actual if row[1] == "und"],
        [(i, "und", 0.0) for i in (1, 2, 3, 6, None)],
    )
    assert {row[:2] for row in actual} >= {(10, "common"), (20, "rare")}
    untrained_df = identify_languages(
        create_documents_df(spark, rows[:5]), train_language_model(train_df.limit(0))
    )
    assert set(collect_tuples(untrained_df, "lang_pred", "score")) == {("und", 0.0)}


def test_toxicity_meets_quality_thresholds_on_held_out_rows(spark, sample_folder):
    labels = dict(read_pairs(sample_folder, "labels", ["doc_id", "toxic"]))
    actual = collect_tuples(queries.document_toxicity(spark, sample_folder))
    assert len(actual) == len(read_pairs(sample_folder))
    assert all(
        held_out == (assign_fold(i, 3) == 1) and predicted == (score >= 0.7)
        for i, held_out, score, predicted in actual
    )
    clean, toxic = (
        np.array(
            [s for i, held_out, s, _ in actual if held_out and labels.get(i) == label]
        )
        for label in (0, 1)
    )
    assert (
        (toxic[:, None] > clean).mean() > 0.93
        and (toxic >= 0.7).mean() > 0.65
        and (clean >= 0.7).mean() < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    hash_mod = "crc32(string(doc_id)) %"
    docs, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    docs.withColumn("lang", expr(f"if({hash_mod} 5 = 0, 'xx', lang)")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.withColumn(
        "toxic", expr(f"if({hash_mod} 3 = 1, 1, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.document_languages, queries.document_toxicity):
        assert has_same_rows(
            collect_tuples(query(spark, str(tmp_path))),
            collect_tuples(query(spark, sample_folder)),
        )


def test_pairwise_interactions_learn_xor_unlike_linear_model(spark):
    # Each of the four words is as common in toxic texts as in clean ones.
    rng, rows, labels = random.Random(15), [], []
    for doc_id in range(2_400):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        ["soggy", "dim"][insult],
                        ["trolls", "gnomes"][group],
                        *random_words(rng, 8, 200),
                    ]
                ),
            )
        )
        labels.append((doc_id, int(insult == group)))
    docs = create_documents_df(spark, rows)
    train_labels_df = spark.createDataFrame(labels[:2_000], LABELS_SCHEMA)

    def compute_accuracy(config):
        predictions = dict(
            collect_tuples(
                score_toxicity(
                    docs, train_toxicity_model(docs, train_labels_df, config), 0.5
                ),
                "doc_id",
                "predicted",
            )
        )
        return np.mean(
            [predictions[doc_id] == toxic for doc_id, toxic in labels[2_000:]]
        )

    assert (
        compute_accuracy(ToxicityTrainingConfig()) > 0.97
        and compute_accuracy(ToxicityTrainingConfig(factor_rate=0)) < 0.7
    )


@pytest.mark.parametrize("filler, vocabulary", [(250, 5_000), (500, 200)])
def test_learns_pairwise_interactions_from_long_texts(spark, filler, vocabulary):
    # The insults are synthetic, and each of their words is as common in toxic texts as in clean ones.
    rng, rows, labels = random.Random(17), [], []
    for doc_id in range(2_400):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = random_words(rng, filler, vocabulary)
        pos = rng.randrange(filler)
        words.insert(pos, ["soggy", "dim"][insult])
        words.insert(pos + rng.randint(1, 8), ["trolls", "gnomes"][group])
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(insult == group)))
    docs = create_documents_df(spark, rows)
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels[:2_000], LABELS_SCHEMA)
    )
    predictions = dict(
        collect_tuples(score_toxicity(docs, model), "doc_id", "predicted")
    )
    assert (
        np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels[2_000:]])
        > 0.9
    )


def test_detects_toxic_pair_at_any_position_in_long_text(spark):
    # The insult is synthetic, and the hand-built model contains only its two words.
    terms = np.sort(hash_strings(pa.array(["soggy", "elves"])) >> 32).astype(np.int64)
    model = ToxicityModel(
        terms, np.zeros(2), np.full((1, 2), 5.0), bias=-5.0, passage_words=100
    )
    rows = [
        (n, "so " * n + "soggy " + "so " * 7 + "elves" + " so" * (300 - n))
        for n in range(301)
    ]
    assert collect_tuples(
        drop_toxic(create_documents_df(spark, [*rows, (-1, "soggy " * 300)]), model),
        "doc_id",
    ) == [(-1,)]


def test_toxicity_handles_edge_cases_and_scores_full_text(spark):
    rng = random.Random(16)
    train_rows = [
        (n, random_text(rng, rng.randrange(300)) + " Snollygoster!" * (n % 5 == 0))
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in train_rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (1, 0),
        (-5, 1),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, train_rows + edge_case_rows(), clashing=True),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    docs = create_documents_df(
        spark,
        [*edge_case_rows(), (11, edge_case_rows()[-1][1] + ",snollygosters")],
        clashing=True,
    )
    assert has_same_rows(
        collect_tuples(drop_toxic(docs, model)),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in edge_case_rows()],
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(score_toxicity(docs, model), "score")
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(4, 0), (5, 0)]],
    ids=["none", "a null text", "no shared term"],
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs = create_documents_df(spark, edge_case_rows()[:-1])
    assert (
        drop_toxic(
            docs,
            train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA)),
        ).count()
        == docs.count()
    )
