"""Tests for the ML models, evaluated on held-out data."""

import math
import random
from collections import Counter
from datetime import datetime
from operator import itemgetter
from statistics import fmean

import pytest

from bibliomill.functions.records import QUARTILES
from bibliomill.models.persons import disambiguate_authors
from bibliomill.models.themes import discover_themes
from bibliomill.plans import learning
from bibliomill.queries import models
from tests import plain
from tests.tables import (
    assert_ids_match_values,
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    collect_rows,
    write_input_tables,
    write_table,
)

JUNE = datetime(2026, 6, 1)
TRAINING_JOBS = {
    "keyword": learning.train_topic_model,
    "quartile": learning.train_quartile_model,
    "citations": learning.train_citation_model,
}


def train(spark, folder, tmp_path, target, is_labelled):
    trained = TRAINING_JOBS[target](
        spark, f"{folder}/publications.parquet", str(tmp_path), "2026-06-01"
    )
    labelled = [
        row for row in collect_rows(trained.predictions) if is_labelled(row[target])
    ]
    train_labels = [row[target] for row in labelled if not row["held_out"]]
    holdout_pairs = [
        (row[target], row[f"predicted_{target}"]) for row in labelled if row["held_out"]
    ]
    return trained, train_labels, holdout_pairs


@pytest.mark.parametrize(("target", "lead"), [("keyword", 0.5), ("quartile", 0.15)])
def test_classifier_beats_majority_class_baseline(
    spark, sample_folder, tmp_path, target, lead
):
    trained, train_labels, holdout_pairs = train(
        spark, sample_folder, tmp_path, target, bool
    )
    label_counts = Counter(train_labels)
    majority_label = min(label_counts, key=lambda label: (-label_counts[label], label))
    accuracy = fmean(a == b for a, b in holdout_pairs)
    baseline = fmean(a == majority_label for a, _ in holdout_pairs)
    assert accuracy >= baseline + lead
    assert trained.model.notes["quality"] == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_quartile_model_is_robust_to_duplicate_rows(spark, sample_folder, tmp_path):
    rows = read_rows(sample_folder, "publications")
    outlier = publication(0, quartile="Q4", citations=20, page_count=14)
    duplicates = [
        outlier | {"ingest_seq": -n, "scraped_at": row["scraped_at"]}
        for n, row in enumerate(rows[::2], 1)
    ]
    folder = write_input_tables(tmp_path / "tables", publications=rows + duplicates)
    metrics = train(spark, folder, tmp_path / "model", "quartile", bool)[0].quality
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.1


def test_citation_model_beats_mean_baseline(spark, sample_folder, tmp_path):
    trained, train_labels, holdout_pairs = train(
        spark, sample_folder, tmp_path, "citations", lambda n: n is not None and n >= 0
    )
    mean = fmean(map(math.log1p, train_labels))
    rmsle = math.sqrt(
        fmean((math.log1p(a) - math.log1p(b)) ** 2 for a, b in holdout_pairs)
    )
    baseline = math.sqrt(fmean((math.log1p(a) - mean) ** 2 for a, _ in holdout_pairs))
    assert rmsle <= 0.8 * baseline
    assert trained.model.notes["quality"] == pytest.approx(
        {"log_error": rmsle, "baseline_log_error": baseline}
    )


@pytest.mark.parametrize(
    ("query", "target", "wrong"),
    [
        (models.classify_topic, "keyword", "New"),
        (models.predict_quartile, "quartile", "Q3"),
        (models.predict_citations, "citations", 9),
    ],
)
def test_edge_case_rows_get_predictions_without_label_leakage(
    spark, odd_folder, tmp_path, query, target, wrong
):
    rows = [
        row | {"held_out": row["scraped_at"] >= JUNE}
        for row in read_rows(odd_folder, "publications")
    ]
    result = query(spark, odd_folder)
    pred_col = f"predicted_{target}"
    assert_rows_equal(result.drop(pred_col), rows)
    labels = {
        "keyword": {row["keyword"] for row in rows if row["keyword"]},
        "quartile": QUARTILES,
    }.get(target)
    assert all(
        row[pred_col] in labels if labels else 0 <= row[pred_col] < math.inf
        for row in collect_rows(result)
    )

    relabelled = [
        row | {target: wrong} if row["held_out"] else row for row in reversed(rows)
    ]
    assert_rows_equal(
        query(spark, write_input_tables(tmp_path, publications=relabelled)).drop(
            target
        ),
        collect_rows(result),
    )


@pytest.mark.parametrize(
    ("target", "label"), [("keyword", "Only"), ("quartile", "Q2"), ("citations", 4)]
)
def test_single_training_row(spark, tmp_path, target, label):
    rows = [publication(1, **{target: label}), publication(2, scraped_at=JUNE)]
    store = write_table(tmp_path / "store.parquet", "publications", rows)
    predictions = TRAINING_JOBS[target](
        spark, store, str(tmp_path / "model"), "2026-06-01"
    ).predictions
    assert [row[f"predicted_{target}"] for row in predictions.collect()] == [
        label,
        label,
    ]


def test_unsupervised_themes_align_with_topic_labels(spark, sample_folder):
    topic_by_seq = {
        row["ingest_seq"]: row["keyword"]
        for row in read_rows(sample_folder, "publications")
    }
    rows = collect_rows(models.discover_themes(spark, sample_folder))
    assert sorted(row["ingest_seq"] for row in rows) == sorted(topic_by_seq)
    themes = plain.group_by(
        (row for row in rows if row["theme"] is not None), itemgetter("theme")
    ).values()
    assert all(
        row["theme_size"] == len(theme) and row["typical_words"]
        for theme in themes
        for row in theme
    )
    majority_count = sum(
        max(Counter(topic_by_seq[row["ingest_seq"]] for row in theme).values())
        for theme in themes
    )
    assert majority_count >= 0.6 * len(rows)


def test_recovers_synthetic_themes(spark):
    rng = random.Random(2)
    titles = [
        " ".join(["the", *(f"{'abc'[n % 3]}{rng.randrange(12)}" for _ in range(8))])
        for n in range(150)
    ]
    rows = [publication(seq, title=title) for seq, title in enumerate([*titles, ""])]
    result = discover_themes(create_df(spark, "publications", rows), count=3)
    assignments = [
        row | {"planted": row["ingest_seq"] % 3}
        for row in collect_rows(result.assignments.orderBy("ingest_seq"))
    ]
    assert assignments.pop()["theme"] is None
    assert_ids_match_values(assignments, "theme", "planted")
    initials = (
        "".join({word[0] for word in row.typical_words})
        for row in result.descriptions.collect()
    )
    assert sorted(initials) == ["a", "b", "c"]


def test_discovers_rare_word_theme_in_large_vocabulary(spark):
    rng = random.Random(3)
    common_titles = [
        " ".join(f"c{n % 2}x{rng.randrange(2_500)}" for _ in range(400))
        for n in range(300)
    ]
    rare_titles = [
        " ".join(f"r{word}" for word in rng.sample(range(40), 8)) for _ in range(30)
    ]
    rows = [
        publication(seq, title=title)
        for seq, title in enumerate(common_titles + rare_titles)
    ]
    result = discover_themes(create_df(spark, "publications", rows), count=8)
    themes = [row.theme for row in result.assignments.orderBy("ingest_seq").collect()]
    assert None not in themes and not set(themes[:300]) & set(themes[300:])


def test_assigns_themes_on_tiny_dataset(spark):
    result = discover_themes(
        create_df(
            spark, "publications", [publication(1), publication(2, title="Unique")]
        )
    )
    assert result.assignments.dropna().count() == 2


@pytest.mark.parametrize("sizes", [(100, 100), (100, 3), (30, 30)])
def test_one_shared_coauthor_links_mentions_for_any_team_size(spark, sizes):
    def make_paper(pair, side):
        others = [f"Other P{pair}s{side}n{n}" for n in range(sizes[side] - 2)]
        return publication(
            2 * pair + side,
            authors=[f"Ana Ruiz{pair}", f"Bo Chen{pair}", *others],
            keyword=f"k{side}",
        )

    rows = [make_paper(pair, side) for pair in range(40) for side in (0, 1)]
    resolved_df = disambiguate_authors(create_df(spark, "publications", rows)).filter(
        "author LIKE 'Ana%'"
    )
    assert_ids_match_values(collect_rows(resolved_df), "person_id", "author")


def test_merges_name_variants_and_separates_namesakes(spark):
    papers = [
        ("physicist", "Ana Ruíz", "Bo Chen", "North", "Optics"),
        ("physicist", "Ana Ruíz", "Cy Dahl", "North", "Optics"),
        ("physicist", "RUIZ, ANA", "B. Chen", None, None),
        ("physicist", "A. Ruiz", "Cy Dahl", "Elsewhere", None),
        ("physicist", "Ana Ruiz", "Gus Hart", "Abroad", "Optics"),
        ("biologist", "Ana Ruiz", "Eve Fox", "South", "Cells"),
        ("biologist", "Ana Ruiz", "Eve Fox", None, "Cells"),
        ("biologist", "A. Ruiz", "Unknown", "South", None),
        ("colleague", "Alba Ruiz", "Ivo Jung", "West", "Optics"),
        ("stranger", "A. Ruiz", "Kim Lund", "East", "Rocks"),
    ]
    rows = [
        publication(
            seq, authors=[name, coauthor], institution=institution, keyword=topic
        )
        for seq, (_, name, coauthor, institution, topic) in enumerate(papers)
    ]
    resolved = collect_rows(
        disambiguate_authors(create_df(spark, "publications", rows))
    )
    ruiz = [
        row | {"truth": papers[row["ingest_seq"]][0]}
        for row in resolved
        if "ru" in row["author"].lower()
    ]
    assert_ids_match_values(ruiz, "person_id", "truth")
    assert {
        (row["person"], row["publications"])
        for row in ruiz
        if row["truth"] == "physicist"
    } == {("Ana Ruíz", 5)}


def test_every_named_author_resolves_to_a_person(spark, odd_folder):
    rows = read_rows(odd_folder, "publications")
    mentions = [
        row | {"author": name} for row in rows for name in plain.get_known_authors(row)
    ]
    assert_rows_equal(
        models.disambiguate_authors(spark, odd_folder)
        .dropna()
        .select("ingest_seq", "author"),
        mentions,
    )


def test_abbreviated_names_resolve_to_full_names(spark, sample_folder, tmp_path):
    """Abbreviate some mentions of prolific authors and check that at least 90% resolve to the original full name."""
    rng = random.Random(4)
    rows = read_rows(sample_folder, "publications")
    full_names = {}
    publication_counts = Counter(
        name for row in rows for name in plain.get_known_authors(row)
    )
    for row in rows:
        name = (row["authors"] or [""])[0]
        if (
            publication_counts[name] >= 6
            and name.replace(" ", "").isalpha()
            and rng.random() < 0.1
        ):
            row["authors"][0] = f"{name[0]}. {name.split()[-1].upper()}"
            full_names[row["ingest_seq"], row["authors"][0]] = name
    resolved = collect_rows(
        models.disambiguate_authors(
            spark, write_input_tables(tmp_path, publications=rows)
        )
    )
    person_by_mention = {
        (row["ingest_seq"], row["author"]): row["person"] for row in resolved
    }
    assert (
        fmean(
            person_by_mention[mention] == name for mention, name in full_names.items()
        )
        >= 0.9
    )
