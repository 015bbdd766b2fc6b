"""Tests that author disambiguation shuffles match features (`clue`) only for names too frequent for one task."""

import random
import re

import pytest

from bibliomill.graph import components
from bibliomill.models import persons
from bibliomill.sources.scratch import stage
from tests.tables import assert_rows_equal, create_df, publication, collect_rows


@pytest.fixture
def papers(spark):
    """Create publications with short and long lists of synthetic author names."""
    rng = random.Random(5)
    names = [f"{first} Family{n}" for first in ("Ana", "Alba", "A.") for n in range(50)]
    teams = [rng.sample(names, size) for size in [1, 2, 3, 4] * 40 + [70, 70]]
    rows = [
        publication(n, authors=team, institution=rng.choice([None, *"NESW"]))
        for n, team in enumerate(teams)
    ]
    return create_df(spark, "publications", rows)


def test_local_matching_equals_join_matching_without_shuffling_features(
    papers, monkeypatch, capsys
):
    def explain_and_stage(df, label, **metrics):
        df.explain()
        return stage(df, label, **metrics)

    def find_feature_shuffle():
        return re.search(r"Exchange hashpartitioning\(.*clue#", capsys.readouterr().out)

    for module in (persons, components):
        monkeypatch.setattr(module, "stage", explain_and_stage)
    local_result = collect_rows(persons.disambiguate_authors(papers))
    assert not find_feature_shuffle()
    assert_rows_equal(persons.disambiguate_authors(papers, task_rows=150), local_result)
    assert find_feature_shuffle()
