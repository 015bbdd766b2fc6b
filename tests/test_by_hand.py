"""Test named queries on small inputs against manually computed expected values."""

from datetime import timedelta
from hashlib import md5

import pytest

from bibliomill.plans.maintenance import report_quality
from bibliomill.queries import named_queries
from bibliomill.sources.versions import open_version
from tests.tables import JULY, publication, record, write_input_tables


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a named query and returns its rows as tuples, sorted by the first two columns."""

    def run_query(name, **tables):
        result_df = named_queries()[name](spark, write_input_tables(tmp_path, **tables))
        return [
            tuple(row.values())
            for row in result_df.orderBy(result_df.columns[:2]).toArrow().to_pylist()
        ]

    return run_query


def publication_citing(seq, *cited_seqs, **fields):
    return publication(
        seq, cited_dois=[f"10.5555/s.{cited_seq}" for cited_seq in cited_seqs], **fields
    )


def hash_to_unit_interval(salt, seq):
    return int(md5(f"{salt}:{seq}".encode()).hexdigest()[:8], 16) / 2**32


def test_resolve_citations(ask):
    rows = [
        publication(
            1, authors=["Ana", "Unknown"], cited_dois=["10.5555/s.1", None, ""]
        ),
        publication(
            2,
            authors=["Bo", "Ana", "Cy"],
            cited_dois=["10.5555/S.1", "10.5555/s.1", "10.9/x", "10.9/X"],
        ),
        publication(
            3, authors=["Unknown"], cited_dois=["10.5555/s.1", "10.5555/s.2", "local:4"]
        ),
        publication(4, doi="local:4"),
        publication(5, doi="10.5555/S.2"),
    ]
    expected = [
        (1, 0, 0, 2, 1),
        (2, 1, 1, 1, 0),
        (3, 2, 1, 0, 0),
        (4, 0, 0, 0, 0),
        (5, 0, 0, 0, 0),
    ]
    assert ask("resolve_citations", publications=rows) == expected


def test_pagerank_matches_twenty_power_iterations(ask):
    adjacency = {1: [2, 3], 2: [3], 3: [1], 4: [3, 5], 5: []}
    scores = dict.fromkeys(adjacency, 0.2)
    for _ in range(20):
        contribs = [
            (dst, scores[node] / len(cited or adjacency))
            for node, cited in adjacency.items()
            for dst in cited or adjacency
        ]
        scores = {
            node: 0.15 / 5
            + 0.85 * sum(contrib for dst, contrib in contribs if dst == node)
            for node in adjacency
        }
    rows = [
        publication_citing(node, node, *cited, *cited)
        for node, cited in adjacency.items()
    ]
    assert dict(ask("citation_pagerank", publications=rows)) == pytest.approx(scores)


def test_journal_citation_impact(ask):
    cited_rows = [
        publication_citing(1, issn="A", year=2018),
        publication_citing(2, issn="A", year=2019),
        publication_citing(3, issn="B", year=2019),
    ]
    rows = [
        *cited_rows,
        publication_citing(4, 1, 2, year=2020),
        publication_citing(5, 1, 3, year=2020),
        publication_citing(6, 1, year=2030),
    ]
    expected = [
        ("A", 2019, 1, 0, 0.0, "Q1"),
        ("A", 2020, 2, 3, 1.5, "Q1"),
        ("B", 2020, 1, 1, 1.0, "Q3"),
    ]
    assert ask("journal_citation_impact", publications=rows) == expected


def test_institution_impact(ask):
    # The peer group has ten publications with a mean citation count of 4.
    rows = [
        publication(0, institution="North", citations=22),
        publication(10, institution="North", citations=-1),
    ]
    rows += [
        publication(seq, institution="South" if seq < 3 else None, citations=2)
        for seq in range(1, 10)
    ]
    rows += [publication(11, institution="West", citations=0, year=1999)]
    expected = [
        ("North", "Aland", 1, 22, 5.5, 1),
        ("South", "Aland", 2, 4, 0.5, 0),
        ("West", "Aland", 1, 0, None, 0),
    ]
    assert ask("institution_impact", publications=rows) == expected


def test_author_profiles(ask):
    rows = [
        publication(
            1,
            authors=["Ana", "Bo", "Ana", "Unknown"],
            citations=9,
            keyword="b",
            year=2018,
        ),
        publication(2, authors=["Ana"], citations=2, keyword="a"),
        publication(3, authors=["Ana", ""], citations=-5),
        publication(4, authors=["Bo"], citations=50, country=None),
    ]
    expected = [
        ("Ana", 3, 2.5, 2018, 2020, 11, 2, "a"),
        ("Bo", 1, 0.5, 2018, 2018, 9, 1, "b"),
    ]
    assert ask("author_profiles", publications=rows) == expected


def test_fill_quartile(ask):
    def impute_quartile(seq, thresholds):
        return f"Q{1 + sum(hash_to_unit_interval('quartile', seq) >= threshold for threshold in thresholds)}"

    imputed = [
        (
            n,
            impute_quartile(n, [0.3, 0.685, 0.92125]),
            impute_quartile(n, [2 / 6, 4 / 6, 5 / 6]),
            True,
        )
        for n in range(1, 60)
    ]
    rows = [publication(0, quartile="Q4"), *map(publication, range(1, 60))]
    assert ask("fill_quartile", publications=rows) == [(0, "Q4", "Q4", False), *imputed]


def test_fill_metrics(ask):
    rows = [
        publication(1, quartile="Q1"),
        publication(2, citations=-3),
        publication(3, quartile="Q2", impact_factor=0),
    ]
    assert ask("fill_metrics", publications=rows) == [
        (
            1,
            50 + int(451 * hash_to_unit_interval("citations", 1)),
            (300 + int(701 * hash_to_unit_interval("impact", 1))) / 100,
            True,
            True,
        ),
        (
            2,
            -3,
            (10 + int(191 * hash_to_unit_interval("impact", 2))) / 100,
            False,
            True,
        ),
        (3, 20 + int(81 * hash_to_unit_interval("citations", 3)), 0.0, True, False),
    ]


def test_validate_strict(ask):
    years = [None, "2020.0", "1949", " 2030 ", "9" * 20]
    rows = [
        record(0, title="", source=None),
        *(record(n, title="abc", year=year) for n, year in enumerate(years, 1)),
    ]
    assert ask("validate_strict", raw_publications=rows) == [
        (0, False, "Missing required field: title"),
        (1, False, "Missing required field: year"),
        (2, False, "Year must be a number, got: 2020.0"),
        (3, False, "Invalid year: 1949"),
        (4, True, None),
        (5, False, f"Invalid year: {'9' * 20}"),
    ]


def test_clean_light(ask):
    rows = [
        record(1, title=" a   b ", authors='[" Ana ", "", null, "Ana"]', quartile="q2"),
        record(
            2,
            title=None,
            authors=" Ana, Bo ",
            quartile=" Q2",
            year="n/a",
            citations="many",
        ),
    ]
    expected = [
        (1, "a   b", ["Ana", "Ana"], None, 2020, "Q2", None),
        (2, None, None, " Ana, Bo ", None, None, 0),
    ]
    assert ask("clean_light", raw_publications=rows) == expected


def test_top_keywords(ask):
    titles = [
        "Deep Learning with Big Data",
        "Data: deep deep-learning café",
        "Data data",
    ]
    rows = [publication(seq, title=title) for seq, title in enumerate(titles)]
    assert ask("top_keywords", publications=rows) == [
        ("data", 3),
        ("deep", 2),
        ("learning", 1),
        ("with", 1),
    ]


def test_quality_flags_and_totals(spark, tmp_path, ask):
    rows = [
        publication(1, city="Twin", authors=["Ana"] * 50, abstract="a" * 50),
        publication(2, city="", authors=["Ana"] * 51, abstract="a" * 49),
        publication(3, country=None),
    ]
    expected = [
        (1, False, False, False),
        (2, True, True, True),
        (3, False, False, True),
    ]
    assert ask("quality_flags", publications=rows) == expected
    report_quality(spark, f"{tmp_path}/publications.parquet", f"{tmp_path}/quality")
    totals = (
        open_version(spark, f"{tmp_path}/quality")
        .read("quality_totals")
        .first()
        .asDict()
    )
    assert totals == {
        "publications": 3,
        "country_without_city": 1,
        "many_authors": 1,
        "short_abstract": 2,
    }


def test_quality_windows(ask):
    hour, day = timedelta(hours=1), timedelta(days=1)
    rows = [
        record(1, fetched_at=JULY, received_at=JULY + day),
        record(2, fetched_at=None, received_at=JULY + hour, source=None, country=""),
        record(3, fetched_at=JULY + hour / 2, received_at=JULY + 3 * day, country=None),
    ]
    expected = [("index", JULY, 2, 0, 1, 1), ("index", JULY + hour, 1, 1, 1, 0)]
    assert ask("stream_quality_windows", raw_publications=rows) == expected
