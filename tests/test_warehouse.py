"""Tests for star schema loads, merges, integrity checks and queries."""

import json
from collections import Counter
from datetime import datetime
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter

from bibliomill.plans import warehouse as jobs
from bibliomill.queries import warehouse as queries
from bibliomill.sources.exports import read_exports
from bibliomill.sources.scratch import stage
from bibliomill.sources.store import create_store
from bibliomill.sources.versions import open_version
from bibliomill.warehouse import star
from bibliomill.warehouse.integrity import (
    RULES,
    IntegrityError,
    check_integrity,
    find_offending_rows,
)
from bibliomill.warehouse.questions import denormalize_facts, star_query
from tests import plain
from tests.tables import (
    assert_ids_match_values,
    assert_rows_equal,
    with_read_counter,
    create_df,
    publication,
    read_rows,
    collect_rows,
    write_table,
)

DIMENSION_KEYS = {
    "time_id": ["year"],
    "geo_id": ["country", "city"],
    "topic_id": ["keyword"],
    "source_id": ["source"],
}


def assert_facts_equal(result, expected):
    assert_rows_equal(result.drop(*DIMENSION_KEYS), expected)
    rows = collect_rows(result)
    for id_column, natural_key in DIMENSION_KEYS.items():
        assert_ids_match_values(rows, id_column, *natural_key)


@pytest.fixture(scope="module")
def facts(folder):
    return plain.build_star_facts(read_rows(folder, "publications"))


@pytest.fixture(scope="module")
def exported(folder):
    defaults = {"title": "Sans titre", "country": "Inconnu", "city": "Inconnu"}
    defaults |= {"keyword": "Non spécifié", "source": "Autre"}
    records = []
    for file in sorted(read_rows(folder, "export_files"), key=itemgetter("file_id")):
        entries = plain.parse_json(file["body"])
        if isinstance(entries, list) and all(
            isinstance(entry, dict) for entry in entries
        ):
            for position, entry in enumerate(entries, 1):
                row = {
                    name: entry[name] if type(entry.get(name)) is str else value
                    for name, value in defaults.items()
                }
                for name in ("latitude", "longitude"):
                    row[name] = (
                        float(entry[name])
                        if type(entry.get(name)) in (int, float)
                        else 0.0
                    )
                row["authors"] = (
                    entry["authors"] if type(entry.get("authors")) is list else []
                )
                if not all(isinstance(name, str | None) for name in row["authors"]):
                    row["authors"] = []
                records.append(
                    file
                    | row
                    | {
                        "position": position,
                        "year": plain.int32_or_none(entry.get("year")),
                    }
                )
    return records


@pytest.mark.query("read_export_files")
def test_export_records(exported, result):
    assert_rows_equal(result, exported)


@pytest.mark.query("load_star_from_exports")
def test_star_from_exports(exported, result):
    expected = plain.with_first_coordinates(
        [row for row in exported if row["year"] is not None]
    )
    assert_facts_equal(result, expected)


@pytest.mark.query("consolidate_star")
def test_consolidate_star_combines_exports_and_store(exported, facts, result):
    export_rows = [
        row
        | dict.fromkeys(star.METRIC_COLUMNS)
        | {
            "origin": "export",
            "origin_id": row["file_id"],
            "authors": sorted(plain.get_known_authors(row)),
        }
        for row in exported
        if row["year"] is not None
    ]
    store_rows = [
        row | {"origin": "store", "origin_id": row["ingest_seq"], "position": 0}
        for row in facts
    ]
    assert_rows_equal(
        result.drop("pub_id", "geo_id"),
        plain.with_first_coordinates(export_rows + store_rows),
    )
    rows = collect_rows(result)
    assert_ids_match_values(rows, "geo_id", "country", "city")
    assert_ids_match_values(rows, "pub_id", "origin", "origin_id", "position")


def test_consolidate_star_deduplicates_authors_and_subsequent_merge_is_noop(
    spark, tmp_path
):
    (tmp_path / "export.json").write_text('[{"year": 2020, "authors": ["Both"]}]')
    store = write_table(
        tmp_path / "store.parquet", "publications", [publication(1, authors=["Both"])]
    )
    loaded = jobs.consolidate_star(
        spark, [f"{tmp_path}/export.json"], store, f"{tmp_path}/star", "json"
    )
    assert (
        loaded.notes["facts"],
        loaded.read("dim_author").count(),
        loaded.read(star.BRIDGE).count(),
    ) == (2, 1, 2)
    assert jobs.merge_star(spark, store, loaded.root).number == loaded.number


@pytest.mark.query("export_to_star")
def test_star_from_detail_export_flags_imputed_metrics(facts, result):
    overrides = {"latitude": 0.0, "longitude": 0.0, "metrics_imputed": True}
    assert_rows_equal(
        result.drop("pub_id", *star.METRIC_COLUMNS),
        [fact | overrides for fact in facts],
    )
    rows = collect_rows(result)
    assert len({row["pub_id"] for row in rows}) == len(rows)
    ranges = {
        "Q1": (50, 500, 3, 10),
        "Q2": (20, 100, 1.5, 4),
        "Q3": (0, 30, 0.1, 2),
        "Q4": (0, 30, 0.1, 2),
    }
    for quartile, group in plain.group_by(rows, itemgetter("quartile")).items():
        min_cites, max_cites, min_impact, max_impact = ranges[quartile]
        assert all(
            min_cites <= r["citations"] <= max_cites
            and min_impact <= r["impact_factor"] <= max_impact
            for r in group
        )
        assert len(group) / len(rows) == pytest.approx(
            1 / 3 if quartile < "Q3" else 1 / 6, abs=2 / len(rows) ** 0.5
        )


def test_load_details_is_partition_independent_and_rejects_invalid_exports(
    spark, tmp_path
):
    def write_and_load(name, *parts):
        (tmp_path / name / "global_data").mkdir(parents=True)
        for part_index, lines in enumerate(parts):
            (tmp_path / name / "global_data" / f"{part_index}.json").write_text(
                "\n".join(lines)
            )
        loaded = jobs.load_details(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/star", placeholders=True
        )
        assert loaded.notes["exported"] == loaded.notes["facts"] == 4
        return sorted(loaded.read(star.FACT).drop("file_id", "position").collect())

    lines = [json.dumps({"title": title, "year": 2020}) for title in "abca"]
    assert write_and_load("whole", lines) == write_and_load("cut", lines[2:], lines[:2])
    # The truncated line and the record without a year are synthetic test data.
    for name, parts in {
        "damaged": [lines, ['{"title": "d']],
        "undated": [lines, ["{}"]],
        "lost": [],
    }.items():
        with pytest.raises(jobs.ExportError):
            write_and_load(name, *parts)
    assert open_version(spark, f"{tmp_path}/star").number == 2


def test_star_from_json_files_reports_skipped_records_and_files(spark, tmp_path):
    # The truncated file is synthetic test data.
    valid_json = '[{"title": "Tïtle", "year": 2020},\n {"title": "Undated"}]'
    export_dir = tmp_path / "the exports"
    export_dir.mkdir()
    for name, body in {
        "good.json": valid_json,
        "cut.json": '[{"year": 2021}',
        "empty.json": "",
    }.items():
        (export_dir / name).write_text(body, "utf-8")
    paths = [str(export_dir), str(tmp_path / "lost.json")]
    loaded = jobs.load_star_from_exports(
        spark, paths, str(tmp_path / "warehouse"), "json"
    )
    [fact] = denormalize_facts(jobs.read_star(loaded)).collect()
    assert (fact.title, fact.city, loaded.notes["facts"]) == ("Tïtle", "Inconnu", 1)
    assert_rows_equal(
        loaded.read(jobs.WITHOUT_YEAR).select("title"), [{"title": "Undated"}]
    )
    problems = {
        row.file_name.rpartition("/")[2]: row.problem
        for row in loaded.read(jobs.INVALID_FILES).collect()
    }
    assert problems == {
        "cut.json": "unreadable",
        "empty.json": "missing",
        "lost.json": "missing",
    }

    with pytest.raises(FileNotFoundError):
        jobs.load_star_from_exports(spark, paths[1:], loaded.root, "json")
    assert open_version(spark, loaded.root).notes["facts"] == 1


def test_initial_load_with_only_invalid_files_publishes_no_version(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"year": 2020}\n{"year": 2021}\n')
    with pytest.raises(FileNotFoundError):
        jobs.load_star_from_exports(
            spark, [str(tmp_path / "lines.json")], str(tmp_path / "warehouse"), "json"
        )
    assert open_version(spark, str(tmp_path / "warehouse")).number == 0


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    body = '[{"title":[{"a":1,"a":2}], "year":1, "authors":[1,{"a":2}]}, {"title":"b", "authors":[null,"A"]}]'
    (tmp_path / "odd.json").write_text(body)
    records = (
        read_exports(spark, [str(tmp_path)], "json")
        .records.orderBy("position")
        .collect()
    )
    assert [(row.title, row.year, row.authors) for row in records] == [
        (None, 1, None),
        ("b", None, [None, "A"]),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "a.json").write_text(
        "\n" + "".join(f'{{"year": {line}}}\n' for line in range(2, 1000))
    )
    # The truncated file is synthetic test data.
    (tmp_path / "b.json").write_text('{"year": 1}\n{"year": 2')
    exports = read_exports(spark, [str(tmp_path)], "jsonl")
    assert_rows_equal(
        exports.records.select("position", "year"),
        [{"position": n, "year": n} for n in range(2, 1000)],
    )
    assert [(row.file_id, row.problem) for row in exports.unusable.collect()] == [
        (2, "unreadable")
    ]


@pytest.mark.query("load_star_from_details")
def test_detail_export_loads_one_fact_per_base_row_with_its_authors(facts, result):
    assert_facts_equal(result.drop("latitude", "longitude"), facts)


def test_store_merges_into_a_star_from_exports(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"title": "Theirs", "year": 2020, "authors": ["Ana"]}'
    )
    warehouse = str(tmp_path / "warehouse")
    jobs.load_star_from_exports(
        spark, [str(tmp_path / "export.json")], warehouse, "jsonl", authors=True
    )
    store = write_table(
        tmp_path / "store.parquet",
        "publications",
        [publication(1, authors=["Ana"], citations=4)],
    )
    merged = jobs.read_star(jobs.merge_star(spark, store, warehouse))
    assert list(
        map(
            tuple,
            star_query(merged, ["author"], ["publications", "citations"]).collect(),
        )
    ) == [("Ana", 2, 4)]


def test_write_warehouse_scans_input_four_times(spark, tmp_path):
    df, read_counter = with_read_counter(
        create_df(spark, "publications", [publication(1, authors=["Ana"])])
    )
    jobs.write_warehouse(df, str(tmp_path))
    assert read_counter.value == 4


def test_load_star_refuses_to_overwrite_store(spark, tmp_path):
    store = create_store(spark, str(tmp_path)).root
    with pytest.raises(FileExistsError):
        jobs.load_star(spark, store, store)


@pytest.mark.query("load_star_with_authors")
def test_star_with_authors(facts, result):
    assert_facts_equal(result, facts)


@pytest.mark.query("author_bridge")
def test_author_dimension_and_bridge(spark, folder, facts, result):
    bridge_rows = [
        {"pub_id": fact["pub_id"], "author": name}
        for fact in facts
        for name in fact["authors"]
    ]
    assert_rows_equal(result.drop("author_id"), bridge_rows)
    assert_ids_match_values(collect_rows(result), "author_id", "author")
    assert_rows_equal(
        queries.dim_author(spark, folder),
        {row["author"]: row for row in collect_rows(result)}.values(),
    )


def test_author_ids_are_unique_despite_hash_collisions(spark):
    def make_df(ids):
        return star.star_rows(
            create_df(
                spark,
                "publications",
                [publication(n, authors=[f"Name {n}"]) for n in ids],
            )
        )

    initial_df = star.dim_author(make_df(range(30)), hash_bits=2)
    all_authors = collect_rows(
        initial_df.union(
            star.dim_author(make_df(range(20, 60)), initial_df, hash_bits=2)
        )
    )
    assert len(all_authors) == 60
    assert_ids_match_values(all_authors, "author_id", "author")


def get_dimension_members(fact):
    yield "time", str(fact["year"]), None
    yield "geo", fact["country"], fact["city"]
    yield "topic", fact["keyword"], None
    yield "source", fact["source"], None
    yield from (("author", name, None) for name in fact["authors"])


@pytest.mark.query("merge_star_increment")
def test_dimension_members_after_incremental_merge(facts, result):
    counts = Counter(member for fact in facts for member in get_dimension_members(fact))
    existing = {
        member
        for fact in facts
        if fact["scraped_at"] < datetime(2026, 6, 1)
        for member in get_dimension_members(fact)
    }
    columns = ("dimension", "member", "city", "added", "publications")
    expected = [
        dict(zip(columns, (*member, member not in existing, count)))
        for member, count in counts.items()
    ]
    assert_rows_equal(result.drop("member_id"), expected)
    for members in plain.group_by(
        collect_rows(result), itemgetter("dimension")
    ).values():
        assert_ids_match_values(members, "member_id", "member", "city")


def test_merge_preserves_members_and_failed_load_leaves_star_unchanged(spark, tmp_path):
    existing_row = publication(5, city="Twin", latitude=1.0, authors=["Ana", "N" * 201])
    late_row = publication(
        2, city="Twin", latitude=2.0, authors=["Ana", "Bo"], year=2021
    )
    store = write_table(
        tmp_path / "store.parquet", "publications", [existing_row, late_row, late_row]
    )
    warehouse = str(tmp_path / "warehouse")

    def snapshot_tables():
        published = jobs.read_star(open_version(spark, warehouse))
        return {
            name: Counter(map(tuple, table.collect()))
            for name, table in published.items()
        }

    loaded = jobs.write_warehouse(
        create_df(spark, "publications", [existing_row]), warehouse
    )
    [violation] = collect_rows(loaded.read(jobs.OFFENDING_ROWS))
    assert (violation["rule"], json.loads(violation["row"])["author"]) == (
        "too_long",
        "N" * 201,
    )
    before = snapshot_tables()

    assert jobs.merge_star(spark, store, warehouse).notes["facts"] == 2
    merged = snapshot_tables()
    assert (
        all(before[name] <= merged[name] for name in before)
        and merged["dim_geo"] == before["dim_geo"]
    )
    assert [
        merged[name].total()
        for name in ("dim_time", "dim_author", star.FACT, star.BRIDGE)
    ] == [2, 3, 2, 4]

    jobs.merge_star(spark, store, warehouse)
    with pytest.raises(IntegrityError):
        jobs.load_star(spark, store, warehouse)
    assert snapshot_tables() == merged


@pytest.mark.query("check_integrity")
def test_valid_star_reports_only_length_violations(facts, result):
    findings = {row["table_name"]: row for row in collect_rows(result)}
    assert not any(
        row[rule] for row in findings.values() for rule in RULES if rule != "too_long"
    )
    assert findings[star.FACT]["row_count"] == len(facts)
    assert findings["dim_topic"]["too_long"] == len(
        {fact["keyword"] for fact in facts if len(fact["keyword"]) > 100}
    )


@pytest.fixture(scope="module")
def small_star(spark):
    rows = [
        publication(1, authors=["Ana", "Bo"], citations=10),
        publication(2, authors=["Ana"], citations=1, year=2021),
        publication(3, year=2021),
    ]
    return star.build_warehouse(star.star_rows(create_df(spark, "publications", rows)))


def test_integrity_check_reports_counts_and_offending_rows_per_rule(spark, small_star):
    def with_row(name, *values):
        return small_star[name].union(spark.range(1).selectExpr(*values))

    invalid_star = {
        **small_star,
        "dim_time": with_row("dim_time", "1", "1999"),
        "dim_topic": with_row("dim_topic", "8", "NULL"),
        "dim_source": with_row("dim_source", "9", "'Index'"),
        star.FACT: with_row(
            star.FACT, "4", "'Lost'", "2", "77", "1", "1", "1", "NULL", "NULL", "NULL"
        ),
        star.BRIDGE: small_star[star.BRIDGE].union(
            small_star["dim_author"].selectExpr("99", "author_id")
        ),
    }
    findings = check_integrity(invalid_star).collect()
    violation_counts = {
        (row.table_name, rule): row[rule]
        for row in findings
        for rule in RULES
        if row[rule]
    }
    duplicates = {("dim_time", "duplicate_keys"), ("dim_source", "duplicate_keys")}
    other_violations = {
        ("dim_topic", "null_keys"): 1,
        (star.FACT, "orphans"): 1,
        (star.BRIDGE, "orphans"): 2,
    }
    assert violation_counts == dict.fromkeys(duplicates, 1) | other_violations
    row_counts = Counter(
        (row.table_name, row.rule)
        for row in find_offending_rows(invalid_star, findings).collect()
    )
    assert row_counts == dict.fromkeys(duplicates, 2) | other_violations


def test_author_join_does_not_double_count_facts(small_star):
    totals = star_query(
        small_star, ["year"], ["publications", "citations", "authors"], cube=True
    )
    assert set(map(tuple, totals.collect())) == {
        (2020, 1, 10, 2),
        (2021, 2, 1, 1),
        (None, 3, 11, 2),
    }
    by_author = star_query(
        small_star, ["author"], ["citations"], where="source = 'Index'"
    )
    assert dict(by_author.collect()) == {"Ana": 11, "Bo": 10}


def test_star_query_reads_only_referenced_dimensions(small_star):
    staged_star = {**small_star, star.FACT: stage(small_star[star.FACT], "facts").df}
    input_files = " ".join(
        star_query(staged_star, ["year"], ["publications"]).inputFiles()
    )
    assert [name for name in small_star if name in input_files] == ["dim_time"]


def test_jdbc_copy_writes_dimensions_first_without_overwriting(
    spark, small_star, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, url, table, mode, properties: calls.append((table, mode)),
    )
    monkeypatch.setattr(jobs, "read_star", lambda _: small_star)
    jobs.copy_star(spark, "unused", "jdbc:none", "july")
    assert calls == [(f"july.{name}", "errorifexists") for name in jobs.STAR_TABLES]
