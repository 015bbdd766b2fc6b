"""Tests for the publication store, backup and restore, and atomic table publishing."""

import hashlib
import json
import re
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from bibliomill.plans import maintenance
from bibliomill.plans.publish import publish_reports
from bibliomill.schemas import PUBLICATION_FIELDS
from bibliomill.sources.compaction import merge_small_parts
from bibliomill.sources.json_files import export_jsonl
from bibliomill.sources.scratch import new_scratch_folder, scratch_scope, stage
from bibliomill.sources.store import (
    append_publications,
    read_appended_publications,
    create_store,
    read_publications,
)
from bibliomill.sources.versions import Draft, open_version, replace_tables
from tests import plain
from tests.tables import (
    assert_rows_equal,
    create_df,
    publication,
    read_rows,
    record,
    collect_rows,
    write_table,
)


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_appends_round_trip_without_modifying_existing_files(
    spark, odd_folder, tmp_path, format
):
    rows = read_rows(odd_folder, "publications")
    store = create_store(spark, str(tmp_path), format).root
    append_publications(create_df(spark, "publications", rows[:100]), store)
    files_before = snapshot_files(store)
    append_publications(create_df(spark, "publications", rows[100:]), store)
    assert files_before.items() <= snapshot_files(store).items()
    assert_rows_equal(read_publications(spark, store), rows)
    assert_rows_equal(read_appended_publications(spark, store, [3]), rows[100:])


def test_lookup_by_year_uses_partition_pruning(spark, tmp_path, capsys):
    append_publications(
        create_df(spark, "publications", [publication(1), publication(2, year=None)]),
        str(tmp_path),
    )
    read_publications(spark, str(tmp_path)).filter(
        "year = 2020 AND keyword = 'k'"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*year#\d+ = 2020", plan)
        and "EqualTo(keyword,k)" in plan
    )


def test_citation_merge_and_compaction_preserve_other_data(spark, odd_folder, tmp_path):
    rows = read_rows(odd_folder, "publications")
    store = str(tmp_path / "store")
    for batch in (rows[:100], rows[100:]):
        append_publications(create_df(spark, "publications", batch), store)
    assert len(maintenance.compact(spark, store).paths("publications")) == 1

    updates = [
        record(seq, doi="10.5555/S.1", citations=value)
        for seq, value in enumerate(["90", " 4 ", "-1", "many"])
    ]
    feed = write_table(tmp_path / "feed.parquet", "raw_publications", updates)
    for _ in range(2):
        maintenance.merge_citation_updates(spark, feed, store)
        expected = [
            row | {"citations": 4} if row["doi"] == "10.5555/S.1" else row
            for row in rows
        ]
        assert_rows_equal(read_publications(spark, store), expected)
    assert_rows_equal(open_version(spark, store, 2).read("publications"), rows)
    assert (
        read_appended_publications(spark, store, [3, 4]).isEmpty()
        and open_version(spark, store).number == 4
    )


def test_citation_merge_rewrites_only_changed_parts(spark, tmp_path):
    history = write_table(
        tmp_path / "history.parquet", "publications", [publication(1)]
    )
    store = create_store(spark, str(tmp_path / "store"), adopt=history)
    for seq in (2, 3):
        store = append_publications(
            create_df(spark, "publications", [publication(seq, citations=5)]),
            store.root,
        )
    updates = [
        record(10 + seq, doi=f"10.5555/s.{seq}", citations=value)
        for seq, value in [(2, "5"), (3, "6")]
    ]
    feed = write_table(tmp_path / "feed.parquet", "raw_publications", updates)
    before = store.tables["publications"]
    after = maintenance.merge_citation_updates(spark, feed, store.root).tables[
        "publications"
    ]
    assert (after.adopted, after.parts[0]) == (
        before.adopted,
        before.parts[0],
    ) and after.parts[1] != before.parts[1]
    files_before_rerun = snapshot_files(store.root)
    merged_df = maintenance.merge_citation_updates(spark, feed, store.root).read(
        "publications"
    )
    assert snapshot_files(store.root) == files_before_rerun
    assert dict(merged_df.select("ingest_seq", "citations").collect()) == {
        1: None,
        2: 5,
        3: 6,
    }


def test_compaction_skips_large_parts_and_adopted_files(spark, odd_folder, tmp_path):
    history = write_table(
        tmp_path / "history.parquet", "publications", [publication(1)]
    )
    store = create_store(spark, str(tmp_path / "store"), adopt=history)
    rows = read_rows(odd_folder, "publications")
    for batch in ([publication(2)], rows, [publication(3)]):
        store = append_publications(create_df(spark, "publications", batch), store.root)
    merged = merge_small_parts(store, small_mb=0.03)
    assert (
        len(merged.paths("publications")) == 2
        and merged.paths("publications")[0] == store.paths("publications")[1]
    )
    assert_rows_equal(
        merged.read("publications"), collect_rows(store.read("publications"))
    )
    assert merge_small_parts(merged, small_mb=0.03).number == merged.number


def test_backup_has_explicit_nulls_and_is_never_overwritten(spark, tmp_path):
    store = write_table(
        tmp_path / "store.parquet", "publications", [publication(1, title="Tïtle")]
    )
    maintenance.backup_store(spark, store, str(tmp_path / "backup"))
    [line] = [
        line
        for part in (tmp_path / "backup").glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert "Tïtle".encode() in line and json.loads(line)["abstract"] is None
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.backup_store(spark, store, str(tmp_path / "backup"))


def test_incomplete_backup_raises_error(spark, odd_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        maintenance,
        "export_jsonl",
        lambda df, folder: export_jsonl(df.limit(5), folder),
    )
    with pytest.raises(maintenance.BackupError):
        maintenance.backup_store(
            spark, f"{odd_folder}/publications.parquet", str(tmp_path / "backup")
        )


def get_nested_field(document, *path):
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document


def restored(line):
    document = plain.parse_json(line["doc_json"])
    if not isinstance(get_nested_field(document, "_id", "$oid"), str):
        return line | {"doc_id": None}
    fields = {
        name: document.get(name)
        for name in ("title", "doi", "source", "keyword", "country", "city")
    }
    for name in ("year", "citations"):
        value = document.get(name)
        fields[name] = plain.int32_or_none(
            plain.parse_int(value) if isinstance(value, str) else value
        )
    authors = document.get("authors")
    fields["authors"] = (
        [authors]
        if isinstance(authors, str)
        else authors if isinstance(authors, list) else None
    )
    try:
        timestamp = datetime.fromisoformat(
            get_nested_field(document, "scraped_at", "$date")
        )
        scraped_at = timestamp.astimezone(UTC).replace(tzinfo=None)
    except (TypeError, ValueError):
        scraped_at = None
    return line | fields | {"doc_id": document["_id"]["$oid"], "scraped_at": scraped_at}


@pytest.mark.query("restore_store_dump")
def test_restore_dump(spark, folder, tmp_path, result):
    lines = sorted(read_rows(folder, "store_dump"), key=itemgetter("line_id"))
    versions_by_id = plain.group_by(map(restored, lines), itemgetter("doc_id"))
    invalid_lines = versions_by_id.pop(None, [])
    documents = [
        versions[-1] | {"versions": len(versions)}
        for versions in versions_by_id.values()
    ]
    assert_rows_equal(result, documents)
    for _ in range(2):
        output = maintenance.restore_dump(
            spark, f"{folder}/store_dump.parquet", str(tmp_path)
        )
    assert_rows_equal(output.read("documents"), documents)
    assert_rows_equal(output.read("unusable_lines"), invalid_lines)


@pytest.mark.query("restore_store")
def test_restore_store_deduplicates_documents(folder, result):
    lines = sorted(read_rows(folder, "store_dump"), key=itemgetter("line_id"))
    documents = {
        row["doc_id"]: row for row in map(restored, lines) if row["doc_id"] is not None
    }
    complete_rows = [
        row for row in documents.values() if None not in (row["title"], row["source"])
    ]
    assert_rows_equal(
        result.select("title", "year", "country", "authors", "scraped_at"),
        complete_rows,
    )
    assert sorted(row["ingest_seq"] for row in collect_rows(result)) == list(
        range(1, len(complete_rows) + 1)
    )


def strict_cast(value, dtype):
    if dtype == "array<string>":
        return (
            value
            if type(value) is list
            and all(isinstance(entry, str | None) for entry in value)
            else None
        )
    if dtype == "double":
        return float(value) if type(value) in (int, float) else None
    if dtype == "int":
        return plain.int32_or_none(value)
    return value if type(value) is {"string": str, "boolean": bool}.get(dtype) else None


@pytest.mark.query("start_store_from_dump")
def test_store_from_dump_keeps_latest_versions_in_first_seen_order(folder, result):
    lines = sorted(read_rows(folder, "store_dump"), key=itemgetter("line_id"))
    documents = {
        row["doc_id"]: row for row in map(restored, lines) if row["doc_id"] is not None
    }
    json_keys = {"cited_dois": "references", "page_count": "pages", "lang": "language"}
    expected = []
    for row in (
        row for row in documents.values() if None not in (row["title"], row["source"])
    ):
        raw_doc = json.loads(row["doc_json"])
        typed_doc = {
            n: strict_cast(raw_doc.get(json_keys.get(n, n)), dtype)
            for n, dtype in PUBLICATION_FIELDS.items()
        }
        doi = row["doi"] or f"local:{hashlib.md5(row['title'].encode()).hexdigest()}"
        expected.append(typed_doc | row | {"doi": doi, "ingest_seq": len(expected) + 1})
    assert result.columns == ["doc_id", *PUBLICATION_FIELDS]
    assert_rows_equal(result, expected)


def test_restore_applies_dump_files_in_given_order(spark, tmp_path):
    def write_dump(filename, **documents):
        lines = (
            json.dumps({"_id": {"$oid": key}, "title": key, **fields})
            for key, fields in documents.items()
        )
        (tmp_path / filename).write_text("\n".join(lines))
        return str(tmp_path / filename)

    older = write_dump("october.jsonl", b={"source": "Old"}, c={"source": "Old"})
    newer = write_dump(
        "november.jsonl",
        a={"source": "New"},
        b={"source": "New", "pages": "12", "keywords": [1]},
        c={},
    )
    store = maintenance.restore_store(
        spark, [older, newer], create_store(spark, f"{tmp_path}/store").root
    )
    stored_df = store.read("publications").select(
        "ingest_seq", "title", "source", "page_count", "keywords"
    )
    assert sorted(stored_df.collect()) == [
        (1, "b", "New", None, None),
        (2, "a", "New", None, None),
    ]
    assert sorted(store.read(maintenance.DOCUMENT_NUMBERS).collect()) == [
        ("a", 2),
        ("b", 1),
    ]
    assert [row.doc_id for row in store.read("incomplete_documents").collect()] == ["c"]


def test_restore_from_dump_files_preserves_all_fields(spark, tmp_path):
    def make_line(doc_id, day, **fields):
        metadata = {
            "_id": {"$oid": doc_id},
            "scraped_at": {"$date": f"2025-11-{day}T00:00:00Z"},
            "source": "Index",
        }
        return (
            json.dumps(
                {
                    **metadata,
                    "title": f"Work {doc_id}",
                    "year": 2020,
                    "country": "Aland",
                    **fields,
                }
            )
            + "\n"
        )

    extra_fields = {
        "references": ["10.1/x"],
        "pages": 12,
        "language": "fr",
        "open_access": True,
        "latitude": 1.5,
    }
    (dumps := tmp_path / "dumps").mkdir()
    # The truncated line is synthetic test data.
    (dumps / "1.jsonl").write_text(
        make_line("a", 20, citations=1)
        + make_line("b", 10, doi="10.1/b")
        + '{"_id": {"$o'
    )
    (dumps / "2.jsonl").write_text(make_line("a", 20, citations="7", **extra_fields))
    store = maintenance.restore_store(spark, str(dumps), str(tmp_path / "store"))
    a, b = read_publications(spark, store.root).orderBy("ingest_seq").collect()
    assert (b.ingest_seq, b.doi, a.ingest_seq, a.doi[:6], a.citations) == (
        2,
        "10.1/b",
        1,
        "local:",
        7,
    )
    assert [a.cited_dois, a.page_count, a.lang, a.open_access, a.latitude] == list(
        extra_fields.values()
    )
    assert [row.line_id for row in store.read("unusable_lines").collect()] == [3]
    assert (
        publish_reports(spark, store.root, str(tmp_path / "reports")).notes["stats"][
            "total"
        ]
        == 2
    )
    with pytest.raises(FileExistsError):
        maintenance.restore_store(spark, str(dumps), store.root)


def test_draft_is_isolated_and_conflicting_publish_fails(spark, tmp_path):
    root = str(tmp_path)
    base_version = replace_tables(spark, root, {"numbers": spark.range(1)})
    stale_draft = Draft(base_version)
    stale_draft.write("numbers", spark.range(2))
    assert open_version(spark, root).read("numbers").count() == 1
    replace_tables(spark, root, {"numbers": spark.range(3)})
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert open_version(spark, root).read("numbers").count() == 3


def test_open_version_defaults_to_latest(spark, tmp_path):
    for version_number in range(18):
        latest = open_version(spark, str(tmp_path))
        assert latest.number == version_number
        Draft(latest).publish()


def test_create_store_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        create_store(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "notes.txt"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_staging_dir(staged):
        return Path(urlparse(staged.df.inputFiles()[0]).path).parent

    outer_dir = get_staging_dir(stage(spark.range(3), "outside"))
    with scratch_scope():
        inner_dir = get_staging_dir(stage(spark.range(3), "inside"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "any")
