"""Test extraction from stored pages against the pure-Python reference implementation."""

from operator import itemgetter

import pytest

from bibliomill.operators.listing import ListingSite
from bibliomill.plans import collect
from bibliomill.plans.ingest import FEED, QUARANTINE, ingest_batch
from bibliomill.queries.inputs import PORTAL_URL, PREPRINT_SITE
from bibliomill.sources.store import read_publications
from tests import plain, plain_pages
from tests.tables import JULY, assert_rows_equal, read_rows, collect_rows, write_table

PAGE_ORDER_KEY = itemgetter("page_id", "position")


@pytest.fixture(scope="module")
def listings(folder):
    return plain_pages.read_listings(read_rows(folder, "listing_pages"))


@pytest.fixture(scope="module")
def portal(folder):
    return plain.group_by(
        map(plain_pages.read_portal_page, read_rows(folder, "portal_pages")),
        itemgetter("page_kind"),
    )


def flatten_results(listings):
    return [result for page in listings for result in page["results"]]


@pytest.mark.query("listing_candidates")
def test_titles_and_years(listings, result):
    assert_rows_equal(result, flatten_results(listings))


@pytest.mark.query("listing_authors_abstracts")
def test_authors_and_abstracts(listings, result):
    assert_rows_equal(result, flatten_results(listings))


@pytest.mark.query("listing_identifiers")
def test_identifiers(listings, result):
    assert_rows_equal(result, flatten_results(listings))


@pytest.mark.query("extract_listing")
def test_raw_listing_results(listings, result):
    assert_rows_equal(
        result.select("page_id", "position", "keyword", "title", "href"),
        flatten_results(listings),
    )


@pytest.mark.query("listing_full_titles")
def test_full_titles(listings, result):
    assert_rows_equal(result, [row | row["full"] for row in flatten_results(listings)])


@pytest.mark.query("page_yield")
def test_page_result_counts(listings, result):
    assert_rows_equal(result, listings)


@pytest.mark.query("pages_in_scope")
def test_pages_in_scope(listings, result):
    assert_rows_equal(result, plain_pages.pages_in_scope(listings))


@pytest.mark.query("extract_publications")
def test_extracted_records(listings, result):
    assert_rows_equal(result, plain_pages.records_in_scope(listings))


@pytest.mark.query("resume_crawl_frontier")
def test_resume_crawl_frontier(spark, folder, listings, tmp_path, result):
    expected = []
    for (crawl_id, keyword), pages in plain_pages.get_latest_pages_by_search(
        listings
    ).items():
        search = {
            "crawl_id": crawl_id,
            "keyword": keyword,
            "state": "capped",
            "stop_offset": None,
            "records": 0,
        }
        for offset in range(0, 351, 50):
            page = pages.get(offset, {"html": None, "valid": 0})
            if not page["valid"]:
                search |= {
                    "state": "resume" if page["html"] is None else "exhausted",
                    "stop_offset": offset,
                }
                break
            search["records"] += page["valid"]
        expected.append(search | {"page_offset": search["stop_offset"]})
    assert_rows_equal(result, expected)
    resume_plan = collect.plan_resume(
        spark, f"{folder}/listing_pages.parquet", str(tmp_path), PREPRINT_SITE
    )
    assert_rows_equal(
        resume_plan.read("to_resume"),
        [search for search in expected if search["state"] == "resume"],
    )


@pytest.mark.query("crawl_novelty")
def test_crawl_novelty(listings, result):
    records = [
        record for record in plain_pages.records_in_scope(listings) if record["url"]
    ]
    records_by_url = plain.group_by(records, itemgetter("url"))
    expected = []
    for (crawl_id, keyword), search_records in plain.group_by(
        records, itemgetter("crawl_id", "keyword")
    ).items():
        url_groups = [
            records_by_url[url] for url in {record["url"] for record in search_records}
        ]
        expected.append(
            search_records[0]
            | {"records": len(search_records), "works": len(url_groups)}
            | {
                "new_works": sum(
                    all(row["crawl_id"] >= crawl_id for row in group)
                    for group in url_groups
                )
            }
            | {
                "shared_works": sum(
                    any(row["keyword"] != keyword for row in group)
                    for group in url_groups
                )
            }
        )
    assert_rows_equal(result, expected)


@pytest.mark.query("crawl_to_store")
def test_crawl_to_store(folder, listings, result):
    outcomes = plain.ingest(
        plain_pages.records_in_scope(listings),
        read_rows(folder, "publications"),
        PAGE_ORDER_KEY,
    )
    assert_rows_equal(result, map(plain.keyed, outcomes))


def test_landing_and_direct_ingestion_are_equivalent(spark, odd_folder, tmp_path):
    pages_path = f"{odd_folder}/listing_pages.parquet"
    store_path = str(tmp_path / "store")
    listings = plain_pages.read_listings(read_rows(odd_folder, "listing_pages"))
    outcomes = plain.ingest(plain_pages.records_in_scope(listings), [], PAGE_ORDER_KEY)
    expected = [
        plain.keyed(row)
        | {"scraped_at": row["fetched_at"], "spider_name": "preprints", "country": None}
        for row in outcomes
        if row["status"] == "inserted"
    ]

    landing = collect.extract_to_landing(
        spark, pages_path, str(tmp_path / "landing"), PREPRINT_SITE, store_path
    )
    assert_rows_equal(landing.read("page_yield"), listings)
    assert ingest_batch(spark, landing.root, store_path).counts == plain.status_counts(
        outcomes
    )

    direct_result = collect.crawl_to_store(spark, pages_path, store_path, PREPRINT_SITE)
    assert direct_result.counts["inserted"] == 0
    stored_df = read_publications(spark, store_path).orderBy("ingest_seq")
    actual_df = stored_df.select(
        "title", "doi", "authors", "scraped_at", "spider_name", "country"
    )
    assert_rows_equal(actual_df, expected, ordered=True)
    ingest_seqs_df = stored_df.select("ingest_seq").union(
        direct_result.store.read(QUARANTINE).select("ingest_seq")
    )
    assert ingest_seqs_df.distinct().count() == 2 * len(outcomes)


def test_listing_site_is_configurable(spark, tmp_path):
    html = """<li class=arxiv-result><p class=list-title><a href=/abs/1001.0001v3></a><p class='title is-5'>Old
              <b>work</b><p class=is-size-7><b>2010</b>"""
    page = {"crawl_id": 1, "keyword": "k", "url": "u", "fetched_at": JULY, "html": html}
    rows = [page | {"page_id": offset, "page_offset": offset} for offset in (0, 50)]
    site_options = {"first_year": 2010, "max_offset": 0, "inline_text": True}
    site = ListingSite(
        "https://b.example", "10.1/b.", "B", "B preprint", **site_options
    )
    pages_path = write_table(tmp_path / "pages.parquet", "listing_pages", rows)
    landing = collect.extract_to_landing(
        spark, pages_path, str(tmp_path / "landing"), site, first_seq=90
    )
    [row] = collect_rows(landing.read(FEED))
    assert (row["ingest_seq"], row["year"], row["source"], row["journal"]) == (
        90,
        "2010",
        "B",
        "B preprint",
    )
    assert row["title"].split() == ["Old", "work"]
    assert (row["doi"], row["url"]) == (
        "10.1/b.1001.0001",
        "https://b.example/abs/1001.0001",
    )


@pytest.mark.query("extract_links")
def test_portal_links(portal, result):
    assert_rows_equal(result, portal["search"])


@pytest.mark.query("extract_detail_title")
def test_portal_titles(portal, result):
    assert_rows_equal(result, portal["detail"])


@pytest.mark.query("harvest_portal_titles")
def test_joins_portal_searches_to_latest_detail_pages(
    spark, folder, portal, tmp_path, result
):
    latest_by_url = {
        page["url"]: page
        for page in sorted(portal["detail"], key=itemgetter("fetched_at", "page_id"))
    }
    expected = []
    for search in portal["search"]:
        detail = latest_by_url.get(search["link"], {"page_id": None, "title": None})
        null_checks = {
            "no_link": search["link"],
            "not_fetched": detail["page_id"],
            "no_title": detail["title"],
            "ok": None,
        }
        status = next(name for name, value in null_checks.items() if value is None)
        expected.append(
            search
            | {
                "detail_page_id": detail["page_id"],
                "title": detail["title"],
                "status": status,
            }
        )
    assert_rows_equal(result, expected)
    output = collect.harvest_portal(
        spark, f"{folder}/portal_pages.parquet", str(tmp_path), PORTAL_URL
    )
    unfetched_links = {
        row["link"] for row in expected if row["status"] == "not_fetched"
    }
    assert_rows_equal(
        output.read("to_fetch"), [{"link": link} for link in unfetched_links]
    )
