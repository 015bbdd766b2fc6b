"""Explicit schemas for the jobs' input tables. Schema inference is never used."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# Metadata fields that a collector can provide for a work.
WORK_FIELDS = {
    "title": "string",
    "doi": "string",
    "url": "string",
    "source": "string",
    "abstract": "string",
    "keyword": "string",
    "keywords": "array<string>",
    "authors": "array<string>",
    "affiliation": "string",
    "institution": "string",
    "year": "int",
    "journal": "string",
    "issn": "string",
    "quartile": "string",
    "citations": "int",
    "impact_factor": "double",
    "country": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "pdf_url": "string",
    "cited_dois": "array<string>",
    "figures_count": "int",
    "tables_count": "int",
    "page_count": "int",
    "lang": "string",
    "open_access": "boolean",
}

# ingest_seq is unique and increases in ingestion order. Timestamps have no time zone and represent UTC.
PUBLICATION_FIELDS = {
    "ingest_seq": "bigint",
    **WORK_FIELDS,
    "scraped_at": "timestamp_ntz",
    "spider_name": "string",
}

# Collectors send these as strings, so that a bad value reaches validation instead of failing the read.
_RAW_STRING_FIELDS = ("authors", "year", "citations", "latitude", "longitude")

RAW_FIELDS = {
    "ingest_seq": "bigint",
    "collector": "string",
    "received_at": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    **WORK_FIELDS,
    **dict.fromkeys(_RAW_STRING_FIELDS, "string"),
}

TABLE_SCHEMAS = {
    "publications": to_ddl(PUBLICATION_FIELDS),
    "raw_publications": to_ddl(RAW_FIELDS),
    "listing_pages": (
        "page_id bigint, crawl_id bigint, keyword string, page_offset int, url string, fetched_at timestamp_ntz,"
        " html string"
    ),
    "portal_pages": (
        "page_id bigint, page_kind string, url string, keyword string, fetched_at timestamp_ntz, html string"
    ),
    "export_files": "file_id bigint, file_name string, exported_at timestamp_ntz, body string",
    "store_dump": "line_id bigint, dump_name string, doc_json string",
    "legacy_publications": "title string, date_pub string, country string, city string, keyword string, source string",
    "locations": (
        "location_id bigint, country string, city string, latitude double, longitude double, affiliation string,"
        " institution string"
    ),
    "journal_ranks": (
        "issn string, journal string, rank_year int, quartile string, impact_factor double, released_at timestamp_ntz"
    ),
}
