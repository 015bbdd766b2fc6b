SELECT ingest_seq, received_at AS scraped_at, collector AS spider_name FROM raw_publications
