"""DataFrame transformations that extract, validate, clean, deduplicate, backfill and report on publications."""
