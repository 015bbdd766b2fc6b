"""Deduplication of publications by DOI or title.

Input titles must already be cleaned. Matching is exact, and empty or placeholder DOIs never match.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, substring

from bibliomill.functions.records import doi_or_null
from bibliomill.graph.components import connected_components
from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import skew_join, prefilter_by_batch
from bibliomill.sources.scratch import Staged, read_as_single_scan, stage
from bibliomill.tasks import ROWS_PER_TASK
from bibliomill.tasks.chains import keep_first_arrivals

PREFIX_LENGTH = 30

# Up to this many pending records, sequential deduplication is faster than starting another pass.
_MIN_ROWS_PER_PASS = 2_000

# While the pending records exceed one task's limit, passes continue as long as each resolves at least this fraction.
_MIN_PROGRESS_RATIO = 0.1


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Select the deduplication columns: ``ingest_seq``, ``title`` and ``doi`` (null if empty or a placeholder)."""
    return records.select("ingest_seq", "title", doi_or_null().alias("doi"))


def _with_earliest_stored_match(
    batch: DataFrame, store: DataFrame, *keys: str, batch_rows: int | None = None
) -> DataFrame:
    """Add ``by_<key>``, the ``ingest_seq`` of the earliest stored match. Only the store's key columns are read."""
    row_count = batch.count() if batch_rows is None else batch_rows
    matched = batch
    for key in keys:
        stored = prefilter_by_batch(
            duplicate_keys(store).filter(f"{key} IS NOT NULL"), batch, [key], row_count
        )
        matched = skew_join(
            matched,
            stored.groupBy(key).agg(expr(f"min(ingest_seq) AS by_{key}")),
            [key],
        )
    return matched


def drop_known_doi(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Drop records whose DOI is already in the store."""
    return (
        _with_earliest_stored_match(batch, store, "doi")
        .filter("by_doi IS NULL")
        .select(batch.columns)
    )


def drop_known_title(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Drop records whose title is already in the store, regardless of DOI."""
    return (
        _with_earliest_stored_match(batch, store, "title")
        .filter("by_title IS NULL")
        .select(batch.columns)
    )


def match_known_records(
    batch: DataFrame, store: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Add ``known_by`` ('doi', else 'title', else null) and ``stored_seq``, the earliest stored match on that key.

    Pass ``batch_rows`` if it is known, to avoid counting the batch.
    """
    return _with_earliest_stored_match(
        batch, store, "doi", "title", batch_rows=batch_rows
    ).selectExpr(
        *batch.columns,
        "CASE WHEN by_doi IS NOT NULL THEN 'doi' WHEN by_title IS NOT NULL THEN 'title' END AS known_by",
        "coalesce(by_doi, by_title) AS stored_seq",
    )


def _build_title_prefixes(
    store: DataFrame, batch: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Build stored title prefixes for each length in ``length_counts``, which maps prefix length to batch row count."""
    lengths = ", ".join(map(str, length_counts))
    prefixes = (
        store.selectExpr(
            "ingest_seq", f"left(lower(title), {max(length_counts)}) AS head"
        )
        .selectExpr("*", "length(head) AS size")
        .selectExpr("*", f"explode(array({lengths})) AS cut")
        .filter("cut <= size")
        .selectExpr("ingest_seq", "left(head, cut) AS prefix")
    )
    return prefilter_by_batch(
        prefixes,
        batch.filter(f"length(prefix) IN ({lengths})"),
        ["prefix"],
        sum(length_counts.values()),
    )


def match_known_prefix(
    batch: DataFrame, store: DataFrame, length: int = PREFIX_LENGTH
) -> DataFrame:
    """Add the count (``matches``) and earliest of the stored titles that start with a record's lower-cased ``prefix``.

    The prefix match becomes an equi-join by truncating stored titles to each prefix length in the batch, a few dozen
    at most. Nearly all of those lengths come from the rare titles shorter than ``length``. They are handled
    separately, so that even for a large batch the unmatched prefixes can usually be filtered out before the shuffle.
    """
    prefixed = batch.withColumn("prefix", lower(substring("title", 1, length)))
    length_counts = dict(
        prefixed.filter("prefix IS NOT NULL")
        .groupBy(F.length("prefix"))
        .count()
        .collect()
    ) or {length: 0}
    groups = (
        {
            size: count
            for size, count in length_counts.items()
            if (size < length) == is_short
        }
        for is_short in (True, False)
    )
    prefix_stats = (
        reduce(
            DataFrame.union,
            (
                _build_title_prefixes(store, prefixed, group)
                for group in groups
                if group
            ),
        )
        .groupBy("prefix")
        .agg(expr("count(*) AS matches"), expr("min(ingest_seq) AS stored_seq"))
    )
    return skew_join(prefixed, prefix_stats, ["prefix"]).selectExpr(
        *prefixed.columns,
        "matches IS NOT NULL AS known",
        "coalesce(matches, 0) AS matches",
        "stored_seq",
    )


def drop_known_prefix(
    batch: DataFrame, store: DataFrame, length: int = PREFIX_LENGTH
) -> DataFrame:
    """Drop records whose title prefix starts any stored title, ignoring case. This is looser than exact matching."""
    return (
        match_known_prefix(batch, store, length)
        .filter("NOT known")
        .select(batch.columns)
    )


def find_duplicate_clusters(
    records: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Cluster records transitively connected by title or DOI. ``cluster_id`` is the cluster's lowest ``ingest_seq``.

    Null titles create no edges. Each record is linked only to the first record with the same key, so a generic title
    on a million records produces a million edges, and records with no shared key never enter the graph.
    """
    keys = duplicate_keys(records)
    exploded = keys.selectExpr(
        "ingest_seq AS a", "posexplode(array(title, doi)) AS (kind, key)"
    ).dropna()
    shared_keys = (
        exploded.groupBy("kind", "key")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    edges = skew_join(exploded, shared_keys, ["kind", "key"], "inner").filter("a != b")
    clusters = connected_components(edges, task_rows).withColumnRenamed(
        "node", "ingest_seq"
    )
    return records.join(clusters, "ingest_seq", "left").selectExpr(
        *records.columns,
        "coalesce(component, ingest_seq) AS cluster_id",
        "coalesce(component_size, 1) AS cluster_size",
    )


def _get_earliest_on_both_keys(keys: DataFrame) -> DataFrame:
    by_title = keys.groupBy("title").agg(
        expr("min(ingest_seq) AS ingest_seq"),
        expr("min(if(doi IS NULL, ingest_seq, NULL)) AS first_without_doi"),
    )
    by_doi = (
        keys.filter("doi IS NOT NULL")
        .groupBy("doi")
        .agg(expr("min(ingest_seq) AS ingest_seq"))
    )
    earliest = by_title.join(by_doi, "ingest_seq", "left").filter(
        "doi IS NOT NULL OR ingest_seq = first_without_doi"
    )
    return earliest.select("ingest_seq", "title", "doi")


def _deduplicate_sequentially(chains: DataFrame) -> DataFrame:
    return chains.sortWithinPartitions("chain", "ingest_seq").mapInArrow(
        keep_first_arrivals, chains.schema
    )


def _deduplicate_in_rounds(pending: DataFrame, task_rows: int) -> DataFrame:
    """Deduplicate all chains in parallel, processing the next ``task_rows`` records of each chain per round.

    The chains are labelled and staged once. Each round reads only its own records, and carries forward only the kept
    records whose title or DOI appears in a later round.
    """
    chains = stage(
        find_duplicate_clusters(pending, task_rows).withColumnRenamed(
            "cluster_id", "chain"
        ),
        "chains",
    ).df
    numbered = add_row_numbers(chains, ["chain", "ingest_seq"], "place")
    batched = skew_join(
        numbered,
        numbered.filter("ingest_seq = chain").selectExpr("chain", "place AS first"),
        ["chain"],
    )
    records = batched = batched.selectExpr(
        *pending.columns, "chain", f"(place - first) div {task_rows:d} AS turn"
    )
    for key in ("title", "doi"):
        records = skew_join(
            records,
            batched.groupBy(key).agg(F.max("turn").alias(f"{key}_until")),
            [key],
        )
    rounds = stage(records, "turns", split_by=["turn"], last=F.max("turn"))
    kept = []
    seen_keys = []
    for round_id in range(rounds.totals["last"] + 1):
        batch = rounds.df.filter(f"turn = {round_id}")
        if kept:
            active_keys = read_as_single_scan([*seen_keys, kept[-1]]).filter(
                f"greatest(title_until, doi_until) >= {round_id}"
            )
            seen_keys = [stage(active_keys, "taken")]
            for key in ("title", "doi"):
                batch = skew_join(
                    batch, seen_keys[0].df.select(key).dropna(), [key], "left_anti"
                )
        kept.append(
            stage(
                _deduplicate_sequentially(
                    batch.select(rounds.df.columns).repartition("chain")
                ),
                "kept",
            )
        )
    return read_as_single_scan(kept).select(pending.columns)


def keep_first_occurrences(
    keys: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate ``duplicate_keys`` rows in arrival order, dropping any that share a title or DOI with a kept row.

    Dropped records do not affect later ones, so this differs from deduplicating by one key and then the other. It is
    a greedy matching of titles to DOIs, computed in passes (Blelloch, Fineman and Shun, "Greedy sequential maximal
    independent set and matching are parallel on average", SPAA 2012). A pass keeps every record that is the earliest
    for both its keys and drops all that share a key with one of them, which resolves any number of duplicates at once.

    The remaining records form chains linked alternately by title and DOI. Once few remain, or passes make little
    progress, they are deduplicated sequentially, at most ``task_rows`` records per chain at a time.
    """
    kept: list[Staged] = []
    pending = None
    while True:
        kept.append(stage(_get_earliest_on_both_keys(keys), "kept"))
        for key in ("title", "doi"):
            keys = skew_join(keys, kept[-1].df.select(key).dropna(), [key], "left_anti")
        pending, previous = (
            stage(keys.select(kept[-1].df.columns), "undecided"),
            pending,
        )
        progress = 1 - pending.rows / previous.rows if previous else 1
        if previous:
            previous.discard()
        keys = pending.df
        if not pending.rows:
            return read_as_single_scan(kept)
        if pending.rows <= (
            task_rows if progress < 0.5 else min(task_rows, _MIN_ROWS_PER_PASS)
        ):
            return read_as_single_scan(kept).union(
                _deduplicate_sequentially(
                    keys.withColumn("chain", lit(0)).coalesce(1)
                ).drop("chain")
            )
        if progress < _MIN_PROGRESS_RATIO:
            return read_as_single_scan(kept).union(
                _deduplicate_in_rounds(keys, max(task_rows, 1))
            )


def deduplicate(batch: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Mark each record that has a title as either ``kept`` or a ``duplicate_of`` an earlier kept record."""
    keys = duplicate_keys(batch).filter("title IS NOT NULL")
    kept = keep_first_occurrences(keys, task_rows)
    for key in ("doi", "title"):
        keys = skew_join(
            keys, kept.selectExpr(key, f"ingest_seq AS {key}_holder").dropna(), [key]
        )
    return keys.selectExpr(
        "ingest_seq",
        "title_holder <=> ingest_seq AS kept",
        """CASE WHEN doi_holder < ingest_seq THEN doi_holder
                WHEN title_holder < ingest_seq THEN title_holder END AS duplicate_of""",
    )
