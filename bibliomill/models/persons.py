"""Author name disambiguation.

One person can have several spellings ('Ana Ruíz', 'RUIZ, ANA', 'A. Ruiz'), and several people can share a name.

1. Normalize names: lowercase them, strip accents and punctuation, and put the family name last.
2. Link mentions of the same full name that share a co-author or an institution. Each cluster of two or more mentions
   is one person, so two clusters with the same name are different people.
3. Attach each remaining mention (a singleton or an initials-only name) to the best-scoring cluster with a compatible
   name. Co-authors have the highest weight, then the institution, the topic and the name itself. Match keys shared by
   several clusters are ambiguous and ignored.
4. Group the unmatched mentions into one person per name and topic.

Mentions are grouped by match key rather than compared pairwise, so the cost of a very common name is proportional to
its row count. All co-authors are considered, regardless of team size.

Only mentions with the same blocking key (initial and family name) can share a match key. Mentions are partitioned by
blocking key, so the far more numerous match keys are matched without another shuffle. Skewed names that are too common
for one task use distributed joins instead, with the same result.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lower,
    regexp_replace,
    transform,
    translate,
    trim,
)

from bibliomill.functions.records import known_authors
from bibliomill.graph.components import connected_components
from bibliomill.operators.pairs import MAX_SHORT_LIST_SIZE, find_repeated_partners
from bibliomill.operators.skew import slim_skew_join
from bibliomill.sources.scratch import stage
from bibliomill.tasks import ROWS_PER_TASK

MATCH_KEY_WEIGHTS = {"coauthors": 4, "institution": 3, "topic": 2, "name": 1}
_STRONG_MATCH_KEYS = ("coauthors", "institution")

# Approximate number of match keys a task can sort without spilling.
_MATCH_KEYS_PER_TASK = 1_000_000

_LATIN_CHARS = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in _LATIN_CHARS
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normal_name(author: Column | str) -> Column:
    """Normalize a name: lowercase it, strip accents and punctuation, and put the family name last."""
    reordered = regexp_replace(lower(author), "^([^,]++),([^,]++)$", "$2 $1")
    stripped = regexp_replace(reordered, r"[\p{M}'’]", "")
    unaccented = translate(
        stripped, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def _extract_mentions(publications: DataFrame) -> DataFrame:
    """Return one row per publication and named author, with the hashed ``name``, blocking key and match attributes.

    The blocking key, ``short``, is the hash of the initial and family name. Two mentions can share a co-author only if
    that pair of keys occurs at least twice, so for large teams ``coauthors`` is pruned to repeated pairs without
    losing any matches.
    """
    blocking_key_expr = (
        r"xxhash64(regexp_replace(name, '^(\\S)\\S* (?:.* )?(\\S+)$', '$1 $2'))"
    )
    teams = stage(
        publications.select(
            "ingest_seq",
            "year",
            "institution",
            "keyword",
            known_authors().alias("authors"),
        )
        .withColumn("names", transform("authors", normal_name))
        .selectExpr("*", f"transform(names, name -> {blocking_key_expr}) AS shorts"),
        "teams",
    ).df.withColumn("members", array_distinct("shorts"))
    authorships = teams.selectExpr(
        "*",
        f"size(members) > {MAX_SHORT_LIST_SIZE} AS is_large",
        "if(is_large, array(), members) AS small_team",
    ).selectExpr(
        "*", "inline(arrays_zip(authors, names, shorts)) AS (author, name, short)"
    )
    return (
        authorships.filter("is_large")
        .join(
            find_repeated_partners(teams).withColumnRenamed("member", "short"),
            ["ingest_seq", "short"],
            "left",
        )
        .unionByName(authorships.filter("NOT is_large"), allowMissingColumns=True)
        .selectExpr(
            "xxhash64(ingest_seq, author) AS mention",
            "ingest_seq",
            "author",
            "xxhash64(if(name = '', author, name)) AS name",
            "short",
            "name RLIKE '^[a-z] ' AS has_only_initial",
            "coalesce(partners, array_remove(small_team, short)) AS coauthors",
            "if(institution != '', xxhash64('institution', institution), NULL) AS institution",
            "if(keyword != '', xxhash64('topic', lower(trim(keyword))), NULL) AS topic",
        )
    )


def _build_match_keys(
    mentions: DataFrame, name_col: str, attributes: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per mention and match key (``clue``), a hash of ``name_col`` and one attribute value."""
    array_exprs = {
        attr: attr if attr == "coauthors" else f"array({attr})" for attr in attributes
    }
    weights_expr = " || ".join(
        f"array_repeat({MATCH_KEY_WEIGHTS[attr]}, size({expr}))"
        for attr, expr in array_exprs.items()
    )
    return (
        mentions.selectExpr(
            "*",
            f"inline(arrays_zip({' || '.join(array_exprs.values())}, {weights_expr})) AS (seen, weight)",
        )
        .filter("seen IS NOT NULL")
        .selectExpr(*columns, f"xxhash64({name_col}, seen) AS clue", "weight")
    )


def _link_mentions_in_partitions(mentions: DataFrame, num_partitions: int) -> DataFrame:
    """Return edges from each mention ``a`` to ``b``, the lowest mention ID for each of its strong match keys."""
    full_name_mentions = mentions.filter("NOT has_only_initial").repartition(
        num_partitions, "short"
    )
    strong_keys = _build_match_keys(
        full_name_mentions, "name", _STRONG_MATCH_KEYS, "short", "mention AS a"
    )
    edges = strong_keys.selectExpr(
        "short", "a", "min(a) OVER (PARTITION BY clue, short) AS b"
    )
    return edges.filter("a != b").distinct().drop("short")


def _link_mentions_with_joins(mentions: DataFrame) -> DataFrame:
    strong_keys = _build_match_keys(
        mentions.filter("NOT has_only_initial"),
        "name",
        _STRONG_MATCH_KEYS,
        "mention AS a",
    )
    shared_keys = (
        strong_keys.groupBy("clue")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return (
        slim_skew_join(strong_keys, shared_keys, ["clue"], "inner")
        .filter("a != b")
        .select("a", "b")
    )


def _select_best_candidate(matches: DataFrame, *partition_cols: str) -> DataFrame:
    return (
        matches.groupBy("mention", "person_id", *partition_cols)
        .agg(F.sum("weight").alias("support"))
        .groupBy("mention", *partition_cols)
        .agg(F.expr("max(struct(support, person_id)).person_id AS attached_to"))
        .select("mention", "attached_to")
    )


def _attach_mentions_in_partitions(
    mentions: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the best-matching person (``attached_to``) for each unresolved ``mention`` that has a match."""
    name_forms_expr = "if(person_id IS NULL, array(if(has_only_initial, short, name)), array(name, short))"
    candidates = (
        mentions.repartition(num_partitions, "short")
        .selectExpr("*", f"explode({name_forms_expr}) AS form")
        .selectExpr(
            "*",
            "bool_or(person_id IS NULL) OVER (PARTITION BY form, short) AS is_sought",
        )
        .filter("is_sought")
    )
    owner_exprs = (
        f"{agg}(person_id) OVER (PARTITION BY clue, short) AS {agg}_owner"
        for agg in ("min", "max")
    )
    match_keys = _build_match_keys(
        candidates, "form", list(MATCH_KEY_WEIGHTS), "short", "mention", "person_id"
    ).selectExpr("*", *owner_exprs)
    matches = match_keys.filter(
        "person_id IS NULL AND min_owner = max_owner"
    ).withColumn("person_id", col("min_owner"))
    return _select_best_candidate(matches, "short")


def _attach_mentions_with_joins(mentions: DataFrame) -> DataFrame:
    unresolved = mentions.filter("person_id IS NULL").selectExpr(
        "*", "if(has_only_initial, short, name) AS form"
    )
    resolved = mentions.filter("person_id IS NOT NULL").selectExpr(
        "*", "explode(array(name, short)) AS form"
    )
    candidates = slim_skew_join(
        resolved, unresolved.select("form").distinct(), ["form"], "left_semi"
    )
    unambiguous_keys = (
        _build_match_keys(candidates, "form", list(MATCH_KEY_WEIGHTS), "person_id")
        .groupBy("clue")
        .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("last"))
        .filter("person_id = last")
    )
    match_keys = _build_match_keys(
        unresolved, "form", list(MATCH_KEY_WEIGHTS), "mention"
    )
    return _select_best_candidate(
        slim_skew_join(match_keys, unambiguous_keys, ["clue"], "inner")
    )


def disambiguate_authors(
    publications: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per publication and named ``author``, with the resolved ``person_id``.

    ``person`` is the person's most frequent spelling and ``publications`` is their publication count. Names with more
    than ``task_rows`` match keys are treated as skewed and are never shuffled into a single task.
    """
    match_key_count = F.expr(f"sum(size(coauthors) + {len(MATCH_KEY_WEIGHTS) - 1})")
    mentions = stage(_extract_mentions(publications), "mentions", clues=match_key_count)
    shuffle_partitions = int(
        publications.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, (mentions.totals["clues"] or 0) // _MATCH_KEYS_PER_TASK
    )
    block_sizes = mentions.df.groupBy("short").agg(match_key_count.alias("clues"))
    skewed_keys = stage(
        block_sizes.filter(f"clues > {task_rows:d}").select("short"), "common-names"
    )
    regular_mentions, skewed_mentions = (
        slim_skew_join(mentions.df, skewed_keys.df, ["short"], how)
        for how in ("left_anti", "left_semi")
    )

    edges = _link_mentions_in_partitions(regular_mentions, num_partitions)
    if skewed_keys.rows:
        edges = edges.union(_link_mentions_with_joins(skewed_mentions))
    components = connected_components(edges).selectExpr(
        "node AS mention", "component AS person_id"
    )
    clusters = stage(components, "established").df
    attached = _attach_mentions_in_partitions(
        regular_mentions.join(clusters, "mention", "left"), num_partitions
    )
    if skewed_keys.rows:
        attached = attached.union(
            _attach_mentions_with_joins(
                skewed_mentions.join(clusters, "mention", "left")
            )
        )
    resolved = (
        mentions.df.join(clusters, "mention", "left")
        .join(attached, "mention", "left")
        .selectExpr(
            "ingest_seq",
            "author",
            "coalesce(person_id, attached_to, xxhash64(name, topic)) AS person_id",
        )
    )
    resolved = stage(resolved, "persons").df
    # An author list may contain two spellings of one person; count the publication once, under the one that sorts first.
    persons = (
        resolved.groupBy("person_id", "ingest_seq")
        .agg(F.min("author").alias("author"))
        .groupBy("person_id", "author")
        .count()
        .groupBy("person_id")
        .agg(
            F.expr("min(struct(-count, -length(author), author)).author AS person"),
            F.expr("sum(count) publications"),
        )
    )
    return slim_skew_join(resolved, persons, ["person_id"]).select(
        *resolved.columns, "person", "publications"
    )
