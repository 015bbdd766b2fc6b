"""Sequential pure-Python reference implementations used to verify the Spark jobs."""

import hashlib
import json
import math
import re
from collections import defaultdict
from operator import itemgetter


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def squeeze(text):
    return text and " ".join(text.split())


def get_known_authors(row):
    return {name for name in row["authors"] or [] if name and name != "Unknown"}


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def get_publication_text(row):
    return (
        row["title"]
        if row["abstract"] in (None, "No abstract available")
        else f"{row['title']} {row['abstract']}"
    )


def filter_base_rows(publications):
    return [
        row
        for row in publications
        if row["year"] is not None and row["country"] is not None
    ]


def parse_int(text):
    return int(text) if re.fullmatch("[+-]?[0-9]+", text or "") else None


def int32_or_none(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def decimal(text):
    text = (text or "").strip()
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_real_doi(row):
    return row["doi"] if row["doi"] and not row["doi"].startswith("local:") else None


def reject_reason(row):
    if not row["title"]:
        return "missing_title"
    if not row["source"]:
        return "missing_source"
    if len(row["title"]) < 5:
        return "short_title"
    if not row["year"]:
        return None
    year = parse_int(str(row["year"]).strip())
    return (
        "year_not_integer"
        if year is None
        else None if 1950 <= year <= 2030 else "year_out_of_range"
    )


def keyed(row):
    title = squeeze(row["title"])
    return {
        **row,
        "title": title,
        "doi": row["doi"] or f"local:{hashlib.md5(title.encode()).hexdigest()}",
    }


def to_publication(row):
    names = parse_json(row["authors"])
    abstract = squeeze(row["abstract"])
    if isinstance(names, list) and all(isinstance(name, str | None) for name in names):
        authors = [name.strip() for name in names if name and name.strip()]
    else:
        authors = [row["authors"].strip()] if row["authors"] else None
    quartile = (row["quartile"] or "").upper()
    return keyed(row) | {
        "abstract": (
            abstract[:5000] + "..." if abstract and len(abstract) > 5000 else abstract
        ),
        "authors": authors,
        "year": int32_or_none(parse_int((row["year"] or "").strip())),
        "quartile": quartile if quartile in ("Q1", "Q2", "Q3", "Q4") else None,
        "citations": int32_or_none(parse_int((row["citations"] or "").strip())) or 0,
        "latitude": decimal(row["latitude"]),
        "longitude": decimal(row["longitude"]),
        "scraped_at": row["received_at"],
        "spider_name": row["collector"],
    }


def ingest(records, stored, sort_key=itemgetter("ingest_seq")):
    """Process records sequentially and return each with its status and reject_reason."""
    seen_titles = {row["title"] for row in stored}
    seen_dois = {row["doi"] for row in stored}
    outcomes = []
    for row in sorted(records, key=sort_key):
        reason = reject_reason(row)
        if reason:
            status = "invalid"
        elif squeeze(row["title"]) in seen_titles or (
            get_real_doi(row) and row["doi"] in seen_dois
        ):
            status = "duplicate"
        else:
            status = "inserted"
            seen_titles.add(squeeze(row["title"]))
            seen_dois.add(row["doi"])
        outcomes.append({**row, "status": status, "reject_reason": reason})
    return outcomes


def get_inserted_publications(records, stored):
    return [
        to_publication(row)
        for row in ingest(records, stored)
        if row["status"] == "inserted"
    ]


def status_counts(outcomes):
    statuses = [row["status"] for row in outcomes]
    status_by_metric = {
        "inserted": "inserted",
        "duplicates": "duplicate",
        "invalid": "invalid",
    }
    return {
        **{
            metric: statuses.count(status)
            for metric, status in status_by_metric.items()
        },
        "total": len(statuses),
    }


def with_first_coordinates(facts):
    """Assign each fact the coordinates of the first fact for its city. Facts must be in load order."""
    city_coords = {}
    for fact in facts:
        city_coords.setdefault(
            (fact["country"], fact["city"]),
            {name: fact[name] for name in ("latitude", "longitude")},
        )
    return [
        fact | city_coords[fact["country"], fact["city"]] | {"publication_count": 1}
        for fact in facts
    ]


def build_star_facts(publications):
    defaults = {
        "city": "Inconnu",
        "keyword": "Non spécifié",
        "latitude": 0.0,
        "longitude": 0.0,
    }
    facts = [
        row
        | {name: default for name, default in defaults.items() if row[name] is None}
        | {
            "pub_id": row["ingest_seq"],
            "authors": sorted(get_known_authors(row)),
            "author_links": len(get_known_authors(row)),
        }
        for row in sorted(filter_base_rows(publications), key=itemgetter("ingest_seq"))
    ]
    return with_first_coordinates(facts)


def shortest_path_lengths(teams, source):
    """Return the BFS distance from the source to each reachable member. Members of the same team are adjacent."""
    teams_by_member = defaultdict(list)
    for team in teams:
        for member in team:
            teams_by_member[member].append(team)
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier_teams = {
            id(team): team for member in frontier for team in teams_by_member[member]
        }
        frontier, depth = (
            set().union(*frontier_teams.values()) - distances.keys(),
            depth + 1,
        )
    return distances


def connected_components(teams):
    """Map each member to the set of members in its connected component."""
    component_by_member = {}
    for team in teams:
        components = sorted(
            {
                id(c): c for c in (component_by_member.setdefault(m, {m}) for m in team)
            }.values(),
            key=len,
        )
        for smaller in components[:-1]:
            components[-1] |= smaller
            component_by_member |= dict.fromkeys(smaller, components[-1])
    return component_by_member
