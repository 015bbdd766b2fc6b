"""Single-task algorithms for resolving long chains.

The distributed deduplication and graph steps resolve nearly all rows immediately, but advance only one or two hops
along a chain per iteration. These helpers process the remaining rows once a count confirms that they fit in one task.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def keep_first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chain, dropping records whose title or DOI matches a record that was already kept.

    The input must be sorted by ``chain`` and arrival order.
    """
    current_chain = None
    seen_titles = set()
    seen_dois = set()
    for batch in batches:
        keep_mask = []
        for chain, title, doi in _iter_rows([batch], "chain", "title", "doi"):
            if chain != current_chain:
                current_chain = chain
                seen_titles = set()
                seen_dois = set()
            keep_mask.append(
                title not in seen_titles and (doi is None or doi not in seen_dois)
            )
            if keep_mask[-1]:
                seen_titles.add(title)
                seen_dois.add(doi)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def label_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each node a connected component ``label`` by running union-find over the edges ``a``-``b``."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in _iter_rows(batches, "a", "b"):
        parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "label": [find_root(node) for node in parent]}
        )


def walk_outwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source breadth-first search and yield the distance of each newly reached member.

    The sources are the members with a non-null ``distance``, which must be the same for all of them.
    """
    members_by_team = defaultdict(list)
    teams_by_member = defaultdict(list)
    distances = {}
    for team, member, distance in _iter_rows(batches, "team", "member", "distance"):
        members_by_team[team].append(member)
        teams_by_member[member].append(team)
        if distance is not None:
            distances[member] = distance
    queue, discovered = deque(distances), []
    while queue:
        member = queue.popleft()
        for neighbor in (
            neighbor
            for team in teams_by_member[member]
            for neighbor in members_by_team.pop(team, ())
        ):
            if neighbor not in distances:
                distances[neighbor] = distances[member] + 1
                queue.append(neighbor)
                discovered.append({"member": neighbor, "distance": distances[neighbor]})
    yield pa.RecordBatch.from_pylist(
        discovered, pa.schema({"member": "string", "distance": "int32"})
    )
