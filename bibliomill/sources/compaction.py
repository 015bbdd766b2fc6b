"""Compaction of the small parts produced by frequent appends."""

from dataclasses import replace

from bibliomill.sources import files
from bibliomill.sources.store import PUBLICATIONS, write_publications
from bibliomill.sources.versions import Draft, Version

SMALL_PART_MB = 1024


def merge_small_parts(current: Version, small_mb: float = SMALL_PART_MB) -> Version:
    """Compact each table's parts under ``small_mb`` into one part and publish a version with the same rows.

    Larger parts and adopted files are not rewritten, so the cost does not grow with table size.
    """
    draft = Draft(current)
    for name, table in current.tables.items():
        small_parts = [
            part
            for part in table.parts
            if files.size(current.spark, f"{current.root}/{part}") < small_mb * 2**20
        ]
        if len(small_parts) < 2:
            continue
        df = replace(
            current, tables={name: replace(table, parts=small_parts, adopted=None)}
        ).read(name)
        draft.version.tables[name] = replace(
            table, parts=[part for part in table.parts if part not in small_parts]
        )
        if name == PUBLICATIONS:
            write_publications(draft, df)
        else:
            draft.write(name, df.hint("rebalance"), append=True)
    return current if draft.version.tables == current.tables else draft.publish()
