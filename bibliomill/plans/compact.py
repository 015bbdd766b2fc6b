"""Compact the small files left in the store by repeated appends into fewer large files per year.

Compaction is planned from the sizes of the store's partition folders, one per append and year. Folders of well-sized
files are never rewritten, so a run's cost is roughly proportional to the data appended since the previous run.
"""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from bibliomill.sources.store import (
    PUBLICATIONS,
    partition_folder_column,
    write_publications,
)
from bibliomill.sources.versions import Draft, Version, open_version

log = logging.getLogger(__name__)

COMPACTION = "compaction"

_REPORT_SCHEMA = "year int, files_before bigint, files_after bigint, rows_before bigint, rows_after bigint"

# Tiny files are mostly overhead, so the first pass may plan too many files. Later passes correct this from actual sizes.
_MAX_PASSES = 3


class CompactionError(RuntimeError):
    """Raised when the row counts of the rewritten files do not match those of the originals."""


@dataclass(frozen=True)
class CompactionResult:
    """The compacted ``store`` and a ``report`` of file and row counts per year, before and after compaction."""

    store: Version
    report: DataFrame


def _read_parts(
    store: Version, parts: list[str], adopted: str | None = None
) -> DataFrame:
    table = replace(store.tables[PUBLICATIONS], parts=parts, adopted=adopted)
    return replace(store, tables={PUBLICATIONS: table}).read(PUBLICATIONS)


def _collect_folder_stats(store: Version) -> list[Row]:
    """Collect file, byte and row counts per folder. Each year's share of adopted files counts as an unnamed folder."""
    table = store.tables[PUBLICATIONS]
    folder_stats = []
    scans = (
        [(_read_parts(store, table.parts), partition_folder_column())]
        if table.parts
        else []
    )
    scans += [(_read_parts(store, [], table.adopted), lit(""))] if table.adopted else []
    for scan, folder in scans:
        file_metadata = scan.select(
            "year", folder.alias("folder"), "_metadata.file_path", "_metadata.file_size"
        )
        file_row_counts = file_metadata.groupBy(file_metadata.columns).agg(
            F.count("*").alias("rows")
        )
        folder_stats += (
            file_row_counts.selectExpr(
                "*",
                "file_size * (rows / sum(rows) OVER (PARTITION BY file_path)) AS bytes",
            )
            .groupBy("year", "folder")
            .agg(
                *map(
                    expr,
                    (
                        "count(*) files",
                        "sum(rows) rows",
                        "sum(bytes) bytes",
                        "max(file_size) largest",
                    ),
                )
            )
            .collect()
        )
    return folder_stats


def _select_folders_to_rewrite(folders: list[Row], target_bytes: float) -> list[Row]:
    """Select folders with adopted files (which may mix years), oversized files, or small files if a year has several."""

    def requires_rewrite(folder: Row) -> bool:
        return not folder.folder or folder.largest > 2 * target_bytes

    candidates_by_year = defaultdict(list)
    for folder in folders:
        if requires_rewrite(folder) or folder.bytes < folder.files * target_bytes / 4:
            candidates_by_year[folder.year].append(folder)
    to_rewrite = (
        group
        for group in candidates_by_year.values()
        if sum(f.files for f in group) > 1 or any(map(requires_rewrite, group))
    )
    return [folder for group in to_rewrite for folder in group]


def _sum_by_year(folders: list[Row], metric: str) -> Counter:
    totals = Counter()
    for folder in folders:
        totals[folder.year] += folder[metric]
    return totals


def _rewrite_folders(
    draft: Draft, folders: list[Row], to_rewrite: list[Row], target_bytes: float
) -> None:
    """Rewrite the selected folders, hashing each year's rows into one partition per output file to avoid skew."""
    table = draft.version.tables[PUBLICATIONS]
    rewrite_paths = {folder.folder for folder in to_rewrite}
    df = _read_parts(draft.version, sorted(rewrite_paths - {""}), table.adopted)
    num_partitions, partition_id_exprs = 0, []
    for year, size in _sum_by_year(to_rewrite, "bytes").items():
        num_files = max(1, round(size / target_bytes))
        partition_id_exprs.append(
            when(
                col("year").eqNullSafe(year),
                num_partitions + pmod(xxhash64("ingest_seq"), num_files),
            )
        )
        num_partitions += num_files
    remaining = sorted({folder.folder for folder in folders} - rewrite_paths)
    draft.version.tables[PUBLICATIONS] = replace(table, parts=remaining, adopted=None)
    write_publications(
        draft,
        df.repartitionById(num_partitions, coalesce(*partition_id_exprs).cast("int")),
        rebalance=False,
    )


def compact_store(
    spark: SparkSession, store: str, target_mb: float = 128
) -> CompactionResult:
    """Compact the store into files of about ``target_mb`` MiB, each holding a single year. Rows are unchanged.

    The new files are published atomically with the ``compaction`` table, which records file and row counts before and
    after. This is a no-op if the store is already compact.
    """
    if target_mb <= 0:
        raise ValueError("the target file size must be positive")
    current = open_version(spark, store)
    target_bytes = target_mb * 2**20
    if PUBLICATIONS not in current.tables:
        raise FileNotFoundError(f"there is no store at {store}")
    draft = Draft(current)
    stats_before = stats_after = _collect_folder_stats(current)
    for _ in range(_MAX_PASSES):
        if to_rewrite := _select_folders_to_rewrite(stats_after, target_bytes):
            _rewrite_folders(draft, stats_after, to_rewrite, target_bytes)
            stats_after = _collect_folder_stats(draft.version)
    counts = [
        _sum_by_year(folders, metric)
        for metric in ("files", "rows")
        for folders in (stats_before, stats_after)
    ]
    files_before, files_after, rows_before, rows_after = counts
    if rows_before != rows_after:
        raise CompactionError(
            f"{store} has {dict(rows_before)} rows per year, but would get {dict(rows_after)}"
        )
    log.info(
        "%s: %d rows, from %d files to %d",
        store,
        rows_after.total(),
        files_before.total(),
        files_after.total(),
    )
    report = spark.createDataFrame(
        [(year, *(count[year] for count in counts)) for year in rows_before],
        _REPORT_SCHEMA,
    )
    if stats_after is stats_before:
        return CompactionResult(current, report)
    draft.write(COMPACTION, report)
    return CompactionResult(draft.publish(), draft.version.read(COMPACTION))
