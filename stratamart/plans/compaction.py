"""Compact the small files that daily loads write to a Bronze table into a few large files per month."""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import array_literal, alias_columns
from stratamart.functions.dates import truncate_to_month
from stratamart.storage.table import Parts, Table

TARGET_FILE_BYTES = 128 * 2**20
# Small files are a poor predictor of the compacted compression ratio, so a write may need resizing and retrying.
MAX_WRITES = 4

# File sizes by month. The key is the month's first day as a string, or empty for rows with a null load time.
FileSizes = dict[str, list[int]]


def list_files_by_month(df: DataFrame) -> DataFrame:
    """Return one row per input `file` and `load_month` it contains, with the file size in `bytes`."""
    file_columns = alias_columns(
        file=F.col("_metadata.file_path"), bytes=F.col("_metadata.file_size")
    )
    if df.isLocal():
        # A table with no parts is empty and not backed by files, so it has no file metadata.
        file_columns = alias_columns(file=F.lit(""), bytes=F.lit(0).cast("bigint"))
    return df.select(
        truncate_to_month("ingested_at").alias("load_month"), *file_columns
    ).distinct()


def compact_by_month(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite the `ingested_at` months that need compaction in a single commit, and return those months.

    A month is already compact if none of its files contains another month or exceeds twice the target size, and at
    most one is below a quarter of it. Compact months keep their files unless they share a folder with a rewritten
    month. The new files are verified by checksum before the commit. Old files remain for cleanup via `stale_folders`.
    """
    months, file_sizes = set(_find_months_to_compact(table.read(), target_bytes)), {}
    if not months:
        return []
    while months != set(file_sizes):
        months |= set(file_sizes)
        affected_parts = table.parts_holding(
            lambda df: df.filter(_month_key().isin(months))
        )
        file_sizes, _ = _collect_file_sizes(table.read_parts(affected_parts))
    df = table.read_parts(affected_parts)
    for _ in range(MAX_WRITES):
        staged_parts = _stage_months(table, df, file_sizes, target_bytes)
        if not (
            off_target_sizes := _find_months_to_compact(
                table.read_parts(staged_parts), target_bytes
            )
        ):
            break
        file_sizes |= off_target_sizes
    if _compute_checksum(table.read_parts(staged_parts)) != _compute_checksum(df):
        raise RuntimeError(
            f"the compacted files of {table.location} do not hold the same rows"
        )
    table.swap_parts(
        affected_parts,
        {folder: folder for folder in staged_parts.values()},
        table.head.note,
    )
    return sorted(months)


def _month_key(first_day: Column | None = None) -> Column:
    return F.coalesce(
        (truncate_to_month("ingested_at") if first_day is None else first_day).cast(
            "string"
        ),
        F.lit(""),
    )


def _collect_file_sizes(df: DataFrame) -> tuple[FileSizes, set[str]]:
    """Return the file sizes by month and the months that share a file. Collects one row per file to the driver."""
    files = (
        list_files_by_month(df)
        .groupBy("file", "bytes")
        .agg(F.collect_set(_month_key(F.col("load_month"))))
    )
    file_sizes = defaultdict(list)
    months_sharing_files = set()
    for _, size, months in files.collect():
        months_sharing_files.update(months if len(months) > 1 else ())
        for month in months:
            file_sizes[month].append(math.ceil(size / len(months)))
    return dict(file_sizes), months_sharing_files


def _find_months_to_compact(df: DataFrame, target_bytes: int) -> FileSizes:
    file_sizes, months_sharing_files = _collect_file_sizes(df)
    return {
        month: sizes
        for month, sizes in file_sizes.items()
        if month in months_sharing_files
        or max(sizes) > 2 * target_bytes
        or sum(size < target_bytes / 4 for size in sizes) > 1
    }


def _stage_months(
    table: Table, df: DataFrame, file_sizes: FileSizes, target_bytes: int
) -> Parts:
    """Stage one folder per month, distributing its rows evenly across target-sized files, each sorted by id."""
    file_counts = [
        math.ceil(sum(sizes) / target_bytes) for sizes in file_sizes.values()
    ]
    month_index = (
        F.array_position(array_literal(file_sizes, "string"), _month_key()) - 1
    )
    # Salt by row position: it distributes even identical rows and is stable across task retries.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        array_literal(file_counts, "int")[month_index],
    )
    partition_id = (
        array_literal(accumulate(file_counts, initial=0), "int")[month_index] + salt
    )
    return table.stage_pieces(
        df.repartitionById(sum(file_counts), partition_id.cast("int")),
        month_index,
        df.columns[0],
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
