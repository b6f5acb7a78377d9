"""Versioned tables with atomic commits on plain Parquet.

Each change is written to a new folder and becomes visible when a small, numbered commit record listing the
table's folders is created. As a result, a job can read the table it is overwriting, a crash leaves only an orphaned
folder, earlier versions remain readable, and an append or partition overwrite does not rewrite unaffected
data.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from hashlib import sha1
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.frames import create_local_df
from stratamart.storage.location import Location, write_parquet

# With zstd, fact tables are about 60% of their Snappy size and are no slower to write or read.
COMPRESSION = "zstd"

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_FOLDER_PATTERN = "data/write=w[0-9a-f]{32}"
_PIECE = "piece"

Parts = Mapping[str, str]


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed to the table since this writer opened it."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders by part name, and the writer's commit metadata in `note`.

    Version 0 means that the table does not exist. Versions before `oldest_kept` have expired.
    """

    number: int = 0
    parts: Parts = field(default_factory=dict)
    note: Mapping = field(default_factory=dict)
    schema: Mapping | None = None
    oldest_kept: int = 0


class Table:
    """A versioned Parquet table. Each instance sees the snapshot it was opened at, plus its own commits.

    If no schema is declared, the written DataFrame's schema is used. If `view` is set, each commit points that catalog
    view at the new version, giving SQL users read-only access. `options` are passed to the Parquet writer.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | None = None,
        partition_by: str | None = None,
        view: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self._options = {"compression": COMPRESSION, **(options or {})}
        self.location = location
        self.spark = location.spark
        self.partition_by = partition_by
        self.view = view
        self.head = self.version(self._last_number())
        self._declared_schema = schema
        self.schema = (
            StructType.fromJson(self.head.schema)
            if schema is None and self.exists
            else schema
        )

    @property
    def exists(self) -> bool:
        return self.head.number > 0

    def version(self, number: int) -> Version:
        return (
            Version(number, **json.loads(self._commit_record(number).read_text()))
            if number
            else Version()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version, or an earlier one if given. A table with no commits reads as empty."""
        return self.read_parts(
            (self.head if version is None else self._kept_version(version)).parts
        )

    def read_parts(self, parts: Parts) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        folders = [self._absolute(folder) for folder in parts.values()]
        if self.partition_by is None:
            return reader.parquet(*folders)
        return (
            reader.option("basePath", self._absolute("data"))
            .parquet(*folders)
            .select(self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist, and ensure that its catalog view is registered."""
        if self.exists:
            self.register()
        else:
            self.commit({})

    def link(self, source: Location) -> None:
        """Point the table at external Parquet data without copying it. The source is never modified."""
        self.commit({"linked": source.uri})

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        self.commit(self.stage(df), metadata)

    def refresh(
        self, build_df: Callable[[], DataFrame], sources: Iterable["Table"], *settings
    ) -> None:
        """Overwrite the table with `build_df()`, unless it was last built from these source versions and settings.

        This lets a restarted job skip completed tables and preserve the keys already assigned in them.
        """
        fingerprint = [
            str(value)
            for value in (*(source.head.number for source in sources), *settings)
        ]
        if self.head.note.get("basis") != fingerprint:
            self.replace(build_df(), {"basis": fingerprint})

    def append(
        self, df: DataFrame, part: str | None = None, metadata: Mapping | None = None
    ) -> None:
        """Append rows. Reusing a part name replaces that part, which makes retries idempotent."""
        if self.partition_by:
            raise ValueError(
                "a partitioned table changes through replace or replace_partitions"
            )
        self.commit({**self.head.parts, **self.stage(df, part)}, metadata)

    def log(self, df: DataFrame, source: "Table") -> DataFrame:
        """Append rows that describe a pending change to `source`, and read back only those rows.

        The part is named after the current version of `source`, so a restart does not create duplicates.
        """
        part = f"from-version-{source.head.number}"
        self.append(df, part)
        return self.read_parts({part: self.head.parts[part]})

    def copy_from(self, source: "Table") -> None:
        """Make this table a deep copy of `source`, with its own data files.

        Committed folders are immutable, so earlier copies are reused: after an append, only the new rows are copied.
        """
        parts = {
            folder: self.head.parts[folder]
            for folder in source.head.parts.values()
            if folder in self.head.parts
        }
        missing = {
            folder: folder
            for folder in source.head.parts.values()
            if folder not in parts
        }
        if len(missing) == 1:
            parts |= self.stage(source.read_parts(missing), *missing)
        elif missing:
            by_digest = {
                sha1(_managed_folder_or_empty(folder).encode()).hexdigest(): folder
                for folder in missing
            }
            copied_parts = self.stage_pieces(
                source.read_parts(missing), F.sha1(_part_folder_column())
            )
            parts |= {
                by_digest[digest]: copied_folder
                for digest, copied_folder in copied_parts.items()
            }
        if not self.exists or parts != self.head.parts:
            self.commit(parts)

    def parts_since(self, number: int) -> Parts:
        """Return the current parts written after the given version. They contain every row added or changed since."""
        previous_folders = set(self.version(number).parts.values())
        return {
            part: folder
            for part, folder in self.head.parts.items()
            if folder not in previous_folders
        }

    def parts_holding(self, filter_rows: Callable[[DataFrame], DataFrame]) -> Parts:
        """Return the parts that must be rewritten to change the rows selected by `filter_rows`."""
        if len(self.head.parts) <= 1:
            return self.head.parts
        matched_df = filter_rows(
            self.read().withColumn("_folder", _part_folder_column())
        )
        matches = {row[0] for row in matched_df.select("_folder").distinct().collect()}
        return {
            part: folder
            for part, folder in self.head.parts.items()
            if _managed_folder_or_empty(folder) in matches
        }

    def replace_parts(
        self, parts: Collection[str], df: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Replace the given parts with `df`, leaving all other parts unchanged."""
        self.swap_parts(parts, self.stage(df), metadata)

    def swap_parts(
        self,
        parts: Collection[str],
        staged_parts: Parts,
        metadata: Mapping | None = None,
    ) -> None:
        """Replace the given parts with already staged parts."""
        unchanged_parts = {
            part: folder
            for part, folder in self.head.parts.items()
            if part not in parts
        }
        self.commit({**unchanged_parts, **staged_parts}, metadata)

    def replace_partitions(self, df: DataFrame, partition_values: Iterable) -> None:
        """Overwrite the given partitions with `df`, dropping any for which it has no rows."""
        replaced_parts = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        self.replace_parts(replaced_parts, df)

    def restore(self, number: int) -> None:
        """Restore an earlier version as a new commit."""
        snapshot = self._kept_version(number)
        self.commit(snapshot.parts, snapshot.note)

    def stale_folders(self, kept_versions: int) -> list[Location]:
        """List the data folders not referenced by the last `kept_versions` versions. The table never deletes them.

        Call this only when no job is writing, since an in-progress write is indistinguishable from an aborted one.
        """
        if kept_versions < 1:
            raise ValueError("the current version is always kept")
        live = range(
            max(self.head.number - kept_versions + 1, self.head.oldest_kept),
            self.head.number + 1,
        )
        in_use = {
            _extract_write_folder(folder)
            for number in live
            for folder in self.version(number).parts.values()
        }
        data_folders = [f"data/{name}" for name in (self.location / "data").names()]
        return [
            self.location / folder for folder in data_folders if folder not in in_use
        ]

    def stage(self, df: DataFrame, part: str | None = None) -> Parts:
        """Write `df` without making it visible to readers, and return the staged parts to pass to `commit`."""
        if not self._declared_schema:
            self.schema = df.schema.toNullable()
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file while splitting a large one across tasks.
            return self._write(
                df.hint("rebalance", self.partition_by), self.partition_by
            )
        return {part or uuid4().hex: self._write(df)[""]}

    def stage_pieces(self, df: DataFrame, part_key: Column, *sort_cols: str) -> Parts:
        """Like `stage`, but write one part per `part_key` value, named after it, with files sorted by `sort_cols`."""
        return self._write(
            df.withColumn(_PIECE, part_key).sortWithinPartitions(_PIECE, *sort_cols),
            _PIECE,
        )

    def commit(
        self, parts: Parts, metadata: Mapping | None = None, keep_earlier: bool = True
    ) -> None:
        """Atomically commit a new version with exactly these parts, storing `metadata` as its `note`.

        If `keep_earlier` is false, earlier versions can no longer be read or restored and their folders become stale.
        """
        number = self.head.number + 1
        record = {
            "parts": dict(parts),
            "note": dict(metadata or {}),
            "schema": self.schema.jsonValue(),
        }
        record["oldest_kept"] = self.head.oldest_kept if keep_earlier else number
        try:
            self._commit_record(number).write_once(json.dumps(record))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} has moved past version {number - 1}"
            ) from error
        self.head = Version(number, **record)
        self.register()

    def register(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if self.view is None:
            return
        column_list = ", ".join(self.schema.names)
        managed_folders = [
            folder for folder in self.head.parts.values() if folder.startswith("data/")
        ]
        paths = [
            folder
            for folder in self.head.parts.values()
            if folder not in managed_folders
        ]
        paths += (
            [f"{self.location}/{{{','.join(managed_folders)}}}"]
            if managed_folders
            else []
        )
        nulls = ", ".join(
            f"NULL::{column.dataType.simpleString()} AS {column.name}"
            for column in self.schema
        )
        scans = [f"SELECT {column_list} FROM parquet.`{path}`" for path in paths] or [
            f"SELECT {nulls} WHERE false"
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} ({column_list}) AS {' UNION ALL '.join(scans)}"
        )

    def _kept_version(self, number: int) -> Version:
        if number < self.head.oldest_kept:
            raise LookupError(
                f"{self.location} has given up its versions before {self.head.oldest_kept}"
            )
        return self.version(number)

    def _write(self, df: DataFrame, partition_col: str | None = None) -> Parts:
        """Write `df` and return the new folders keyed by partition value, or by an empty string if unpartitioned."""
        extra_fields = [df.schema[partition_col]] if partition_col == _PIECE else []
        schema = StructType([*self.schema, *extra_fields])
        folder = f"data/write=w{uuid4().hex}"
        write_parquet(
            df.select(schema.names).to(schema),
            self.location / folder,
            partition_col,
            **self._options,
        )
        if partition_col is None:
            return {"": folder}
        partition_folders = (self.location / folder).names(f"{partition_col}=*")
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in partition_folders
        }

    def _last_number(self) -> int:
        """Find the latest version by exponential search, which scales to long logs. Commit numbers have no gaps."""
        bound = 1
        while self._commit_record(bound).exists():
            bound *= 2
        candidates = range(bound // 2 + 1, bound)
        return bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda number: not self._commit_record(number).exists(),
        )

    def _absolute(self, folder: str) -> str:
        """Resolve a folder to an absolute URI. Managed folders use relative paths so that a warehouse can be moved."""
        return folder if ":" in folder else (self.location / folder).uri

    def _commit_record(self, number: int) -> Location:
        return self.location / f"_commits/{number:010d}.json"


def _extract_write_folder(path: str) -> str:
    """Extract the write folder from a path, or return an empty string for linked external data."""
    match = re.search(_WRITE_FOLDER_PATTERN, path)
    return match[0] if match else ""


def _part_folder_column() -> Column:
    """Return each row's part folder in an unpartitioned table, in the format of `_managed_folder_or_empty`."""
    return F.regexp_extract(
        "_metadata.file_path", f"({_WRITE_FOLDER_PATTERN}(/{_PIECE}=[^/]+)?)/[^/]+$", 1
    )


def _managed_folder_or_empty(folder: str) -> str:
    """Return the folder if the table manages it, or an empty string for linked external data."""
    return folder if folder.startswith("data/") else ""
