"""List and move files on the executors, for folders with too many files to process sequentially.

Tasks access storage through `pyarrow.fs`. Task functions are nested so that they are pickled by value and executors
do not need this package installed. Storage that only Hadoop can open raises ExecutorAccessError, unless `serial`
is set, in which case the same functions run sequentially on the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratamart.frames import create_local_df, union_all
from stratamart.schemas import FILE_LISTING_SCHEMA, TEXT, columns
from stratamart.storage.location import HadoopFiles, Location
from stratamart.storage.scratch import materialize

ROWS_PER_BATCH = 10_000

# Takes a file system, the root path on it and one input row, and returns zero or more output rows.
FileOperation = Callable[[fs.FileSystem | HadoopFiles, str, dict], Iterable[dict]]


def list_files(
    root: Location, folders: Sequence[str], serial: bool = False
) -> DataFrame:
    """List the folders non-recursively, with paths relative to `root`, excluding Hadoop checksum files.

    A subfolder with `.csv` in its name is treated as a single multi-part file.
    """

    def list_folder(
        filesystem: fs.FileSystem, base_path: str, row: dict
    ) -> Iterator[dict]:
        def iter_entries(path: str) -> Iterator[fs.FileInfo]:
            for entry in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                if not (entry.base_name.startswith(".") and entry.extension == "crc"):
                    yield entry

        for entry in iter_entries(f"{base_path}/{row['folder']}"):
            if entry.is_file or ".csv" in entry.base_name:
                size = (
                    entry.size
                    if entry.is_file
                    else sum(part.size or 0 for part in iter_entries(entry.path))
                )
                path = f"{row['folder']}/{entry.base_name}"
                yield {
                    "file_path": path,
                    "size_bytes": size,
                    "modified_at": entry.mtime,
                }

    folders_df = create_local_df(
        root.spark, [{"folder": folder} for folder in folders], columns(folder=TEXT)
    )
    return flat_map_rows(root, folders_df, list_folder, FILE_LISTING_SCHEMA, serial)


def move_files(root: Location, moves_df: DataFrame, serial: bool = False) -> int:
    """Move each `file_path` under `root` to its `final_path` and return the number of files moved.

    Missing source files are skipped, so task retries and job restarts are idempotent.
    Nothing is overwritten: an existing destination file is renamed to `<name>.1`, `<name>.2` and so on.
    """

    def move_file(
        filesystem: fs.FileSystem, base_path: str, row: dict
    ) -> Iterator[dict]:
        def exists(path: str) -> bool:
            return filesystem.get_file_info(path).type != fs.FileType.NotFound

        def get_crc_path(path: str) -> str:
            folder, _, name = path.rpartition("/")
            return f"{folder}/.{name}.crc"

        def move_with_backup(source: str, target: str) -> None:
            if exists(target):
                move_with_backup(
                    target,
                    next(
                        f"{target}.{n}" for n in count(1) if not exists(f"{target}.{n}")
                    ),
                )
            filesystem.create_dir(target.rpartition("/")[0])
            # Move Hadoop's local checksum file too, or the next file with this name would fail checksum validation.
            if len(get_crc_path(source).rpartition("/")[2].encode()) <= 255 and exists(
                get_crc_path(source)
            ):
                filesystem.move(get_crc_path(source), get_crc_path(target))
            filesystem.move(source, target)

        if exists(f"{base_path}/{row['file_path']}"):
            move_with_backup(
                f"{base_path}/{row['file_path']}", f"{base_path}/{row['final_path']}"
            )
            yield row

    repartitioned_df = moves_df.repartition(
        root.spark.sparkContext.defaultParallelism, "final_path"
    )
    return flat_map_rows(
        root, repartitioned_df, move_file, columns(file_path=TEXT), serial
    ).count()


def flat_map_rows(
    root: Location, df: DataFrame, func: FileOperation, schema: StructType, serial: bool
) -> DataFrame:
    """Apply `func` to each input row and return all the rows it yields, processed in batches."""
    arrow_schema = to_arrow_schema(schema)
    batch_size = ROWS_PER_BATCH

    def iter_batches(
        filesystem: fs.FileSystem, base_path: str, rows: Iterable[dict]
    ) -> Iterator[list[dict]]:
        results = (
            result for row in rows for result in func(filesystem, base_path, row)
        )
        while batch := list(islice(results, batch_size)):
            yield batch

    if serial:
        batches = iter_batches(
            HadoopFiles(root), root.uri, (row.asDict() for row in df.toLocalIterator())
        )
        batch_dfs = [
            materialize(create_local_df(root.spark, batch, schema)) for batch in batches
        ]
        return union_all(batch_dfs or [create_local_df(root.spark, [], schema)])
    uri = root.arrow_uri()

    def process_partition(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batches(
            *fs.FileSystem.from_uri(uri),
            (row for chunk in inputs for row in chunk.to_pylist()),
        ):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return df.mapInArrow(process_partition, schema)
