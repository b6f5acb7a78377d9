"""Path utilities for any file system that Spark is configured to use (HDFS, an object store or a local disk)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import copy
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


class ExecutorAccessError(OSError):
    """Raised when a folder is accessible through Hadoop but not from Python code on the executors."""


class Location:
    """A file or folder path, accessed through Hadoop so that it resolves exactly as in Spark's reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = (
            self._files.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def __truediv__(self, relative_path: str) -> Location:
        return self._at(f"{self.uri}/{relative_path}")

    def __str__(self) -> str:
        return self.uri

    @property
    def parent(self) -> Location:
        return self._at(self.uri.rpartition("/")[0])

    def arrow_uri(self) -> str:
        """Return this folder's `pyarrow.fs` URI for executors. Raises ExecutorAccessError if Arrow cannot open it.

        Arrow supports fewer schemes than Hadoop and cannot use credentials set only in the Hadoop configuration.
        """
        # Arrow uses the s3 scheme instead of Hadoop's s3a/s3n and requires special characters to be percent-encoded.
        uri = quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe=":/@")
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            if (
                filesystem.get_file_info(path).type != fs.FileType.Directory
                and self.exists()
            ):
                raise FileNotFoundError(path)
        except (OSError, pa.ArrowException) as error:
            raise ExecutorAccessError(f"pyarrow.fs cannot open {self}") from error
        return uri

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching the glob, or an empty list if the folder does not exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus((self / pattern)._path) or []
        )

    def make_folder(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Create the file atomically. Raises FileExistsError if it already exists."""
        temp_file = self.parent / f"_pending-{uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`. Raises FileExistsError if the target already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @property
    def _path(self):
        return self._hadoop_path(self.uri)

    def _at(self, uri: str) -> Location:
        location = copy(self)
        location.uri = uri
        return location


class HadoopFiles:
    """A Hadoop file system adapter that implements the three `pyarrow.fs.FileSystem` methods needed for archival."""

    def __init__(self, root: Location):
        self._at = root._at

    def get_file_info(
        self, path: str | fs.FileSelector
    ) -> fs.FileInfo | Iterator[fs.FileInfo]:
        if isinstance(path, fs.FileSelector):
            return self._entries(self._at(path.base_dir))
        return fs.FileInfo(
            path,
            fs.FileType.Unknown if self._at(path).exists() else fs.FileType.NotFound,
        )

    def create_dir(self, path: str) -> None:
        self._at(path).make_folder()

    def move(self, source: str, target: str) -> None:
        self._at(source).move_to(self._at(target))

    def _entries(self, folder: Location) -> Iterator[fs.FileInfo]:
        listing = (
            folder._files.listStatusIterator(folder._path) if folder.exists() else None
        )
        while listing and listing.hasNext():
            status = listing.next()
            path = (folder / status.getPath().getName()).uri
            mtime = status.getModificationTime() / 1000
            file_type = fs.FileType.File if status.isFile() else fs.FileType.Directory
            yield fs.FileInfo(path, file_type, size=status.getLen(), mtime=mtime)


class TemporaryFolder:
    """A context manager that provides a unique temporary folder and deletes only that folder on exit."""

    def __init__(self, parent: Location):
        self._folder = parent / f"temporary-{uuid4().hex}"

    def __enter__(self) -> Location:
        return self._folder

    def __exit__(self, *exc_info) -> None:
        self._folder._files.delete(self._folder._path, True)


def write_parquet(
    df: DataFrame, folder: Location, partition_by: str | None = None, **options: str
) -> None:
    """Write Parquet to a new folder. No `_SUCCESS` marker is needed, as the path is published only once complete."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**options).parquet(folder.uri, partitionBy=partition_by)
