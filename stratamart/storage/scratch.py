"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stratamart.storage.location import Location, TemporaryFolder, write_parquet

_active_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's part of the folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratamart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"stratamart-{sc.applicationId}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that `materialize` wrote in the block. For jobs that persist their results."""
    with TemporaryFolder(get_shared_folder(spark)) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(
    df: DataFrame, parent_folder: Location | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame to a new folder, in shared storage by default, and read it back.

    This truncates lineage, freezes partition-dependent values and gives the optimizer accurate size statistics.
    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = (
        parent_folder or _active_scope.get() or get_shared_folder(spark)
    ) / f"rows-{uuid4().hex}"
    write_parquet(df, folder, **options)
    return spark.read.schema(df.schema).parquet(folder.uri)
