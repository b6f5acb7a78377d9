"""Reader for a warehouse extract: a folder with one `<table>.parquet` per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from stratamart.schemas import BRONZE, FILE_LINES_SCHEMA, FILE_LISTING_SCHEMA, STAR

EXTRACT_SCHEMAS = {
    **BRONZE,
    **STAR,
    "landing_files": FILE_LISTING_SCHEMA,
    "landed_lines": FILE_LINES_SCHEMA,
}


class Extract(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. Explicit schemas avoid a schema inference job per table.

    In addition to the Bronze and Silver tables, it contains `landing_files`, a listing of the storage root, and
    `landed_lines`, the raw lines of the files that were pending ingestion.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_SCHEMAS)

    def __len__(self) -> int:
        return len(EXTRACT_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
