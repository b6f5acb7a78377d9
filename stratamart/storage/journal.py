"""Storage for control records such as quality gate results, the delivery ledger and the task log."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stratamart.frames import create_local_df
from stratamart.storage.location import Location


class Journal:
    """A folder of small, write-once JSON Lines files, one per key, that can be read as a DataFrame."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def __contains__(self, key: str) -> bool:
        return self._entry(key).exists()

    def keys(self) -> list[str]:
        return [name.removesuffix(".json") for name in self.location.names("*.json")]

    def get(self, key: str) -> list[dict]:
        return [json.loads(line) for line in self._entry(key).read_text().splitlines()]

    def record(self, key: str, records: Iterable[Mapping]) -> None:
        self._entry(key).write_once(
            "".join(json.dumps(record, default=str) + "\n" for record in records)
        )

    def read(self) -> DataFrame:
        """Read the records from all entries into a DataFrame."""
        spark = self.location.spark
        if not self.location.exists():
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).json(self.location.uri, mode="FAILFAST")

    def _entry(self, key: str) -> Location:
        return self.location / f"{key}.json"
