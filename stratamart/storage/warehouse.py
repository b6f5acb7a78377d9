"""Warehouse layout under a storage root."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stratamart.schemas import BRONZE, STAR, Tables
from stratamart.session import run_in_parallel
from stratamart.storage.journal import Journal
from stratamart.storage.location import Location
from stratamart.storage.table import Table

LAYERS = {"bronze": BRONZE, "silver": STAR, "gold": STAR}
LANDING_FOLDER = "sftp-landing"


class Warehouse:
    """Entry point to the landing folder, the Bronze, Silver and Gold layers, and auxiliary tables and journals.

    The layers are registered in the session catalog as the namespaces `<namespace_prefix>bronze`, `...silver` and
    `...gold`. Use a unique prefix for each warehouse in a catalog, or None to skip catalog registration.

    Executors list and move landing files through `pyarrow.fs`. For storage that only Hadoop can access, set
    `serial_files` to do this sequentially on the driver instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace_prefix: str | None = "",
        serial_files: bool = False,
    ):
        self.spark = spark
        self.serial_files = serial_files
        self.root = Location(spark, root)
        self.landing = self.root / LANDING_FOLDER
        self.namespace_prefix = namespace_prefix
        self._known_namespaces: set[str] = set()

    def setup(self) -> None:
        """Create any missing namespaces and Bronze and Silver tables without modifying existing data."""
        self.landing.make_folder()
        required_tables = [
            self.layer_table(layer, name)
            for layer in ("bronze", "silver")
            for name in LAYERS[layer]
        ]
        published_tables = [table for table in map(self.gold, STAR) if table.exists]
        run_in_parallel(
            self.spark, [table.create for table in required_tables + published_tables]
        )

    def namespace(self, layer: str) -> str:
        """Return the layer's namespace, creating it on first use."""
        if self.namespace_prefix is None:
            raise ValueError("this warehouse was opened without catalog namespaces")
        name = self.namespace_prefix + layer
        if name not in self._known_namespaces:
            folder = self.root / layer
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :folder",
                {"folder": folder.uri},
            )
            details = dict(self.spark.sql(f"DESCRIBE SCHEMA {name}").collect())
            if unquote(details["Location"]) != folder.uri:
                raise ValueError(
                    f"namespace {name} belongs to {details['Location']}; choose another prefix"
                )
            self._known_namespaces.add(name)
        return name

    def namespaces(self) -> list[str]:
        """Return the layer namespaces that exist in the catalog."""
        existing = {row.namespace for row in self.spark.sql("SHOW SCHEMAS").collect()}
        return [
            name
            for layer in LAYERS
            if (name := f"{self.namespace_prefix}{layer}") in existing
        ]

    def use(self, layer: str) -> None:
        """Set the layer as the session's current namespace so SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.namespace(layer))

    @contextmanager
    def using(self, layer: str) -> Iterator[None]:
        """Temporarily switch to the layer's namespace, restoring the previous one on exit, even after an error."""
        previous_namespace = self.spark.catalog.currentDatabase()
        self.use(layer)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_namespace)

    def landing_archive(self, source: str) -> Location:
        """Return the archive location for a source's landing files."""
        return self.root / "archive/sftp" / source

    def layer_table(self, layer: str, name: str) -> Table:
        view = (
            None if self.namespace_prefix is None else f"{self.namespace(layer)}.{name}"
        )
        return Table(self.root / layer / name, LAYERS[layer][name], view=view)

    def bronze(self, name: str) -> Table:
        return self.layer_table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.layer_table("silver", name)

    def gold(self, name: str) -> Table:
        return self.layer_table("gold", name)

    def read_layer(self, layer: str) -> Tables:
        """Read the current snapshot of each of the layer's four tables, keyed by table name."""
        return {name: self.layer_table(layer, name).read() for name in LAYERS[layer]}

    def table(
        self,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Return an auxiliary table, such as a quarantine or export table, at a path relative to the root."""
        return Table(self.root / path, schema, partition_by)

    def journal(self, name: str, schema: StructType) -> Journal:
        return Journal(self.root / "control" / name, schema)
