"""The warehouse: one root directory, with a catalog namespace for each layer."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

from starloom.session import new_scratch_path, new_scratch_prefix
from starloom.sources.filesystem import FileSystem
from starloom.sources.tables import Table, quote_sql_string

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
QUALITY = "quality"
RESULTS = "results"
LIVE = "live"
OPS = "ops"

LAYERS = (BRONZE, SILVER, GOLD, QUARANTINE, QUALITY, RESULTS, LIVE, OPS)


class Warehouse:
    """Tables stored at ``<location>/<layer>/<name>`` and registered as ``<prefix><layer>.<name>``.

    The prefix lets several warehouses, such as production and test, share one catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "") -> None:
        if not re.fullmatch(r"([a-z_][a-z0-9_]*)?", prefix):
            raise ValueError(
                f"The prefix {prefix!r} is not a lower-case SQL identifier."
            )
        self.spark = spark
        self.files = FileSystem(spark)
        self.location = self.files.qualify(str(location))
        self.prefix = prefix
        self._namespaces: dict[str, str] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for temporary data in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), new_scratch_prefix())

    def namespace(self, layer: str) -> str:
        """Return the layer's catalog namespace, creating it if it does not exist."""
        with self._lock:
            if layer not in self._namespaces:
                self._namespaces[layer] = self._create_namespace(layer)
            return self._namespaces[layer]

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, whether or not it has been written yet."""
        return Table(
            self.spark,
            f"{self.namespace(layer)}.{name}",
            f"{self.location}/{layer}/{name}",
        )

    def register_stored_tables(self, layers: Iterable[str] = LAYERS) -> None:
        """Register tables written by earlier sessions in the current catalog."""
        for layer in layers:
            for name in self.files.names(f"{self.location}/{layer}/*"):
                self.table(layer, name).exists()

    def _create_namespace(self, layer: str) -> str:
        name = self.prefix + layer
        path = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(path)}"
        )
        registered_path = self.files.qualify(
            unquote(self.spark.catalog.getDatabase(name).locationUri)
        )
        if registered_path != path:
            raise ValueError(
                f"The namespace {name} belongs to {registered_path}. Choose another prefix."
            )
        return name
