"""Register warehouse tables in the session catalog so they can be queried with SQL.

Each catalog entry switches to the next committed version in a single statement. A single-folder table is an external
table whose location is updated. A multi-folder table is a view over a partitioned external table: new folders are
added as partitions and are not read until the view is altered to include them. An entry is dropped and recreated
only when the table's schema changes or it first grows beyond one folder.
"""

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from staymart.functions.sql import quote_identifier, literal, is_in
from staymart.session import map_concurrently
from staymart.sources.buckets import PLACEHOLDER_FOLDER, add_partitions
from staymart.sources.warehouse import Warehouse

# The ``period`` of rows that are not archived.
LIVE_PERIOD = "open"

_FILES_LAYER = "files"


class Catalog:
    """Manages a warehouse's ``<prefix><layer>.<table>`` entries, which persist if the session has a metastore."""

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._prefix = prefix

    def qualified(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier for ``layer.table``."""
        layer, _, table = name.partition(".")
        return f"{quote_identifier(self._prefix + layer)}.{quote_identifier(table)}"

    def register(self, names: Iterable[str]) -> None:
        """Register the current version of each table. Tables with an archive get an extra ``period`` column."""
        map_concurrently(self.spark, self._register, names)

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or atomically update its query."""
        metadata = _describe(self.spark, self.qualified(name))
        if metadata.get("type") != "VIEW":
            self._create(name, metadata, f"VIEW {self.qualified(name)} AS {query}")
        elif metadata["view_text"] != query:
            self.spark.sql(f"ALTER VIEW {self.qualified(name)} AS {query}")

    def define_table(
        self, name: str, schema: str, path: str, file_format: str = "parquet"
    ) -> None:
        """Create an external table, or atomically update its location."""
        metadata = _describe(self.spark, self.qualified(name))
        schema_hash = _digest(schema, file_format)
        if metadata.get("table_properties", {}).get("shape") != schema_hash:
            storage_ddl = f"USING {file_format} LOCATION {literal(path)} TBLPROPERTIES (shape = '{schema_hash}')"
            self._create(
                name, metadata, f"TABLE {self.qualified(name)} ({schema}) {storage_ddl}"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {literal(path)}"
            )

    def _register(self, name: str) -> None:
        table = self.warehouse.describe(name)
        root = self.warehouse.root
        if table.buckets == len(table.parts) == 1 and not table.layout.archive:
            self.define_table(name, table.schema, *self.warehouse.folders(name))
            return

        base_name = (
            f"{_FILES_LAYER}.{name.replace('.', '_')}_{_digest(root, table.schema)}"
        )
        if not self.spark.catalog.tableExists(base_table := self.qualified(base_name)):
            storage_ddl = f"USING parquet PARTITIONED BY (period, folder) LOCATION {literal(f'{root}/{PLACEHOLDER_FOLDER}')}"
            self._create(
                base_name,
                {},
                f"TABLE {base_table} ({table.schema}, period STRING, folder STRING) {storage_ddl}",
            )
        current_parts = {_digest(part.folder): part for part in table.parts}
        registered_keys = {
            spec.rpartition("=")[2]
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {base_table}").collect()
        }
        new_partitions = {
            f"period = '{LIVE_PERIOD if part.is_live else part.label}', folder = '{key}'": f"{root}/{part.folder}"
            for key, part in current_parts.items()
            if key not in registered_keys
        }
        add_partitions(self.spark, base_table, new_partitions)

        # Retain the previous view's partitions for one more update, as running queries may still be reading them.
        old_view_tokens = (
            _describe(self.spark, self.qualified(name)).get("view_text", "").split("'")
        )
        excluded_columns = "folder" if table.layout.archive else "period, folder"
        self.define_view(
            name,
            f"SELECT * EXCEPT ({excluded_columns}) FROM {base_table} WHERE {is_in('folder', current_parts)}",
        )
        if expired_specs := ", ".join(
            f"PARTITION (folder = '{key}')"
            for key in registered_keys.difference(current_parts, old_view_tokens)
        ):
            self.spark.sql(f"ALTER TABLE {base_table} DROP IF EXISTS {expired_specs}")

    def _create(self, name: str, metadata: dict, definition: str) -> None:
        layer = name.partition(".")[0]
        location = literal(f"{self.warehouse.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self._prefix + layer)} LOCATION {location}"
        )
        # A managed table is not ours to drop, so let CREATE fail on it. Dropping an external table keeps its files.
        if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
            metadata.get("type")
        ):
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")
        self.spark.sql(f"CREATE {definition}")


def _describe(spark: SparkSession, qualified_name: str) -> dict:
    if not spark.catalog.tableExists(qualified_name):
        return {}
    [(metadata_json,)] = spark.sql(
        f"DESCRIBE EXTENDED {qualified_name} AS JSON"
    ).collect()
    return json.loads(metadata_json)


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:16]
