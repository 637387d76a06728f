"""Readers for the raw tables, which log every record ingested by each load."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.operators.frames import empty_table, union_all
from staymart.operators.ranking import first_per_key
from staymart.session import configure
from staymart.sources.buckets import BucketedRows, Layout, repartition_by_bucket
from staymart.sources.files import SharedPath
from staymart.sources.schemas import SCHEMAS, SOURCES

LATEST_DELIVERY_ORDER = "loaded_at DESC, row_id DESC"

# Fetchers often land JSON Lines. A line that does not match the table schema is an error, not dirty data.
FILE_FORMATS = ("parquet", "json")
READ_OPTIONS = {"mode": "FAILFAST"}


def locate_table(
    spark: SparkSession, folder: str, table: str
) -> tuple[str, str] | None:
    """Return the path and format of ``<folder>/<table>.<format>``, which may be a file or a folder of files.

    Return None if the table has not been loaded yet. Raise ``FileNotFoundError`` if ``folder`` does not exist.
    """
    for file_format in FILE_FORMATS:
        if SharedPath(spark, path := f"{folder}/{table}.{file_format}").exists():
            return path, file_format
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(folder)
    return None


def read_table(spark: SparkSession, folder: str | None, table: str) -> DataFrame:
    """Read a table with its declared schema. The result is empty if the table is missing or ``folder`` is None."""
    configure(spark)
    if folder is not None and (location := locate_table(spark, folder, table)):
        return spark.read.load(*location, SCHEMAS[table], **READ_OPTIONS)
    return empty_table(spark, SCHEMAS[table])


class RawTables:
    """The raw tables in a folder, accessed by the source names in ``SOURCES``.

    ``loaded_before`` limits sources to rows loaded before that time. If ``folder`` is None, all tables are empty.
    """

    repeats_keys = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        loaded_before: datetime | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._loaded_before = loaded_before
        self._tables: dict[str, DataFrame] = {}

    def before(self, cutoff: datetime) -> "RawTables":
        return RawTables(self.spark, self._folder, cutoff)

    def has(self, name: str) -> bool:
        return (
            self._folder is not None
            and locate_table(self.spark, self._folder, name) is not None
        )

    def table(self, name: str) -> DataFrame:
        """Return an unfiltered table. Its files are listed only once, so all models see the same rows."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self._folder, name)
        return self._tables[name]

    def deliveries(self, name: str) -> DataFrame:
        """Return every ingested row of a source, including duplicates and old versions."""
        source = SOURCES[name]
        df = self.table(source.table)
        if source.feed:
            df = df.where(f"feed = {literal(source.feed)}")
        if self._loaded_before:
            df = df.where(f"loaded_at < {literal(self._loaded_before)}")
        return df

    def dealt(self, name: str, *extra_dfs: DataFrame) -> BucketedRows:
        """Bucket a source's rows together with ``extra_dfs``. The source's estimated size sets the bucket count."""
        source = SOURCES[name]
        source_df = self.deliveries(name)
        location = self._folder and locate_table(self.spark, self._folder, source.table)
        layout = Layout((source.cluster,))
        size_bytes = SharedPath(self.spark, location[0]).size() if location else 0
        row_count = 0
        if layout.buckets_for(self.spark, size_bytes) > 1:
            row_count = source_df.count()
            size_bytes = (
                size_bytes * row_count // max(self.table(source.table).count(), 1)
            )
        return repartition_by_bucket(
            union_all([*extra_dfs, source_df]),
            layout,
            layout.buckets_for(self.spark, size_bytes),
            source.key,
            row_count,
        )

    def current(self, name: str) -> DataFrame:
        """Return the latest record for each key."""
        return first_per_key(
            self.deliveries(name), SOURCES[name].key, LATEST_DELIVERY_ORDER
        )

    def per_load(self, name: str) -> DataFrame:
        """Return the latest record for each key within each load."""
        return first_per_key(
            self.deliveries(name), [*SOURCES[name].key, "loaded_at"], "row_id DESC"
        )

    def state(self, feed: str) -> DataFrame:
        """Return the loaders' sync state for a feed."""
        return self.table("sync_state").where(f"feed = {literal(feed)}")


class CurrentRows(RawTables):
    """Sources already deduplicated to one row per key: a subset of the merged tables, or SQL references to them.

    Any source not provided is treated as empty.
    """

    repeats_keys = False

    def __init__(self, spark: SparkSession, sources: Mapping[str, DataFrame]):
        super().__init__(spark, None)
        self._sources = sources

    def current(self, name: str) -> DataFrame:
        return (
            self._sources[name]
            if name in self._sources
            else self.table(SOURCES[name].table)
        )

    deliveries = current
