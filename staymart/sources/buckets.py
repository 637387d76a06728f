"""Bucketed table storage, so that updating a few keys rewrites only a few directories.

Rows are hash-partitioned into buckets by their leading key columns. The bucket count scales with table size,
which keeps the bucket size, and therefore the cost of updating one key, constant as the table grows.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.operators.frames import project, union_all
from staymart.operators.sieve import bloom_filter_condition
from staymart.sources.files import SharedPath
from staymart.sources.scratch import HIGH_COMPRESSION_CODEC

BUCKET_SETTING = "spark.staymart.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20

# Past this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 1 << 16

# A bucket of highly compressible data can hold more rows than a single task should sort.
ROWS_PER_TASK = 500_000

# Each update adds a file to a bucket. Once the average exceeds this limit, the next update compacts the buckets.
MAX_FILES_PER_BUCKET = 16

# Concurrent file writers let a task copy a few buckets without sorting their rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "4"

# Maximum number of lookup values pushed down to the Parquet reader, which skips row groups with no match.
MAX_PUSHED_VALUES = 10_000

# Low enough to skip about 90% of non-matching row groups even with MAX_PUSHED_VALUES values.
_FALSE_POSITIVE_RATE = 0.1 / MAX_PUSHED_VALUES
_MAX_FILTER_BYTES = 4 << 20

# Number of candidate Bloom filter sizes, each half the previous one, so that small files get small filters.
_BLOOM_FILTER_CANDIDATES = 12

# Placeholder location for an external table whose partitions all have custom locations.
PLACEHOLDER_FOLDER = "files/none"


class Layout(NamedTuple):
    """A table's physical layout. Rows are bucketed by the ``cluster`` columns, or share one bucket if there are none.

    ``archive`` is a SQL expression for a period such as ``2026-01``, or null for a row that may still change.
    Archive partitions are append-only. A ``co_located`` table, which must have few rows per clustering key, also
    uses Spark's native bucketing, so joins and windows on that key do not shuffle it.
    ``searched`` lists additional lookup columns, which get Bloom filters once the table has multiple buckets.
    """

    cluster: tuple[str, ...] = ()
    archive: str | None = None
    co_located: bool = False
    searched: tuple[str, ...] = ()

    def buckets_for(self, spark: SparkSession, size_bytes: int) -> int:
        """Return the bucket count for ``size_bytes``. Co-located buckets are half-size because one task sorts each."""
        target_bytes = int(
            spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES))
        ) / (2 if self.co_located else 1)
        return (
            min(max(ceil(size_bytes / target_bytes), 1), MAX_BUCKETS)
            if self.cluster
            else 1
        )


class Part(NamedTuple):
    """A Parquet directory for one bucket or archive period, with its estimated size in bytes."""

    label: str
    folder: str
    size: int

    @property
    def is_live(self) -> bool:
        return self.label.isdigit()


class BucketedRows(NamedTuple):
    """A DataFrame already partitioned by bucket, with its bucket count. It is written without a shuffle."""

    rows: DataFrame
    buckets: int


class Table(NamedTuple):
    """Metadata for one table version. Its paths are relative to the warehouse root."""

    schema: str
    layout: Layout = Layout()
    buckets: int = 1
    parts: tuple[Part, ...] = ()

    @classmethod
    def from_json(cls, schema: str, layout: list, buckets: int, parts: list) -> "Table":
        layout_fields = (
            tuple(value) if isinstance(value, list) else value for value in layout
        )
        return cls(
            schema,
            Layout(*layout_fields),
            buckets,
            tuple(Part(*part) for part in parts),
        )

    @property
    def bucket(self) -> str:
        """The SQL expression for a row's bucket label, which matches Spark's native bucket ID."""
        return (
            f"string(pmod(hash({', '.join(self.layout.cluster)}), {self.buckets}))"
            if self.buckets > 1
            else "'0'"
        )

    @property
    def is_co_located(self) -> bool:
        return self.layout.co_located and self.buckets > 1

    @property
    def live_labels(self) -> set[str]:
        return {part.label for part in self.parts if part.is_live}

    def like_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match this table's bucketing if the table is co-located."""
        return (
            df.repartition(self.buckets, *self.layout.cluster)
            if self.is_co_located
            else df
        )

    def buckets_needed(self, spark: SparkSession) -> int:
        """Return the bucket count to use. The table is rebucketed only once it needs at least twice as many buckets."""
        target_buckets = self.layout.buckets_for(
            spark, sum(part.size for part in self.parts if part.is_live)
        )
        return target_buckets if target_buckets >= 2 * self.buckets else self.buckets


def repartition_by_bucket(
    df: DataFrame, layout: Layout, buckets: int, key: Sequence[str], row_count: int
) -> BucketedRows:
    """Add the bucket label as ``part`` and range-partition by it and ``key``, which includes the clustering columns.

    A window over ``part`` and the key then needs no extra shuffle. A skewed clustering key spans several partitions.
    """
    labelled_df = project(
        df, "*", part=Table(df.schema.toDDL(), layout, buckets).bucket
    )
    if buckets > 1:
        num_partitions = max(2 * buckets, ceil(row_count / ROWS_PER_TASK))
        labelled_df = labelled_df.repartitionByRange(
            num_partitions, *dict.fromkeys(["part", *layout.cluster, *key])
        )
    return BucketedRows(labelled_df, buckets)


def apply_bucket_changes(
    table: Table,
    existing_df: DataFrame,
    keys_df: DataFrame,
    key_count: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame | BucketedRows:
    """Return the full contents of the buckets in ``existing_df`` after applying ``transform``.

    ``transform`` must leave rows that do not match ``keys_df`` unchanged. Unless compaction is due, nearly all
    of those rows are copied directly to new files, so only the affected rows are shuffled.
    """
    might_match = bloom_filter_condition(existing_df, keys_df, key_count)
    unchanged_df = existing_df.where(~might_match)
    changed_df = transform(existing_df.where(might_match))
    file_dirs = [file.rpartition("/")[0] for file in existing_df.inputFiles()]
    if len(file_dirs) > MAX_FILES_PER_BUCKET * len(set(file_dirs)):
        return union_all([unchanged_df, changed_df])
    rebalanced_df = _rebalance_for_write(
        project(changed_df, "*", part=table.bucket), table.layout
    ).drop("part")
    return BucketedRows(union_all([unchanged_df, rebalanced_df]), table.buckets)


def write_parts(
    table: Table,
    data: DataFrame | BucketedRows,
    root: str,
    folder: str,
    observe: Callable[[DataFrame], DataFrame],
) -> tuple[Part, ...]:
    """Write ``data`` to a new directory in the table's layout, applying ``observe`` in the write stage.

    For a co-located table, repartition the input with ``like_buckets`` first to get one file per bucket.
    """
    if is_prepartitioned := isinstance(data, BucketedRows):
        data = data.rows
    spark, path, (cluster_columns, archive_expr, *_) = (
        data.sparkSession,
        f"{root}/{folder}",
        table.layout,
    )
    if table.buckets == 1 and not archive_expr:
        observe(data).write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
        return (Part("0", folder, SharedPath(spark, path).size()),)

    label = (
        f"coalesce({archive_expr}, {table.bucket})" if archive_expr else table.bucket
    )
    labelled_df = project(data, "*", part=label)
    if table.is_co_located:
        with _temp_table_name(spark) as table_name:
            writer = (
                observe(labelled_df)
                .write.partitionBy("part")
                .bucketBy(table.buckets, *cluster_columns)
                .sortBy(*cluster_columns)
            )
            writer.saveAsTable(
                table_name, "parquet", path=path, compression=HIGH_COMPRESSION_CODEC
            )
    else:
        if table.buckets > 1 and is_prepartitioned:
            spark.conf.set(
                _OPEN_FILES_SETTING, spark.conf.get(_OPEN_FILES_SETTING, _OPEN_FILES)
            )
        elif table.buckets > 1:
            labelled_df = _rebalance_for_write(labelled_df, table.layout)
        writer = (
            observe(labelled_df)
            .write.options(**_bloom_filter_options(table.layout))
            .partitionBy("part")
        )
        writer.parquet(path, compression=HIGH_COMPRESSION_CODEC)

    labels = sorted(
        partition_dir.rpartition("=")[2]
        for partition_dir in SharedPath(spark, path).matches("part=*")
    )
    archive_sizes = {
        label: SharedPath(spark, f"{path}/part={label}").size()
        for label in labels
        if not label.isdigit()
    }
    # Use the average size: buckets are roughly equal and too numerous to measure individually.
    avg_bucket_size = (
        SharedPath(spark, path).size() - sum(archive_sizes.values())
    ) // max(len(labels) - len(archive_sizes), 1)
    return tuple(
        Part(label, f"{folder}/part={label}", archive_sizes.get(label, avg_bucket_size))
        for label in labels
    )


@contextmanager
def co_located_rows(
    spark: SparkSession, table: Table, root: str, labels: Collection[str]
) -> Iterator[DataFrame]:
    """Yield a DataFrame over the selected buckets of a co-located table.

    Spark reads bucketing metadata only from its catalog, so a table is registered for the duration of the context.
    """
    cluster_columns = ", ".join(table.layout.cluster)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({table.schema}, part STRING) USING parquet PARTITIONED BY (part)
            CLUSTERED BY ({cluster_columns}) INTO {table.buckets} BUCKETS LOCATION {literal(f"{root}/{PLACEHOLDER_FOLDER}")}"""
        )
        selected_parts = (part for part in table.parts if part.label in labels)
        add_partitions(
            spark,
            table_name,
            {
                f"part = '{part.label}'": f"{root}/{part.folder}"
                for part in selected_parts
            },
        )
        yield spark.table(table_name).drop("part")


def add_partitions(
    spark: SparkSession, table_name: str, locations: Mapping[str, str]
) -> None:
    """Add partitions to a catalog table from a mapping of SQL partition specs to arbitrary locations."""
    if partition_clauses := " ".join(
        f"PARTITION ({spec}) LOCATION {literal(location)}"
        for spec, location in locations.items()
    ):
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")


def _rebalance_for_write(labelled_df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance and sort rows to write one file per bucket, splitting skewed buckets across several tasks."""
    return labelled_df.hint("rebalance", "part").sortWithinPartitions(
        "part", *layout.cluster
    )


def _bloom_filter_options(layout: Layout) -> dict[str, object]:
    """Return Parquet writer options for Bloom filters sized adaptively per row group."""
    options = {"adaptive.enabled": True, "max.bytes": _MAX_FILTER_BYTES}
    for column in layout.searched:
        options |= {f"enabled#{column}": True, f"fpp#{column}": _FALSE_POSITIVE_RATE}
        options[f"candidates.number#{column}"] = _BLOOM_FILTER_CANDIDATES
    return {f"parquet.bloom.filter.{name}": value for name, value in options.items()}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"staymart_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
