"""Run file streams into the warehouse, with one commit per micro-batch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staymart.session import configure
from staymart.sources.files import SharedPath
from staymart.sources.raw import READ_OPTIONS, locate_table, read_table
from staymart.sources.schemas import SCHEMAS
from staymart.sources.scratch import materialize, scratch_scope
from staymart.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of this size, each committed before the next starts.
DEFAULT_READ_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}

# By default the file source ignores files a week older than its newest file, which would drop late-arriving data.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# A stream that accepts arbitrarily late data never evicts state, so the state must be stored on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, source_dir: str, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table's files as a stream with its declared schema. Its directory must exist, but may be empty."""
    location = locate_table(configure(spark), source_dir, table)
    if location is None:
        raise FileNotFoundError(f"{source_dir} has no table {table} to follow.")
    path, file_format = location
    if not SharedPath(spark, path).is_folder():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{source_dir}/{{{table}.{file_format}}}"
    return spark.readStream.load(
        path,
        file_format,
        SCHEMAS[table],
        **READ_OPTIONS | _MAX_FILE_AGE_OPTIONS | dict(options),
    )


@dataclass(frozen=True)
class StreamJob:
    """A job that streams ``table``, aggregates it with ``prepare`` and writes each batch's updates with ``apply``.

    Spark replays the unfinished micro-batch after a crash, so ``apply`` must be idempotent.
    """

    name: str
    table: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, DataFrame], None]

    def start(
        self,
        spark: SparkSession,
        landing_dir: str,
        warehouse_dir: str,
        every: str | None = None,
        read_options: Mapping[str, str] = DEFAULT_READ_OPTIONS,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse directory.

        ``every`` is a trigger interval such as ``"1 minute"``. Without one, the query processes all available
        files and stops.
        """

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope(spark), Warehouse(
                spark, warehouse_dir
            ).transaction() as warehouse:
                self.apply(warehouse, materialize(batch))

        for name, value in _STATE_STORE_DEFAULTS.items():
            spark.conf.set(name, spark.conf.get(name, value))
        return (
            self.prepare(stream_table(spark, landing_dir, self.table, read_options))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse_dir}/checkpoints/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(commit_batch)
            .start()
        )

    def catch_up(
        self,
        spark: SparkSession,
        landing_dir: str,
        warehouse_dir: str,
        read_options: Mapping[str, str] = DEFAULT_READ_OPTIONS,
    ) -> Warehouse:
        """Process all files that landed since the last run. The job's tables are created even if there is no data."""
        self.start(
            spark, landing_dir, warehouse_dir, read_options=read_options
        ).awaitTermination()
        warehouse = Warehouse(spark, warehouse_dir)
        if not SharedPath(
            spark, f"{warehouse_dir}/checkpoints/{self.name}/offsets"
        ).size():
            with warehouse.transaction():
                self.apply(warehouse, self.prepare(read_table(spark, None, self.table)))
        return warehouse
