"""Helpers for reading a landing folder as a stream and starting streaming queries from checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from semblance.broadcasts import broadcast_scope
from semblance.scratch import materialize
from semblance.session import get_parallelism, temporary_settings
from semblance.sources.dataset import SCHEMAS
from semblance.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Requests are deduplicated without a watermark, so state is unbounded. Use RocksDB to keep it on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_bytes_per_batch: int = 1 << 30,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, using the schema of the named input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start(
    stream: DataFrame,
    checkpoint_location: str,
    batch_handler: BatchHandler,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, materialized so it can be read repeatedly.

    The query stops after processing all available data, unless ``available_now`` is
    false. After a failure, Spark replays the unfinished batch with the same batch id.
    """
    spark = stream.sparkSession
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize(batch_df)
        # Stateful streams disable adaptive query execution. Restore the setting, since the handler runs batch queries.
        with temporary_settings(rows.sparkSession, aqe_settings), broadcast_scope():
            batch_handler(rows, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    defaults = _STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark))
    }
    with temporary_settings(
        spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
    ):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to ``table``, which must record ``batch`` on every write."""
    return batch_id > table.properties().get("batch", -1)
