"""Sources and sinks for the streaming jobs.

All sinks are idempotent, which together with Spark checkpointing gives exactly-once results across
restarts. No watermarks are used, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from fareband.schemas import TABLES
from fareband.session import unless_set
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import table_path

# High enough to keep a large cluster busy, while still processing a backlog in checkpointed batches.
FILES_PER_BATCH = 10_000

# Without watermarks, state grows without bound. RocksDB keeps it off the JVM heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that includes files older than Spark's default ``maxFileAge`` of one week."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream."""
    # A glob pattern lets the path match either a single file or a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    return file_stream(spark, files_per_batch).schema(TABLES[name]).parquet(pattern)


@dataclass(frozen=True)
class Sink:
    """Writes a stream to the output ``name``. Without an ``interval``, it stops after all available data."""

    out: OutputDir
    name: str
    interval: str | None = None

    def append(self, stream_df: DataFrame, *partition_by: str) -> DataFrame:
        """Append each micro-batch to a Parquet table and return the table."""
        output_path = f"{self.out.path}/{self.name}"
        self._run(
            stream_df.writeStream.format("parquet")
            .option("path", output_path)
            .partitionBy(*partition_by)
        )
        return self.out.spark.read.schema(stream_df.schema).parquet(output_path)

    def replace(
        self,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Transform and write a running aggregation after each micro-batch, and return the final output."""
        self.for_each_batch(
            agg_df,
            "complete",
            lambda batch_df: self.out.write(self.name, transform(batch_df)),
        )
        return self.out.read(self.name)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``write_batch`` on each micro-batch to write a new version of the output.

        If no version exists when the query ends, it is called with an empty DataFrame.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            write_batch(batch_df)
            self.out.discard_own_old_versions(self.name)

        self._run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
        if self.out.latest(self.name) is None:
            write_batch(self.out.spark.createDataFrame([], stream_df.schema))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.out.path}/stream_progress/{self.name}"
        with unless_set(self.out.spark, _STATE_STORE):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
