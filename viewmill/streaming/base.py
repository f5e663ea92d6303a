"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = Lock()


@contextmanager
def _query_start_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings while one query starts.

    Unless the session specifies a state store, RocksDB is used to keep state off the executors' heaps.
    """
    with _query_start_lock:
        original = {
            name: spark.conf.get(name, None)
            for name in (_STATE_STORE_SETTING, *settings)
        }
        for name, value in {
            _STATE_STORE_SETTING: original[_STATE_STORE_SETTING] or _ROCKSDB_PROVIDER,
            **settings,
        }.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """Merges a stream into tables under ``root``. A job on the same root resumes from its checkpoint."""

    # Source tables, in the order that ``prepare`` takes their streams.
    inputs: tuple[str, ...] = ("raw_envelopes",)
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one stream with only the columns that the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a prepared micro-batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. It triggers every ``interval`` if given, or else stops after the available input."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        with _query_start_settings(self.spark, self.settings):
            return writer.start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process the available input and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.result()
