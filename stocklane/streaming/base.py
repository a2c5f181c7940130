"""Shared file source and base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocklane.sources.catalog import get_landing_schema
from stocklane.sources.storage import Location, PathLike


def read_landing_stream(
    spark: SparkSession,
    landing_dir: PathLike,
    fact: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw rows from the Parquet files in ``landing_dir/fact``, oldest file first."""
    reader = spark.readStream.schema(get_landing_schema(fact))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(Location(spark, landing_dir) / fact))


class TableStream(ABC):
    """Base class for a streaming job that maintains the tables in one folder.

    The checkpoint is stored in the same folder, so it moves with the tables.
    """

    facts: tuple[str, ...]
    """Names of the fact tables that the stream reads."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def prepare(self, *source_dfs: DataFrame) -> DataFrame:
        """Build the streaming part of the plan from one raw DataFrame per entry in ``facts``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(
        self,
        landing_dir: PathLike,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if given; otherwise process available data and stop."""
        source_dfs = [
            read_landing_stream(self.folder.spark, landing_dir, fact, files_per_batch)
            for fact in self.facts
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*source_dfs)
            .writeStream.foreachBatch(self.apply)
            .outputMode("update")
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        landing_dir: PathLike,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(landing_dir, files_per_batch, interval).awaitTermination()
        return self.read()
