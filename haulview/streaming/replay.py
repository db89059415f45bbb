"""Landing folders for file streams, and replay of stored tables through them."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulview.sources.files import Folder
from haulview.sources.scratch import output_folder
from haulview.streaming.queries import StreamSettings

# Caps the micro-batch size, which also limits the rows a single key can shuffle to one task.
MAX_BATCH_BYTES = 64 * 2**30

REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 20_000_000


class LandingFolder:
    """A folder that incrementally receives Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path)
        self._folder.create()
        self._schema = schema

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the folder as Parquet files."""
        df.write.mode("append").parquet(self._folder.path)

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            self._folder.path
        )

    def received(self) -> DataFrame:
        """Read all rows received so far as a batch DataFrame."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)


class Replay:
    """Replays entire stored tables through a streaming job in a few batches, oldest rows first.

    ``work_dir`` must be new or empty. It holds the landing folders, the checkpoint and the job's
    ``output_dir``, so the job can resume with live data after the replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None,
        deliveries: int = REPLAY_BATCHES,
    ):
        self._folder = Folder(spark, output_folder(spark, work_dir, "stream"))
        if self._folder.names():
            raise FileExistsError(
                f"replaying into {self._folder.path} would deliver rows twice"
            )
        self._deliveries = deliveries
        self._feeds: list[tuple[LandingFolder, list[DataFrame]]] = []
        self._row_count = 0
        self.output_dir = self._folder.child("result")

    @property
    def settings(self) -> StreamSettings:
        """Stream settings with one state partition per core, or more for large tables.

        Spark never coalesces state partitions, and each one adds overhead to every micro-batch.
        """
        num_cores = self._folder.spark.sparkContext.defaultParallelism
        num_partitions = max(num_cores, self._row_count // ROWS_PER_STATE_PARTITION)
        return StreamSettings(
            self._folder.child("checkpoint"), state_partitions=num_partitions
        )

    def inbox(self, name: str, df: DataFrame, order_col: str) -> LandingFolder:
        """Register a table for replay and return its landing folder.

        Batches are ordered by ``order_col``, which must not contain nulls.
        """
        landing_folder = LandingFolder(
            self._folder.spark, self._folder.child(name), df.schema
        )
        self._feeds.append((landing_folder, self._portions(df, order_col)))
        self._row_count += df.count()
        return landing_folder

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """After writing each batch, start the query from its checkpoint and await termination."""
        for batch_index in range(self._deliveries):
            for landing_folder, batches in self._feeds:
                landing_folder.deliver(batches[batch_index])
            start_query().awaitTermination()

    def _portions(self, df: DataFrame, order_col: str) -> list[DataFrame]:
        """Split ``df`` into contiguous ``order_col`` ranges with roughly equal row counts."""
        fractions = [
            batch_index / self._deliveries for batch_index in range(self._deliveries)
        ]
        (quantiles,) = df.agg(
            F.percentile_approx(order_col, fractions).cast("array<string>")
        ).first()
        data_type = df.schema[order_col].dataType
        bounds = [
            F.lit(value).cast(data_type)
            for value in (quantiles or [None] * self._deliveries)[1:]
        ]
        predicates = [
            F.lit(True),
            *(F.col(order_col) >= bound for bound in bounds),
            F.lit(False),
        ]
        return [
            df.where(gte_lower & ~gte_upper)
            for gte_lower, gte_upper in itertools.pairwise(predicates)
        ]
