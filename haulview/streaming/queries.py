"""Configuration and startup of streaming queries."""

import threading
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulview.session import session_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger interval and state partition count for a streaming query.

    Without ``every``, the query processes the available data and stops. Restarting with the same
    ``checkpoint_dir`` resumes after the last committed batch. ``state_partitions`` defaults to the
    session's shuffle partitions and cannot change after the first start.
    """

    checkpoint_dir: str
    every: timedelta | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. The session's state store settings take precedence over the defaults."""
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )

        with _QUERY_START_LOCK:
            query_conf = {
                key: spark.conf.get(key, value)
                for key, value in _STATE_DEFAULTS.items()
            }
            if self.state_partitions:
                query_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            # A query copies the session config at startup, so a temporary override is enough.
            with session_settings(spark, query_conf):
                return writer.option("checkpointLocation", self.checkpoint_dir).start()
