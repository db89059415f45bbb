"""Streaming jobs for polled requests, which may contain duplicate and out-of-order rows."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulview.functions.fingerprint import encode_row
from haulview.operators.preference import get_top_row_per_key
from haulview.operators.thinning import deduplicate_within_batches
from haulview.sources.schemas import REQUEST_POLLS, REQUESTS
from haulview.sources.tables import Source, open_source
from haulview.streaming.queries import StreamSettings
from haulview.streaming.replay import Replay
from haulview.streaming.sinks import start_sync_sink
from haulview.sync.cycle import upsert
from haulview.sync.layouts import POLL_LAYOUT
from haulview.sync.targets import ParquetTarget, Target


def start_upsert(
    stream_df: DataFrame,
    target: Target,
    settings: StreamSettings,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Upsert each micro-batch of full rows into a target whose layout has a ``version`` column.

    The highest version per key is kept, so stale rows and replayed batches have no effect. A
    micro-batch is not a full snapshot, so no rows are ever tombstoned.
    """
    layout = target.layout
    if layout.version is None:
        raise ValueError(
            "a streamed target needs a version column to tell old rows from new"
        )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        upsert(
            target,
            get_top_row_per_key(batch_df, layout.key, layout.version),
            clock(),
            batch_name,
        )

    return start_sync_sink(stream_df, target, settings, upsert_batch)


def start_change_feed(
    stream_df: DataFrame, feed_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate the stream and append the first occurrence of each row to ``feed_dir``.

    The state store holds a 32-byte digest instead of the full row. Duplicates that arrive together
    are dropped before the shuffle, so a frequently repeated row does not cause skew.
    """
    hashed_df = stream_df.withColumn(
        "_digest", F.unhex(F.sha2(encode_row(stream_df.schema), 256))
    )
    deduplicated_df = (
        deduplicate_within_batches(hashed_df, "_digest")
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", feed_dir)
    return settings.start(stream_df.sparkSession, writer)


def stream_upsert_requests(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Replay the polls into a target and return the latest polled record for each request."""
    replay = Replay(spark, work_dir)
    polls = replay.inbox(
        "polls", open_source(spark, source)["request_polls"], "polled_at"
    )
    target = ParquetTarget(spark, replay.output_dir, POLL_LAYOUT)
    target.prepare()
    replay.run(lambda: start_upsert(polls.stream(), target, replay.settings))
    return target.live().select(*REQUEST_POLLS.names)


def stream_change_feed(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Replay the polls into a change feed and return one row per distinct request state."""
    replay = Replay(spark, work_dir)
    polls = replay.inbox(
        "polls", open_source(spark, source)["request_polls"], "polled_at"
    )
    request_states = polls.stream().drop("polled_at")
    replay.run(
        lambda: start_change_feed(request_states, replay.output_dir, replay.settings)
    )
    return spark.read.schema(REQUESTS).parquet(replay.output_dir)
