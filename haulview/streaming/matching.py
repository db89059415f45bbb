"""Stream-stream join of finished loading events with delivery confirmations."""

import json
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulview.functions.times import period_index
from haulview.operators.salting import HotKeys, find_hot_keys
from haulview.plans.rollups import is_confirmed_delivery
from haulview.plans.statuses import LOADING_FINISHED, STATUS
from haulview.sources.files import Folder
from haulview.sources.schemas import LONG, TIME, table_schema
from haulview.sources.tables import Source, open_source
from haulview.streaming.queries import StreamSettings
from haulview.streaming.replay import Replay

MAX_TRANSIT = timedelta(days=7)

# If a request is a hot key on both sides, its rows are replicated this many times in the state.
SALTS = 16

# AQE cannot split skewed state partitions, so the salting threshold is lower than usual.
MAX_HOT_SHARE = 0.005

DELIVERY_PAIRS = table_schema(
    event_id=LONG, delivery_id=LONG, request_id=LONG, loaded_at=TIME, delivered_at=TIME
)


@dataclass(frozen=True)
class HotRequests:
    """Hot request IDs for the loading and delivery sides of the join."""

    loadings: HotKeys = field(default_factory=HotKeys)
    deliveries: HotKeys = field(default_factory=HotKeys)


def find_hot_requests(events: DataFrame, deliveries: DataFrame) -> HotRequests:
    """Detect hot request IDs on each side of the join from historical data."""
    join_sides = (
        _select_finished_loadings(events),
        _select_confirmed_deliveries(deliveries),
    )
    detect_skew = partial(find_hot_keys, salts=SALTS, max_share=MAX_HOT_SHARE)
    return HotRequests(
        *(detect_skew(df, "request_id")["request_id"] for df in join_sides)
    )


def match_deliveries(
    events: DataFrame, deliveries: DataFrame, hot_keys: HotRequests
) -> DataFrame:
    """Join each finished loading to its request's confirmed deliveries in the next seven days.

    Supports streaming and batch inputs. The join key includes the week, so a loading is compared
    only with deliveries in the same or the next week. Hot keys are salted on the skewed side and
    replicated across all salts on the other. ``hot_keys`` never affects the result.
    """
    loading_period = period_index("loaded_at", MAX_TRANSIT)
    salted_loadings = (
        _select_finished_loadings(events)
        .withColumn("period", F.explode(F.array(loading_period, loading_period + 1)))
        .withColumn(
            "loading_salt", hot_keys.loadings.one_salt("request_id", "event_id")
        )
        .withColumn("delivery_salt", hot_keys.deliveries.every_salt("request_id"))
    )
    salted_deliveries = (
        _select_confirmed_deliveries(deliveries)
        .withColumn("period", period_index("delivered_at", MAX_TRANSIT))
        .withColumn("loading_salt", hot_keys.loadings.every_salt("request_id"))
        .withColumn(
            "delivery_salt", hot_keys.deliveries.one_salt("request_id", "delivery_id")
        )
    )
    pairs = salted_loadings.join(
        salted_deliveries, ["request_id", "period", "loading_salt", "delivery_salt"]
    )
    transit_time = F.col("delivered_at") - F.col("loaded_at")
    return pairs.where(transit_time.between(timedelta(0), MAX_TRANSIT)).select(
        *DELIVERY_PAIRS.names
    )


def start_delivery_matching(
    events: DataFrame,
    deliveries: DataFrame,
    output_dir: str,
    settings: StreamSettings,
    hot_keys: HotRequests | None = None,
) -> StreamingQuery:
    """Append each ``match_deliveries`` pair to Parquet exactly once, regardless of arrival order.

    Salts are part of the state key, so the hot keys used by the first batch apply to every restart.
    For a stream that starts without a backlog, pass hot keys detected from historical data.
    """
    hot_keys = _resolve_hot_requests(
        Folder(events.sparkSession, settings.checkpoint_dir), hot_keys
    )
    writer = match_deliveries(events, deliveries, hot_keys).writeStream.format(
        "parquet"
    )
    return settings.start(events.sparkSession, writer.option("path", output_dir))


def stream_loading_to_delivery(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Replay events and delivery confirmations as two streams and return the matched pairs."""
    tables = open_source(spark, source)
    events = tables["status_events"]
    deliveries = tables["comply_destinations"]
    hot_keys = find_hot_requests(events, deliveries)
    replay = Replay(spark, work_dir)
    streams = (
        replay.inbox("events", events, "id").stream(),
        replay.inbox("deliveries", deliveries, "id").stream(),
    )
    replay.run(
        lambda: start_delivery_matching(
            *streams, replay.output_dir, replay.settings, hot_keys
        )
    )
    return spark.read.schema(DELIVERY_PAIRS).parquet(replay.output_dir)


def _resolve_hot_requests(
    checkpoint: Folder, proposed_keys: HotRequests | None
) -> HotRequests:
    """Return the checkpoint's hot keys, first saving ``proposed_keys`` if no batch has run yet."""
    if (
        proposed_keys
        and not Folder(checkpoint.spark, checkpoint.child("offsets")).names()
    ):
        filename = f"hot_requests_{len(checkpoint.names()):06d}.json"
        checkpoint.write_text(filename, json.dumps(asdict(proposed_keys)))
    filename = checkpoint.last_name("hot_requests*.json")
    saved_keys = json.loads(checkpoint.read_text(filename)) if filename else {}
    return HotRequests(**{side: HotKeys(**keys) for side, keys in saved_keys.items()})


def _select_finished_loadings(events: DataFrame) -> DataFrame:
    finished = events.where(F.col(STATUS) == LOADING_FINISHED)
    return finished.selectExpr(
        "id AS event_id", "request_id", "created_at AS loaded_at"
    )


def _select_confirmed_deliveries(deliveries: DataFrame) -> DataFrame:
    confirmed = deliveries.where(is_confirmed_delivery() & F.isnotnull("date_comply"))
    return confirmed.selectExpr(
        "id AS delivery_id", "request_id", "date_comply AS delivered_at"
    )
