"""Archived polls: snapshots of the request windows read by earlier runs.

A poll consists of all rows with the same ``polled_at``. It holds one version of each ID, but may
contain duplicate rows. After deduplication an ID has at most one row per scheduled run, so window
partitions by ID stay small regardless of table size.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from haulview.functions.aggregates import conditional_counts
from haulview.functions.fingerprint import row_hash
from haulview.functions.times import timestamp_ntz_literal
from haulview.operators.changes import ROW_HASH
from haulview.operators.constraints import Constraints
from haulview.operators.joins import Lookup, enrich, join_many_to_one, keep_columns
from haulview.operators.salting import repeat_rows
from haulview.sources.schemas import REQUESTS
from haulview.sources.scratch import materialize, output_folder, write_table
from haulview.sources.tables import Source, open_source
from haulview.sync.layouts import PLATE_RULES

log = logging.getLogger(__name__)

POLL_KEY = ("id", "polled_at")
POLL_CONSTRAINTS = Constraints("id", PLATE_RULES)


def poll_history_window() -> WindowSpec:
    """Return a window spec partitioned by ID and ordered by poll time, oldest first."""
    return Window.partitionBy("id").orderBy("polled_at")


def get_poll_times(polls: DataFrame) -> list[datetime]:
    """Return the distinct poll timestamps, one per scheduled run."""
    return [
        polled_at for (polled_at,) in polls.select("polled_at").distinct().collect()
    ]


def get_poll_snapshot(polls: DataFrame, polled_at: datetime) -> DataFrame:
    """Return the deduplicated requests from a single poll."""
    return (
        polls.where(F.col("polled_at") == timestamp_ntz_literal(polled_at))
        .drop("polled_at")
        .distinct()
    )


def row_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each polled request's row hash and whether it changed since its previous poll."""
    return _hash_and_flag_changes(open_source(spark, source)["request_polls"])


def request_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history with a validity period for each version of each request.

    Unlike a target, which holds only the latest values, this retains overwritten versions.
    Reverting to earlier values starts a new version. A request's absence from a poll has no effect.
    """
    tracked_columns = ["requeststatus_id", "driver_id", "freight", "updated_at"]
    flagged_polls = _hash_and_flag_changes(
        open_source(spark, source)["request_polls"], *tracked_columns
    )
    version_number = F.count_if("changed").over(poll_history_window()) + 1
    versions = (
        flagged_polls.withColumn("version_number", version_number)
        .groupBy("id", "version_number", *tracked_columns)
        .agg(F.min("polled_at").alias("valid_from"), F.count("*").alias("polls"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("id").orderBy("version_number")
    )
    return versions.select(
        "id",
        "version_number",
        "valid_from",
        valid_to.alias("valid_to"),
        "polls",
        *tracked_columns,
    )


def quarantine_invalid_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate polled rows against the target's constraints and quarantine failures with reasons.

    Writes to ``output_dir``: valid rows in ``rows/verdict=accepted``, all rejected rows unchanged
    in ``rows/verdict=quarantined``, and counts per rule in ``violations``. Returns the validation
    result for each ID in each poll.
    """
    tables = open_source(spark, source)
    output_dir = output_folder(spark, output_dir, "quarantine")

    # Deduplicate before validating so that duplicate rows cannot skew the joins.
    columns = tables["request_polls"].columns
    deduplicated = (
        tables["request_polls"].groupBy(*columns).agg(F.count("*").alias("deliveries"))
    )
    polls = materialize(deduplicated).withColumn("poll_key", F.struct(*POLL_KEY))
    key_counts = polls.groupBy("poll_key").agg(F.sum("deliveries").alias("copies"))
    # Duplicate keys are usually rare. Materializing them gives Spark their size, so it can
    # broadcast them instead of shuffling the polls.
    duplicate_keys = materialize(key_counts.where("copies > 1"))
    with_plates = enrich(
        join_many_to_one(polls, duplicate_keys, "poll_key").fillna(1, "copies"),
        keep_columns(*columns, "deliveries", "copies"),
        Lookup(tables["vehicles"], "vehicle_id", placa_vehiculo="placa"),
        Lookup(tables["trailers"], "trailer_id", placa_trailer="placa"),
    )
    validated = materialize(
        with_plates.withColumn("reasons", POLL_CONSTRAINTS.reasons("copies"))
    )
    verdict = F.when(F.isnull("reasons"), "accepted").otherwise("quarantined")
    with_duplicates = repeat_rows(
        validated.withColumn("verdict", verdict), "deliveries"
    )
    written_rows = write_table(with_duplicates, f"{output_dir}/rows", "verdict")
    _report_violations(written_rows, f"{output_dir}/violations")

    is_accepted = F.isnull("reasons").alias("accepted")
    plate_columns = ("placa_vehiculo", "placa_trailer")
    return validated.select(
        *POLL_KEY, "copies", *plate_columns, "reasons", is_accepted
    ).distinct()


def _hash_and_flag_changes(polls: DataFrame, *columns: str) -> DataFrame:
    hashed = polls.select(
        *POLL_KEY, *columns, row_hash(REQUESTS).alias(ROW_HASH)
    ).distinct()
    return hashed.withColumn(
        "changed", F.col(ROW_HASH) != F.lag(ROW_HASH).over(poll_history_window())
    )


def _report_violations(validated: DataFrame, path: str) -> None:
    rules = POLL_CONSTRAINTS.names
    violation_flags = {
        rule: F.array_contains(F.split("reasons", ","), rule) for rule in rules
    }
    counts = validated.agg(*conditional_counts(violation_flags)).unpivot(
        [], rules, "rule", "violations"
    )
    log.info(
        "rows in quarantine by rule: %s", dict(write_table(counts, path).collect())
    )
