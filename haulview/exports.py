"""Registry of read-only jobs whose results can be exported, keyed by job name."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulview.audits import contents, events, relations, run_log, target
from haulview.functions.times import TimeWindow
from haulview.models import anomalies, predictions
from haulview.plans import event_log, snapshot, topics
from haulview.reports import finance, fleet, lanes, networks, operations, process
from haulview.sources.tables import Source
from haulview.sync import consumers, maintenance, polls, wide

EXPORTS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        snapshot.request_snapshot,
        topics.request_own_fields,
        topics.request_vehicle_details,
        topics.request_driver_details,
        topics.request_owners_and_holders,
        topics.request_shipper_details,
        topics.request_booking_details,
        topics.request_route,
        topics.request_sites,
        topics.request_products,
        topics.products_in_demand,
        topics.request_status_trail,
        topics.request_event_history,
        topics.request_loading_milestone,
        topics.request_manifest,
        topics.request_deliveries,
        topics.request_settlement,
        event_log.decode_transitions,
        event_log.normalize_json_comments,
        event_log.event_history_pages,
        event_log.unpack_event_history,
        wide.check_snapshot,
        maintenance.classify_changes,
        maintenance.assign_surrogate_ids,
        consumers.current_view,
        consumers.lookup_published_requests,
        polls.row_fingerprints,
        polls.request_version_history,
        relations.fanout_profile,
        relations.join_loss_audit,
        relations.foreign_key_discovery,
        relations.approx_hot_keys,
        relations.source_viability_gate,
        contents.table_activity,
        contents.type_audit,
        contents.duplicate_keys,
        events.genesis_audit,
        events.event_order_audit,
        events.history_payload_profile,
        events.status_mismatch_audit,
        events.window_length_coverage,
        target.reconcile_counts,
        target.target_freshness,
        target.frozen_row_drift,
        target.changed_columns_profile,
        run_log.outcome_totals,
        run_log.run_health_alerts,
        run_log.sync_outages,
        run_log.sync_failure_causes,
        operations.customer_status_board,
        operations.site_loading_punctuality,
        operations.trip_exceptions,
        process.status_dwell_times,
        process.status_path_variants,
        process.daily_status_backlog,
        process.status_at_delivery,
        process.approx_milestone_quantiles,
        process.status_outcome_odds,
        lanes.lane_transit_times,
        lanes.fastest_city_connections,
        finance.freight_margin_totals,
        finance.open_settlement_balances,
        fleet.fleet_mix_by_week,
        fleet.approx_active_fleet,
        fleet.vehicle_double_booking,
        networks.ownership_networks,
        networks.linked_request_groups,
        predictions.predict_transit_time,
        predictions.predict_cancellation,
        predictions.estimate_freight_price,
        anomalies.unusual_trip_detection,
    )
}


def compute_export(
    spark: SparkSession,
    job_name: str,
    source: Source,
    clock: datetime,
    window_days: int,
    start: datetime,
) -> DataFrame:
    """Run the named job, passing only the time arguments that its signature accepts."""
    window = TimeWindow.trailing(clock, window_days)
    time_kwargs = {
        "clock": clock,
        "window": window,
        "window_days": window_days,
        "cut": window.start,
        "start": start,
    }
    job = EXPORTS[job_name]
    accepted_params = time_kwargs.keys() & inspect.signature(job).parameters.keys()
    return job(
        spark, source, **{param: time_kwargs[param] for param in accepted_params}
    )
