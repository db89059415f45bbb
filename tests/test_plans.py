"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from haulview.exports import EXPORTS
from haulview.plans.snapshot import request_snapshot
from haulview.plans.topics import request_status_trail
from haulview.sources.schemas import REGISTRY_SCHEMAS, REQUEST_CHILDREN
from tests.support import (
    NO_AUTO_BROADCAST,
    assert_same_rows,
    get_physical_plan,
    plans_written,
    collect_rows,
    settings,
)

FULL_PLAN_TEXT = {
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "500",
}


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", EXPORTS)
def test_jobs_avoid_cross_joins_single_partition_sorts_and_row_wise_udfs(
    spark, given_folder, name
):
    with plans_written() as plans:
        result_df = EXPORTS[name](spark, given_folder)
    plan = "\n".join([*plans, get_physical_plan(result_df)])
    assert given_folder in plan
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_snapshot_scans_each_large_table_once_with_key_range_pushdown(
    spark, given_folder
):
    with settings(spark, NO_AUTO_BROADCAST | FULL_PLAN_TEXT):
        plan = get_physical_plan(request_snapshot(spark, given_folder))
    join_keys = dict.fromkeys(REQUEST_CHILDREN, "request_id")
    join_keys |= {"bookings": "id", "booking_addresses": "booking_id"}
    for table, key in join_keys.items():
        (scan,) = find_table_scans(plan, table)
        assert f"GreaterThanOrEqual({key}," in scan
        assert f"LessThanOrEqual({key}," in scan


def test_topic_prunes_unused_columns(spark, given_folder):
    with settings(spark, FULL_PLAN_TEXT):
        (scan,) = find_table_scans(
            get_physical_plan(request_status_trail(spark, given_folder)),
            "status_events",
        )
    assert "comment" not in scan


def test_snapshot_scans_requests_once_and_filters_registry_before_shuffle(
    spark, given_folder
):
    with settings(spark, NO_AUTO_BROADCAST | FULL_PLAN_TEXT), plans_written() as plans:
        snapshot_df = request_snapshot(spark, given_folder)
        final_plan = get_physical_plan(snapshot_df)
        rows = collect_rows(snapshot_df)
    assert len(find_table_scans("\n".join([*plans, final_plan]), "requests")) == 1
    assert not find_table_scans(final_plan, "registry")
    for kind in REGISTRY_SCHEMAS:
        (registry_plan,) = [plan for plan in plans if f"EqualTo(kind,{kind})" in plan]
        (scan,) = find_table_scans(registry_plan, "registry")
        above_scan = registry_plan[: registry_plan.index(scan)]
        assert "LeftSemi" in above_scan
        assert "Exchange" not in above_scan
    assert_same_rows(rows, collect_rows(request_snapshot(spark, given_folder)))
