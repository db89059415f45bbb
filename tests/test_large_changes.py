"""Test that joins avoid shuffling wide rows when changed keys exceed the broadcast threshold."""

import pytest

from haulview.operators.id_blocks import can_join_packed, join_packed
from haulview.plans.schema import KEY
from haulview.plans.snapshot import request_snapshot
from tests.scenario import build_four_request_scenario
from tests.support import (
    NO_AUTO_BROADCAST,
    get_physical_plan,
    collect_rows,
    settings,
    write_source_tables,
)

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "64"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_join_matches_regular_join(spark, how):
    keys = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in [*keys, 2, 63, 500, None]], "id long")
    lookup_df = spark.createDataFrame(
        [(k, n or None) for n, k in enumerate(keys)], "id long, n long"
    )
    assert can_join_packed(lookup_df, "id")
    assert not can_join_packed(lookup_df.union(lookup_df), "id")
    packed_df = join_packed(df, lookup_df, "id", how)
    expected_df = df.join(lookup_df, "id", how)
    assert sorted(packed_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_request_dimensions_are_shuffled_separately(spark, tmp_path):
    with settings(spark, NO_AUTO_BROADCAST):
        plan = get_physical_plan(
            request_snapshot(
                spark, write_source_tables(tmp_path, **build_four_request_scenario())
            )
        )
    dimension_joins, child_joins = 5, 4
    assert plan.count(f"SortMergeJoin [{KEY}#") == dimension_joins + child_joins


def test_dimension_joins_do_not_fan_out_duplicate_requests(spark, tmp_path):
    tables = build_four_request_scenario()
    tables["requests"] = [row for row in tables["requests"] if row["id"] == 2001] * 2
    with settings(spark, NO_AUTO_BROADCAST):
        first, second = collect_rows(
            request_snapshot(spark, write_source_tables(tmp_path, **tables))
        )
    assert first == second
