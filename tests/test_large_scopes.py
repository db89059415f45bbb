"""Test that child rows are filtered on read when parent keys exceed the broadcast threshold."""

from haulview.operators.scoping import KeyScope
from tests.support import get_physical_plan, settings

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "64"}


def test_large_key_scope_filters_child_rows_before_shuffle(spark):
    parents_df = spark.range(-150, 150, 3).selectExpr("nullif(id, 0) AS id")
    children_df = spark.range(-200, 200).selectExpr("int(nullif(id, 7)) AS parent_id")
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        (scope,) = KeyScope.measure(parents_df.union(parents_df), "id")
        for apply_filter in (scope.prefilter, scope.restrict):
            filtered_df = apply_filter(children_df, "parent_id")
            assert "SortMergeJoin" not in get_physical_plan(filtered_df)
            assert sorted(filtered_df.collect()) == [
                (n,) for n in range(-150, 150, 3) if n
            ]
