"""Test segmented window functions and the operators built on them against reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haulview.operators import ordered
from haulview.operators.histories import paginate_history, join_events_asof
from haulview.operators.intervals import count_overlaps
from haulview.operators.quantiles import exact_percentiles
from tests.support import (
    ago,
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    count_rows_per_shuffle_partition,
)

KEY_DISTRIBUTIONS = {
    "hot": lambda rng: rng.choice([7, None, rng.randrange(300)]),
    "even": lambda rng: rng.randrange(1000),
}


def generate_random_rows(spark, key_distribution="hot", count=2500, seed=0):
    """Generate rows with tied timestamps and mostly null values, so both span segment boundaries."""
    rng = random.Random(seed)
    rows = [
        (
            KEY_DISTRIBUTIONS[key_distribution](rng),
            rng.choice([None, ago(), ago(microseconds=1), ago(days=1)]),
            row_id,
            rng.randrange(-50, 50) if rng.random() < 0.02 else None,
        )
        for row_id in range(count)
    ]
    return spark.createDataFrame(
        rows, "key long, at timestamp_ntz, id long, value long"
    )


@pytest.mark.parametrize(
    ("spread", "keys"), [("hot", ["key"]), ("even", ["key"]), ("hot", [])]
)
def test_scan_groups_matches_builtin_window_functions(spark, spread, keys):
    df = generate_random_rows(spark, spread)
    result_df = ordered.scan_groups(
        df,
        keys,
        ["at", "id"],
        place=ordered.position(),
        so_far=ordered.running_sum("value"),
        neighbour=ordered.previous_non_null("id"),
        known=ordered.previous_non_null("value"),
        record=ordered.preceding_max("value"),
        size=ordered.group_size(),
        ending=ordered.group_last("value"),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_columns = {
        "place": F.row_number().over(window),
        "so_far": F.sum("value").over(window),
        "neighbour": F.lag("id").over(window),
        "known": F.last("value", ignorenulls=True).over(preceding_window),
        "record": F.max("value").over(preceding_window),
        "size": F.count("*").over(unbounded_window),
        "ending": F.last("value", ignorenulls=True).over(unbounded_window),
    }
    assert_same_rows(
        collect_rows(result_df), collect_rows(df.withColumns(expected_columns))
    )


def test_scan_groups_splits_single_key_with_tied_timestamps_across_partitions(spark):
    df = spark.range(20_000).selectExpr("1 AS key", "0 AS at", "id")
    partition_sizes = count_rows_per_shuffle_partition(
        ordered.scan_groups(df, ["key"], ["at", "id"], n=ordered.position())
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_rank_newest_first_assigns_consecutive_ranks(spark):
    df = generate_random_rows(spark).where("at IS NOT NULL")
    ranked_df = ordered.rank_newest_first(df, "at", "id", "rank")
    sorted_rows = ordered.sort_newest_first(ranked_df, "at", "id").collect()
    assert [row.rank for row in sorted_rows] == list(range(1, len(sorted_rows) + 1))


def test_exact_percentiles_match_builtin_aggregate(spark):
    df = generate_random_rows(spark).withColumn(
        "value", F.expr("double(id * id % 101)")
    )
    percentiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    expected_df = df.groupBy("key").agg(
        *(F.percentile("value", p).alias(name) for name, p in percentiles.items())
    )
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["key"], "value", "id", percentiles)),
        collect_rows(expected_df),
    )


def test_paginate_history_returns_each_event_once_in_order(spark):
    events_df = generate_random_rows(spark).where("key = 7")
    pages = collect_rows_by_key(
        paginate_history(events_df, "key", ["at", "id"], F.col("id"), 100), "page"
    )
    expected = [row.id for row in events_df.orderBy("at", "id").collect()]
    assert [pages[index + 1]["records"] for index in range(len(pages))] == [
        expected[start : start + 100] for start in range(0, len(expected), 100)
    ]


def test_asof_join_matches_latest_event_at_or_before_timestamp(spark):
    events_df = generate_random_rows(spark, count=900)
    left_df = generate_random_rows(spark, count=300, seed=1)
    valid_events = [
        event for event in events_df.collect() if None not in (event.key, event.at)
    ]
    joined_rows = join_events_asof(left_df, events_df, "key", "at", "at").collect()
    assert len(joined_rows) == 300
    for row in joined_rows:
        candidates = [
            (e.at, e.id)
            for e in valid_events
            if e.key == row.key and row.at and e.at <= row.at
        ]
        assert (row.event and (row.event.at, row.event.id)) == max(
            candidates, default=None
        )


def test_overlap_counts_match_pairwise_comparison(spark):
    rng = random.Random(0)
    starts = [rng.randrange(40) for _ in range(600)]
    intervals = [
        (rng.choice([1, 1, 2, n]), n, s, s + rng.randint(1, 4))
        for n, s in enumerate(starts)
    ]
    df = spark.createDataFrame(intervals, "key int, id int, start int, end int")
    overlaps_df = count_overlaps(df, "key", "id", "start", "end")
    assert {row.id: row.overlap_count for row in overlaps_df.collect()} == {
        n: sum(
            k == key and m != n and s < end and start < e for k, m, s, e in intervals
        )
        for key, n, start, end in intervals
    }
