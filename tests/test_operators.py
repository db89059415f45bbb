"""Tests for joins, key scoping, deduplication, constraints and skew handling."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from haulview.operators import broadcasting, salting
from haulview.operators.constraints import (
    Constraints,
    MaxLength,
    NotNull,
    check_constraints,
)
from haulview.operators.joins import (
    CatalogLookup,
    Lookup,
    enrich,
    join_many_to_one,
    keep_columns,
    join_required_lookup,
)
from haulview.operators.preference import (
    deduplicate_prefer_active,
    deduplicate_prefer_complete,
)
from haulview.operators.projection import conform_schema
from haulview.operators.scoping import scope_children
from haulview.operators.thinning import deduplicate_within_batches
from haulview.sources.schemas import LONG, TEXT, table_schema
from tests.support import (
    NO_AUTO_BROADCAST,
    get_final_adaptive_plan,
    settings,
    count_rows_per_shuffle_partition,
    collect_values,
)


def test_conform_schema_selects_by_name_and_raises_on_missing_column(spark):
    schema = table_schema(id=LONG, name=TEXT)
    df = spark.createDataFrame([("a", True, 1)], "name string, extra boolean, id int")
    assert conform_schema(df, schema).dtypes == [("id", "bigint"), ("name", "string")]
    with pytest.raises(AnalysisException):
        conform_schema(df.drop("name"), schema)


def test_unmatched_foreign_key_nulls_only_dependent_columns(spark):
    cities_df = spark.createDataFrame([(1, "Cali")], "id long, name string")
    people_df = spark.createDataFrame(
        [(1, "Ana", 1), (2, "Luz", 9)], "id long, name string, city long"
    )
    units_df = spark.createDataFrame(
        [(1, 1, 2), (2, 2, None), (3, 9, 1)], "id long, owner long, holder long"
    )
    enriched_df = enrich(
        units_df,
        Lookup(
            people_df,
            "owner",
            {"owner": "name"},
            Lookup(cities_df, "city", home="name"),
        ),
        keep_columns("id"),
        Lookup(people_df, "holder", holder="name"),
    )
    assert enriched_df.columns == ["owner", "home", "id", "holder"]
    assert enriched_df.orderBy("id").collect() == [
        ("Ana", "Cali", 1, "Luz"),
        ("Luz", None, 2, None),
        (None, None, 3, "Ana"),
    ]


def test_required_lookup_drops_null_and_unmatched_keys(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "id long, kind long")
    kinds_df = spark.createDataFrame([(1, None)], "id long, name string")
    assert join_required_lookup(
        df, Lookup(kinds_df, "kind", name="name")
    ).collect() == [(1, 1, None)]


@pytest.mark.parametrize(
    "hot_id", ["7", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_hot_key_is_salted_without_changing_result(spark, hot_id):
    df = spark.range(9000).selectExpr(
        "id", f"int(if(id % 2 = 0, {hot_id}, id % 999)) AS owner"
    )
    owner_lookup = Lookup(
        spark.range(900).selectExpr("id", "-id AS code"), "owner", keep_columns("code")
    )
    unsalted_rows = sorted(enrich(df, keep_columns("id"), owner_lookup).collect())
    with settings(spark, NO_AUTO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = enrich(df, keep_columns("id"), owner_lookup)
        assert sorted(salted_df.collect()) == unsalted_rows
        assert max(count_rows_per_shuffle_partition(salted_df)) < 0.2 * 9000


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000).selectExpr(
        "if(id % 4 > 0, 0, id % 999) AS key", "xxhash64(id) AS noise"
    )
    with settings(spark, NO_AUTO_BROADCAST | skew_join_settings):
        joined_df = join_many_to_one(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_adaptive_plan(
            joined_df.groupBy("key").max("noise", "count")
        )


def test_catalog_lookup_is_broadcast_only_within_size_limit(spark):
    def get_lookup_plan(catalog_row_count):
        return get_final_adaptive_plan(
            enrich(
                spark.range(9),
                CatalogLookup(spark.range(catalog_row_count), "id", code="id"),
            )
        )

    with settings(spark, NO_AUTO_BROADCAST):
        assert "Broadcast" in get_lookup_plan(1000)
        assert "Broadcast" not in get_lookup_plan(
            broadcasting.MAX_CATALOG_BYTES // 8 + 1
        )


@pytest.mark.parametrize(
    ("limit", "fits"), [("10MB", True), ("8000b", True), ("7k", False), ("-1", False)]
)
def test_fits_broadcast_threshold_respects_configured_limit(spark, limit, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert broadcasting.fits_broadcast_threshold(spark, 8000) is fits


@pytest.mark.parametrize(
    "join_settings", [{}, NO_AUTO_BROADCAST], ids=["broadcast", "shuffle"]
)
def test_scope_children_does_not_drop_or_duplicate_matching_rows(spark, join_settings):
    parents_df = spark.createDataFrame([(2,), (2,), (5,), (None,)], "id long")
    children_df = spark.createDataFrame(
        [(p,) for p in (1, 2, 2, 3, 5, 6, None)], "parent long"
    )
    with settings(spark, join_settings):
        assert sorted(
            collect_values(scope_children(children_df, "parent", parents_df))
        ) == [2, 2, 5]
        assert scope_children(children_df, "parent", parents_df.limit(0)).isEmpty()


def test_deduplication_keeps_entire_preferred_row(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 5, "a"),
            (1, 2, 4, None),
            (1, 3, None, "c"),
            (2, 4, None, "d"),
            (3, 5, 1, "e"),
        ],
        "key int, id int, mark int, text string",
    )
    complete_df = deduplicate_prefer_complete(df, "key", "mark")
    active_df = deduplicate_prefer_active(df, "key", "mark")
    assert sorted(complete_df.select("id", "text").collect()) == [
        (2, None),
        (4, "d"),
        (5, "e"),
    ]
    assert [r.id for r in active_df.orderBy("key").collect()] == [3, 4, 5]


def test_violations_are_counted_per_rule(spark):
    df = spark.createDataFrame(
        [(1, "🚚" * 3), (2, "abc "), (2, "abcd"), (None, None), (None, "")],
        "id int, plate string",
    )
    constraints = Constraints(
        "id", {"long": MaxLength("plate", 3), "blank": NotNull("plate")}
    )
    counts = {
        row.rule: row.violations for row in check_constraints(df, constraints).collect()
    }
    assert counts == {"null_key": 2, "repeated_key": 2, "long": 2, "blank": 1}


def test_repeat_rows_distributes_replication_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(salting, "COPIES_PER_TASK", 100)
    df = spark.createDataFrame(
        [("hot", 8001), ("full", 100), ("one", 1)], "name string, n long"
    )
    repeated_df = salting.repeat_rows(df, "n")
    assert Counter(collect_values(repeated_df)) == {"hot": 8001, "full": 100, "one": 1}
    assert max(count_rows_per_shuffle_partition(repeated_df)) < 0.2 * 8001


def test_deduplicate_within_batches_reduces_duplicates_without_shuffle(spark):
    deduplicated_df = deduplicate_within_batches(
        spark.range(0, 9000, 1, 2).selectExpr("least(id, 5) AS key"), "key"
    )
    assert sorted(collect_values(deduplicated_df)) == [0, 1, 2, 3, 4, 5, 5]
    assert "Exchange" not in get_final_adaptive_plan(deduplicated_df)


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 100 = 0, 0, id) AS key", "0 AS constant"
    )
    for num_partitions, expected in ((8, 0), (50, 1)):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            hot_keys = salting.find_hot_keys(df, "key", "constant")
        assert (len(hot_keys["key"].hashes), len(hot_keys["constant"].hashes)) == (
            expected,
            1,
        )
