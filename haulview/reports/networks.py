"""Connected-component reports: fleet ownership networks and groups of linked requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.functions.aggregates import total
from haulview.operators.components import with_component_totals
from haulview.operators.joins import Lookup, join_rollups, enrich, join_many_to_one
from haulview.operators.projection import union_by_name
from haulview.sources.tables import Source, open_source

MOVEMENT_LINKS = ("booking_id", "load_id", "trip_id")


def ownership_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Group people into connected components, linking each vehicle or trailer's owner and holder."""
    tables = open_source(spark, source)
    people = tables["people"]
    units = enrich(
        union_by_name(tables[name] for name in ("vehicles", "trailers")),
        Lookup(people, "owner_id", owner="id"),
        Lookup(people, "holder_id", holder="id"),
    )
    # Owner and holder share a component, so attributing the unit to either counts it exactly once.
    unit_counts = units.groupBy(
        F.coalesce("owner", "holder").alias("person_id")
    ).count()
    return with_component_totals(
        join_rollups(
            people.selectExpr("id AS person_id"), "person_id", "person_id", unit_counts
        ),
        "person_id",
        units,
        F.min("person_id").alias("network_id"),
        F.count("*").alias("network_people"),
        total("count").alias("network_units"),
    )


def linked_request_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group requests into connected components linked by shared bookings, loads or trips."""
    requests = open_source(spark, source)["requests"].withColumnRenamed(
        "id", "request_id"
    )

    def build_edges(key_col: str) -> DataFrame:
        """Link requests sharing a key to their minimum request id, avoiding all-pairs edges."""
        members = requests.select("request_id", key_col).where(F.isnotnull(key_col))
        groups = members.groupBy(key_col).agg(
            F.min("request_id").alias("first"), F.count("*").alias("n")
        )
        edges = join_many_to_one(
            members, groups.where("n > 1"), key_col, "inner", "request_id"
        )
        return edges.select("request_id", "first")

    return with_component_totals(
        requests.select("request_id", "load_weight"),
        "request_id",
        union_by_name(map(build_edges, MOVEMENT_LINKS)),
        F.min("request_id").alias("group_id"),
        F.count("*").alias("group_requests"),
        total("load_weight").alias("group_weight"),
    )
