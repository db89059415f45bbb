"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.sources.scratch import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``origin, destination, cost, legs`` for each connected pair of distinct nodes.

    ``edges`` has one row per ``origin`` and ``destination``, with a positive ``cost``. Ties on
    cost are broken by the fewest legs.

    A shortest path of more than ``n`` and at most ``2n`` legs is a shortest path of exactly ``n``
    legs followed by one of at most ``n``. Each iteration therefore doubles the maximum path length,
    while extending only the paths that reached the previous maximum.
    """
    paths = materialize(
        edges.where("origin <> destination").withColumn("legs", F.lit(1))
    )
    max_legs = 1
    while not (frontier := paths.where(F.col("legs") == max_legs)).isEmpty():
        prefixes = frontier.selectExpr(
            "origin", "destination AS stop", "cost AS cost_so_far"
        )
        extended = prefixes.join(
            paths.withColumnRenamed("origin", "stop"), "stop"
        ).selectExpr(
            "origin",
            "destination",
            "cost_so_far + cost AS cost",
            f"legs + {max_legs} AS legs",
        )
        candidates = paths.unionByName(extended.where("origin <> destination"))
        min_cost_path = F.min(F.struct("cost", "legs")).alias("path")
        improved = candidates.groupBy("origin", "destination").agg(min_cost_path)
        paths = materialize(improved.select("origin", "destination", "path.*"))
        max_legs *= 2
    return paths
