"""Profiling of table relationships: fan-out, orphaned foreign keys and hot keys.

Related tables are unioned and grouped rather than joined. Counts are partially aggregated before
the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.functions.aggregates import conditional_counts, total
from haulview.operators.projection import union_by_name
from haulview.sources.scratch import materialize

# Tracking this many values keeps a sketch's error below 0.1 percent of its input rows.
TRACKED_VALUES = 3000
SKETCH_MERGERS = 64


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Rename each input's columns to ``columns`` and union them, with its name in ``label_col``."""
    return union_by_name(
        df.toDF(*columns).withColumn(label_col, F.lit(name)) for name, df in dfs.items()
    )


def pad_labels(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Add one otherwise null row per label, so grouping by ``label_col`` returns every label."""
    padding = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return union_by_name([df, padding])


def profile_fan_out(
    parent_ids: DataFrame, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of fan-out statistics per relation. Each input is one column of parent ids."""
    labeled_ids = union_with_labels(
        {"_parent": parent_ids, **relations}, "relation", "id"
    )
    relation_filters = {
        name: F.col("relation") == name for name in ("_parent", *relations)
    }
    per_id = labeled_ids.groupBy("id").agg(*conditional_counts(relation_filters))
    is_parent = F.col("_parent") > 0

    def build_stats(relation: str) -> Column:
        child_count = F.when(is_parent, F.col(relation))
        return F.struct(
            F.lit(relation).alias("relation"),
            F.count(child_count).alias("parents"),
            F.count_if(child_count == 0).alias("childless"),
            F.count_if(child_count > 1).alias("with_several"),
            total(child_count).alias("children"),
            total(relation, ~is_parent).alias("orphans"),
            F.avg(child_count).alias("mean_children"),
            F.max(child_count).alias("max_children"),
        )

    return per_id.agg(F.array(*map(build_stats, relations)).alias("all")).select(
        F.inline("all")
    )


def profile_join_loss(links: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count the rows that an inner join would drop for each link.

    A link is a pair of single-column DataFrames: the foreign keys and the ids they reference.
    """
    foreign_keys = union_with_labels(
        {name: values for name, (values, _) in links.items()}, "link", "id"
    )
    target_ids = union_with_labels(
        {name: ids for name, (_, ids) in links.items()}, "link", "id"
    )
    combined = union_by_name(
        [
            foreign_keys.selectExpr("*", "1 AS uses"),
            target_ids.selectExpr("*", "1 AS matches"),
        ]
    )
    per_id = (
        pad_labels(combined, "link", links)
        .groupBy("link", "id")
        .agg(F.count("uses").alias("uses"), F.count("matches").alias("matches"))
    )
    counts = per_id.groupBy("link").agg(
        total("uses").alias("total_rows"),
        total("uses", F.isnull("id")).alias("null_keys"),
        total("uses", F.isnotnull("id") & (F.col("matches") == 0)).alias(
            "unmatched_keys"
        ),
    )
    return counts.withColumn(
        "lost_share", F.expr("try_divide(null_keys + unmatched_keys, total_rows)")
    )


def profile_value_overlaps(
    foreign_keys: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Measure the overlap between foreign keys (``link, value``) and ids (``candidate, value``).

    Returns one row per link and candidate that share a value. Rows are grouped by value once, and
    values with the same candidate set are aggregated before links and candidates are paired.
    """
    combined = union_by_name([foreign_keys, candidate_ids]).where(F.isnotnull("value"))
    value_counts = combined.groupBy("value", "link", "candidate").count()
    per_value = value_counts.groupBy("value").agg(
        F.collect_list(F.when(F.isnotnull("link"), F.struct("link", "count"))).alias(
            "links"
        ),
        F.sort_array(F.collect_list("candidate")).alias("candidates"),
    )
    # Append a null link to every value; its totals give each candidate's cardinality.
    inline_links = (
        "inline(array_append(links, named_struct('link', string(NULL), 'count', 0L)))"
    )
    candidate_sets = materialize(
        per_value.selectExpr("candidates", inline_links)
        .groupBy("link", "candidates")
        .agg(F.count("*").alias("size"), F.sum("count").alias("uses"))
    )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).sum("size", "uses")

    link_totals = sum_counts(candidate_sets, "link").toDF(
        "link", "link_values", "filled_rows"
    )
    pairs = sum_counts(
        candidate_sets.withColumn("candidate", F.explode("candidates")),
        "link",
        "candidate",
    )
    pairs = pairs.toDF("link", "candidate", "shared_values", "matched_rows")
    cardinalities = pairs.where("link IS NULL").selectExpr(
        "candidate", "shared_values AS candidate_ids"
    )
    return (
        pairs.join(link_totals, "link")
        .join(cardinalities, "candidate")
        .selectExpr(
            "link",
            "candidate",
            "link_values",
            "candidate_ids",
            "shared_values",
            "matched_rows / filled_rows AS matched_share",
            "shared_values / (link_values + candidate_ids - shared_values) AS similarity",
        )
    )


def estimate_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Estimate which values make up at least ``min_share`` of each link's non-null rows.

    Returns ``link, key_value, estimated_rows, filled_rows``. Each task emits a fixed-size sketch,
    and sketches are merged in two stages so that no single task has to merge them all.
    """
    df = df.where(F.isnotnull("value"))
    merge_bucket = (F.spark_partition_id() % SKETCH_MERGERS).alias("merger")
    partial_sketches = df.groupBy("link", merge_bucket).agg(
        F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES})").alias("sketch"),
        F.count("*").alias("filled_rows"),
    )
    merged_sketches = partial_sketches.groupBy("link").agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})").alias("sketch"),
        F.sum("filled_rows").alias("filled_rows"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {TRACKED_VALUES})"))
    estimates = merged_sketches.select(
        "link", top_k.alias("key_value", "estimated_rows"), "filled_rows"
    )
    return estimates.where(F.col("estimated_rows") >= F.col("filled_rows") * min_share)
