"""Count overlapping time intervals without a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.operators.ordered import position, running_sum, scan_groups


def count_overlaps(
    intervals_df: DataFrame, key: str, row_id: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlap_count``: the number of other intervals with the same key that overlap each row.

    Intervals must start before they end, and adjacent intervals do not overlap. The count is the
    number of intervals starting before this one ends, minus those ended by its start, minus itself.
    Both terms come from one sweep-line pass, so the cost per key is linear in its interval count.
    """
    is_start = F.explode(F.array(F.lit(0), F.lit(1))).alias("_is_start")
    endpoint_time = F.when(F.col("_is_start") == 1, F.col(start_col)).otherwise(
        F.col(end_col)
    )
    endpoints_df = intervals_df.select("*", is_start).withColumn("_at", endpoint_time)
    order_by = ["_at", "_is_start", row_id]
    counts_df = scan_groups(
        endpoints_df, [key], order_by, _seen=position(), _begun=running_sum("_is_start")
    )
    signed_count = F.expr("if(_is_start = 1, -(_seen - _begun), _begun)")
    return counts_df.groupBy(*intervals_df.columns).agg(
        (F.sum(signed_count) - 1).alias("overlap_count")
    )
