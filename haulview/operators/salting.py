"""Salting of hot join keys to mitigate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.operators.profiling import estimate_frequent_values

# A key is hot if its row count reaches this fraction of the average partition size.
HOT_LOAD = 0.25

# Bounds on the hot key threshold, as a share of all rows, regardless of the partition count. The
# lower bound matches the sketch's accuracy and limits a column to about a thousand hot keys.
MIN_HOT_SHARE = 0.001
MAX_HOT_SHARE = 0.02

SALTS = 256

# Maximum number of copies of a single row generated by one task.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of a join key, which may include null.

    The skewed side joins on ``one_salt`` and the other side on ``every_salt``. Each pair of
    matching rows is then joined exactly once, regardless of which values are classified as hot.
    """

    hashes: Sequence[int] = ()
    salts: int = SALTS

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def one_salt(self, key: str, row_id: str) -> Column:
        """Return a deterministic salt per row, so a retried task partitions rows the same way."""
        return F.pmod(F.hash(row_id), self._salt_count(key))

    def every_salt(self, key: str) -> Column:
        """Explode each row into one copy per salt of its key."""
        return F.explode(F.sequence(F.lit(0), self._salt_count(key) - 1))

    def _salt_count(self, key: str) -> Column:
        return F.when(_hash_key(key).isin(*self.hashes), self.salts).otherwise(1)


def find_hot_keys(
    rows: DataFrame, *keys: str, salts: int = SALTS, max_share: float = MAX_HOT_SHARE
) -> dict[str, HotKeys]:
    """Find the hot values of each key column in a single scan, using frequency sketches."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(min(HOT_LOAD / num_partitions, max_share), MIN_HOT_SHARE)
    hashes = rows.select(*(_hash_key(key).alias(key) for key in keys))
    hot_hashes = estimate_frequent_values(
        hashes.unpivot([], list(keys), "link", "value"), threshold
    )
    hashes_by_key = dict(
        hot_hashes.groupBy("link").agg(F.collect_list("key_value")).collect()
    )
    return {key: HotKeys(sorted(hashes_by_key.get(key, ())), salts) for key in keys}


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, splitting large counts across tasks."""
    count = F.col(count_col)
    is_large = F.col(count_col) > COPIES_PER_TASK
    chunk_offset = F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK)))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        rows.where(is_large)
        .withColumn("_made_before", chunk_offset)
        .repartition(num_partitions)
        .withColumn(
            count_col, F.least(count - F.col("_made_before"), F.lit(COPIES_PER_TASK))
        )
        .drop("_made_before")
    )
    copies = F.explode(F.array_repeat(F.lit(0), count.cast("int")))
    return (
        rows.where(~is_large)
        .union(chunks)
        .withColumn(count_col, copies)
        .drop(count_col)
    )


def _hash_key(key: str) -> Column:
    # Cast to string so that int and bigint keys that match in the join also hash the same.
    return F.xxhash64(F.col(key).cast("string"))
