"""Splitting large groups into segments of consecutive rows for parallel processing.

Boundaries are chosen from a bounded sample, as in a range partitioner. They only determine how
work is distributed and never affect results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulview.functions.json_text import json_text, parse_json_text

SEGMENT = "_segment"

SEGMENTS_PER_PARTITION = 4
MAX_SEGMENTS = 16_384
SAMPLES_PER_SEGMENT = 20


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for a table's large groups. Falsy if no group needs splitting.

    ``place`` is a row's sort key: a hash of its group keys followed by its ordering columns.
    ``cuts`` holds the boundary sort keys in ascending order, as JSON values. Hash collisions are
    harmless: the colliding groups just share boundaries.
    """

    place: Column
    cuts: Sequence[dict]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Segments:
        """Count and sample the rows to find boundaries for each group larger than one segment."""
        sort_key = F.struct(F.xxhash64(F.lit(0), *keys).alias("_group"), *order_by)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = SAMPLES_PER_SEGMENT * min(
            SEGMENTS_PER_PARTITION * num_partitions, MAX_SEGMENTS
        )
        fraction = min(1.0, sample_size / max(df.count(), 1))
        sample = (
            df.select(sort_key.alias("place"))
            .sample(fraction, seed=0)
            .limit(2 * sample_size)
        )
        sorted_sample = sample.agg(
            F.sort_array(F.collect_list("place")).alias("places")
        )

        def is_boundary(candidate: Column, index: Column) -> Column:
            previous_candidate = F.get("places", index - SAMPLES_PER_SEGMENT)
            same_group = previous_candidate["_group"] == candidate["_group"]
            return (index % SAMPLES_PER_SEGMENT == 0) & same_group

        (boundaries_json,) = sorted_sample.select(
            json_text(F.filter("places", is_boundary))
        ).first()
        return cls(sort_key, json.loads(boundaries_json))

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def group(self) -> Column:
        """Return the hash of a row's group keys."""
        return self.place["_group"]

    def is_split(self) -> Column:
        """Return whether a row's group is split into segments."""
        return self.group().isin(
            *sorted({boundary["_group"] for boundary in self.cuts})
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add the ``SEGMENT`` column, which increases within a split group and is null elsewhere.

        This is a binary search with one projection per step, each holding only the boundaries that
        step can probe. A loop in a higher-order function would be shorter, but gets no codegen.
        """
        boundaries_type = ArrayType(df.select(self.place).schema[0].dataType)
        df = df.withColumn(SEGMENT, F.when(self.is_split(), 0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            probes = F.lit(json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]))
            probe = F.get(parse_json_text(probes, boundaries_type), SEGMENT)
            bit_value = F.when(probe <= self.place, 1).otherwise(0)
            df = df.withColumn(SEGMENT, 2 * F.col(SEGMENT) + bit_value)
        return df
