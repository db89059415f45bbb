"""Partial, map-side deduplication without a shuffle."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulview.functions.shipping import shipped_with_tasks


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch of a few thousand consecutive rows.

    Spark does this before the shuffle when deduplicating a static DataFrame, but not a stream.
    """
    return df.mapInArrow(partial(_keep_first_per_key, key), df.schema)


@shipped_with_tasks
def _keep_first_per_key(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), batch[key]))
