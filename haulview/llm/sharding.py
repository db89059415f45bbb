"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking its next free slot. A document is assigned to the shard of the
slot its id hashes to. Shards are balanced, and adding or removing one moves few other documents.

The table depends only on the shard names and has a bounded size, so it is broadcast. Documents are
processed with built-in functions only, and are not shuffled until they are written.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.llm.documents import unique_column_name, text_or_empty
from haulview.sources.scratch import write_table

# Assignments are only comparable at the same table size. 100 slots per shard limits skew to 1%.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**20


def shard_names(count: int) -> list[str]:
    """Generate ``count`` shard names. Existing names stay the same when the count increases."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_slot_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The order of ``shards`` does not matter."""
    if not 1 < size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime up to {MAX_TABLE_SIZE}, got {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"expected between 1 and {size} shards with different names")

    slot_to_shard: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(shard, _preferences(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def lookup_table(
    spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Build a DataFrame with one ``slot, shard`` row per slot."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    assignments = F.split(
        F.lit(
            ",".join(shard_indices[shard] for shard in build_slot_table(shards, size))
        ),
        ",",
    )
    slots = spark.range(0, 1, 1, 1).select(
        F.posexplode(assignments).alias("slot", "number")
    )
    return slots.select(
        "slot", F.get(F.lit(list(shards)), F.expr("int(number)")).alias("shard")
    )


def assign_shards(
    docs: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to the documents.

    The shard key is the document id, so identical texts and documents from one source are spread
    evenly, while duplicate rows go to the same shard. Rows with a null id are sharded by text.
    """
    temp_col = unique_column_name(docs, "_placement")
    lookup = lookup_table(docs.sparkSession, shards, size).select(
        F.struct("*").alias(temp_col)
    )
    placement = F.col(temp_col)
    joined = docs.join(
        F.broadcast(lookup), F.pmod(_hash(), F.lit(size)) == placement.slot, "left"
    )
    return joined.withColumns({"slot": placement.slot, "shard": placement.shard}).drop(
        temp_col
    )


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Write Parquet partitioned by shard to a new path, and return the written rows.

    Each file is sorted by hash, giving a pseudorandom order. Large shards are split across tasks.
    """
    rebalanced = assign_shards(docs, shards, size).hint("rebalance", "shard")
    return write_table(rebalanced.sortWithinPartitions("shard", _hash()), path, "shard")


def _hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text_or_empty()))


def _preferences(shard: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. The size is prime, so any step visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    step = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
