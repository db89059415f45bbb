"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each band of a node's signature assigns it to a bucket. Nodes that share buckets are candidates.
3. Each node is verified together with its hub, the most central node in its buckets. This resolves
   a cluster of near duplicates of any size in linear time.
4. Buckets that still span several components are verified exhaustively, so no edge is lost. In
   large ones, a count filter first prunes nodes with too many unique shingles to match each other,
   such as pages that fill the same template with different content.

Verification always compares full sets. It runs on tiles of bounded size, so a large bucket is
distributed over many tasks, and each tile emits one edge per node rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    parent_indices_from_offsets,
    struct_array,
)
from haulview.llm.documents import row_key, text_or_empty
from haulview.llm.minhash import CirculantMinHash, ShingleSets, band_keys, bands_needed
from haulview.llm.tasks import map_batches, apply_iterator_udf
from haulview.operators.components import connected_components
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import Store, Workspace, materialize

# Every text counts as at least this fraction of a block, which bounds the nodes per tile.
_MIN_BLOCK_FRACTION = 1 / 512

# Above this many probe blocks, counting shingles is cheaper than comparing blocks.
_FEW_PROBE_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    The band count is chosen so that such a pair collides in at least ``agreeing_bands`` bands, with
    a false negative rate of at most ``max_miss`` at the threshold. ``block_shingles`` only controls
    the size of the verification blocks.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 4
    agreeing_bands: int = 6
    max_miss: float = 1e-6
    block_shingles: int = 2**17

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(vars(self).values()) <= 0:
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return bands_needed(
            self.percent / 100, self.band_size, self.agreeing_bands, self.max_miss
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return only ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the document
    with that id. A text that is null or has no words has no shingles and matches nothing. A row
    with a null id is matched on its text like any other, but is kept only if every id in its
    component is null.
    """
    return _build_groups(docs, similarity or SimilarityConfig()).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, unchanged. Duplicate rows appear once."""
    kept_keys = (
        _build_groups(docs, similarity or SimilarityConfig())
        .where("kept")
        .select("key")
        .distinct()
    )
    distinct_docs = docs.select(
        row_key(), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return distinct_docs.join(kept_keys, "key", "left_semi").select("document.*")


def _build_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_iterator_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, set_id binary, buckets array<long>",
        text_or_empty(),
    )
    with Workspace(docs.sparkSession) as workspace:
        store = workspace.materialize
        sketches = store(docs.select(row_key(), sketch.alias("s")).select("key", "s.*"))
        distinct_sets = (
            sketches.where("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(
                *(F.any_value(c).alias(c) for c in ("key", "buckets")),
                _min_id("key.doc_id"),
            )
        )
        nodes = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
        components = _find_components(docs, nodes, similarity, workspace)

        matched_nodes = store(
            nodes.select("node", "set_id", "least_id").join(components, "node")
        )
        component_min_ids = matched_nodes.groupBy("component").agg(_min_id("least_id"))
        node_min_ids = join_many_to_one(
            matched_nodes.drop("least_id"),
            component_min_ids,
            "component",
            row_id="node",
        )
        set_min_ids = (
            nodes.select("set_id", "least_id")
            .union(node_min_ids.select("set_id", "least_id"))
            .groupBy("set_id")
            .agg(_min_id("least_id"))
        )
        doc_sets = sketches.select("key", "key.doc_id", "n_shingles", "set_id")
        assignments = join_many_to_one(doc_sets, set_min_ids, "set_id", row_id="doc_id")
        component_id = F.coalesce("least_id", "doc_id")
        is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
        return materialize(
            assignments.select(
                "key", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def _min_id(ids: str) -> Column:
    return F.min(ids).alias("least_id")


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node, component`` for every node with a verified edge."""
    store = workspace.materialize
    members = _bucket_members(nodes, similarity, workspace)
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    keyed_docs = docs.select(row_key(), text_or_empty())
    texts = store(
        join_many_to_one(keyed_docs, candidates, "key", "inner").dropDuplicates(
            ["node"]
        )
    )
    block_fraction = F.greatest(
        F.col("n_shingles") / similarity.block_shingles, F.lit(_MIN_BLOCK_FRACTION)
    )
    sizes = nodes.select("node", "n_shingles", block_fraction.alias("share"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = join_many_to_one(tiles, texts, "node", "inner")
        grouped = tile_texts.groupBy("tile").agg(
            F.collect_list(F.struct("node", "text")).alias("nodes")
        )
        return map_batches(
            grouped.select("nodes"),
            partial(_verify_candidates, similarity),
            "a long, b long",
        )

    hub_components = connected_components(
        find_edges(_hub_tiles(members, sizes, workspace))
    )
    units = store(
        _unresolved_units(members, hub_components, workspace).join(sizes, "node")
    )
    large_unit_ids = (
        _block_counts(units)
        .where(F.col("probe_blocks") > _FEW_PROBE_BLOCKS)
        .select("unit")
    )
    if not large_unit_ids.isEmpty():
        large_units = store(
            join_many_to_one(units, large_unit_ids, "unit", "left_semi")
        )
        small_units = join_many_to_one(units, large_unit_ids, "unit", "left_anti")
        units = store(
            small_units.unionByName(narrow_units(large_units, texts, similarity, store))
        )
    return connected_components(
        hub_components.union(find_edges(_unresolved_tiles(units)))
    )


def _bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return ``bucket, node, hub`` such that every candidate pair shares at least one bucket.

    This is prefix filtering. Candidates share at least ``agreeing_bands`` buckets, and all nodes
    sort their buckets the same way, so each can skip its ``agreeing_bands - 1`` largest without
    losing a candidate. Those are the skewed buckets caused by common lines and passages.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().where("count > 1")
    shared_buckets = (
        join_many_to_one(node_buckets, bucket_sizes, "bucket", "inner")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket")), asc=False).alias(
                "buckets"
            ),
            F.sum("count").alias("centrality"),
        )
    )
    retained_buckets = F.slice(
        "buckets.bucket", similarity.agreeing_bands, similarity.bands
    )
    members = workspace.materialize(
        shared_buckets.select(
            "node", "centrality", F.explode(retained_buckets).alias("bucket")
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("hub"), F.count("*").alias("count")
    )
    with_hubs = join_many_to_one(members, hubs.where("count > 1"), "bucket", "inner")
    return workspace.materialize(with_hubs.select("bucket", "node", "hub"))


def _hub_tiles(members: DataFrame, sizes: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each node to its most central hub and return ``tile, node``.

    Each tile holds a hub and one block of the nodes assigned to it.
    """
    best_hubs = (
        members.groupBy("node")
        .agg(F.max("hub")["node"].alias("hub"))
        .where("node <> hub")
    )
    hub_members = workspace.materialize(best_hubs.join(sizes, "node"))
    block_counts = hub_members.groupBy("hub").agg(
        F.ceil(F.sum("share")).alias("blocks")
    )
    tile = F.struct("hub", _node_block_id(F.col("blocks"))).alias("tile")
    with_blocks = join_many_to_one(hub_members, block_counts, "hub")
    return with_blocks.select(
        tile, F.explode(F.array("node", "hub")).alias("node")
    ).distinct()


def _unresolved_units(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``unit, node, probe`` such that a bucket's unconnected nodes share a work unit.

    Unresolved buckets with connected hubs mostly hold the same nodes, so they are merged into one
    unit. Probes are the nodes not connected to those hubs; every missing edge has one at an end.
    """
    labelled = workspace.materialize(
        members.join(components, "node", "left").select(
            "bucket", "node", "hub", F.coalesce("component", "node").alias("component")
        )
    )
    buckets = labelled.groupBy("bucket").agg(
        F.expr("max(if(node = hub.node, component, NULL)) AS unit"),
        F.expr("min(component) <> max(component) AS is_open"),
    )
    unresolved = join_many_to_one(labelled, buckets.where("is_open"), "bucket", "inner")
    return unresolved.selectExpr(
        "unit", "node", "component <> unit AS probe"
    ).distinct()


def narrow_units(
    units: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store = materialize,
) -> DataFrame:
    """Prune nodes and probes from the units without losing any edge or generating any pairs.

    A shingle unique to one node is in no intersection, so the more of them a node has, the smaller
    its largest possible match. The smaller node of any edge must therefore be able to match a node
    of its own size. Nodes for which even the smallest such node is too large are dropped, and the
    nodes that can match their own size become the probes if that reduces the probe volume.
    """
    unit_texts = texts.join(units, "node", "left_semi").select("node", "text")
    shingle_owners = map_batches(
        unit_texts,
        partial(_find_unique_shingle_owners, similarity),
        "shingle long, node long",
    )
    unique_owners = shingle_owners.groupBy("shingle").agg(
        F.expr("if(count(*) = 1, max(node), NULL) AS node")
    )
    unique_counts = (
        unique_owners.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )

    percent = similarity.percent
    max_match_size = (
        f"(100 * n_shingles - {100 + percent} * coalesce(own, 0)) div {percent}"
    )
    with_bounds = store(
        units.join(unique_counts, "node", "left").withColumn(
            "largest", F.expr(max_match_size)
        )
    )
    can_match_own_size = F.col("n_shingles") <= F.col("largest")
    min_sizes = (
        with_bounds.where(can_match_own_size)
        .groupBy("unit")
        .agg(F.min("n_shingles").alias("least"))
    )
    candidates = store(
        join_many_to_one(with_bounds, min_sizes, "unit", "inner").where(
            "least <= largest"
        )
    )

    saving = F.sum(
        (F.col("probe").cast("int") - can_match_own_size.cast("int")) * F.col("share")
    )
    unit_savings = candidates.groupBy("unit").agg(saving.alias("saving"))
    is_probe = F.when(F.col("saving") > 0, can_match_own_size).otherwise(F.col("probe"))
    return (
        join_many_to_one(candidates, unit_savings, "unit")
        .withColumn("probe", is_probe)
        .select(units.columns)
    )


def _block_counts(units: DataFrame) -> DataFrame:
    """Count blocks per unit, with at least one non-probe block for the probes to pair with."""
    return units.groupBy("unit").agg(
        F.expr("ceil(sum(if(probe, share, 0))) AS probe_blocks"),
        F.expr("greatest(ceil(sum(if(probe, 0, share))), 1) AS other_blocks"),
    )


def _unresolved_tiles(units: DataFrame) -> DataFrame:
    """Return ``tile, node`` such that each probe shares a tile with every node in its unit.

    A unit's nodes are partitioned into blocks, probe blocks first. Each probe block forms a tile
    with every other block; two non-probe blocks are never paired.
    """
    block_counts = _block_counts(units).where("probe_blocks > 0")
    is_probe, probe_blocks, other_blocks = map(
        F.col, ("probe", "probe_blocks", "other_blocks")
    )
    block_id = F.when(is_probe, _node_block_id(probe_blocks))
    block_pairs = join_many_to_one(units, block_counts, "unit", "inner").select(
        "unit",
        "node",
        block_id.otherwise(probe_blocks + _node_block_id(other_blocks)).alias("own"),
        F.expr(
            "explode(sequence(0, probe_blocks + if(probe, other_blocks, 0) - 1)) AS partner"
        ),
    )
    tile = "struct(unit, least(own, partner), greatest(own, partner)) AS tile"
    return block_pairs.where("own <> partner").selectExpr(tile, "node")


def _node_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.Array]
) -> Iterator[pa.StructArray]:
    num_bands = similarity.bands
    minhash = CirculantMinHash(num_bands * similarity.band_size)
    for texts in batches:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        row_offsets = np.arange(len(texts) + 1)
        yield struct_array(
            n_shingles=sets.sizes,
            set_id=binary_array(16 * row_offsets, sets.digests()),
            buckets=list_array(
                num_bands * row_offsets,
                band_keys(minhash.signatures(sets), num_bands).ravel(),
            ),
        )


def _find_unique_shingle_owners(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each distinct shingle in a batch to the node that contains it, or null if several do."""
    for batch in batches:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        shingles, first_indices, counts = np.unique(
            sets.hashes, return_index=True, return_counts=True
        )
        nodes = batch["node"].take(
            pa.array(
                parent_indices_from_offsets(sets.offsets)[first_indices],
                mask=counts > 1,
            )
        )
        yield pa.record_batch({"shingle": shingles.view(np.int64), "node": nodes})


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile and emit an edge from every node to its component's first node there."""
    for batch in batches:
        tile_offsets, members = flatten_lists(batch["nodes"])
        all_sets = ShingleSets.of(members.field("text"), similarity.shingle_words)
        roots = np.arange(len(members))
        for start, stop in pairwise(tile_offsets):
            sets = all_sets.part(start, stop)
            intersection_sizes = sets.overlaps()
            union_sizes = np.add.outer(sets.sizes, sets.sizes) - intersection_sizes
            roots[start:stop] = start + _component_roots(
                100 * intersection_sizes >= similarity.percent * union_sizes
            )
        nodes = members.field("node")
        yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots
