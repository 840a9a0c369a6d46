"""Detect near duplicates using similarity sketches, LSH banding and exact Jaccard verification.

Candidate pairs are never materialised. Documents with identical shingle sets collapse into one
*node*. Nodes that share a bucket are grouped into *tiles* of bounded size, where a task compares
their full sets and returns only a spanning forest:

1. Each node is compared with the smallest node id in its buckets, which connects a group of any
   size at linear cost.
2. Buckets that still span multiple components are compared exhaustively, skipping only the
   comparisons that provably cannot merge two components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from chainsift.functions.draws import SEED, random_int
from chainsift.graph.connectivity import connected_components
from chainsift.llm.documents import join_on_row_key, row_key, unique_column_name
from chainsift.llm.portions import map_texts
from chainsift.llm.sketches import ShingleSets
from chainsift.plans.joins import HotKeys, grid_join, lookup, sift, with_group_totals
from chainsift.plans.lineage import materialise, pin_measured, pinned_result, row_count

# Minimum weight of a node, in shingles. A block holds about ``block_nodes`` times this many.
_NODE_SHINGLES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. A pair with similarity s shares no bucket with probability
    ``(1 - s**band_rows)**bands``, or three in a million at s = 0.8 with the defaults.
    ``block_nodes`` limits the work per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_nodes: int = 512

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the shingle count, shingle set digest and LSH buckets of each text."""
        shingle_sets = ShingleSets.of(texts, self.shingle_words)
        band_keys = shingle_sets.band_keys(self.bands, self.band_rows)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * self.bands, band_keys.ravel()
        )
        columns = [
            pa.array(shingle_sets.sizes),
            pa.array(shingle_sets.digests()),
            buckets,
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    def forest(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over a tile's exact connected components."""
        nodes = tile["node"].to_numpy()
        shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), self.shingle_words)
        labels = shingle_sets.components(self.percent)
        roots = nodes.copy()
        np.minimum.at(roots, labels, nodes)
        return pa.table({"src": nodes, "dst": roots[labels]}).filter(
            nodes != roots[labels]
        )

    def holders(self, tile: pa.Table) -> pa.Table:
        """Return each distinct shingle in a tile with its ``node``, which is null if it is shared."""
        shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), self.shingle_words)
        shingles, first_indices, counts = np.unique(
            shingle_sets.hashes, return_index=True, return_counts=True
        )
        nodes = pa.array(
            tile["node"].to_numpy()[shingle_sets.owners[first_indices]], mask=counts > 1
        )
        group = pa.repeat(tile["group"][0], len(nodes))
        return pa.table(
            {"group": group, "shingle": shingles.view(np.int64), "node": nodes}
        )

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of nodes needs."""
        total_weight = F.sum(greatest("n_shingles", lit(_NODE_SHINGLES)))
        return ceil(total_weight / (self.block_nodes * _NODE_SHINGLES)).alias("blocks")


def _assign_blocks(
    nodes: DataFrame, group_col: str, similarity: SimilarityConfig
) -> DataFrame:
    with_block_counts = with_group_totals(
        materialise(nodes), group_col, similarity.blocks()
    )
    return with_block_counts.withColumn("tile", random_int(col("blocks"), SEED, "node"))


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts_by_tile = (
        tiles.select("group", "tile", "node")
        .join(texts, "node")
        .groupBy("group", "tile")
    )
    return texts_by_tile.applyInArrow(
        lambda tile: similarity.forest(tile), "src long, dst long"
    )


def _filter_candidates(
    large_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the nodes that share enough shingles with the rest of their group to possibly match.

    The smaller set in a matching pair must meet a higher overlap bound; nodes that meet it are
    flagged ``is_anchor``.
    """
    unshared_counts = (
        large_groups.select("group", "tile", "node")
        .join(texts, "node")
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: similarity.holders(tile), "group long, shingle long, node long"
        )
        .groupBy("group", "shingle")
        .agg(when(count(lit(1)) == 1, F.max("node")).alias("node"))
        .groupBy("group", "node")
        .count()
    )
    size = col("n_shingles")
    percent = similarity.percent
    overlap = size - coalesce("count", lit(0))
    candidates = large_groups.join(unshared_counts, ["group", "node"], "left").filter(
        100 * overlap >= percent * size
    )
    return candidates.withColumn(
        "is_anchor", (100 + percent) * overlap >= 2 * percent * size
    )


def _tile_large_groups(
    large_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split multi-block groups into block-pair tiles, skipping pairs within the largest component."""
    component_sizes = large_groups.groupBy("group", "component").count()
    main_components = component_sizes.groupBy("group").agg(
        max_by("component", "count").alias("main")
    )
    is_main = (col("component") == col("main")).alias("is_main")
    nodes = lookup(
        materialise(_filter_candidates(large_groups, texts, similarity)),
        main_components,
        "group",
    ).select("node", "n_shingles", struct("group", is_main, "is_anchor").alias("kind"))
    block = struct("kind.is_main", "kind.is_anchor", "tile").alias("block")
    node_blocks = materialise(
        _assign_blocks(nodes, "kind", similarity).select("node", "kind.group", block)
    )
    blocks = materialise(node_blocks.select("group", "block").distinct())
    block_pairs = grid_join(
        blocks.filter("NOT block.is_main"), blocks.toDF("group", "other"), "group"
    )
    tile_blocks = block_pairs.filter(
        "block <= other AND (block.is_anchor OR other.is_anchor)"
    ).select(
        "group",
        xxhash64("block", "other").alias("tile"),
        explode(array_distinct(array("block", "other"))).alias("block"),
    )
    return tile_blocks.join(node_blocks, ["group", "block"]).select(
        "group", "tile", "node"
    )


def _find_unresolved_nodes(
    bucket_members: DataFrame, initial_tiles: DataFrame, components: DataFrame
) -> DataFrame:
    """Return nodes in buckets spanning multiple components and tiles, grouped by minimum component."""
    assignments = initial_tiles.join(components, "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        xxhash64("group", "tile").alias("home"),
    )
    assigned_members = materialise(
        bucket_members.drop("leader").join(assignments, "node")
    )
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("home") < F.max("home")
    )
    group = when(is_unresolved, F.min("component"))
    size = count(lit(1))
    buckets = materialise(
        assigned_members.groupBy("bucket")
        .agg(group.alias("group"), size.alias("size"))
        .dropna()
    )
    unresolved = lookup(
        assigned_members, buckets, "bucket", hot=HotKeys(buckets.drop("group"))
    )
    return unresolved.select("group", "node", "component", "n_shingles").distinct()


@pinned_result
def _find_components(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a near duplicate."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    aggregates = count(lit(1)).alias("size"), F.min("node").alias("leader")
    buckets = materialise(
        node_buckets.groupBy("bucket").agg(*aggregates).filter("size > 1")
    )
    collisions = lookup(
        node_buckets, buckets, "bucket", hot=HotKeys(buckets.drop("leader"))
    )
    bucket_members = materialise(collisions.drop("size"))
    node_groups = bucket_members.groupBy("node", "n_shingles").agg(
        F.min("leader").alias("group")
    )
    initial_tiles = materialise(
        _assign_blocks(node_groups, "group", similarity).select("group", "tile", "node")
    )
    candidate_keys = materialise(
        nodes.join(initial_tiles, "node", "semi").select("key", "node")
    )
    candidate_docs = sift(
        documents.select(row_key(), "text"), candidate_keys, "key"
    ).dropDuplicates(["key"])
    texts = materialise(
        candidate_docs.join(candidate_keys, "key").select("node", "text")
    )

    with_leaders = initial_tiles.union(
        initial_tiles.withColumn("node", col("group"))
    ).distinct()
    components = connected_components(_links(with_leaders, texts, similarity))

    unresolved = materialise(
        _find_unresolved_nodes(bucket_members, initial_tiles, components)
    )
    if not row_count(unresolved):
        return components
    groups, metrics = pin_measured(
        _assign_blocks(unresolved, "group", similarity), size=F.max("blocks")
    )
    tiles = groups.filter("blocks = 1").select("group", "tile", "node")
    if metrics["size"] > 1:
        tiles = tiles.union(
            _tile_large_groups(groups.filter("blocks > 1"), texts, similarity)
        )
    return connected_components(_links(tiles, texts, similarity).union(components))


@pinned_result
def _assign_canonical_keys(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``survivor``, the smallest key in its group."""
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = map_texts(documents.sparkSession, similarity.sketch, sketch_schema).alias(
        "sketch"
    )
    sketches = materialise(
        documents.select(row_key(), sketch).select("key", "sketch.*")
    )
    nodes = materialise(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*map(expr, ["min(key) key", "count(1) copies", "first(buckets) buckets"]))
        .withColumn("node", monotonically_increasing_id())
    )
    with_components = nodes.join(
        _find_components(documents, nodes, similarity), "node", "left"
    )
    duplicates = with_components.filter("copies > 1 OR component IS NOT NULL").select(
        "digest", "copies", "key", coalesce("component", "node").alias("component")
    )
    with_canonical_key = with_group_totals(
        materialise(duplicates), "component", F.min("key").alias("survivor")
    )
    groups = materialise(with_canonical_key.select("digest", "copies", "survivor"))
    hot_keys = HotKeys(groups.drop("survivor"))
    joined = lookup(
        sketches.drop("buckets"), groups, "digest", "left", ["key"], hot_keys
    )
    return joined.select(
        "key", "n_shingles", coalesce("survivor", "key").alias("survivor")
    )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected
    component) and ``kept`` (whether that id is the row's own).

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get the
    same result. Null ids sort first.
    """
    doc_id = col("key.doc_id")
    component_id = col("survivor.doc_id")
    result_cols = component_id.alias("component_id"), doc_id.eqNullSafe(
        component_id
    ).alias("kept")
    return _assign_canonical_keys(documents, similarity).select(
        doc_id, "n_shingles", *result_cols
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicate_groups` group."""
    temp_col = unique_column_name(documents, "copies")
    grouped = (
        _assign_canonical_keys(documents, similarity)
        .filter("key = survivor")
        .groupBy("key")
    )
    canonical_keys, metrics = pin_measured(
        grouped.agg(count(lit(1)).alias(temp_col)), most=F.max(temp_col)
    )
    deduplicated = join_on_row_key(documents, canonical_keys, "inner")
    if (metrics["most"] or 1) > 1:
        deduplicated = deduplicated.withColumn(temp_col, row_key()).dropDuplicates(
            [temp_col]
        )
    return deduplicated.drop(temp_col)
