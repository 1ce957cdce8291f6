"""Connected components of a document graph, computed without enumerating all pairs within a component."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import iter_sorted_groups
from starcast.storage.scratch import Scratch

# Approximate maximum number of items in each part of a block. Parts with large items hold fewer.
MAX_PART_ITEMS = 256

# A linker takes a batch of items and their labels, and assigns connected items their minimum label.
Linker = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

_TILE_KEYS = ("block", "first_part", "second_part")


def merge_labels(labels: np.ndarray, linked: np.ndarray) -> None:
    """Merge the components of the ``linked`` items in place, assigning all members the minimum label."""
    linked_labels = labels[linked]
    min_label = linked_labels.min()
    if linked_labels.max() > min_label:
        labels[np.isin(labels, linked_labels)] = min_label


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each document to the smallest id in its component, as ``component_id``. Component roots are omitted.

    ``edges`` also has ``doc_id`` and ``component_id``, with the larger id first. Each iteration moves a document's
    edges to its parent (smallest neighbour) and points the document at its grandparent, which halves long paths.
    """
    edges = scratch.store(edges.distinct())
    while True:
        parents = edges.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        # Materialise the parents so that Spark can apply skew join handling to high-degree documents.
        parents = scratch.store(parents)
        next_hops = parents.select(
            col("doc_id").alias("component_id"), col("parent").alias("onward")
        )
        is_parent_edge = col("component_id") == col("parent")
        endpoints = when(is_parent_edge, col("doc_id")).otherwise(
            col("parent")
        ), coalesce("onward", "component_id")
        observation = Observation()
        edges = scratch.store(
            edges.join(parents, "doc_id")
            .join(next_hops, "component_id", "left")
            .groupBy(
                greatest(*endpoints).alias("doc_id"),
                least(*endpoints).alias("component_id"),
            )
            .agg(bool_or(~is_parent_edge | col("onward").isNotNull()).alias("moved"))
            .filter(col("doc_id") != col("component_id"))
            .observe(observation, count_if("moved").alias("n_moved"))
            .drop("moved")
        )
        if not observation.get["n_moved"]:
            return edges


def _link_tiles(tiles: DataFrame, items: DataFrame, linker: Linker) -> DataFrame:
    """Run ``linker`` on each tile and return edges between merged labels. A tile emits fewer edges than items."""

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for tile in iter_sorted_groups(batches, _TILE_KEYS):
            labels = tile["label"].to_numpy()
            new_labels = linker(tile, labels.copy())
            edges.update(
                zip(
                    labels[new_labels < labels].tolist(),
                    new_labels[new_labels < labels].tolist(),
                )
            )
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["doc_id", "component_id"])

    tile_items = tiles.select(*_TILE_KEYS, "doc_id", "label").join(items, "doc_id")
    sorted_items = tile_items.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "doc_id"
    )
    return sorted_items.mapInArrow(link_partition, "doc_id bigint, component_id bigint")


def _hash_part_id(n_parts: Column, salt: Column) -> Column:
    return pmod(xxhash64("block", "doc_id", salt), n_parts)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small block, and hash-partition oversized blocks with two salts so their tiles overlap."""
    n_parts = col("n_parts")
    salt = col("first_part")
    return (
        members.withColumn(
            "first_part", explode(sequence(lit(1), least(n_parts, lit(2))))
        )
        .withColumn("second_part", _hash_part_id(n_parts, salt))
        .withColumn("label", col("doc_id"))
    )


def _build_remaining_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build two-part tiles that cover every pair in a block, except pairs within its largest component."""
    sizes = members.groupBy("block", "label").agg(F.sum("share").alias("share"))
    blocks = sizes.groupBy("block").agg(
        max_by("label", struct("share", "label")).alias("largest"),
        ceil(F.max("share")).alias("n_inside"),
        ceil(F.sum("share") - F.max("share")).alias("n_outside"),
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    in_largest = col("label") == col("largest")
    part_id = when(in_largest, n_outside + _hash_part_id(n_inside, lit(0))).otherwise(
        _hash_part_id(n_outside, lit(0))
    )
    n_partners = when(in_largest, n_outside).otherwise(n_outside + n_inside)
    return (
        members.join(scratch.store(blocks.filter(n_outside > 0)), "block")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {
                "first_part": least(part_id, "partner"),
                "second_part": greatest(part_id, "partner"),
            }
        )
    )


def connected_components_by_key(
    keys: DataFrame, items: DataFrame, linker: Linker, scratch: Scratch
) -> DataFrame:
    """Compute :func:`connected_components` over the edges ``linker`` finds, covering all pairs that share a key.

    ``keys`` has the blocking ``key``, ``doc_id`` and ``share``, the fraction of a task's memory the item uses.
    ``items`` has ``doc_id`` and any columns ``linker`` needs. Keys with the same minimum ``doc_id`` form one block,
    so an item is shuffled a few times rather than once per key.

    Each tile holds at most two size-bounded parts of a block. The first pass connects most of an oversized block
    in linear time. The second compares the items still outside its largest component against the whole block.
    """
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("block"), count("*").alias("n_items")
    )
    share = greatest(least("share", lit(1.0)), lit(1 / MAX_PART_ITEMS)).alias("share")
    members = keys.join(
        scratch.store(key_stats.filter(col("n_items") > 1)), "key"
    ).select("block", "doc_id", share)
    members = scratch.store(members.distinct())
    blocks = scratch.store(
        members.groupBy("block").agg(ceil(F.sum("share")).alias("n_parts"))
    )
    components = connected_components(
        _link_tiles(_build_initial_tiles(members.join(blocks, "block")), items, linker),
        scratch,
    )

    oversized_blocks = blocks.filter(col("n_parts") > 1)
    if oversized_blocks.isEmpty():
        return components
    labelled = members.join(oversized_blocks, "block", "left_semi").join(
        components, "doc_id", "left"
    )
    labelled = scratch.store(
        labelled.withColumn("label", coalesce("component_id", "doc_id"))
    )
    new_edges = scratch.store(
        _link_tiles(_build_remaining_tiles(labelled, scratch), items, linker)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges), scratch)
    )
