"""Connected components under a pairwise predicate within groups, without enumerating all pairs.

Each group is split into tiles of bounded size. Within a tile, members that are already connected
are not compared. A few anchors are replicated to every tile of a group, which connects a large
cluster of duplicates in linear time. Members outside the group's largest component ("strays") are
then compared with all others, tile by tile, so no link is missed and only the strays incur
superlinear work.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    when,
    xxhash64,
)

from meterflow.operators.components import connected_components
from meterflow.operators.hot_keys import salted_join
from meterflow.workspace import ScratchSpace, scratch

TILE_BYTES = 8 * 2**20
TILE_ROWS = 1024
_NUM_ANCHORS = 16

PairPredicate = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
"""Takes a block and returns a function that filters candidate rows to those matching a given row."""


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``block`` into one batch per block."""
    slices, current_key = [], None
    for batch in batches:
        keys, starts = np.unique(batch["block"].to_numpy(), return_index=True)
        for key, start, end in zip(keys, starts, [*starts[1:], len(batch)]):
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch[start:end])
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def _component_roots(block: pa.RecordBatch, predicate: PairPredicate) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component.

    Rows with ``side`` -1 are compared with rows of side 1, and rows of side 0 with each other.
    """
    _, first_indices, component_ids = np.unique(
        block["root"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_indices[component_ids]
    sides = block["side"].to_numpy()
    find_matches = predicate(block)
    is_pending = sides >= 0
    for row in np.flatnonzero(sides <= 0):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = merge_mask[labels[row]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return labels


def _node_priority() -> Column:
    """Return a hash-based priority from 0 to 1. Nodes with the lowest become anchors and roots.

    A node has the same priority in every group, so overlapping groups mostly emit the same links.
    """
    return xxhash64("node", lit("precedence")) / 2.0**64 + 0.5


def _link_within_blocks(
    blocked_members: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return ``(group, node, root)`` for each member connected to an earlier one in its block."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            groups = block["group"].to_numpy()
            nodes = block["node"].to_numpy()
            roots = nodes[_component_roots(block, predicate)]
            if (is_linked := roots != nodes).any():
                columns = [groups[is_linked], nodes[is_linked], roots[is_linked]]
                yield pa.record_batch(columns, ["group", "node", "root"])

    sorted_members = blocked_members.repartition("block").sortWithinPartitions(
        "block", _node_priority(), "node"
    )
    return sorted_members.mapInArrow(
        link_partition, "group bigint, node bigint, root bigint"
    )


def _node_tile_id(num_tiles: Column | str) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _assign_tile_blocks(members: DataFrame) -> DataFrame:
    anchor_tiles = when(col("anchor"), expr("sequence(0L, tiles - 1)"))
    tiled = members.withColumn(
        "tile", explode(anchor_tiles.otherwise(array(_node_tile_id("tiles"))))
    )
    return tiled.withColumns(
        {"block": xxhash64("group", "tile"), "root": col("node"), "side": lit(0)}
    )


def _unresolved_members(
    members: DataFrame, links: DataFrame, workspace: ScratchSpace
) -> DataFrame:
    """Return the members of groups that still have more than one component.

    Each row has the member's ``root``, the root of the group's largest component as ``main``, and
    the number of tiles needed for the other components as ``stray_tiles``.
    """
    roots = links.groupBy("group", "node").agg(F.min("root").alias("root"))
    with_roots = members.select("group", "node", "weight").join(
        roots, ["group", "node"], "left"
    )
    with_roots = workspace.keep(with_roots.withColumn("root", coalesce("root", "node")))
    component_weights = with_roots.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(struct("weight", "root"))["root"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / TILE_BYTES).alias("stray_tiles"),
    )
    return workspace.keep(
        salted_join(
            with_roots.drop("weight"), group_stats.filter("stray_tiles > 0"), ["group"]
        )
    )


def _build_cross_tile_blocks(unresolved: DataFrame) -> DataFrame:
    """Pair each stray tile with itself, later stray tiles and the largest component's tiles."""
    is_stray = col("root") != col("main")
    num_stray_tiles = col("stray_tiles")
    tile = when(is_stray, _node_tile_id(num_stray_tiles)).otherwise(
        num_stray_tiles + _node_tile_id("tiles")
    )
    other_tiles = sequence(
        lit(0), num_stray_tiles - 1 + when(is_stray, col("tiles")).otherwise(0)
    )
    paired = unresolved.withColumn("other", explode(other_tiles))
    block = xxhash64("group", least(tile, "other"), greatest(tile, "other"))
    return paired.withColumns(
        {"block": block, "side": sign(tile - col("other")).cast("int")}
    )


def find_similarity_components(
    members: DataFrame,
    payloads: DataFrame,
    predicate: PairPredicate,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``connected_components`` of all pairs that share a group and satisfy ``predicate``.

    ``members`` has ``group``, ``node`` and ``bytes``, the size of the node's row in ``payloads``.
    The other columns of ``payloads`` are passed to the predicate. Each tile is limited to roughly
    ``tile_rows`` members or ``TILE_BYTES``.
    """
    weighted = members.withColumn(
        "weight", greatest("bytes", lit(TILE_BYTES // tile_rows))
    )
    group_sizes = weighted.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight") / TILE_BYTES).alias("tiles")
    )
    is_anchor = _node_priority() < least(_NUM_ANCHORS / col("size"), 0.5 / col("tiles"))
    with_sizes = salted_join(weighted, group_sizes, ["group"]).withColumn(
        "anchor", is_anchor
    )
    with scratch(members.sparkSession) as workspace:
        with_payloads = workspace.keep(
            with_sizes.drop("size", "bytes").hint("shuffle_hash").join(payloads, "node")
        )
        links = workspace.keep(
            _link_within_blocks(_assign_tile_blocks(with_payloads), predicate)
        )
        multi_tile_members = with_payloads.filter("tiles > 1")
        if not multi_tile_members.isEmpty():
            unresolved = multi_tile_members.join(
                _unresolved_members(multi_tile_members, links, workspace),
                ["group", "node"],
            )
            links = links.union(
                _link_within_blocks(_build_cross_tile_blocks(unresolved), predicate)
            )
        return connected_components(links.select("node", "root"))
