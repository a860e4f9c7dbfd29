"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents are first assigned round-robin. In each pass, they propose a move to the shard with
most of their neighbours, and quotas between shards determine which moves are applied. Unlinked
documents then fill the remaining capacity.

The edges of high-degree nodes are salted once, and each pass replicates their labels per salt.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from meterflow.llm.arrays import (
    SPLIT_AT_SPACE,
    Ragged,
    unique_per_row,
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
    hash_words,
)
from meterflow.llm.columns import pack_row, unpack_row
from meterflow.llm.skew import hash_range_bucket
from meterflow.operators.components import connected_components
from meterflow.operators.hot_keys import (
    hot_key_salt_counts,
    salted_join,
    salt_bucket_count,
)
from meterflow.operators.offsets import exclusive_running_sum, with_offset
from meterflow.workspace import ScratchSpace, materialize, scratch

_PASSAGE_WORDS = 51
_FINGERPRINT_WORDS = 32


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each document whose text occurs more than once to the smallest id with that text."""
    digests = materialize(
        docs.filter("text IS NOT NULL").selectExpr("doc_id", "md5(text) digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return salted_join(digests, groups.filter("n > 1"), ["digest"]).select(
        "doc_id", "first"
    )


def _winnow_fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's distinct fingerprints: the minimum shingle hash of each passage.

    The hash depends only on the passage, so all texts containing that passage share it. Based on
    Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
    """
    words = hash_words(texts, SPLIT_AT_SPACE)
    shingles = hash_shingles(words, _FINGERPRINT_WORDS)
    min_hashes = shingles.values.copy()
    for step in range(1, _PASSAGE_WORDS - _FINGERPRINT_WORDS + 1):
        np.minimum(min_hashes[:-step], shingles.values[step:], out=min_hashes[:-step])
    passage_counts = np.maximum(words.lengths() - _PASSAGE_WORDS + 1, 0)
    fingerprints = unique_per_row(
        Ragged(
            min_hashes[concat_ranges(shingles.offsets[:-1], passage_counts)],
            lengths_to_offsets(passage_counts),
        )
    )
    return pa.ListArray.from_arrays(
        fingerprints.offsets.astype(np.int32), fingerprints.values.view(np.int64)
    )


def _fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return one row per passage ``fingerprint`` of each document, plus one for its longest line."""

    @arrow_udf("array<bigint>")
    def winnow_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_winnow_fingerprints(chunk) for chunk in iter_text_chunks(texts)]
        )

    sized_lines = transform(
        split("text", "\n"), lambda line: struct(octet_length(line), line)
    )
    longest_line = array_max(sized_lines).cast("struct<size: int, line: string>")[
        "line"
    ]
    fingerprints = array_append(winnow_udf("text"), xxhash64(longest_line))
    return docs.filter("text IS NOT NULL").select(
        "doc_id", explode(fingerprints).alias("fingerprint")
    )


def link_shared_passages(docs: DataFrame) -> DataFrame:
    """Return distinct links from documents that share a fingerprint to the smallest id with it.

    A shared passage of more than 50 words always produces a common fingerprint, regardless of its
    position or how many texts contain it. A passage of 32 to 50 words may produce one. Words are
    split on ASCII whitespace, with A-Z lowercased. Documents with an identical longest line of any
    length are also linked, which covers short texts and scripts written without spaces. Null texts
    are never linked.
    """
    with scratch(docs.sparkSession) as workspace:
        fingerprints = workspace.keep(_fingerprint_documents(docs))
        min_doc_id = F.min("doc_id").alias("first")
        doc_count = count("*").alias("n")
        shared = workspace.keep(
            fingerprints.groupBy("fingerprint")
            .agg(min_doc_id, doc_count)
            .filter("n > 1")
        )
        links = salted_join(
            fingerprints, shared, ["fingerprint"], size="n", strategy="shuffle_hash"
        )
        return materialize(links.select("doc_id", "first").distinct())


def link_passage_groups(docs: DataFrame, num_shards: int) -> DataFrame:
    """Link each document to the smallest id in its ``link_shared_passages`` connected component.

    Label propagation moves the resulting star graph into one shard, whereas a chain can converge
    while still split across shards. Components larger than a shard keep their direct links, which
    indicate where to split them.
    """
    links = link_shared_passages(docs)
    members = connected_components(links).toDF("doc_id", "first")
    member_counts = members.groupBy("first").count()
    # Safe to broadcast: each of these components exceeds a shard, so there are fewer than num_shards.
    oversized = broadcast(
        member_counts.filter(col("count") >= docs.count() // num_shards)
    )
    star_links = members.join(oversized, "first", "left_anti")
    oversized_ids = members.join(oversized, "first", "left_semi").select("doc_id")
    return salted_join(links, oversized_ids, ["doc_id"], "left_semi").unionByName(
        star_links
    )


def _build_edges(
    nodes: DataFrame, links: DataFrame, workspace: ScratchSpace
) -> DataFrame:
    """Build symmetric edges between all rows with a link's first id and one row with its second."""
    representatives = nodes.groupBy(col("doc_id").alias("other_id")).agg(
        F.min("node").alias("other")
    )
    distinct_links = workspace.keep(links.toDF("doc_id", "other_id").distinct())
    resolved_links = salted_join(distinct_links, representatives, ["other_id"])
    pairs = salted_join(nodes.select("node", "doc_id"), resolved_links, ["doc_id"])
    symmetric_edges = pairs.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return symmetric_edges.filter("node != other").distinct()


def _salt_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add the salt columns ``node_part`` and ``other_part``, one for each endpoint of an edge."""
    salt_counts = hot_key_salt_counts(degrees, col("node"), "degree")
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        salt = pmod(xxhash64(opposite), coalesce("parts", lit(1)))
        joined = edges.join(salt_counts.toDF(endpoint, "parts"), endpoint, "left")
        edges = joined.withColumn(f"{endpoint}_part", salt).drop("parts")
    return edges


def _replicate_per_salt(nodes: DataFrame, endpoint: str, *exprs: str) -> DataFrame:
    """Select ``exprs`` once per node and salt, keyed to join the salted edges on ``endpoint``."""
    salt = explode(sequence(lit(0), salt_bucket_count("degree") - 1)).alias(
        f"{endpoint}_part"
    )
    return nodes.select(col("node").alias(endpoint), salt, *map(expr, exprs))


def _with_shuffle_key(nodes: DataFrame, seed: int) -> DataFrame:
    """Return each node's shuffle key ``draw``, a seeded hash of its document id.

    If an id (including null) is a hot key, each of its rows gets a separate hash.
    """
    hashed = nodes.select("node", xxhash64(lit(seed), "doc_id").alias("draw"))
    hot_keys = hot_key_salt_counts(hashed.groupBy("draw").count(), col("draw"), "count")
    joined = hashed.join(hot_keys.toDF("draw", "parts"), "draw", "left")
    return joined.selectExpr(
        "node", "if(parts IS NULL, draw, xxhash64(draw, node)) AS draw"
    )


def _with_group_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``offset``, a zero-based row number within each group, ordered by ``draw``."""
    return with_offset(
        df, group_cols, hash_range_bucket("draw"), ["draw", "node"], lit(1)
    )


def _count_shard_sizes(labels: DataFrame, num_shards: int) -> list[int]:
    counts = dict(labels.groupBy("shard").count().collect())
    return [counts.get(shard, 0) for shard in range(num_shards)]


def _shard_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _propose_moves(
    labels: DataFrame, edges: DataFrame, free_slots: Column, iteration: int
) -> DataFrame:
    """Return the best ``target``, ``gain`` and ``rank`` for each node that would gain neighbours.

    ``crowd`` is the maximum degree among the node's neighbours in the target shard.
    """
    neighbour_labels = _replicate_per_salt(
        labels, "other", "shard AS target", "degree AS crowd"
    )
    votes = edges.join(neighbour_labels, ["other", "other_part"]).groupBy(
        "node", "target"
    )
    vote_counts = votes.agg(count("*").alias("n"), F.max("crowd").alias("crowd")).join(
        labels, "node"
    )
    node_window = Window.partitionBy("node")
    current_shard_votes = F.sum(expr("if(target = shard, n, 0)")).over(node_window)
    is_full = free_slots[col("target")] == 0
    tiebreaker = xxhash64("draw", "target", lit(iteration))
    ranked_targets = vote_counts.withColumns(
        {
            "gain": col("n") - current_shard_votes,
            "choice": row_number().over(
                node_window.orderBy(desc("n"), is_full, tiebreaker)
            ),
            "rank": struct(
                is_full.alias("is_full"), "degree", tiebreaker.alias("chance"), "node"
            ),
        }
    )
    return ranked_targets.filter("choice = 1 AND gain > 0").drop("choice", "n")


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop proposals whose gain depends on higher-priority neighbours that are about to leave.

    Otherwise two linked nodes would swap shards indefinitely.
    """
    outgoing = _replicate_per_salt(
        proposals, "other", "shard AS target", "rank AS other_rank"
    )
    incoming = _replicate_per_salt(proposals, "node", "target", "gain", "rank")
    edges_to_outgoing = edges.join(outgoing, ["other", "other_part"])
    conflicts = edges_to_outgoing.join(incoming, ["node", "node_part", "target"])
    lost_votes = conflicts.filter("other_rank < rank").groupBy("node", "gain").count()
    return proposals.join(lost_votes.filter("count >= gain"), "node", "left_anti")


def _select_moves_within_quota(proposals: DataFrame, free_slots: Column) -> DataFrame:
    """Select moves within quota: one-for-one swaps plus a share of the target's free slots.

    Larger gains take priority, then members of smaller groups, which can still be fully co-located.
    """
    shard_pair_cols = ["shard", "target"]
    priority_order = [-col("gain"), col("crowd")]
    demand = proposals.groupBy(*shard_pair_cols, "gain", "crowd").agg(
        count("*").alias("asked")
    )
    reverse_demand = (
        proposals.groupBy(*shard_pair_cols).count().toDF("target", "shard", "returning")
    )

    def allocate(requested: Column, supply: Column, group_cols: list[str]) -> Column:
        remaining = supply - exclusive_running_sum(
            requested, group_cols, *priority_order, "shard"
        )
        return least(requested, greatest(remaining, lit(0)))

    swap_quota = allocate(col("asked"), coalesce("returning", lit(0)), shard_pair_cols)
    fill_quota = allocate(
        col("asked") - col("swaps"), free_slots[col("target")], ["target"]
    )
    quotas = demand.join(reverse_demand, shard_pair_cols, "left").withColumn(
        "swaps", swap_quota
    )
    quotas = quotas.withColumn("quota", col("swaps") + fill_quota).filter("quota > 0")
    quota_keys = [*shard_pair_cols, "gain", "crowd"]
    moves = (
        _with_group_offsets(proposals, quota_keys)
        .join(quotas, quota_keys)
        .filter("offset < quota")
    )
    return moves.select("node", "target")


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    passes: int,
    workspace: ScratchSpace,
) -> DataFrame:
    for iteration in range(passes):
        shard_sizes = _count_shard_sizes(labels, len(capacities))
        free_slots = _shard_array_literal(
            [capacity - size for capacity, size in zip(capacities, shard_sizes)]
        )
        proposals = workspace.keep(_propose_moves(labels, edges, free_slots, iteration))
        if proposals.isEmpty():
            break
        moves = workspace.keep(
            _select_moves_within_quota(
                workspace.keep(_drop_conflicting_moves(proposals, edges)), free_slots
            )
        )
        if moves.isEmpty():
            break
        with_targets = labels.join(moves, "node", "left")
        labels = workspace.keep(
            with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")
        )
    return labels


def _assign_unlinked_nodes(
    unlinked: DataFrame, shard_sizes: list[int], capacities: list[int]
) -> DataFrame:
    """Assign nodes to free slots in ``offset`` order, filling one shard at a time."""
    end_offsets = list(
        accumulate(capacity - size for capacity, size in zip(capacities, shard_sizes))
    )
    shard = F.size(
        F.filter(_shard_array_literal(end_offsets), lambda end: end <= col("offset"))
    )
    slot_shift = _shard_array_literal(
        [capacity - end for capacity, end in zip(capacities, end_offsets)]
    )[col("shard")]
    assigned = unlinked.withColumn("shard", shard)
    return assigned.select("node", "shard", (col("offset") + slot_shift).alias("slot"))


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, passes: int = 8, seed: int = 0
) -> DataFrame:
    """Return every input row with its ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. ``links`` has two columns of ids that should share a
    shard; groups larger than a shard are split. Propagation stops when no node moves, or after
    ``passes`` iterations. Duplicate rows each get their own slot. Rows with a null id are treated
    as unlinked, and links to null or unknown ids are ignored. Text content does not affect the
    assignment, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Node ids only need to be unique. They are materialized so that task retries cannot change them.
    rows = materialize(
        docs.select(pack_row(), monotonically_increasing_id().alias("node"))
    )
    nodes = rows.select("node", "row.doc_id")
    base_size, remainder = divmod(rows.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]

    with scratch(docs.sparkSession) as workspace:
        edges = workspace.keep(_build_edges(nodes, links, workspace))
        degrees = edges.groupBy("node").agg(count("*").alias("degree"))
        node_attrs = _with_shuffle_key(nodes, seed).join(degrees, "node", "left")
        numbered = workspace.keep(
            _with_group_offsets(
                node_attrs.withColumn("linked", isnotnull("degree")), ["linked"]
            )
        )
        initial_shard = (col("offset") % num_shards).cast("int").alias("shard")
        labels = numbered.filter("linked").select(
            "node", "draw", "degree", initial_shard
        )
        labels = _propagate_labels(
            labels,
            workspace.keep(_salt_edges(edges, labels)),
            capacities,
            passes,
            workspace,
        )
        linked = _with_group_offsets(labels, ["shard"]).selectExpr(
            "node", "shard", "offset AS slot"
        )
        unlinked = _assign_unlinked_nodes(
            numbered.filter("NOT linked"),
            _count_shard_sizes(labels, num_shards),
            capacities,
        )
        assignments = materialize(linked.union(unlinked))
    return unpack_row(
        rows.join(assignments.hint("shuffle_hash"), "node"), "shard", "slot"
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort by shard and slot. Large shards span several partitions and files."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
