"""Near-duplicate detection with HyperMinHash, verified against the full shingle sets.

1. Each document is sketched, and documents with identical shingle sets collapse into one node.
2. Nodes that share an LSH band of registers are candidates. Those with a high enough corrected
   Jaccard estimate are connected into candidate groups.
3. The texts of each candidate group are co-located once and linked by exact Jaccard similarity.

Key tables grow with the corpus, so they use shuffle hash joins and are never broadcast. This also
avoids sorting the texts and registers on the other side of the join. Joins from members to their
band, group or shingle set are salted to handle hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from meterflow.llm.arrays import (
    SPLIT_AT_SPACE,
    Ragged,
    unique_per_row,
    iter_text_chunks,
    ragged_from_binary,
    hash_shingles,
    concat_ragged,
    hash_words,
)
from meterflow.llm.columns import pack_row, row_key, unpack_row
from meterflow.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    choose_band_width,
    estimate_lower_bound,
    estimate_jaccard,
    compute_sketches,
)
from meterflow.llm.spanning import TILE_ROWS, find_similarity_components
from meterflow.operators.hot_keys import salted_join
from meterflow.workspace import ScratchSpace, materialize, scratch


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent`` percent. Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer
    than ``width`` words yields one shingle. Shingles are compared by a 64-bit hash.
    """

    width: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> Iterator[Ragged]:
        for chunk in iter_text_chunks(texts):
            yield unique_per_row(
                hash_shingles(hash_words(chunk, SPLIT_AT_SPACE), self.width)
            )

    def by_estimate(self, batch: pa.RecordBatch):
        registers = ragged_from_binary(
            batch["registers"], REGISTER_DTYPE
        ).values.reshape(-1, NUM_BUCKETS)
        sizes = batch["n_shingles"].to_numpy()
        threshold = estimate_lower_bound(self.percent / 100)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            match_rate = (registers[candidates] == registers[row]).sum(
                axis=1
            ) / NUM_BUCKETS
            # The correction only lowers an estimate, so it is safe to prefilter on the raw rate.
            candidates = candidates[match_rate >= threshold]
            match_rate = match_rate[match_rate >= threshold]
            return candidates[
                estimate_jaccard(match_rate, sizes[row], sizes[candidates]) >= threshold
            ]

        return find_matches

    def by_full_sets(self, batch: pa.RecordBatch):
        shingle_hashes = concat_ragged(self.sets(batch["text"]))
        unique_shingles, shingle_ids = np.unique(
            shingle_hashes.values, return_inverse=True
        )
        shingle_sets = Ragged(shingle_ids, shingle_hashes.offsets)
        sizes = shingle_hashes.lengths()

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(unique_shingles), bool)
            in_row[shingle_sets.row(row)] = True
            candidate_sets = shingle_sets.take(candidates)
            n_shared = candidate_sets.sums(in_row[candidate_sets.values])
            return candidates[
                100 * n_shared
                >= self.percent * (sizes[row] + sizes[candidates] - n_shared)
            ]

        return find_matches


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_chunk(shingle_sets: Ragged) -> pa.Array:
        row_indices = range(len(shingle_sets.offsets) - 1)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingle_sets.row(i)) for i in row_indices],
            pa.binary(),
        )
        registers = Ragged(
            compute_sketches(shingle_sets).ravel(),
            NUM_BUCKETS * np.arange(len(shingle_sets.offsets)),
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths(), digests, registers.to_binary()],
            ["n_shingles", "digest", "registers"],
        )

    @arrow_udf("n_shingles bigint, digest binary, registers binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(shingle_sets) for shingle_sets in config.sets(texts)]
        )

    sketches = docs.select(
        row_key().alias("key"),
        octet_length("text").alias("bytes"),
        sketch_udf("text").alias("own"),
    )
    return sketches.select(
        "key", "bytes", "own.*", monotonically_increasing_id().alias("node")
    )


def _band_hashes(config: SimilarityConfig) -> Column:
    band_width = choose_band_width(config.percent / 100)
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    band_indices = sequence(lit(0), lit(NUM_BUCKETS // band_width - 1))
    return transform(
        band_indices,
        lambda i: xxhash64(i, substring("registers", i * band_bytes + 1, band_bytes)),
    )


def _find_band_collisions(nodes: DataFrame, workspace: ScratchSpace) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, deduplicating identical buckets."""
    bands = nodes.select("node", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    collisions = workspace.keep(buckets.filter("size > 1"))
    members = salted_join(
        bands, collisions, ["band"], size="size", strategy="shuffle_hash"
    )
    return members.select("group", "node").distinct()


def _find_candidate_groups(
    sketches: DataFrame, nodes: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return the ``nodes`` linked by estimated similarity, with their component as ``group``."""
    with scratch(nodes.sparkSession) as workspace:
        all_bands = sketches.select("node", _band_hashes(config).alias("bands"))
        node_bands = all_bands.join(nodes.select("node").hint("shuffle_hash"), "node")
        with scratch(nodes.sparkSession) as band_workspace:
            members = workspace.keep(
                _find_band_collisions(band_workspace.keep(node_bands), band_workspace)
            )
        components = find_similarity_components(
            members.withColumn("bytes", lit(NUM_BUCKETS * REGISTER_DTYPE.itemsize)),
            sketches.select("node", "n_shingles", "registers"),
            config.by_estimate,
            tile_rows,
        )
    group_members = components.selectExpr(
        "parent AS group", "explode(array(node, parent)) AS node"
    )
    return group_members.distinct().join(nodes, "node")


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text").join(
        candidates.hint("shuffle_hash"), "key"
    )
    return find_similarity_components(
        candidates.select("group", "node", "bytes"),
        texts.select("node", "text").dropDuplicates(["node"]),
        config.by_full_sets,
        tile_rows,
    )


def _assign_group_representatives(
    docs: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the smallest key in its component (``first``)."""
    with scratch(docs.sparkSession) as workspace:
        sketches = workspace.keep(_sketch_documents(docs, config))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        first_doc = F.min(struct("key", "node", "bytes")).alias("first")
        nodes = workspace.keep(by_digest.agg(first_doc).select("digest", "first.*"))
        candidates = workspace.keep(
            _find_candidate_groups(sketches, nodes, config, tile_rows)
        )
        parents = _verify_candidates(docs, candidates, config, tile_rows)

        node_roots = nodes.join(parents, "node", "left").selectExpr(
            "*", "nvl(parent, node) AS root"
        )
        node_roots = workspace.keep(node_roots.select("digest", "key", "root"))
        min_keys = node_roots.groupBy("root").agg(F.min("key").alias("first"))
        representatives = salted_join(node_roots.drop("key"), min_keys, ["root"]).drop(
            "root"
        )
        doc_digests = sketches.select("key", "n_shingles", "digest")
        assignments = salted_join(doc_digests, representatives, ["digest"], "left")
        return materialize(
            assignments.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. There are no false positives. A pair exactly at the threshold is missed
    with probability below 1 in 100,000, and more similar pairs far less often.

    Null texts and texts without words never match. Rows that share an id are each compared by their
    own text, and null ids sort last. Other columns are ignored, and empty input gives empty output.
    ``tile_rows`` does not affect the result.
    """
    return _assign_group_representatives(docs, config, tile_rows).selectExpr(
        "key.doc_id AS doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per group from ``find_near_duplicate_groups``, even if that row repeats."""
    assignments = _assign_group_representatives(docs, config, TILE_ROWS)
    keep_flags = materialize(
        assignments.groupBy("key", expr("key = first AS kept")).count()
    )
    packed = docs.select(pack_row(), row_key().alias("key"))
    retained = salted_join(
        packed, keep_flags, ["key"], size="count", strategy="shuffle_hash"
    ).filter("kept")
    return unpack_row(
        retained.filter("count = 1").union(
            retained.filter("count > 1").dropDuplicates(["key"])
        )
    )
