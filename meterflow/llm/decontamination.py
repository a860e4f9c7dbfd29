"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that appear in a document. Unlike Jaccard
similarity, it does not decrease with document length, so items are sketched and documents probe
the sketches.

Items are partitioned by shingle count, in powers of two. A partition's upper bound determines its
sketch size: a few more hashes than a matching document may be missing, so there are no false
negatives. The largest hash in its sketches bounds which document hashes need to be looked up.
Candidates with enough sketch hits are then verified against the item's full shingle set.

An item with fewer words than the shingle width becomes a single, shorter shingle. Each such width
has its own partition, which documents probe with n-grams of that width.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from meterflow.llm.arrays import (
    SPLIT_AT_PUNCTUATION,
    Ragged,
    unique_per_row,
    iter_text_chunks,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
    hash_words,
)
from meterflow.llm.shipping import broadcast_with_code

_EXTRA_HASHES = 3
_FILTER_MASK = np.uint64(2**22 - 1)
_MATCHES_SCHEMA = "array<struct<item_id: bigint, n_shared: bigint, n_shingles: bigint>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Search settings. A match needs at least ``percent`` percent of an item's shingles.

    Shingles are ``width`` words long. The benchmark is indexed in blocks of about ``block_bytes``
    of text to limit the broadcast size. Each block requires one pass over the documents.
    """

    width: int = 5
    percent: int = 80
    block_bytes: int = 32 * 2**20

    def may_lack(self, n_shingles: np.ndarray | int) -> np.ndarray | int:
        return n_shingles * (100 - self.percent) // 100


def _words(texts: pa.Array) -> Ragged:
    """Hash case-folded alphanumeric tokens, so formatting and punctuation do not affect matching."""
    case_folded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(case_folded, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return hash_words(normalized, SPLIT_AT_PUNCTUATION)


def _build_item_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Build each item's shingle set. Short items hash like a document n-gram of the same length."""
    shingles = hash_shingles(words, width)
    for short_width in range(1, width):
        short_items = np.flatnonzero(words.lengths() == short_width)
        shingles.values[shingles.offsets[short_items]] = hash_shingles(
            words.take(short_items), short_width
        ).values
    return unique_per_row(shingles)


class _SketchPartition:
    """Bottom-k MinHash sketches of the items with at most ``max_size`` shingles."""

    def __init__(
        self,
        shingle_sets: Ragged,
        items: np.ndarray,
        max_size: int,
        config: ContaminationConfig,
    ):
        sizes = shingle_sets.lengths()[items]
        sketch_sizes = np.minimum(sizes, config.may_lack(max_size) + _EXTRA_HASHES)
        min_hashes = shingle_sets.values[
            concat_ranges(shingle_sets.offsets[items], sketch_sizes)
        ]
        order = np.argsort(min_hashes)
        self.items = items
        self.needed = sketch_sizes - config.may_lack(sizes)
        self.minima = min_hashes[order]
        self.holders = np.repeat(np.arange(len(items)), sketch_sizes)[order]

    def candidates(self, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the items with enough sketch hits in ``doc_hashes``, which must be sorted."""
        sketch = doc_hashes[: np.searchsorted(doc_hashes, self.minima[-1], "right")]
        starts = np.searchsorted(self.minima, sketch)
        hit_positions = concat_ranges(
            starts, np.searchsorted(self.minima, sketch, "right") - starts
        )
        item_indices, hit_counts = np.unique(
            self.holders[hit_positions], return_counts=True
        )
        return self.items[item_indices[hit_counts >= self.needed[item_indices]]]


class _BenchmarkIndex:
    """Index of one benchmark block: shingle sets, plus sketches partitioned by width and size."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        values, sizes, n_words = [], [], []
        for texts in iter_text_chunks(items["text"].combine_chunks()):
            words = _words(texts)
            shingle_sets = _build_item_shingle_sets(words, config.width)
            values.append(shingle_sets.values)
            sizes.append(shingle_sets.lengths())
            n_words.append(words.lengths())
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = Ragged(
            np.concatenate(values), lengths_to_offsets(np.concatenate(sizes))
        )

        widths = np.minimum(np.concatenate(n_words), config.width)
        self.partitions = {
            width: self._by_size(np.flatnonzero(widths == width))
            for width in np.unique(widths[widths > 0]).tolist()
        }
        self.maybe_minimum = np.zeros(int(_FILTER_MASK) + 1, bool)
        for partition in chain.from_iterable(self.partitions.values()):
            self.maybe_minimum[partition.minima & _FILTER_MASK] = True

    def _by_size(self, items: np.ndarray) -> list[_SketchPartition]:
        max_sizes = 2 ** np.ceil(np.log2(self.sets.lengths()[items])).astype(int)
        return [
            _SketchPartition(
                self.sets, items[max_sizes == max_size], max_size, self.search
            )
            for max_size in np.unique(max_sizes)
        ]

    def _verified(
        self, doc_hashes: np.ndarray, probe_hashes: np.ndarray, width: int
    ) -> np.ndarray:
        """Return an (item index, n_shared, n_shingles) row for each item that a document contains."""
        candidates = np.concatenate(
            [partition.candidates(probe_hashes) for partition in self.partitions[width]]
        )
        if not len(candidates):
            return np.empty((0, 3), np.int64)
        shingle_sets = self.sets.take(candidates)
        n_shared = shingle_sets.sums(np.isin(shingle_sets.values, doc_hashes))
        sizes = shingle_sets.lengths()
        return np.stack([candidates, n_shared, sizes], 1)[
            sizes - n_shared <= self.search.may_lack(sizes)
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        matches_by_doc = [[] for _ in range(len(texts))]
        for width in self.partitions:
            shingles = hash_shingles(words, width)
            slots = (shingles.values & _FILTER_MASK).view(np.int64)
            probe_mask = Ragged(self.maybe_minimum[slots], shingles.offsets)
            for doc_idx in np.flatnonzero(probe_mask.sums(probe_mask.values)):
                doc_hashes = shingles.row(doc_idx)
                matches_by_doc[doc_idx].append(
                    self._verified(
                        doc_hashes,
                        np.unique(doc_hashes[probe_mask.row(doc_idx)]),
                        width,
                    )
                )
        match_counts = np.array(
            [sum(map(len, doc_matches)) for doc_matches in matches_by_doc], np.int64
        )
        items, n_shared, sizes = np.concatenate(
            [np.empty((0, 3), np.int64), *chain(*matches_by_doc)]
        ).T
        match_structs = pa.StructArray.from_arrays(
            [self.item_ids.take(items), n_shared, sizes],
            ["item_id", "n_shared", "n_shingles"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(match_counts).astype(np.int32), match_structs
        )


def _build_match_column(block_df: DataFrame, config: ContaminationConfig) -> Column:
    index = broadcast_with_code(
        block_df.sparkSession, _BenchmarkIndex(block_df.toArrow(), config)
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def find_contained_items(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.matches(chunk) for chunk in iter_text_chunks(texts)]
        )

    return find_contained_items("text")


def _iter_match_columns(
    benchmark_df: DataFrame, config: ContaminationConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block, listing the items contained in ``text``."""
    items_df = benchmark_df.select(col("item_id").cast("long"), "text").distinct()
    total_bytes = items_df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    for block_id in range(n_blocks):
        yield _build_match_column(
            items_df.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_id),
            config,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment`` per match.

    ``benchmark_df`` needs an integer ``item_id`` and a ``text`` column. Matching ignores case and
    punctuation. An item with fewer words than the shingle width is a single shingle, and matches
    wherever its words appear consecutively, however common the phrase. Null texts and texts without
    words never match. Benchmark items are deduplicated; documents are not. Null ids are preserved,
    other columns are ignored, and the result is empty if either input is empty. Documents are not
    shuffled.
    """
    match_dfs = [
        docs_df.select("doc_id", inline(match_col))
        for match_col in _iter_match_columns(benchmark_df, config)
    ]
    containment = col("n_shared") / col("n_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches, leaving other rows unchanged."""
    for match_col in _iter_match_columns(benchmark_df, config):
        docs_df = docs_df.filter(size(match_col) == 0)
    return docs_df
