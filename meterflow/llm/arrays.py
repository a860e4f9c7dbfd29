"""NumPy views of Arrow batches and vectorised hashing of words and shingles."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 256
# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_ALL_BYTES = bytes(range(256))
SPLIT_AT_SPACE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in _ALL_BYTES.lower()
)
"""Translation table that lowercases A-Z and maps ASCII whitespace to a space."""
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _ALL_BYTES.lower()
)
"""Translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space."""


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row. They must have the same layout as ``self.values``."""
        non_empty = self.offsets[1:] > self.offsets[:-1]
        totals = np.zeros(
            len(non_empty), np.int64 if values.dtype == bool else values.dtype
        )
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def concat_ragged(parts: Iterable[Ragged]) -> Ragged:
    values, lengths = zip(*((part.values, part.lengths()) for part in parts))
    return Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))


def ragged_from_binary(column: pa.Array, dtype: type = np.uint8) -> Ragged:
    """View a string or binary column as rows of ``dtype``. Nulls become empty rows."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices of about ``target_size``, exceeding it by at most one row."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1),
        len(sizes),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def slice_texts_by_size(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` to bound working memory."""
    return (texts[part] for part in slice_texts_by_size(texts, chunk_bytes))


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenise on ASCII whitespace and return each text's token IDs and the vocabulary.

    Leading or trailing whitespace, or a null or empty text, produces an empty token.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return (
        Ragged(encoded.indices.to_numpy().astype(np.int64), offsets),
        encoded.dictionary,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX64_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX64_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def hash_words(texts: pa.Array, translation_table: bytes) -> Ragged:
    """Apply ``translation_table``, split on spaces and return a 64-bit hash of each word."""
    raw = ragged_from_binary(texts)
    data = raw.values.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8, len(raw.values) + 1) != _SPACE
    prev_in_word = np.concatenate([[False], in_word[:-1]])
    continues_word = in_word & prev_in_word
    continues_word[raw.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(prev_in_word & ~continues_word)

    # Hash each word in 8-byte blocks, mixing each block with its index in the word.
    block_counts = (ends - starts + 7) >> 3
    block_indices = Ragged(
        concat_ranges(np.zeros_like(block_counts), block_counts),
        lengths_to_offsets(block_counts),
    )
    block_starts = np.repeat(starts, block_counts) + 8 * block_indices.values
    blocks = np.ndarray(len(in_word), "<u8", data, strides=(1,))[block_starts]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(ends, block_counts) - block_starts, 8)
    ]
    hash_sums = block_indices.sums(
        mix64(blocks + (block_indices.values + 1).view(np.uint64) * GOLDEN_RATIO_64)
    )
    hashes = mix64(hash_sums + (ends - starts).view(np.uint64))
    return Ragged(hashes, np.searchsorted(starts, raw.offsets))


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words. A shorter row gives one shingle, an empty row none."""
    lengths = words.lengths()
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded = np.zeros(len(words.values) + width * (len(lengths) + 1), np.uint64)
    row_starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded[concat_ranges(row_starts, lengths)] = words.values
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    return Ragged(
        mix64(rolling_hashes[concat_ranges(row_starts, counts)]),
        lengths_to_offsets(counts),
    )


def unique_per_row(rows: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for i in range(len(rows.offsets) - 1):
        sorted_rows.row(i).sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return Ragged(
        sorted_rows.values[is_first[:-1]],
        lengths_to_offsets(sorted_rows.sums(is_first[:-1])),
    )
