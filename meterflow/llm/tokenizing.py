"""Turning texts into token ids with a ``tokenizers`` vocabulary, each distinct word only once."""

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterflow.llm.arrays import Ragged, lengths_to_offsets, split_words

TOKEN_DTYPE = np.dtype("<u4")
CACHED_WORDS = 800_000

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*)"
_NORMALIZATION_PROBE = ("Hello,", "WORLD!?", "Café.", "A;", f"{_LETTERS}{_PUNCTUATION}")
_WHITESPACE_PROBE = " Two  words,\tit's 3.14\r\n\nnaïve\x0b(end)\x0c. "


def _normalize_words(words: pa.Array) -> pa.Array:
    """Turn ``Word,`` into ``word ,``. Only Latin letters followed by punctuation are touched."""
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    tails = pc.utf8_ltrim(words, _LETTERS)
    apart = pc.binary_join_element_wise(pc.ascii_lower(stems), tails, " ")
    return pc.if_else(is_plain, apart, words)


def _concat_piece_ids(pieces: Ragged, ids: Ragged) -> Ragged:
    """For each row of piece numbers, the ``ids`` of those pieces one after the other."""
    values, offsets = ids.take(pieces.values)
    return Ragged(values, offsets[pieces.offsets])


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    If the vocabulary drops the white space between words, a text's ids are those of its words, and
    the words are looked up in a bounded cache. If it also ignores case and splits off punctuation,
    the spellings of a word share one entry. Other vocabularies encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cache: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        whole = self._each([_WHITESPACE_PROBE])
        by_word = self._each(_WHITESPACE_PROBE.split())
        return np.array_equal(whole.values, by_word.values)

    @cached_property
    def _folds_spellings(self) -> bool:
        folded = _normalize_words(pa.array(_NORMALIZATION_PROBE)).to_pylist()
        return np.array_equal(
            self._each(list(_NORMALIZATION_PROBE)).values, self._each(folded).values
        )

    def _each(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [encoding.ids for encoding in encodings]
        return Ragged(
            np.fromiter(chain(*rows), TOKEN_DTYPE),
            lengths_to_offsets([len(row) for row in rows]),
        )

    def _new_words(self, words: list[str]) -> list[bytes]:
        """One long text is cheaper than many short ones, if a separator can tell them apart."""
        both = self._each([_SEPARATOR, f" {_SEPARATOR} ".join(words)])
        separator, ids = both.row(0), both.row(1)
        ends = np.append(np.flatnonzero(np.isin(ids, separator)), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        if len(separator) != 1 or len(ends) != len(words):
            ids, offsets = self._each(words)
            starts, ends = offsets[:-1], offsets[1:]
        data, size = ids.tobytes(), TOKEN_DTYPE.itemsize
        return [
            data[a:b] for a, b in zip((starts * size).tolist(), (ends * size).tolist())
        ]

    def _looked_up(self, distinct: pa.Array) -> Ragged:
        cache = self._cache
        words = np.array(distinct.cast(pa.binary())).tolist()
        if len(cache) > CACHED_WORDS:
            # Frequent words turn up early, so the newest entries make way.
            while len(cache) > CACHED_WORDS * 0.9:
                cache.popitem()
        rows = list(map(cache.get, words))
        missing = [at for at, row in enumerate(rows) if row is None]
        for start in range(0, len(missing), _WORDS_PER_CALL):
            some = missing[start : start + _WORDS_PER_CALL]
            for at, row in zip(
                some, self._new_words([words[at].decode() for at in some])
            ):
                rows[at] = cache[words[at]] = row
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // TOKEN_DTYPE.itemsize
        )
        return Ragged(
            np.frombuffer(b"".join(rows), TOKEN_DTYPE), lengths_to_offsets(lengths)
        )

    def _word_ids(self, words: pa.Array) -> Ragged:
        if not self._folds_spellings:
            return self._looked_up(words)
        pieces, distinct = split_words(_normalize_words(words.cast(pa.string())))
        return _concat_piece_ids(pieces, self._looked_up(distinct))

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Each text's ids followed by ``end_id``. A null text is empty."""
        if self._drops_white_space:
            words, distinct = split_words(texts)
            ids, offsets = _concat_piece_ids(words, self._word_ids(distinct))
        else:
            ids, offsets = self._each(texts.fill_null("").to_pylist())
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
