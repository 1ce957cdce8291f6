"""Utilities for processing text batches as dictionary-encoded word arrays.

Words repeat frequently, so tasks process each distinct word once per batch and map the results back to its
occurrences through an index array.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)

# About one million words. A longer text gets its own batch and is never split.
BATCH_BYTES = 6_000_000
MAX_CACHED_BYTES = 16_000_000


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split non-null ``texts`` into consecutive, similarly sized slices of up to roughly ``max_bytes`` each."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_slices = -(-offsets[-1] // max_bytes)
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets[:-1] * n_slices // max(offsets[-1], 1)).tolist()
        )
    ]


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in batches limited by ``text`` size rather than row count."""
    # Workers are reused, so release memory that the allocators have retained from other kinds of tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offsets of each string."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``strings`` and the offsets of each string."""
    codepoints = np.frombuffer(
        str(utf8_bytes(strings)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def map_code_points(
    codepoints: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a small integer, calling ``classify`` once per distinct character."""
    lookup = np.bincount(codepoints).astype(bool).astype(np.uint8)
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [classify(chr(codepoint)) for codepoint in distinct]
    return lookup[codepoints]


class CharacterCounts(NamedTuple):
    """Per-string character counts by category."""

    capitals: np.ndarray
    other_letters: np.ndarray
    digits: np.ndarray
    punctuation: np.ndarray
    exclamations: np.ndarray
    symbols: np.ndarray


def _classify_character(character: str) -> int:
    """Return the index of the first matching :class:`CharacterCounts` field."""
    punctuation_flags = character in ".,;:'\"()-’", character in "!?"
    return (
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        *punctuation_flags,
        True,
    ).index(True)


def count_characters(strings: pa.Array) -> CharacterCounts:
    codepoints, offsets = code_points(strings)
    n_categories = len(CharacterCounts._fields)
    bins = segment_ids(np.diff(offsets)) * n_categories + map_code_points(
        codepoints, _classify_character
    )
    counts = np.bincount(bins, minlength=len(strings) * n_categories).reshape(
        -1, n_categories
    )
    return CharacterCounts(*counts.T.astype(np.int32, order="C"))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        return cls.of(
            parts.flatten(), lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one entry per distinct word) over the words of each text."""
        return segment_sums(word_values.take(self.codes, axis=0), self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        data, offsets = utf8_bytes(self.distinct)
        byte_hashes = splitmix64_mix(
            concat_ranges(0, np.diff(offsets)) << 8 | data
        ).view(np.int64)
        return splitmix64_mix(segment_sums(byte_hashes, offsets))[self.codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining progressively longer windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        current_width += step
    return hashes


class CachedEncoder:
    """Encodes text word by word, caching each word's token ids until the cache is full. Entries are never evicted.

    ``encode_words`` takes distinct words and returns their concatenated ids and the number of ids per word.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._lengths = np.zeros(0, np.int64)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        distinct = words.distinct.cast(pa.large_string())
        # Build the hash table on the batch side, since it has fewer words than the cache.
        batch_indices = pc.index_in(self._words, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_lengths = self._encode_words(new_words)
        ids = np.concatenate([self._ids, new_ids])
        lengths = np.concatenate([self._lengths, new_lengths])
        if self._words.nbytes + new_words.nbytes <= MAX_CACHED_BYTES:
            self._words, self._ids, self._lengths = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                lengths,
            )
        word_indices = cache_indices[words.codes]
        n_ids = lengths[word_indices]
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[word_indices], n_ids)],
            lengths_to_offsets(n_ids)[words.offsets],
        )
