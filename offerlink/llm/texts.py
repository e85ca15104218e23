"""Vectorised word tokenisation and hashing, for use inside Spark tasks.

Words are compared by 64-bit hashes. Any two distinct words collide with probability 2^-64.
"""

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps `byte_values` to 1 and all other bytes to 0."""
    included = set(byte_values)
    return bytes(value in included for value in range(256))


NON_WHITESPACE = build_byte_mask(
    value for value in range(256) if not bytes([value]).isspace()
)
ALPHANUMERIC = build_byte_mask(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)


class Texts:
    """A batch of UTF-8 texts concatenated into one buffer, with a newline before and after each."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.buffer = b"\n".join([b"", *items, b"\n" * 7])
        self.bounds = np.cumsum([1, *(len(item) + 1 for item in items)])
        self._words: dict[bytes, Words] = {}

    def __len__(self) -> int:
        return len(self.items)

    def take(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by a boolean mask."""
        return (
            self if mask.all() else Texts([self.items[i] for i in np.flatnonzero(mask)])
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts([item.lower() for item in self.items])

    def count(self, byte_mask: bytes) -> np.ndarray:
        """Count the bytes in each text that match `byte_mask`, which must exclude the newline."""
        flags = np.frombuffer(self.buffer.translate(byte_mask), np.uint8)
        return np.add.reduceat(flags, self.bounds[:-1], dtype=np.uint32).astype(
            np.int64
        )

    def words(self, byte_mask: bytes = NON_WHITESPACE) -> "Words":
        """Tokenise the texts into maximal runs of bytes that match `byte_mask`."""
        if byte_mask not in self._words:
            self._words[byte_mask] = Words(self.buffer, self.bounds, byte_mask)
        return self._words[byte_mask]


class Words:
    """The words of a text batch, in order. Text n spans word indices `bounds[n]:bounds[n + 1]`."""

    def __init__(self, buffer: bytes, text_bounds: np.ndarray, byte_mask: bytes):
        in_word = np.frombuffer(buffer.translate(byte_mask), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._buffer = buffer
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `stem_bytes` bytes if given."""
        starts = self.starts
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        blocks = np.ndarray((len(self._buffer) - 7,), "<u8", self._buffer, strides=(1,))
        first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            word = self._buffer[starts[i] : starts[i] + lengths[i]]
            hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return hashes


class KeyIndex:
    """An immutable hash index of distinct 64-bit keys that supports vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        hashes = keys.astype(np.uint64) * _HASH_MULTIPLIER
        order = np.argsort(hashes)
        bucket_bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bucket_bits)
        self._spread = np.append(hashes[order], np.uint64(2**64 - 1))
        self._numbers = np.append(order, -1).astype(np.int32)
        bucket_bounds = np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._spread, bucket_bounds).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if absent."""
        hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
        positions = self._first[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._spread[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._spread[positions[pending]] < hashes[pending]]
        return np.where(self._spread[positions] == hashes, self._numbers[positions], -1)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Split a binary column into batches of whole texts, each about `chunk_bytes` in size.

    Nulls are treated as empty texts.
    """
    items, size = [], 0
    for value in column:
        items.append(value.as_py() or b"")
        size += len(items[-1]) + 1
        if size >= chunk_bytes:
            yield Texts(items)
            items, size = [], 0
    if items:
        yield Texts(items)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    first, *rest = hash_arrays
    combined = first.astype(np.uint64)
    for hashes in rest:
        combined *= _HASH_MULTIPLIER
        combined += hashes
    return mix64(combined)


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every `width`-word n-gram that lies within one text."""
    count = max(len(hashes) - width + 1, 0)
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[width - 1 : width - 1 + count]
    )
    return (
        starts,
        combine(hashes[offset : offset + count] for offset in range(width))[starts],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag values that differ from the previous one. The first value is always flagged."""
    is_start = np.ones(len(values), np.bool_)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def build_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
