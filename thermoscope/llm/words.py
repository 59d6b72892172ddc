"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_byte_lookup(characters: str) -> np.ndarray:
    """Build a lookup table that is true for the bytes of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_SPACE = make_byte_lookup(string.whitespace)
IS_ALPHANUMERIC = make_byte_lookup(string.ascii_letters + string.digits)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, with nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Words:
    """The tokenized words of a batch of texts, in order.

    Attributes:
        data: the concatenated bytes of the texts.
        starts, ends: each word's byte offsets in ``data``.
        bounds: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray):
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self.data = data
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = to_bytes_and_offsets(texts)
        return cls(data, offsets, ~IS_SPACE.take(data))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize, dropping ASCII, Latin-1, typographic and CJK punctuation."""
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        is_word_byte = IS_ALPHANUMERIC.take(data) | (data >= 0x80)
        lead_indices = np.flatnonzero(data >= 0xC2)
        first_byte = data[lead_indices]
        second_byte = data[lead_indices + 1]
        # In UTF-8, U+0080-00BF start with C2, U+2000-2FFF with E2, and U+3000-303F with E3 80.
        is_word_byte[lead_indices[first_byte == 0xC2, None] + np.arange(2)] = False
        is_symbol = (first_byte == 0xE2) | (
            (first_byte == 0xE3) & (second_byte == 0x80)
        )
        is_word_byte[lead_indices[is_symbol, None] + np.arange(3)] = False
        return cls(data, offsets, is_word_byte)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        sizes = self.ends - self.starts
        if max_bytes is not None:
            sizes = np.minimum(sizes, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, sizes)
        long_word_indices = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_indices] - 1) // 8
        word_idx = np.repeat(long_word_indices, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one zero-based code to each distinct word."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        words = to_binary_array(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy()


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``n`` consecutive words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for shift in range(n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    return mix64(ngram_hashes)
