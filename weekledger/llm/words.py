"""Vectorized word splitting and hashing that avoids creating a Python object per word.

Words are delimited by ASCII whitespace.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from weekledger.llm.batches import values

# Small enough for one batch's arrays to fit in the CPU cache.
_BATCH_BYTES = 2**17
# Each chunk of a word is packed into 64 bits together with the word's remaining byte length.
_PART_BYTES = 7
_LONG_WORD_BYTES = 3 * _PART_BYTES
_FMIX64_MULTIPLIERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


class WordSpans(NamedTuple):
    """The words in a batch of complete texts, as byte offsets into the concatenated `content`."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""


def iter_word_batches(column: pa.Array) -> Iterator[WordSpans]:
    """Yield word spans for small batches of texts from a binary column with no nulls."""
    texts, batch_bytes = [], 0
    for text in values(column):
        texts.append(text)
        batch_bytes += len(text) + 1
        if batch_bytes >= _BATCH_BYTES:
            yield _split_words(texts)
            texts, batch_bytes = [], 0
    yield _split_words(texts)


def _split_words(texts: list[bytes]) -> WordSpans:
    content = b" ".join([b"", *texts, b" " * _PART_BYTES])
    codes = np.frombuffer(content, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordSpans(
        content, edges[::2], edges[1::2], edges.searchsorted(text_offsets, "right") // 2
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each full word after ASCII lowercasing."""
    content = words.content.lower()
    starts = words.starts
    lengths = words.ends - words.starts
    uint64_view = np.ndarray(len(content) - _PART_BYTES, "<u8", content, strides=(1,))

    def pack_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = 64 - 8 * np.minimum(remaining, _PART_BYTES)
        return uint64_view[offsets] << unused_bits.view(np.uint64) | remaining.view(
            np.uint64
        )

    hashes = _fmix64(pack_chunks(starts, lengths))
    for offset in range(_PART_BYTES, _LONG_WORD_BYTES, _PART_BYTES):
        (pending,) = (lengths > offset).nonzero()
        chunks = pack_chunks(starts[pending] + offset, lengths[pending] - offset)
        hashes[pending] = _fmix64(hashes[pending] ^ chunks)
    (long_indices,) = (lengths > _LONG_WORD_BYTES).nonzero()
    spans = zip(starts[long_indices].tolist(), words.ends[long_indices].tolist())
    long_hashes = [xxh3_64_intdigest(content[start:end]) for start, end in spans]
    hashes[long_indices] = np.array(long_hashes, np.uint64)
    return hashes


def _fmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer in place. It is bijective and avalanches all input bits."""
    for multiplier in _FMIX64_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(33)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(33)
    return hashes
