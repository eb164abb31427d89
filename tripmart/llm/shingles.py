"""Word and shingle hashes of whole text batches, computed with numpy over the UTF-8 bytes.

A word is a maximal run of characters other than space and the control characters 9 to 13.
Letters A-Z are lower-cased first; every other character counts as it is. Hashes are 64 bits
and do not depend on the process, the batch or the position of a text in it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Masks keeping the first 0 to 8 bytes of a little-endian word of 8 bytes.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
#: Longer words are digested one by one instead of 8 bytes at a time together.
_LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one-to-one, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and byte lengths of all words, and where each text's words start (one more at the end)."""
    raw, at = _bytes_and_offsets(texts)
    size = len(raw)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = _LOWER[raw]
    inside = ~_SEPARATOR[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < at[1:]]  # a text's first byte never continues the previous text
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), shape=(size + 1,), strides=(1,))
    hashes = mix(length.astype(np.uint64))
    live = np.flatnonzero(length <= _LONG_WORD)
    done = 0
    while len(live):
        left = np.minimum(length[live] - done, 8)
        hashes[live] = mix(hashes[live] ^ (eights[start[live] + done] & _FIRST_BYTES[left]))
        done += 8
        live = live[length[live] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        word = padded[start[i]:start[i] + length[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes, length, np.searchsorted(start, at)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text without words
    or a null has none.
    """
    hashes, _, at = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        rolled = mix(rolled + np.uint64(k + 1)) + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= n:
            sets.append(np.unique(rolled[begin:end - n + 1]))
        elif end > begin:
            whole = hashlib.blake2b(hashes[begin:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, dtype=np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
