"""Text helpers that run inside Arrow tasks: bounded blocks of bytes, words and their hashes.

A word is a run of ASCII letters and digits or of any characters outside
ASCII; A-Z count as a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # text handled at once; a longer document is a block of its own


def _word_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    keep = [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
    table[keep] = keep
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


#: Lower-cased byte for every byte of a word, 0 for every other byte.
WORD_BYTES = _word_table()
_TO_SPACES = bytes(int(b) or 0x20 for b in WORD_BYTES)


def words_of(text: bytes) -> list[bytes]:
    """The words of one UTF-8 text, in order."""
    return text.translate(_TO_SPACES).split()


def as_bytes(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes of each text; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    return pc.fill_null(texts, b"") if texts.null_count else texts


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive documents as (bytes, offsets): document i of a block is ``bytes[offsets[i]:offsets[i + 1]]``."""
    texts = as_bytes(texts)
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_PLACES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a block, and where each document's words start in that list."""
    n_docs = len(offsets) - 1
    letters = WORD_BYTES[data]
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n_docs + 1, np.int64)
    letters = letters[inside]
    starts = np.cumsum(inside)[starts] - 1  # positions among the letters alone
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    terms = (letters.astype(np.uint64) + (place >> 8).astype(np.uint64) * np.uint64(257)) * _PLACES[place & 255]
    return mix(np.add.reduceat(terms, starts)), firsts


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and how many each document has.

    A document of fewer words, but not none, has one shingle of all its words.
    """
    words, firsts = word_hashes(data, offsets)
    n_words = np.diff(firsts)
    ends = np.repeat(firsts[1:], n_words)
    at = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for j in range(width):
        total += np.where(at + j < ends, padded[j:j + len(words)], np.uint64(0)) * _PLACES[j]
    whole = (at + width <= ends) | ((at == np.repeat(firsts[:-1], n_words)) & np.repeat(n_words < width, n_words))
    return mix(total[whole]), np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
