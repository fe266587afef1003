"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

The text operators compare and count words but never need their spelling, so a
batch of texts is split and hashed with a few array passes over its UTF-8 bytes
instead of one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; temporary arrays take about 30 times as much.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
#: Words between ASCII white space.
BETWEEN_SPACES = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_BYTES >= 0x80)

_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``first_row + i``, in order."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    #: The slice's bytes, and where in them each word begins and ends.
    raw: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def spell(self, words: np.ndarray) -> list[str]:
        """The words at these places, in lower case."""
        text = _LOWER[self.raw].astype(np.uint8).tobytes()
        return [text[a:b].decode() for a, b in zip(self.starts[words].tolist(), self.stops[words].tolist())]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES,
               slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Hash the words of every text, A-Z taken as a-z; a null text has none.

    ``word_bytes`` tells for each byte value whether it is part of a word.
    Slices hold whole texts and about ``slice_bytes`` bytes, so memory depends
    on the longest text and not on the batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    power = inverse = np.empty(0, np.uint64)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1)
        edges = ends[first:last + 1] - ends[first]
        raw = data[ends[first]:ends[last]]
        if len(raw) >= len(power):
            power, inverse = _powers(_BASE, len(raw) + 1), _powers(_INVERSE, len(raw) + 1)
        inside = word_bytes[raw]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        cuts = edges[(edges > 0) & (edges < len(raw))]
        begins[cuts] = inside[cuts]
        finishes[cuts - 1] = inside[cuts - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODES[raw] * power[:len(raw)], out=sums[1:])
        yield Words(first, mix((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, edges), raw, starts, stops)
        first = last
