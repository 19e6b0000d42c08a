"""Words and word windows of whole text batches as flat NumPy arrays.

A batch of texts is looked at as one run of UTF-8 bytes. Word borders, word
hashes and hashes of word windows are computed for all texts of the batch at
once, so the cost per word is a few array operations and no Python object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Space and the ASCII control characters from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    table = np.full(count, base, dtype=np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table, dtype=np.uint64)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the ``len + 1`` borders between its
    texts; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, borders, data = texts.buffers()
    offsets = np.frombuffer(borders, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch: ``starts``/``ends`` are byte positions, ``borders``
    the word numbers at which each text begins, ``hashes`` one value per word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))


def find_words(texts: pa.Array, spaces: np.ndarray = SPACES, lower: bool = False, change: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Split every text of the batch at the bytes marked in ``spaces``; with
    ``lower``, capitals count as small letters in the hashes. ``change`` may
    replace bytes beforehand."""
    data, offsets = utf8_bytes(texts)
    data = data if change is None else change(data)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(spaces[data], out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # A text's border also ends a word that reaches up to it.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    split = inner[inside[inner] & inside[inner + 1]]
    opens[split] = True
    closes[split] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    borders = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, borders, range_hashes(lowered(data) if lower else data, starts, ends))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: int = 1 << 22) -> np.ndarray:
    """A 64-bit hash of the bytes in each range ``[start, end)``; equal bytes
    have equal hashes in every batch. Ranges are ordered by start and shorter
    than ``chunk`` bytes wherever they overlap a chunk's border."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(int(np.searchsorted(starts, low + chunk)), at + 1)
        high = int(ends[at:stop].max())
        ups = powers(_BASE, high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * ups, out=sums[1:])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        downs = powers(_INVERSE, int(first.max()) + 1)
        out[at:stop] = (sums[last] - sums[first]) * downs[first]
        at = stop
    return mix(out)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes, built from
    runs of half the length. Runs over text borders are the caller's to skip."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    if length == 1:
        return words
    half = length // 2
    left, right = window_hashes(words, half), window_hashes(words, length - half)
    count = len(words) - length + 1
    return mix(left[:count] * np.uint64(0xD6E8FEB86659FD93) + right[half : half + count] + np.uint64(length))


def inside_texts(borders: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows of ``length`` words lie within one text."""
    count = max(int(borders[-1]) - length + 1, 0)
    sizes = np.diff(borders)
    last = np.repeat(borders[1:], sizes)[:count]
    return np.arange(count) + length <= last


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of ASCII and Latin-1 made small."""
    capital = (data >= 0x41) & (data <= 0x5A)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (capital.astype(np.uint8) << 5)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part take at most ``size`` bytes
    (a longer text stands alone). Keeps the arrays made from them small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            stop = max(int(np.searchsorted(ends, before + size, side="right")), at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """For each text, its words marked in ``keep`` joined by one space."""
    starts, sizes = words.starts[keep], words.ends[keep] - words.starts[keep] + 1
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(starts - ends + sizes, sizes) + np.arange(total)
    out = np.append(words.data, np.uint8(0x20))[source]
    out[ends - 1] = 0x20
    kept = np.concatenate([[0], np.cumsum(keep)])[words.borders]
    borders = np.concatenate([[0], ends])[kept]
    # The last word's space is left out: each text but the first starts behind one.
    pieces = [out[start : max(stop - 1, start)].tobytes().decode() for start, stop in zip(borders[:-1], borders[1:], strict=True)]
    return pa.array(pieces, pa.string())


def spaced_words(words: Words, texts: pa.Array, keep: np.ndarray) -> pa.Array:
    """Each text without the words not marked in ``keep`` and the white space
    before them; every other byte stays."""
    _, offsets = utf8_bytes(texts)
    # What belongs to a word starts where the one before it ends, or with its text.
    before = np.maximum(np.concatenate([[0], words.ends])[:-1], offsets[:-1][words.text_of()])
    edges = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.add.at(edges, before[~keep], 1)
    np.add.at(edges, words.ends[~keep], -1)
    stays = np.cumsum(edges[:-1]) == 0
    borders = np.concatenate([[0], np.cumsum(stays)])[offsets]
    out = words.data[stays]
    return pa.array([out[start:stop].tobytes().decode() for start, stop in zip(borders[:-1], borders[1:], strict=True)], pa.string())
