"""Words and hashes of many texts at once, as numpy arrays.

A text is treated as its UTF-8 bytes. All texts of a block lie end to end in
one byte array, so finding words and hashing them costs a few array passes for
the whole block instead of a Python call per word. Blocks are cut between
texts, at about ``BLOCK_BYTES`` or ``BLOCK_TEXTS`` texts; a longer text is a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Word bytes: everything but ASCII whitespace, and ASCII digits and letters plus all non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# By code point up to U+FFFF: characters of scripts without spaces between words, each a term
# of its own, and punctuation outside ASCII that such scripts use.
_ALONE, _BETWEEN = 1, 2
_KINDS = np.zeros(1 << 16, np.uint8)
for _first, _last in [(0x0E00, 0x0EFF), (0x0F00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF),
                      (0x1A20, 0x1AAF), (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F),
                      (0x31A0, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
                      (0xFF66, 0xFF9F)]:
    _KINDS[_first:_last + 1] = _ALONE
for _first, _last in [(0x0F0B, 0x0F14), (0x104A, 0x104B), (0x17D4, 0x17DA), (0x2010, 0x205F),
                      (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB),
                      (0xFE10, 0xFE1F), (0xFE30, 0xFE6F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20),
                      (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]:
    _KINDS[_first:_last + 1] = _BETWEEN


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the MurmurHash3 finaliser)."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if len(_POWERS[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


class Block:
    """Texts laid end to end: ``data`` bytes, text d at ``bounds[d]:bounds[d + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int = 0) -> None:
        self.data, self.bounds, self.first_row = data, bounds, first_row

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(len(self.data))[0], out=sums[1:])
        return sums

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(_LOWER[self.data], self.bounds, self.first_row)

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
        inverse = _powers(len(self.data) + 1)[1]
        return mix((self._sums[end] - self._sums[begin]) * inverse[begin])

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes from each position on, text ends ignored."""
        n = max(0, len(self.data) - size + 1)
        return mix((self._sums[size:size + n] - self._sums[:n]) * _powers(len(self.data) + 1)[1][:n])

    def words(self, kept: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of each word, and where each text's words begin (one more at the end)."""
        return self._runs(kept[self.data], self.bounds)

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``words`` of letters and digits, but scripts without spaces go by character."""
        inside = ALPHANUMERIC[self.data]
        lead = np.flatnonzero(self.data >= 0xE0)  # characters of three or four bytes
        if not len(lead):
            return self._runs(inside, self.bounds)
        one, two, three = (self.data[np.minimum(lead + k, len(self.data) - 1)].astype(np.int64)
                           for k in range(3))
        kind = _KINDS[(one & 15) << 12 | (two & 63) << 6 | three & 63]
        # Four bytes: ideographs from U+20000 on.
        kind = np.where(one >= 0xF0, np.where((one == 0xF0) & (two >= 0xA0), _ALONE, 0), kind)
        for k in range(3):
            place = lead[kind == _BETWEEN] + k
            inside[place[place < len(inside)]] = False
        alone = kind == _ALONE
        return self._runs(inside, np.concatenate([
            self.bounds, lead[alone], lead[alone] + np.where(one[alone] >= 0xF0, 4, 3)]))

    def _runs(self, inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of the bytes that are ``inside``, cut before the given places."""
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = cuts[(cuts > 0) & (cuts < len(inside))]
        before[edges] = after[edges - 1] = False
        begin = np.flatnonzero(inside & ~before)
        return begin, np.flatnonzero(inside & ~after) + 1, np.searchsorted(begin, self.bounds)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, most: int = BLOCK_TEXTS) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; a null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        stop = min(stop, row + most)
        yield Block(data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row], row)
        row = stop


def text_of(block: Block, row: int) -> bytes:
    return block.data[block.bounds[row]:block.bounds[row + 1]].tobytes()
