"""N-grams of a batch of texts as slices of one buffer, hashed and interned with NumPy.

``Grams`` cuts texts into words, writes the words of all texts into one buffer with a space after
each, and names every run of consecutive words by its place there.  All operations work on the whole
batch at once: no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are cut at once; a longer text is a part of its own.
PART_BYTES = 1 << 21

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ABOVE_ASCII = np.arange(256) > 0x7F
#: Bytes of words of letters, and of words of letters and digits; all characters above ASCII count as letters.
LETTERS = _ABOVE_ASCII | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
LETTERS_AND_DIGITS = LETTERS | np.isin(np.arange(256), list(b"0123456789"))

# The constants of the xxHash64 specification.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_SHORT = 32


def parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A batch of UTF-8 texts in parts of bounded size: first row, bytes, and where each row begins.

    Every text ends in a space, so words don't go on in the next one.  A null is an empty text.
    """
    space, nothing = (pa.scalar(end, pa.large_binary()) for end in (b" ", b""))
    texts = pc.binary_join_element_wise(texts.cast(pa.large_binary()).fill_null(b""), space, nothing)
    _, places, data = texts.buffers()
    starts = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data, np.uint8) if len(texts) else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + PART_BYTES, "right")) - 1)
        yield row, letters[starts[row] : starts[end]], starts[row:end] - starts[row]
        row = end


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lanes(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``buffer`` (which ends in eight spare bytes) as a number."""
    return np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))


class Grams:
    """All runs of ``least`` to ``most`` consecutive words of some texts.

    ``starts`` and ``sizes`` are slices of ``buffer``, which joins words by one space, with A-Z
    lower-cased; ``rows`` says which text each is from.
    """

    def __init__(self, letters: np.ndarray, row_starts: np.ndarray, word_bytes: np.ndarray, least: int = 1, most: int = 1) -> None:
        kept = word_bytes[letters]
        kept[1:] |= kept[:-1]  # and the byte after each word
        joined = np.where(word_bytes, _LOWER, 32).astype(np.uint8)[letters[kept]]
        self.buffer = np.append(joined, np.zeros(8, np.uint8))
        end = np.flatnonzero(joined == 32)
        begin = np.append(0, end[:-1] + 1)[: len(end)]
        words = np.searchsorted(end, np.cumsum(np.add.reduceat(kept, row_starts, dtype=np.int64)))
        self.word_rows = np.repeat(np.arange(len(row_starts)), np.diff(words, prepend=0))
        starts, sizes, rows = [], [], []
        for n in range(least, most + 1):
            last = max(len(begin) - n + 1, 0)
            together = self.word_rows[:last] == self.word_rows[n - 1 :]
            starts.append(begin[:last][together])
            sizes.append((end[n - 1 :] - begin[:last])[together])
            rows.append(self.word_rows[:last][together])
        self.starts, self.sizes, self.rows = (np.concatenate(x) for x in (starts, sizes, rows))

    def text(self, at: int) -> bytes:
        """The bytes of gram ``at``."""
        return self.buffer[self.starts[at] : self.starts[at] + self.sizes[at]].tobytes()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """The xxHash64 of every gram.  Those of 32 bytes and more are hashed one by one."""
        lanes, size = _lanes(self.buffer), self.sizes
        hashes = np.uint64(seed) + _P5 + size.astype(np.uint64)
        done = size & ~7
        for k in range(3):
            at = np.flatnonzero(size >= 8 * k + 8)
            lane = _rotated(lanes[self.starts[at] + 8 * k] * _P2, 31) * _P1
            hashes[at] = _rotated(hashes[at] ^ lane, 27) * _P1 + _P4
        at = np.flatnonzero(size & 4)
        half = lanes[self.starts[at] + done[at]] & np.uint64(0xFFFFFFFF)
        hashes[at] = _rotated(hashes[at] ^ (half * _P1), 23) * _P2 + _P3
        done = size & ~3
        for k in range(3):
            at = np.flatnonzero(size & 3 > k)
            hashes[at] = _rotated(hashes[at] ^ (self.buffer[self.starts[at] + done[at] + k] * _P5), 11) * _P1
        hashes = (hashes ^ (hashes >> np.uint64(33))) * _P2
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _P3
        hashes ^= hashes >> np.uint64(32)
        for at in np.flatnonzero(size >= _SHORT).tolist():
            hashes[at] = xxhash.xxh64_intdigest(self.text(at), seed)
        return hashes


def same_bytes(left: np.ndarray, left_starts: np.ndarray, right: np.ndarray, right_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether slices of equal ``sizes`` of two buffers (each with eight spare bytes) hold the same bytes."""
    same = np.ones(len(sizes), bool)
    one, other = _lanes(left), _lanes(right)
    open_ = np.flatnonzero((sizes > 0) & (sizes < _SHORT))
    done = 0
    while len(open_):
        rest = np.minimum(sizes[open_] - done, 8)
        differs = (one[left_starts[open_] + done] ^ other[right_starts[open_] + done]) << (np.uint64(64) - np.uint64(8) * rest.astype(np.uint64))
        same[open_[differs != 0]] = False
        done += 8
        open_ = open_[(differs == 0) & (sizes[open_] > done)]
    for at in np.flatnonzero(sizes >= _SHORT).tolist():
        a, b, n = left_starts[at], right_starts[at], sizes[at]
        same[at] = left[a : a + n].tobytes() == right[b : b + n].tobytes()
    return same


def intern(grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams, as places in ``grams``, and for every gram which of them it is.

    An open-addressed table with linear probing: a gram's hash says where to look first, a slot is
    the gram's own only if its bytes are equal, and otherwise the next slot is tried.
    """
    hashes = grams.hashes()
    mask = (1 << max(4, int(2 * len(hashes)).bit_length())) - 1
    holder = np.full(mask + 1, -1, np.int32)
    slot = (hashes & np.uint64(mask)).astype(np.int64)
    open_ = np.arange(len(hashes))
    while len(open_):
        free = open_[holder[slot[open_]] < 0]
        holder[slot[free]] = free
        held = holder[slot[open_]]
        fits = (hashes[held] == hashes[open_]) & (grams.sizes[held] == grams.sizes[open_])
        fits[fits] = same_bytes(grams.buffer, grams.starts[held[fits]], grams.buffer, grams.starts[open_[fits]], grams.sizes[open_[fits]])
        open_ = open_[~fits]
        slot[open_] = (slot[open_] + 1) & mask
    used = np.flatnonzero(holder >= 0)
    number = np.zeros(mask + 1, np.int32)
    number[used] = np.arange(len(used))
    return holder[used], number[slot]
