"""Words and hashes of many texts at once, as numpy arrays over Arrow's text buffers.

Operators that read whole texts run inside ``mapInArrow``. A batch of texts is
one byte array; words are runs of bytes of a class, found and hashed for the
whole array in a few vector operations, so cost and memory follow the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def _word_bytes(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Bytes of words that are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = _word_bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Bytes of lines.
LINE = _word_bytes([0x0A])
#: Bytes of words that end at ASCII white space only.
NON_SPACE = _word_bytes([*range(0x09, 0x0E), 0x20])

_RANDOM = np.random.default_rng(20_240_607)
_EXACT = _RANDOM.integers(1, 2**63, 256, np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2^64, and of its inverse."""
    def run(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches into blocks of about ``max_bytes`` of text, one text at least.

    Gives the rows, their texts' UTF-8 bytes in one array, and the offset of
    each text in it (one more than there are rows). A null text has no bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, at, data = texts.buffers()
        offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            part = offsets[row:end + 1]
            yield batch.slice(row, end - row), data[part[0]:part[-1]], part - part[0]
            row = end


class Words:
    """The words of a block of texts: where they start and end, and whose they are."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NON_SPACE, *, fold: bool = True) -> None:
        inside = word_bytes[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], inside))[:-1] if len(data) else inside
        after = np.concatenate((inside, [False]))[1:] if len(data) else inside
        self.data, self.letters = data, _FOLDED if fold else _EXACT
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        #: Index of each text's first word; the last entry is the number of words.
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def text(self) -> np.ndarray:
        """For each word, the row of its text in the block."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def stop(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.first[1:], self.count)

    def prefix_hashes(self, *lengths: int | None) -> list[np.ndarray]:
        """Hashes of the first bytes of each word (None: of the whole word), A-Z as a-z if ``fold``."""
        size = len(self.data)
        power, inverse = _powers(max(BLOCK_BYTES, 1 << max(size, 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(self.letters[self.data] * power[:size], out=total[1:])
        low, back = total[self.start], inverse[self.start]
        return [mix((total[self.end if n is None else np.minimum(self.start + n, self.end)] - low) * back)
                for n in lengths]

    def hashes(self) -> np.ndarray:
        return self.prefix_hashes(None)[0]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word.

    Has as many entries as there are words; runs that pass the end of the
    array, or of a text, mean nothing and are for the caller to leave out.
    """
    padded = np.concatenate((words, np.zeros(length, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for k in range(length):
        total *= _STEP
        total += padded[k:k + len(words)]
    return mix(total)
