"""Find stretches of text that repeat themselves, word for word, three times or more in a row.

A run is a longest stretch of words with some period. By the runs theorem, the
least rotation of a run's period (its Lyndon root) is the longest Lyndon word at
its place, under one of the two orders of the words. Baier's grouping, the first
phase of his suffix sorter, gives the longest Lyndon words of all places; those
followed by a copy of themselves are extended both ways by longest common
extensions, and each extended root is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.llm.batches import Words, run_hashes, text_blocks
from starshrink.llm.staging import beside

#: Words and periods that a stretch must have to count as a run.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Every stretch of this many words inside a run occurs in it again, one period earlier or later.
_SEED = MIN_WORDS // MIN_PERIODS


def lyndon_lengths(text: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by the Lyndon word known to start there. The groups are
    gone through from the greatest word down. When a group's turn comes, its
    words are complete, and each extends the word of the nearest place before
    it that has not had its turn; places with the same longer word move to a new
    group just above their old one. Takes time in proportion to the text, but
    for sorting the letters and the groups' places.
    """
    letters = sorted(set(text))
    number = {letter: k for k, letter in enumerate(letters)}
    group_of = [number[x] for x in text]
    members: list[list[int]] = [[] for _ in letters]
    for place, group in enumerate(group_of):
        members[group].append(place)
    size = [len(m) for m in members]
    below = list(range(-1, len(letters) - 1))
    above = list(range(1, len(letters) + 1))
    length, before = [1] * len(text), [-2] * len(text)  # -2: has not had its turn

    group = len(letters) - 1
    while group >= 0:
        places = members[group]
        if len(places) > 1:
            places = sorted(p for p in places if group_of[p] == group)
        elif places and group_of[places[0]] != group:
            places = []
        extended: dict[int, int] = {}
        for place in places:
            last = place - 1
            while last >= 0 and before[last] != -2:
                last = before[last]
            before[place] = last
            if last >= 0:
                extended[last] = extended.get(last, 0) + 1
        if extended:
            step = length[places[0]]
            moves: dict[tuple[int, int], list[int]] = {}
            for place, times in extended.items():
                length[place] += times * step
                moves.setdefault((times, group_of[place]), []).append(place)
            for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
                moved = moves[times, old]
                if len(moved) == size[old]:  # the whole group: nothing stays below it
                    continue
                size[old] -= len(moved)
                new, upper = len(members), above[old]
                members.append(moved)
                size.append(len(moved))
                below.append(old)
                above.append(upper)
                above[old] = below[upper] = new
                for place in moved:
                    group_of[place] = new
        group = below[group]
    return length


def _repeated_stretches(words: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches of a block whose every ``_SEED`` words occur twice in their text.

    No run reaches beyond such a stretch, and prose has few of them.
    """
    seeds = run_hashes(words, _SEED) ^ run_hashes(found.text().astype(np.uint64), 1)
    inside = np.flatnonzero(np.arange(len(words)) + _SEED <= found.stop())
    _, same, times = np.unique(seeds[inside], return_inverse=True, return_counts=True)
    again = inside[times[same] > 1]
    breaks = np.flatnonzero((np.diff(again) > 1) | (found.text()[again[1:]] != found.text()[again[:-1]])) + 1
    first, last = again[np.append(0, breaks)[:len(again)]], again[np.append(breaks, len(again))[:len(again)] - 1] + _SEED
    long = last - first >= MIN_WORDS
    return first[long], last[long]


def _block_names(text: np.ndarray) -> list[np.ndarray]:
    """Numbers for the stretches of 1, 2, 4, ... letters from each place, equal for equal stretches, until none is equal."""
    names = [text]
    while len(names[-1]) > 1 << (len(names) - 1):
        shorter, half = names[-1], 1 << (len(names) - 1)
        kinds, longer = np.unique(shorter[:-half] * (shorter.max() + 1) + shorter[half:], return_inverse=True)
        if len(kinds) == len(longer):
            break
        names.append(longer)
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, *, backwards: bool = False) -> np.ndarray:
    """How many letters are equal from places a and b on (a < b), or before them."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        name, block = names[level], 1 << level
        i, j = (a - length - block, b - length - block) if backwards else (a + length, b + length)
        inside = (i >= 0) & (j < len(name))
        length[inside] += block * (name[i[inside]] == name[j[inside]])
    return length


def find_runs(words: np.ndarray, found: Words) -> np.ndarray:
    """Rows of start, length and period of all runs in a block of texts, by start and period; starts count from the block's first word."""
    first, last = _repeated_stretches(words, found)
    if not len(first):
        return np.zeros((0, 3), np.int64)
    # The stretches one after the other, each closed by a letter of its own that is smaller than any word.
    place = np.concatenate([np.append(np.arange(a, b), -1) for a, b in zip(first, last)])
    ends = place < 0
    kinds, letter = np.unique(words[place], return_inverse=True)
    close = np.cumsum(ends[::-1])[::-1]
    names = _block_names(np.where(ends, close, letter + len(first) + 1))
    runs = []
    for order in (letter, len(kinds) - 1 - letter):
        root = np.array(lyndon_lengths(np.where(ends, close, order + len(first) + 1).tolist()))
        at = np.flatnonzero(~ends)
        at = at[root[at + root[at]] == root[at]]
        period = root[at]
        right, left = _common(names, at, at + period), _common(names, at, at + period, backwards=True)
        length = left + period + right
        kept = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs.append(np.stack((place[at - left], length, period), 1)[kept])
    runs = np.unique(np.concatenate(runs), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(found: Words, offsets: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The texts' words but for the dropped ones, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text, start, end = found.text()[kept], found.start[kept], found.end[kept]
    followed = np.append(text[1:] == text[:-1], False)[:len(kept)]
    data = found.data.copy()
    data[end[followed]] = 0x20
    edge = np.zeros(len(data) + 2, np.int64)
    edge[start] += 1
    edge[end + followed] -= 1
    inside = np.cumsum(edge)[:len(data)] > 0
    until = np.append(0, np.cumsum(inside))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(until), pa.py_buffer(data[inside]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for block, data, offsets in text_blocks(batches):
        found = Words(data, offsets, fold=False)
        runs = find_runs(found.hashes(), found)
        # A word goes if it lies in any run behind that run's first period.
        edge = np.zeros(len(found) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        first = np.searchsorted(runs[:, 0], found.first).astype(np.int32)
        runs[:, 0] -= found.first[np.searchsorted(found.first, runs[:, 0], "right") - 1]
        listed = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], fields=list(entry))
        yield pa.RecordBatch.from_arrays([
            block.column(0), pa.array(found.count.astype(np.int64)), pa.ListArray.from_arrays(pa.array(first), listed),
            _without(found, offsets, np.cumsum(edge)[:-1] > 0).cast(pa.string())], names=[block.schema.names[0], "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The runs of each text, and the text with each run cut down to its first period.

    Returns, per input row, ``id_col``, n_words, runs (an array of start, length
    and period in words, by start and period) and collapsed: the words outside
    of runs and those of each run's first period, joined by one space. Words end
    at ASCII white space only. A null text has no words; a repeated row is
    handled like any other.
    """
    rows = documents.select(id_col, F.col("text").cast("string"))
    schema = beside(rows, id_col, "n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return rows.mapInArrow(_collapse, schema)
