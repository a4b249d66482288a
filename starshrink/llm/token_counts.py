"""Count byte-level BPE tokens with a deterministic finite-state transducer.

The transducer reads characters and emits, on each transition, by how much the
number of tokens of the text so far changes. Its state holds what can still
matter: which kind of run the text is in, and for each suffix that a vocabulary
entry could continue, the token before that suffix. States and transitions are
compiled when a text first needs them.

Texts are cut into chunks at starts of words. A chunk can only be entered fresh
or with a space carried over, so its effect is a map from two entry states to
exit states and counts. The maps compose associatively; a parallel prefix scan
gives every chunk's true entry state, and all chunks of many texts are read in
step as array operations. Long stretches without spaces are cut as well, where a
few characters nearly always tell the state; each such state is checked against
the one that the characters before it lead to, and read again if it differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.llm.batches import text_blocks
from starshrink.llm.staging import beside
from starshrink.llm.tokens import SPLIT, vocabulary

CHUNK = 192
#: Characters read ahead of a cut inside a word, to find the state there.
LOOKBACK = 16
#: How often all pieces with a wrong entry state are read again at once, before they are read one after another.
RETRIES = 4
#: Transitions kept by a worker; beyond it, compilation starts afresh.
MAX_TRANSITIONS = 3_000_000
FRESH, CARRY = 0, 1
_SPACES = np.zeros(0x3002, bool)
_SPACES[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
_KINDS = (("letter", regex.compile(r"\p{L}")), ("number", regex.compile(r"\p{N}")), ("space", regex.compile(r"\s")))
#: An apostrophe that starts a run takes these letters with it.
_SHORT, _LONG = ("s", "t", "m", "d"), {"r": "e", "v": "e", "l": "l"}

Suffixes = tuple[tuple[bytes, bytes | None, int], ...]
_EMPTY: Suffixes = ((b"", None, 0),)


class Merges:
    """How the token count of a run changes as bytes are added to it.

    A run's last token is the one that byte-pair merging also chooses when it
    meets that token after the one before it, so tokens follow from suffixes.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ids = ranks
        self.starts = {t[:n] for t in ranks for n in range(1, len(t))}
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}
        self.pushed: dict[tuple[Suffixes, int], tuple[Suffixes, int]] = {}

    def count(self, piece: bytes) -> int:
        return len(self.encoding._encode_single_piece(piece))

    def follows(self, before: bytes | None, token: bytes) -> bool:
        key = before, token
        if key not in self.pairs:
            found = self.encoding._encode_single_piece((before or b"") + token)
            self.pairs[key] = found == ([self.ids[token]] if before is None else [self.ids[before], self.ids[token]])
        return self.pairs[key]

    def push(self, suffixes: Suffixes, added: bytes) -> tuple[Suffixes, int]:
        """Add bytes: the suffixes that stay open, and the change in the number of tokens."""
        change = 0
        for byte in added:
            key = suffixes, byte
            if key not in self.pushed:
                longer = [(s + bytes((byte,)), before, n) for s, before, n in suffixes]
                token, now = next((s, n + 1) for s, before, n in longer if s in self.ids and self.follows(before, s))
                self.pushed[key] = (*((s, before, n - now) for s, before, n in longer if s in self.starts), (b"", token, 0)), now
            suffixes, now = self.pushed[key]
            change += now
        return suffixes, change


class Transducer:
    """Lazily compiled transitions over characters; see the module's description."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = Merges(ranks)
        self.reset()

    def reset(self) -> None:
        self.merges.pushed.clear()
        self.numbers: dict[tuple, int] = {("fresh",): FRESH, ("carry",): CARRY}
        self.states: list[tuple] = [("fresh",), ("carry",)]
        #: Where a state leads when a word follows, and what that adds to the count.
        self.settled = np.zeros((1024, 2), np.int64)
        self.settled[CARRY] = CARRY, 0
        self.size, self.used = 1 << 16, 0
        self.keys, self.values = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64)

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            k = self.numbers[state] = len(self.states)
            self.states.append(state)
            if k >= len(self.settled):
                self.settled = np.concatenate((self.settled, np.zeros_like(self.settled)))
            if state[0] == "space":
                _, _, last, change = state
                self.settled[k] = (CARRY, -change) if last == " " else (FRESH, self.merges.count(last.encode()) - change)
        return self.numbers[state]

    def _next(self, state: tuple, char: str) -> tuple[tuple, int]:
        push, name = self.merges.push, state[0]
        kind = next((k for k, p in _KINDS if p.match(char)), "other")
        raw = char.encode()
        if kind == "space":
            suffixes, change = push(state[1] if name == "space" else _EMPTY, raw)
            return ("space", suffixes, char, change), change
        if name == "space":
            to, settled = self.settled[self.numbers[state]].tolist()
            then, change = self._next(self.states[to], char)
            return then, settled + change
        if name == "carry":
            suffixes, change = push(_EMPTY, b" " + raw)
            return (kind, suffixes), change
        if name == "quote" and char in _SHORT:
            return ("fresh",), self.merges.count(b"'" + raw) - 1
        if name == "quote" and char in _LONG:
            suffixes, change = push(_EMPTY, raw)
            return ("short", suffixes, char), change
        if name == "short" and char == _LONG[state[2]]:
            return ("fresh",), self.merges.count(("'" + state[2] + char).encode()) - 1 - self.merges.count(state[2].encode())
        run = {"quote": "other", "short": "letter"}.get(name, name)
        if char == "'" and run != "other":
            return ("quote", push(_EMPTY, raw)[0]), 1
        suffixes, change = push(state[1] if run == kind else _EMPTY, raw)
        return (kind, suffixes), change

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.size.bit_length() + 1)).astype(np.int64)

    def _add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.used += len(keys)
        if 2 * self.used > self.size:
            old = self.keys >= 0
            keys, values = np.concatenate((self.keys[old], keys)), np.concatenate((self.values[old], values))
            while 2 * self.used > self.size:
                self.size *= 4
            self.keys, self.values = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]  # of keys that want one slot, the last gets it
            got = self.keys[slots] == keys
            self.values[slots[got]] = values[got]
            keys, values, slots = keys[~got], values[~got], (slots[~got] + 1) & (self.size - 1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Stored value of each key, -1 where there is none."""
        slots = self._slot(keys)
        found = self.keys.take(slots)
        out = self.values.take(slots)
        wrong = np.flatnonzero(found != keys)
        while len(wrong):
            out[wrong[found[wrong] < 0]] = -1
            wrong = wrong[found[wrong] >= 0]
            slots[wrong] = (slots[wrong] + 1) & (self.size - 1)
            found[wrong], out[wrong] = self.keys[slots[wrong]], self.values[slots[wrong]]
            wrong = wrong[found[wrong] != keys[wrong]]
        return out

    def step(self, states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in count, for many readers at once."""
        keys = states << 21 | chars
        found = self._find(keys)
        if (found < 0).any():
            new = np.unique(keys[found < 0])
            made = (self._next(self.states[k >> 21], chr(k & 0x1FFFFF)) for k in new.tolist())
            self._add(new, np.array([self._number(s) << 16 | (n + 0x8000) for s, n in made], np.int64))
            found = self._find(keys)
        return found >> 16, (found & 0xFFFF) - 0x8000

    def count(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text; ``chars`` are all texts' code points."""
        if self.used > MAX_TRANSITIONS:
            self.reset()
        begins, text = _chunks(chars, offsets)
        if not len(begins):
            return np.zeros(len(offsets) - 1, np.int64)
        exits, counts = self._maps(chars, begins, np.append(begins[1:], len(chars)))
        first = np.concatenate(([True], text[1:] != text[:-1]))
        goes_on = np.append(~first[1:], False)
        settled = self.settled[exits]
        counts += np.where(goes_on[:, None], settled[:, :, 1], 0)
        entry = np.where(first, FRESH, _entries(settled[:, :, 0], first))
        return np.bincount(text, counts[np.arange(len(text)), entry], len(offsets) - 1).astype(np.int64)

    def _maps(self, chars: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token count of each chunk for either entry state; long chunks are read in pieces."""
        long = ends - begins >= 4 * CHUNK
        heads = np.where(long, begins + CHUNK, ends)
        exits, counts = self._read(chars, begins, heads)
        agreed = exits[:, 0] == exits[:, 1]
        whole, cut = np.flatnonzero(long & ~agreed), np.flatnonzero(long & agreed)
        if len(whole):
            exits[whole], counts[whole] = self._read(chars, begins[whole], ends[whole])
        if len(cut):
            last, more = self._follow(chars, exits[cut, 0], heads[cut], ends[cut])
            exits[cut], counts[cut] = last[:, None], counts[cut] + more[:, None]
        return exits, counts

    def _follow(self, chars: np.ndarray, entry: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token count of long stretches whose entry states are known."""
        pieces = -(-(ends - begins) // CHUNK)
        stretch, first = np.repeat(np.arange(len(begins)), pieces), np.cumsum(pieces) - pieces
        at = begins[stretch] + (np.arange(len(stretch)) - first[stretch]) * CHUNK
        stop = np.minimum(at + CHUNK, ends[stretch])
        states, _ = self._run(chars, np.full(len(at), FRESH, np.int64), at - LOOKBACK, at)
        states[first] = entry
        exits, counts = self._run(chars, states, at, stop)
        tries = 0
        while True:
            wrong = states[1:] != exits[:-1]
            wrong[first[1:] - 1] = False
            again = np.flatnonzero(wrong) + 1
            if not len(again):
                return exits[first + pieces - 1], np.add.reduceat(counts, first)
            if tries >= RETRIES:
                again = again[np.unique(stretch[again], return_index=True)[1]]
            states[again] = exits[again - 1]
            exits[again], counts[again] = self._run(chars, states[again], at[again], stop[again])
            tries += 1

    def _run(self, chars: np.ndarray, states: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and change in count of each piece, entered in its state."""
        order = np.argsort(begins - ends, kind="stable")
        at, sizes, now, counts = begins[order], (ends - begins)[order], states[order], np.zeros(len(order), np.int64)
        for place in range(int(sizes[0])):
            n = int(np.searchsorted(-sizes, -place, "left"))
            now[:n], change = self.step(now[:n], chars[at[:n] + place])
            counts[:n] += change
        back = np.argsort(order)
        return now[back], counts[back]

    def _read(self, chars: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token count of each chunk, read from both entry states."""
        order = np.argsort(begins - ends, kind="stable")
        at, sizes = begins[order], (ends - begins)[order]
        states, counts = np.full(len(at), FRESH, np.int64), np.zeros(len(at), np.int64)
        # The second reader of a chunk is dropped once it agrees with the first, usually after a word.
        second, others, more = np.arange(len(at)), np.full(len(at), CARRY, np.int64), np.zeros(len(at), np.int64)
        exits, extra = np.full(len(at), -1, np.int64), np.zeros(len(at), np.int64)
        for place in range(int(sizes[0])):
            n = int(np.searchsorted(-sizes, -place, "left"))
            if len(second):
                going = second < n
                now, change = self.step(others[going], chars[at[second[going]] + place])
                others[going], more[going] = now, more[going] + change
            states[:n], change = self.step(states[:n], chars[at[:n] + place])
            counts[:n] += change
            if len(second):
                agreed = others == states[second]
                extra[second[agreed]] = more[agreed] - counts[second[agreed]]
                second, others, more = second[~agreed], others[~agreed], more[~agreed]
        extra[second], exits[second] = more - counts[second], others
        back = np.argsort(order)
        both = np.stack((states, np.where(exits < 0, states, exits)), 1)
        return both[back], np.stack((counts, counts + extra), 1)[back]


def _chunks(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks begin, and whose they are: each text's start, and starts of words about ``CHUNK`` apart."""
    space = _SPACES[np.minimum(chars, len(_SPACES) - 1)]
    words = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    nearest = np.searchsorted(words, np.arange(CHUNK, len(chars), CHUNK))
    begins = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], words[nearest[nearest < len(words)]])))
    return begins, np.searchsorted(offsets, begins, "right") - 1


def _entries(maps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Entry state of each chunk, by a parallel prefix scan over the chunks' state maps.

    The first chunk of a text is entered fresh, so its map is constant and
    what comes before it has no effect.
    """
    maps = np.where(first[:, None], maps[:, :1], maps)
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    return np.concatenate(([FRESH], maps[:-1, FRESH]))


@lru_cache(maxsize=2)
def _transducer(path: str) -> tuple[Transducer, list[str]]:
    ranks, special = vocabulary(path)
    return Transducer(ranks), list(special)


def _count_texts(texts: pa.Array, path: str) -> np.ndarray:
    machine, special = _transducer(path)
    line = "".join(texts.to_pylist())
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    marks = sorted((m.start(), m.end()) for s in special for m in regex.finditer(regex.escape(s), line)) if any(s in line for s in special) else []
    chars = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    if not marks:
        return machine.count(chars, offsets)
    # A special token inside a text is one token, and what stands on either side of it is a text of its own.
    marks = [m for m in marks if np.searchsorted(offsets, m[0], "right") == np.searchsorted(offsets, m[1], "left")]
    cuts = np.unique(np.concatenate((offsets, np.array(marks, np.int64).ravel())))
    counts = machine.count(chars, cuts)
    counts[np.searchsorted(cuts, [m[0] for m in marks])] = 1
    return np.bincount(np.searchsorted(offsets, cuts[:-1], "right") - 1, counts, len(sizes)).astype(np.int64)


def count_tokens(documents: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id") -> DataFrame:
    """UTF-8 bytes and tokens of each whole text: ``id_col``, n_bytes and n_tokens. A null or empty text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, offsets in text_blocks(batches):
            texts = pc.fill_null(rows.column("text").cast(pa.large_string()), "")
            yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(np.diff(offsets)), pa.array(_count_texts(texts, tokenizer_path))],
                                             [id_col, "n_bytes", "n_tokens"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return docs.mapInArrow(run, beside(docs, id_col, "n_bytes long, n_tokens long"))
