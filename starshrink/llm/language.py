"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton recognises every substring of a sample of
its text. An unknown text is parsed greedily into the longest phrases that each
sample contains; a text needs few phrases of a sample in its own language. The
phrase count times the bits that name a place in the sample, per letter, is the
cross-entropy estimate by which the languages are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshrink.llm.batches import text_blocks
from starshrink.llm.staging import beside

#: Bounds of the labelled sample, for each language: texts, and characters of all of them together.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 48_000
#: Letters parsed in one go; phrases end at the border of a block of them.
BLOCK = 256
UNDETERMINED = "und"
_SPACE, _PAD = 0, 1


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep bytes of letters, and one separator for what stands between them (lower-case UTF-8 in)."""
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    total = np.concatenate(([0], np.cumsum(keep)))
    return np.where(letter, data, _SPACE).astype(np.uint8)[keep], total[offsets]


@dataclass
class _Automaton:
    """Substrings of one sample. ``step[state + code]`` is twice the next state, plus one if a phrase ended."""

    codes: np.ndarray
    width: int
    step: np.ndarray
    bits: float


@lru_cache(maxsize=1)
def _automata(samples: tuple[bytes, ...]) -> list[_Automaton]:
    """One automaton for each sample. A worker keeps those of its latest job only: each takes tens of megabytes."""
    return [_automaton(s) for s in samples]


def _automaton(sample: bytes) -> _Automaton:
    used = sorted({_SPACE, *sample})
    code = {b: k for k, b in enumerate(used)}
    links, lengths, edges, last = [-1], [0], [{}], 0
    for b in sample:
        c, new, at = code[b], len(links), last
        lengths.append(lengths[last] + 1)
        links.append(0)
        edges.append({})
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = links[at]
        if at >= 0:
            found = edges[at][c]
            if lengths[found] == lengths[at] + 1:
                links[new] = found
            else:
                copy = len(links)
                lengths.append(lengths[at] + 1)
                links.append(links[found])
                edges.append(dict(edges[found]))
                while at >= 0 and edges[at].get(c) == found:
                    edges[at][c] = copy
                    at = links[at]
                links[found] = links[new] = copy
        last = new
    # A byte that continues no phrase ends it and starts the next one from the root.
    width = len(used) + 2
    unknown, pad = width - 2, width - 1
    root = np.zeros(width, np.int32)
    root[list(edges[0])] = list(edges[0].values())
    step = np.tile(root * width * 2 + 1, (len(links), 1))
    for state, out in enumerate(edges):
        step[state, list(out)] = np.fromiter(out.values(), np.int64, len(out)) * width * 2
    step[:, unknown] = 1
    step[:, pad] = np.arange(len(links)) * width * 2
    codes = np.full(256, unknown, np.int32)
    codes[used] = np.arange(len(used))
    codes[_PAD] = pad
    return _Automaton(codes, width, step.ravel(), float(np.log2(len(sample) + 2)))


def _phrases(automaton: _Automaton, columns: np.ndarray) -> np.ndarray:
    """Number of phrases of each block; ``columns`` holds the blocks' bytes, one row for each place."""
    state = np.zeros(columns.shape[1], np.int32)
    ended = np.ones(columns.shape[1], np.int32)
    codes = automaton.codes
    for column in columns:
        found = automaton.step.take(state + codes.take(column))
        ended += found & 1
        state = found >> 1
    return ended


def _blocks(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay each text's letters out in blocks; gives bytes by place and block, and each block's text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), counts)
    out = np.full(len(text) * BLOCK, _PAD, np.uint8)
    first = np.cumsum(counts) - counts
    out[np.arange(len(letters)) + np.repeat(first * BLOCK - offsets[:-1], sizes)] = letters
    return np.ascontiguousarray(out.reshape(-1, BLOCK).T), text


def learn_languages(documents: DataFrame, *, id_col: str = "doc_id", label_col: str = "lang",
                    learn_from: Column | None = None) -> dict[str, bytes]:
    """A sample of each language's text: about ``SAMPLE_CHARS`` characters of up to about ``SAMPLE_TEXTS`` texts.

    The fewer texts a language has, the more is taken of each, up to whole
    texts. Rows are chosen by a hash of the id and excerpts lie at hashed places,
    so the sample does not depend on how the table is stored. Rows without text
    or label teach nothing. Its size depends on the number of languages only.
    """
    known = documents.where(F.col(label_col).isNotNull() & (F.length("text") > 0))
    if learn_from is not None:
        known = known.where(learn_from)
    counts = {r[0]: r[1] for r in known.groupBy(F.col(label_col).cast("string")).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))))
    luck = F.xxhash64(F.col(id_col).cast("string"))
    each = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, -(-SAMPLE_CHARS // min(n, SAMPLE_TEXTS))))),
                        F.col(label_col).cast("string"))
    room = F.greatest(F.lit(1), F.length("text") - each + 1)
    rows = (known.where(F.pmod(luck, F.lit(1 << 30)) < F.element_at(share, F.col(label_col).cast("string")) * (1 << 30))
            .select(F.col(label_col).cast("string").alias("lang"), luck.alias("luck"),
                    F.col("text").substr((F.pmod(F.shiftright(luck, 30), room) + 1).cast("int"), each).alias("text"))
            .orderBy("lang", "luck", "text").collect())
    out: dict[str, bytes] = {}
    for lang in counts:
        line = " ".join(r["text"] for r in rows if r["lang"] == lang).lower().encode()
        data = np.frombuffer(line, np.uint8)
        if len(data):
            out[lang] = _letters(data, np.array([0, len(data)]))[0].tobytes()
    return out


def identify_language(documents: DataFrame, samples: dict[str, bytes], *, id_col: str = "doc_id") -> DataFrame:
    """The language of each whole text: ``id_col``, lang_pred and score.

    The score (0 to 1) is the winner's share of likelihood among the learned
    languages. A null text, one without a letter, or any text when nothing was
    learned is ``und`` with score 0. Equal languages go to the first by name.
    """
    names = sorted(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = _automata(tuple(samples[n] for n in names))
        for rows, _, _ in text_blocks(batches):
            texts = pc.fill_null(pc.utf8_lower(rows.column("text").cast(pa.large_string())), "")
            (_, data, offsets), = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=1 << 62)
            letters, offsets = _letters(data, offsets)
            columns, text = _blocks(letters, offsets)
            bits = np.array([np.bincount(text, _phrases(m, columns), rows.num_rows) * m.bits for m in machines]
                            or np.zeros((1, rows.num_rows)))
            best = bits.argmin(0)
            score = 1 / np.exp(np.maximum(bits.min(0) - bits, -700) * np.log(2)).sum(0)
            spoken = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            yield pa.RecordBatch.from_arrays([
                rows.column(id_col),
                pa.array(np.where(spoken, np.array(names or [UNDETERMINED], object)[best], UNDETERMINED), pa.string()),
                pa.array(np.where(spoken, score, 0.0)),
            ], [id_col, "lang_pred", "score"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return docs.mapInArrow(run, beside(docs, id_col, "lang_pred string, score double"))
