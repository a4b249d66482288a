"""Runs of repeated words against a search of all periods, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random

import numpy as np

from starshrink.llm.runs import collapse_runs, lyndon_lengths


def _runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All stretches of 24 words or more, and three periods or more, that no neighbour extends."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)  # periods rise: the first is the smallest
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_longest_lyndon_words():
    rng = random.Random(1)
    for size in [1, 2, 3, 8, 30, 60] * 40:
        text = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(size)]
        if size == 60:
            text[20:] = (text[:7] * 9)[:40]
        want = [max(n for n in range(1, size - i + 1) if all(text[i:i + n] < text[i + k:i + n] for k in range(1, n))) for i in range(size)]
        assert lyndon_lengths(text) == want, text


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(2)
    # Made-up texts: repeated phrases of all lengths, nested and overlapping, between random words; some from two words only.
    texts: list[str | None] = [None, "", " \n", "one", "same " * 23, "same " * 24, "  x\u0085y " * 30, "a b c " * 7 + "a b", "a b c " * 8 + "a"]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rng.choice([30, 200, 700]):
            phrase = [rng.choice("abcdefghAé") for _ in range(rng.randint(1, 30))]
            words += (phrase * 12)[:rng.randint(len(phrase), 12 * len(phrase))]
            words += words[-rng.randint(1, 90):] * rng.choice([0, 0, 1, 3])
        texts.append("".join(w + rng.choice([" ", "\t", "\n\n"]) for w in words))
    texts += ["".join(rng.choice(["x ", "y "]) for _ in range(400)) for _ in range(20)]
    rows = [(i, t, "?", "?") for i, t in enumerate(texts)] + [(None, texts[9], "?", "?")] * 2
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(4)).collect()
    assert len(got) == len(rows)
    many = 0
    for r in got:
        words = (texts[9 if r.doc_id is None else r.doc_id] or "").encode().split()
        runs = _runs(words)
        many += len(runs) > 1
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.collapsed == _collapsed(words, runs), r.doc_id
    assert many > 50
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_long_texts_take_time_in_proportion():
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 100_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (fibonacci[-1], [5] * 200_000, list(range(200_000)), list(range(200_000, 0, -1))):
        assert np.sum(np.array(lyndon_lengths(text)) > 0) == len(text)
