"""Divergence of sources against plain counts in exact integers, on made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from starshrink.llm import divergence
from starshrink.llm.divergence import source_divergences


def _plain(rows, least: int = 30, top: int = 50) -> set[tuple]:
    uses, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", x or "", s or "") for t, x, s in rows):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text)
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang].add(source)
        uses[lang, source].update(terms)
        seen[lang].update(terms.keys())
    found = set()
    for lang, sources in groups.items():
        kept = {t for t, n in seen[lang].items() if n >= least}

        def share(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        common = share(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            mine = share(uses[lang, s])
            pairs = [(-sum(abs(p - share(uses[lang, o])[t]) for t, p in mine.items()), o.encode()) for o in sources - {s}]
            terms = [(common[t] - p, t.encode()) for t, p in mine.items() if uses[lang, s][t] and p > common[t]]
            found |= {(lang, s, "pair", i.decode(), -v, k) for k, (v, i) in enumerate(sorted(pairs), 1)}
            found |= {(lang, s, "term", i.decode(), -v, k) for k, (v, i) in enumerate(sorted(terms)[:top], 1)}
    return found


def _rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdéZ日", k=rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for _ in range(400):
        source = rng.randint(0, 4)
        text = "".join(rng.choice(words[source * 9:]) + rng.choice([" ", ", ", "\n", "1", "-", "\x00"]) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", None]), f"s{source}"))
    odd = [(None, "en", "silent"), ("", "en", None), ("x", "alone", "s0"), ("y z", "two", "a"), ("y", "two", "é"), (None, None, None), ("12 _ 3", "en", "s1")]
    return rows + rows[:20] + odd


def test_divergences_equal_plain_counts(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "?", 1) for r in rows], "text string, lang string, source string, term string, uses int").repartition(3)
    want = _plain(rows)
    got = source_divergences(docs).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    monkeypatch.setattr(divergence, "_SHARD_CELLS", 100)  # many shards
    assert {tuple(r) for r in source_divergences(docs).collect()} == want


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
