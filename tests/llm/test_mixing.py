"""The mix of sources against apportionment one block at a time, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starshrink.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, spans string, bucket string"


def _targets(sizes: dict[str | None, int], weights: list[float], most: int) -> dict[str | None, float]:
    """Share all words by weight; what a source can't fill goes to the others again and again."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        total = sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if left * weight[s] / total > most * sizes[s]]
        if not above:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in above:
            target[s] = float(most * sizes[s])
        open_sources -= set(above)
        left = sum(sizes.values()) - sum(target.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    found = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "é", "", None]), "?", "?", "?") for i in range(150)]
    odd = [None, "", " \t\n\x0b\x0c\r", "  x y ", "a\x00b\x1fc  d", " one"]
    found += [(200 + i, t, "b", "?", "?", "?") for i, t in enumerate(odd)]
    return found + [found[0]] * 9 + [(None, "no id", "rare", None, None, None)] * 2 + [(300, None, "silent", "?", "?", "?")]


def test_sources_get_their_targets_in_every_shard(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=4).collect()
    size = Counter()
    for _, text, source, *_ in rows:
        size[source] += len((text or "").encode().split())
    assert len(got) == len(rows)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").encode().split())) for i, t, *_ in rows)
    target = _targets(size, [5.0, 2.0, 1.0], 3)
    taken, by_shard = Counter(), Counter()
    for r in got:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        assert all(0 <= s.start and s.start + s.length <= r.size and s.length > 0 for s in r.spans)
        assert sum(s.length for s in r.spans) <= 3 * r.size
        for s in r.spans:
            taken[r.source] += s.length
            by_shard[s.shard, r.source] += s.length
    # Few words: a block is one word, so the quotients can be dealt one word after the other.
    target = {r.source: r.target for r in got}  # to the last bit, as equal quotients are common
    won, order = Counter(), []
    place = {s: k for k, s in enumerate(sorted(size, key=lambda s: (s is None, s)))}
    for _ in range(sum(size.values())):
        best = max(target, key=lambda s: (target[s] / (2 * won[s] + 1), -place[s]))
        won[best] += 1
        order.append(best)
    assert taken == won
    assert by_shard == Counter((k * 4 // len(order), s) for k, s in enumerate(order))


def test_a_mix_does_not_depend_on_partitions(spark, rows):
    def taken(parts: int):
        return sorted((r.doc_id, r.size, str(r.spans)) for r in mix_sources(docs.repartition(parts)).collect())
    docs = spark.createDataFrame(rows[:150], SCHEMA)
    assert taken(1) == taken(7)
    assert taken(1) != sorted((r.doc_id, r.size, str(r.spans)) for r in mix_sources(docs, seed=8).collect())


def test_nothing_to_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mix_sources(docs.limit(0)).isEmpty()
    assert [r.spans for r in mix_sources(docs.where("text is null")).collect()] == [[], []]
