"""Corpus operators against plain brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starshrink.llm import attention_lm, outliers
from starshrink.llm.attention_lm import learn_attention, log10_probabilities, score_texts, train_attention, untrained
from starshrink.llm.decontamination import benchmark_overlap
from starshrink.llm.language import identify_language, learn_languages
from starshrink.llm.outliers import judge_quality
from starshrink.llm.packing import pack_documents, plan_sequences
from starshrink.llm.queries import URL_RULES, tokenizer_file
from starshrink.llm.sharding import assign_shards
from starshrink.llm.simhash import near_copies
from starshrink.llm.staging import written
from starshrink.llm.token_counts import count_tokens
from starshrink.llm.toxicity import learn_toxicity, score_toxicity
from starshrink.llm.url_filter import judge_urls

# Columns whose names clash with what operators add.
SCHEMA = "doc_id long, text string, lang string, source string, score string, row string, shard string"
ODD = [None, "", " \n\t", "one", "One  two", "it's I'll x're  \n\n y", "é́ ²³ 日本語 🙂 <|endoftext|>b", "a" * 3000, "same " * 40]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    long = [" ".join(rng.choices(words, k=rng.randint(12, 400))) for _ in range(40)]
    return ODD + long + long[:10] + [long[0]] * 20 + [t + " end" for t in long[:10]]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", "s" if i % 3 else None, "?", "?", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()]


def test_benchmark_passages_are_all_found(spark, docs, texts):
    def words(t):
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").encode().lower().decode()).split(" ")
    items = {"1": " ".join(texts[10].split()[2:25]), "2": "one", "10": texts[12], "": None, "3": texts[10].upper()}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, bench).collect()}
    for i, text in enumerate(texts):
        mine, hit, named = [w for w in words(text) if w], set(), set()
        for name, item in items.items():
            theirs = [w for w in words(item) if w]
            n = min(10, len(theirs))
            windows = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
            for k in range(len(mine) - n + 1):
                if tuple(mine[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(name)
        assert found[i] == (len(mine), len(hit), sorted(named)), i


def test_near_copies_equal_all_pairs(docs, texts):
    prints = []
    for text in texts:
        w = _words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(docs).collect()}
    assert found == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}


def test_tokens_are_counted_and_packed_as_the_library_encodes(docs, texts):
    library = Tokenizer.from_file(tokenizer_file())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file()).collect()}
    assert counts == {i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(texts)}
    pieces = pack_documents(docs, tokenizer_file(), max_tokens=256).collect()
    for r in pieces:
        part = (ids[r.doc_id] + [2])[r.start:r.start + r.length]
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)) == r.ids_crc32
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids.values())
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_long_stretches_without_spaces_are_counted_as_the_library_encodes(spark):
    # Made-up texts: runs of one character, of few and of many, some with spaces or apostrophes far apart.
    rng, library = random.Random(6), Tokenizer.from_file(tokenizer_file())
    letters = ["a", "ab", "ab'", "=", " ", "\n ", "12", "theingon", "é日本語", "".join(map(chr, range(0x4E00, 0x5200))), "日'slé 🙂"]
    rows = [(k, "".join(rng.choices(x, k=n)) + y) for k, (x, n, y) in enumerate(
        (x, rng.randint(700, 5000), y) for x in letters for y in ("", " end", "".join(rng.choices(letters[-2], k=2000))))]
    rows.append((len(rows), "".join(t for _, t in rows)))
    counts = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file()).collect()}
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in rows}


def test_packing_keeps_every_capacity():
    plan = plan_sequences({7: 5, 3: 9, 1: 4}, max_tokens=10, max_pieces=2, max_cost=60)
    held: dict[int, list[int]] = {}
    for length, low, high, base, _ in plan:
        for k in range(high - low):
            held.setdefault(base + k, []).append(length)
    assert sorted(x for h in held.values() for x in h) == [1] * 4 + [3] * 9 + [7] * 5
    assert all(sum(h) <= 10 and len(h) <= 2 and sum(x * x for x in h) <= 60 for h in held.values())


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = assign_shards(docs, 3).collect()
    by_shard = {s: sorted(r.slot for r in rows if r["shard"] == s) for s in range(3)}
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1 and len(rows) == len(texts)
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    places: dict[str, set[int]] = {}
    for r in rows:
        places.setdefault(texts[r.doc_id] or "", set()).add(r["shard"])
    assert all(len(shards) == 1 for shards in places.values())  # each group fits in a shard


def test_quality_counts_and_junk(spark):
    rng = random.Random(5)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(50, 200))) for _ in range(60)]
    rows = [(i, t, "xx", "s") for i, t in enumerate([*clean, clean[0].replace(" ", "%%% "), "a b\na b\n\nc", None])]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept for i in range(60)) and not got[60].kept and not got[60].base_failed
    assert (got[61].n_words, got[61].word_chars, got[61].n_dup_lines, got[61].n_repeat_words, got[61].base_failed) == (5, 5, 1, 0, True)
    assert got[62].n_words == 0 and not got[62].kept


def test_menus_are_outliers_and_prose_is_not(spark):
    # Made-up texts: prose of random words, and the same words as page menus of two-word entries with bars between them.
    rng = random.Random(8)
    prose = [["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(50, 200))] for _ in range(60)]
    texts = [" ".join(words) for words in prose] + [" | ".join(map(" ".join, zip(words[::2], words[1::2]))) for words in prose[:5]]
    docs = spark.createDataFrame([(i, t, "xx", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(docs).where("kept").collect()} == set(range(60))


def test_the_most_concentrated_texts_are_found_from_any_start(spark):
    # A fifth of the made-up texts are alike in another way: many short words.
    rng = random.Random(6)
    rows = []
    for i in range(300):
        low, high = (2, 3) if i % 5 == 0 else (6, 9)
        rows.append((i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(low, high))) for _ in range(rng.randint(60, 180))), "xx", "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i for i, r in got.items() if not r.kept} == set(range(0, 300, 5))
    # No choice of three quarters by another start has a smaller determinant than the one found.
    measured = written(docs.select(F.col("doc_id").alias("id"), "text", "lang", "source").mapInArrow(
        outliers._measure, "id long, lang string, source string, " + ", ".join(f"{n} long" for n in outliers._STATISTICS)), "statistics").withColumns(outliers._features())
    points = np.array(measured.select(*outliers.FEATURES).collect())
    floor = np.diag(np.square(list(outliers.FEATURES.values())))

    def spread(rows: np.ndarray) -> float:
        return np.linalg.slogdet(np.cov(rows.T, bias=True) * outliers._CONSISTENCY + floor)[1]
    found = -np.linalg.slogdet(np.array(outliers._core_shapes(measured).first()["inverse"]).reshape(5, 5))[1]
    draw = np.random.default_rng(1)
    for _ in range(50):
        core = points[draw.choice(len(points), 8, replace=False)]
        for _ in range(30):
            away = points - core.mean(0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(core.T, bias=True) * outliers._CONSISTENCY + floor), away)
            core = points[np.argsort(distance)[:225]]
        assert found <= spread(core) + 0.05


def test_url_rules_and_trust(spark):
    link = '<a href="https://good.example.net/x">'
    rows = [(1, "HTTPS://A.Example.ORG/es/1?q", None), (2, "http://example.org/x#y", ""), (3, "no url", link), (4, None, None), (5, "http://b.com/de/1", link),
            (6, "http://c.com/other", '<a href="//b.com/de/2">'), (7, "http://good.example.net", None)]
    got = {r[0]: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), URL_RULES).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[2] == ("example.org", "/x", "org/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5][2:] == ("com/de/", "block")
    assert got[6] == ("c.com", "/other", None, "block") and got[7] == ("good.example.net", "", None, "allow")


def test_trust_reaches_the_end_of_a_long_chain(spark):
    # A chain of 14 hosts, each linking to the next, that ends at a blocked one; another one starts at an allowed one.
    rows = [(k, f"http://h{k}.net/", f'<a href="http://{f"h{k + 1}.net" if k < 13 else "x.com/de/"}">') for k in range(14)]
    rows += [(20, "http://x.com/de/1", None), (21, "http://a.org/", '<a href="http://t0.net">')]
    rows += [(30 + k, f"http://t{k}.net/", f'<a href="http://{f"t{k + 1}.net" if k < 13 else "h0.net"}">') for k in range(14)]
    verdicts = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), URL_RULES).collect()}
    assert verdicts[13] == "block" and verdicts[30] == "allow"
    alone = judge_urls(spark.createDataFrame(rows[:15], "page_id long, url string, html string"), URL_RULES)
    assert {r.verdict for r in alone.collect()} == {"block"}


def test_few_long_texts_teach_a_language_as_a_whole(spark):
    # Two made-up languages of one long text each; what tells them apart stands at all places of it.
    rng = random.Random(4)
    texts = {c: " ".join("".join(rng.choices(c, k=rng.randint(3, 7))) for _ in range(5000)) for c in ("abcdefgh", "efghijkl")}
    samples = learn_languages(spark.createDataFrame([(k, t, c) for k, (c, t) in enumerate(texts.items())], "doc_id long, text string, lang string"))
    assert all(len(samples[c]) > 0.9 * len(t) for c, t in texts.items())


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    spoken = identify_language(docs, learn_languages(docs, learn_from=~held_out)).join(docs, "doc_id").where(held_out)
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = score_toxicity(docs, learn_toxicity(docs, labels, learn_from=~held_out)).join(labels, "doc_id").where(held_out)
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_every_language_has_a_threshold_from_all_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    model = learn_toxicity(docs, labels, max_texts=200)  # too few for ten toxic texts of each language
    assert len(set(model.thresholds)) == len(model.thresholds) == docs.select("lang").distinct().count()


def test_subword_probabilities_sum_to_one_and_follow_the_training_texts():
    vocabulary = 30
    seen = [np.array([3, 4, 5, 6, 29])] * 50 + [np.array([7, 29]), np.array([29])]
    model = train_attention(untrained(np.bincount(np.concatenate(seen), minlength=vocabulary)), [seen] * 20)
    for start in ([], [3], [3, 4, 5, 6] * 5, [11] * 70, list(range(29)) * 9):
        known = 10**log10_probabilities(model, model.tables(), [np.array(start)])[0] if start else 1.0
        longer = 10**log10_probabilities(model, model.tables(), [np.array([*start, i]) for i in range(vocabulary)])
        assert longer.sum() == pytest.approx(known, rel=1e-3)
    likely, odd = log10_probabilities(model, model.tables(), [np.array([3, 4, 5, 6, 29]), np.array([6, 5, 4, 3, 29])])
    assert likely > odd + 2


def test_frequent_branches_count_like_the_others(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.5, 90) % 40 for _ in range(30)]
    found = []
    for nodes in (1000, 6, 0):
        monkeypatch.setattr(attention_lm, "FREQUENT_NODES", nodes)
        model = train_attention(untrained(np.bincount(np.concatenate(texts), minlength=40)), [texts[:20]])
        found.append(log10_probabilities(model, model.tables(), texts))
    assert found[0] == pytest.approx(found[1], rel=1e-4) and found[0] == pytest.approx(found[2], rel=1e-4)


def test_attention_knows_a_text_by_what_stood_far_back():
    # Made-up ids: every text has one of two marks, among noise.
    rng = np.random.default_rng(4)
    texts = [np.where(rng.random(60) < 0.2, 2 + k % 2, rng.integers(4, 8, 60)) for k in range(2000)]
    model = train_attention(untrained(np.bincount(np.concatenate(texts), minlength=8)), [texts] * 2)
    noise = rng.integers(4, 8, 20)
    for mark, other in ((2, 3), (3, 2)):
        before = [4, mark, 5, mark, 6, 7, mark, *noise]
        right, wrong = log10_probabilities(model, model.tables(), [np.array([*before, mark]), np.array([*before, other])])
        assert right > wrong + 0.5


def test_learners_side_by_side_beat_word_frequencies_on_unseen_texts(spark):
    # Made-up texts in which each word but the first follows from the one before it, most of the time.
    rng = random.Random(8)
    words = ["red", "green", "blue", "one", "two", "three", "north", "south", "east", "west"]

    def text():
        at = [rng.randrange(len(words))]
        for _ in range(150):
            at.append((at[-1] + 1) % len(words) if rng.random() < 0.9 else rng.randrange(len(words)))
        return " ".join(words[k] for k in at)

    docs = spark.createDataFrame([(i, text()) for i in range(1200)], "doc_id long, text string").repartition(3)
    learn = F.col("doc_id") % 6 != 0
    model = learn_attention(docs, tokenizer_file(), learn_from=learn, learner_bytes=200_000)
    scores = score_texts(docs, model, tokenizer_file(), learn_from=learn).where(~learn).agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > 0.7 * scores[1]


def test_word_frequencies_equal_plain_counts(docs, texts):
    learn = F.col("doc_id") % 3 != 0
    model = learn_attention(docs, tokenizer_file(), learn_from=learn)
    got, joined = ({r.doc_id: r for r in score_texts(docs, model, tokenizer_file(), learn_from=learn, common_words=n).collect()} for n in (1 << 17, 20))
    counts: dict[str | None, int] = {}
    for i, text in enumerate(texts):
        for w in [*_words(text), None] if i % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(texts):
        c = [counts.get(w, 0) for w in [*_words(text), None]]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(c), sum(x > 0 for x in c), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((x + 1) / (total + len(counts) + 1)) for x in c))
        assert got[i].score < 0
        assert joined[i].n_known == got[i].n_known and joined[i].base_score == pytest.approx(got[i].base_score)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    assert near_copies(none).isEmpty() and assign_shards(none).isEmpty() and judge_quality(none).isEmpty()
    assert benchmark_overlap(none, bench).isEmpty() and pack_documents(none, tokenizer_file()).isEmpty()
    model = learn_attention(none, tokenizer_file())
    assert score_texts(none, model, tokenizer_file()).isEmpty() and score_texts(docs, model, tokenizer_file(), learn_from=F.lit(False)).count() == docs.count()
    assert {r.lang_pred for r in identify_language(docs, learn_languages(none)).collect()} == {"und"}
