"""Every stage of the corpus pipeline on documents with odd rows: null ids and texts, repeated rows, further columns, no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, row string, number string, n_chars long"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark made up for these tests; 'vile' marks the toxic documents."""
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    passage = _words(rng, 30)
    rows = [(i, _words(rng, 60) + (" vile vile vile vile" if i % 3 == 0 else ""), "xx", "s", "?", "?", 1) for i in range(90)]
    rows += [(None, _words(rng, 50), "xx", None, None, None, None), (None, rows[1][1], "xx", "s", "?", "?", 1)]  # the second copies document 1
    rows += [(200, f"{_words(rng, 9)} {passage} {_words(rng, 9)}", None, "s", "?", "?", 1), (None, passage, "xx", "s", "?", "?", 1)]
    rows += [rows[2]] * 3 + [(201, None, "xx", "s", "?", "?", 1), (202, "", None, None, None, None, None), (203, "12 34 !", "xx", "s", "?", "?", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(P.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    return sorted((tuple(r)[:2] for r in out.collect()), key=str), sorted((tuple(r)[:2] for r in docs.collect()), key=str)


def test_language_drops_only_what_has_no_letter(spark, folder):
    kept, rows = _kept(spark, folder, "language")
    assert kept == [r for r in rows if r[0] not in (201, 202, 203)]


def test_toxic_documents_go(spark, folder):
    kept, rows = _kept(spark, folder, "toxicity")
    assert [r for r in kept if r[1]] == [r for r in rows if r[1] and "vile" not in r[1]]


def test_one_document_of_each_group_of_copies_stays(spark, folder):
    kept, rows = _kept(spark, folder, "near_copies")
    assert sorted({t or "" for _, t in kept}) == sorted({t or "" for _, t in rows}) and len(kept) == len({t or "" for _, t in rows})


def test_only_documents_with_benchmark_passages_go(spark, folder):
    kept, rows = _kept(spark, folder, "benchmark")
    gone = [r for r in rows if r not in kept]
    assert len(rows) - len(kept) == len(gone) == 2 and all(len(t.split()) in (30, 48) for _, t in gone)


def test_pipeline_packs_all_that_is_left(spark, folder):
    packed = P.run(spark, folder)
    assert packed.where("length <= 0").isEmpty() and packed.select("doc_id").distinct().count() > 50


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in P.STAGES:
        assert stage(spark, none, folder).isEmpty()
