"""Prepare a corpus for training: filter documents by language and toxicity, drop near-copies
and benchmark passages, then pack what is left into training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept; ``run`` writes every stage's result and reads it back for the next one.
All stages but the last return the columns of the documents table. data_dir
holds the Parquet tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.llm.decontamination import benchmark_overlap
from starshrink.llm.language import UNDETERMINED, identify_language, learn_languages
from starshrink.llm.packing import pack_documents
from starshrink.llm.queries import read_table, tokenizer_file
from starshrink.llm.simhash import near_copies
from starshrink.llm.staging import written
from starshrink.llm.toxicity import learn_toxicity, score_toxicity


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, to be carried through an operator in place of an id."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text, or without a letter in it, to tell a language by; if no document has a language, all go."""
    found = identify_language(_whole_rows(docs), learn_languages(docs), id_col="row")
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, calls toxic; ones without text are scored like others."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(_whole_rows(docs), model, id_col="row").where("predicted = 0").select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number, so that a row is told from others whatever its id."""
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    return written(rows, "numbered-documents").withColumn("text", F.col("row")["text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first stored document of each group of near-copies.

    Repeated rows are copies of each other; documents without text, or without
    a word, are one group.
    """
    rows = _numbered(docs)
    found = near_copies(rows.select("number", "text"), id_col="number").where("number <> component_id")
    copies = written(found.select("number"), "near-copies")
    return rows.join(copies, "number", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item; those without text stay."""
    rows = _numbered(docs)
    found = benchmark_overlap(rows.select("number", "text"), read_table(spark, data_dir, "benchmark"), id_col="number")
    hit = written(found.where("n_hit > 0").select("number"), "benchmark-documents")
    return rows.join(hit, "number", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token pieces in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage over the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
