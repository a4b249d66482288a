"""Each operator over the whole ``documents`` or ``pages`` table of a data folder, with its usual settings.

Functions take (spark, data_dir), where data_dir holds the Parquet tables
documents, labels, benchmark and pages, and return one row per input row or
per piece of one. Models learn from a fixed part of the documents, told by a
checksum of the id; ``held_out`` marks the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.llm.attention_lm import learn_attention, score_texts
from starshrink.llm.decontamination import benchmark_overlap
from starshrink.llm.divergence import source_divergences
from starshrink.llm.language import identify_language, learn_languages
from starshrink.llm.mixing import mix_sources
from starshrink.llm.outliers import judge_quality
from starshrink.llm.packing import pack_documents
from starshrink.llm.runs import collapse_runs
from starshrink.llm.sharding import assign_shards
from starshrink.llm.simhash import near_copies
from starshrink.llm.token_counts import count_tokens
from starshrink.llm.toxicity import learn_toxicity, score_toxicity
from starshrink.llm.url_filter import Rule, judge_urls

URL_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and a digest of the items they come from."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document by a classifier trained on two thirds of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), _id_remainder(3) == 1
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"), learn_from=~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by cross-parsing against samples of three quarters of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), _id_remainder(4) == 2
    return identify_language(docs, learn_languages(docs, learn_from=~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document, or piece of a long one, in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is an outlier of its language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by ``URL_RULES`` and by trust between hosts."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence of 1024."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > 1024)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document by word frequencies and by a model trained on six sevenths of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), _id_remainder(7) == 2
    model = learn_attention(docs, tokenizer_file(), learn_from=~held_out)
    return score_texts(docs, model, tokenizer_file(), learn_from=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in 40 shards of equal row counts, equal texts together."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", words.alias("taken"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms that mark each of them."""
    return source_divergences(read_table(spark, data_dir, "documents"))


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's most repetitive run, with digests of all its runs and of the text without them.

    The run is the one with the most periods, then the earliest. Columns start,
    length and period count words; exponent_milli is a thousand times the number
    of periods, rounded down. They are null for a document without runs.
    """
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(documents).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.expr("most.length * 1000 div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
