"""Corpus jobs over the whole tables of a folder: documents, labels, pages and benchmark.

Each job applies one operator to every row and returns digests of its output
(checksums, ids and counts) that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (language, main_text, packing, quality_model, quality_rules, repeats, repetition, sharding,
                          simhash, surrogates, templates)
from shoplens.llm.tables import fold
from shoplens.session import load

TOKENIZER = "word_bpe_49k.json"
#: A document is good if its chance to be labelled so is at least this.
GOOD = 0.3


def read_tokenizer(folder: str | None = None) -> str:
    """The definition of the word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row a piece, with the checksum of its ids."""
    pieces = packing.tokenize_pieces(load(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir))
    return packing.pack(pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("token_ids").alias("ids_crc32")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(load(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.apply_quality_rules(load(spark, tables_dir, "documents")).drop("rejected_by")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equal row counts along source, language and size."""
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "bytes": F.octet_length("text")}
    placed = sharding.assign_shards(load(spark, tables_dir, "documents"), dimensions)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(load(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a document is of good quality, learned from four fifths of the labels."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    return quality_model.score_quality(docs, load(spark, tables_dir, "labels").where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents with personal data replaced; give a secret ``key`` of your own where texts leave the house."""
    return surrogates.replace_personal_data(load(spark, tables_dir, "documents").select("doc_id", "text"), key)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return templates.find_contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and checksums of all runs and of the text left."""
    found = repetition.collapse_runs(docs)
    # the longest run; of equal ones the first, then the one with the smallest period
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("within"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("best.length"), -F.col("best.within")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur before."""
    found = repeats.remove_repeats(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
