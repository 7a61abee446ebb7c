"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written, so a run that breaks off
loses no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import packing, quality_model, simhash, surrogates, templates
from shoplens.llm.queries import GOOD, read_tokenizer
from shoplens.llm.tables import settle
from shoplens.session import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier, trained on all labelled ones, rejects."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    held = docs.select(F.struct(*names).alias("doc"), "doc_id", "text")
    return quality_model.score_quality(held, load(spark, sf_dir, "labels")).where(F.col("score") >= GOOD).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return templates.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "documents") -> DataFrame:
    """Give personal data keyed stand-ins, and bring the character count up to date."""
    replaced = surrogates.replace_personal_data(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select([F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place the pieces, with their token ids, in sequences of 2048."""
    return packing.pack(packing.tokenize_pieces(docs, read_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
