"""Category-term jobs over the product catalogue and the title dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import terms as T
from shoplens.plans.logs import search_log_parse
from shoplens.session import load
from shoplens.sources.writers import write_delimited

#: Phrases that the dictionary would split wrongly, as the pieces to split them into.
FORCED_SPLITS = [["家庭", "装"], ["苏打", "水"], ["原味", "苏打水"]]


def _products(spark: SparkSession, tables_dir: str, source: str = "products") -> DataFrame:
    return load(spark, tables_dir, source).select("id", "content_name", "channel_id", "store_id")


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "title_words")


def title_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned product titles: no brackets, quantities, promotions or non-letters."""
    return T.clean_titles(_products(spark, tables_dir))


def title_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary words of each product title, longest match first."""
    return T.segment_titles(_products(spark, tables_dir), _dictionary(spark, tables_dir))


def title_forced_splits(spark: SparkSession, tables_dir: str, splits: DataFrame | None = None) -> DataFrame:
    """Title segmentation where listed phrases are split as told before the dictionary applies."""
    if splits is None:
        splits = spark.createDataFrame([(p,) for p in FORCED_SPLITS], "pieces array<string>")
    return T.segment_titles_with_splits(_products(spark, tables_dir), _dictionary(spark, tables_dir), splits)


def search_category_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product category whose title terms weigh most for each search keyword."""
    keywords = search_log_parse(spark, tables_dir).where("keyword is not null").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"))
    weights = category_term_weights(spark, tables_dir).select("channelid", "tag", "i")
    return T.tag_texts(keywords, _dictionary(spark, tables_dir), weights, "keyword").select(
        "keyword", "searches", "channel_id", "score")


def term_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title term's rarity over all categorised products."""
    return T.term_rarity(_products(spark, tables_dir), _dictionary(spark, tables_dir))


def category_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of each category holding each title term."""
    return T.category_term_counts(_products(spark, tables_dir), _dictionary(spark, tables_dir))


def category_term_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's share of the products in its category."""
    return T.category_term_share(_products(spark, tables_dir), _dictionary(spark, tables_dir))


def category_term_weights(spark: SparkSession, tables_dir: str, source: str = "products",
                          output: str | None = None) -> DataFrame:
    """Term weights per category from the ``source`` product table.

    With ``output`` the channel, term and weight are written as
    tab-separated text.
    """
    weights = T.category_term_weights(_products(spark, tables_dir, source), _dictionary(spark, tables_dir))
    if output is not None:
        write_delimited(weights.select("channelid", "tag", F.col("i").cast("string").alias("i")), output)
    return weights


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products with a known category and store name."""
    return T.product_catalogue(_products(spark, tables_dir), load(spark, tables_dir, "stores"))


def title_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many product rows hold each title term, most frequent first."""
    segs = T.segment_titles(_products(spark, tables_dir), _dictionary(spark, tables_dir))
    terms = segs.select(F.explode("terms").alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "term")
