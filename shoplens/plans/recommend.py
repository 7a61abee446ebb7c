"""Recommendation jobs: customers x level-4 tags, and stores x products."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import logs as L
from shoplens.operators import recommend as R
from shoplens.operators.preferences import build_preferences
from shoplens.plans.preferences import preference_model
from shoplens.session import load, run_folder, settle
from shoplens.sources.writers import write_delimited

RUN_DATE = "2026-03-31"


def customer_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer x tag preferences of the preference model, as ``user, item, score``."""
    return R.as_prefs(preference_model(spark, tables_dir), "customer_id", "tag_level4_id")


def store_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store x product preferences: total quantity sold (zero-quantity lines count as present)."""
    lines = load(spark, tables_dir, "order_lines").filter(
        F.col("store_id").isNotNull() & (F.col("store_id") != "null") & F.col("item_id").isNotNull())
    return (lines.groupBy("store_id", "item_id").agg(F.sum("quantity").cast("double").alias("score"))
            .select(F.col("store_id").alias("user"), F.col("item_id").alias("item"), "score"))


def _customer_cols(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user", "customer_id").withColumnRenamed("item", "tag_level4_id")


def _id_list(spark: SparkSession, path: str | None, col: str) -> DataFrame | None:
    if path is None:
        return None
    return spark.read.text(path).select(F.trim("value").alias(col)).filter(F.col(col) != "")


def _pair_list(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    parts = F.split(F.col("value"), "[,\t]")
    return spark.read.text(path).select(F.trim(F.get(parts, 0)).alias("user"),
                                        F.trim(F.get(parts, 1)).alias("item"))


def recommend_job(spark: SparkSession, prefs: DataFrame, measure: str, run_date: str = RUN_DATE,
                  with_scores: bool = False, output: str | None = None,
                  users_file: str | None = None, items_file: str | None = None,
                  exclude_file: str | None = None, allow_file: str | None = None,
                  matrix_output: str | None = None,
                  **options) -> DataFrame:
    """Recommend from ``user, item, score`` preferences, or gathered ones, with a required measure.

    Limits (``k_prefs``, ``k_neighbours``, ``n_results``, ``max_prefs``,
    ``min_per_user``, ``threshold``, ``boolean``) are options; filter files
    hold one id per line, or ``user,item`` pairs for exclude and allow.
    With ``output`` the lists are written as ``user<TAB>items<TAB>date`` text,
    with ``matrix_output`` the item similarities as ``item<TAB>item<TAB>similarity``.
    """
    top = R.recommend(prefs, measure,
                      users=_id_list(spark, users_file, "user"), items=_id_list(spark, items_file, "item"),
                      exclude=_pair_list(spark, exclude_file), allow=_pair_list(spark, allow_file),
                      on_similarities=matrix_output and (lambda sims: write_delimited(sims, matrix_output)),
                      **options)
    lists = R.recommendation_lists(top, run_date, with_scores=with_scores)
    if output is not None:
        write_delimited(lists.select("user", F.array_join("items", ",").alias("items"), "dt"), output)
    return lists


def item_recommendations(spark: SparkSession, tables_dir: str, measure: str = "cooccurrence",
                         **options) -> DataFrame:
    """Ten unseen level-4 tags per customer by item-based filtering."""
    lists = recommend_job(spark, customer_prefs(spark, tables_dir), measure, **options)
    return lists.select(F.col("user").alias("customer_id"), "items", "dt")


def recommendation_lists_with_scores(spark: SparkSession, tables_dir: str,
                                     measure: str = "cooccurrence") -> DataFrame:
    """Each customer's ordered recommendations as ``item:score`` text."""
    return item_recommendations(spark, tables_dir, measure, with_scores=True)


def store_item_recommendations(spark: SparkSession, tables_dir: str, measure: str = "cooccurrence",
                               **options) -> DataFrame:
    """Ten unsold products per store by item-based filtering over store sales."""
    lists = recommend_job(spark, store_prefs(spark, tables_dir), measure, **options)
    return lists.select(F.col("user").alias("store_id"), "items", "dt")


def id_dictionary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferences with dense user and item numbers from 1."""
    encoded, _, _ = R.encode_ids(customer_prefs(spark, tables_dir))
    return encoded.select(F.col("user").alias("customer_id"), F.col("item").alias("tag_level4_id"),
                          "user_idx", "item_idx", "score")


def preference_prepare(spark: SparkSession, tables_dir: str, boolean: bool = True,
                       min_per_user: int = 3) -> DataFrame:
    """Boolean preferences of customers holding at least ``min_per_user`` tags."""
    out = R.prepare_preferences(customer_prefs(spark, tables_dir), boolean, min_per_user)
    return _customer_cols(out).select("customer_id", "tag_level4_id", "score")


def preference_sampling(spark: SparkSession, tables_dir: str, max_prefs: int = 500, seed: int = 7) -> DataFrame:
    """Preferences capped at ``max_prefs`` per customer and per tag by a seeded hash."""
    out = R.sample_preferences(customer_prefs(spark, tables_dir), max_prefs, seed)
    return _customer_cols(out).select("customer_id", "tag_level4_id", "score")


def item_neighbours(spark: SparkSession, tables_dir: str, k: int = 100,
                    threshold: float | None = None, measure: str = "cooccurrence") -> DataFrame:
    """Each tag's ``k`` most similar tags."""
    sims = R.item_similarity(customer_prefs(spark, tables_dir), measure, threshold)
    return R.item_neighbours(sims, k, threshold).select("item", "neighbour", "similarity", "rank")


def user_top_preferences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each customer's strongest ``k`` preferences, ties kept."""
    out = R.top_preferences(customer_prefs(spark, tables_dir), k)
    return _customer_cols(out).select("customer_id", "tag_level4_id", "score", "rank")


def candidate_scores(spark: SparkSession, tables_dir: str, measure: str = "cooccurrence") -> DataFrame:
    """Predicted scores of every unseen tag reachable from a customer's top tags."""
    return _customer_cols(R.candidates(customer_prefs(spark, tables_dir), measure)).select("customer_id", "tag_level4_id", "score", "n_contrib")


def _similarity(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    return R.item_similarity(customer_prefs(spark, tables_dir), measure)


def item_similarity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding both tags, for every pair of tags."""
    return _similarity(spark, tables_dir, "cooccurrence")


def item_similarity_tanimoto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tanimoto coefficient of the tags' customer sets."""
    return _similarity(spark, tables_dir, "tanimoto")


def item_similarity_loglikelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood ratio similarity of the tags' co-occurrence."""
    return _similarity(spark, tables_dir, "loglikelihood")


def item_similarity_city_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse city-block distance of the tags' customer sets."""
    return _similarity(spark, tables_dir, "city_block")


def item_similarity_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of the tags' preference vectors."""
    return _similarity(spark, tables_dir, "cosine")


def item_similarity_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the tags' centred preference vectors."""
    return _similarity(spark, tables_dir, "pearson")


def item_similarity_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse Euclidean distance of the tags' preference vectors."""
    return _similarity(spark, tables_dir, "euclidean")


def item_similarity_matrix_export(spark: SparkSession, tables_dir: str, measure: str = "cooccurrence",
                                  output: str | None = None) -> DataFrame:
    """Replace a folder with the whole tag similarity matrix as tab-separated text; read it back."""
    output = output or os.path.join(run_folder(spark, "similarities"), "lines")
    write_delimited(_similarity(spark, tables_dir, measure), output)
    return spark.read.text(output).withColumnRenamed("value", "line")


def recommend_boolean_preferences(spark: SparkSession, tables_dir: str, measure: str = "cooccurrence",
                                  min_per_user: int = 3, **options) -> DataFrame:
    """Ten new tags per customer from the tags they hold, whatever their scores.

    Customers with fewer than ``min_per_user`` tags count nowhere.  One
    neighbouring tag is enough to recommend another.
    """
    return item_recommendations(spark, tables_dir, measure, boolean=True, min_per_user=min_per_user,
                                min_contrib=1, **options)


def _holdout(spark: SparkSession, tables_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """What customers hold by their actions before ``cutoff``, and the tags that they take up from then on, one row a customer."""
    actions = load(spark, tables_dir, "tag_actions")
    held = R.gather(R.as_prefs(build_preferences(actions.where(F.col("request_date") < cutoff)), "customer_id", "tag_level4_id"))
    later = actions.where((F.col("request_date") >= cutoff) & F.col("tag_level4_id").isNotNull()).select(
        F.col("customer_id").alias("user"), F.col("tag_level4_id").alias("item"))
    later = later.repartition("user").groupBy("user").agg(F.collect_set("item").alias("later"))
    return held, later.join(held, "user", "left").select("user", F.array_except("later", F.coalesce("held.item", F.array())).alias("relevant"))


def _quality(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """One row that compares recommended with relevant tags, over customers with both."""
    users = lists.join(relevant, "user").select(
        F.size("items").alias("offered"), F.size("relevant").alias("relevant"), F.size(F.array_intersect("items", "relevant")).alias("hits"))
    total = users.where("offered > 0 and relevant > 0").agg(
        F.count(F.lit(1)).alias("customers"), *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (
            ("offered", "recommended"), ("relevant", "relevant"), ("hits", "hits"))])
    return total.select("*", F.try_divide("hits", "recommended").alias("precision"),
                        F.try_divide("hits", "relevant").alias("recall"))


def recommendation_holdout_quality(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-25",
                                   measure: str = "cooccurrence") -> DataFrame:
    """How many tags that customers take up from ``cutoff`` on were recommended from their earlier actions."""
    held, relevant = _holdout(spark, tables_dir, cutoff)
    return _quality(recommend_job(spark, held, measure), relevant)


def overlap(pair: R.PairStats) -> Column:
    """Share of the rarer item's users that hold the other item too."""
    return pair.c / F.least(pair.n_a, pair.n_b)


def similarity_measure_selection(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-25",
                                 own: Mapping[str, Callable[[R.PairStats], Column]] | None = None) -> DataFrame:
    """Rank all similarity measures, and the caller's own, by how well their recommendations predict later actions.

    ``own`` maps names to formulas over a pair's statistics (default: ``overlap``).
    The pairs are formed once for all measures.
    """
    measures = {**R.MEASURES, **{name: R.as_measure(f) for name, f in (own or {"overlap": overlap}).items()}}
    held, relevant = _holdout(spark, tables_dir, cutoff)
    relevant = settle(relevant, "relevant")
    pairs = settle(R.pair_statistics(R.spread(held), list(measures.values())), "pairs")
    rows = [_quality(recommend_job(spark, held, measure, pairs=pairs), relevant).select(F.lit(name).alias("measure"), "*")
            for name, measure in measures.items()]
    order = Window.orderBy(F.col("precision").desc_nulls_last(), "measure")  # one row a measure
    return reduce(DataFrame.union, rows).withColumn("rank", F.row_number().over(order))


def product_substitutes(spark: SparkSession, tables_dir: str, threshold: float = 0.05, k: int = 5) -> DataFrame:
    """Up to ``k`` products of the same category that searches most often return along with a product."""
    products = load(spark, tables_dir, "products").where("channel_id is not null").select(F.col("id").alias("item"), "channel_id").distinct()
    products = F.broadcast(products) if products.count() <= R.BROADCAST_NEIGHBOURS else products
    returned = L.parse_search_lines(L.explode_messages(load(spark, tables_dir, "search_docs"))).select(
        "doc_id", "line_no", F.explode(F.array_distinct(F.split("product_ids", ","))).alias("item"))
    # a search counts once in each category, so only products of the same one make pairs
    prefs = returned.join(products, "item").select(F.struct("doc_id", "line_no", "channel_id").alias("user"), "item", F.lit(1.0).alias("score"))
    near = R.item_neighbours(R.item_similarity(prefs, "tanimoto", threshold), k)
    return near.select(F.col("item").alias("product_id"), F.col("neighbour").alias("substitute_id"), "similarity", "rank")
