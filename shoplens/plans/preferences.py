"""Preference jobs over the ``tag_actions`` table."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import preferences as U
from shoplens.session import load
from shoplens.sources.readers import read_delimited, read_table
from shoplens.sources.writers import write_delimited, write_table

ACTION_COLUMNS = ["action", "request_date", "diffday", "customer_id", "tag_level4_id", "score"]

#: Positional layout of an action record in delimited text.
ACTION_TEXT_SCHEMA = T.StructType([
    T.StructField("request_date", T.StringType()), T.StructField("diffday", T.IntegerType()),
    T.StructField("customer_id", T.StringType()), T.StructField("tag_level4_id", T.StringType()),
    T.StructField("score", T.LongType())])


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "tag_actions").select(*ACTION_COLUMNS)


def parse_weights(spec: str | Mapping[str, float] | None) -> dict[str, float]:
    """Action weights from ``action=weight,...`` text or a mapping."""
    if spec is None:
        return dict(U.DEFAULT_WEIGHTS)
    if isinstance(spec, Mapping):
        return {k: float(v) for k, v in spec.items()}
    out = {}
    for part in spec.split(","):
        if part.strip():
            name, value = part.split("=", 1)
            out[name.strip()] = float(value)
    return out


def preference_model(spark: SparkSession, tables_dir: str, weights: str | Mapping[str, float] | None = None,
                     clean: bool = True, stage_dir: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Each customer's preference score per level-4 tag.

    ``weights`` takes ``action=weight`` pairs; ``clean=False`` skips the
    three-sigma clipping.  With ``stage_dir`` each action's scores are
    staged as a Parquet table partitioned by action; with ``output`` the
    merged ``customer, tag, score`` triples are written as tab-separated
    text for the recommender.
    """
    w = parse_weights(weights)
    if stage_dir is not None:
        rows = U.clean_actions(_actions(spark, tables_dir))
        if clean:
            rows = U.sigma_clip(rows)
        staged = U.action_scores(rows, w)
        staged.write.mode("overwrite").partitionBy("action").parquet(stage_dir)
        prefs = U.merge_scores(spark.read.parquet(stage_dir))
    else:
        prefs = U.build_preferences(_actions(spark, tables_dir), w, clean)
    if output is not None:
        write_delimited(prefs, output)
    return prefs


def action_sigma_bounds(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Per action count, mean, sigma and k-sigma bounds with the job's rounding."""
    return U.sigma_bounds(_actions(spark, tables_dir), k=k)


def action_sigma_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three passes of closed three-sigma clipping per action."""
    return U.sigma_clip(_actions(spark, tables_dir))


def action_strict_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older clipping: positive scores only, open bounds, three passes."""
    return U.sigma_clip(_actions(spark, tables_dir), strict=True, positive_only=True)


def action_bound_filter(spark: SparkSession, tables_dir: str, bounds: DataFrame | None = None) -> DataFrame:
    """Rows strictly inside supplied per-action bounds (default: one fitted pass)."""
    actions = _actions(spark, tables_dir)
    if bounds is None:
        bounds = U.sigma_bounds(actions)
    return U.filter_by_bounds(actions, bounds)


def action_tag_scores(spark: SparkSession, tables_dir: str,
                      weights: str | Mapping[str, float] | None = None) -> DataFrame:
    """Weighted scores per action, customer and tag, without cleaning."""
    return U.action_scores(U.clean_actions(_actions(spark, tables_dir)), parse_weights(weights))


def unclipped_tag_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-action weighted scores merged per customer and tag, cleaning off."""
    return U.merge_scores(action_tag_scores(spark, tables_dir))


def collect_tags_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's distinct tags as a sorted list and comma-joined text."""
    return U.collect_tags(_actions(spark, tables_dir))


def read_action_text(spark: SparkSession, paths: str | list[str], sep: str = "\u0001") -> DataFrame:
    """Action records from delimited text (blank and wrong-width lines dropped)."""
    return read_delimited(spark, paths, ACTION_TEXT_SCHEMA, sep)


def legacy_preference_chain(spark: SparkSession, action_folders: Mapping[str, str], work_dir: str,
                            weights: str | Mapping[str, float] | None = None) -> DataFrame:
    """The older three-step chain over delimited text folders, one per action.

    Each folder is clipped strictly, scored and written as ``customer, tag,
    score`` text under ``work_dir/<action>``; the written folders are then
    read back together and merged by summing per customer and tag.
    """
    w = parse_weights(weights)
    outputs = []
    for action, folder in action_folders.items():
        rows = read_action_text(spark, folder).withColumn("action", F.lit(action))
        rows = U.clean_actions(U.sigma_clip(rows, strict=True, positive_only=True))
        scores = U.action_scores(rows, w).select("customer_id", "tag_level4_id", "score")
        out = os.path.join(work_dir, action)
        scores.write.mode("overwrite").option("sep", "\t").csv(out)
        outputs.append(out)
    schema = "customer_id string, tag_level4_id string, score double"
    merged = spark.read.option("sep", "\t").schema(schema).csv(outputs)
    return merged.groupBy("customer_id", "tag_level4_id").agg(F.sum("score").alias("score"))


def stage_action_scores(spark: SparkSession, action_tables: Mapping[str, str], staging_table: str,
                        weights: str | Mapping[str, float] | None = None) -> DataFrame:
    """Clean and weight each action's catalog table and collect the scores in one staging table.

    Input columns are bound by position (see ``ACTION_TEXT_SCHEMA``).  The
    first action recreates the staging table and the others are appended, so
    a second run leaves the same rows.  ``U.merge_scores`` of the staging table gives the preferences.
    """
    w = parse_weights(weights)
    for i, (action, table) in enumerate(action_tables.items()):
        rows = read_table(spark, table, ACTION_TEXT_SCHEMA).withColumn("action", F.lit(action))
        scores = U.action_scores(U.sigma_clip(U.clean_actions(rows)), w)
        write_table(scores, staging_table, "append" if i else "overwrite")
    return spark.table(staging_table)
