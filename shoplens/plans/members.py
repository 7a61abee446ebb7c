"""Member jobs over the daily member export lines."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import members as M
from shoplens.session import load, run_folder
from shoplens.sources.buckets import merge_buckets, read_buckets
from shoplens.sources.readers import day_stamp

RUN_DAY = "2026-03-15"


def member_day_lines(spark: SparkSession, tables_dir: str, day: str = RUN_DAY) -> DataFrame:
    """Lines of the day's export file ``vip_yyyyMMdd``."""
    return load(spark, tables_dir, "member_lines").filter(
        F.col("file_name") == F.lit(f"vip_{day_stamp(day)}"))


def member_daily_cleanse(spark: SparkSession, tables_dir: str, day: str = RUN_DAY,
                         output: str | None = None) -> DataFrame:
    """Clean one day's export into the masked 16-column member table.

    With ``output`` the cleaned day is written as Parquet; the input files
    are never touched.
    """
    cleaned = M.clean_members(member_day_lines(spark, tables_dir, day))
    if output is not None:
        cleaned.write.mode("overwrite").parquet(output)
    return cleaned


def member_identity_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex code, birthday and address from each member line's identity pairs."""
    return M.identity_pairs(load(spark, tables_dir, "member_lines"))


def member_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked identity numbers and decoded sex of each member line."""
    return M.masked_identity(load(spark, tables_dir, "member_lines"))


def _cleaned_with_day(lines: DataFrame) -> DataFrame:
    day = F.try_to_date(F.regexp_extract("file_name", r"(\d{8})$", 1), "yyyyMMdd")
    return M.clean_members(lines.withColumn("updated_day", F.date_format(day, "yyyy-MM-dd"))
                           .withColumn("_line", F.col("value")), keep=("updated_day", "_line"))


def current_profiles(lines: DataFrame) -> DataFrame:
    """One current profile per member from any number of daily exports."""
    return M.latest_profiles(_cleaned_with_day(lines))


def merge_member_day(spark: SparkSession, day_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge one day's export into the member table at ``table_path`` by customer.

    A later day replaces a member's profile; the same day again yields the
    same winner, so re-merging a day changes nothing.  Only the hash buckets
    that hold the day's members are written.
    """
    def latest(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy("customer_id").orderBy(F.col("updated_day").desc(), F.col("_new").desc())
        return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_new")

    return merge_buckets(spark, table_path, current_profiles(day_lines), "customer_id", latest)


def read_members(spark: SparkSession, table_path: str) -> DataFrame:
    """The member table as the last complete merge left it."""
    return read_buckets(spark, table_path)


def merge_member_history(spark: SparkSession, day_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge exports of any days, late or repeated ones too, into a table of daily profiles; returns their history.

    The table keeps one profile a member and day, from the greatest line text
    of that day's export, so the order of the merges makes no difference.
    """
    def one_a_day(order: Column) -> Callable[[DataFrame], DataFrame]:
        w = Window.partitionBy("customer_id", "updated_day").orderBy(order.desc())
        return lambda rows: rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_new", "_line")

    daily = _cleaned_with_day(day_lines).where("customer_id is not null and updated_day is not null")
    # lines hold full identity numbers, so they are not kept: of a day merged again, the new export counts
    return profile_versions(merge_buckets(spark, table_path, one_a_day(F.col("_line"))(daily), "customer_id", one_a_day(F.col("_new"))))


def profile_versions(daily: DataFrame) -> DataFrame:
    """Runs of equal daily profiles of each member, with the days they were valid from and to."""
    days = Window.partitionBy("customer_id").orderBy("updated_day")
    profile = F.struct(*M.CLEAN_COLUMNS)
    changed = daily.withColumn("_old", F.lag(profile).over(days)).where(~F.col("_old").eqNullSafe(profile))
    return changed.select(*M.CLEAN_COLUMNS, F.col("updated_day").alias("valid_from"), F.lead("updated_day").over(days).alias("valid_to"))


def member_profile_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each member's profile, with the days it was valid, from all daily exports."""
    table_path = table_path or os.path.join(run_folder(spark, "member_history"), "profiles")
    return merge_member_history(spark, load(spark, tables_dir, "member_lines"), table_path)


def member_profile_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every daily export into the member table, latest file winning."""
    table_path = table_path or os.path.join(run_folder(spark, "members"), "profiles")
    return merge_member_day(spark, load(spark, tables_dir, "member_lines"), table_path)
