"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import settle

__all__ = ["BATCH_BYTES", "NUMBERED_TOGETHER", "fold", "number_within", "settle"]

#: Output batches of Python tasks are cut near this many bytes of text or ids.
BATCH_BYTES = 16 << 20
#: Rows of a group that one task numbers together; larger groups are split.
NUMBERED_TOGETHER = 50_000


def fold(key: Column, folds: int) -> Column:
    """The fold (0 to folds - 1) that the CRC-32 of the key's text decides; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def number_within(df: DataFrame, groups: list[str], row: str) -> DataFrame:
    """Add ``rank`` (from 0, without gaps) within each group, in no particular order.

    ``row`` has a frozen number for each row.  A group of any size is split by
    it into parts that are numbered apart; each part starts where the parts
    before it end.
    """
    parts = df.groupBy(*groups).agg(F.ceil(F.count("*") / NUMBERED_TOGETHER).alias("parts"))
    dealt = df.join(parts, groups).withColumn("part", F.pmod(F.hash(row), F.col("parts"))).drop("parts")
    sizes = dealt.groupBy(*groups, "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*groups).orderBy("part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy(*groups, "part").orderBy(row)) - 1
    return dealt.withColumn("number", number).join(sizes.select(*groups, "part", before.alias("before")), [*groups, "part"]).withColumn(
        "rank", F.col("number") + F.col("before")).drop("part", "number", "before")
