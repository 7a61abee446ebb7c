"""Keyed tables in hash buckets, of which a merge writes only those that it touches.

``<table>/data/version=N/bucket=K`` holds the files of a bucket as merge N left
it, and ``<table>/buckets/version=N`` says which version of each bucket counts.
Readers see a merge once that small list is complete, so one that fails leaves
the table as it was.  Files of replaced buckets stay until their owner removes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

BUCKETS = 64


def _last_version(spark: SparkSession, folder: str, pattern: str) -> int:
    """The highest N of the paths ``folder/pattern`` that hold ``version=N``; 0 without any."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(f"{folder}/{pattern}")) or []
    return max((int(re.search(r"version=(\d+)", f.getPath().toString())[1]) for f in found), default=0)


def _current(spark: SparkSession, path: str) -> tuple[dict[int, int], int]:
    """The version of each bucket, and the number of buckets (0: no table yet)."""
    last = _last_version(spark, f"{path}/buckets", "version=*/_SUCCESS")
    if not last:
        return {}, 0
    rows = spark.read.parquet(f"{path}/buckets/version={last}").collect()
    return {r["bucket"]: r["version"] for r in rows if r["version"]}, rows[0]["of"]


def _read(spark: SparkSession, path: str, versions: dict[int, int], schema) -> DataFrame:
    folders = [f"{path}/data/version={v}/bucket={k}" for k, v in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table written by ``merge_buckets``."""
    versions, _ = _current(spark, path)
    folders = [f"{path}/data/version={v}/bucket={k}" for k, v in sorted(versions.items())]
    if not folders:
        return spark.read.parquet(f"{path}/data/version=0")
    return spark.read.parquet(*folders)


def merge_buckets(spark: SparkSession, path: str, incoming: DataFrame, key: str | Sequence[str],
                  combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge rows into the table at ``path`` and return it.

    ``combine`` gets the held and incoming rows of the buckets that ``incoming``
    touches, told apart by ``_new`` (true for incoming ones), and returns what
    they become, without ``_new``; it may only bring rows with equal ``key``
    together.  The number of buckets is set when the table is made: choose it so
    that a bucket is a few hundred megabytes.
    """
    key = [key] if isinstance(key, str) else list(key)
    ensure_checkpoint_dir(spark)
    incoming = incoming.checkpoint()
    versions, held = _current(spark, path)
    buckets = held or buckets
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    if not held and not touched:
        # an empty file keeps the columns of a table without rows
        incoming.limit(0).write.mode("overwrite").parquet(f"{path}/data/version=0")
    before = _read(spark, path, {k: v for k, v in versions.items() if k in touched}, incoming.schema)
    both = before.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    version = 1 + max(_last_version(spark, f"{path}/{part}", "version=*") for part in ("data", "buckets"))
    if touched:
        merged = combine(both).withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/data/version={version}")
    now = {**versions, **dict.fromkeys(touched, version)}
    rows = [(k, now.get(k, 0), buckets) for k in range(buckets)]
    spark.createDataFrame(rows, "bucket int, version int, of int").coalesce(1).write.parquet(f"{path}/buckets/version={version}")
    return _read(spark, path, {k: v for k, v in now.items() if v}, incoming.schema)
