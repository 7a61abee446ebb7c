"""Restartable stream ingestion of app log lines and search index documents."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logs as L
from shoplens.plans.logs import SEARCH_TAG, SEARCH_ZONE
from shoplens.session import ensure_checkpoint_dir, load, run_folder
from shoplens.sources.writers import overwrite_partition, overwrite_partitions

#: Most files of a published day.
PUBLISHED_FILES = 64
APP_LINE_SCHEMA = "file_name string, value string"
SEARCH_DOC_SCHEMA = ("doc_id bigint, message string, tags array<string>, source string, "
                     "ingested_at timestamp")


def _batch_writer(outputs: dict[str, str], build: Callable[[DataFrame], dict[str, DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, frame in build(batch).items():
            # a batch that is run again replaces its own folders below each day
            overwrite_partitions(frame.withColumn("batch", F.lit(batch_id)), outputs[name], "dt", "batch")
    return write


def _begin_table(rows: DataFrame, path: str) -> None:
    """Leave an empty batch in a table that no batch has written to, so that it can be read."""
    hadoop = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if not files.globStatus(hadoop.Path(f"{path}/dt=*")):
        rows.limit(0).drop("dt").write.mode("overwrite").parquet(f"{path}/dt=none/batch=0")


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stream-written table: every committed batch, partition ``dt`` as text."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop("batch").withColumn("dt", F.col("dt").cast("string"))


def publish_day(spark: SparkSession, stream_path: str, table_path: str, day: str) -> None:
    """Write a finished day of a stream table, its many small batches joined, to a table partitioned by ``dt`` alone."""
    rows = read_stream_table(spark, stream_path).where(F.col("dt") == day).drop("dt")
    overwrite_partition(rows.coalesce(PUBLISHED_FILES), table_path, "dt", day)


def _run(query_builder, trigger_once: bool):
    writer = query_builder.trigger(availableNow=True) if trigger_once else query_builder
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def app_log_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                   checkpoint: str, glob: str = "*.parquet", max_files: int | None = None,
                   available_now: bool = True):
    """Ingest app log line files as they arrive into a table partitioned by file day.

    Late lines stay in their file's partition with their own request date;
    rejected lines go to the quarantine table with the batch job's reasons, and
    so do all lines of a file that isn't named ``yyyyMMdd.log``.
    """
    reader = spark.readStream.schema(APP_LINE_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source_dir)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        day = F.date_format(F.try_to_date(F.regexp_extract("file_name", r"^(\d{8})\.log$", 1), "yyyyMMdd"), "yyyy-MM-dd")
        dated = batch.withColumn("dt", day)
        valid, rejected = L.parse_app_log(dated.where("dt is not null"), keep=("dt",))
        undated = dated.where("dt is null").select("file_name", "value", F.lit("undated_file").alias("reason"), F.lit("undated").alias("dt"))
        return {"valid": valid, "rejected": rejected.select("file_name", "value", "reason", "dt").unionByName(undated)}

    sink = (lines.writeStream.foreachBatch(_batch_writer({"valid": table_path, "rejected": quarantine_path}, build))
            .option("checkpointLocation", checkpoint))
    return _run(sink, available_now)


def search_log_stream(spark: SparkSession, source_dir: str, products: DataFrame, table_path: str,
                      checkpoint: str, tag: str = SEARCH_TAG, tz: str = SEARCH_ZONE, glob: str = "*.parquet",
                      max_files: int | None = None, available_now: bool = True):
    """Ingest search documents into the search table partitioned by source day.

    Product names are looked up once a run, not once a batch.
    """
    ensure_checkpoint_dir(spark)
    names = L.product_name_lookup(products).checkpoint()
    reader = spark.readStream.schema(SEARCH_DOC_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    docs = reader.parquet(source_dir)

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        mine = batch.filter(F.array_contains("tags", tag) & F.startswith("source", F.lit(f"{tag}.")))
        mine = mine.withColumn("_day", F.regexp_replace(F.substr("source", F.lit(len(tag) + 2)), r"\.", "-"))
        return {"rows": _with_day(mine, names, tz)}

    sink = (docs.writeStream.foreachBatch(_batch_writer({"rows": table_path}, build))
            .option("checkpointLocation", checkpoint))
    return _run(sink, available_now)


def _with_day(docs: DataFrame, names: DataFrame, tz: str) -> DataFrame:
    """Search rows of documents, each with its document's source day as ``dt``."""
    lines = L.explode_messages(docs.withColumnRenamed("_day", "dt"), keep=("dt",))
    named = L.attach_product_names(L.parse_search_lines(lines, tz, keep=("dt",)), names)
    names = F.when(F.size("product_names") > 0, F.array_join("product_names", ","))
    return (named.select(F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), F.col("line_no").cast("string")), 256)
                    .alias("id"), "customer_id", F.col("product_ids").alias("product_id"),
                    names.alias("product_name"), F.col("keyword").alias("key"), "create_time",
                    *L.resolve_store_ids(F.col("store_ids")), "mobilephone", "simple_date", "dt"))


def app_log_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the app log line table, a file or a folder of files, into a day-partitioned request table; read it back."""
    base = run_folder(spark, "app_stream")
    table, quarantine = os.path.join(base, "requests"), os.path.join(base, "quarantine")
    app_log_stream(spark, os.path.join(tables_dir, "app_log_lines.parquet*"), table, quarantine, os.path.join(base, "checkpoint"))
    _begin_table(L.parse_app_log(load(spark, tables_dir, "app_log_lines"))[0], table)
    return read_stream_table(spark, table)


def search_log_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the search documents into the day-partitioned search table; read it back."""
    base = run_folder(spark, "search_stream")
    table = os.path.join(base, "searches")
    search_log_stream(spark, os.path.join(tables_dir, "search_docs.parquet*"), load(spark, tables_dir, "products"), table,
                      os.path.join(base, "checkpoint"))
    return read_stream_table(spark, table)
