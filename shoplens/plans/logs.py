"""Log jobs: app server log, gateway log and the exported search index."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logs as L
from shoplens.session import load, run_folder, settle
from shoplens.sources.readers import day_stamp, index_source, read_daily_texts, select_index_messages
from shoplens.sources.writers import overwrite_partition, overwrite_partitions, read_partition, write_delimited, write_parquet

RUN_DAY = "2026-03-15"
SEARCH_TAG = "search_analysis"
SEARCH_ZONE = "+08:00"

SEARCH_COLUMNS = ["id", "customer_id", "product_id", "product_name", "key", "create_time", "store_id",
                  "front_store_id", "cloud_store_id", "mobilephone", "simple_date"]


def app_day_lines(spark: SparkSession, tables_dir: str, run_date: str = RUN_DAY,
                  offset_days: int = 0) -> DataFrame:
    """Lines of the run day's app log file ``yyyyMMdd.log`` (day plus offset)."""
    name = f"{day_stamp(run_date, offset_days)}.log"
    return load(spark, tables_dir, "app_log_lines").filter(F.col("file_name") == F.lit(name))


def load_app_day(lines: DataFrame, run_day: str, table_path: str, quarantine_path: str) -> None:
    """Parse one day's lines, quarantine rejects, and replace partition ``dt = run_day``."""
    valid, rejected = L.parse_app_log(lines)
    overwrite_partition(rejected.select("file_name", "value", "reason"), quarantine_path, "dt", run_day)
    overwrite_partition(valid, table_path, "dt", run_day)


def app_log_daily_load(spark: SparkSession, tables_dir: str, run_date: str = RUN_DAY,
                       offset_days: int = 0, table_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Load one day's app log into a request table partitioned by ``dt``.

    Rejected lines go to a quarantine table with their reason.  The day's
    partition is replaced atomically, so rerunning the day changes nothing.
    Returns the day's partition read back from the table.
    """
    run_day = day_stamp(run_date, offset_days, "%Y-%m-%d")
    if table_path is None or quarantine_path is None:
        base = run_folder(spark, "app_log")
        table_path = table_path or os.path.join(base, "requests")
        quarantine_path = quarantine_path or os.path.join(base, "quarantine")
    load_app_day(app_day_lines(spark, tables_dir, run_date, offset_days), run_day, table_path, quarantine_path)
    return read_partition(spark, table_path, "dt", run_day)


def app_log_catch_up(spark: SparkSession, prefix: str, run_date: str, offsets: Sequence[int] = range(-33, 0),
                     table_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Load the app log files ``<prefix>yyyyMMdd.log`` of all days in a window before the run date, and report each day.

    Only the partitions of days with lines are replaced.  Returns day, status
    (``loaded`` or ``missing``), lines, loaded, rejected and late: rows whose
    request date is before their file's day.
    """
    base = run_folder(spark, "app_log_days")
    table_path, quarantine_path = table_path or os.path.join(base, "requests"), quarantine_path or os.path.join(base, "quarantine")
    lines = settle(L.classify_app_lines(read_daily_texts(spark, prefix, run_date, offsets)), "classified")
    ok = F.col("reason").isNull()
    counts = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("loaded"), F.count_if(~ok).alias("rejected"),
        F.count_if(ok & (F.get("_fields", 0) < F.col("day"))).alias("late"))
    found = {r["day"]: r for r in counts.collect()}  # one row a day of the window
    valid, rejected = L.parse_app_log(lines.withColumn("dt", F.col("day")), keep=("dt",))
    for rows, path, kind in ((rejected.select(F.concat(F.regexp_replace("day", "-", ""), F.lit(".log")).alias("file_name"), "value", "reason", "dt"), quarantine_path, "rejected"),
                             (valid, table_path, "loaded")):
        if any(r[kind] for r in found.values()):
            overwrite_partitions(rows, path, "dt")
        for day in (day for day, r in found.items() if not r[kind]):
            overwrite_partition(rows.where("false"), path, "dt", day)
    days = [day_stamp(run_date, offset, "%Y-%m-%d") for offset in offsets]
    report = [(d, "loaded" if d in found else "missing", *(found[d][c] if d in found else 0 for c in ("lines", "loaded", "rejected", "late"))) for d in days]
    return spark.createDataFrame(report, "day string, status string, lines long, loaded long, rejected long, late long")


def app_log_rejects(spark: SparkSession, tables_dir: str, run_date: str = RUN_DAY) -> DataFrame:
    """The run day's app log lines that fail validation, with the reason."""
    _, rejected = L.parse_app_log(app_day_lines(spark, tables_dir, run_date))
    return rejected.select("file_name", "value", "reason")


def app_payload_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app payload reduced to its request body."""
    return L.payload_bodies(load(spark, tables_dir, "app_log_lines"))


def gateway_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed gateway request rows with device and traffic attributes."""
    return L.parse_gateway_log(load(spark, tables_dir, "gateway_log_lines"))


def gateway_log_daily_load(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Replace a Parquet folder with the flat gateway request table; read it back."""
    output = output or os.path.join(run_folder(spark, "gateway"), "requests")
    write_parquet(gateway_requests(spark, tables_dir), output)
    return spark.read.parquet(output)


def gateway_request_daily_partition(spark: SparkSession, tables_dir: str, days: list[str] | None = None,
                                    table_path: str | None = None) -> DataFrame:
    """Replace the partitions of the request days loaded (default: all in the input); read the table back.

    A late line goes to the day of its request, whichever file holds it.
    """
    table_path = table_path or os.path.join(run_folder(spark, "gateway_days"), "requests")
    rows = gateway_requests(spark, tables_dir)
    overwrite_partitions(rows if days is None else rows.where(F.col("request_date").isin(days)), table_path, "request_date")
    return read_partition(spark, table_path, "request_date", schema=rows.schema)


def store_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App requests, gateway requests, searches and distinct customers of each store and day.

    Events count on the day they happened.  Customers without an id (null, empty or ``-``) aren't counted.
    """
    requests, _ = L.parse_app_log(load(spark, tables_dir, "app_log_lines").where(F.col("file_name").rlike(r"^\d{8}\.log$")))
    searches = _parsed_searches(spark, tables_dir).select(
        L.resolve_store_ids(F.col("store_ids"))[0], F.col("simple_date").alias("day"), "customer_id")
    kinds = {"app_requests": requests.withColumnRenamed("request_date", "day"),
             "gateway_requests": gateway_requests(spark, tables_dir).withColumnRenamed("request_date", "day"),
             "searches": searches}
    events = reduce(DataFrame.unionByName, [
        rows.where("store_id != ''").select("store_id", "day", "customer_id", F.lit(kind).alias("kind")) for kind, rows in kinds.items()])
    known = F.when(~F.col("customer_id").isin("", "-"), F.col("customer_id"))
    return events.groupBy("store_id", "day").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds], F.count_distinct(known).alias("customers"))


def gateway_log_text_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The gateway requests as tab-separated text, ``null`` for missing values."""
    output = output or os.path.join(run_folder(spark, "gateway_text"), "lines")
    write_delimited(gateway_requests(spark, tables_dir), output)
    return spark.read.text(output).withColumnRenamed("value", "line")


def device_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS family, phone model, browser and network of each gateway request."""
    return gateway_requests(spark, tables_dir).select("user_agent", "os_family", "phone_model",
                                                      "browser_info", "network")


def traffic_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App-traffic flag and platform of each gateway request."""
    return gateway_requests(spark, tables_dir).select("user_agent", "source", "apptypeplatform",
                                                      "request_date")


def message_line_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of each indexed document's message."""
    return L.explode_messages(load(spark, tables_dir, "search_docs"))


def search_index_messages(spark: SparkSession, tables_dir: str, tag: str = SEARCH_TAG,
                          day: str = RUN_DAY) -> DataFrame:
    """One day's documents of one tag, projected to their messages."""
    return select_index_messages(load(spark, tables_dir, "search_docs"), tag, day)


def _parsed_searches(spark: SparkSession, tables_dir: str, tz: str = SEARCH_ZONE) -> DataFrame:
    return L.parse_search_lines(L.explode_messages(load(spark, tables_dir, "search_docs")), tz)


def search_log_parse(spark: SparkSession, tables_dir: str, tz: str = SEARCH_ZONE) -> DataFrame:
    """One search row per message line holding a search payload."""
    return _parsed_searches(spark, tables_dir, tz)


def store_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain, front warehouse and cloud store ids of each search."""
    parsed = _parsed_searches(spark, tables_dir).filter(F.col("store_ids").isNotNull())
    return parsed.select("doc_id", "line_no", *L.resolve_store_ids(F.col("store_ids")))


def search_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names of each search's result ids in result order."""
    names = L.product_name_lookup(load(spark, tables_dir, "products"))
    parsed = _parsed_searches(spark, tables_dir).select("doc_id", "line_no", "product_ids")
    return (L.attach_product_names(parsed, names)
            .select("doc_id", "line_no", F.col("product_ids").alias("product_id"), "product_names"))


def search_rows(docs: DataFrame, products: DataFrame, tz: str = SEARCH_ZONE) -> DataFrame:
    """Search-table rows (without ``dt``) from index documents and the product table.

    The id hashes the document and line number, so it is unique per line
    and stable across reruns.
    """
    parsed = L.parse_search_lines(L.explode_messages(docs), tz)
    named = L.attach_product_names(parsed, L.product_name_lookup(products))
    names = F.when(F.size("product_names") > 0, F.array_join("product_names", ","))
    return named.select(
        F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), F.col("line_no").cast("string")), 256)
        .alias("id"), "customer_id", F.col("product_ids").alias("product_id"), names.alias("product_name"),
        F.col("keyword").alias("key"), "create_time", *L.resolve_store_ids(F.col("store_ids")),
        "mobilephone", "simple_date")


def search_log_daily_load(spark: SparkSession, tables_dir: str, day: str = RUN_DAY, tag: str = SEARCH_TAG,
                          tz: str = SEARCH_ZONE, table_path: str | None = None) -> DataFrame:
    """Load one day's search documents into the search table's ``dt = day`` partition.

    The table is created on first use; a day without documents leaves an
    empty partition.  Returns the day's partition read back.
    """
    docs = load(spark, tables_dir, "search_docs").filter(
        F.array_contains("tags", tag) & (F.col("source") == index_source(tag, day)))
    rows = search_rows(docs, load(spark, tables_dir, "products"), tz)
    table_path = table_path or os.path.join(run_folder(spark, "search"), "searches")
    overwrite_partition(rows, table_path, "dt", day)
    return read_partition(spark, table_path, "dt", day).select(*SEARCH_COLUMNS, "dt")


def search_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all search keywords, most frequent first."""
    words = (_parsed_searches(spark, tables_dir)
             .select(F.explode(F.split(F.col("keyword"), " ")).alias("word"))
             .filter(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "word")
