"""Stream ingestion: restarts over arriving files give exactly the batch result."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators import logs as L
from shoplens.streaming.ingest import _with_day, app_log_stream, publish_day, read_stream_table, search_log_stream


def test_app_stream_restarts_without_loss_or_duplicates(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/app_log_lines.parquet")
    src = os.path.join(scratch_dir, "incoming")
    table, quarantine, ckpt = (os.path.join(scratch_dir, x) for x in ("t", "q", "c"))
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(src, f"arrival{i}"))
    # Files are read from one flat folder, as they would land.
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)

    def publish(i):
        folder = os.path.join(src, f"arrival{i}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(flat, f"arrival{i}-{name}"))

    publish(0)
    publish(1)
    app_log_stream(spark, flat, table, quarantine, ckpt, max_files=1)
    app_log_stream(spark, flat, table, quarantine, ckpt, max_files=1)
    parts[2].coalesce(1).write.parquet(os.path.join(src, "arrival2"))
    publish(2)
    app_log_stream(spark, flat, table, quarantine, ckpt, max_files=1)

    day = F.date_format(F.to_date(F.regexp_extract("file_name", r"(\d{8})", 1), "yyyyMMdd"), "yyyy-MM-dd")
    valid, rejected = L.parse_app_log(lines.withColumn("dt", day), keep=("dt",))
    got = Counter(tuple(r) for r in read_stream_table(spark, table).select(*valid.columns).collect())
    assert got == Counter(tuple(r) for r in valid.collect())
    bad = read_stream_table(spark, quarantine).count()
    assert bad == rejected.count()
    assert sum(got.values()) + bad == lines.count()


def test_search_stream_matches_batch(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/search_docs.parquet")
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    flat = os.path.join(scratch_dir, "docs")
    docs.write.parquet(flat)
    table, ckpt = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "c")
    search_log_stream(spark, flat, products, table, ckpt, max_files=1)
    search_log_stream(spark, flat, products, table, ckpt, max_files=1)
    got = read_stream_table(spark, table)
    mine = docs.filter(F.array_contains("tags", "search_analysis") & F.startswith("source", F.lit("search_analysis.")))
    mine = mine.withColumn("_day", F.regexp_replace(F.substr("source", F.lit(len("search_analysis") + 2)), r"\.", "-"))
    want = _with_day(mine, L.product_name_lookup(products), "+08:00")
    assert got.count() == got.select("id").distinct().count() == want.count()
    assert Counter(tuple(r) for r in got.select(*want.columns).collect()) == Counter(tuple(r) for r in want.collect())


def test_days_of_a_stream_can_be_published(spark, sf0001, scratch_dir):
    stream, table = f"{scratch_dir}/stream", f"{scratch_dir}/days"
    app_log_stream(spark, sf0001, stream, f"{scratch_dir}/bad", f"{scratch_dir}/c", glob="app_log_lines.parquet")
    assert all(name.startswith(("dt=", "_", ".")) for name in os.listdir(stream))
    rows = read_stream_table(spark, stream)
    day = rows.first().dt
    publish_day(spark, stream, table, day)
    publish_day(spark, stream, table, day)
    want = rows.where(F.col("dt") == day)
    got = spark.read.parquet(f"{table}/dt={day}")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.drop("dt").collect()))


def test_only_daily_files_are_loaded_and_an_empty_log_gives_no_rows(spark, scratch_dir):
    from shoplens.streaming import ingest

    line = "2026-03-15 10:00:00 1.1.1.1 s1 c1 android mac"  # made up
    names = ["20260315.log", "copy_20260315.txt", "20260315.log.bak"]
    spark.createDataFrame([(n, line) for n in names], "file_name string, value string").write.parquet(f"{scratch_dir}/a/app_log_lines.parquet")
    spark.createDataFrame([], "file_name string, value string").write.parquet(f"{scratch_dir}/b/app_log_lines.parquet")
    assert [r.dt for r in ingest.app_log_stream_ingest(spark, f"{scratch_dir}/a").collect()] == ["2026-03-15"]
    assert ingest.app_log_stream_ingest(spark, f"{scratch_dir}/b").count() == 0


def test_a_table_in_one_file_streams_too(spark, sf0001):
    from shoplens.plans import logs
    from shoplens.streaming import ingest

    lines = spark.read.parquet(f"{sf0001}/app_log_lines.parquet").where("file_name = '20260315.log'").count()
    want = logs.app_log_daily_load(spark, sf0001).count()
    assert 0 < ingest.app_log_stream_ingest(spark, sf0001).where("dt = '2026-03-15'").count() == want <= lines
    tag_days = ingest.search_log_stream_ingest(spark, sf0001).where("dt = '2026-03-15'")
    assert tag_days.count() == logs.search_log_daily_load(spark, sf0001).count()
