"""Sources and sinks: round trips through text, delimited records, exports and partitions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources import readers as R
from shoplens.sources import writers as W


def test_daily_text_path(spark, scratch_dir):
    path = os.path.join(scratch_dir, "logs")
    spark.createDataFrame([("a",), ("b",)], "value string").coalesce(1).write.text(path + "/20260314.log")
    assert R.day_stamp("2026-03-15", -1) == "20260314"
    assert R.read_daily_text(spark, path + "/", "2026-03-15", -1).count() == 2


def test_delimited_round_trip_with_character_class(spark, scratch_dir):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("b", T.StringType())])
    lines = spark.createDataFrame([("x,1 y",), ("x\t2\t",), ("",), ("bad,row",), ("z 3x w",)], "value string")
    got = R.parse_delimited(lines, schema, "[\t ,]").collect()
    assert [tuple(r) for r in got] == [("x", 1, "y"), ("x", 2, None), ("z", None, "w")]


def test_write_delimited_null_text_and_plain_numbers(spark, scratch_dir):
    df = spark.createDataFrame([("a\tb", 1.0e-4, None, 3), (None, 12345678901.5, 2.5, None)],
                               "s string, x double, y double, n int")
    out = os.path.join(scratch_dir, "text")
    W.write_delimited(df, out, single_file=True)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["a b\t0.0001\tnull\t3", "null\t12345678901.5\t2.5\tnull"])
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_plain_number_forms(spark):
    values = [0.0001, 1.5e-7, 2.5, 123456789.0, -0.00012, 1e21]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(W.plain_number(F.col("x"))).collect()]
    assert [float(g) for g in got] == values
    assert all("E" not in g for g in got)


def test_index_export_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "index")
    os.makedirs(path)
    docs = [{"doc_id": 1, "message": "m1", "tags": ["search_analysis"], "source": "search_analysis.2026.03.15"},
            {"doc_id": 2, "message": "m2", "tags": ["other"], "source": "search_analysis.2026.03.15"},
            {"doc_id": 3, "message": "m3", "tags": ["search_analysis"], "source": "search_analysis.2026.03.16"}]
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    got = R.read_indexed_messages(spark, path, "search_analysis", "2026-03-15").collect()
    assert [(r.doc_id, r.message) for r in got] == [(1, "m1")]
    assert R.read_indexed_messages(spark, os.path.join(scratch_dir, "missing"), "x", "2026-03-15").count() == 0


def test_table_binding_by_position(spark):
    spark.createDataFrame([("1", "2")], "p string, q string").createOrReplaceTempView("pos_table")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    row = R.read_table(spark, "pos_table", schema).first()
    assert (row.a, row.b) == (1, "2")
    assert R.read_table(spark, "select p from pos_table").columns == ["p"]


def test_partition_overwrite_keeps_other_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    a = spark.createDataFrame([("x",), ("y",)], "v string")
    W.overwrite_partition(a, path, "dt", "2026-03-14")
    W.overwrite_partition(a.limit(1), path, "dt", "2026-03-15")
    W.overwrite_partition(a.limit(1), path, "dt", "2026-03-14")
    W.overwrite_partition(a.limit(0), path, "dt", "2026-03-15")
    got = sorted(map(tuple, W.read_partition(spark, path, "dt").collect()))
    assert got == [("x", "2026-03-14")]


def test_part_file_reader(spark, scratch_dir):
    base = os.path.join(scratch_dir, "parts")
    os.makedirs(base)
    for name, text in [("part-0a", "l1\nl2\n"), ("part-0b", ""), ("_SUCCESS", ""), (".part-0a.crc", "x\n"),
                       ("part-zz", "no\n")]:
        with open(os.path.join(base, name), "w") as f:
            f.write(text)
    got = sorted(r.line for r in R.read_part_files(spark, base).collect())
    assert got == ["l1", "l2"]


def test_labeled_lines(spark):
    lines = spark.createDataFrame([("1 1:0.5 3:2",), ("0,1 0 2",)], "value string")
    got = [tuple(r) for r in R.parse_labeled_lines(lines, 3).collect()]
    assert got == [("sparse", 1.0, [0.5, 0.0, 2.0]), ("dense", 0.0, [1.0, 0.0, 2.0])]


def test_lookup_resolution(spark):
    df = spark.createDataFrame([("1", "b"), ("1", "a"), ("2", None)], "id string, content_name string")
    assert [tuple(r) for r in R.lookup_last_wins(df, "id", "content_name").collect()] == [("1", "b")]


def test_bad_numbers_and_long_sparse_rows(spark):
    from shoplens.sources.readers import parse_labeled_lines

    lines = spark.createDataFrame([("1 1:2.5 x:3 2:y",), ("oops,1 two",)], "value string")
    got = {r["format"]: (r["label"], r["features"]) for r in parse_labeled_lines(lines, 2).collect()}
    assert got == {"sparse": (1.0, [2.5, 0.0]), "dense": (None, [1.0, None])}


def test_files_replace_a_table_or_are_declared_as_one(spark, scratch_dir):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType())])
    spark.createDataFrame([("x\u00011",), ("\u00012",), ('q"\u0001',)], "value string").write.text(f"{scratch_dir}/in")
    spark.createDataFrame([("old", 9)], schema).write.mode("overwrite").saveAsTable("loaded_rows")
    want = {("x", 1), (None, 2), ('q"', None)}
    for _ in range(2):
        W.load_files(spark, f"{scratch_dir}/in", schema, "loaded_rows")
        rows = spark.table("loaded_rows").collect()
        assert len(rows) == 3 and set(map(tuple, rows)) == want
    W.declare_files(spark, f"{scratch_dir}/in", schema, "declared_rows")
    assert set(map(tuple, spark.table("declared_rows").collect())) == want


def test_id_feature_rows_keep_their_gaps(spark, scratch_dir):
    lines = ["a,1.5,,1", "b,x,2,", "c,1,2", "d,e,1,2,3", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch_dir}/in")
    got = {r.id: (r.features, r.label) for r in R.read_id_features(spark, f"{scratch_dir}/in", 2).collect()}
    assert got == {"a": ([1.5, None], 1.0), "b": ([None, 2.0], None)}


def test_the_last_value_of_a_repeated_index_counts(spark):
    from shoplens.sources.readers import parse_labeled_lines

    rows = parse_labeled_lines(spark.createDataFrame([("1 2:5 1:3 2:7",), ("0 3:1",)], "value string"), 3).collect()
    assert [r.features for r in rows] == [[3.0, 7.0, 0.0], [0.0, 0.0, 1.0]]
