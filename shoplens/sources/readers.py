"""Readers: daily text files, delimited records, tables, index exports, JDBC.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_stamp(run_date: str, offset_days: int = 0, fmt: str = "%Y%m%d") -> str:
    """Format ``run_date`` (``yyyy-MM-dd``) plus an offset in days."""
    day = _dt.date.fromisoformat(run_date) + _dt.timedelta(days=offset_days)
    return day.strftime(fmt)


def read_daily_text(spark: SparkSession, prefix: str, run_date: str | None = None,
                    offset_days: int = 0, suffix: str = ".log") -> DataFrame:
    """Lines of ``<prefix><yyyyMMdd><suffix>`` for the run date plus an offset.

    Without ``run_date`` the prefix is read as a plain path.
    """
    path = prefix if run_date is None else f"{prefix}{day_stamp(run_date, offset_days)}{suffix}"
    return spark.read.text(path)


def read_daily_texts(spark: SparkSession, prefix: str, run_date: str, offsets: Sequence[int], suffix: str = ".log") -> DataFrame:
    """Lines of the files of several days, each with its ``day`` (yyyy-MM-dd); days without a file give none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(prefix + suffix).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = spark.createDataFrame([], "value string, day string")
    for offset in offsets:
        if files.exists(hadoop.Path(f"{prefix}{day_stamp(run_date, offset)}{suffix}")):
            lines = read_daily_text(spark, prefix, run_date, offset, suffix)
            found = found.union(lines.select("value", F.lit(day_stamp(run_date, offset, "%Y-%m-%d")).alias("day")))
    return found


def split_fields(line: Column, sep: str, n_fields: int) -> tuple[Column, Column]:
    """Split a line keeping trailing empty fields; also return the field-count test."""
    parts = F.split(line, sep, -1)
    return parts, F.size(parts) == F.lit(n_fields)


def bind_fields(parts: Column, schema: T.StructType) -> list[Column]:
    """Bind split fields to a schema by position; empty or unparsable values are null."""
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return cols


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = "\u0001",
                    col: str = "value") -> DataFrame:
    """Parse delimited lines, dropping blank lines and wrong field counts.

    ``sep`` is a regular expression, so a character class such as ``[\\t ,]``
    works.  Trailing empty fields count towards the field number.
    """
    line = F.col(col)
    parts, ok = split_fields(line, sep, len(schema.fields))
    return (lines.filter((F.length(line) > 0) & ok)
            .select(*bind_fields(parts, schema)))


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   sep: str = "\u0001") -> DataFrame:
    """Read one or more delimited text paths into typed rows (see ``parse_delimited``)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return parse_delimited(spark.read.text(paths), schema, sep)


def read_table(spark: SparkSession, table_or_sql: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a catalog table or a query; optionally bind columns by position."""
    text = table_or_sql.strip()
    df = spark.sql(text) if " " in text else spark.table(text)
    if schema is None:
        return df
    bound = df.toDF(*[f.name for f in schema.fields][: len(df.columns)])
    return bound.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def index_source(tag: str, day: str) -> str:
    """The index source name ``<tag>.yyyy.MM.dd`` of a ``yyyy-MM-dd`` day."""
    return f"{tag}.{day.replace('-', '.')}"


def select_index_messages(docs: DataFrame, tag: str, day: str) -> DataFrame:
    """Documents whose tags hold ``tag`` exactly and whose source is that day's."""
    return (docs.filter(F.array_contains(F.col("tags"), tag)
                        & (F.col("source") == F.lit(index_source(tag, day))))
            .select("doc_id", "message"))


def read_indexed_messages(spark: SparkSession, location: str, tag: str, day: str,
                          fmt: str = "json") -> DataFrame:
    """Read one day's documents of one tag from an exported index.

    The export holds ``doc_id, message, tags, source``.  A missing export
    gives an empty result rather than an error.
    """
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("message", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("source", T.StringType())])
    try:
        docs = spark.read.format(fmt).schema(schema).load(location)
    except Exception as exc:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        docs = spark.createDataFrame([], schema)
    return select_index_messages(docs, tag, day)


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """Read a remote query over JDBC, optionally in parallel ranges.

    The query is passed as an aliased subquery so it can be combined with a
    partition column.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def lookup_last_wins(df: DataFrame, key: str, value: str) -> DataFrame:
    """Resolve repeated keys of a lookup deterministically: the greatest value wins."""
    return (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key).agg(F.max(value).alias(value)))


def parse_labeled_lines(lines: DataFrame, n_features: int, col: str = "value") -> DataFrame:
    """Parse ``label i:v ...`` (1-based sparse) and ``label,v1 v2 ...`` lines.

    Returns ``format`` (sparse or dense), ``label`` and a dense ``features``
    array; omitted sparse entries are 0.0.  A label or dense value that is no
    number is null, and a sparse entry that has none counts as omitted.
    """
    v = F.trim(F.col(col))
    dense = F.instr(v, ",") > 0
    dense_label = F.substring_index(v, ",", 1).try_cast("double")
    dense_vals = F.transform(
        F.split(F.trim(F.expr(f"substring(trim({col}), instr(trim({col}), ',') + 1)")), " +"),
        lambda x: x.try_cast("double"))
    tokens = F.split(v, " +")
    sparse_label = F.get(tokens, 0).try_cast("double")
    pairs = F.transform(F.slice(tokens, 2, F.size(tokens)),
                        lambda t: F.struct((F.substring_index(t, ":", 1).try_cast("int") - 1).alias("i"),
                                           F.substring_index(t, ":", -1).try_cast("double").alias("v")))
    # of an index given twice the last value counts
    placed = F.array_sort(F.transform(F.filter(pairs, lambda p: p["i"].isNotNull()), lambda p, k: F.struct(p["i"].alias("i"), k.alias("k"), p["v"].alias("v"))))
    last = F.filter(placed, lambda p, k: ~F.coalesce(F.get(placed, k + 1)["i"] == p["i"], F.lit(False)))
    as_map = F.map_from_entries(F.transform(last, lambda p: F.struct(p["i"], p["v"])))
    sparse_vals = F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                              lambda i: F.coalesce(F.element_at(as_map, i), F.lit(0.0)))
    return lines.filter(F.length(v) > 0).select(
        F.when(dense, F.lit("dense")).otherwise(F.lit("sparse")).alias("format"),
        F.when(dense, dense_label).otherwise(sparse_label).alias("label"),
        F.when(dense, dense_vals).otherwise(sparse_vals).alias("features"))


def read_labeled(spark: SparkSession, path: str, n_features: int, fmt: str = "text") -> DataFrame:
    """Read labelled rows: ``libsvm`` through Spark's reader, else text lines."""
    if fmt == "libsvm":
        from pyspark.ml.functions import vector_to_array
        df = spark.read.format("libsvm").option("numFeatures", str(n_features)).load(path)
        return df.select(F.lit("sparse").alias("format"), "label",
                         vector_to_array("features").alias("features"))
    return parse_labeled_lines(spark.read.text(path), n_features)


def read_id_features(spark: SparkSession, path: str, n_features: int = 8, sep: str = ",") -> DataFrame:
    """Read ``id, feature, ..., label`` text lines: id, features array and label.

    Fields that are empty or no number are null.  Lines with another number
    of fields are dropped.  ``sep`` is a regular expression.
    """
    parts, ok = split_fields(F.col("value"), sep, n_features + 2)
    number = lambda text: text.try_cast("double")
    return spark.read.text(path).filter(ok).select(
        F.get(parts, 0).alias("id"), F.transform(F.slice(parts, 2, n_features), number).alias("features"),
        number(F.get(parts, n_features + 1)).alias("label"))


def read_part_files(spark: SparkSession, path: str, name_regex: str = r".*/part-[0-9a-f]+$",
                    min_bytes: int = 0) -> DataFrame:
    """Read many small text files together, keeping matching, large-enough files.

    The whole file path must match ``name_regex`` and the file size must be
    strictly above ``min_bytes``.  Both tests use file metadata, so files
    that fail them contribute no lines.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    meta = F.col("_metadata")
    return (df.filter(meta.getField("file_path").rlike(f"^(?:{name_regex})$")
                      & (meta.getField("file_size") > F.lit(min_bytes)))
            .select(F.col("value").alias("line")))
