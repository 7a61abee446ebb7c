"""Writers: delimited text, Parquet, tables, day partitions and models."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.readers import read_delimited


def plain_number(col: Column) -> Column:
    """Shortest decimal text of a double, without exponent notation."""
    s = col.cast("string")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    int_part = F.substring_index(mant, ".", 1)
    frac = F.regexp_replace(F.substring_index(mant, ".", -1), "0+$", "")
    digits = F.concat(int_part, frac)
    neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    pos_pad = F.concat(sign, digits, F.repeat(F.lit("0"), exp - F.length(frac)), F.lit(".0"))
    pos_cut = F.concat(sign, int_part, F.substr(frac, F.lit(1), exp), F.lit("."),
                       F.substr(frac, exp + 1))
    expanded = (F.when(exp < 0, neg)
                .when(F.length(frac) <= exp, pos_pad)
                .otherwise(pos_cut))
    return F.when(F.instr(s, "E") > 0, expanded).otherwise(s)


def text_field(col: Column, dtype: T.DataType, null_text: str) -> Column:
    """One field of a delimited line: numbers in plain form, nulls as ``null_text``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_number(col.cast("double"))
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(null_text))


def delimited_lines(df: DataFrame, sep: str = "\t", null_text: str = "null",
                    clean_separators: bool = True) -> DataFrame:
    """Render every row as one line; tabs and newlines inside values become spaces."""
    fields = []
    for f in df.schema.fields:
        text = text_field(F.col(f.name), f.dataType, null_text)
        if clean_separators:
            text = F.regexp_replace(text, "[\t\n\r]", " ")
        fields.append(text)
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_text: str = "null",
                    single_file: bool = False) -> DataFrame:
    """Replace the folder ``path`` with delimited text; return the written lines."""
    lines = delimited_lines(df, sep, null_text)
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)
    return lines


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Recreate (``overwrite``) or extend (``append``) a catalog table."""
    df.write.mode(mode).format("parquet").saveAsTable(table)


def load_files(spark: SparkSession, paths: str | list[str], schema: T.StructType, table: str,
               sep: str = "\u0001") -> None:
    """Replace the contents of a catalog table with delimited text files, which stay in place."""
    write_table(read_delimited(spark, paths, schema, sep), table)


def declare_files(spark: SparkSession, path: str, schema: T.StructType, table: str, sep: str = "\u0001") -> None:
    """Declare a catalog table over a folder of delimited text files without copying them."""
    spark.catalog.createTable(table, path=path, source="csv", schema=schema, sep=sep, quote="", nullValue="")


def write_lines_evenly(df: DataFrame, path: str, files: int) -> None:
    """Replace the folder ``path`` with the text column of ``df`` in exactly ``files`` files.

    Lines are numbered over all partitions and dealt out in turn, so no file
    stays empty while another has two lines.
    """
    ensure_checkpoint_dir(df.sparkSession)
    lines = df.toDF("line").checkpoint().withColumn("_at", F.monotonically_increasing_id())
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = lines.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row a partition
    dealt = lines.withColumn("_part", part).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    file = ((F.col("_before") + place) % files).cast("int")
    dealt.repartitionById(files, file).select("line").write.mode("overwrite").text(path)


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition ``column=value`` of a Parquet table, leaving the others.

    Every row gets the run's value in ``column``.  Spark's dynamic partition
    overwrite stages the files and swaps the partition at job commit, so an
    interrupted run leaves no visible partial partition and a rerun replaces
    the day exactly.
    """
    if df.isEmpty():
        # No rows: the day's folder is replaced by an empty Parquet file.
        df.limit(0).drop(column).write.mode("overwrite").parquet(os.path.join(path, f"{column}={value}"))
        return
    overwrite_partitions(df.withColumn(column, F.lit(value)), path, column)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions of a Parquet table that ``df`` has rows for, leaving the others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def read_partition(spark: SparkSession, path: str, column: str, value: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by ``overwrite_partition``; the partition column stays text.

    With a schema, a table without any partition yet gives no rows.
    """
    reader = spark.read.option("basePath", path)
    df = ((reader.schema(schema) if schema else reader).parquet(path)
          .withColumn(column, F.col(column).cast("string")))
    return df if value is None else df.filter(F.col(column) == F.lit(value))


def save_model(model: DataFrame, path: str) -> None:
    """Store a model table (weights and scaler statistics) as Parquet."""
    model.write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a model table written by ``save_model``."""
    return spark.read.parquet(path)
