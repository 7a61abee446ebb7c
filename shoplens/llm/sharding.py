"""Shards of equal row counts along a Hilbert curve through several metadata dimensions.

Documents that are close in all dimensions get close places on the curve, so a
run of the curve spans a narrow range of each dimension, and readers that
filter on any of them skip most files by their minima and maxima.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.tables import NUMBERED_TOGETHER, number_within, settle

#: Bits of each dimension on the curve.
BITS = 5


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the strings of a column replaced by numbers that sort like them.

    The distinct values are sorted over all tasks; numbers grow from task to task, with gaps.
    """
    values = rows.select(name).where(F.col(name).isNotNull()).distinct().orderBy(name)
    order = settle(values.withColumn("order", F.monotonically_increasing_id().cast("double")), "value-order")
    return rows.join(order, name, "left").drop(name).withColumnRenamed("order", name)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hilbert_index(axes: Column, dimensions: int, bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a cell given by an array of ``dimensions`` coordinates.

    Each coordinate has ``bits`` bits.  Going from the highest bit down, the
    axes are reflected or exchanged so that each sub-cube continues where the
    one before it ended; a Gray code of the bits then gives the index.
    """
    def turn(state: Column, step: Column) -> Column:
        bit, axis = step["bit"], step["axis"]
        own, head = F.element_at(state, axis + 1), F.element_at(state, 1)
        swap = (head.bitwiseXOR(own)).bitwiseAND(bit - 1)
        high = own.bitwiseAND(bit) != 0
        return F.transform(state, lambda x, i: F.when(high & (i == 0), x.bitwiseXOR(bit - 1))
                           .when(~high & ((i == 0) | (i == axis)) & (axis != 0), x.bitwiseXOR(swap)).otherwise(x))

    def steps(highest_first: range) -> list[Column]:
        return [F.struct(F.lit(1 << b).alias("bit"), F.lit(a).alias("axis")) for b in highest_first for a in range(dimensions)]

    turned = F.aggregate(F.array(*steps(range(bits - 1, 0, -1))), axes, turn)
    # each axis takes on the bits of those before it
    chained = F.aggregate(F.array(*[F.lit(i) for i in range(2, dimensions + 1)]), turned, lambda state, k: F.transform(
        state, lambda x, i: F.when(i + 1 == k, x.bitwiseXOR(F.element_at(state, k - 1))).otherwise(x)))

    def untwisted(state: Column) -> Column:
        last = F.element_at(state, dimensions)
        flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0), lambda t, bit: F.when(
            last.bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
        return _with(flips, lambda t: F.transform(state, lambda x: x.bitwiseXOR(t)))

    def interleaved(state: Column) -> Column:
        return F.aggregate(F.array(*steps(range(bits - 1, -1, -1))), F.lit(0).cast("long"), lambda total, s: total * 2 + F.when(
            F.element_at(state, s["axis"] + 1).bitwiseAND(s["bit"]) != 0, 1).otherwise(0))

    return _with(_with(chained, untwisted), interleaved)


def _above(value: Column, cuts: list[float]) -> Column:
    """How many of the distinct cuts lie below the value."""
    return sum(((F.coalesce(value > cut, F.lit(False))).cast("int") for cut in sorted(set(cuts))), F.lit(0))


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve, whose row counts differ by one at most.

    ``dimensions`` are numeric or string expressions over ``docs``; strings count
    by their rank among the distinct ones.  Each dimension is cut at its
    quantiles, and a null value counts as the lowest.  Rows of equal texts lie
    together, at the first of their places on the curve, so a group is split
    only where a shard ends inside it.  Returns doc_id, size long (UTF-8 bytes of the text
    plus 16), text_crc32 long (a null text counts as empty), the dimensions as numbers,
    curve long, shard int and slot long (gapless from 0 in its shard).
    Repeated rows each get a slot; an empty table gives no rows.
    """
    names = [f"axis_{k}" for k in dimensions]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.struct(F.xxhash64(text).alias("a"), F.crc32(text.cast("binary")).alias("b")).alias("same"),
                       *[c.alias(n) for n, c in zip(names, dimensions.values())])
    strings = [n for n in names if rows.schema[n].dataType.typeName() == "string"]
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    for name in strings:
        rows = _ranked(rows, name)
    if strings:
        rows = settle(rows, "ranked-rows")
    marks = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.agg(*[F.percentile_approx(n, marks, 2000).alias(n) for n in names]).first()
    placed = rows.withColumn("cell", F.array(*[_above(F.col(n), cuts[n] or []) for n in names]))
    # one row for each cell of the grid, so at most 2 ** (BITS * dimensions)
    cells = placed.select("cell").distinct().withColumn("curve", hilbert_index(F.col("cell"), len(names)))
    groups = settle(placed.join(F.broadcast(cells), "cell").groupBy("same").agg(F.count("*").alias("copies"), F.min("curve").alias("curve")), "text-groups")
    along = groups.groupBy("curve").agg(F.sum("copies").alias("n"))
    along = along.select("curve", "n", (F.sum("n").over(Window.orderBy("curve")) - F.col("n")).alias("curve_start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    # the texts of a cell are numbered in buckets; groups come first, so that most shards end between single texts
    dealt = groups.join(F.broadcast(along), "curve").withColumn("bucket", F.struct(
        (F.col("copies") == 1).alias("single"), F.pmod(F.col("same.a"), F.ceil(F.col("n") / NUMBERED_TOGETHER)).alias("part"))).drop("n")
    buckets = dealt.groupBy("curve", "bucket").agg(F.sum("copies").alias("n")).select(
        "curve", "bucket", (F.sum("n").over(Window.partitionBy("curve").orderBy("bucket")) - F.col("n")).alias("bucket_start"))
    within = F.sum("copies").over(Window.partitionBy("curve", "bucket").orderBy("same").rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies")
    starts = settle(dealt.withColumn("within", within).join(buckets, ["curve", "bucket"]).select(
        "same", "curve", "copies", "total", (F.col("curve_start") + F.col("bucket_start") + F.col("within")).alias("start")), "text-starts")
    found = rows.join(starts, "same")
    copies = number_within(found.where("copies > 1"), ["same"], "row")
    ranked = found.where("copies = 1").withColumn("rank", F.lit(0).cast("long")).unionByName(copies).withColumn("place", F.col("start") + F.col("rank"))
    return (ranked.withColumn("shard", F.expr(f"cast(place * {shards} div total as int)"))
            .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", *[F.col(n).alias(k) for n, k in zip(names, dimensions)], "curve", "shard", "slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet in one folder a shard, in curve order, so that files have narrow ranges.

    ``shards`` is the assignment of documents with distinct ids.
    """
    held = docs.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    held.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
