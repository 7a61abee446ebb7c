"""Skew-safe generation of all item pairs inside groups.

Pair generation is quadratic in a group's size, and one group (a hot
customer, a hot store's basket) may hold a large share of all rows.  A plain
self-join on the group key would send all of that group's pairs to one task.
Here every group is cut into ``s = ceil(n / chunk)`` hash blocks of its
items, and the pairs of block ``p`` with block ``q`` (``p <= q``) are formed
under the join key ``(group, p, q)``.  Each join task therefore sees at most
about ``chunk`` items from each side, whatever the group's size; small groups
have one block and behave like a plain self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1024


def pairs_within_groups(rows: DataFrame, group_cols: Sequence[str], item_col: str,
                        value_cols: Sequence[str] = (), chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every unordered pair of distinct items that share a group.

    ``rows`` must hold one row per (group, item).  The result has the group
    columns, ``item_a < item_b`` (code-point order) and each value column
    twice, suffixed ``_a`` and ``_b`` for the matching item.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    heavy = (sizes.filter(F.col("_n") > chunk)
             .select(*group_cols, F.ceil(F.col("_n") / chunk).cast("int").alias("_s")))
    blocked = (rows.join(heavy, group_cols, "left")
               .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
               .withColumn("_b", F.pmod(F.xxhash64(F.col(item_col)), F.col("_s")).cast("int")))
    # Left copies go to blocks (b, q) for q >= b, right copies to (p, b) for p <= b.
    left = blocked.select(
        *group_cols, F.col("_b").alias("_p"),
        F.explode(F.sequence(F.col("_b"), F.col("_s") - 1)).alias("_q"),
        F.col(item_col).alias("_item_l"), *[F.col(v).alias(f"_l_{v}") for v in value_cols])
    right = blocked.select(
        *group_cols, F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_p"),
        F.col("_b").alias("_q"),
        F.col(item_col).alias("_item_r"), *[F.col(v).alias(f"_r_{v}") for v in value_cols])
    # Within one block both orders meet; across blocks each pair meets once.
    # The ordering test is part of the join condition, so discarded orders
    # are never materialised.
    keys = [*group_cols, "_p", "_q"]
    cond = [left[k] == right[k] for k in keys]
    cond.append((left["_p"] < left["_q"]) | (left["_item_l"] < right["_item_r"]))
    joined = left.join(right, cond).select(
        *[left[k] for k in keys], "_item_l", "_item_r",
        *[f"_l_{v}" for v in value_cols], *[f"_r_{v}" for v in value_cols])
    swap = F.col("_item_l") > F.col("_item_r")
    out = [*[F.col(g) for g in group_cols],
           F.when(swap, F.col("_item_r")).otherwise(F.col("_item_l")).alias("item_a"),
           F.when(swap, F.col("_item_l")).otherwise(F.col("_item_r")).alias("item_b")]
    for v in value_cols:
        out.append(F.when(swap, F.col(f"_r_{v}")).otherwise(F.col(f"_l_{v}")).alias(f"{v}_a"))
        out.append(F.when(swap, F.col(f"_l_{v}")).otherwise(F.col(f"_r_{v}")).alias(f"{v}_b"))
    return joined.select(*out)


def pairs_of_lists(lists: DataFrame, col: str, item: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every unordered pair of distinct items within each list of structs, as ``item_a < item_b`` and the other fields twice.

    Pairs are formed in place, so nothing but long lists is shuffled: those are
    cut into blocks, and each two blocks meet in a row of their own.
    """
    values = [f.name for f in lists.schema[col].dataType.elementType.fields if f.name != item]
    last = F.floor((F.size(col) - 1) / chunk).cast("int")
    short = lists.where(F.size(col) <= chunk).select(F.lit(0).alias("_p"), F.lit(0).alias("_q"), F.col(col).alias("_l"), F.col(col).alias("_r"))
    long = (lists.where(F.size(col) > chunk).select(col, F.explode(F.sequence(F.lit(0), last)).alias("_p"))
            .select(col, "_p", F.explode(F.sequence("_p", last)).alias("_q"))
            .select("_p", "_q", *[F.slice(col, F.col(at) * chunk + 1, chunk).alias(side) for at, side in (("_p", "_l"), ("_q", "_r"))])
            .repartition(F.get("_l", F.lit(0))[item], F.get("_r", F.lit(0))[item]))
    a, b = F.col(f"_a.{item}"), F.col(f"_b.{item}")
    # within one block both orders meet; across blocks each pair meets once
    met = (short.union(long).select("_p", "_q", "_r", F.explode("_l").alias("_a")).select("_p", "_q", "_a", F.explode("_r").alias("_b"))
           .where((a < b) | ((F.col("_p") < F.col("_q")) & (a > b))))
    out = [F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b")]
    for v in values:
        out += [F.when(a < b, F.col(f"_a.{v}")).otherwise(F.col(f"_b.{v}")).alias(f"{v}_a"),
                F.when(a < b, F.col(f"_b.{v}")).otherwise(F.col(f"_a.{v}")).alias(f"{v}_b")]
    return met.select(*out)
