"""Frequent itemsets of any length, for all areas in one plan, and the rules they give.

A group of baskets is mined in one task as a prefix tree.  A group that is too
large for that is projected first: for each of its items, the baskets that hold
it, cut to the items before it, become a group of their own.  So a large area
is spread over as many tasks as it needs, and the projection of a large group
is projected again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.baskets import AREA
from shoplens.session import ensure_checkpoint_dir, ship_code

#: Items in all baskets of a group (equal baskets count once) that one task mines; larger groups are projected.
MINED_TOGETHER = 200_000


def mine_sets(baskets: Sequence[tuple[Sequence[str], int]], least: int) -> Iterator[tuple[tuple[str, ...], int]]:
    """All sets that at least ``least`` baskets hold, with their number.

    ``baskets`` are (items, times) with the items of all of them in one common order.
    """
    totals: dict[str, int] = defaultdict(int)
    for items, times in baskets:
        for item in items:
            totals[item] += times
    # nodes of the prefix tree: parent, and baskets that run through it; node 0 is the root
    parents, through, children = [0], [0], {}
    nodes: dict[str, list[int]] = defaultdict(list)
    for items, times in baskets:
        node = 0
        for item in items:
            if totals[item] >= least:
                below = children.get((node, item))
                if below is None:
                    below = children[node, item] = len(parents)
                    parents.append(node)
                    through.append(0)
                    nodes[item].append(below)
                node = below
                through[node] += times
    names = {node: item for item, places in nodes.items() for node in places}
    for item, places in nodes.items():
        yield (item,), totals[item]
        before = []
        for node in places:
            path, up = [], parents[node]
            while up:
                path.append(names[up])
                up = parents[up]
            if path:
                before.append((path[::-1], through[node]))
        for items, times in mine_sets(before, least) if before else ():
            yield (*items, item), times


def _mine(table: pa.Table) -> pa.Table:
    rows = table.select(["items", "times"]).to_pydict()
    first = {c: table.column(c)[0].as_py() for c in (*AREA, "last", "min_count", "n_baskets")}
    sets, freqs = [], []
    for items, times in mine_sets(list(zip(rows["items"], rows["times"])), first["min_count"]):
        sets.append(sorted((*items, *first["last"])))
        freqs.append(times)
    n = len(sets)
    return pa.table({**{c: pa.array([first[c]] * n, pa.string()) for c in AREA}, "items": pa.array(sets, pa.list_(pa.string())),
                     "freq": pa.array(freqs, pa.int64()), "n_baskets": pa.array([first["n_baskets"]] * n, pa.int64())})


def itemsets_any_length(items: DataFrame, tiers: DataFrame, together: int = MINED_TOGETHER) -> DataFrame:
    """Sets of one or more items that at least ``min_count`` of their area's baskets hold completely.

    ``items`` is the long basket table and ``tiers`` the areas' thresholds;
    areas without ``min_count`` give nothing.  Returns the area, items
    (ascending), freq and n_baskets.
    """
    ensure_checkpoint_dir(items.sparkSession)
    ship_code(items.sparkSession)
    mined = tiers.where("min_count is not null").select(*AREA, "min_count", "n_baskets")
    frequent = items.groupBy(*AREA, "item_id").agg(F.count(F.lit(1)).alias("n")).join(mined, AREA).where("n >= min_count")
    # the most frequent items come first, so that baskets share long beginnings
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rare"), "item_id")))
    baskets = items.join(frequent, [*AREA, "item_id"]).groupBy(*AREA, "mykey", "min_count", "n_baskets").agg(ordered.alias("sorted"))
    key = [*AREA, "last", "min_count", "n_baskets"]
    groups = baskets.select(*AREA, F.array().cast("array<string>").alias("last"), "min_count", "n_baskets",
                            F.col("sorted.item_id").alias("items")).groupBy(*key, "items").agg(F.count(F.lit(1)).alias("times"))
    schema = "area_level string, area_key string, items array<string>, freq long, n_baskets long"
    found = []
    while True:
        groups = groups.checkpoint()
        large = groups.groupBy(*key).agg(F.sum(F.size("items")).alias("cells")).where(F.col("cells") > together).select(*key).checkpoint()
        small = groups.join(large, key, "left_anti") if not large.isEmpty() else groups
        found.append(small.groupBy(*key).applyInArrow(_mine, schema))
        if small is groups:
            return reduce(DataFrame.union, found)
        # for each item, the baskets that hold it, cut before it
        cut = groups.join(large, key, "left_semi").select(*key, "times", "items", F.posexplode("items").alias("at", "item"))
        ended = cut.select(*AREA, F.concat(F.array("item"), "last").alias("last"), "min_count", "n_baskets",
                           F.expr("slice(items, 1, at)").alias("items"), "times").groupBy(*key, "items").agg(F.sum("times").alias("times")).checkpoint()
        sets = ended.groupBy(*key).agg(F.sum("times").alias("freq")).where("freq >= min_count").checkpoint()
        found.append(sets.select(*AREA, F.array_sort("last").alias("items"), "freq", "n_baskets"))
        groups = ended.where(F.size("items") > 0).join(sets.select(*key), key, "left_semi")


def set_rules(sets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules from any number of items to one: the area, antecedent (ascending), consequent, confidence.

    Of two rules to the same item, the one that asks for more items and isn't surer says nothing new; rules
    are dropped where leaving out one item of theirs gives a rule that is as sure.
    """
    wider = sets.where(F.size("items") > 1).select(*AREA, "freq", "items", F.explode("items").alias("consequent"))
    split = wider.select(*AREA, "freq", "consequent", F.array_remove("items", F.col("consequent")).alias("antecedent"))
    held = sets.select(*AREA, F.col("items").alias("antecedent"), F.col("freq").alias("held"))
    rules = split.join(held, [*AREA, "antecedent"]).select(*AREA, "antecedent", "consequent", (F.col("freq") / F.col("held")).alias("confidence"))
    rules = rules.where(F.col("confidence") >= min_confidence).checkpoint()
    fewer = rules.where(F.size("antecedent") > 1).select("*", F.explode("antecedent").alias("out")).select(
        *AREA, "consequent", F.col("antecedent").alias("whole"), F.col("confidence").alias("sure"), F.array_remove("antecedent", F.col("out")).alias("antecedent"))
    idle = fewer.join(rules, [*AREA, "consequent", "antecedent"]).where(F.col("confidence") >= F.col("sure")).select(
        *AREA, "consequent", F.col("whole").alias("antecedent")).distinct()
    return rules.join(idle, [*AREA, "consequent", "antecedent"], "left_anti").select(*AREA, "antecedent", "consequent", "confidence")


def matching_rules(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose whole antecedent a basket holds: the area, mykey, consequent, confidence.

    A rule meets only baskets that hold its rarest item, whatever else they hold.
    """
    used = items.join(rules.select(*AREA, F.explode("antecedent").alias("item_id")).distinct(), [*AREA, "item_id"], "left_semi").checkpoint()
    counts = used.groupBy(*AREA, "item_id").agg(F.count(F.lit(1)).alias("n"))
    numbered = rules.withColumn("rule", F.xxhash64(*AREA, "antecedent"))
    rarest = numbered.select(*AREA, "rule", F.explode("antecedent").alias("item_id")).distinct().join(counts, [*AREA, "item_id"]).groupBy(
        *AREA, "rule").agg(F.min(F.struct("n", "item_id"))["item_id"].alias("item_id"))
    asked = numbered.join(rarest, [*AREA, "rule"]).drop("rule")
    baskets = used.groupBy(*AREA, "mykey").agg(F.collect_list("item_id").alias("held"))
    met = used.join(asked.groupBy(*AREA, "item_id", "antecedent").agg(F.collect_list(F.struct("consequent", "confidence")).alias("to")), [*AREA, "item_id"])
    single = met.where(F.size("antecedent") == 1)
    several = met.where(F.size("antecedent") > 1).join(baskets, [*AREA, "mykey"]).where(F.size(F.array_except("antecedent", "held")) == 0)
    return single.select(*AREA, "mykey", "to").union(several.select(*AREA, "mykey", "to")).select(*AREA, "mykey", F.inline("to"))
