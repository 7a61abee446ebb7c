"""Basket analysis: baskets, tiers, itemsets and rules against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row


def _lines(spark, baskets, store="s1"):
    rows = []
    for i, items in enumerate(baskets):
        for it in items:
            rows.append(Row(mykey=f"k{i}", item_id=it, store_id=store, province_code="120000",
                            city_code="120300", ad_code="120304"))
    return spark.createDataFrame(rows)


def test_pair_generator_splits_heavy_groups(spark):
    from shoplens.operators.pairs import pairs_within_groups
    rows = spark.createDataFrame([("g", f"i{j:03d}") for j in range(60)] + [("h", "x"), ("h", "y")],
                                 "g string, item string")
    small = pairs_within_groups(rows, ["g"], "item", chunk=7)
    assert small.count() == 60 * 59 // 2 + 1
    assert small.filter("item_a >= item_b").count() == 0
    assert small.distinct().count() == small.count()
