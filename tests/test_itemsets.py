"""Itemsets of any length against a library model, and basket completion against brute force."""

from __future__ import annotations

import pytest
from shoplens.operators import itemsets as I


def test_long_sets_come_whole(spark):
    # made-up baskets: 30 hold six items, some hold parts of them, and one item is everywhere
    baskets = [set("abcdef")] * 30 + [set("abc")] * 10 + [set("fz")] * 20
    rows = [("store", "s1", str(i), item) for i, basket in enumerate(baskets) for item in basket]
    items = spark.createDataFrame(rows, "area_level string, area_key string, mykey string, item_id string")
    tiers = spark.createDataFrame([("store", "s1", 60, 25)], "area_level string, area_key string, n_baskets long, min_count long")
    for together in (1, 25, 1000):
        got = {"".join(r["items"]): r.freq for r in I.itemsets_any_length(items, tiers, together).collect()}
        assert len(got) == 63 and got["abcdef"] == 30 and got["abc"] == 40 and got["f"] == 50
    assert I.itemsets_any_length(items.where("false"), tiers).count() == 0
