"""Preference model: exact sigma bounds, clipping passes and weighted scores."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from shoplens.operators import preferences as U
from shoplens.plans import preferences as P

JOBS = ["action_sigma_bounds", "action_sigma_clip", "action_strict_clip", "action_bound_filter",
        "preference_model", "action_tag_scores", "unclipped_tag_scores", "collect_tags_by_customer"]


def _scores(spark, values, action="request"):
    rows = [(action, "2026-03-01", 1, f"c{i}", "t1", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "action string, request_date string, diffday int, "
                                       "customer_id string, tag_level4_id string, score bigint")


def test_bounds_of_sixteen_scores():
    values = [1] * 12 + [3, 3, 4, 5]
    n, mean, var, sigma, lo, hi = U.bounds_from_sums(
        len(values), Decimal(sum(values)), Decimal(sum(v * v for v in values)))
    assert (mean, sigma, lo, hi) == (1.6875, 1.26, -2.09, 5.47)


def test_three_passes_drop_one_outlier_each(spark):
    values = [1] * 20 + [2] * 10 + [10, 40, 200]
    kept = U.sigma_clip(_scores(spark, values))
    assert sorted(r.score for r in kept.collect()) == [1] * 20 + [2] * 10


def test_constant_action_closed_keeps_all_strict_keeps_none(spark):
    df = _scores(spark, [2] * 5)
    assert U.sigma_clip(df).count() == 5
    assert U.sigma_clip(df, strict=True, positive_only=True).count() == 0


def test_empty_input_gives_empty_output(spark):
    assert U.build_preferences(_scores(spark, []).limit(0)).count() == 0


def test_weighted_sum_grows_with_diffday(spark):
    rows = [("request", "d", 3, "c", "t", 2), ("add", "d", 1, "c", "t", 1), ("order", "d", 7, "c", "t", 3)]
    df = spark.createDataFrame(rows, "action string, request_date string, diffday int, "
                                     "customer_id string, tag_level4_id string, score bigint")
    got = U.build_preferences(df, clean=False).first().score
    assert got == pytest.approx(4.089568, abs=1e-6)


def test_weights_text_and_staging(spark, sf0001, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    out = os.path.join(scratch_dir, "triples")
    prefs = P.preference_model(spark, sf0001, weights="request=0.1,add=1.0,order=0", stage_dir=stage, output=out)
    assert sorted(os.listdir(stage))[:2] == ["_SUCCESS", "action=add"] or os.path.isdir(os.path.join(stage, "action=add"))
    text = spark.read.text(out)
    assert text.count() == prefs.count()
    assert text.filter("size(split(value, '\t')) != 3").count() == 0
    assert P.parse_weights("a=1,b=0.5") == {"a": 1.0, "b": 0.5}


def test_clipping_without_groups_and_with_fractions(spark):
    from shoplens.operators import preferences as O

    rows = spark.createDataFrame([("a", 1.4)] * 20 + [("b", 1.6)] * 20 + [("b", 90.0)], "action string, score double")
    assert O.sigma_clip(rows, by=()).count() == 40
    assert abs(O.sigma_bounds(rows.where("score < 2"), by=()).first()["mean"] - 1.5) < 1e-9
    bounds = spark.createDataFrame([(1.5, 2.0)], "lo double, hi double")
    assert O.filter_by_bounds(rows, bounds, by=()).count() == 20
