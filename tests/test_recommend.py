"""Recommendation: similarity measures, neighbours, candidates and lists."""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from shoplens.operators import recommend as R
from shoplens.plans import recommend as P

SQL_JOBS = ["item_similarity_cooccurrence", "item_similarity_tanimoto", "item_similarity_loglikelihood",
            "item_similarity_city_block", "item_similarity_cosine", "item_similarity_pearson",
            "item_similarity_euclidean", "item_neighbours", "user_top_preferences", "candidate_scores",
            "item_recommendations", "recommendation_lists_with_scores", "store_item_recommendations",
            "preference_prepare"]


@pytest.fixture()
def ratings(spark):
    rows = [("u1", "A", 5.0), ("u1", "B", 3.0), ("u2", "A", 4.0), ("u2", "B", 2.0), ("u2", "C", 1.0),
            ("u3", "B", 4.0), ("u3", "C", 5.0)]
    return spark.createDataFrame(rows, "user string, item string, score double")


def _sims(ratings, measure):
    return {(r.item_a, r.item_b): round(r.similarity, 6) for r in R.item_similarity(ratings, measure).collect()}


def test_set_measures(ratings):
    assert _sims(ratings, "cooccurrence") == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 2}
    assert _sims(ratings, "tanimoto") == {("A", "B"): round(2 / 3, 6), ("A", "C"): round(1 / 3, 6),
                                          ("B", "C"): round(2 / 3, 6)}
    assert _sims(ratings, "city_block") == {("A", "B"): 0.5, ("A", "C"): round(1 / 3, 6), ("B", "C"): 0.5}


def test_cooccurrence_recommendations(ratings):
    top = R.recommend(ratings, "cooccurrence")
    got = {(r.user, r.item): round(r.score, 6) for r in top.collect()}
    assert got == {("u1", "C"): round(11 / 3, 6), ("u3", "A"): round(13 / 3, 6)}
    boolean = R.recommend(ratings, "cooccurrence", boolean=True)
    assert {(r.user, r.item): r.score for r in boolean.collect()} == {("u1", "C"): 3.0, ("u3", "A"): 3.0}


def test_candidates_are_ranked_without_a_shuffle(spark, ratings, request):
    # only what is broadcast on purpose, as with large tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    near = R.item_neighbours(R.item_similarity(ratings, "cooccurrence"))
    top = R.top_recommendations(R.score_candidates(ratings, R.top_preferences(ratings), near))
    assert {(r.user, r.item): r.n_contrib for r in top.collect()} == {("u1", "C"): 2, ("u3", "A"): 2}
    plan = top._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    joined = plan[:plan.index("BroadcastHashJoin")]
    assert "Exchange" not in joined


def test_candidates_are_dealt_out_in_parts_that_fit(ratings, monkeypatch):
    monkeypatch.setattr(R, "CANDIDATES_TOGETHER", 1)
    found = R.candidates(ratings, "cooccurrence")
    assert found.rdd.getNumPartitions() == 9  # three users with up to three candidates
    assert {(r.user, r.item): r.n_contrib for r in found.collect()} == {("u1", "C"): 2, ("u3", "A"): 2}


def test_preferences_of_a_customer_are_shuffled_once(spark, sf0001):
    held = P.customer_prefs(spark, sf0001).groupBy("user").agg(F.collect_list("item"))
    assert held._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_gathering_leaves_nothing_shuffled_on_disk(spark, ratings):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {path for path in disk.getAllFiles().mkString("\n").split("\n") if os.path.basename(path).startswith("shuffle_")}

    before = shuffled()
    R.gather(ratings)
    end = time.monotonic() + 5  # files are deleted in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before


def test_long_lists_give_the_pairs_of_short_ones(spark):
    from itertools import combinations

    from shoplens.operators.pairs import pairs_of_lists

    lists = {n: [(i * 7 % 31, float(i * n)) for i in range(n)] for n in (1, 2, 10, 31)}
    df = spark.createDataFrame([(v,) for v in lists.values()], "held array<struct<i:int,v:double>>")
    want = sorted((*a, *b) for v in lists.values() for a, b in combinations(sorted(v), 2))
    for chunk in (3, 10, 1024):
        assert sorted((r.item_a, r.v_a, r.item_b, r.v_b) for r in pairs_of_lists(df, "held", "i", chunk).collect()) == want


def test_measure_is_checked(ratings):
    with pytest.raises(ValueError):
        R.item_similarity(ratings, "jaccardish")


def test_no_seen_item_is_recommended(spark, sf001):
    prefs = P.customer_prefs(spark, sf001)
    recs = P.item_recommendations(spark, sf001).select("customer_id", F.explode("items").alias("tag_level4_id"))
    seen = recs.join(prefs.withColumnRenamed("user", "customer_id").withColumnRenamed("item", "tag_level4_id"),
                     ["customer_id", "tag_level4_id"])
    assert recs.count() > 0 and seen.count() == 0


def test_dictionary_is_a_bijection(spark, sf001):
    enc = P.id_dictionary_encode(spark, sf001)
    users = enc.select("customer_id", "user_idx").distinct()
    n = users.count()
    assert users.select("user_idx").distinct().count() == n
    assert users.agg(F.min("user_idx"), F.max("user_idx")).first() == (1, n)
    items = enc.select("tag_level4_id", "item_idx").distinct()
    m = items.count()
    assert items.agg(F.min("item_idx"), F.max("item_idx")).first() == (1, m)
    assert enc.count() == P.customer_prefs(spark, sf001).count()


def test_sampling_bounds(spark, sf001):
    prefs = P.customer_prefs(spark, sf001)
    small = R.sample_preferences(prefs, max_prefs=5, seed=3)
    assert small.groupBy("user").count().agg(F.max("count")).first()[0] <= 5
    assert small.groupBy("item").count().agg(F.max("count")).first()[0] <= 5
    again = R.sample_preferences(prefs, max_prefs=5, seed=3)
    assert small.exceptAll(again).count() == 0
    full = P.preference_sampling(spark, sf001)
    assert full.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 500


def test_restriction_rules(ratings, spark):
    cands = spark.createDataFrame([("u1", "C", 1.0), ("u3", "A", 2.0), ("u3", "D", 1.0)],
                                  "user string, item string, score double")
    users = spark.createDataFrame([("u3",)], "user string")
    items = spark.createDataFrame([("A",), ("D",)], "item string")
    exclude = spark.createDataFrame([("u3", "D")], "user string, item string")
    out = R.restrict_candidates(cands, users=users, items=items, exclude=exclude)
    assert [(r.user, r.item) for r in out.collect()] == [("u3", "A")]
    with pytest.raises(ValueError):
        R.restrict_candidates(cands, users=users, allow=exclude)


def test_excluded_pairs_do_not_move_the_candidates(spark, ratings, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    found = R.candidates(ratings, "cooccurrence")
    for option, want in (("exclude", {("u3", "A")}), ("allow", {("u1", "C")})):
        pairs = spark.createDataFrame([("u1", "C"), ("u1", None), ("u3", "B"), (None, "A")], "user string, item string")
        left = R.restrict_candidates(found, **{option: pairs})
        assert left.columns == found.columns and {(r.user, r.item) for r in left.collect()} == want
        assert "hashpartitioning(user, item" not in re.sub(r"#\d+", "", left._jdf.queryExecution().executedPlan().toString())


def test_score_text():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(11 / 3,), (4.0,), (2.5,)], "s double")
    assert [r[0] for r in df.select(R.score_text(F.col("s"))).collect()] == ["3.666667", "4", "2.5"]


def test_close_similarities_rank_by_value(spark):
    from shoplens.operators.recommend import item_neighbours

    sims = spark.createDataFrame([("x", "a", 1 / 40002), ("x", "b", 1 / 40001)], "item_a string, item_b string, similarity double")
    best = item_neighbours(sims, k=1).where("item = 'x'").collect()
    assert [r["neighbour"] for r in best] == ["b"]


def test_similarity_matrix_text_gives_the_matrix_back(spark, sf0001, scratch_dir):
    want = {(r.item_a, r.item_b): r.similarity for r in P.item_similarity_cooccurrence(spark, sf0001).collect()}
    lines = [r.line.split("\t") for r in P.item_similarity_matrix_export(spark, sf0001).collect()]
    assert {(a, b): float(s) for a, b, s in lines} == want and len(lines) == len(want)
    assert all("." in s and "E" not in s for _, _, s in lines)
    P.item_recommendations(spark, sf0001, matrix_output=f"{scratch_dir}/matrix").count()
    assert spark.read.text(f"{scratch_dir}/matrix").count() == len(want)


def test_boolean_recommendations_match_plain_counting(spark, sf0001):
    held = {}
    for r in P.customer_prefs(spark, sf0001).collect():
        held.setdefault(r.user, set()).add(r.item)
    held = {u: items for u, items in held.items() if len(items) >= 3}
    both = {}
    for items in held.values():
        for a in items:
            for b in items - {a}:
                both.setdefault(a, {}).setdefault(b, 0)
                both[a][b] += 1
    near = {a: dict(sorted(n.items(), key=lambda e: (-e[1], e[0]))[:100]) for a, n in both.items()}
    want = {}
    for user, items in held.items():
        scores = {i: s for i, n in near.items() if i not in items and (s := sum(n.get(j, 0) for j in items))}
        if scores:
            want[user] = sorted(scores, key=lambda i: (-scores[i], i))[:10]
    assert {r.customer_id: r["items"] for r in P.recommend_boolean_preferences(spark, sf0001).collect()} == want


def test_holdout_quality_counts_later_tags(spark, sf001):
    row = P.recommendation_holdout_quality(spark, sf001).first()
    assert 0 < row.hits <= min(row.recommended, row.relevant)
    assert row.precision == row.hits / row.recommended and row.recall == row.hits / row.relevant
    none = P.recommendation_holdout_quality(spark, sf001, cutoff="2999-01-01").first()
    assert tuple(none) == (0, 0, 0, 0, None, None)


@pytest.mark.parametrize("measure", sorted(R.MEASURES))
def test_a_threshold_gives_the_rows_that_filtering_gives(spark, sf0001, measure):
    prefs = P.customer_prefs(spark, sf0001).checkpoint()
    every = R.item_similarity(prefs, measure).collect()
    values = sorted(r.similarity for r in every)
    for threshold in (values[len(values) // 2], values[-20], 2 * values[-1]):
        want = {(r.item_a, r.item_b): round(r.similarity, 9) for r in every if r.similarity >= threshold}
        # sums may differ in their last digits, so pairs at the very threshold don't count
        got = {(r.item_a, r.item_b): round(r.similarity, 9) for r in R.item_similarity(prefs, measure, threshold).collect()}
        assert all(abs(v - threshold) < 1e-9 for _, v in set(got.items()) ^ set(want.items()))


@pytest.mark.parametrize("measure", ["tanimoto", "cosine"])
def test_searching_for_pairs_first_gives_the_same_rows(spark, ratings, monkeypatch, measure):
    want = {(r.item_a, r.item_b): round(r.similarity, 9) for r in R.item_similarity(ratings, measure, 0.3).collect()}
    monkeypatch.setattr(R, "PAIRS_AN_ITEM", 0)
    assert want and {(r.item_a, r.item_b): round(r.similarity, 9) for r in R.item_similarity(ratings, measure, 0.3).collect()} == want


def test_short_lists_are_not_searched_for_pairs(spark, monkeypatch):
    # made up: two items in each of 50 users, of which one is the same everywhere
    prefs = spark.createDataFrame([(f"u{u}", item, 1.0) for u in range(50) for item in ("all", f"i{u % 5}")], "user string, item string, score double")
    monkeypatch.setattr(R, "_promising_pairs", None)
    assert {(r.item_a, r.item_b, r.similarity) for r in R.item_similarity(prefs, "tanimoto", 0.05).collect()} == {("all", f"i{k}", 0.2) for k in range(5)}


def test_hopeless_pairs_are_not_formed(spark):
    # made up: one user holds everything, and pairs of items share three more users
    rows = [("all", f"i{i:03}") for i in range(400)] + [(f"u{i // 2}-{k}", f"i{i:03}") for i in range(400) for k in range(3)]
    prefs = spark.createDataFrame([(*r, 1.0) for r in rows], "user string, item string, score double")
    p = R.id_dictionary(prefs, "item", "iid").join(prefs, "item")
    items = p.groupBy("iid").agg(F.count("*").alias("n"), F.lit(None).cast("double").alias("norm2"))
    assert R._promising_pairs(p, items, R.MEASURES["tanimoto"], 0.5).count() == 200
    assert R.item_similarity(prefs, "tanimoto").count() == 400 * 399 / 2
    assert R.item_similarity(prefs, "tanimoto", 0.5).count() == 200


def test_later_tags_come_in_one_row_a_customer(spark, sf0001):
    for rows in P._holdout(spark, sf0001, "2026-03-25"):
        assert rows.count() == rows.select("user").distinct().count()


def test_gathered_preferences_give_the_same_lists(spark, ratings):
    want = {("u1", ("C:3.666667",)), ("u3", ("A:4.333333",))}
    for prefs in (ratings, R.gather(ratings)):
        assert {(r.user, tuple(r["items"])) for r in P.recommend_job(spark, prefs, "cooccurrence", with_scores=True).collect()} == want


def test_users_with_few_gathered_items_count_nowhere(ratings):
    top = R.recommend(R.gather(ratings), "cooccurrence", boolean=True, min_per_user=3, min_contrib=1)
    assert top.count() == 0
    top = R.recommend(R.gather(ratings), "cooccurrence", boolean=True, min_per_user=2, min_contrib=1)
    assert {(r.user, r.item): r.score for r in top.collect()} == {("u1", "C"): 3.0, ("u3", "A"): 3.0}


def test_all_measures_share_one_gathering(spark, sf0001, monkeypatch):
    gathered, gather = [], R.gather
    monkeypatch.setattr(R, "gather", lambda prefs: gathered.append(gather(prefs)) or gathered[-1])
    assert P.similarity_measure_selection(spark, sf0001).count() == 8 and len(gathered) == 1


def test_own_formulas_give_what_the_built_in_ones_give(spark, ratings):
    own = {"tanimoto": lambda s: s.c / (s.n_a + s.n_b - s.c), "cosine": lambda s: s.dot / F.sqrt(s.norm2_a * s.norm2_b),
           "euclidean": lambda s: 1 / (1 + F.sqrt(s.norm2_a + s.norm2_b - 2 * s.dot)),
           "loglikelihood": lambda s: 1 - 1 / (1 + R.log_likelihood(s.c, s.n_a - s.c, s.n_b - s.c, s.users - s.n_a - s.n_b + s.c)),
           "pearson": R.Measure(lambda s: s.dot / F.sqrt(F.nullif(s.norm2_a * s.norm2_b, F.lit(0.0))), "centred")}
    for name, formula in own.items():
        assert _sims(ratings, formula) == _sims(ratings, name)


def test_measures_are_ranked_by_what_they_predict(spark, sf001):
    own = {"again": lambda s: s.c, "nothing": lambda s: F.lit(None).cast("double")}
    rows = {r.measure: r for r in P.similarity_measure_selection(spark, sf001, own=own).collect()}
    assert set(rows) == {*R.MEASURES, *own}
    figures = ["customers", "recommended", "relevant", "hits", "precision", "recall"]
    whole = P.recommendation_holdout_quality(spark, sf001).first()
    assert [rows["cooccurrence"][f] for f in figures] == [rows["again"][f] for f in figures] == [whole[f] for f in figures]
    tanimoto = P.recommendation_holdout_quality(spark, sf001, measure="tanimoto").first()
    assert [rows["tanimoto"][f] for f in figures] == [tanimoto[f] for f in figures]
    assert rows["nothing"]["customers"] == 0 and rows["nothing"]["rank"] == len(rows)
    ranked = sorted(rows.values(), key=lambda r: (r.precision is None, -(r.precision or 0), r.measure))
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_substitutes_match_plain_counting(spark, request, folder):
    from itertools import combinations

    from shoplens.plans import logs

    tables = request.getfixturevalue(folder)
    channel = {r.id: r.channel_id for r in spark.read.parquet(f"{tables}/products.parquet").collect() if r.channel_id is not None}
    searches = [{i for i in (r.product_ids or "").split(",") if i in channel} for r in logs.search_log_parse(spark, tables).collect()]
    n, both = {}, {}
    for found in searches:
        for i in found:
            n[i] = n.get(i, 0) + 1
        for a, b in combinations(found, 2):
            if channel[a] == channel[b]:
                both[a, b] = both[b, a] = both.get((a, b), 0) + 1
    near = {}
    for (a, b), c in both.items():
        if c / (n[a] + n[b] - c) >= 0.05:
            near.setdefault(a, []).append((-c / (n[a] + n[b] - c), b))
    want = {(a, b, k + 1): round(-s, 9) for a, found in near.items() for k, (s, b) in enumerate(sorted(found)[:5])}
    assert {(r.product_id, r.substitute_id, r["rank"]): round(r.similarity, 9) for r in P.product_substitutes(spark, tables).collect()} == want
