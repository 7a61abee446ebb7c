"""Classification: features and scoring against SQL, training against NumPy recurrences."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import classify as C
from shoplens.plans import classify as P

SQL_JOBS = ["feature_assembly", "feature_log_minmax", "logistic_scoring", "classifier_evaluation",
            "naive_bayes_classify"]


def _numpy_rows(spark, tables):
    rows = P._training_rows(spark, tables).orderBy("id", F.to_json("features")).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows]), rows


def test_gd_matches_numpy(spark, sf001):
    x, y, _ = _numpy_rows(spark, sf001)
    theta, prev = np.ones(x.shape[1]), None
    for _ in range(10_000):
        p = 1 / (1 + np.exp(-x @ theta))
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        if prev is not None and abs(prev - loss) <= 1e-5:
            break
        prev, theta = loss, theta - 0.5 * (x.T @ (p - y)) / len(y)
    got = np.array([r.weight for r in P.logistic_gd(spark, sf001).orderBy("idx").collect()])
    assert np.allclose(got, theta, atol=1e-6)


def test_one_shard_ftrl_matches_sequential(spark, sf0001):
    rows = P._training_rows(spark, sf0001)
    cfg = C.OnlineConfig("ftrl", shards=1, epochs=2)
    got = C.train_online(rows, 9, cfg)
    ordered = C._sharded(rows, cfg).collect()
    x = np.array([r.features for r in ordered])
    y = np.array([r.label for r in ordered])
    state = {"theta": np.zeros(9), "z": np.zeros(9), "n": np.zeros(9)}
    for epoch in range(2):
        z, n = state["z"], state["n"]
        for i in range(len(y)):
            w = np.where(np.abs(z) < 0.1, 0.0, -(z - 0.1 * np.sign(z)) / ((1 + np.sqrt(n)) / 0.8 + 0.1))
            p = 1 / (1 + np.exp(-w @ x[i]))
            g = (p - y[i]) * x[i]
            s = (np.sqrt(n + g * g) - np.sqrt(n)) / 0.8
            z, n = z + g - s * w, n + g * g
        state = {"z": z, "n": n}
    want = np.where(np.abs(state["z"]) < 0.1, 0.0,
                    -(state["z"] - 0.1 * np.sign(state["z"])) / ((1 + np.sqrt(state["n"])) / 0.8 + 0.1))
    assert np.allclose(got, want, atol=1e-9)


def test_many_shards_reach_a_similar_loss(spark, sf001):
    rows = P._training_rows(spark, sf001)
    losses = []
    for shards in (1, 4):
        theta = C.train_online(rows, 9, C.OnlineConfig("ftrl", shards=shards, epochs=5))
        losses.append(C.evaluate_classifier(C.score_logistic(rows, theta, None)).first().log_loss)
    assert abs(losses[0] - losses[1]) < 0.05


def test_balancing_counts(spark, sf001):
    rows = P._assembled(spark, sf001)
    pos = rows.filter("label = 1").count()
    out = C.balance_classes(rows, 1, 11)
    assert out.filter("label = 1").count() == pos
    assert out.filter("label = 0").count() == pos
    again = C.balance_classes(rows, 1, 11)
    assert out.exceptAll(again).count() == 0
    with pytest.raises(ValueError):
        C.balance_classes(rows.filter("label = 0"), 1, 11)


def test_split_is_exact_and_partition_free(spark, sf001):
    rows = P._assembled(spark, sf001)
    n = rows.count()
    a = C.train_test_split(rows, 0.3, 2)
    b = C.train_test_split(rows.repartition(7), 0.3, 2)
    assert a.filter("side = 'test'").count() == int(n * 0.3)
    assert a.count() == n
    assert a.exceptAll(b).count() == 0


def test_naive_bayes_agrees_with_sparkml(spark, sf001):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.functions import array_to_vector
    rows = P._assembled(spark, sf001, intercept=False)
    ours = {r.id: r.prediction for r in C.naive_bayes(rows, rows, 8).collect()}
    model = NaiveBayes(featuresCol="v", labelCol="label").fit(rows.withColumn("v", array_to_vector("features")))
    theirs = {r.id: r.prediction for r in model.transform(rows.withColumn("v", array_to_vector("features"))).collect()}
    agree = sum(ours[k] == theirs[k] for k in ours) / len(ours)
    assert agree > 0.95


def test_model_round_trip_is_exact(spark, sf001, scratch_dir):
    scaled, stats = P._scaled(spark, sf001)
    theta = C.train_gd(C.with_intercept(scaled), 9)
    table = P.model_table(spark, theta, stats)
    loaded = P.model_round_trip(spark, sf001, path=f"{scratch_dir}/model")
    assert [tuple(r) for r in loaded.collect()] == [tuple(r) for r in table.orderBy("idx").collect()]
    raw = P._assembled(spark, sf001, intercept=False)
    a = P.scores_from_model(loaded, raw, None).collect()
    b = C.score_logistic(C.with_intercept(scaled), theta, None).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_outputs_of_open_jobs(spark, sf0001):
    for name in ["logistic_sgd", "logistic_sgdr", "logistic_mbgd", "logistic_ftrl"]:
        weights = getattr(P, name)(spark, sf0001).collect()
        assert len(weights) == 9 and all(np.isfinite(r.weight) for r in weights)
    scores = P.propensity_scores(spark, sf0001).collect()
    assert all(0.5 < r.probability <= 1 for r in scores)
    prog = P.progressive_propensity_scores(spark, sf0001)
    assert prog.count() == P._training_rows(spark, sf0001).count()
    hold = P.logistic_lbfgs_holdout(spark, sf0001).first()
    assert 0 <= hold.accuracy <= 1 and hold.log_loss > 0


def test_progressive_scores_follow_learning(spark):
    import numpy as np

    from shoplens.operators.classify import OnlineConfig, logistic, progressive_scores

    # made up for the test: one shard, so that the order is the seeded one of all rows
    rows = spark.createDataFrame([(str(i), [1.0, i / 10], float(i % 3 == 0)) for i in range(30)], "id string, features array<double>, label double")
    cfg = OnlineConfig(solver="sgd", shards=1)
    got = {r["id"]: r["probability"] for r in progressive_scores(rows, 2, cfg).collect()}
    ordered = rows.selectExpr("*", f"xxhash64({cfg.seed}, id, to_json(features)) o").orderBy("o", "id").collect()
    theta = np.zeros(2)
    for r in ordered:
        x = np.array(r["features"])
        theta = theta - cfg.alpha * (logistic(float(theta @ x)) - r["label"]) * x
        assert abs(got[r["id"]] - logistic(float(theta @ x))) < 1e-12
    assert logistic(-1e6) == 0.0 and logistic(1e6) == 1.0


def test_mini_batches_match_numpy(spark, sf001):
    rows = P._training_rows(spark, sf001)
    batches = {}
    for r in C.mini_batches(rows, 10, 60, 5).collect():
        batches.setdefault(r.step, []).append((r.features, r.label))
    assert sorted(batches) == list(range(60)) and {len(b) for b in batches.values()} == {10}
    assert C.mini_batches(rows, 10, 60, 5).exceptAll(C.mini_batches(rows.repartition(5), 10, 60, 5)).count() == 0
    theta = np.ones(9)
    for t in range(60):
        x, y = (np.array(c) for c in zip(*batches[t]))
        penalty = 0.1 * theta * (np.arange(9) > 0)
        theta = theta - 0.5 * (x.T @ (1 / (1 + np.exp(-x @ theta)) - y) + penalty) / 10
    assert np.allclose(C.train_mbgd(rows, 9, lam=0.1, steps=60), theta, atol=1e-9)


def test_a_small_table_is_dealt_again(spark):
    rows = spark.createDataFrame([(str(i), [1.0, float(i)], i % 2.0) for i in range(7)], "id string, features array<double>, label double")
    drawn = C.mini_batches(rows, 10, 5, 5).groupBy("step").count().collect()
    assert {r.step: r["count"] for r in drawn} == {t: 7 for t in range(5)}
    assert (C.train_mbgd(rows.where("false"), 2, steps=2) == 1).all()


@pytest.mark.parametrize("solver", ["sgd", "sgdr"])
def test_one_shard_of_stochastic_descent_matches_numpy(spark, sf0001, solver):
    rows = P._training_rows(spark, sf0001)
    cfg = C.OnlineConfig(solver, alpha=0.1, l1=0.2, shards=1, epochs=2)
    ordered = C._sharded(rows, cfg).collect()
    theta = np.ones(9)
    for epoch in range(2):
        for r in ordered:
            x = np.array(r.features)
            slope = (1 / (1 + np.exp(-x @ theta)) - r.label) * x
            if solver == "sgdr":
                slope = np.exp(-(np.arange(9) + epoch)) * (slope + 0.2 * theta * (np.arange(9) > 0))
            theta = theta - 0.1 * slope
    assert np.allclose(C.train_online(rows, 9, cfg), theta, atol=1e-9)
