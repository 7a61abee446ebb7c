"""Classification jobs over the labelled ``feature_rows`` table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import classify as C
from shoplens.session import load, run_folder
from shoplens.sources.writers import load_model, save_model

NAMES = ["intercept", *C.FEATURES]
N = len(C.FEATURES)


def _assembled(spark: SparkSession, tables_dir: str, intercept: bool = True) -> DataFrame:
    return C.assemble_features(load(spark, tables_dir, "feature_rows"), intercept=intercept)


def _scaled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = _assembled(spark, tables_dir, intercept=False)
    stats = C.fit_log_minmax(raw, N)
    return C.apply_log_minmax(raw, stats), stats


def _weights_table(spark: SparkSession, theta) -> DataFrame:
    rows = [(j, NAMES[j], float(w)) for j, w in enumerate(theta)]
    return spark.createDataFrame(rows, "idx int, feature string, weight double")


def feature_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept-first feature arrays and labels of the complete rows."""
    return _assembled(spark, tables_dir)


def feature_log_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features log-transformed and scaled to [0, 1] with fitted bounds."""
    return _scaled(spark, tables_dir)[0]


def class_balancing(spark: SparkSession, tables_dir: str, multiple: int = 1, seed: int = 11) -> DataFrame:
    """All positives and at most ``multiple`` negatives per positive when negatives dominate."""
    return C.balance_classes(_assembled(spark, tables_dir), multiple, seed)


def train_test_split(spark: SparkSession, tables_dir: str, test_rate: float = 0.3, seed: int = 2,
                     exact: bool = True) -> DataFrame:
    """Rows marked test or train, exactly floor(n * rate) on the test side."""
    return C.train_test_split(_assembled(spark, tables_dir), test_rate, seed, exact)


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.with_intercept(_scaled(spark, tables_dir)[0])


def logistic_gd(spark: SparkSession, tables_dir: str, alpha: float = 0.5, lam: float = 0.0) -> DataFrame:
    """Weights fitted by full-batch gradient descent on the scaled features."""
    theta = C.train_gd(_training_rows(spark, tables_dir), N + 1, alpha=alpha, lam=lam)
    return _weights_table(spark, theta)


def logistic_mbgd(spark: SparkSession, tables_dir: str, steps: int = 200, batch_size: int = 10) -> DataFrame:
    """Weights fitted by mini-batch descent on fresh batches of ten rows."""
    theta = C.train_mbgd(_training_rows(spark, tables_dir), N + 1, steps=steps, batch_size=batch_size)
    return _weights_table(spark, theta)


def _online(spark: SparkSession, tables_dir: str, cfg: C.OnlineConfig) -> DataFrame:
    return _weights_table(spark, C.train_online(_training_rows(spark, tables_dir), N + 1, cfg))


def logistic_ftrl(spark: SparkSession, tables_dir: str, shards: int | None = None, epochs: int = 20) -> DataFrame:
    """FTRL-Proximal weights (alpha 0.8, beta 1, L1 0.1, L2 0.1) over hash shards."""
    return _online(spark, tables_dir, C.OnlineConfig("ftrl", shards=shards, epochs=epochs))


def logistic_sgd(spark: SparkSession, tables_dir: str, shards: int | None = None, epochs: int = 20,
                 alpha: float = 0.1) -> DataFrame:
    """Row-by-row SGD weights, averaged over shards after every epoch."""
    return _online(spark, tables_dir, C.OnlineConfig("sgd", alpha=alpha, shards=shards, epochs=epochs))


def logistic_sgdr(spark: SparkSession, tables_dir: str, shards: int | None = None, epochs: int = 20,
                  alpha: float = 0.1, shrink: float = 0.1) -> DataFrame:
    """SGD with shrinkage and a rate decaying with epoch and feature index."""
    return _online(spark, tables_dir, C.OnlineConfig("sgdr", alpha=alpha, l1=shrink, shards=shards, epochs=epochs))


def _given_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    theta = [-3.0] + [1.0] * N
    return C.score_logistic(_training_rows(spark, tables_dir), theta, threshold=None)


def logistic_scoring(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Customers whose probability under the given model is above the threshold."""
    return _given_model_scores(spark, tables_dir).filter(F.col("probability") > threshold)\
        .select("id", "probability")


def classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean clamped log loss of the given model's probabilities."""
    return C.evaluate_classifier(_given_model_scores(spark, tables_dir))


def naive_bayes_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes class and class probabilities for every customer row."""
    rows = _assembled(spark, tables_dir, intercept=False)
    return C.naive_bayes(rows, rows, N)


def logistic_lbfgs_holdout(spark: SparkSession, tables_dir: str, seed: int = 2) -> DataFrame:
    """L-BFGS logistic regression on the 70% side, evaluated on the other 30%."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array
    split = C.train_test_split(_assembled(spark, tables_dir, intercept=False), 0.3, seed, exact=True)
    data = split.withColumn("vec", array_to_vector("features"))
    train, test = data.filter("side = 'train'"), data.filter("side = 'test'")
    model = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=100).fit(train)
    scored = (model.transform(test)
              .select("id", vector_to_array("probability")[1].alias("probability"), "label"))
    metrics = C.evaluate_classifier(scored)
    return metrics.select(F.lit(train.count()).alias("n_train"), F.col("n_rows").alias("n_test"),
                          "accuracy", "log_loss")


def propensity_scores(spark: SparkSession, tables_dir: str, shards: int | None = None, seed: int = 11) -> DataFrame:
    """Customers whose FTRL propensity, trained on balanced scaled rows, exceeds one half."""
    rows = _training_rows(spark, tables_dir)
    balanced = C.balance_classes(rows, 1, seed)
    theta = C.train_online(balanced, N + 1, C.OnlineConfig("ftrl", shards=shards))
    return C.score_logistic(rows, theta, 0.5).select("id", "probability")


def progressive_propensity_scores(spark: SparkSession, tables_dir: str, shards: int | None = None) -> DataFrame:
    """Each row's score from its shard's model just after learning from that row."""
    return C.progressive_scores(_training_rows(spark, tables_dir), N + 1, C.OnlineConfig("ftrl", shards=shards))


def model_table(spark: SparkSession, theta, stats: DataFrame) -> DataFrame:
    """Weights with the scaler bounds of each feature (null for the intercept)."""
    bounds = stats.first()
    rows = [(j, NAMES[j], float(w), None if j == 0 else float(bounds["lo"][j - 1]),
             None if j == 0 else float(bounds["hi"][j - 1])) for j, w in enumerate(theta)]
    return spark.createDataFrame(rows, "idx int, feature string, weight double, lo double, hi double")


def model_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the gradient-descent model and scaler bounds, then load them back."""
    scaled, stats = _scaled(spark, tables_dir)
    theta = C.train_gd(C.with_intercept(scaled), N + 1)
    path = path or os.path.join(run_folder(spark, "model"), "logistic")
    save_model(model_table(spark, theta, stats), path)
    return load_model(spark, path).orderBy("idx")


def scores_from_model(model: DataFrame, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score raw feature rows with a loaded model table (scaler bounds and weights)."""
    rows = sorted(model.collect(), key=lambda r: r["idx"])
    theta = np.array([r["weight"] for r in rows])
    stats = features.sparkSession.createDataFrame(
        [([r["lo"] for r in rows[1:]], [r["hi"] for r in rows[1:]])], "lo array<double>, hi array<double>")
    scaled = C.with_intercept(C.apply_log_minmax(features, stats))
    return C.score_logistic(scaled, theta, threshold)
