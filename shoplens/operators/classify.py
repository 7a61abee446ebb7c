"""Logistic classification: features, scaling, balancing, splits, training, scoring.

Training never collects rows: full-batch and mini-batch descent run one
distributed aggregation per step, and the row-by-row solvers (SGD, SGDR,
FTRL) run sequentially inside hash shards, streaming each shard's sorted
rows through Arrow batches; only model-sized state reaches the driver,
where the shard states are averaged after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ship_code

#: Customer feature columns in model order.
FEATURES = ["visits_30d", "orders_30d", "spend_30d", "days_since_order", "coupons", "fresh_share",
            "member_level", "is_member"]

CLAMP = 1e-5


def assemble_features(df: DataFrame, id_col: str = "id", features: Sequence[str] = FEATURES,
                      label: str = "label", intercept: bool = True) -> DataFrame:
    """``id, features: array<double>, label: double``; rows with a null value are dropped."""
    complete = df
    for c in [*features, label]:
        complete = complete.filter(F.col(c).isNotNull())
    values = [F.col(c).cast("double") for c in features]
    if intercept:
        values = [F.lit(1.0), *values]
    return complete.select(F.col(id_col).alias("id"), F.array(*values).alias("features"),
                           F.col(label).cast("double").alias("label"))


def fit_log_minmax(df: DataFrame, n_features: int) -> DataFrame:
    """One row of per-feature ``lo`` and ``hi`` of ln(1 + x), in one aggregation."""
    logs = [F.log(F.lit(1.0) + F.col("features")[i]) for i in range(n_features)]
    aggs = [F.min(y).alias(f"lo{i}") for i, y in enumerate(logs)] + [F.max(y).alias(f"hi{i}") for i, y in enumerate(logs)]
    stats = df.agg(*aggs)
    return stats.select(F.array(*[F.col(f"lo{i}") for i in range(n_features)]).alias("lo"),
                        F.array(*[F.col(f"hi{i}") for i in range(n_features)]).alias("hi"))


def apply_log_minmax(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale ln(1 + x) to [0, 1] with fitted bounds; a constant feature keeps ln(1 + x)."""
    def scale(x: Column, lo: Column, hi: Column) -> Column:
        y = F.log(F.lit(1.0) + x)
        return F.when(hi == lo, y).otherwise((y - lo) / (hi - lo))

    joined = df.crossJoin(F.broadcast(stats.select("lo", "hi")))
    scaled = F.zip_with(F.col("features"), F.arrays_zip(F.col("lo").alias("l"), F.col("hi").alias("h")),
                        lambda x, b: scale(x, b["l"], b["h"]))
    return joined.select(*[c for c in df.columns if c != "features"], scaled.alias("features"))\
        .select(*df.columns)


def row_hash(seed: int, cols: Sequence[str]) -> Column:
    """A seeded 64-bit hash of a row's values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _unsigned(h: Column) -> Column:
    """Flip the sign bit so that unsigned shifts keep the signed order of ``h``."""
    return h.bitwiseXOR(F.lit(-(2 ** 63)))


def exact_hash_pick(df: DataFrame, k: int, seed: int, cols: Sequence[str], buckets: int = 1 << 16) -> DataFrame:
    """Flag (``_pick``) exactly the ``k`` rows with the smallest seeded hash.

    Rows fall into hash-range buckets whose sizes (a small table) locate the
    bucket holding the cut; only that bucket is ranked.  The choice depends
    on the seed and the row only, not on partitioning.
    """
    shift = 64 - int(math.log2(buckets))
    h = row_hash(seed, cols)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(_unsigned(F.col("_h")), shift))
    sizes = sorted((r["_b"], r["n"]) for r in tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    taken, cut, rest = 0, None, 0
    for b, n in sizes:
        if taken + n >= k:
            cut, rest = b, k - taken
            break
        taken += n
    if cut is None:
        return tagged.withColumn("_pick", F.lit(True)).drop("_h", "_b")
    w = Window.partitionBy("_b").orderBy("_h", *cols)
    inside = (tagged.filter(F.col("_b") == cut).withColumn("_rn", F.row_number().over(w))
              .withColumn("_pick", F.col("_rn") <= rest).drop("_rn"))
    outside = tagged.filter(F.col("_b") != cut).withColumn("_pick", F.col("_b") < cut)
    return outside.unionByName(inside).drop("_h", "_b")


def _row_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


def balance_classes(df: DataFrame, multiple: int = 1, seed: int = 11) -> DataFrame:
    """Keep every positive and at most ``multiple * P`` negatives when M div P > 8."""
    counts = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    if pos == 0:
        raise ValueError("class balancing needs at least one positive row")
    if neg // pos <= 8:
        return df
    cols = _row_cols(df)
    negatives = df.filter(F.col("label") == 0.0)
    keep = exact_hash_pick(negatives.withColumn("_fx", F.to_json("features")),
                           min(neg, multiple * pos), seed, [*[c for c in cols if c != "features"], "_fx"])
    return df.filter(F.col("label") == 1.0).unionByName(keep.filter("_pick").select(*cols))


def train_test_split(df: DataFrame, test_rate: float = 0.3, seed: int = 2, exact: bool = True) -> DataFrame:
    """Add ``side`` (test or train); with ``exact`` exactly floor(n * rate) rows are test."""
    cols = _row_cols(df)
    keyed = df.withColumn("_fx", F.to_json("features"))
    key = [*[c for c in cols if c != "features"], "_fx"]
    if exact:
        n = df.count()
        picked = exact_hash_pick(keyed, int(math.floor(n * test_rate)), seed, key)
    else:
        unit = F.shiftrightunsigned(_unsigned(row_hash(seed, key)), 11).cast("double") / float(2 ** 53)
        picked = keyed.withColumn("_pick", unit < test_rate)
    side = F.when(F.col("_pick"), F.lit("test")).otherwise(F.lit("train"))
    return picked.select(*cols, side.alias("side"))


def margin(theta: Sequence[float], x: Column | None = None) -> Column:
    """theta . x with the model as literals."""
    x = F.col("features") if x is None else x
    acc = F.lit(0.0)
    for j, t in enumerate(theta):
        acc = acc + F.lit(float(t)) * x[j]
    return acc


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss(p: Column, y: Column, clamp: float = CLAMP) -> Column:
    q = F.least(F.greatest(p, F.lit(clamp)), F.lit(1.0 - clamp))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def _block_gradient(theta: np.ndarray, step: int | None):
    def grad(block) -> tuple[np.ndarray, float, int]:
        x, y, steps = block
        if step is not None:
            x, y = x[steps == step], y[steps == step]
        p = 1.0 / (1.0 + np.exp(-(x @ theta)))
        with np.errstate(divide="ignore"):
            loss = float(-(y * np.log(np.maximum(p, 1e-300)) + (1 - y) * np.log(np.maximum(1 - p, 1e-300))).sum())
        return x.T @ (p - y), loss, len(y)
    return grad


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def feature_blocks(df: DataFrame):
    """The rows' features, labels and steps (0 without a column ``step``) as cached NumPy blocks, one an Arrow batch.

    Iterative solvers scan the same rows hundreds of times; the blocks are
    built once and kept (memory, then disk), and a lost block is rebuilt from
    its lineage.
    """
    from pyspark import StorageLevel
    ship_code(df.sparkSession)
    step = F.col("step") if "step" in df.columns else F.lit(0)
    rows = df.select("features", "label", step.cast("long").alias("step"))
    blocks = rows.mapInArrow(_pack_blocks, "x binary, y binary, step binary").rdd.map(_read_block)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y, step = batch.column(0).flatten(), batch.column(1), batch.column(2)
            yield pa.RecordBatch.from_pylist([{name: c.to_numpy(zero_copy_only=False).tobytes() for name, c in (("x", x), ("y", y), ("step", step))}])


def _read_block(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    y = np.frombuffer(row[1])
    return np.frombuffer(row[0]).reshape(len(y), -1), y, np.frombuffer(row[2], dtype=np.int64)


def _gradient_step(blocks, theta: np.ndarray, alpha: float, lam: float, step: int | None = None) -> tuple[np.ndarray, float, int]:
    """One step over all rows, or those of one mini-batch; returns new theta, mean loss at the old theta and the row count.

    Every block's gradient is summed where it lies; the partial sums
    (model-sized) are combined by a tree reduction.
    """
    zero = (np.zeros(len(theta)), 0.0, 0)
    g, loss, m = blocks.map(_block_gradient(theta, step)).treeAggregate(zero, _add, _add)
    if not m:
        return theta, 0.0, 0
    penalty = lam * theta
    penalty[0] = 0.0
    return theta - alpha * (g + penalty) / m, loss / m, m


def train_gd(df: DataFrame, n_weights: int, alpha: float = 0.5, lam: float = 0.0, tol: float = 1e-5,
             max_steps: int = 10_000) -> np.ndarray:
    """Full-batch gradient descent from all-ones weights until the loss moves by <= tol."""
    blocks = feature_blocks(df)
    theta = np.ones(n_weights)
    previous = None
    try:
        for _ in range(max_steps):
            new_theta, loss, _ = _gradient_step(blocks, theta, alpha, lam)
            if previous is not None and abs(previous - loss) <= tol:
                break
            previous, theta = loss, new_theta
    finally:
        blocks.unpersist()
    return theta


#: A mini-batch is picked among this many times its rows.
DRAWN = 4


def mini_batches(df: DataFrame, batch_size: int, steps: int, seed: int) -> DataFrame:
    """The rows of every mini-batch: ``features, label, step``.

    A seeded hash deals the rows to ranges, and each step takes the
    ``batch_size`` rows with the smallest hash of its own range.  A large table
    is only filtered, since a few ranges serve all steps; a small one is dealt
    anew, by another hash, once its ranges are used up.
    """
    n = df.count()
    ranges = max(1, n // (DRAWN * batch_size))
    passes = -(-steps // ranges)
    rows = df.select("id", "features", "label", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("_pass"))
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), "_pass", "id", F.to_json("features"), "label"))
    unit = F.shiftrightunsigned(_unsigned(F.col("_h")), 11).cast("double") / float(2 ** 53)
    drawn = hashed.withColumn("step", F.col("_pass") * ranges + F.floor(unit * ranges)).where(F.col("step") < steps)
    order = Window.partitionBy("step").orderBy("_h", "id")
    return drawn.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= batch_size).select("features", "label", "step")


def train_mbgd(df: DataFrame, n_weights: int, alpha: float = 0.5, lam: float = 0.0, batch_size: int = 10,
               steps: int = 200, seed: int = 5) -> np.ndarray:
    """Mini-batch descent: each step uses a fresh seeded batch of ``batch_size`` rows."""
    blocks = feature_blocks(mini_batches(df, batch_size, steps, seed))
    theta = np.ones(n_weights)
    try:
        for t in range(steps):
            theta, _, _ = _gradient_step(blocks, theta, alpha, lam, t)
    finally:
        blocks.unpersist()
    return theta


@dataclass
class OnlineConfig:
    """Settings of the row-by-row solvers."""

    solver: str = "ftrl"
    alpha: float = 0.8
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 20
    shards: int | None = None
    seed: int = 3
    extra: dict = field(default_factory=dict)


#: Rows that one shard of an online solver learns from in order.
SHARD_ROWS = 50_000


def ftrl_weights(z: np.ndarray, n: np.ndarray, cfg: OnlineConfig) -> np.ndarray:
    """FTRL-Proximal weights from the z and n state."""
    w = -(z - cfg.l1 * np.sign(z)) / ((cfg.beta + np.sqrt(n)) / cfg.alpha + cfg.l2)
    return np.where(np.abs(z) < cfg.l1, 0.0, w)


def logistic(margin: float) -> float:
    """Logistic function without overflow at either end."""
    e = math.exp(-abs(margin))
    return 1.0 / (1.0 + e) if margin >= 0 else e / (1.0 + e)


def online_pass(x: np.ndarray, y: np.ndarray, state: dict, cfg: OnlineConfig, epoch: int,
                scores: list | None = None) -> dict:
    """Run one solver over rows in order; ``scores`` gets each row's probability after learning from it."""
    theta, z, n = state["theta"], state["z"], state["n"]
    decay = np.exp(-(np.arange(len(theta)) + epoch))
    for i in range(len(y)):
        xi = x[i]
        if cfg.solver == "ftrl":
            theta = ftrl_weights(z, n, cfg)
        p = logistic(float(theta @ xi))
        g = (p - y[i]) * xi
        if cfg.solver == "ftrl":
            s = (np.sqrt(n + g * g) - np.sqrt(n)) / cfg.alpha
            z = z + g - s * theta
            n = n + g * g
        elif cfg.solver == "sgd":
            theta = theta - cfg.alpha * g
        elif cfg.solver == "sgdr":
            shrink = cfg.l1 * theta
            shrink[0] = 0.0
            theta = theta - cfg.alpha * decay * (g + shrink)
        else:
            raise ValueError(f"unknown solver {cfg.solver!r}")
        if scores is not None:
            learned = ftrl_weights(z, n, cfg) if cfg.solver == "ftrl" else theta
            scores.append(logistic(float(learned @ xi)))
    if cfg.solver == "ftrl":
        theta = ftrl_weights(z, n, cfg)
    return {"theta": theta, "z": z, "n": n}


def _sharded(df: DataFrame, cfg: OnlineConfig) -> DataFrame:
    """Rows dealt to shards by id hash, each sorted by a seeded hash in a partition of its own.

    Without a given number there is a shard for every ``SHARD_ROWS`` rows, four at least.
    """
    shards = cfg.shards or max(4, -(-df.count() // SHARD_ROWS))
    keyed = df.withColumn("_shard", F.pmod(F.xxhash64(F.col("id")), F.lit(shards)))
    keyed = keyed.withColumn("_order", F.xxhash64(F.lit(cfg.seed), F.col("id"), F.to_json("features")))
    return keyed.repartitionById(shards, F.col("_shard").cast("int")).sortWithinPartitions("_shard", "_order", "id")


def _shard_runner(state: dict, cfg: OnlineConfig, epoch: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, shard = None, None
        for pdf in batches:
            for s, part in pdf.groupby("_shard", sort=False):
                if shard is not None and s != shard:
                    yield _state_frame(shard, current)
                    current = None
                if current is None:
                    current = {k: v.copy() for k, v in state.items()}
                shard = s
                x = np.stack(part["features"].to_numpy())
                current = online_pass(x, part["label"].to_numpy(dtype=float), current, cfg, epoch)
        if current is not None:
            yield _state_frame(shard, current)
    return run


def _state_frame(shard, st: dict) -> pd.DataFrame:
    return pd.DataFrame({"_shard": [int(shard)], "theta": [st["theta"].tolist()],
                         "z": [st["z"].tolist()], "n": [st["n"].tolist()]})


def train_online(df: DataFrame, n_weights: int, cfg: OnlineConfig) -> np.ndarray:
    """Row-by-row training inside hash shards, averaging shard states each epoch."""
    ship_code(df.sparkSession)
    data = _sharded(df.select("id", "features", "label"), cfg).persist()
    start = np.ones(n_weights) if cfg.solver != "ftrl" else np.zeros(n_weights)
    state = {"theta": start, "z": np.zeros(n_weights), "n": np.zeros(n_weights)}
    schema = "_shard long, theta array<double>, z array<double>, n array<double>"
    try:
        for epoch in range(cfg.epochs):
            rows = data.mapInPandas(_shard_runner(state, cfg, epoch), schema).collect()
            if not rows:
                break
            state = {k: np.mean([np.array(r[k]) for r in rows], axis=0) for k in ("theta", "z", "n")}
    finally:
        data.unpersist()
    return ftrl_weights(state["z"], state["n"], cfg) if cfg.solver == "ftrl" else state["theta"]


def progressive_scores(df: DataFrame, n_weights: int, cfg: OnlineConfig) -> DataFrame:
    """Update each shard's model on a row, then score that row: ``id, probability``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for s, part in pdf.groupby("_shard", sort=False):
                st = states.setdefault(s, {"theta": np.zeros(n_weights), "z": np.zeros(n_weights),
                                           "n": np.zeros(n_weights)})
                scores: list = []
                x = np.stack(part["features"].to_numpy())
                states[s] = online_pass(x, part["label"].to_numpy(dtype=float), st, cfg, 0, scores)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "probability": scores})
    ship_code(df.sparkSession)
    return _sharded(df.select("id", "features", "label"), cfg).mapInPandas(run, "id string, probability double")


def score_logistic(df: DataFrame, theta: Sequence[float], threshold: float | None = 0.5) -> DataFrame:
    """``id, probability`` with p = 1/(1 + exp(-theta . x)); only p > threshold when given."""
    scored = df.select("id", sigmoid(margin(theta)).alias("probability"), "label")
    if threshold is not None:
        scored = scored.filter(F.col("probability") > threshold)
    return scored


def evaluate_classifier(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """n_rows, accuracy of (p > threshold) against label = 1, and mean clamped log loss."""
    p, y = F.col("probability"), F.col("label")
    hit = F.when((p > threshold) == (y == 1.0), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"),
                      F.avg(log_loss(p, y)).alias("log_loss"))


def with_intercept(df: DataFrame) -> DataFrame:
    """Prepend the intercept feature 1.0."""
    return df.withColumn("features", F.concat(F.array(F.lit(1.0)), F.col("features")))


def naive_bayes(train: DataFrame, test: DataFrame, n_features: int, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes with an unsmoothed prior: id, prediction, prob_0, prob_1."""
    sums = [F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(n_features)]
    stats = {r["label"]: r for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    total = sum(r["n"] for r in stats.values())
    logs = {}
    for c in (0.0, 1.0):
        r = stats.get(c)
        if r is None:
            logs[c] = None
            continue
        feat = np.array([r[f"s{j}"] for j in range(n_features)], dtype=float)
        theta = np.log((feat + smoothing) / (feat.sum() + smoothing * n_features))
        logs[c] = (math.log(r["n"] / total), theta)

    def score(c: float) -> Column:
        if logs[c] is None:
            return F.lit(float("-inf"))
        prior, theta = logs[c]
        acc = F.lit(prior)
        for j, t in enumerate(theta):
            acc = acc + F.col("features")[j] * F.lit(float(t))
        return acc

    s0, s1 = score(0.0), score(1.0)
    top = F.greatest(s0, s1)
    e0, e1 = F.exp(s0 - top), F.exp(s1 - top)
    p0, p1 = e0 / (e0 + e1), e1 / (e0 + e1)
    return test.select("id", F.when(p1 > p0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
                       p0.alias("prob_0"), p1.alias("prob_1"))
