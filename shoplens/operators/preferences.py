"""Preference model: outlier clipping and weighted action scores.

Input rows are ``(action, request_date, diffday, customer_id, tag_level4_id,
score)``.  Statistics are per action (or any grouping), computed in one
distributed aggregation per clipping pass; only the running bounds, one row
per group, are materialised between passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import ensure_checkpoint_dir, ship_code

#: Default action weights: request 0.1, add-to-cart 1.0, completed order 0.5.
DEFAULT_WEIGHTS = {"request": 0.1, "add": 1.0, "order": 0.5}

#: Groups up to this many are broadcast to the filter; more use a shuffle join.
BROADCAST_GROUPS = 100_000

BOUND_FIELDS = [("n", T.LongType()), ("mean", T.DoubleType()), ("variance", T.DoubleType()),
                ("sigma", T.DoubleType()), ("lo", T.DoubleType()), ("hi", T.DoubleType())]


def clean_actions(actions: DataFrame) -> DataFrame:
    """Drop rows with a null customer, tag, score or diffday, or a negative diffday."""
    return actions.filter(F.col("customer_id").isNotNull() & F.col("tag_level4_id").isNotNull()
                          & F.col("score").isNotNull() & F.col("diffday").isNotNull()
                          & (F.col("diffday") >= 0))


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def bounds_from_sums(n: int, sx: Decimal, sxx: Decimal, k: float = 3.0) -> tuple:
    """Exact count, mean, variance, sigma and k-sigma bounds from sums.

    mean = round(sx/n, 6); variance = round(sum((x - mean)^2)/n, 2) using
    the rounded mean; sigma = round(sqrt(variance), 2); bounds are
    round(mean -/+ k*sigma, 2); all half-up on exact decimal values.
    """
    n_d = Decimal(n)
    mean = _half_up(sx / n_d, 6)
    s2 = sxx - 2 * mean * sx + n_d * mean * mean
    variance = _half_up(s2 / n_d, 2)
    sigma = _half_up(variance.sqrt(), 2)
    kd = Decimal(repr(float(k)))
    lo = _half_up(mean - kd * sigma, 2)
    hi = _half_up(mean + kd * sigma, 2)
    return n, float(mean), float(variance), float(sigma), float(lo), float(hi)


def sigma_bounds(df: DataFrame, col: str = "score", k: float = 3.0,
                 by: Sequence[str] = ("action",)) -> DataFrame:
    """Count, mean, population sigma and ``mean -/+ k*sigma`` per group.

    The sums are exact decimals aggregated by Spark (with map-side partial
    aggregation); the rounding is done exactly per group in Arrow batches,
    so the result is the same whatever the data's size or order.
    """
    by = list(by)
    ship_code(df.sparkSession)
    whole = isinstance(df.schema[col].dataType, T.IntegralType)
    # other numbers count with six decimals
    x, held = (F.col(col).cast("decimal(20,0)"), "decimal(38,0)") if whole else (F.col(col).cast("decimal(16,6)"), "decimal(38,12)")
    sums = (df.filter(F.col(col).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(x).cast(held).alias("sx"),
                 F.sum(x * x).cast(held).alias("sxx"))
            .where("n > 0"))
    key_fields = [f for f in sums.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in BOUND_FIELDS])

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [bounds_from_sums(int(r.n), Decimal(r.sx), Decimal(r.sxx), k)
                    for r in pdf.itertuples(index=False)]
            out = pd.DataFrame(rows, columns=[n for n, _ in BOUND_FIELDS])
            keys = pdf[by].reset_index(drop=True)
            yield pd.concat([keys, out], axis=1)[[f.name for f in schema.fields]]

    return sums.mapInPandas(compute, schema)


def _attach(df: DataFrame, bounds: DataFrame, by: list[str], n_groups: int) -> DataFrame:
    small = F.broadcast(bounds) if n_groups <= BROADCAST_GROUPS else bounds
    return df.join(small, by) if by else df.crossJoin(small)


def sigma_clip(df: DataFrame, col: str = "score", passes: int = 3, k: float = 3.0,
               by: Sequence[str] = ("action",), strict: bool = False,
               positive_only: bool = False) -> DataFrame:
    """Iterated k-sigma clipping per group; returns the surviving input rows.

    Each pass refits the bounds on the rows kept so far.  A row survives when
    it lies inside every pass's bounds, so only the running bounds (greatest
    low, least high) are kept, checkpointed, and applied to the original
    rows.  ``strict`` uses open bounds; ``positive_only`` first drops
    scores <= 0 (the older job's rules).
    """
    by = list(by)
    rows = df.filter(F.col(col).isNotNull())
    if positive_only:
        rows = rows.filter(F.col(col) > 0)
    ensure_checkpoint_dir(df.sparkSession)
    inside = _between(col, strict)
    running = None
    n_groups = 0
    for _ in range(passes):
        kept = rows if running is None else _attach(rows, running, by, n_groups).filter(inside).select(*rows.columns)
        fitted = sigma_bounds(kept, col, k, by).select(*by, "lo", "hi")
        if running is not None:
            before = running.withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
            fitted = ((fitted.join(before, by) if by else fitted.crossJoin(before))
                      .select(*by, F.greatest("lo", "_lo").alias("lo"), F.least("hi", "_hi").alias("hi")))
        running = fitted.checkpoint()
        n_groups = running.count()
    if running is None:
        return rows
    return _attach(rows, running, by, n_groups).filter(inside).select(*rows.columns)


def _between(col: str, strict: bool) -> Column:
    x = F.col(col)
    if strict:
        return (x > F.col("lo")) & (x < F.col("hi"))
    return (x >= F.col("lo")) & (x <= F.col("hi"))


def filter_by_bounds(df: DataFrame, bounds: DataFrame, col: str = "score",
                     by: Sequence[str] = ("action",)) -> DataFrame:
    """Keep rows strictly inside supplied per-group bounds, without refitting."""
    by = list(by)
    b = bounds.select(*by, "lo", "hi")
    return (_attach(df.filter(F.col(col).isNotNull()), b, by, b.count())
            .filter(_between(col, True)).select(*df.columns))


def weight_column(weights: Mapping[str, float], action: str = "action") -> Column:
    """The weight of each row's action; null for unknown or non-positive weights."""
    expr = None
    for name, alpha in weights.items():
        if alpha is None or alpha <= 0:
            continue
        cond = F.col(action) == F.lit(name)
        expr = F.when(cond, F.lit(float(alpha))) if expr is None else expr.when(cond, F.lit(float(alpha)))
    return F.lit(None).cast("double") if expr is None else expr


def weighted_score(weights: Mapping[str, float]) -> Column:
    """score * ln(1 + diffday) * weight; the weight grows with diffday by design."""
    return F.col("score") * F.log(F.lit(1.0) + F.col("diffday")) * weight_column(weights)


def action_scores(actions: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Per action, customer and tag: the sum of weighted scores."""
    return (actions.withColumn("_w", weighted_score(weights)).filter(F.col("_w").isNotNull())
            .groupBy("action", "customer_id", "tag_level4_id").agg(F.sum("_w").alias("score")))


def merge_scores(*scores: DataFrame) -> DataFrame:
    """Union per-action score tables and sum them by customer and tag."""
    union = scores[0].select("customer_id", "tag_level4_id", "score")
    for other in scores[1:]:
        union = union.unionByName(other.select("customer_id", "tag_level4_id", "score"))
    return union.groupBy("customer_id", "tag_level4_id").agg(F.sum("score").alias("score"))


def build_preferences(actions: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS,
                      clean: bool = True) -> DataFrame:
    """The whole preference job: clean, clip per action, weight and merge.

    Few actions of a customer lie together, so summing them before the shuffle
    saves little, but sorted by customer they compress better.  Dealt out by
    customer, the result needs no further shuffle where all preferences of a
    customer are used together.
    """
    rows = clean_actions(actions)
    if clean:
        rows = sigma_clip(rows)
    return (rows.select("customer_id", "tag_level4_id", weighted_score(weights).alias("_w")).filter(F.col("_w").isNotNull())
            .sortWithinPartitions("customer_id").repartition("customer_id")
            .groupBy("customer_id", "tag_level4_id").agg(F.sum("_w").alias("score")))


def collect_tags(actions: DataFrame) -> DataFrame:
    """Each customer's distinct tags, sorted, as an array and comma-joined text."""
    tags = F.array_sort(F.collect_set("tag_level4_id"))
    return (actions.filter(F.col("tag_level4_id").isNotNull()).groupBy("customer_id")
            .agg(tags.alias("tags"), F.count(F.lit(1)).alias("n_actions"))
            .select("customer_id", "tags", F.array_join("tags", ",").alias("tag_text"), "n_actions"))
