"""Item-based collaborative filtering over ``(user, item, score)`` preferences.

Similarity is computed from item pairs that share a user, generated with the
skew-safe block join of ``pairs``; per-item statistics are joined afterwards.
Ranking ties are broken by a stated rule, and scores are rounded before they
are ranked so results do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.pairs import pairs_of_lists, pairs_within_groups
from shoplens.session import settle

#: Decimal places kept when scores are compared for ranking.
RANK_DIGITS = 12

#: Neighbour tables (at most items x k rows) up to this many rows are broadcast.
BROADCAST_NEIGHBOURS = 2_000_000

#: Pairs for each item held, up to which all pairs are formed even if a threshold could rule some out beforehand.
PAIRS_AN_ITEM = 64

#: Candidates that one task sums up; so many fit in its memory.
CANDIDATES_TOGETHER = 1_000_000


def as_prefs(df: DataFrame, user: str, item: str, score: str = "score") -> DataFrame:
    """Rename to the canonical ``user, item, score`` columns."""
    return df.select(F.col(user).alias("user"), F.col(item).alias("item"),
                     F.col(score).cast("double").alias("score"))


def id_dictionary(df: DataFrame, col: str, idx: str, buckets: int = 4096) -> DataFrame:
    """Dense numbers from 1 for the distinct values of ``col``.

    Values are numbered inside hash buckets; each bucket's offset is the
    running total of the (small) per-bucket counts.  No step sees all values
    at once.
    """
    ids = (df.select(F.col(col).alias("_id")).distinct()
           .withColumn("_b", F.pmod(F.xxhash64("_id"), F.lit(buckets))))
    numbered = ids.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_id")))
    sizes = ids.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_b")
            .select(F.col("_id").alias(col), (F.col("_off") + F.col("_rn")).cast("bigint").alias(idx)))


def encode_ids(prefs: DataFrame, buckets: int = 4096) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dense ids from 1 for users and items, with both dictionaries."""
    users = id_dictionary(prefs, "user", "user_idx", buckets)
    items = id_dictionary(prefs, "item", "item_idx", buckets)
    encoded = prefs.join(users, "user").join(items, "item")
    return encoded, users, items


def gather(prefs: DataFrame) -> DataFrame:
    """One row per user with all items held: ``user, held`` (an array of ``item, score``), written once.

    A user's name, which is most of a preference's size, is stored once.
    """
    return settle(prefs.groupBy("user").agg(F.collect_list(F.struct("item", "score")).alias("held")), "held")


def spread(held: DataFrame) -> DataFrame:
    """The preferences ``user, item, score`` behind the rows of ``gather``."""
    return held.select("user", F.inline("held"))


def prepare_preferences(prefs: DataFrame, boolean: bool = False, min_per_user: int = 1) -> DataFrame:
    """Optionally make scores 1.0 and drop users with too few preferences."""
    out = prefs
    if min_per_user > 1:
        enough = (prefs.groupBy("user").agg(F.count_distinct("item").alias("_n"))
                  .filter(F.col("_n") >= min_per_user).select("user"))
        out = out.join(enough, "user", "left_semi")
    if boolean:
        out = out.withColumn("score", F.lit(1.0))
    return out


def sample_preferences(prefs: DataFrame, max_prefs: int = 500, seed: int = 0) -> DataFrame:
    """Cap each user, then each item, at ``max_prefs`` rows chosen by a seeded hash.

    The hash ignores the score, so the kept rows do not favour high or low
    scores; the same seed keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), F.col("user"), F.col("item"))
    by_user = Window.partitionBy("user").orderBy(h, "item")
    by_item = Window.partitionBy("item").orderBy(h, "user")
    capped = (prefs.withColumn("_r", F.row_number().over(by_user))
              .filter(F.col("_r") <= max_prefs).drop("_r"))
    return (capped.withColumn("_r", F.row_number().over(by_item))
            .filter(F.col("_r") <= max_prefs).drop("_r"))


def _xlogx(x: Column) -> Column:
    return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))


def _entropy(*xs: Column) -> Column:
    total = xs[0]
    for x in xs[1:]:
        total = total + x
    acc = _xlogx(total)
    for x in xs:
        acc = acc - _xlogx(x)
    return acc


def log_likelihood(k11: Column, k12: Column, k21: Column, k22: Column) -> Column:
    """Dunning's G^2 of a 2x2 contingency table, floored at 0."""
    row = _entropy(k11 + k12, k21 + k22)
    col = _entropy(k11 + k21, k12 + k22)
    mat = _entropy(k11, k12, k21, k22)
    g2 = F.lit(2.0) * (row + col - mat)
    return F.greatest(g2, F.lit(0.0))


class PairStats(NamedTuple):
    """What is known of a pair of items, as columns; all but ``dot`` and ``users`` come for each of the two."""

    c: Column  #: users that hold both
    n_a: Column  #: users that hold the item
    n_b: Column
    dot: Column  #: sum of the products of both scores over shared users
    norm2_a: Column  #: sum of the item's squared scores
    norm2_b: Column
    users: Column  #: all users


@dataclass(frozen=True)
class Measure:
    """A similarity as a formula over a pair's statistics; the order of the two items may not matter.

    ``formula`` may give null for pairs without a similarity.  ``values`` are the
    scores behind ``dot`` and the norms: ``score``, ``centred`` (less the item's
    mean) or None, if only counts are used.  ``least_shared`` gives, for a
    threshold, an item's number of users and its squared norm, how much of the
    item its common users with another one must make up at least for the
    threshold to be reached, in users (without ``values``) or squared scores.
    """

    formula: Callable[[PairStats], Column]
    values: str | None = "score"
    population: bool = True
    least_shared: Callable[[float, Column, Column], Column] | None = None


def _angle(s: PairStats) -> Column:
    return F.when((s.norm2_a > 0) & (s.norm2_b > 0), s.dot / (F.sqrt(s.norm2_a) * F.sqrt(s.norm2_b)))


def _likelihood(s: PairStats) -> Column:
    g2 = log_likelihood(s.c, s.n_a - s.c, s.n_b - s.c, s.users - s.n_a - s.n_b + s.c)
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + g2)


def _distance(s: PairStats) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(F.greatest(s.norm2_a - F.lit(2.0) * s.dot + s.norm2_b, F.lit(0.0))))


MEASURES = {
    "cooccurrence": Measure(lambda s: s.c, None, False, lambda t, n, q: F.lit(t)),
    "tanimoto": Measure(lambda s: s.c / (s.n_a + s.n_b - s.c), None, False, lambda t, n, q: t * n),
    "loglikelihood": Measure(_likelihood, None),
    "city_block": Measure(lambda s: F.lit(1.0) / (F.lit(1.0) + s.n_a + s.n_b - F.lit(2.0) * s.c), None, False, lambda t, n, q: n - (1 / t - 1)),
    "cosine": Measure(_angle, "score", False, lambda t, n, q: t * t * q),
    "pearson": Measure(_angle, "centred", False, lambda t, n, q: t * t * q),
    "euclidean": Measure(_distance, "score", False, lambda t, n, q: q - (1 / t - 1) ** 2),
}


def as_measure(measure: str | Measure | Callable[[PairStats], Column]) -> Measure:
    """A built-in measure by name, or the caller's own as a formula over ``PairStats``."""
    if isinstance(measure, str):
        if measure not in MEASURES:
            raise ValueError(f"measure must be one of {tuple(MEASURES)} or a formula, got {measure!r}")
        return MEASURES[measure]
    return measure if isinstance(measure, Measure) else Measure(measure)


#: Steps a doubling of a user's number of items is cut into when large users are left out of the search for pairs.
SIZE_STEPS = 4


def _promising_pairs(rows: DataFrame, items: DataFrame, measure: Measure, threshold: float) -> DataFrame:
    """Pairs of items that may reach the threshold: (item_a, item_b) numbers.

    The users with most items, which give most pairs, are left out for an item
    as long as they alone can't make it similar enough to any other.  All items
    leave out users in the same order, so two similar ones still share the
    smallest user they have in common.
    """
    mass = F.lit(1.0) if measure.values is None else F.col(measure.values) * F.col(measure.values)
    sizes = rows.groupBy("user").agg(F.floor(SIZE_STEPS * F.log2(F.count(F.lit(1)))).alias("size"))
    sized = rows.join(sizes, "user").select("user", "iid", "size", mass.alias("mass"))
    # at most a few hundred sizes an item, whatever its number of users
    steps = sized.groupBy("iid", "size").agg(F.sum("mass").alias("mass")).join(items, "iid")
    above = F.sum("mass").over(Window.partitionBy("iid").orderBy(F.col("size").desc()))
    needed = measure.least_shared(float(threshold), F.col("n").cast("double"), F.col("norm2") if measure.values else F.lit(0.0))
    last = steps.withColumn("above", above).where(F.col("above") >= needed * (1 - 1e-9)).groupBy("iid").agg(F.max("size").alias("last"))
    searched = sized.join(last, "iid").where(F.col("size") <= F.col("last")).select("user", "iid")
    return pairs_within_groups(searched, ["user"], "iid").select("item_a", "item_b").distinct()


def pair_statistics(prefs: DataFrame, measures: Sequence[Measure], threshold: float | None = None) -> DataFrame:
    """Statistics of every pair of items sharing a user, enough for all ``measures``.

    Items are numbered densely first, so the quadratic pair step and its
    aggregation shuffle and hash 64-bit numbers rather than item strings; names
    are restored on the (much smaller) pair table.  With a threshold (above 0)
    and one measure that bounds it, pairs that can't reach it aren't formed, if
    users hold so many items that their pairs outnumber the search for them.
    """
    names = settle(id_dictionary(prefs, "item", "iid"), "items")
    few = F.broadcast if names.count() <= BROADCAST_NEIGHBOURS else lambda df: df
    p = prefs.select("user", "item", "score").join(few(names), "item").select("user", "iid", "score")
    values = sorted({m.values for m in measures if m.values})
    if "centred" in values:
        means = p.groupBy("iid").agg(F.avg("score").alias("_mean"))
        p = p.join(few(means), "iid").withColumn("centred", F.col("score") - F.col("_mean")).drop("_mean")
    stats = p.groupBy("iid").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("_lo"), F.max("score").alias("_hi"),
                                 *[F.sum(F.col(v) * F.col(v)).alias(f"norm2_{v}") for v in values])
    if "centred" in values:
        # Equal scores centre to exactly zero; rounding noise must not revive them.
        spread, scale = F.col("_hi") - F.col("_lo"), F.greatest(F.abs("_hi"), F.abs("_lo"), F.lit(1.0))
        stats = stats.withColumn("norm2_centred", F.when(spread <= F.lit(1e-9) * scale, F.lit(0.0)).otherwise(F.col("norm2_centred")))
    bounded = threshold is not None and threshold > 0 and len(measures) == 1 and measures[0].least_shared is not None
    totals = [F.count(F.lit(1)).alias("c")]
    lists = p.where("user is not null").groupBy("user").agg(F.collect_list(F.struct("iid", *values)).alias("held")).select("held")
    if bounded:
        lists, n = settle(lists, "lists"), F.size("held").cast("double")
        bounded = lists.agg(F.sum(n * (n - 1) / 2) > PAIRS_AN_ITEM * F.sum(n)).first()[0]
    if bounded:
        # each promising pair meets the users of its first item, and those that hold the second too
        norm2 = F.col(f"norm2_{measures[0].values}") if measures[0].values else F.lit(None).cast("double")
        promising = _promising_pairs(p, stats.select("iid", "n", norm2.alias("norm2")), measures[0], threshold)
        first = p.select(F.col("iid").alias("item_a"), "user", *[F.col(v).alias(f"{v}_a") for v in values])
        second = p.select(F.col("iid").alias("item_b"), "user", *[F.col(v).alias(f"{v}_b") for v in values])
        shared = promising.join(first, "item_a").join(second, ["item_b", "user"])
    else:
        shared = pairs_of_lists(lists, "held", "iid")
    pairs = shared.groupBy("item_a", "item_b").agg(*totals, *[F.sum(F.col(f"{v}_a") * F.col(f"{v}_b")).alias(f"dot_{v}") for v in values])
    for side in ("a", "b"):
        known = stats.join(names, "iid").select(F.col("iid").alias(f"item_{side}"), F.col("item").alias(f"name_{side}"), F.col("n").alias(f"n_{side}"),
                                                *[F.col(f"norm2_{v}").alias(f"norm2_{v}_{side}") for v in values])
        pairs = pairs.join(few(known), f"item_{side}")
    if any(m.population for m in measures):
        pairs = pairs.crossJoin(F.broadcast(prefs.agg(F.count_distinct("user").alias("users"))))
    return pairs.drop("item_a", "item_b")


def similarities(pairs: DataFrame, measure: Measure) -> DataFrame:
    """``item_a < item_b, similarity`` of the pairs that have one, from their statistics."""
    def number(name: str) -> Column:
        return F.col(name).cast("double") if name in pairs.columns else F.lit(None).cast("double")

    v = measure.values
    stats = PairStats(number("c"), number("n_a"), number("n_b"), number(f"dot_{v}"), number(f"norm2_{v}_a"), number(f"norm2_{v}_b"), number("users"))
    return pairs.select(F.least("name_a", "name_b").alias("item_a"), F.greatest("name_a", "name_b").alias("item_b"),
                        measure.formula(stats).alias("similarity")).where("similarity is not null")


def item_similarity(prefs: DataFrame, measure: str | Measure | Callable[[PairStats], Column], threshold: float | None = None) -> DataFrame:
    """Similarity of every pair of items sharing a user: ``item_a < item_b``, at least ``threshold`` where given."""
    found = as_measure(measure)
    sims = similarities(pair_statistics(prefs, [found], threshold), found)
    return sims if threshold is None else sims.where(F.col("similarity") >= threshold)


def significant(value: Column) -> Column:
    """``value`` rounded to ``RANK_DIGITS`` significant digits, so that only noise ties."""
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))))
    return F.when(value == 0, F.lit(0.0)).otherwise(F.round(value / scale, RANK_DIGITS - 1) * scale)


def item_neighbours(sims: DataFrame, k: int = 100, threshold: float | None = None) -> DataFrame:
    """Each item's ``k`` most similar items (both directions), ties by neighbour."""
    s = sims if threshold is None else sims.filter(F.col("similarity") >= threshold)
    both = s.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbour"), "similarity").unionByName(
        s.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbour"), "similarity"))
    w = Window.partitionBy("item").orderBy(significant(F.col("similarity")).desc(), "neighbour")
    return (both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def top_preferences(prefs: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` strongest preferences; ties share a rank and all are kept."""
    w = Window.partitionBy("user").orderBy(significant(F.col("score")).desc())
    return (prefs.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def score_candidates(prefs: DataFrame, used: DataFrame, neighbours: DataFrame,
                     boolean: bool = False, min_contrib: int = 2) -> DataFrame:
    """Predicted preference of every unseen item reachable from a user's used items.

    score = sum(sim * pref) / sum(|sim|) over the user's used items that are
    neighbours of the candidate, with at least ``min_contrib`` of them; with
    boolean data the score is sum(sim).
    """
    kind = prefs.schema["item"].dataType
    rows = used.select("user", F.struct("item", "score").alias("used"), F.lit(None).cast(kind).alias("held")).union(
        prefs.select("user", F.lit(None).cast(used.select(F.struct("item", "score").alias("x")).schema["x"].dataType), "item"))
    users = rows.groupBy("user").agg(F.collect_list("used").alias("used"), F.collect_list("held").alias("held"))
    return _score(users, F.col("used"), F.col("held"), neighbours, boolean, min_contrib)


def _score(users: DataFrame, used: Column, held: Column, neighbours: DataFrame, boolean: bool, min_contrib: int) -> DataFrame:
    """Candidates of users with one row each, from arrays of used items with scores and of held items.

    The neighbour table holds at most ``items x k`` rows; it is materialised
    and broadcast when its counted size allows.  Users are dealt out with one
    row each, in as many parts as keep the candidates of a part in memory.  So
    the candidates, which are many times as many as the preferences, are
    summed, freed of held items and ranked where they arise, without a shuffle.
    """
    nb = settle(neighbours.select("item", "neighbour", "similarity"), "neighbours")
    size, items = nb.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    small = size <= BROADCAST_NEIGHBOURS
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = max(parts, -(-users.count() * min(items, 1000) // CANDIDATES_TOGETHER))
    kind = neighbours.schema["item"].dataType
    # a held item passes the join as a row of its own, which strikes the candidate of that name
    cells = F.concat(
        F.transform(used, lambda x: F.struct(x["item"].alias("neighbour"), x["score"].alias("score"), F.lit(None).cast(kind).alias("held"))),
        F.transform(held, lambda x: F.struct(F.lit(None).cast(kind).alias("neighbour"), F.lit(None).cast("double").alias("score"), x.alias("held"))))
    rows = users.repartition(parts, "user").select("user", F.inline(cells))
    joined = rows.join(F.broadcast(nb) if small else nb, "neighbour", "left").withColumn("item", F.coalesce("held", "item"))
    agg = (joined.where("item is not null").groupBy("user", "item")
           .agg(F.sum(F.col("similarity") * F.col("score")).alias("_num"),
                F.sum(F.abs("similarity")).alias("_den"),
                F.sum("similarity").alias("_sum"),
                F.count("held").alias("_held"),
                F.count(F.lit(1)).alias("n_contrib"))
           .filter((F.col("_held") == 0) & (F.col("n_contrib") >= min_contrib) & (F.lit(boolean) | (F.col("_den") > 0))))
    score = F.col("_sum") if boolean else F.col("_num") / F.col("_den")
    return agg.select("user", "item", score.alias("score"), F.col("n_contrib").cast("int"))


def restrict_candidates(df: DataFrame, users: DataFrame | None = None, items: DataFrame | None = None,
                        exclude: DataFrame | None = None, allow: DataFrame | None = None) -> DataFrame:
    """Keep listed users and items, drop excluded pairs, or keep only allowed pairs.

    Listed pairs are gathered by user, so that candidates which lie together by
    user, as ``candidates`` gives them, stay where they are.
    """
    if allow is not None and (users is not None or items is not None):
        raise ValueError("an allow-list of pairs cannot be combined with user or item lists")
    def in_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
        listed = pairs.groupBy("user").agg(F.collect_set("item").alias("_items"))
        return rows.join(listed, "user", "left").withColumn("_in", F.coalesce(F.array_contains("_items", F.col("item")), F.lit(False)))

    out = df
    if users is not None:
        out = out.join(users.select("user").distinct(), "user", "left_semi")
    if items is not None:
        out = out.join(items.select("item").distinct(), "item", "left_semi")
    if allow is not None:
        out = in_pairs(out, allow).where("_in").select(df.columns)
    if exclude is not None:
        out = in_pairs(out, exclude).where("not _in").select(df.columns)
    return out


def top_recommendations(df: DataFrame, n: int = 10) -> DataFrame:
    """Each user's best ``n`` by score rounded to 6 places, then item ascending."""
    w = Window.partitionBy("user").orderBy(F.round("score", 6).desc(), "item")
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def score_text(score: Column) -> Column:
    """A score rounded half-up to 6 places, trailing zeros removed."""
    text = F.round(score.cast("decimal(38,18)"), 6).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def recommendation_lists(top: DataFrame, run_date: str, with_scores: bool = False) -> DataFrame:
    """One row per user: items in rank order (``item:score`` with scores), and the date."""
    entry = F.concat(F.col("item"), F.lit(":"), score_text(F.col("score"))) if with_scores else F.col("item")
    return (top.groupBy("user")
            .agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("v")))).alias("_l"))
            .select("user", F.transform("_l", lambda x: x["v"]).alias("items"), F.lit(run_date).alias("dt")))


def candidates(prefs: DataFrame, measure: str | Measure | Callable[[PairStats], Column], k_prefs: int = 10, k_neighbours: int = 100,
               boolean: bool = False, min_per_user: int = 1, max_prefs: int | None = None, threshold: float | None = None,
               seed: int = 0, min_contrib: int = 2, on_similarities: Callable[[DataFrame], None] | None = None,
               pairs: DataFrame | None = None) -> DataFrame:
    """Scores of all unseen items that each user may be offered.

    The preferences feed every step, so they are gathered once; ``prefs`` may
    also be the rows of ``gather``.
    """
    held = prefs if "held" in prefs.columns else gather(prefs)
    if min_per_user > 1:
        held = held.where(F.size(F.array_compact(F.array_distinct("held.item"))) >= min_per_user)
    if boolean:
        held = held.withColumn("held", F.transform("held", lambda x: x.withField("score", F.lit(1.0))))
    if pairs is not None:
        sims = similarities(pairs, as_measure(measure))
    else:
        p = spread(held)
        sims = item_similarity(p if max_prefs is None else sample_preferences(p, max_prefs, seed), measure,
                               threshold if on_similarities is None else None)
    if on_similarities is not None:
        sims = settle(sims, "similarities")
        on_similarities(sims)
    # the items that top_preferences keeps: those not below the k-th strongest, if there are as many
    least = F.get(F.sort_array(F.transform("held", lambda x: significant(x["score"])), asc=False), F.lit(k_prefs - 1))
    used = F.filter("held", lambda x: F.col("least").isNull() | (significant(x["score"]) >= F.col("least")))
    return _score(held.withColumn("least", least), used, F.array_compact("held.item"),
                  item_neighbours(sims, k_neighbours, threshold), boolean, min_contrib)


def recommend(prefs: DataFrame, measure: str | Measure | Callable[[PairStats], Column], n_results: int = 10,
              users: DataFrame | None = None, items: DataFrame | None = None,
              exclude: DataFrame | None = None, allow: DataFrame | None = None, **options) -> DataFrame:
    """The whole recommender: ranked candidates (before the list step).

    ``options`` are those of ``candidates``.  ``on_similarities`` gets the whole
    similarity table, for instance to export it.  ``pairs`` are pair statistics
    of the same preferences, where they are at hand.
    """
    found = restrict_candidates(candidates(prefs, measure, **options), users, items, exclude, allow)
    return top_recommendations(found, n_results)
