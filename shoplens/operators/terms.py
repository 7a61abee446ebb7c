"""Category terms: title cleaning, dictionary segmentation and term weights.

Segmentation walks each title once through a trie of the dictionary, in Arrow
batches and without a shuffle.  Dictionaries too large for every worker are
joined instead: every substring of a CJK run up to the longest term, the
longest match per position, then the same walk from left to right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir, ship_code

#: Promotional phrases removed from titles.
PROMO_PHRASES = ["包邮", "特价", "买一送一", "买二送一", "第二件半价", "限时抢购", "热卖", "促销装", "新品", "预售"]

#: Units that follow a quantity (matched case-insensitively), longest first.
QUANTITY_UNITS = ["kg", "ml", "g", "L", "袋", "盒", "瓶", "支", "包", "斤"]

#: Bracket pairs whose contents are removed with them.
BRACKETS = [("【", "】"), ("[", "]"), ("(", ")"), ("（", "）"), ("「", "」")]

#: Dictionaries up to this many terms are broadcast to the substring join.
BROADCAST_TERMS = 200_000

#: Dictionaries up to this many characters in all become a trie in every Python worker (about 100 MB).
TRIE_CHARACTERS = 500_000

#: Blocks of Latin letters: those before the CJK blocks, two extensions, and full-width letters.
LATIN_BLOCKS = [("A", "\u2e7f"), ("\ua720", "\uab6f"), ("\uff21", "\uff5a")]


def _bracket_regex() -> str:
    return "|".join(f"{re.escape(o)}.*?{re.escape(c)}" for o, c in BRACKETS)


def _quantity_regex() -> str:
    units = "|".join(u.lower() for u in QUANTITY_UNITS)
    return rf"(?i)[*x]?[0-9]+(?:\.[0-9]+)?\s*(?:{units})"


def clean_title(title: Column, drop_letters: str = "") -> Column:
    """Remove bracketed text, quantities, promotions, then every non-letter.

    ``drop_letters`` optionally removes listed Latin letters as well.
    """
    out = F.regexp_replace(title, _bracket_regex(), "")
    out = F.regexp_replace(out, _quantity_regex(), "")
    out = F.regexp_replace(out, "|".join(PROMO_PHRASES), "")
    out = F.regexp_replace(out, r"[^\p{L}]", "")
    if drop_letters:
        out = F.regexp_replace(out, f"[{drop_letters}]", "")
    return out


def clean_titles(products: DataFrame, col: str = "content_name") -> DataFrame:
    """One row per product row with a title: id and the cleaned title."""
    return products.filter(F.col(col).isNotNull()).select("id", clean_title(F.col(col)).alias("clean"))


def _greedy_walk(run: Column, lens: Column) -> Column:
    """Longest match at each position; uncovered characters gathered into runs."""
    n = F.length(run)
    empty = F.array().cast("array<string>")
    start = F.struct(F.lit(0).alias("nxt"), F.lit("").alias("cur"), empty.alias("terms"))

    def flush(acc: Column) -> Column:
        return F.when(acc["cur"] != "", F.concat(acc["terms"], F.array(acc["cur"]))).otherwise(acc["terms"])

    def step(acc: Column, i: Column) -> Column:
        length = F.element_at(lens, i + 1)
        matched = F.struct((i + length).alias("nxt"), F.lit("").alias("cur"),
                           F.concat(flush(acc), F.array(F.substring(run, i + 1, length))).alias("terms"))
        uncovered = F.struct((i + 1).alias("nxt"), F.concat(acc["cur"], F.substring(run, i + 1, 1)).alias("cur"),
                             acc["terms"].alias("terms"))
        return F.when(i < acc["nxt"], acc).when(length > 0, matched).otherwise(uncovered)

    return F.aggregate(F.sequence(F.lit(0), n - 1), start, step, flush)


def build_trie(terms: Iterable[str]) -> dict:
    """Nested dictionaries by character; an empty key marks the end of a term."""
    trie: dict = {}
    for term in terms:
        node = trie
        for char in term:
            node = node.setdefault(char, {})
        node[""] = {}
    return trie


def scan_run(run: str, trie: dict) -> list[str]:
    """Terms of a run: the longest one at each place, and what lies between them."""
    found, open_from, at = [], 0, 0
    while at < len(run):
        node, end = trie, at
        for i in range(at, len(run)):
            node = node.get(run[i])
            if node is None:
                break
            if "" in node:
                end = i + 1
        if end == at:
            at += 1
            continue
        if open_from < at:
            found.append(run[open_from:at])
        found.append(run[at:end])
        open_from = at = end
    return found + [run[open_from:]] if open_from < len(run) else found


def _terms_of(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("term").filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def term_scanner(dictionary: DataFrame) -> Callable[[Column], Column] | None:
    """A function from a column of clean texts to their distinct terms; None if the dictionary is too large for a trie."""
    terms = _terms_of(dictionary)
    if (terms.agg(F.sum(F.length("term"))).first()[0] or 0) > TRIE_CHARACTERS:
        return None
    spark = dictionary.sparkSession
    ship_code(spark)
    held = spark.sparkContext.broadcast(build_trie(r["term"] for r in terms.collect()))

    @F.pandas_udf("array<string>")
    def scan(runs: pd.Series) -> pd.Series:
        trie = held.value

        def terms_in(text: str) -> list[str]:
            parts = ([run] if any(a <= run[0] <= b for a, b in LATIN_BLOCKS) else scan_run(run, trie) for run in text.split())
            return list(dict.fromkeys(term for part in parts for term in part))

        return runs.map(terms_in)

    runs = lambda text: F.array_join(F.regexp_extract_all(text, F.lit(r"(\p{IsHan}+|\p{IsLatin}+)"), 1), " ")
    return lambda text: scan(F.coalesce(runs(text), F.lit("")))


def segment_texts(texts: DataFrame, dictionary: DataFrame, col: str = "clean") -> DataFrame:
    """Terms of each distinct text: Latin runs whole, CJK runs by longest match.

    Returns ``col`` and ``terms`` (distinct, first-occurrence order).
    """
    scan = term_scanner(dictionary)
    if scan is None:
        return join_segments(texts, dictionary, col)
    return texts.select(col).distinct().select(col, scan(F.col(col)).alias("terms"))


def join_segments(texts: DataFrame, dictionary: DataFrame, col: str = "clean") -> DataFrame:
    """``segment_texts`` for a dictionary of any size, by joining substrings to it."""
    terms = _terms_of(dictionary)
    stats = terms.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("term")).alias("longest")).first()
    longest = int(stats["longest"] or 1)
    dict_side = F.broadcast(terms) if stats["n"] <= BROADCAST_TERMS else terms

    distinct = texts.select(col).distinct()
    runs = distinct.select(col, F.posexplode(F.regexp_extract_all(F.col(col), F.lit(r"(\p{IsHan}+|\p{IsLatin}+)"), 1))
                           .alias("run_no", "run"))
    cjk = runs.filter(F.col("run").rlike(r"^\p{IsHan}"))
    cands = (cjk.select(col, "run_no", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("pos"), "run")
             .select(col, "run_no", "pos",
                     F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("pos")))).alias("len"),
                     "run")
             .withColumn("term", F.substring("run", F.col("pos") + 1, F.col("len"))))
    longest_at = (cands.join(dict_side, "term", "left_semi")
                  .groupBy(col, "run_no", "pos").agg(F.max("len").alias("len"))
                  .groupBy(col, "run_no").agg(F.map_from_entries(F.collect_list(F.struct("pos", "len"))).alias("_m")))
    walked = (cjk.join(longest_at, [col, "run_no"], "left")
              .withColumn("_lens", F.transform(F.sequence(F.lit(0), F.length("run") - 1),
                                               lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0))))
              .select(col, "run_no", _greedy_walk(F.col("run"), F.col("_lens")).alias("_terms")))
    latin = runs.filter(~F.col("run").rlike(r"^\p{IsHan}")).select(col, "run_no", F.array("run").alias("_terms"))
    pieces = walked.unionByName(latin)
    per_text = (pieces.groupBy(col).agg(F.array_sort(F.collect_list(F.struct("run_no", "_terms"))).alias("_l"))
                .select(col, F.array_distinct(F.flatten(F.transform("_l", lambda x: x["_terms"]))).alias("terms")))
    return (distinct.join(per_text, col, "left")
            .select(col, F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms")))


def segment_titles(products: DataFrame, dictionary: DataFrame, col: str = "content_name") -> DataFrame:
    """One row per product row with a title: id and its distinct terms."""
    cleaned = clean_titles(products, col)
    scan = term_scanner(dictionary)
    if scan is not None:
        return cleaned.select("id", scan(F.col("clean")).alias("terms"))
    return cleaned.join(join_segments(cleaned, dictionary), "clean").select("id", "terms")


def segment_titles_with_splits(products: DataFrame, dictionary: DataFrame, splits: DataFrame,
                               col: str = "content_name") -> DataFrame:
    """``segment_titles`` with a table of forced splits (column ``pieces``, an array) that apply first.

    The joined pieces are a phrase.  Titles are read from left to right, the
    longest phrase at a place wins and gives exactly its pieces; the text
    between phrases is segmented as usual.  The table is a hand-kept list, so
    its phrases become one pattern.
    """
    phrases = {"".join(r["pieces"]): r["pieces"] for r in splits.select("pieces").distinct().collect()}
    phrases.pop("", None)
    if not phrases:
        return segment_titles(products, dictionary, col)
    pattern = "|".join(re.escape(p) for p in sorted(phrases, key=len, reverse=True))
    pieces = F.create_map(*[x for p, own in phrases.items() for x in (F.lit(p), F.array(*map(F.lit, own)))])
    cleaned = clean_titles(products, col)
    titles = cleaned.select("clean").distinct()
    between = titles.select("clean", F.posexplode(F.split("clean", pattern, -1)).alias("at", "stretch"))
    found = F.regexp_extract_all("clean", F.lit(f"({pattern})"), F.lit(1))
    terms = (between.join(segment_texts(between, dictionary, "stretch"), "stretch")
             .withColumn("forced", F.element_at(pieces, F.get(found, F.col("at"))))
             .groupBy("clean").agg(F.array_sort(F.collect_list(F.struct(
                 "at", F.concat("terms", F.coalesce("forced", F.array().cast("array<string>"))).alias("own")))).alias("l"))
             .select("clean", F.array_distinct(F.flatten(F.transform("l", lambda x: x["own"]))).alias("terms")))
    return cleaned.join(terms, "clean").select("id", "terms")


def tag_texts(texts: DataFrame, dictionary: DataFrame, weights: DataFrame, col: str) -> DataFrame:
    """Add the category (channel_id) whose terms weigh most for each text, and its ``score``.

    ``weights`` has channelid, tag and i.  Texts without a known term keep their row, with nulls.
    """
    cleaned = texts.withColumn("clean", clean_title(F.col(col)))
    words = segment_texts(cleaned, dictionary).select("clean", F.explode("terms").alias("tag"))
    sums = words.join(weights, "tag").groupBy("clean", "channelid").agg(F.sum("i").alias("score"))
    best = sums.groupBy("clean").agg(F.min(F.struct((-F.col("score")).alias("low"), "channelid")).alias("best"))
    return cleaned.join(best, "clean", "left").select(
        *texts.columns, F.col("best.channelid").alias("channel_id"), (-F.col("best.low")).alias("score"))


def categorised_products(products: DataFrame) -> DataFrame:
    """Distinct product ids with a channel; an id takes its smallest title."""
    return (products.filter(F.col("channel_id").isNotNull()).groupBy("id")
            .agg(F.min("content_name").alias("content_name"), F.min("channel_id").alias("channel_id")))


def product_terms(products: DataFrame, dictionary: DataFrame, categorised: bool = False) -> DataFrame:
    """(id, channel_id, term) for every categorised product and its distinct terms."""
    cats = products if categorised else categorised_products(products)
    segs = segment_titles(cats, dictionary)
    return (cats.join(segs, "id").select("id", "channel_id", F.explode("terms").alias("term")).distinct())


def _round_dec(x: Column, places: int = 4) -> Column:
    return F.round(x, places).cast("decimal(18,4)")


def _rarity(cats: DataFrame, pterms: DataFrame) -> DataFrame:
    n = cats.agg(F.count(F.lit(1)).alias("n_products"))
    m = pterms.groupBy("term").agg(F.count_distinct("id").alias("m"))
    ratio = F.greatest(F.lit(1), F.floor(F.col("n_products") / (F.lit(1) + F.col("m"))))
    idf = _round_dec(F.log(ratio.cast("double")).cast("decimal(38,18)"))
    return m.crossJoin(F.broadcast(n)).select(F.col("term").alias("tag"), "m", "n_products", idf.alias("idf"))


def _counts(pterms: DataFrame) -> DataFrame:
    return (pterms.groupBy("channel_id", "term").agg(F.count_distinct("id").alias("c"))
            .select(F.col("channel_id").alias("channelid"), F.col("term").alias("tag"), "c"))


def _share(cats: DataFrame, pterms: DataFrame) -> DataFrame:
    sizes = (cats.groupBy("channel_id").agg(F.count(F.lit(1)).alias("size"))
             .withColumnRenamed("channel_id", "channelid"))
    p = _round_dec(F.col("c").cast("decimal(20,0)") / F.col("size").cast("decimal(20,0)"))
    return _counts(pterms).join(sizes, "channelid").select("channelid", "tag", "c", "size", p.alias("p"))


def term_rarity(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """idf = round(ln(max(1, N div (1 + m))), 4) per term, integer division."""
    return _rarity(categorised_products(products), product_terms(products, dictionary))


def category_term_counts(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Products of each channel holding each term."""
    return _counts(product_terms(products, dictionary))


def category_term_share(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """p = round(c / channel size, 4); sizes include products without terms."""
    return _share(categorised_products(products), product_terms(products, dictionary))


def category_term_weights(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """i = round(p * (idf + c), 4) per channel and term, as the job defines it.

    The (product, channel, term) table feeds both the shares and the
    rarities, so it is materialised once.
    """
    ensure_checkpoint_dir(products.sparkSession)
    cats = categorised_products(products).checkpoint()
    pterms = product_terms(cats, dictionary, categorised=True).checkpoint()
    share = _share(cats, pterms)
    rarity = _rarity(cats, pterms).select("tag", "idf")
    # Narrow operands keep the product exact (scale 8) before the final rounding.
    weight = (F.col("idf") + F.col("c").cast("decimal(12,0)")).cast("decimal(20,4)")
    i = _round_dec(F.col("p").cast("decimal(10,4)") * weight)
    return (share.join(rarity, "tag", "left")
            .select(F.concat_ws("&", "channelid", "tag").alias("channelandtag"),
                    F.col("c").alias("channelandtagcount"), "channelid", "tag", i.alias("i")))


def product_catalogue(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct products with their channel and store name, both known."""
    return (products.join(stores.select("store_id", "store_name"), "store_id", "left")
            .filter(F.col("channel_id").isNotNull() & F.col("store_name").isNotNull())
            .select("id", "content_name", "channel_id", "store_name").distinct())
