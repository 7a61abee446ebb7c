"""Category terms: cleaning against SQL, segmentation and weights against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex

from shoplens.operators import terms as T
from shoplens.plans import reference_sql
from shoplens.plans import terms as P
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["title_cleaning", "product_catalogue"])
def test_job_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(P, name)(spark, sf001), sf001, reference_sql(name))


def test_cleaning_on_odd_rows(spark, odd):
    assert_same_rows(P.title_cleaning(spark, odd), odd, reference_sql("title_cleaning"))


def segment(clean, words):
    """Plain-Python longest-match segmentation."""
    longest = max(map(len, words))
    out = []
    for run in regex.findall(r"\p{Han}+|\p{Latin}+", clean):
        if not regex.match(r"\p{Han}", run):
            out.append(run)
            continue
        i, cur = 0, ""
        while i < len(run):
            match = next((run[i:i + n] for n in range(min(longest, len(run) - i), 0, -1)
                          if run[i:i + n] in words), None)
            if match:
                if cur:
                    out.append(cur)
                    cur = ""
                out.append(match)
                i += len(match)
            else:
                cur += run[i]
                i += 1
        if cur:
            out.append(cur)
    return list(dict.fromkeys(out))


def _words(spark, tables):
    return {r.term for r in spark.read.parquet(f"{tables}/title_words.parquet").collect()}


def test_segmentation_matches_plain_python(spark, sf001):
    words = _words(spark, sf001)
    cleaned = {r.id: r.clean for r in P.title_cleaning(spark, sf001).collect()}
    got = P.title_segmentation(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/products.parquet").filter("content_name is not null").count()
    for r in got:
        assert r.terms == segment(cleaned[r.id], words), cleaned[r.id]


def test_segmentation_of_invented_titles(spark):
    # Invented titles and dictionary for the test.
    products = spark.createDataFrame(
        [("1", "【新品】溪山原味豆浆500g", "c1", "s"), ("2", "QIVA 香皂香皂(大)", "c1", "s"), ("3", None, "c1", "s")],
        "id string, content_name string, channel_id string, store_id string")
    words = spark.createDataFrame([("溪山", "nz", 1), ("原味", "a", 1), ("豆浆", "n", 1), ("香皂", "n", 1)],
                                  "term string, nature string, freq int")
    from shoplens.operators import terms as T
    got = {r.id: r.terms for r in T.segment_titles(products, words).collect()}
    assert got == {"1": ["溪山", "原味", "豆浆"], "2": ["QIVA", "香皂"]}


def _half_up(x, places=4):
    # A double is rounded from its shortest printed form, as Spark rounds doubles.
    x = Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_weights_match_plain_python(spark, sf001):
    words = _words(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/products.parquet").collect()
    by_id = {}
    for r in rows:
        if r.channel_id is None:
            continue
        title, channel = by_id.get(r.id, (None, r.channel_id))
        if r.content_name is not None and (title is None or r.content_name < title):
            title = r.content_name
        by_id[r.id] = (title, min(channel, r.channel_id))
    cleaned_of = {}
    clean_rows = spark.createDataFrame([(i, t) for i, (t, _) in by_id.items()], "id string, content_name string")
    from shoplens.operators import terms as T
    for r in T.clean_titles(clean_rows).collect():
        cleaned_of[r.id] = r.clean
    n = len(by_id)
    holders = defaultdict(set)
    size = Counter(ch for _, ch in by_id.values())
    for pid, (title, ch) in by_id.items():
        for term in segment(cleaned_of.get(pid, ""), words) if pid in cleaned_of else []:
            holders[(ch, term)].add(pid)
    m = Counter()
    for (ch, term), ids in holders.items():
        m[term] += len(ids)
    want = {}
    for (ch, term), ids in holders.items():
        c = len(ids)
        idf = _half_up(math.log(max(1, n // (1 + m[term]))))
        p = _half_up(Decimal(c) / Decimal(size[ch]))
        want[(ch, term)] = (c, _half_up(p * (idf + c)))
    got = {(r.channelid, r.tag): (r.channelandtagcount, r.i) for r in P.category_term_weights(spark, sf001).collect()}
    assert got == want


def test_title_term_counts_match_plain_python(spark, sf001):
    words = _words(spark, sf001)
    cleaned = [r.clean for r in P.title_cleaning(spark, sf001).collect()]
    want = Counter(t for c in cleaned for t in segment(c, words))
    rows = P.title_term_counts(spark, sf001).collect()
    assert {r.term: r.n for r in rows} == dict(want)
    assert [(-r.n, r.term) for r in rows] == sorted((-r.n, r.term) for r in rows)


def test_forced_splits_come_before_the_dictionary(spark):
    products = spark.createDataFrame([("a", "家庭装苏打水"), ("b", "原味苏打水abc"), ("c", "苏打"), ("d", None), ("e", "")],
                                     "id string, content_name string")
    words = spark.createDataFrame([("家庭装",), ("苏打水",), ("苏打",), ("原味",)], "term string")
    splits = spark.createDataFrame([(["家庭", "装"],), (["苏打", "水"],), (["原味", "苏打水"],)], "pieces array<string>")
    got = {r.id: r.terms for r in T.segment_titles_with_splits(products, words, splits).collect()}
    assert got == {"a": ["家庭", "装", "苏打", "水"], "b": ["原味", "苏打水", "abc"], "c": ["苏打"], "e": []}
    plain = {r.id: r.terms for r in T.segment_titles_with_splits(products, words, splits.limit(0)).collect()}
    assert plain == {r.id: r.terms for r in T.segment_titles(products, words).collect()}


def test_texts_get_the_category_that_weighs_most(spark):
    texts = spark.createDataFrame([("苏打 牛奶", 1), ("牛奶", 2), ("xyz", 3)], "k string, n int")
    words = spark.createDataFrame([("苏打",), ("牛奶",)], "term string")
    weights = spark.createDataFrame([("c2", "苏打", 1.5), ("c1", "牛奶", 1.0), ("c2", "牛奶", 1.0)], "channelid string, tag string, i double")
    got = {r.n: (r.channel_id, r.score) for r in T.tag_texts(texts, words, weights, "k").collect()}
    assert got == {1: ("c2", 2.5), 2: ("c1", 1.0), 3: (None, None)}


def test_trie_scan_and_substring_join_agree(spark, sf001):
    words = spark.read.parquet(f"{sf001}/title_words.parquet")
    # invented titles: overlapping terms, full-width and accented letters, rare ideographs, an empty text
    odd = spark.createDataFrame([("原味豆浆ＡＢc溪山原",), ("éa々豆浆",), ("",), ("𠀀豆𠀀浆",)], "clean string")
    texts = P.title_cleaning(spark, sf001).select("clean").union(odd)
    scanned = {r.clean: r.terms for r in T.segment_texts(texts, words).collect()}
    assert scanned == {r.clean: r.terms for r in T.join_segments(texts, words).collect()}
    plan = T.segment_titles(spark.read.parquet(f"{sf001}/products.parquet"), words)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_trie_takes_the_longest_term():
    trie = T.build_trie(["ab", "abcd", "c", "de"])
    assert T.scan_run("xabcdeabcab", trie) == ["x", "abcd", "e", "ab", "c", "ab"]
    assert T.scan_run("", trie) == [] and T.scan_run("zz", {}) == ["zz"]
