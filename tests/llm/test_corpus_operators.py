"""Corpus operators against brute-force versions and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (language, main_text, packing, quality_model, quality_rules, sharding, simhash,
                          surrogates, templates)
from shoplens.llm.queries import read_tokenizer

LONG = " ".join(f"word{i % 700} and{i}" for i in range(4000))
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in the old garden near our house".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated, very long and near-equal texts, null and repeated ids, and a column with a clashing name."""
    text = " ".join(WORDS * 4)
    rows = [(1, text), (2, text), (2, text), (3, text + " today"), (4, None), (5, ""), (None, "Only one."), (6, LONG), (7, "ÉTÉ ñandú 世界 🙂")]
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def test_bit_planes_count_like_single_bits():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 64, (5000, 6))
    values = np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), axis=1)
    for radius in (0, 1, 3, 4, 5):
        assert (simhash.within(values, radius) == (np.bitwise_count(values) <= radius)).all()


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    prints = [r["fingerprint"] % 2 ** 64 for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, j in product(range(len(rows)), repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
    for i, r in enumerate(rows):
        ids = [s["doc_id"] for j, s in enumerate(rows) if group[j] == group[i] and s["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    definition = read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(packing.tokenize_pieces(odd_docs, definition, 256), 256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], np.frombuffer(r["token_ids"], dtype="<u4").tolist()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    for r in odd_docs.where("doc_id != 2").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        assert [i for _, part in sorted(texts[r["doc_id"]]) for i in part] == ids
    assert packing.pack(packing.tokenize_pieces(no_docs, definition)).count() == 0


def test_packing_plan_covers_the_histogram():
    histogram = {700: 90, 500: 100, 300: 80, 124: 70, 1: 3, 2048: 2}
    plan = packing.plan_patterns(histogram, 2048)
    used = Counter()
    for pattern, n in plan.items():
        assert sum(size * k for size, k in pattern) <= 2048
        used.update({size: k * n for size, k in pattern})
    assert used == histogram and sum(plan.values()) <= math.ceil(sum(k * n for k, n in histogram.items()) / 2048) + 2


def test_rules_measure_and_judge(spark, odd_docs, no_docs):
    junk = "a### " * 3 + " ".join(f"w{i}###" for i in range(30))
    docs = spark.createDataFrame([(1, " ".join(WORDS)), (2, junk), (3, None), (4, "same line here\n" * 8)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (got[2]["n_symbols"], got[4]["n_dup_lines"], got[4]["n_repeat_words"], got[3]["n_words"]) == (99, 7, 24, 0)
    assert quality_rules.apply_quality_rules(odd_docs).count() == 9 and quality_rules.apply_quality_rules(no_docs).count() == 0


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.createDataFrame([([*x],) for x in product(range(4), repeat=3)], "axes array<int>")
    path = cells.withColumn("at", sharding.hilbert_index(F.col("axes"), 3, 2)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(a["axes"], b["axes"])) == 1 for a, b in zip(path, path[1:]))


def test_shards_differ_by_one_row(odd_docs, no_docs):
    dimensions = {"source": F.col("source"), "bytes": F.octet_length("text")}
    slots = defaultdict(list)
    for r in sharding.assign_shards(odd_docs, dimensions, 4).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs, dimensions, 4).count() == 0


def test_longest_phrases_of_the_automaton():
    model = language.LanguageModel({"a": "abcabd", "b": "xyz xyz"})
    text = "abdabcabx"  # a: abd|abcab|x
    assert model.phrases([text])[0][0] / model.bits[0] == 3
    assert model.predict(["xyz", "abc"])[0][0] == "b"


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd_docs, odd_docs).collect()}
    assert found[1] == "en" and found[4] == found[5] == "und"
    assert language.identify_language(odd_docs, no_docs).where("lang_pred = 'und'").count() == 9


def test_main_text_of_marked_pages(spark):
    body = " ".join(WORDS)
    page = (f"<html><head><title>T</title></head><body><nav><a href='/'>Home page</a></nav><div class='ad'>Buy this now</div><article><h1>Birds &amp; dogs</h1>"
            f"<p>{body}<br>end</p><aside>More</aside><p>Last\n words.</p></article><footer>All rights</footer></body></html>")
    pages = spark.createDataFrame([(i, "u", page) for i in range(40)] + [(90, None, None), (91, "u", ""), (92, "u", "<p><")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got[3] == f"Birds & dogs\n\n{body} end\n\nLast words." and got[90] == got[91] == ""


def test_quality_model_on_held_out_texts():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, 20)) for _ in range(150)] + [" ".join(w + "$$$" for w in rng.choice(WORDS, 20)) for _ in range(150)]
    good = [1] * 150 + [0] * 150
    model = quality_model.fit_quality_model(texts[::2], good[::2])
    scores = model.score(np.array([model.features(t) for t in texts[1::2]]))
    assert ((scores >= 0.5) == good[1::2]).mean() > 0.95
    assert 0 <= model.score(model.features(None)[None])[0] <= 1


def test_surrogates_keep_identity_and_form(spark):
    # made-up people, addresses and numbers
    text = "Write to ann.lee@site.org or ANN.LEE@SITE.ORG, call +1 (136) 555-7479. Frau Anna Berg met Herr Berg at 10.20.30.40, card 4000123412341234."
    docs = spark.createDataFrame([(1, text), (2, "ann.lee@site.org"), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    mail = got[2]
    assert mail in got[1] and mail.upper() in got[1] and got[3] is None and got[4] == ""
    assert not any(x in got[1] for x in ("ann.lee", "555-7479", "Berg", "10.20.30.40", "4000123412341234"))
    numbers = spark.range(10, 99).select(F.concat(F.lit("0.0.0."), F.col("id").cast("string")).alias("value"))
    made = surrogates.build_surrogates(numbers, "key")
    assert made.select("surrogate").distinct().count() == 89 and made.join(numbers.withColumnRenamed("value", "surrogate"), "surrogate").count() == 0


def test_reworded_questions_are_found(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "In the shop Anna bought 12 apples for 3 dollars each and gave Peter 4 of the 12 apples today"), (2, "short"), (3, None)], "item_id long, text string")
    other = "So in the shop Clara bought 20 apples for 7 euros each, and gave Karl 9 of the {} apples today ok"
    docs = spark.createDataFrame([(1, other.format(20)), (2, other.format(21)), (3, "the shop is old"), (4, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["reworded"]) for r in templates.find_contamination(docs, items).collect()] == [(1, True)]
    assert templates.drop_contaminated(odd_docs, items).count() == 9 and templates.find_contamination(no_docs, items).count() == 0


def test_edited_and_partial_items_are_found(spark):
    # a made-up item of 59 words
    words = [f"{a}{b}" for a in ("ba", "de", "fi", "go", "ka", "le") for b in ("m", "n", "r", "s", "t", "x", "z", "lo", "mi", "pu")][:59]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "The old farm sold 1,000 eggs to the small shop near the river")], "item_id long, text string")
    texts = [" ".join([*words[:20], "and", *words[20:40], "also", *words[40:]]), " ".join(words[10:32]), " ".join(words[10:22]),
             "The old farm sold 500 eggs to the small shop near the river", "The old farm sold 1,000 eggs to the small shop near the river"]
    found = templates.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found.collect()} == {(0, 1, False), (1, 1, False), (3, 2, True), (4, 2, False)}


def test_leaks_are_dropped_beside_any_columns(spark):
    text = " ".join(WORDS)
    docs = spark.createDataFrame([(1, text, "a"), (2, "Something else", "b"), (3, None, None)], "doc_id long, text string, text_key string")
    kept = templates.drop_contaminated(docs, docs.where("doc_id = 1").select(F.col("doc_id").alias("item_id"), "text"))
    assert sorted(map(tuple, kept.collect())) == [(2, "Something else", "b"), (3, None, None)] and kept.columns == docs.columns


def test_wrappers_of_the_article_are_kept():
    body = " ".join(WORDS)
    weights = dict.fromkeys(("h1", "/h1", "p", "/p"), -0.1)
    inner = f"<div class='comments'>Nice</div><h1>Birds</h1><p>{body}</p>"
    for page in (f"<body class='right-sidebar nav-below-header sidebar'><article class='post has-comments comments'>{inner}</article></body>",
                 f"<body><p>Shop</p><form id=all><nav>Home</nav>{inner}</form></body>",
                 f"<div class='widget'><main>{inner}</main></div>", f"<div class='no-sidebar'>{inner}</div>"):
        assert main_text.main_text(page, weights) == f"Birds\n\n{body}", page
    assert main_text.main_text(f"<h1>Birds</h1><p>Short text here now.</p><div id='comments'><p>{body}</p></div>", weights) == "Birds\n\nShort text here now."


def test_later_mentions_get_the_same_stand_in(spark):
    # made-up people
    text = "Mr. John Smith called. John Smith said so, and Smith left; John's Smithy stays. Herr Dr. Weber met Prof. Ada Stone. Stone and Weber agreed."
    docs = spark.createDataFrame([(1, text), (2, "Smith and a@b.org")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    words = got[1]["text"].replace(".", "").replace(",", "").replace("'s", "").split()
    given, surname, weber, stone = words[1], words[2], words[16], words[20]
    assert got[1]["text"] == (f"Mr. {given} {surname} called. {given} {surname} said so, and {surname} left; {given}'s Smithy stays. "
                              f"Herr Dr. {weber} met Prof. {words[19]} {stone}. {stone} and {weber} agreed.")
    assert not {"John", "Smith", "Weber", "Stone"} & {given, surname, weber, stone} and got[1]["n_replaced"] == 8
    assert got[2]["text"].startswith("Smith and ") and got[2]["n_replaced"] == 1


def test_whole_names_are_replaced_and_people_stay_one(spark):
    # made-up people
    texts = ["Mr. John Peter Smith came.", "Mr. McDonald came.", "Mr. Jean-Luc Picard and Mrs. O'Neill came.", "Frau Anna Berg came. Dr. Anna Berg left.",
             "Herr von Trapp met Mr. J. Weber and Mrs. SMITH.", "Mr. Kurt Weber's dog"]
    got = [r["text"] for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    for part in "John Peter Smith Mc Donald Jean Luc Picard Neill Anna Berg Trapp Weber SMITH Kurt".split():
        assert not any(part in text.replace(".", " ").split() for text in got), (part, got)
    assert len(got[0].split()) == 5 and "-" in got[2] and got[4].startswith("Herr von ") and got[5].endswith("'s dog")
    frau, doctor = got[3].split(" came. ")
    assert frau.removeprefix("Frau ") == doctor.removeprefix("Dr. ").removesuffix(" left.")
    women = {n for (_, gender), own in surrogates.GIVEN.items() if gender == "female" for n in own}
    assert frau.split()[1] in women or frau.split()[1].endswith("na")
    smith = got[0].split()[3]
    assert smith.upper() in got[4]


def test_spellings_of_a_number_share_a_stand_in(spark):
    # made-up numbers; the card number has a valid check digit
    text = "+1 (136) 555-7479|136-555-7479|+11365557479|4000 1234 1234 1234|4000123412341234|078-05-1120"
    docs = spark.createDataFrame([(i, text) for i in range(30)] + [(99, None)], "doc_id int, text string")
    rows = surrogates.replace_personal_data(docs, "key").where("doc_id < 99").collect()
    assert len(rows) == 30 and len({r["text"] for r in rows}) == 1 and rows[0]["n_replaced"] == 6
    new = rows[0]["text"].split("|")
    digits = ["".join(filter(str.isdigit, x)) for x in new]
    assert digits[0] == "1" + digits[1] == digits[2] and digits[3] == digits[4] and new[0].startswith("+1 (") and new[3][4] == " "
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits[3])))
    assert luhn % 10 == 0 and not set(new) & set(text.split("|"))


def test_short_and_wordless_items_are_found(spark):
    # made-up items: a short question, one of two words, and one of names and numbers alone
    items = spark.createDataFrame([(1, "How many legs has a garden spider?"), (2, "Say 7"), (3, "1 2 3 5 8 13 21 34 55 89")], "item_id long, text string")
    texts = ["He asked: how many legs has a garden spider? Eight.", "Say 7", "They say 7 is lucky", "so 1 2 3 5 8 13 21 34 55 89 go on", "1 2 3 4 5 6 7 8 9 10 11", "how many legs has a table", None, ""]
    found = templates.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 2), (3, 3)}


def test_equal_texts_share_a_shard(spark):
    # texts in groups of 1 to 5 copies, whose copies differ in source
    rows = [(i, f"text {g}", f"https://site-{(i * 7) % 50:02}.org") for i, g in enumerate(g for g in range(300) for _ in range(1 + g % 5 * (g % 3 == 0)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    placed = sharding.assign_shards(docs, {"source": F.col("source"), "bytes": F.octet_length("text")}, 8).join(docs.select("doc_id", "text"), "doc_id").collect()
    sizes, homes, slots = Counter(r["shard"] for r in placed), defaultdict(set), defaultdict(list)
    for r in placed:
        homes[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 7
    assert len({r["source"] for r in placed}) == 50
