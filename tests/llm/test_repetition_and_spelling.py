"""Periodic runs, spelling variants and repeated passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import repeats, repetition, spelling
from shoplens.llm.queries import repetition_digests

SCHEMA = "doc_id long, text string, lang string, n string, word string, block string"


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of at least four periods and six words, by trying every period at every place."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p) and j > i:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(200)]
    shared, texts = " ".join(rng.choices(words, k=40)), []
    for i in range(n):
        kind = i % 6
        if kind == 1:
            text = rng.choice(texts)  # a copy
        elif kind == 2:
            parts = rng.choice(texts).split() or ["x"]
            parts[rng.randrange(len(parts))] = "new"  # a near copy
            text = " ".join(parts)
        elif kind == 3:
            text = " ".join(rng.choices(words, k=20)) + " " + shared + " " + " ".join(rng.choices(words, k=9))
        elif kind == 4:
            text = " ".join(rng.choices(words, k=5) * 7) + "-" * rng.randint(50, 400)
        else:
            text = " ".join(rng.choices(words, k=rng.randint(0, 200)))
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, periodic, null, empty and long texts, null and repeated ids, clashing columns."""
    texts = made_up_texts(1, 120)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (None, texts[0]), (2003, " ".join(texts)), (2004, "🙂 世界 " * 60), (5, "once"), (5, "twice")]
    return spark.createDataFrame([(i, t, "en", "a", "b", "c") for i, t in rows], SCHEMA).repartition(3)


def test_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(0, 60))]
            if words and rng.random() < 0.5:
                a, p = rng.randrange(len(words)), rng.randint(1, 9)
                words = [w if i < a else words[a + (i - a) % min(p, len(words) - a)] for i, w in enumerate(words)]
            texts.append(words)
        flat = np.array([w for t in texts for w in t], dtype=np.int64)
        filled = [t for t in texts if t]
        runs = repetition.find_runs(flat, np.repeat(np.arange(len(filled)), [len(t) for t in filled]))
        starts = np.cumsum([0, *map(len, filled)])
        assert [tuple(r) for r in runs.tolist()] == [(s + at, n, p) for t, at in zip(filled, starts) for s, n, p in brute_runs(t)]


def test_collapsed_texts_keep_one_period(docs):
    rows = repetition.collapse_runs(docs).collect()
    given = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert len(rows) == sum(given.values())
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] not in (None, 5)}
    for (doc_id, text), _ in given.items():
        if doc_id in by_id:
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = brute_runs(words)
            repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
            got = by_id[doc_id]
            assert (got["n_words"], [tuple(r) for r in got["runs"]]) == (len(words), runs)
            assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    digests = repetition_digests(docs)
    assert digests.where("n_runs = 0 and start is not null or n_runs > 0 and exponent_milli < 4000").count() == 0
    assert repetition.collapse_runs(docs.where("false")).count() == 0


def brute_forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) <= 1 and one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return found


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_match_brute_force(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("abcé") for _ in range(90))
    stems = ["garden", "gärten", "aaaaa", "aaaaaa", long, long[:33], long[:32], *("".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(60))]
    counts = Counter()
    for stem in stems:
        counts[stem] += rng.randint(3, 400)
        for _ in range(6):
            i = rng.randrange(len(stem))
            counts[stem[:i] + rng.choice(["", "x", "é" + stem[i]]) + stem[i + 1:]] += rng.randint(3, 50)
    counts = {w: n for w, n in counts.items() if len(w) >= 5}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_forms(words).collect()}
    assert got == brute_forms(counts)
    assert spelling.spelling_forms(words.where("false")).count() == 0


def test_near_words_are_paired_once(spark):
    # made up: alike forwards and backwards, and d and g differ by as much as small numbers do
    words = spark.createDataFrame([("ddddde", 8), ("dddddg", 3)], "word string, n long")
    assert sorted(map(tuple, spelling.near_words(words).collect())) == [("ddddde", "dddddg"), ("dddddg", "ddddde")]


def test_words_are_counted_in_whole_texts(docs):
    want = Counter()
    for r in docs.collect():
        want.update(re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""))
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert spelling.latin_words("ÉTÉ Straße x1y 世界 ÷") == ["ÉtÉ", "straße", "x", "y", "÷"]


def brute_removal(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        found[doc_id] = (len(data), int((np.diff(gone, prepend=False) & gone).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return found


@pytest.mark.parametrize("crowd", [2000, 2])
def test_repeats_match_brute_force(docs, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    single = docs.where("doc_id != 5")
    got = {r["doc_id"]: (r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in repeats.remove_repeats(single).collect()}
    assert got == brute_removal([(r["doc_id"], r["text"]) for r in single.collect()], 100)


def test_repeats_in_odd_rows(docs):
    rows = repeats.remove_repeats(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    # the text without an id comes last, so it is the copy
    none = next(r for r in rows if r["doc_id"] is None)
    assert none["n_bytes"] < 100 or not none["kept"]
    assert repeats.remove_repeats(docs.where("false")).count() == 0
    assert repeats.remove_repeats(docs.where("text is null")).where("n_bytes = 0 and size(removed) = 0").count() == 1


def test_run_length_index_finds_longest_matches():
    rng = random.Random(5)
    for _ in range(60):
        held = [bytes(rng.choices(b"ab", k=rng.randint(1, 30))) for _ in range(3)]
        asked = bytes(rng.choices(b"abc", k=25))
        index = repeats.RunLengthIndex(np.frombuffer(b"".join(held), np.uint8), np.array([len(h) for h in held]), np.zeros(3, np.int64))
        got = {int(at[0]): int(n[0]) for lane, at, n in index.matches(np.frombuffer(asked, np.uint8), np.array([25]), np.zeros(1, np.int64)) if len(lane)}
        assert got == {i: max(n for n in range(26 - i) if any(asked[i:i + n] in h for h in held)) for i in range(25)}
