"""Groups of spelling variants: words one letter apart, found by walking a trie that is held as a table.

All words form a trie of edges (node, letter, child), and their reversals a
second one.  States (word, node, letters ahead, edits) start halfway through a
word, where few words share a node, and move one level of the trie at a time
by a join.  The forward trie finds edits in the second half of a word, the
other one those in the first half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle
from shoplens.session import run_folder, ship_code

_LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Letters that a state walks at most; what follows them must agree as a whole, so long words need no more levels.
PIECE = 16
#: Nodes above this depth (in letters) have no edges in the table: no state starts there.
LEAST_DEPTH = 2
#: Different words that one task counts before it hands the counts on.
COUNTED_TOGETHER = 500_000


def latin_words(text: str | None) -> list[str]:
    """The runs of Latin letters (A-Z, a-z and À to ÿ) of a text, with A-Z in lower case."""
    # in Latin-1 each of these letters is one byte, and bytes lower only A-Z
    return _LETTERS.findall((text or "").encode("latin-1", "replace").lower().decode("latin-1"))


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n for all runs of Latin letters in the column ``text`` that are long and frequent enough.

    Only A-Z are lower-cased.  Null and empty texts have no words.
    """
    ship_code(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(latin_words(text.as_py()))
                if len(counts) > COUNTED_TOGETHER:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    found = docs.select("text").mapInArrow(work, "word string, n long").where(F.length("word") >= least_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counted(counts: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _nodes(word: str, start: int) -> list[int]:
    """A number for every beginning of a word, the empty one first."""
    node, found = start, [start]
    for letter in word:
        node = ((node ^ ord(letter)) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        node ^= node >> 29
        found.append(node)
    return found


def _level(depth: int) -> int:
    """The join that serves a depth of the trie: deep ones share PIECE joins, as no state walks further."""
    return depth if depth < 2 * PIECE else 2 * PIECE + depth % PIECE


def _parts(kind: str, word: str, number: int) -> Iterator[tuple]:
    """Rows (level, node, letters, next, word) of one word in both tries.

    ``edge``: next is the child.  ``start``: a state before its edit; next is the
    number of all that follows its letters.  ``end``: a place where a state with
    an edit may end; next is again the number of what follows.
    """
    size = len(word)
    # the tries start further apart than letters can differ, or they would share nodes
    for seed, way, half in ((1 << 32, word, size // 2), (2 << 32, word[::-1], size - size // 2)):
        nodes = _nodes(way, seed)
        if kind == "edge":
            for i in range(LEAST_DEPTH, size):
                yield _level(i), nodes[i], way[i], nodes[i + 1], number
            continue
        rest = _nodes(way[::-1], 0)[::-1]
        if kind == "end":
            for i in range(LEAST_DEPTH if size >= 2 * PIECE else size, size + 1):
                yield 0, nodes[i], "", rest[i], number
        else:
            cuts = [half, *(range(half // PIECE * PIECE + PIECE, size, PIECE) if size > 2 * PIECE else ()), size]
            for a, b in zip(cuts, cuts[1:]):
                yield _level(a), nodes[a], way[a:b], rest[b], number


def _table(words: DataFrame, kind: str) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, rows = batch.column(0).to_pylist(), []
            for number, word in zip(numbers, batch.column(1).to_pylist()):
                rows += _parts(kind, word, number)
                if len(rows) > 200_000:
                    yield _arrow(rows)
                    rows = []
            yield _arrow(rows)

    return words.select("id", "word").mapInArrow(work, "level int, node long, letters string, next long, id long")


def _arrow(rows: list[tuple]) -> pa.RecordBatch:
    level, node, letters, following, number = zip(*rows) if rows else ([],) * 5
    signed = [pa.array([x - (1 << 64) if x >> 63 else x for x in c], pa.int64()) for c in (node, following)]
    return pa.RecordBatch.from_arrays([pa.array(level, pa.int32()), signed[0], pa.array(letters, pa.string()), signed[1], pa.array(number, pa.int64())],
                                      ["level", "node", "letters", "next", "id"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct words of at least 2 * LEAST_DEPTH letters.
    """
    spark = words.sparkSession
    ship_code(spark)
    # a few megabytes of words are work for many tasks, so the number of parts is given
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = settle(words.select(F.xxhash64("word").alias("id"), "word").repartition(parts, "word"), "spelling-numbers")
    folder = run_folder(spark, "spelling-edges")
    edges = _table(numbered, "edge").select("level", "node", F.col("letters").alias("letter"), F.col("next").alias("child")).distinct()
    edges.write.partitionBy("level").parquet(folder)
    edges = spark.read.schema("node long, letter string, child long, level int").parquet(folder)
    starts = settle(_table(numbered, "start"), "spelling-starts").withColumn("edits", F.lit(0))
    levels = [r[0] for r in starts.select("level").distinct().collect()]
    deepest = max((r[0] for r in edges.select("level").distinct().collect()), default=-1)
    columns = ["id", "node", "letters", "next", "edits"]
    rest, first = F.expr("substring(letters, 2)"), F.expr("substring(letters, 1, 1)")
    moving, ended = None, []
    for level in range(min(levels, default=0), deepest + 1):
        if level in levels:
            begun = starts.where(F.col("level") == level).select(columns)
            moving = begun if moving is None else moving.union(begun)
        # leaving out the last of equal letters gives all words that leaving out any of them gives
        shorter = moving.where((F.col("edits") == 0) & (first != F.expr("substring(letters, 2, 1)"))).select(
            "id", "node", rest.alias("letters"), "next", F.lit(1).alias("edits"))
        here = moving.union(shorter)
        ended.append(here.where("letters = '' and edits = 1"))
        edge = edges.where(F.col("level") == level).drop("level")
        # of two words that differ in one letter, the one with the smaller letter finds the other
        step = (F.col("letter") == first) | ((F.col("edits") == 0) & (F.col("letter") > first))
        moved = here.where("letters != ''").join(edge, "node").where(step).select(
            "id", F.col("child").alias("node"), rest.alias("letters"), "next",
            F.when(F.col("letter") == first, F.col("edits")).otherwise(1).alias("edits")).where("letters != '' or edits = 1")
        moving = settle(moved, "spelling-states")
    if moving is None:
        return words.select("word", F.col("word").alias("near")).where("false")
    ended.append(moving.where("letters = '' and edits = 1"))
    done = ended[0]
    for more in ended[1:]:
        done = done.union(more)
    ends = _table(numbered, "end").select("node", "next", F.col("id").alias("other"))
    # whichever of two words finds the other, they are one pair
    pairs = done.join(ends, ["node", "next"]).select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()
    named = pairs.join(numbered, "id").join(numbered.select(F.col("id").alias("other"), F.col("word").alias("near")), "other").select("word", "near")
    # nodes are numbered by a hash, so the words themselves decide
    right = settle(named.where(F.levenshtein("word", "near", 1) == 1), "spelling-pairs")
    return right.union(right.select("near", "word"))


def spelling_forms(words: DataFrame, least_ratio: float = 2) -> DataFrame:
    """The usual spelling of every word of ``words`` (word and n, distinct words).

    Returns word, n, n_near (words one letter away), form (the most frequent of
    them, the first in code-point order among equals, if it is at least
    ``least_ratio`` times as frequent as the word; else null), form_n and root,
    which follows forms to the last one and is the word itself without a form.
    No words give no rows.
    """
    words = settle(words.select("word", "n"), "spelling-words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rare"), "near")).alias("best"))
    usual = -F.col("best.rare") >= least_ratio * F.col("n")
    formed = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rare")).alias("form_n")), "spelling-forms")
    # counts rise along the way, so ways are short; each round doubles the steps taken
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    going = True
    while going:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        going = bool(roots.where("moved").head(1))
        roots = roots.drop("moved")
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
