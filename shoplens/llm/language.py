"""Language identification by cross-parsing texts against labelled samples of each language.

A suffix automaton of a language's sample knows every string in it.  A text is
read in longest phrases that occur in the sample; the language whose sample
needs the fewest phrases, weighted by the information in a phrase's place, wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import ship_code

#: Symbols of the automata: 0 is any character that the samples lack, the last one is passed over.
SYMBOLS = 96
#: Characters of a text that are parsed in one lane; phrases end with it.
SEGMENT = 256
#: Characters parsed together.
TOGETHER = 4 << 20
_LETTER = re.compile(r"[^\W\d_]")


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of ``symbols``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = moves[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(moves)
                moves.append(dict(moves[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == old:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


def parse_table(moves: list[dict[int, int]]) -> np.ndarray:
    """The automaton as a flat table: entry state * SYMBOLS + symbol is twice the next state, plus 1 where a phrase ends."""
    table = np.empty((len(moves), SYMBOLS), dtype=np.int32)
    table[:] = [2 * moves[0].get(symbol, 0) + 1 for symbol in range(SYMBOLS)]
    for state, own in enumerate(moves):
        for symbol, to in own.items():
            table[state, symbol] = 2 * to
    table[:, -1] = 2 * np.arange(len(moves))
    return table.ravel()


class LanguageModel:
    """Parse tables of several languages over one alphabet."""

    def __init__(self, samples: dict[str, str]):
        letters, counts = np.unique(np.array([*"".join(samples.values()).lower()] or [" "]), return_counts=True)
        known = sorted(letters[np.argsort(-counts, kind="stable")][:SYMBOLS - 2])
        self.languages = sorted(samples)
        self.symbols = np.zeros(1 << 16, dtype=np.uint8)
        for at, letter in enumerate(known):
            if ord(letter) < 1 << 16:
                self.symbols[ord(letter)] = at + 1
        self.symbols[ord("0"):ord("9") + 1] = SYMBOLS - 1  # digits say nothing about a language
        coded = [self.encode(samples[x]) for x in self.languages]
        self.tables = [parse_table(suffix_automaton(c.tolist())) for c in coded]
        self.bits = [float(np.log2(max(2, len(c)))) for c in coded]

    def encode(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        return self.symbols[np.minimum(codes, (1 << 16) - 1)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases that each text needs in each language."""
        coded = [self.encode(t) for t in texts]
        lanes = np.array([-(-len(c) // SEGMENT) for c in coded], dtype=np.int64)
        grid = np.full(int(lanes.sum()) * SEGMENT, SYMBOLS - 1, dtype=np.uint8)
        for start, c in zip((np.cumsum(lanes) - lanes) * SEGMENT, coded):
            grid[start:start + len(c)] = c
        steps = np.ascontiguousarray(grid.reshape(-1, SEGMENT).T)
        owner = np.repeat(np.arange(len(texts)), lanes)
        needed = np.empty((len(texts), len(self.languages)))
        for k, (table, bits) in enumerate(zip(self.tables, self.bits)):
            state, ended = np.zeros(steps.shape[1], dtype=np.int32), np.ones(steps.shape[1], dtype=np.int32)
            for symbols in steps:
                state *= SYMBOLS
                state += symbols
                state = table[state]
                ended += state & 1
                state >>= 1
            needed[:, k] = np.bincount(owner, weights=ended, minlength=len(texts)) * bits
        return needed

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Each text's language, and by what share it needs fewer phrases than the next best."""
        if not texts:
            return []
        needed = self.phrases(texts)
        best = needed.argmin(axis=1)
        order = np.sort(needed, axis=1)
        score = 1 - order[:, 0] / order[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        return [(self.languages[i], float(x)) for i, x in zip(best, score)]


def sample_languages(labelled: DataFrame, documents: int = 150, characters: int = 300) -> dict[str, str]:
    """Text samples by language: ``characters`` from each of at most ``documents`` rows that a hash picks.

    Needs columns doc_id, text and lang; rows without text or language are left out.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "piece")
    rows = (labelled.where("lang is not null and text is not null")
            .select("lang", "doc_id", F.substring("text", 1, characters).alias("piece"))
            .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= documents).collect())
    return {lang: "\n".join(sorted({r["piece"] for r in rows if r["lang"] == lang})) for lang in {r["lang"] for r in rows}}


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every text in ``docs``, learned from a bounded sample of ``labelled`` (doc_id, text, lang).

    Returns doc_id, lang_pred string and score double (0 to 1).  Null texts
    and texts without a letter, and all texts if there are no labelled rows,
    are ``und`` with score 0.  Whole texts are parsed; ties go to the language
    that sorts first.
    """
    spark = docs.sparkSession
    ship_code(spark)
    samples = sample_languages(labelled)
    held = spark.sparkContext.broadcast(LanguageModel(samples)) if samples else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0), [("und", 0.0)] * batch.num_rows
            texts, rows, size = [], [], 0
            for at, value in enumerate(batch.column(1)):
                text = value.as_py()
                if held and text and _LETTER.search(text):
                    texts.append(text)
                    rows.append(at)
                    size += len(text)
                if texts and (size > TOGETHER or at + 1 == batch.num_rows):
                    for row, pair in zip(rows, held.value.predict(texts)):
                        found[row] = pair
                    texts, rows, size = [], [], 0
            if found:
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays([ids, pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
