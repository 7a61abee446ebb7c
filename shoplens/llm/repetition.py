"""Periodic runs of words: stretches that repeat the same words over and over, and texts without the repeats.

Equality of two places in a text is answered by a difference cover: only
suffixes at the covered places are sorted.  Two places reach a pair of covered
ones after a few words, from where a range minimum over the sorted suffixes
tells how far they agree.  Candidates lie on a grid for each period that gets
coarser as the period grows, so a text of n words has about n log n of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ship_code

#: Every difference modulo SPAN is the difference of two members of COVER.
SPAN, COVER = 7, (0, 1, 3)
#: Words that one call works on together; a longer text is taken alone.
TOGETHER = 400_000


class Agreement:
    """How many words agree from any two places of the same text on."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        """``words`` are ids from 0; ``text`` numbers the text of each word, ascending."""
        n = len(words)
        self.words = np.concatenate([words, np.arange(-1, -2 * SPAN - 1, -1)])
        self._shift = np.array([next(a for a in COVER if (a + d) % SPAN in COVER) for d in range(SPAN)])
        self._slot = np.full(SPAN, -1)
        self._slot[list(COVER)] = range(len(COVER))
        blocks = n // SPAN + 1
        places = (np.arange(blocks)[:, None] * SPAN + COVER).ravel()
        self._rank, levels = self._sort(places, text)
        order = np.empty(len(places), dtype=np.int64)
        order[self._rank] = np.arange(len(places))
        self._least = self._minima(self._neighbours(order, levels, places))

    def _sort(self, places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ranks of the covered suffixes, and those by their first 1, 2, 4, ... blocks of SPAN words."""
        bits = int(self.words.max(initial=0) + 2 * SPAN + 1).bit_length()
        keys, held = [], 63 // bits
        for at in range(0, SPAN, held):
            key = np.zeros(len(places), dtype=np.int64)
            for k in range(at, min(at + held, SPAN)):
                key = key << bits | self.words[np.minimum(places + k, len(self.words) - 1)] + 2 * SPAN
            keys.append(key)
        if len(text):
            keys.insert(0, text[np.minimum(places, len(text) - 1)])
        order = np.lexsort(keys[::-1])
        rank, tied = group_ranks(order, [k[order] for k in keys], np.zeros(len(order), dtype=np.int64))
        levels, step = [rank], len(COVER)
        while len(tied):
            after = np.where(tied + step < len(rank), rank[np.minimum(tied + step, len(rank) - 1)], -1)
            order = np.lexsort([after, rank[tied]])
            tied, after = tied[order], after[order]
            now = rank.copy()
            now[tied], still = group_ranks(np.arange(len(tied)), [rank[tied], after], rank[tied])
            rank, tied, step = now, tied[still], 2 * step
            levels.append(rank)
        return rank, levels

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Words that each sorted suffix shares with the one before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            inside = np.maximum(a, b) < len(order)
            same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        done = (a - order[:-1]) // len(COVER) * SPAN
        return done + self._ahead(places[order[:-1]] + done, places[order[1:]] + done, np.full(len(a), SPAN))

    def _ahead(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from i and j on, up to ``most`` (less than SPAN + 1) of them."""
        n, found, going = len(self.words) - 1, np.zeros(len(i), dtype=np.int64), np.ones(len(i), dtype=bool)
        for k in range(SPAN):
            going &= (k < most) & (self.words[np.minimum(i + k, n)] == self.words[np.minimum(j + k, n)])
            found += going
        return found

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Row k has the least of 2 ** k values from each place on."""
        table = [values]
        while 2 << len(table) - 1 <= len(values):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from i and j (i < j, in the same text) on."""
        few = (self._shift[(j - i) % SPAN] - i) % SPAN
        found = self._ahead(i, j, few)
        on = np.flatnonzero(found == few)
        a, b = i[on] + few[on], j[on] + few[on]
        a, b = (self._rank[x // SPAN * len(COVER) + self._slot[x % SPAN]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            row = self._least[k]
            found[on[at]] += np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return found


def group_ranks(places: np.ndarray, keys: list[np.ndarray], base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of sorted rows, the same for equal keys, and the places that share theirs.

    A rank is the number of rows before its group; within rows that had the
    rank ``base`` before, it counts from there.
    """
    n = len(places)
    new = np.ones(n, dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys]) if n else False
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = base[1:] != base[:-1]
    offset = starts[group] - np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, dtype=np.int64)
    rank[places] = base + offset
    return rank, places[(np.diff(np.append(starts, n)) > 1)[group]] if n else places


def find_runs(words: np.ndarray, text: np.ndarray, exponent: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts laid end to end, by start and period.

    A run is a stretch with smallest period p, at least ``exponent`` (3 or
    more) periods and ``least`` words long, that goes on in neither direction.
    ``words`` has ids from 0, ``text`` the number of each word's text, ascending.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if not len(words):
        return none
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, len(words))
    longest = int(np.diff(np.append(0, ends)).max())
    firsts, periods = [], []
    for p in range(1, longest // exponent + 1):
        # a run agrees with itself p words on in at least (exponent - 1) * p places, so one lies on the grid
        hits = np.flatnonzero(words[:-p:2 * p] == words[p::2 * p])
        if len(hits):
            firsts.append(hits * (2 * p))
            periods.append(np.full(len(hits), p))
    if not firsts:
        return none
    i, p = np.concatenate(firsts), np.concatenate(periods)
    inside = text[i] == text[i + p]
    i, p = i[inside], p[inside]
    agree = Agreement(words, text)
    grid, need = 2 * p, np.maximum(least, exponent * p) - p
    ahead = np.minimum(agree(i, i + p), ends[text[i] - text[0]] - i - p)
    keep = ahead > need - grid
    i, p, ahead, grid, need = (x[keep] for x in (i, p, ahead, grid, need))
    # only the first place of the grid in each run goes on
    before = i - grid
    known = np.flatnonzero((before >= 0) & (text[np.maximum(before, 0)] == text[i]))
    first = np.ones(len(i), dtype=bool)
    first[known] = agree(before[known], before[known] + p[known]) < grid[known]
    i, p, ahead, grid, need = (x[first] for x in (i, p, ahead, grid, need))
    # the run starts where the agreement with i begins: found by halving
    low = np.maximum(i - grid + 1, np.append(0, ends)[text[i] - text[0]])
    high = i.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reach = agree(middle, middle + p) >= i - middle
        high, low = np.where(reach, middle, high), np.where(reach, low, np.minimum(middle + 1, high))
    size = i - low + ahead
    runs = np.column_stack([low, size + p, p])[size >= need]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    # multiples of the smallest period give the same stretch again
    if len(runs):
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapse(texts: list[bytes], exponent: int, least: int) -> tuple[list, list, list]:
    """Word counts, runs and texts without repeats."""
    split = [t.split() for t in texts]
    counts = np.array([len(s) for s in split], dtype=np.int64)
    ids: dict[bytes, int] = {}
    words = np.array([ids.setdefault(w, len(ids)) for s in split for w in s], dtype=np.int64)
    # texts without words have no place in the numbering
    number = np.cumsum(counts > 0) - 1
    runs = find_runs(words, np.repeat(number, counts), exponent, least)
    starts = np.cumsum(counts) - counts
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    drop = np.cumsum(drop) > 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    found, kept = [], []
    for k, s in enumerate(split):
        own = runs[bounds[k]:bounds[k + 1]] if len(s) else runs[:0]
        found.append([(int(a - starts[k]), int(b), int(c)) for a, b, c in own])
        if len(own):
            s = [w for w, out in zip(s, drop[starts[k]:starts[k] + len(s)].tolist()) if not out]
        kept.append(b" ".join(s).decode())
    return counts.tolist(), found, kept


def collapse_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Periodic runs of every text, and the text with one period left of each.

    Returns doc_id, n_words, runs (start, length and period in words, counted
    from 0, by start and period) and collapsed (the words left, joined by one
    space).  Words are parted by ASCII white space.  Null and empty texts have
    no words; repeated rows and null ids are kept as they are.  Columns other
    than doc_id and text are ignored.
    """
    ship_code(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), [(t or "").encode() for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, size = at + 1, len(texts[at])
                while end < len(texts) and size + len(texts[end]) <= 6 * TOGETHER:
                    size += len(texts[end])
                    end += 1
                counts, runs, kept = _collapse(texts[at:end], exponent, least)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, end - at), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                at = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        work, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
