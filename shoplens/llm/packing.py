"""Packing of tokenised documents into sequences of a fixed length.

The packing problem is solved on the histogram of piece lengths alone, which
has at most one entry per length whatever the number of documents.  A
configuration linear program over it asks how often to use each pattern (a
multiset of lengths that fits one sequence).  Multiplicative weights solve it:
a knapsack dynamic program prices the best pattern under the current weights.
The solution is rounded down, and what is left goes to the tightest open
sequence.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import BATCH_BYTES, number_within, settle
from shoplens.session import ship_code

#: Words whose ids a generation of a worker's store keeps (about 200 bytes each).
KEPT_WORDS = 600_000
Pattern = tuple[tuple[int, int], ...]


class WordTokenizer:
    """Token ids of texts under a tokenizer that ignores case and drops white space.

    The ids of words are kept in two generations, so that frequent words
    outlast a full store and are tokenised once in a worker process.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self._tokenizer, self._ids, self._older = Tokenizer.from_str(definition), {}, {}
        # whether a full stop or comma after letters is always a token of its own
        self._marks = {m: self._encode([m])[0] for m in (b".", b",")
                       if self._encode([b"ab" + m, b"the" + m]) == [x + self._encode([m])[0] for x in self._encode([b"ab", b"the"])]}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        coded = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False) if words else []
        return [np.array(c.ids, dtype="<u4").tobytes() for c in coded]

    def _learn(self, words: set[bytes]) -> None:
        ids, older = self._ids, self._older
        missing, marked = [], []
        for word in words:
            if word in older:
                ids[word] = older[word]
            elif word[-1:] in self._marks and word[:-1].isalpha():
                marked.append(word)
            else:
                missing.append(word)
        stems = {w[:-1] for w in marked}.difference(missing)
        ids.update((w, older[w]) for w in stems if w in older)
        missing += [w for w in stems if w not in ids]
        ids.update(zip(missing, self._encode(missing)))
        ids.update((w, ids[w[:-1]] + self._marks[w[-1:]]) for w in marked)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        for text in texts:
            words = (text or "").encode().lower().split()
            if new := {w for w in words if w not in self._ids}:
                if len(self._ids) + len(new) > KEPT_WORDS:
                    self._ids, self._older, new = {}, self._ids, set(words)
                self._learn(new)
            yield b"".join(map(self._ids.__getitem__, words))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from one task to the next."""
    return WordTokenizer(definition)


def tokenize_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, followed by ``end_id``, into pieces of at most ``max_tokens``.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that ignores case
    and white space, of which the latter always parts tokens.  Returns doc_id, piece int, start long, length
    int and token_ids binary (little-endian unsigned 32-bit).  Every document
    gives at least one piece: null and empty texts have the end id alone.
    """
    spark = docs.sparkSession
    ship_code(spark)
    definition = spark.sparkContext.broadcast(tokenizer)
    kind = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                      ("token_ids", pa.binary())])
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, rows, held = worker_tokenizer(definition.value), [], 0
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), coder.encode(texts)):
                ids += end
                rows += [(doc_id, i // step, i // 4, min(step, len(ids) - i) // 4, ids[i:i + step])
                         for i in range(0, len(ids), step)]
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length int, token_ids binary")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, most: np.ndarray, capacity: int) -> Counter:
    """The pattern of the highest total price that fits ``capacity``, by the knapsack recurrence.

    A length that the recurrence uses more often than there are pieces (``most``) is cut back to them.
    """
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        k = np.searchsorted(lengths, room, side="right")
        worth = best[room - lengths[:k]] + prices[:k]
        i = int(worth.argmax())
        if worth[i] > best[room - 1]:
            best[room], last[room] = worth[i], i
        else:
            best[room] = best[room - 1]
    used, room = Counter(), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            used[int(last[room])] += 1
            room -= int(lengths[last[room]])
    return Counter({i: min(n, int(most[i])) for i, n in used.items()})


def _fractional(lengths: np.ndarray, demand: np.ndarray, capacity: int, steps: int, rate: float) -> dict[Pattern, float]:
    """Weights of patterns from ``steps`` rounds of multiplicative weights on the covering program."""
    prices, chosen = lengths / capacity, defaultdict(float)
    for _ in range(steps):
        pattern = best_pattern(lengths, prices, demand, capacity)
        at, n = np.array(list(pattern)), np.array(list(pattern.values()))
        uses = rate * (demand[at] / n).min()
        chosen[tuple(sorted((int(i), int(k)) for i, k in pattern.items()))] += uses
        prices[at] *= np.exp(-uses * n / demand[at])
    return chosen


def _tightest_fit(left: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Pack by putting each length, longest first, into the open sequences with the least room for it."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                each = min(capacity // length, count)
                full, rest = divmod(count, each)
                open_by_room[capacity - each * length][((length, each),)] += full
                if rest:
                    open_by_room[capacity - rest * length][((length, rest),)] += 1
                break
            pattern, n = open_by_room[room].popitem()
            each = min(room // length, count)
            took = min(n, count // each)
            if n > took:
                open_by_room[room][pattern] = n - took
            elif not open_by_room[room]:
                del open_by_room[room]
            open_by_room[room - each * length][(*pattern, (length, each))] += took
            count -= took * each
    done: Counter = Counter()
    for patterns in open_by_room.values():
        for pattern, n in patterns.items():
            done[tuple(sorted(pattern, reverse=True))] += n
    return done


def plan_patterns(histogram: dict[int, int], capacity: int, steps: int = 150, rate: float = 0.5,
                  held_back: float = 0.25) -> dict[Pattern, int]:
    """How many sequences to fill by each pattern of (length, pieces), so that every piece has a place.

    ``histogram`` has the number of pieces of each length from 1 to
    ``capacity``.  The share ``held_back`` of each length is left to the last
    step, which needs short pieces to fill the gaps beside long ones.
    """
    left = {length: n for length, n in histogram.items() if n}
    spare = {length: int(held_back * n) for length, n in left.items()}
    plan: Counter = Counter()
    while left:
        lengths = np.array(sorted(left))
        demand, kept = (np.array([of[int(x)] for x in lengths]) for of in (left, spare))
        chosen = _fractional(lengths, demand, capacity, steps, rate)
        volume = sum(x * sum(n * int(lengths[i]) for i, n in p) for p, x in chosen.items())
        scale = float((lengths * demand).sum()) / volume
        before = int(demand.sum())
        for pattern, x in sorted(chosen.items(), key=lambda e: (-e[1], e[0])):
            waste = capacity - sum(n * int(lengths[i]) for i, n in pattern)
            uses = min(int(x * scale), *(int(demand[i] - kept[i]) // n for i, n in pattern))
            if uses > 0 and not waste:
                plan[tuple(sorted(((int(lengths[i]), n) for i, n in pattern), reverse=True))] += uses
                for i, n in pattern:
                    demand[i] -= uses * n
        left = {int(x): int(n) for x, n in zip(lengths, demand) if n}
        if demand.sum() > 0.7 * before:
            break
    return dict(plan + Counter(_tightest_fit(left, capacity)))


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` as the plan needs.

    Adds sequence_id long and offset long: a sequence's pieces follow each
    other without gaps from 0.  Lengths must be from 1 to ``capacity``.  Pieces
    of the same length are interchangeable: they are numbered, and the plan
    says which numbers go to which sequence and offset.  All columns are kept
    (existing ones named sequence_id or offset are replaced); whole rows are
    written once and shuffled once.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = settle(pieces.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                                F.col(length).cast("int").alias("size"))
                  .withColumn("at", F.monotonically_increasing_id()), "pieces")
    histogram = {r["size"]: r["count"] for r in held.groupBy("size").count().collect()}
    if bad := [x for x in histogram if x is None or not 0 < x <= capacity]:
        raise ValueError(f"lengths outside 1 to {capacity}: {bad[:5]}")
    places, first, taken = [], 0, Counter()
    for pattern, uses in sorted(plan_patterns(histogram, capacity).items(), reverse=True):
        offset = 0
        for size, n in pattern:
            places.append((size, taken[size], taken[size] + n * uses, uses, first, offset))
            taken[size] += n * uses
            offset += n * size
        first += uses
    # at most one row for each length of each pattern, however many pieces there are
    plan = spark.createDataFrame(places, "size int, low long, high long, uses long, first long, base long")
    ranked, turn = number_within(held.select("at", "size"), ["size"], "at"), F.col("rank") - F.col("low")
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= low and rank < high").select(
        "at", (F.col("first") + turn % F.col("uses")).alias("sequence_id"),
        (F.col("base") + F.col("size") * F.floor(turn / F.col("uses"))).cast("long").alias("offset"))
    return held.join(placed, "at").select("row.*", "sequence_id", "offset")
