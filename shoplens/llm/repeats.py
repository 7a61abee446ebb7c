"""Removal of long passages that occur before, in the same document or an earlier one.

Texts are laid into blocks of about a megabyte.  Each window of ``length``
bytes belongs to the smallest hash among the short strings in it, so equal
windows have equal keys and neighbouring windows mostly share one: a text
becomes a chain of pieces, and only pieces with equal keys have to meet.
Equal pieces are settled by their checksum.  Of pieces that differ, the
earlier ones are put into a run-length index (their Burrows-Wheeler transform
in runs, with the text position at both ends of each run) and the later ones
are streamed through it, which gives the longest match at every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from shoplens.llm.repetition import group_ranks
from shoplens.llm.tables import settle
from shoplens.session import ship_code

#: Bytes of the strings whose smallest hash is a window's key.
GRAM = 32
#: Bytes of text in a block; a longer text has one of its own.
BLOCK = 1 << 20
#: Bytes of text whose keys one task compares.
SLICE = 48 << 20
#: Different pieces with one key that are indexed; where there are more, each window is compared by itself.
CROWD = 2000
#: Bytes that one index holds at most, but for the pieces of one key.
INDEXED = 2 << 20

_rng = np.random.default_rng(7)
_LETTER = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ h >> np.uint64(33)


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def pieces(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, key and checksum of each piece of the texts that end at ``ends``."""
    parts = [_pieces(text[at:at + BLOCK + length - 1], np.clip(ends - at, 0, None), length, at) for at in range(0, max(1, len(text) - length + 1), BLOCK)]
    return tuple(np.concatenate(c) for c in zip(*parts))


def _pieces(text: np.ndarray, ends: np.ndarray, length: int, at: int) -> tuple[np.ndarray, ...]:
    n, windows = len(text), len(text) - length + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_LETTER[text] * _powers(_BASE, n), out=total[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), n)
    gram = min(GRAM, length)
    hashes = _mix((total[gram:] - total[:-gram]) * back[:n - gram + 1])
    # the place in the lower half makes the leftmost of equal hashes the smallest
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    seen, wanted = 1, length - gram + 1
    while seen < wanted:
        step = min(seen, wanted - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(windows + 1, dtype=np.int32)
    begins = np.append(0, ends[:-1])
    whole = (ends - begins >= length) & (begins < windows)
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, np.minimum(ends[whole] - length + 1, windows), -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(valid):
        return valid, valid, hashes[:0], hashes[:0]
    new = np.flatnonzero(np.append(True, (np.diff(valid) > 1) | (np.diff(place[valid]) != 0)))
    first, width = valid[new], np.diff(np.append(new, len(valid)))
    check = _mix((total[first + width + length - 1] - total[first]) * back[first] + width.astype(np.uint64))
    return first + at, width, hashes[place[first]], check


class RunLengthIndex:
    """Runs of the Burrows-Wheeler transform of many strings, with the text position at both ends of each run.

    Strings of different groups never match.
    """

    def __init__(self, text: np.ndarray, sizes: np.ndarray, group: np.ndarray):
        m, n = len(sizes), len(text) + len(sizes)
        ends = np.cumsum(sizes + 1) - 1
        self._byte = np.zeros(n + 8, dtype=np.uint8)
        letters = np.ones(n, dtype=bool)
        letters[ends] = False
        self._byte[:n][letters] = text
        owner = np.repeat(np.arange(m), sizes + 1)
        self._left = ends[owner] - np.arange(n)
        # every string ends with a symbol of its own
        self._own, symbols = m, np.where(letters, m + group[owner] * 256 + self._byte[:n], owner)
        bits = int(symbols.max()).bit_length()
        held, key = 63 // bits, np.zeros(n, dtype=np.int64)
        ahead = np.append(symbols, np.zeros(held, dtype=np.int64))
        for k in range(held):
            key = key << bits | ahead[k:n + k]
        order = np.argsort(key)
        rank, tied = group_ranks(order, [key[order]], np.zeros(n, dtype=np.int64))
        step = held
        while len(tied):
            after = rank[np.minimum(tied + step, n - 1)]
            order = np.lexsort([after, rank[tied]])
            tied, after = tied[order], after[order]
            new, still = group_ranks(np.arange(len(tied)), [rank[tied], after], rank[tied])
            rank[tied], tied, step = new, tied[still], 2 * step
        suffix = np.empty(n, dtype=np.int64)
        suffix[rank] = np.arange(n)
        column = symbols[suffix - 1]
        self._start = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        size = np.diff(np.append(self._start, n))
        self._symbol, self._n = column[self._start], n
        self._first, self._last = suffix[self._start], suffix[self._start + size - 1]
        self._by_symbol = np.lexsort([self._start, self._symbol])
        self._keys = (self._symbol * n + self._start)[self._by_symbol]
        # rows move to the rows of the letter before them, in the same order
        self._moved = np.empty(len(size), dtype=np.int64)
        self._moved[self._by_symbol] = np.cumsum(size[self._by_symbol]) - size[self._by_symbol]
        self._end, self._suffix0 = self._start + size - 1, int(suffix[0])
        octets = self._byte.astype(np.uint64)
        self._eight = sum(octets[k:n + k] << np.uint64(8 * k) for k in range(8))

    def _shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Letters that agree from text positions a and b on, up to ``most``."""
        most = np.minimum(most, np.minimum(self._left[a], self._left[b]))
        found, lane = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        while len(lane):
            x = self._eight[a[lane] + found[lane]] ^ self._eight[b[lane] + found[lane]]
            found[lane] += np.where(x == 0, 8, np.bitwise_count((x & -x) - np.uint64(1)).astype(np.int64) >> 3)
            lane = lane[(x == 0) & (found[lane] < most[lane])]
        return np.minimum(found, most)

    def matches(self, text: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream strings from their ends; yields (string, position, longest match from there on)."""
        ends = np.cumsum(sizes)
        lane = np.argsort(-sizes, kind="stable")
        row, place, length = (np.zeros(len(sizes), dtype=np.int64) for _ in range(3))
        place += self._suffix0
        for t in range(1, int(sizes.max(initial=0)) + 1):
            lane = lane[:np.searchsorted(-sizes[lane], -t, side="right")]
            letter = self._own + group[lane] * 256 + text[ends[lane] - t]
            run = np.searchsorted(self._start, row[lane], side="right") - 1
            same = self._symbol[run] == letter
            on = lane[same]
            row[on] += self._moved[run[same]] - self._start[run[same]]
            place[on] -= 1
            length[on] += 1
            off, letter = lane[~same], letter[~same]
            if len(off):
                # go on from the nearest row with this letter, above or below, that keeps more of the match
                at = np.searchsorted(self._keys, letter * self._n + row[off])
                best, kept, found = np.zeros(len(off), dtype=np.int64), np.full(len(off), -1), np.zeros(len(off), dtype=np.int64)
                for near, sample in ((at - 1, self._last), (at, self._first)):
                    r = self._by_symbol[np.clip(near, 0, len(self._keys) - 1)]
                    there = (near >= 0) & (near < len(self._keys)) & (self._symbol[r] == letter)
                    shared = np.full(len(off), -1)
                    shared[there] = self._shared(place[off[there]], sample[r[there]], length[off[there]])
                    better = shared > kept
                    kept, best = np.where(better, shared, kept), np.where(better, r, best)
                    found = np.where(better, sample[r], found)
                    if sample is self._last:
                        above = better
                    else:
                        above &= ~better
                hit = kept >= 0
                moved, r = off[hit], best[hit]
                row[moved] = self._moved[r] + np.where(above[hit], self._end[r] - self._start[r], 0)
                place[moved] = found[hit] - 1
                length[moved] = kept[hit] + 1
                length[off[~hit]] = 0
            yield lane, sizes[lane] - t, length[lane]


def repeated_windows(text: np.ndarray, sizes: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, position) of all windows that an earlier string of the same group has too.

    Strings of a group lie together, the earliest first.  Each pair of them is
    compared once: those whose numbers first differ in bit k meet in pass k.
    """
    begins = np.cumsum(sizes) - sizes
    fresh = np.append(True, group[1:] != group[:-1])
    number = np.arange(len(group)) - np.maximum.accumulate(np.where(fresh, np.arange(len(group)), 0))
    strings, positions = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for bit in range(int(number.max(initial=0)).bit_length()):
        high = number >> bit + 1
        part = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (high[1:] != high[:-1]))) - 1
        newer = (number >> bit & 1).astype(bool)
        asked = np.zeros(part[-1] + 1, dtype=bool)
        asked[part[newer]] = True
        older, part = ~newer & asked[part], (np.cumsum(asked) - 1)[part]
        index = RunLengthIndex(*_take(text, begins, sizes, older), part[older])
        who = np.flatnonzero(newer)
        for lane, at, matched in index.matches(*_take(text, begins, sizes, newer), part[newer]):
            hit = matched >= length
            strings.append(who[lane[hit]])
            positions.append(at[hit])
    return np.concatenate(strings), np.concatenate(positions)


def _take(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins, sizes = begins[which], sizes[which]
    return text[_spread(begins, sizes)], sizes


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches, one after the other."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _pack(*columns: np.ndarray) -> bytes:
    return compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpack(data: bytes, kinds: str) -> list[np.ndarray]:
    """Columns written by ``_pack``; ``kinds`` has a type code for each."""
    raw, sizes = decompress(data), [np.dtype(k).itemsize for k in kinds.split()]
    n, at, found = len(raw) // sum(sizes), 0, []
    for kind, size in zip(kinds.split(), sizes):
        found.append(np.frombuffer(raw, kind, n, at))
        at += n * size
    return found


#: Columns of pieces on their way to the comparison: first window, windows, key, checksum, document.
_PIECE = "<i4 <i4 <u4 <u8 <i8"
#: What a row holds: repeated windows, pieces to index, pieces to compare window by window, or pieces not yet compared.
REPEATED, NEAR, CROWDED, PIECES = 0, 1, 2, 3
_SENT = "slice int, answer int, block long, data binary"
_ANSWER = "answer int, block long, data binary"


def _rows(columns: list[list], names: str) -> pa.RecordBatch:
    kinds = {"slice": pa.int32(), "answer": pa.int32(), "block": pa.int64(), "data": pa.binary()}
    fields = [f.split()[0] for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[f]) for c, f in zip(columns or [[] for _ in fields], fields)], fields)


def _send(block: int, first: np.ndarray, width: np.ndarray, key: np.ndarray, check: np.ndarray, doc: np.ndarray, slices: int) -> list[tuple]:
    """Rows that deal the pieces of a block to the slices of their keys; copies within the block are settled here."""
    order = np.lexsort([first, doc, check, key])
    again = np.append(False, (np.diff(key[order]) == 0) & (np.diff(check[order]) == 0)) if len(order) else np.zeros(0, bool)
    copies = np.sort(order[again])
    rows = [(int(block % slices), REPEATED, block, _pack(first[copies].astype("<i4"), width[copies].astype("<i4")))] if len(copies) else []
    rest = np.sort(order[~again])
    to = (key[rest] * np.uint64(_BASE) >> np.uint64(33)).astype(np.int64) % slices
    rest = rest[np.argsort(to, kind="stable")]
    to.sort()
    cuts = np.flatnonzero(np.append(True, np.diff(to) != 0)) if len(to) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(to)).astype(int)):
        r = rest[a:b]
        rows.append((int(to[a]), PIECES, block, _pack(first[r].astype("<i4"), width[r].astype("<i4"), (key[r] & np.uint64(0xFFFFFFFF)).astype("<u4"), check[r], doc[r])))
    return rows


def _compare(table: pa.Table) -> pa.Table:
    """Settle the pieces of one slice: which are copies, and which share a key with others."""
    answers, blocks, columns = [], [], []
    for answer, block, data in zip(*(table.column(c).to_pylist() for c in ("answer", "block", "data"))):
        if answer == REPEATED:
            answers.append((answer, block, data))
        else:
            columns.append(_unpack(data, _PIECE))
            blocks.append(np.full(len(columns[-1][0]), block))
    if columns:
        first, width, key, check, doc = (np.concatenate(c) for c in zip(*columns))
        block = np.concatenate(blocks)
        order = np.lexsort([first, block, doc, check, key])
        new_key = np.append(True, np.diff(key[order]) != 0)
        copy = ~(new_key | np.append(True, np.diff(check[order]) != 0))
        group = np.cumsum(new_key) - 1
        others = np.bincount(group[~copy], minlength=group[-1] + 1)[group]
        kind = np.where(copy, REPEATED, np.where(others > CROWD, CROWDED, np.where(others > 1, NEAR, -1)))
        for answer in (REPEATED, NEAR, CROWDED):
            answers += _by_block(answer, *(c[order[kind == answer]] for c in (block, first, width, key)))
    return pa.Table.from_batches([_rows(list(zip(*answers)), _ANSWER)])


def _by_block(answer: int, block: np.ndarray, first: np.ndarray, width: np.ndarray, *key: np.ndarray) -> list[tuple]:
    order = np.lexsort([first, block])
    block = block[order]
    cuts = np.flatnonzero(np.append(True, np.diff(block) != 0)) if len(block) else []
    key = key if answer == NEAR else ()
    return [(answer, int(block[a]), _pack(*(c[order[a:b]].astype(t) for c, t in zip((first, width, *key), ("<i4", "<i4", "<u4")))))
            for a, b in zip(cuts, np.append(cuts[1:], len(block)).astype(int))]


def _index(length: int):
    """Settle pieces of one slice that share keys but differ, with an index of the earlier ones."""
    def work(table: pa.Table) -> pa.Table:
        parts = []
        for block, data in zip(table.column("block").to_pylist(), table.column("data").to_pylist()):
            size = int.from_bytes(data[:8], "little")
            columns = _unpack(data[8:8 + size], "<i4 <i4 <u4 <i8")
            parts.append((np.full(len(columns[0]), block), *columns, np.frombuffer(decompress(data[8 + size:]), np.uint8)))
        block, first, width, key, doc, text = (np.concatenate(c) for c in zip(*parts))
        sizes = width.astype(np.int64) + length - 1
        begins = np.cumsum(sizes) - sizes
        order = np.lexsort([first, block, doc, key])
        group = np.cumsum(np.append(True, np.diff(key[order]) != 0)) - 1
        share = np.cumsum(sizes[order]) // INDEXED
        # an index holds whole groups
        share = share[np.searchsorted(group, group)]
        found = []
        for at in np.split(np.arange(len(order)), np.flatnonzero(np.diff(share)) + 1):
            here = order[at]
            who, where = repeated_windows(text[_spread(begins[here], sizes[here])], sizes[here], group[at] - group[at[0]], length)
            found += _by_block(REPEATED, block[here[who]], first[here[who]] + where, np.ones(len(who), np.int64))
        return pa.Table.from_batches([_rows(list(zip(*found)), _ANSWER)])
    return work


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about BLOCK bytes: ids, sizes in bytes and the compressed text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for number, text in zip(*(batch.column(c) for c in (0, 1))):
                text = (text.as_py() or "").encode()
                if texts and size + len(text) > BLOCK:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(number.as_py())
                texts.append(text)
                size += len(text)
        if texts:
            yield block(ids, texts)

    def block(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                                           pa.array([compress(b"".join(texts), 3)], pa.binary())], ["ids", "sizes", "text"])

    laid = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "ids array<long>, sizes array<long>, text binary")
    return laid.withColumn("block", F.monotonically_increasing_id())


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(i)[k].as_py() for i, name in enumerate(batch.schema.names)}
            row["text"] = np.frombuffer(decompress(row["text"]), np.uint8)
            row["ends"] = np.cumsum(row["sizes"])
            row["order"] = np.array([_LAST if i is None else i for i in row["ids"]], dtype=np.int64)
            yield row


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the bytes of all ``length``-byte strings that also start earlier.

    Earlier is in a document with a smaller doc_id, or before in the same one;
    documents with equal ids have an order that stays the same in a run, and
    those with a null id come last.  Strings never cross documents and are
    judged on the given texts.  Returns doc_id, n_bytes, removed (start and end
    of each stretch in bytes) and kept, the UTF-8 bytes left, which may begin or
    end inside a character.  Null and empty texts have no bytes; other columns
    are ignored.
    """
    ship_code(docs.sparkSession)
    blocks = settle(_blocks(docs), "text-blocks")
    total = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    slices = 1 + total // SLICE

    def owner(row: dict, place: np.ndarray) -> np.ndarray:
        return row["order"][np.searchsorted(row["ends"], place, side="right")]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            first, width, key, check = pieces(row["text"], row["ends"], length)
            yield _rows(list(zip(*_send(row["block"], first, width, key, check, owner(row, first), slices))), _SENT)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            rows = []
            for answer, kinds in ((NEAR, "<i4 <i4 <u4"), (CROWDED, "<i4 <i4")):
                found = [_unpack(a["data"], kinds) for a in row["asked"] if a["answer"] == answer]
                if not found:
                    continue
                first, width, *key = (np.concatenate(c).astype(np.int64) for c in zip(*found))
                if answer == CROWDED:
                    start = _spread(first, width)
                    window = np.lib.stride_tricks.sliding_window_view(row["text"], length)[start]
                    check = _mix((_LETTER[window] * _powers(_BASE, length)).sum(axis=1, dtype=np.uint64))
                    rows += _send(row["block"], start, np.ones(len(start), np.int64), check, check, owner(row, start), slices)
                    continue
                doc, to = owner(row, first), key[0] % slices
                for s in np.unique(to):
                    at = np.flatnonzero(to == s)
                    head = _pack(first[at].astype("<i4"), width[at].astype("<i4"), key[0][at].astype("<u4"), doc[at])
                    text = row["text"][_spread(first[at], width[at] + length - 1)]
                    rows.append((int(s), NEAR, row["block"], len(head).to_bytes(8, "little") + head + compress(text.tobytes(), 1)))
            yield _rows(list(zip(*rows)), _SENT)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            cover = np.zeros(len(row["text"]) + 1, dtype=np.int32)
            for data in row["data"] or []:
                first, width = _unpack(data, "<i4 <i4")
                np.add.at(cover, first, 1)
                np.add.at(cover, first + width + length - 1, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed, kept = [], []
            for end, size in zip(row["ends"], row["sizes"]):
                own, text = gone[end - size:end], row["text"][end - size:end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, np.int64)
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append((text[~own] if len(edges) else text).tobytes())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(row["sizes"], pa.int64()), pa.array(removed, pa.list_(span)),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    def answered(sent: DataFrame, work) -> DataFrame:
        return sent.groupBy("slice").applyInArrow(work, _ANSWER)

    first = settle(answered(blocks.select("block", "ids", "sizes", "text").mapInArrow(send, _SENT), _compare), "repeat-pieces")
    asked = first.where(F.col("answer") != REPEATED).groupBy("block").agg(F.collect_list(F.struct("answer", "data")).alias("asked"))
    sent = settle(blocks.join(asked, "block").mapInArrow(fetch, _SENT), "repeat-texts")
    near = answered(sent.where(F.col("answer") == NEAR), _index(length))
    crowded = answered(sent.where(F.col("answer") != NEAR), _compare)
    repeats = first.union(near).union(crowded).where(F.col("answer") == REPEATED).groupBy("block").agg(F.collect_list("data").alias("data"))
    return blocks.join(repeats, "block", "left").mapInArrow(strip, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
