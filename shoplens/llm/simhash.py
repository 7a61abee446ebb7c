"""Near-duplicate detection with 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.components import connected_components
from shoplens.llm.tables import settle
from shoplens.session import ship_code

SEED = 42
#: Fingerprints that one comparison holds at once; larger buckets are dealt out in pairs of parts.
PART = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: bit i is 1 if it is set in over half the shingle hashes.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer words than a shingle counts as one shingle; one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle - 1:] or ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[i:j - 1], SEED) for i, j in zip([0, *ends], last)], dtype="<u8")
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column, as the signed 64-bit integer with the same bits."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype="<u8").view("<i8"))

    return prints(text)


def within(differences: np.ndarray, radius: int) -> np.ndarray:
    """Which of the XORed fingerprints have at most ``radius`` bits set.

    Works on bit planes: plane i packs bit i of all pairs, and each pair's
    count is held vertically in a few bitwise counters that take a plane by
    carry-save addition.  A block ends as soon as all its pairs exceed the radius.
    """
    found = np.zeros(len(differences), dtype=bool)
    width = radius.bit_length()
    for at in range(0, len(differences), 1 << 15):
        block = differences[at:at + (1 << 15)]
        octets = block.view(np.uint8).reshape(-1, 8)
        lanes = (len(block) + 7) // 8
        # counters start so that they overflow at radius + 1
        start = (1 << width) - 1 - radius
        counters = [np.full(lanes, 255 if start >> i & 1 else 0, dtype=np.uint8) for i in range(width)]
        over = np.zeros(lanes, dtype=np.uint8)
        over[-1] = (1 << (-len(block) % 8)) - 1  # the lanes that only fill the last byte
        for octet in range(8):
            column = np.ascontiguousarray(octets[:, octet])
            for bit in range(8):
                carry = np.packbits(column & (1 << bit))
                for counter in counters:
                    carry, counter[:] = counter & carry, counter ^ carry
                over |= carry
            if (over == 255).all():
                break
        found[at:at + len(block)] = np.unpackbits(~over)[:len(block)]
    return found


def _links(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of fingerprints, thinned to one link from each linked print to its group's first."""
    ends = np.repeat(np.append(starts[1:], len(prints)), np.diff(np.append(starts, len(prints))))
    lane, shift = np.arange(len(prints)), 1
    first, moved = lane.copy(), []
    lane = lane[lane + 1 < ends]
    while len(lane):
        near = lane[within(prints[lane] ^ prints[lane + shift], radius)]
        if len(near):
            moved.append((near, near + shift))
        shift += 1
        lane = lane[lane + shift < ends[lane]]
    if moved:
        left, right = (np.concatenate(x) for x in zip(*moved))
        while True:
            low = np.minimum(first[left], first[right])
            if (first[left] == low).all() and (first[right] == low).all():
                break
            np.minimum.at(first, left, low)
            np.minimum.at(first, right, low)
            first = first[first]
    linked = first != np.arange(len(prints))
    return prints[linked], prints[first[linked]]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct values in column ``fingerprint``.  The bits are cut
    into radius + 2 bands; two fingerprints that differ in at most radius bits
    agree in two whole bands, so only those that share a pair of bands are
    compared.  Groups are linked by chains, not by all their pairs.
    """
    ship_code(prints.sparkSession)
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) | ((1 << edges[j + 1]) - (1 << edges[j]))
             for i, j in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(signed)])).alias("key")).select("fingerprint", "key.*")
    load = keyed.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (keyed.join(load, ["band", "bits"]).withColumn("own", own)
             .select("fingerprint", "band", "bits", "own", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("fingerprint", "band", "bits", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    key = ["band", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _then_none(batches):
            if batch is not None:
                table = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype("<i8")
                                  for c in ("fingerprint", *key)])
                if not table.shape[1]:
                    continue
                rest = table if rest is None else np.concatenate([rest, table], axis=1)
            if rest is None:
                return
            starts = np.flatnonzero(np.append(True, (rest[1:, 1:] != rest[1:, :-1]).any(axis=0)))
            # the last run may go on in the next batch
            end = rest.shape[1] if batch is None else int(starts[-1])
            if end:
                a, b = _links(np.ascontiguousarray(rest[0, :end]).view("<u8"), starts[starts < end], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], ["a", "b"])
            rest = rest[:, end:]

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a long, b long").distinct()


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Returns row long, doc_id, fingerprint long and component_id: the smallest
    doc_id among all documents reachable by links of at most ``radius``
    differing bits.  ``row`` numbers the rows of ``docs`` and ``first_row``
    names the one row that stands for the class, so that repeated or null ids
    do no harm.  Null and empty texts have fingerprint 0 and link like others;
    a class whose ids are all null has a null component_id.
    """
    ship_code(docs.sparkSession)
    prints = settle(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint"))
                    .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    return _classes(prints, radius)


def _classes(prints: DataFrame, radius: int) -> DataFrame:
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    points = settle(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "points")
    roots = connected_components(near_links(points, radius))
    rooted = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("first"))
    classes = rooted.select("fingerprint", "root").join(least, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    return prints.join(classes, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "first_row")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest doc_id.

    All columns are kept.  Documents with a null id stay only where no other
    of their class has an id; of repeated rows one stays.
    """
    ship_code(docs.sparkSession)
    names = docs.columns
    held = settle(docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
                              F.col("doc_id"), fingerprint_column(F.col("text"), shingle).alias("fingerprint"))
                  .withColumn("row", F.monotonically_increasing_id()), "documents")
    firsts = _classes(held.select("doc_id", "fingerprint", "row"), radius).where("row = first_row").select("row")
    return held.join(firsts, "row", "left_semi").select("doc.*")
