"""Removal of long passages that occur more than once, by sorting suffixes.

A passage is a string of ``length`` bytes that also starts at another place.
Sorting every suffix of a corpus would find all of them but multiply its
size, so only suffixes that can matter are sorted:

1. Every start of a passage is assigned to an anchor: the position with the
   smallest hash among the next ``window`` ones.  Equal passages have equal
   anchors, so their texts also agree in the ``lead``, the bytes that follow
   the anchor.  Anchors whose lead occurs once hold no repeated passage.
2. Where the whole text around an anchor, enough for all its starts, occurs
   twice, every start is repeated.  Of such texts one goes on for comparison.
3. The remaining texts are range-partitioned by lead with sampled splitters.
   Each bucket sorts the suffixes from all starts by multikey quicksort, and
   equal neighbours are repeated passages.  Splitters fall between leads, so
   no two equal passages lie across a boundary.  Leads with too many different
   texts for one bucket are dealt anew by the token of each single start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hashing import BASE, BYTES, INVERSE, Powers, mix, text_slices
from cabflow.llm.linededup import row_key
from cabflow.llm.text import whole, written


@dataclass(frozen=True)
class Settings:
    """``length`` in bytes; ``bucket_texts``: different texts per lead that one bucket takes."""

    length: int = 400
    window: int = 256
    gram: int = 16
    tokens: int = 5
    bucket_texts: int = 50_000

    @property
    def lead(self) -> int:
        return self.length - self.window + 1


class Substrings:
    """Hashes of any substrings of a byte string, from running sums."""

    up, down = Powers(BASE), Powers(INVERSE)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * self.up.upto(len(data)), out=self.sums[1:])
        self.scale = self.down.upto(len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start] + (end - start).astype(np.uint64))


def anchors(data: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text with the first and last passage start assigned to each."""
    n = len(data) - s.length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n + s.window - 1)
    grams = Substrings(data)(at, at + s.gram)
    # the smallest hash in each window and, by its low bits, where it is
    bits = np.uint64(int(len(at)).bit_length())
    least = (grams >> bits << bits) | at.astype(np.uint64)
    width = 1
    while width < s.window:
        step = min(width, s.window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return chosen[first], first, np.concatenate((first[1:], [n])) - 1


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order by all keys, and for each place in it whether its item equals the one before.

    Sorts by the first key, then only what is tied by the next, and so on.
    """
    order = np.argsort(keys[0], kind="stable")
    tied = np.concatenate(([False], keys[0][order][1:] == keys[0][order][:-1]))
    for key in keys[1:]:
        open_ = np.flatnonzero(tied | np.concatenate((tied[1:], [False])))
        run = np.cumsum(~tied)[open_]
        inner = np.lexsort((key[order[open_]], run))
        order[open_] = order[open_][inner]
        value = key[order[open_]]
        tied[open_] &= np.concatenate(([False], value[1:] == value[:-1]))
    return order, tied


def _starts(texts: list[bytes], s: Settings) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The passages starting in each text: the text's number, the place in it, and their tokens."""
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    counts = sizes - s.length + 1
    of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes, at, step = Substrings(np.frombuffer(b"".join(texts), np.uint8)), begin[of] + place, s.length // s.tokens
    ends = [*range(0, s.length, step)][: s.tokens] + [s.length]
    return of, place, [hashes(at + a, at + b) for a, b in zip(ends[:-1], ends[1:])]


def runs(of: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches of consecutive places within a text: its number, first and last place.  The input is sorted."""
    if len(of):
        cut = np.flatnonzero((of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1)) + 1
        for a, b in zip(np.concatenate(([0], cut)), np.concatenate((cut, [len(of)]))):
            yield int(of[a]), int(place[a]), int(place[b - 1])


ANCHORS = "row binary, first array<int>, last array<int>, lead array<bigint>, around array<bigint>"
SPANS = "row binary, start int, end int"


def repeated_spans(docs: DataFrame, s: Settings) -> DataFrame:
    """``row``, ``start`` and ``end``: byte ranges of repeated passages; ranges of a row may overlap.

    ``docs`` has ``row``, equal only for equal rows, and ``text``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for data, offsets in text_slices(batch.column(1)):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    own = data[a:b]
                    at, first, last = anchors(own, s)
                    hashes = Substrings(own) if len(at) else None
                    lead = hashes(at, at + s.lead) if hashes else np.zeros(0, np.uint64)
                    around = hashes(first, last + s.length) if hashes else lead
                    for column, value in zip(out, (first, last, lead.view(np.int64), around.view(np.int64))):
                        column.append(value)
            ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(out, (ints, ints, longs, longs))]], names=["row", "first", "last", "lead", "around"]
            )

    found = written(docs.mapInArrow(find, ANCHORS).where(F.size("first") > 0), "anchors")
    each = found.select("row", F.explode(F.arrays_zip("first", "last", "lead", "around")).alias("a")).select("row", "a.*")
    texts = each.groupBy("lead", "around").agg(F.count("*").alias("n"), F.min("row").alias("holder"))
    leads = texts.groupBy("lead").agg(F.count("*").alias("texts"))
    texts = written(texts.join(leads, "lead").where("n > 1 OR texts > 1"), "texts")
    twice = texts.where("n > 1").select("lead", "around")
    whole_spans = each.join(twice, ["lead", "around"], "left_semi").select("row", F.col("first").alias("start"), (F.col("last") + s.length).alias("end"))

    # one holder's text for each of the different texts that share a lead
    asked = each.join(texts.where("texts > 1").select("lead", "around", "n", "texts", F.col("holder").alias("row")), ["lead", "around", "row"])
    asked = asked.groupBy("row").agg(F.collect_list(F.struct("lead", "around", "n", "texts", "first", "last")).alias("asked"))
    held = docs.join(asked, "row").withColumn("bytes", F.encode("text", "UTF-8")).select("row", "bytes", F.explode("asked").alias("a"))
    cut = held.select("row", "a.lead", "a.around", "a.n", "a.texts", "a.first", F.substring("bytes", F.col("a.first") + 1, F.col("a.last") - F.col("a.first") + s.length).alias("part"))
    cut = written(cut, "suffixes")

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[dict]) -> pa.RecordBatch:
            of, place, keys = _starts([r["part"] for r in rows], s)
            order, tied = multikey_order(keys)
            again = np.sort(order[tied | np.concatenate((tied[1:], [False]))])
            spans = [(rows[k], a, b) for k, a, b in runs(of[again], place[again]) if rows[k]["n"] == 1]
            return pa.RecordBatch.from_pydict({
                "row": pa.array([r["row"] for r, _, _ in spans], pa.binary()),
                "start": pa.array([r["first"] + a for r, a, _ in spans], pa.int32()),
                "end": pa.array([r["first"] + b + s.length for r, _, b in spans], pa.int32()),
            })

        rows: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > 1 << 20 and row["lead"] != rows[-1]["lead"]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["part"])
        if rows:
            yield solve(rows)

    def single_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for k in range(0, len(rows), 2000):
                own = rows[k : k + 2000]
                of, place, keys = _starts([r["part"] for r in own], s)
                token = keys[0]
                for key in keys[1:]:
                    token = mix(token * np.uint64(3) + key)
                first = np.array([r["first"] for r in own])
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([own[i]["row"] for i in of], pa.binary()), "start": pa.array(first[of] + place, pa.int32()), "token": pa.array(token.view(np.int64)),
                    "n": pa.array(np.array([r["n"] for r in own])[of], pa.int64()),
                })

    fits = cut.where(F.col("texts") <= s.bucket_texts).repartitionByRange("lead").sortWithinPartitions("lead")
    sorted_spans = fits.mapInArrow(sort_bucket, SPANS)
    starts = cut.where(F.col("texts") > s.bucket_texts).mapInArrow(single_starts, "row binary, start int, token bigint, n bigint")
    common = starts.groupBy("token").agg(F.count("*").alias("places")).where("places > 1").select("token")
    single_spans = starts.where("n = 1").join(common, "token", "left_semi").select("row", "start", (F.col("start") + s.length).alias("end"))
    return whole_spans.union(sorted_spans).union(single_spans)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """``doc`` (the row as it came), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removes every byte covered by a passage that also starts elsewhere, in
    the same document or another; what repeats is judged on the input.  All
    copies go, the first included.  A NULL text is empty; texts shorter than
    a passage stay whole; repeated rows are copies of each other.  The cut may
    fall inside a character, so the result is binary.
    """
    rows = docs.select(F.struct("*").alias("doc"), whole(docs[text]).alias("text")).withColumn("row", row_key(F.col(f"doc.{doc_id}"), F.col("text")))
    spans = repeated_spans(rows.select("row", "text"), settings)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data, left, at, removed, n = text.as_py().encode(), [], 0, 0, 0
            end = -1
            for span in own.as_py() or ():
                if span["start"] > end:
                    left.append(data[at : span["start"]])
                    n, at = n + 1, span["start"]
                end = max(end, span["end"])
                removed, at = removed + max(0, end - at), max(at, end)
            left.append(data[at:])
            out.append({"kept": b"".join(left), "n_bytes": len(data), "n_removed": removed, "n_spans": n})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    result = F.arrow_udf(cut, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    joined = rows.join(spans.withColumnRenamed("row", "of"), F.col("row") == F.col("of"), "left")
    return joined.select("doc", result("text", "spans").alias("r")).select("doc", "r.*")
