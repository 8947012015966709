"""Near-duplicate documents by sketches of their word shingles.

A sketch has one value per coordinate.  In each round every shingle is hashed
to a coordinate and a value, and coordinates still empty keep the smallest
value that reaches them; after as many rounds as there are coordinates, each
later round fills one certain coordinate, so none stays empty even for a set
of one shingle.  The values agree between two sets with a probability equal
to their similarity, about as evenly as if all coordinates were independent,
at little more than one pass over the set.

Documents that agree in a band of coordinates become candidates; candidates
are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import components
from cabflow.llm.hashing import WordHasher, mix, text_slices
from cabflow.llm.text import split_by_match, whole, written


@dataclass(frozen=True)
class Settings:
    """``min_pct``: least similarity of linked documents, in per cent.

    With 32 bands of 5 coordinates a pair at 80 % is missed by chance 3 times
    in a million, a pair at 90 % less than once in 10^12.
    """

    shingle: int = 2
    min_pct: int = 80
    bands: int = 32
    rows: int = 5
    block_shingles: int = 2_000_000


def shingle_sets(texts: pa.Array, hasher: WordHasher, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; of a shorter text, that of its whole word sequence."""
    for data, offsets in text_slices(texts):
        words, at = hasher(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            own, n = words[a:b], min(size, b - a)
            value = own[: len(own) - n + 1]
            for k in range(1, n):
                value = mix(value) * np.uint64(3) + own[k : len(own) - n + 1 + k]
            yield np.unique(mix(value + np.uint64(n))) if n else own


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a non-empty set; a value's high bits are the round that set it."""
    out = np.full(size, np.iinfo(np.uint64).max)
    first, step = 0, max(1, 2 * size // len(items))
    while first < 2 * size:
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] ^ mix(rounds + np.uint64(0x5BF03635)))
        to = ((hashed & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)
        to = np.where(rounds < size, to, rounds - np.minimum(rounds, np.uint64(size)))
        np.minimum.at(out, to.ravel().astype(np.intp), ((rounds << np.uint64(40)) | (hashed >> np.uint64(24))).ravel())
        if out.max() < np.iinfo(np.uint64).max:
            break
        first += step
    return out


def _sketches(docs: DataFrame, s: Settings) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the whole set) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for items in shingle_sets(batch.column(1), hasher, s.shingle):
                sizes.append(len(items))
                digests.append(blake2b(items.tobytes(), digest_size=16).digest())
                if len(items):
                    value = np.arange(s.bands, dtype=np.uint64)
                    for column in sketch(items, s.bands * s.rows).reshape(s.bands, s.rows).T:
                        value = mix(value * np.uint64(3) + column)
                    bands.append(value.view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "bands"],
            )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>")


def linked(ids: list[int], sets: list[np.ndarray], min_pct: int) -> list[tuple[int, int]]:
    """For each set but the first of its component, an edge to that first one.

    Spreads from set to set; each is compared with those not reached yet, so
    a large group of copies costs little more than one pass.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = [codes[e - n : e] for e, n in zip(ends, sizes)]
    left, flat, edges = np.arange(len(sets)), codes, []
    mark = np.zeros(codes.max() + 1, np.int32)
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        flat = flat[len(own[root]) :]
        while queue and len(left):
            now = queue.pop()
            mark[own[now]] = 1
            shared = np.add.reduceat(mark[flat], np.concatenate(([0], np.cumsum(sizes[left])[:-1])))
            mark[own[now]] = 0
            close = 100 * shared >= min_pct * (sizes[now] + sizes[left] - shared)
            if close.any():
                queue += left[close].tolist()
                edges += [(ids[i], ids[root]) for i in left[close]]
                flat = flat[np.repeat(~close, sizes[left])]
                left = left[~close]
    return edges


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents with equal shingle sets are one class, of which only the
    smallest id goes on.  Classes that share bands form a group; a group is compared
    in blocks of bounded size, every block with every other, so no group has
    to fit into one task and no link between different texts is lost.

    Texts without words are linked with nothing.  Rows without id take no
    part: their component is NULL and they are kept.  Rows that share an id
    are one document.  ``kept`` holds for the smallest id of a component.
    """
    s = settings
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), whole(docs[text]).alias("text"))
    sets = written(_sketches(rows, s), "sketches")
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = written(usable.groupBy("content").agg(F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("n")), "classes")
    first = usable.join(classes.select(F.col("content").alias("same"), "class_id"), (F.col("content") == F.col("same")) & (F.col("doc_id") == F.col("class_id")), "left_semi")
    bands = first.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("band", "hub")
    groups = components(bands.join(shared, "band").select("doc_id", "hub"))
    members = groups.select("node", "root").union(groups.select(F.col("root").alias("node"), "root").distinct())
    members = written(members.join(classes, F.col("node") == F.col("class_id")).groupBy("node", "root").agg(F.max("n").alias("n")), "members")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / s.block_shingles).cast("int").alias("blocks"))
    # Most documents are in no group: their texts are not shuffled.
    grouped = split_by_match(rows, "doc_id", members.select("node"))[1]
    dealt = members.join(blocks, "root").select("node", "root", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    size, pct = s.shingle, s.min_pct

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column(3), hasher, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(found, pa.binary())], names=["node", "root", "pair", "items"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group.sort_values("node")
        edges = linked(own["node"].tolist(), [np.frombuffer(x, np.uint64) for x in own["items"]], pct)
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = grouped.join(dealt, F.col("doc_id") == F.col("node")).select("node", "root", F.struct("block", "blocks").alias("pair"), "text")
    held = texts.mapInArrow(full_sets, "node bigint, root bigint, pair struct<block:int,blocks:int>, items binary")
    spread = held.select("node", "root", "items", F.col("pair.block").alias("block"), F.col("pair.blocks").alias("blocks")).withColumn("other", other)
    paired = spread.where("blocks = 1 OR block <> other").withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    links = paired.groupBy("root", "low", "high").applyInPandas(compare, "a bigint, b bigint")
    found = components(links)
    labelled = classes.join(found, F.col("class_id") == F.col("node"), "left").select("content", F.coalesce("root", "class_id").alias("component_id"))
    named = sets.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("content")).alias("content"))
    joined = named.where("content IS NOT NULL").join(labelled, "content").select("doc_id", "n_shingles", "component_id")
    alone = named.where("content IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """The rows that stay when one document of each component is kept, as they came."""
    found = near_duplicates(docs, doc_id, text, settings).where("doc_id IS NOT NULL")
    dropped = written(found.groupBy(F.col("doc_id").alias("of")).agg(F.max("kept").alias("kept")).where("NOT kept").select("of"), "dropped")
    stays, unsure = split_by_match(docs, doc_id, dropped)
    return stays.union(unsure.join(dropped, unsure[doc_id] == F.col("of"), "left_anti"))
