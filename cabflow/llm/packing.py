"""Token ids in files of fixed-width bits.

Documents are laid out in ascending order of id.  A file holds blocks of whole
documents; within a block each token id takes the fewest bits that the
vocabulary needs, so the n-th id of a block starts at bit n * width and any
stretch can be read without the rest.  Blocks are rows of Parquet files, which
any store that Spark writes to can hold and which carry the offsets:

``part``, ``block``  position of the file and of the block in it
``at``               ids before the block in its part
``doc_ids``, ``sizes``  the documents and their numbers of ids
``width``, ``bits``  bits per id, and the packed ids, lowest bit first
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import whole

BLOCKS = "part int, block int, at bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, width int, bits binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a string of ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(bits: bytes, width: int, first: int, n: int) -> np.ndarray:
    """``n`` ids from the ``first`` on, reading only their bytes."""
    if width in (8, 16, 32):
        return np.frombuffer(bits, f"<u{width // 8}", n, first * width // 8).astype(np.uint32)
    start, end = first * width, (first + n) * width
    part = np.unpackbits(np.frombuffer(bits, np.uint8, -(-end // 8) - start // 8, start // 8), bitorder="little")
    part = part[start % 8 : start % 8 + n * width].reshape(n, width).astype(np.uint32)
    return (part << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class WordwiseTokenizer:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    The tokenizer never joins what a single space after a visible character
    parts, so texts are cut there and the parts' ids are remembered.  Texts
    with other spacing, or with a token added to the vocabulary such as
    ``<|endoftext|>``, go to the tokenizer as they are.
    """

    #: Words remembered at most, beyond it the memory starts anew, and texts taken at a time.
    MEMORY, TEXTS = 900_000, 200

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.after_space[i] = token.startswith("Ġ")  # the byte 0x20 in such vocabularies
        self.words: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, each with a space before it; None for one with white space at its ends."""
        plain = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        self.words.update(dict.fromkeys(words))
        if not plain:
            return
        # Encoded as one text: each word has one space, with which its first token starts.
        joined = self._ids([" " + " ".join(plain)])[0]
        starts = np.flatnonzero(self.after_space[np.frombuffer(joined, np.uint32)]) * 4
        if len(starts) != len(plain):
            raise ValueError("the tokenizer joins words across single spaces")
        ends = [*starts[1:].tolist(), len(joined)]
        self.words.update(zip(plain, map(joined.__getitem__, map(slice, starts.tolist(), ends))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        known = self.words
        for k in range(0, len(texts), self.TEXTS):
            some = texts[k : k + self.TEXTS]
            cut = [[text] if any(token in text for token in self.added) else text.split(" ") for text in some]
            heads = self._ids([parts.pop(0) for parts in cut])
            new = set().union(*cut).difference(known)
            if len(known) + len(new) > self.MEMORY:
                known.clear()
                new = set().union(*cut)
            self._learn(new)
            for text, head, parts in zip(some, heads, cut):
                ids = None if text.partition(" ")[0][-1:].isspace() else [head, *map(known.__getitem__, parts)]
                # a part with white space at its ends belongs with its neighbours
                yield self._ids([text])[0] if ids is None or None in ids else b"".join(ids)


@lru_cache(maxsize=1)
def tokenizer_of(spec: str) -> WordwiseTokenizer:
    """The tokenizer of this Python process, whose words serve all tasks that run in it."""
    return WordwiseTokenizer(spec)


def write_ids(docs: DataFrame, path: str, spec: str, end_id: int, doc_id: str = "doc_id", text: str = "text", block_ids: int = 1 << 16) -> None:
    """Tokenize whole texts, end each with ``end_id`` and write them to ``path`` in order of id.

    ``spec`` is the tokenizer's JSON.  A NULL text has only the end id; rows
    without id come first; rows that share an id follow each other.
    """
    from tokenizers import Tokenizer

    width = max(1, int(max(Tokenizer.from_str(spec).get_vocab_size() - 1, end_id)).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = tokenizer_of(spec), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32).tobytes()
        block = at = 0
        held: list[tuple[int | None, bytes]] = []

        def close() -> pa.RecordBatch:
            nonlocal block, at
            ids = np.frombuffer(b"".join(x for _, x in held), np.uint32)
            row = {
                "part": part, "block": block, "at": at, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                "sizes": [len(x) // 4 for _, x in held], "width": width, "bits": pack(ids, width),
            }
            block, at = block + 1, at + len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        size = 0
        for batch in batches:
            for d, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                held.append((d, ids + end))
                size += len(ids) // 4 + 1
                if size >= block_ids:
                    yield close()
                    size = 0
        if held:
            yield close()

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), whole(docs[text]).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(path)


SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("at", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("width", pa.int32()), ("bits", pa.binary()),
])


def read_ids(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Each document of the files with ``start`` (ids before it), ``n_tokens`` and its ``ids``.

    With ``digest``, a number made from the ids takes their place as ``digest``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                ids = [unpack(row["bits"], row["width"], int(s), int(e - s)) for s, e in zip(starts, ends)]
                last = pa.array([digest(x) for x in ids], pa.int64()) if digest else pa.array(ids, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ids), pa.int32()), pa.array(row["at"] + starts, pa.int64()), pa.array(row["sizes"], pa.int64()), last],
                    names=["doc_id", "part", "at", "n_tokens", "digest" if digest else "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    kind = "digest bigint" if digest else "ids array<bigint>"
    found = blocks.mapInArrow(run, f"doc_id bigint, part int, at bigint, n_tokens bigint, {kind}")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    return found.join(offsets, "part").select("doc_id", (F.col("ahead") + F.col("at")).alias("start"), "n_tokens", kind.split()[0])


def crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
