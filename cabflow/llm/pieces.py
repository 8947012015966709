"""Encoding texts into the pieces of a SentencePiece byte-pair model, and decoding.

A prefix of a word ends, in the model's own segmentation, in one certain
piece.  The encoder fills a table with this last piece for every prefix: an
automaton lists the pieces that end at each character, and the right one is
the piece that can stand next to the last piece of the prefix before it.
Reading the table backwards gives the ids.  Unlike merging step by step, this
passes each word once.

Words are independent, since no piece holds a word start after another
character, so each task keeps the words it has seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"


class PieceEncoder:
    """Encodes as the model does with a dummy prefix, identity normalisation and byte fallback."""

    #: Words remembered at most; beyond it the memory starts anew.
    MEMORY = 1_000_000

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m = self.model
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(len(m)) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        self.text = {i: p for p, i in self.ids.items()}
        order = sorted(plain, key=lambda i: (-m.get_score(i), i))
        self.rank = {i: -1 if len(self.text[i]) == 1 else n for n, i in enumerate(order)}
        for p in self.ids:
            if SPACE in p.lstrip(SPACE) or any(c not in self.ids for c in p):
                raise ValueError(f"piece {p!r} spans words or has a character that is no piece")
        self.parts: dict[int, tuple[int, int]] = {}
        self.fits: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(plain, key=self.rank.__getitem__):
            p = self.text[i]
            if p.strip(SPACE) == "" and len(p) > 1:
                continue  # runs of spaces merge after everything else, see spaces()
            if len(p) > 1:
                halves = [(self.ids.get(p[:k]), self.ids.get(p[k:])) for k in range(1, len(p))]
                made = [(a, b) for a, b in halves if a in self.parts and b in self.parts and self._adjacent(a, b, self.rank[i])]
                if not made:
                    continue  # merging never reaches this piece
                self.parts[i] = made[0]
            else:
                self.parts[i] = (i, i)
            self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()

    def _adjacent(self, a: int, b: int, top: int | None = None) -> bool:
        """Whether merging leaves ``a`` and ``b`` as neighbours.

        Undoes the merges on both sides of the border, latest first.  Each
        pair met on the way stood at the border for a time; had it formed a
        piece that ranks before the merges that took its members, it would have
        been merged.  With ``top``, the two halves of a piece of this rank are
        tested, and the final merge itself doesn't count.
        """
        ids, rank, text, parts = self.ids, self.rank, self.text, self.parts
        until_a = until_b = len(rank) if top is None else top
        first = top is not None
        while True:
            joined = None if first else ids.get(text[a] + text[b])
            if joined is not None and rank[joined] < until_a and rank[joined] <= until_b:
                return False
            first = False
            if rank[a] > rank[b]:
                until_a, a = rank[a], parts[a][1]
            elif rank[b] >= 0:
                until_b, b = rank[b], parts[b][0]
            else:
                return True

    def word(self, text: str) -> tuple[int, ...]:
        """Ids of a word, which may start with one space sign."""
        last, fits = [-1] * len(text), self.fits
        for end, (piece, size) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            if end >= size and (before := last[end - size]) >= 0:
                pair = before << 32 | piece
                if pair not in fits:
                    fits[pair] = self._adjacent(before, piece)
                if not fits[pair]:
                    continue
            last[end] = piece
        out, end = [], len(text) - 1
        while end >= 0:
            if last[end] < 0:  # no piece: the character's bytes
                out += [self.bytes[b] for b in reversed(text[end].encode())]
                end -= 1
            else:
                out.append(last[end])
                end -= len(self.text[last[end]])
        return tuple(reversed(out))

    def spaces(self, n: int) -> list[int]:
        """Ids of ``n`` space signs in a row, merged step by step."""
        after, size = list(range(1, n + 1)), [1] * n
        before = list(range(-1, n - 1))
        score = lambda k: -self.model.get_score(self.ids[SPACE * k])
        queue = [(score(2), i, 1, 1) for i in range(n - 1)] if SPACE * 2 in self.ids else []
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i] if size[i] == a else n
            if j >= n or size[j] != b:
                continue
            size[i], size[j], after[i] = a + b, 0, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and SPACE * (size[x] + size[y]) in self.ids:
                    heapq.heappush(queue, (score(size[x] + size[y]), x, size[x], size[y]))
        return [self.ids[SPACE * k] for k in size if k]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        if not text:
            return []
        cut = text.replace(SPACE, " ").split(" ")
        known = self.words
        new = set(cut).difference(known)
        if len(known) + len(new) > self.MEMORY:
            known.clear()
            self.fits.clear()
            new = set(cut)
        for w in new:
            known[w] = self.word(SPACE + w)
        if "" not in cut:
            return list(chain.from_iterable(map(known.__getitem__, cut)))
        out, run, alone = [], 0, self.ids[SPACE]
        for w in cut:
            run += 1
            if w:
                ids = known[w]
                if ids[0] == alone:
                    out += self.spaces(run)
                    out += ids[1:]
                else:
                    out += self.spaces(run - 1)
                    out += ids
                run = 0
        return out + self.spaces(run)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel with the job so that executors need no file."""
    with open(path, "rb") as f:
        return f.read()


def id_lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))


def round_trip(text: Column, model: bytes) -> Column:
    """``ids`` of each whole text with ``back``, the text decoded from them.

    One Python process does both, which takes less memory than :func:`encode`
    and :func:`decode` one after the other.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            ids, back = [], []
            for t in batch:
                own = encoder.encode(t.as_py() or "")
                ids.append(np.array(own, np.int32))
                back.append(encoder.model.decode(own))
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(back, pa.string())], names=["ids", "back"])

    return F.arrow_udf(run, "ids array<int>, back string")(text)


def encode(text: Column, model: bytes) -> Column:
    """Ids of each whole text as ``array<int>``; a NULL text counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            yield id_lists([np.array(encoder.encode(t.as_py() or ""), np.int32) for t in batch])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each id list."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([m.decode(x.values.to_pylist()) for x in batch], pa.string())

    return F.arrow_udf(run, "string")(ids)
