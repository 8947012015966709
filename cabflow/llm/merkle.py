"""A hash tree over a table, with a proof for every row.

Each row's digest is a leaf.  The leaves of a group, in order of their key,
form a tree in which every run of eight consecutive nodes is hashed into one,
and the groups' roots form a last tree of the same kind.  A row can later be
checked against the root with the digests beside its path alone.

The trees are processed forwards in time: a node's label is its level and its
place, and digests wait in a queue ordered by the label of their parent, which
takes them when its turn comes.  A reversed sweep then hands the digests beside
each path down to the leaves.  A sweep runs a few levels at a time over blocks
of bounded size, and Spark's shuffle takes the messages from one block to the
next, so neither a tree nor a level has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.text import in_written_order, written

FANOUT = 8
#: Levels in a block, which has up to 8^5 = 32,768 nodes.
SPAN = 5

Label = tuple[int, int]
Finish = Callable[[pa.Table, list[list[str]], list[str]], pa.Table]
MESSAGE = "tree bigint, at bigint, digest string, path array<string>, roots array<string>"
PROOF = "key bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as ``<UTF-8 bytes>:<value>``, and NULL as ``-``."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def joined_digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(n: int, fanout: int = FANOUT) -> int:
    """How many levels lie between ``n`` leaves and their root."""
    levels = 0
    while n > 1:
        n, levels = -(-n // fanout), levels + 1
    return levels


def climb(digests: list[str], first: int, levels: int, fanout: int) -> dict[Label, str]:
    """The digests of all nodes over consecutive ones, in order of their labels.

    ``first`` is the place of the first digest, a multiple of ``fanout ** levels``.
    """
    queue = [(0, first + i, d) for i, d in enumerate(digests)]  # in order, so already a heap
    nodes: dict[Label, str] = {}
    while queue:
        level, at, digest = heappop(queue)
        nodes[level, at], run = digest, [digest]
        if level == levels:
            continue
        while queue and queue[0][0] == level and queue[0][1] // fanout == at // fanout:
            _, place, digest = heappop(queue)
            nodes[level, place] = digest
            run.append(digest)
        heappush(queue, (level + 1, at // fanout, joined_digest(run)))
    return nodes


def descend(nodes: dict[Label, str], levels: int, path: list[str], fanout: int) -> dict[int, list[str]]:
    """For each node of the lowest level, the digests left and right of its path, from its own level to the root.

    ``path`` is that of the topmost node.
    """
    paths: dict[Label, list[str]] = {}
    for level, at in reversed(nodes):
        if level == levels:
            paths[level, at] = path
            continue
        start = at - at % fanout
        before = "".join(nodes[level, i] for i in range(start, at))
        after = "".join(nodes[level, i] for i in range(at + 1, start + fanout) if (level, i) in nodes)
        paths[level, at] = [before, after, *paths[level + 1, at // fanout]]
    return {at: p for (level, at), p in paths.items() if level == 0}


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf's digest and its path lead to."""
    for before, after in zip(path[::2], path[1::2]):
        digest = joined_digest([before, digest, after])
    return digest


def _sweep_up(nodes: DataFrame, fanout: int, span: int) -> list[DataFrame]:
    """The nodes (``tree``, ``at``, ``n`` in the tree, ``digest``) after every ``span`` levels, up to the roots."""
    size = fanout**span

    def raise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, at, n = (block.column(c)[0].as_py() for c in ("tree", "at", "n"))
        levels = min(span, height(n, fanout))
        *_, top = climb(block.column("digest").to_pylist(), at, levels, fanout).values()
        return pa.table({"tree": [tree], "at": [at // size], "n": [-(-n // fanout**levels)], "digest": [top]})

    stages = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 1
    for _ in range(max(1, -(-height(largest, fanout) // span))):
        block = F.floor(F.col("at") / size).alias("block")
        narrow = stages[-1].select("tree", "at", "n", "digest")
        raised = narrow.groupBy("tree", block).applyInArrow(raise_block, "tree bigint, at bigint, n bigint, digest string")
        stages.append(written(raised, "tree-nodes"))
    return stages


def _sweep_down(stages: list[DataFrame], roots: DataFrame, fanout: int, span: int, finish: Finish, schema: str) -> DataFrame:
    """What ``finish`` makes of the lowest nodes, their paths and the roots above them.

    ``roots`` has ``tree``, ``at``, ``path`` and ``roots`` of the topmost nodes.
    """
    size, messages = fanout**span, roots

    def lower(finish: Finish):
        def block(nodes: pa.Table, message: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("at")
            at, n = nodes.column("at")[0].as_py(), nodes.column("n")[0].as_py()
            levels = min(span, height(n, fanout))
            known = climb(nodes.column("digest").to_pylist(), at, levels, fanout)
            paths = descend(known, levels, message.column("path")[0].as_py(), fanout)
            return finish(nodes, [paths[i] for i in nodes.column("at").to_pylist()], message.column("roots")[0].as_py())

        return block

    for depth, nodes in reversed(list(enumerate(stages[:-1]))):
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / size).alias("block")).cogroup(messages.groupBy("tree", "at"))
        messages = blocks.applyInArrow(lower(finish), schema) if depth == 0 else written(blocks.applyInArrow(lower(_pass_on), MESSAGE), "paths")
    return messages


def _pass_on(nodes: pa.Table, paths: list[list[str]], roots: list[str]) -> pa.Table:
    texts = pa.list_(pa.string())
    kept = nodes.select(["tree", "at", "digest"])
    return kept.append_column("path", pa.array(paths, texts)).append_column("roots", pa.array([roots] * len(paths), texts))


def _check(leaves: pa.Table, paths: list[list[str]], roots: list[str]) -> pa.Table:
    """Proof and folded root of each leaf; the paths themselves, longer than many texts, stay here."""
    claimed = [c or own for c, own in zip(leaves.column("claimed").to_pylist(), leaves.column("digest").to_pylist())]
    found = {
        "key": leaves.column("key"),
        "leaf": leaves.column("digest"),
        "subroot": [roots[0]] * len(paths),
        "root": [roots[1]] * len(paths),
        "proof_sha256": [joined_digest(p) for p in paths],
        "folded_root": [fold(c, p) for c, p in zip(claimed, paths)],
    }
    return pa.table(found)


def prove(leaves: DataFrame, fanout: int = FANOUT, span: int = SPAN) -> DataFrame:
    """Each row's place in the hash tree, its proof, and whether its claimed digest leads to the root.

    ``leaves`` has ``tree`` (the group), ``key`` (a whole number, the order in
    it), ``leaf`` (the digest) and ``claimed`` (a digest to check against the
    tree, NULL for the leaf's own).  Groups follow each other by name, the NULL
    one first; rows that share a key are ordered by digest; a NULL key comes
    first.  ``proof_sha256`` is the digest of all digests beside the path.  An
    empty table gives an empty result.
    """
    # Written first, since finding the range bounds reads the leaves once more than sorting them.
    own = written(leaves.select("tree", F.col("key").cast("bigint").alias("key"), "leaf", "claimed"), "unsorted-leaves")
    order = ["tree", "key", "leaf"]
    placed = in_written_order(written(own.repartitionByRange(*order).sortWithinPartitions(*order), "leaves"))
    trees = placed.groupBy(F.col("tree").alias("of")).agg(F.min("position").alias("start"), F.count("*").alias("n"))
    trees = written(trees.withColumn("ordinal", F.row_number().over(Window.orderBy("start")).cast("bigint") - 1), "trees")  # one row per group
    nodes = placed.join(trees, F.col("tree").eqNullSafe(F.col("of"))).select(
        F.col("ordinal").alias("tree"), (F.col("position") - F.col("start")).alias("at"), "n", F.col("leaf").alias("digest"), "key", "claimed"
    )
    stages = _sweep_up(written(nodes, "leaves"), fanout, span)
    tops = stages[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).cast("bigint").alias("n"), "digest")
    top_stages = _sweep_up(tops, fanout, span)
    start = top_stages[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.array("digest").alias("roots"))
    subroots = _sweep_down(top_stages, start, fanout, span, _pass_on, MESSAGE).select(
        F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path", F.concat(F.array("digest"), "roots").alias("roots")
    )
    return _sweep_down(stages, subroots, fanout, span, _check, PROOF).withColumn("verified", F.col("folded_root") == F.col("root"))
