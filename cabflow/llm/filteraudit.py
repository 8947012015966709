"""How document filters overlap: what each removes, alone and in every order.

A document fails some of the filters.  Its survival word has one bit for every
subset of the filters, set if the document passes all of that subset.  Summing
the words bit by bit tells how many documents survive each subset, and every
figure of every order follows from these sums alone, so the documents are read
once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import whole, words, written

#: Too few words, too few different ones, too many capitals, symbols, and copies of an earlier text.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: The survival word for each set of failed filters.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


@dataclass(frozen=True)
class Limits:
    min_words: int = 50
    min_distinct_pct: int = 65
    max_capital_pct: int = 5


def bit_counts(found: np.ndarray) -> np.ndarray:
    """For each of 32 bits, how many of the words have it set.

    Carry-save adders take three words of equal weight to a sum and a carry of
    twice the weight, for all 32 bits at once, until two words a weight remain.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(found):
        carries = [found[:0]]
        while len(found) > 2:
            third = len(found) // 3
            a, b, c = found[: 3 * third].reshape(3, third)
            half = a ^ b
            carries.append((a & b) | (half & c))
            found = np.concatenate([half ^ c, found[3 * third :]])
        counts += weight * ((found[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        found, weight = np.concatenate(carries), 2 * weight
    return counts


def failures(docs: DataFrame, doc_id: str, text: str, part: str, limits: Limits) -> DataFrame:
    """``id``, ``part``, a digest of the text and ``failed``, the filters that its text alone fails, as bits."""
    body = whole(docs[text])
    measured = docs.select(
        docs[doc_id].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"), body.alias("text"), words(body).alias("words"),
    )
    n = F.size("words")
    rules = [
        n < limits.min_words,
        100 * F.size(F.array_distinct("words")) < limits.min_distinct_pct * n,
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > limits.max_capital_pct * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    return measured.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _bits(rules).alias("failed"))


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def survivors(marked: DataFrame) -> DataFrame:
    """``n``, ``good`` and ``toxic`` documents of each ``part`` that survive each ``subset`` of the filters.

    ``marked`` has ``part``, ``failed`` and the labels ``good`` and ``toxic``.
    Each batch of rows is summed where it lies, so a part may hold any share
    of the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            found = WORDS[batch.column("failed").to_numpy()[order]]
            labels = [batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic")]
            edges = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
            for name, a, b in zip(parts.dictionary, edges[:-1], edges[1:]):
                sums = [bit_counts(found[a:b]), *[bit_counts(found[a:b][x[a:b]]) for x in labels]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * SUBSETS), pa.array(np.arange(SUBSETS, dtype=np.int32)), *map(pa.array, sums)],
                    names=["part", "subset", "n", "good", "toxic"],
                )

    counted = marked.select("part", "failed", "good", "toxic").mapInArrow(count, "part string, subset int, n bigint, good bigint, toxic bigint")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, from the survivors of each subset."""
    everything = SUBSETS - 1
    bits = [1 << i for i in range(len(FILTERS))]

    def over_all_orders(bit: int) -> str:
        """As many orders put exactly a subset's filters before this one as there are ways to arrange both sides."""
        others = [s for s in range(SUBSETS) if not s & bit]
        ways = [factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in others]
        return " + ".join(f"{n} * (alive[{s}].n - alive[{s + bit}].n)" for s, n in zip(others, ways))

    def chosen(relation: str) -> str:
        return " + ".join(f"if(instr(filter_order, '{f}') {relation} step, {b}, 0)" for f, b in zip(FILTERS, bits))

    orders = " ".join(map("".join, permutations(FILTERS)))
    table = counts.groupBy("part").agg(F.expr("sort_array(collect_list(struct(subset, n, good, toxic))) AS alive"))
    table = table.selectExpr("part", "alive", f"map({', '.join(f'{b}, {over_all_orders(b)}' for b in bits)}) AS shapley")
    steps = table.selectExpr("*", f"explode(split('{orders}', ' ')) AS filter_order").selectExpr(
        "*", f"explode(transform(sequence(1, {len(FILTERS)}), step -> struct(step, {chosen('<')} AS before, {chosen('=')} AS own))) AS at"
    )
    return steps.selectExpr("*", "alive[at.before] AS before", "alive[at.before + at.own] AS after").selectExpr(
        "part",
        "filter_order",
        "at.step",
        "after.n AS kept",
        "before.n - after.n AS removed",
        "alive[0].n - alive[at.own].n - (before.n - after.n) AS redundant",
        f"alive[{everything} - at.own].n - alive[{everything}].n AS unique_fails",
        "before.good - after.good AS good_lost",
        "before.toxic - after.toxic AS toxic_lost",
        "shapley[at.own] AS shapley",
    )


def audit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source", limits: Limits = Limits(),
) -> DataFrame:
    """Per part, order of the filters and step: documents kept and removed, and what the filter adds to the others.

    A NULL text is an empty one, and a NULL part an empty name.  A text is a
    copy if a smaller id anywhere in the table holds the same one; rows that
    repeat an id and its text are no copies of each other, and a row without
    an id is none.  A document labelled more than once counts as good, or
    toxic, if any label says so.  An empty table gives no rows.  Other columns
    of the tables play no part, whatever their names.
    """
    own = written(failures(docs, doc_id, text, part, limits), "failed-filters")
    # The first holder of each text is found by a grouped minimum and matched by
    # its id, so the copies of one text never meet in one task.
    firsts = own.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic")
    )
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    marked = own.join(firsts, ["id", "digest"], "left").join(known, "id", "left").select(
        "part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    return audit_orders(survivors(marked))
