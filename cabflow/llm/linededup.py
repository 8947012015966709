"""Removal of lines that many documents share.

What is known of all lines lies in sorted runs, as in a log-structured merge
tree: each batch of documents adds a run of its line keys with the number of
documents and the largest document id that hold each, and when a level has
``fanout`` runs they are merged into one run of the next level.  One
anti-join with the runs, after the last batch, finds the surviving lines of
all: only then is it known how many documents hold a line and which of them
has the largest id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text import ascii_lower, strip, whole, written


def line_keys(text: Column, min_chars: int) -> Column:
    """For each line of a text the 128-bit key of its stripped, lower-cased form; NULL for a short line."""

    def key(line: Column) -> Column:
        bare = strip(line)
        return F.when(F.length(bare) >= min_chars, F.unhex(F.md5(ascii_lower(bare))))

    return F.transform(F.split(text, "\n"), key)


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart by id and text; never NULL."""
    return F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit("\n"), text)))


class LineRuns:
    """Sorted runs of line keys, merged level by level.

    A run has one row per key: ``key``, ``n_docs`` and ``top_doc``.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch with columns ``doc_id`` and ``keys``; a line repeated within a document counts once."""
        keys = lines.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
        run = keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(merged(full), level + 1)

    def common(self, min_docs: int) -> DataFrame:
        """The keys found in at least ``min_docs`` documents, over all runs."""
        return merged([r for level in self.levels for r in level]).where(F.col("n_docs") >= min_docs)


def merged(runs: list[DataFrame]) -> DataFrame:
    """One row per key from several runs."""
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc"))


def drop_common_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Columns ``doc`` (the row as it came), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents
    hold stays only in the document with the largest id; rows that share this
    id all keep it.  A NULL text is one empty line.  Rows without id count as
    documents and lose such lines to any with an id.  A line may be in any share of
    the documents: keys are counted before the shuffle, and the anti-join
    can be split by adaptive execution.
    """
    spark, body = docs.sparkSession, whole(docs[text])
    narrow = docs.select(docs[doc_id].alias("doc_id"), row_key(docs[doc_id], body).alias("row"), line_keys(body, min_chars).alias("keys"))
    lines = written(narrow.withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(batches))), "lines")
    runs = LineRuns(spark, fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = runs.common(min_docs)
    places = lines.select("doc_id", "row", F.posexplode("keys").alias("at", "key"))
    stay = places.where("key IS NOT NULL").join(common, (places["key"] == common["key"]) & ~F.col("doc_id").eqNullSafe(F.col("top_doc")), "left_anti")
    left = stay.select("row", "at").union(places.where("key IS NULL").select("row", "at"))
    left = left.groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("left"))
    whole_rows = docs.select(F.struct("*").alias("doc"), body.alias("text")).withColumn("row_of", row_key(F.col(f"doc.{doc_id}"), F.col("text")))
    cut = whole_rows.join(left, F.col("row_of") == F.col("row"), "left").select(
        "doc", F.split("text", "\n").alias("lines"), F.coalesce("left", F.array().cast("array<int>")).alias("left")
    )
    return cut.select(
        "doc",
        F.array_join(F.transform("left", lambda i: F.get(F.col("lines"), i)), "\n").alias("kept_text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("bigint").alias("n_dropped"),
    )


def without_common_lines(docs: DataFrame, text: str = "text", length: str = "n_chars", **options) -> DataFrame:
    """The rows with their shortened texts, and the ``length`` column, if there is one, set to the new length.

    A row whose text comes out unchanged keeps all its values, NULLs included.
    """
    cut = drop_common_lines(docs, text=text, **options)
    changed = F.col("n_dropped") > 0
    new = {text: F.col("kept_text"), length: F.length("kept_text")}
    kinds = dict(docs.dtypes)
    return cut.select(*[F.when(changed, new[c].cast(kinds[c])).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])
