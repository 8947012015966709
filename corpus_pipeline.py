"""From raw documents to the ids of a training mix.

Each stage takes the documents that the one before it left.  Between stages
they are written as Parquet and read again, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm import jobs, linededup, mixture, neardup, quality
from cabflow.llm.text import in_written_order, read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return linededup.without_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by shingles of five words."""
    return neardup.one_of_each(docs, settings=neardup.Settings(shingle=5))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    return mixture.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document with their digests, and ``position``, its place in the training order from 0 on."""
    return jobs.digest_pieces(in_written_order(docs), "ids", "position")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
