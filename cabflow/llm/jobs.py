"""Entry points over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import chat, covertree, filteraudit, licenses, linededup, merkle, mixture, neardup, packing, pieces, quality, scorer, suffixes
from cabflow.llm.text import ascii_lower, in_written_order, read_table, whole, written
from cabflow.sources.layout import fresh_dir


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that three or more documents share."""
    cut = linededup.drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents in training order; per document, how many words the mix takes, in how many copies, and when and where it first comes."""
    planned = mixture.plan_mix(read_table(spark, data_dir, "documents"), carry=["doc_id", "source"])
    plan = written(planned.drop("position"), "mix-plan")
    mix = in_written_order(written(mixture.drawn(plan), "mix"), "place")
    document = [c for c in plan.columns if c != "taken"]
    taken = mix.groupBy(*document).agg(
        F.sum("words").alias("taken"), F.min("at").alias("position"), F.count("*").alias("copies"), F.min("place").alias("first_place")
    )
    left_out = plan.where("taken = 0").withColumn("copies", F.lit(0).cast("bigint"))
    every = taken.unionByName(left_out, allowMissingColumns=True)
    return every.select("doc.doc_id", "size", "source_size", "target", "taken", "position", "copies", "first_place")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = licenses.scan(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return found.select("doc.doc_id", *[c for c in found.columns if c != "doc"])


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *[c for c in judged.columns if c != "doc"])


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation rendered for chat training from every participant's side."""
    return chat.rotate(read_table(spark, data_dir, "conversations"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, as a count and digests of the ids and of the text decoded from them."""
    return digest_pieces(read_table(spark, data_dir, "documents"))


def digest_pieces(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of documents; ``more`` may name ``ids`` itself and columns of ``docs``."""
    model = pieces.read_model(vocabulary("piece_bpe_32k.model"))
    coded = docs.select("doc_id", *[c for c in more if c != "ids"], pieces.round_trip(whole("text"), model).alias("coded"))
    encoded = coded.select("*", "coded.ids", "coded.back")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("back", 256).alias("decoded_sha256"), *more,
    )


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and report what these hold."""
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    path = fresh_dir(spark, "token-ids")
    packing.write_ids(read_table(spark, data_dir, "documents"), path, spec, end_id=2)
    return packing.read_ids(spark, path, packing.crc32).withColumnRenamed("digest", "ids_crc32")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document kept of it."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the long passages that occur more than once."""
    cut = suffixes.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    left = F.octet_length("kept").cast("bigint").alias("n_left")
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), left)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    return covertree.top_products(read_table(spark, data_dir, "embeddings"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document filter removes from every source, in every order of the filters."""
    return filteraudit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a hash tree over all of them, checked after the texts of about a third were lower-cased.

    The changed texts stand for tampering: a document whose text held a
    capital no longer leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle.row_digest([*before, ascii_lower(F.col("text"))]))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), merkle.row_digest([*before, F.col("text")]).alias("leaf"), changed.alias("claimed"))
    return merkle.prove(leaves).withColumnRenamed("key", "doc_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return scorer.score(docs, labels, held_out=F.crc32(docs["doc_id"].cast("string")) % 3 == 1)
