"""Column expressions and helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.sources.layout import fresh_dir

#: The white space that parts words, as characters and as a regular expression class.
BLANKS = " \t\n\x0b\f\r"
BLANK = r"[\x20\x09-\x0D]"


def whole(text: str | Column) -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are.

    ``lower`` also changes letters beyond ASCII, so it serves only texts
    without any; it is much faster than ``translate``.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip(text: Column) -> Column:
    """The text without white space at both ends."""
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a blank text."""
    inner = strip(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"{BLANK}+"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared folder and read again.

    This cuts the lineage, so that a lost executor costs no recomputation of
    what lies before, and several later steps can read the same result.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_match(rows: DataFrame, key: str, ids: DataFrame, bits: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether ``ids``, one column of whole numbers, may hold their key.

    Returns the rows that certainly have no match and those that may have
    one.  Few of the latter have none, so what follows shuffles little more
    than the matching rows.  The ids are hashed to a bitmap, of which at most
    ``bits`` / 8 bytes are broadcast, however many ids there are.
    """
    width = 8 * 4096  # bits in each of Spark's bitmaps

    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c.cast("bigint")), F.lit(bits))

    at = place(ids[ids.columns[0]])
    maps = ids.groupBy(F.floor(at / width).alias("part")).agg(F.bitmap_construct_agg(at % width).alias("bitmap"))
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), place(rows[key]).alias("at"))  # so that no names clash
    joined = packed.join(F.broadcast(written(maps, "bitmap")), F.floor(F.col("at") / width) == F.col("part"), "left")
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(at % {width} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    maybe = F.expr("coalesce(shiftright(byte, cast(at % 8 as int)) % 2 = 1, false)")
    found = joined.withColumn("byte", byte).withColumn("maybe", maybe)
    return found.where("NOT maybe").select("row.*"), found.where("maybe").select("row.*")


def in_written_order(df: DataFrame, name: str = "position") -> DataFrame:
    """Rows read from files that Spark wrote sorted, with their place in that order, from 0 on, as ``name``.

    Spark reads large files first, so the order of the rows themselves is lost.
    """
    rows = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy(F.col("_file").alias("_of")).agg(F.count("*").alias("n"))
    # Names are numbered with five digits or, from 100,000 files on, with more.
    ahead = Window.orderBy(F.length("_of"), "_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_of", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_ahead"))  # one row per file
    placed = rows.join(F.broadcast(offsets), F.col("_file") == F.col("_of"))
    return placed.select(*[rows[c] for c in df.columns], (F.col("_ahead") + F.col("_row")).alias(name))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
