"""Small file-system helpers through Hadoop's FileSystem API (works on any
Spark-supported store: local, HDFS, object stores)."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder; the folder it goes to is made if absent."""
    fs, p = _fs(spark, source)
    _, to = _fs(spark, destination)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {source!r} to {destination!r}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, with all it holds."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def batch_numbers(spark: SparkSession, root: str, checkpoint: str, folder: str, prefix: str, suffix: str = "") -> Callable[[int], int]:
    """Maps a query's batch ids to numbers that no other query uses in ``root``.

    Batch ids start at 0 with every new checkpoint.  The first batch of a
    checkpoint takes the number after the largest in use (names in ``folder``
    of the form prefix, number, suffix), and the shift is recorded under the
    checkpoint's query id, so that replays and restarts get the same numbers.
    """
    shift: list[int] = []

    def number(batch_id: int) -> int:
        if not shift:
            query = json.loads(spark.read.text(posixpath.join(checkpoint, "metadata")).first()[0])["id"]
            notes = posixpath.join(root, "_queries")
            known = [n.rpartition(".")[2] for n in child_names(spark, notes) if n.startswith(f"{query}.")]
            names = child_names(spark, posixpath.join(root, folder))
            used = [n[len(prefix) : len(n) - len(suffix)] for n in names if n.startswith(prefix) and n.endswith(suffix)]
            shift.append(int(known[0]) if known else max((int(n) + 1 for n in used if n.isdigit()), default=0))
            if not known:
                touch(spark, posixpath.join(notes, f"{query}.{shift[0]}"))
        return shift[0] + batch_id

    return number
